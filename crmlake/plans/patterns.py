"""Per-deal communication features.

An activity belongs to a deal when its owner type is 2 (deal) and its
owner id is the deal's id.  All features are grouped by owner id first and
joined onto deals afterwards: the grouped side has one row per deal, so
the join is one-to-one on a key both sides are already partitioned by,
and a deal holding a large share of activities is reduced map-side before
any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlake.plans.warehouse import Warehouse

# Activity type and direction codes.
MEETING, CALL, TASK, EMAIL, SMS = 1, 2, 3, 4, 6
OUTGOING, INCOMING = 1, 2
DEAL_OWNER = 2

SECONDS_PER_DAY = 86400

PATTERN_COLUMNS = [
    "deal_id", "total_activities", "calls_count", "calls_incoming", "calls_outgoing",
    "emails_count", "emails_incoming", "emails_outgoing", "meetings_count", "tasks_count",
    "total_call_duration", "avg_call_duration", "touches_count", "last_activity_date",
    "deal_duration_seconds", "days_to_close",
]
COUNT_COLUMNS = [
    "total_activities", "calls_count", "calls_incoming", "calls_outgoing", "emails_count",
    "emails_incoming", "emails_outgoing", "meetings_count", "tasks_count", "touches_count",
]
ACTIVITY_INPUT = ["owner_type_id", "owner_id", "type_id", "direction", "created", "call_duration"]


def deal_owned(activities: DataFrame) -> DataFrame:
    """Activities whose owner is a deal, with the owner id renamed ``deal_id``."""
    return activities.where(F.col("owner_type_id") == DEAL_OWNER).withColumnRenamed("owner_id", "deal_id")


def whole_days(seconds: Column) -> Column:
    """Whole 24-hour days of a second count, truncated toward zero."""
    return F.when(seconds.isNotNull(), (seconds - seconds % SECONDS_PER_DAY) / SECONDS_PER_DAY).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("SECOND", start, end)


def round_half_away(x: Column) -> Column:
    """Round to an integer, halves away from zero (decimal arithmetic, not binary)."""
    return F.round(x.cast("decimal(38,6)"), 0).cast("bigint")


def deal_activities(deals: DataFrame, activities: DataFrame) -> DataFrame:
    """Each activity attached to its deal (owner type 2 and owner id = deal id)."""
    owned = deal_owned(activities)
    return owned.join(deals.select(F.col("id").alias("deal_id"), "stage_semantic_id"), "deal_id").select(
        F.col("id").alias("activity_id"), "deal_id", "type_id", "direction", "created", "call_duration",
        "stage_semantic_id",
    )


def _is(code: int) -> Column:
    return F.col("type_id") == code


def _dir(code: int) -> Column:
    return F.col("direction") == code


def activity_features(activities: DataFrame) -> DataFrame:
    """Grouped features per owning deal id (only deal-owned activities).

    Two-level aggregation: first per (deal, calendar day of created), which
    also yields distinct touch days without a distinct aggregate, then per
    deal.  Both levels combine partially before their shuffles.
    """
    owned = deal_owned(activities)
    call_dur = F.when(_is(CALL), F.col("call_duration"))
    daily = owned.groupBy("deal_id", F.to_date("created").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_is(CALL)).alias("calls"),
        F.count_if(_is(CALL) & _dir(INCOMING)).alias("calls_in"),
        F.count_if(_is(CALL) & _dir(OUTGOING)).alias("calls_out"),
        F.count_if(_is(EMAIL)).alias("emails"),
        F.count_if(_is(EMAIL) & _dir(INCOMING)).alias("emails_in"),
        F.count_if(_is(EMAIL) & _dir(OUTGOING)).alias("emails_out"),
        F.count_if(_is(MEETING)).alias("meetings"),
        F.count_if(_is(TASK)).alias("tasks"),
        F.count_if(_is(SMS)).alias("messages"),
        F.sum(call_dur).alias("dur_sum"),
        F.count(call_dur).alias("dur_n"),
        F.max(call_dur).alias("dur_max"),
        F.max("created").alias("last_created"),
    )
    return daily.groupBy("deal_id").agg(
        F.sum("n").alias("total_activities"),
        F.sum("calls").alias("calls_count"),
        F.sum("calls_in").alias("calls_incoming"),
        F.sum("calls_out").alias("calls_outgoing"),
        F.sum("emails").alias("emails_count"),
        F.sum("emails_in").alias("emails_incoming"),
        F.sum("emails_out").alias("emails_outgoing"),
        F.sum("meetings").alias("meetings_count"),
        F.sum("tasks").alias("tasks_count"),
        F.sum("messages").alias("messages_count"),
        F.sum("dur_sum").alias("total_call_duration"),
        F.sum("dur_n").alias("call_duration_n"),
        F.max("dur_max").alias("max_call_duration"),
        F.count("day").alias("touches_count"),
        F.max("last_created").alias("last_activity_date"),
    )


def deal_patterns_from(deals: DataFrame, activities: DataFrame) -> DataFrame:
    """The canonical feature row of every deal, including deals without activities."""
    feats = activity_features(activities)
    base = deals.select(F.col("id").alias("deal_id"), "date_create", "closedate")
    joined = base.join(feats, "deal_id", "left")
    duration = F.when(F.col("closedate").isNotNull(), seconds_between(F.col("date_create"), F.col("closedate")))
    avg_dur = F.try_divide(F.col("total_call_duration").cast("decimal(38,6)"), F.col("call_duration_n"))
    return joined.select(
        "deal_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLUMNS if c != "touches_count"],
        F.col("total_call_duration").cast("bigint").alias("total_call_duration"),
        round_half_away(avg_dur).alias("avg_call_duration"),
        F.coalesce(F.col("touches_count"), F.lit(0)).cast("bigint").alias("touches_count"),
        "last_activity_date",
        duration.cast("bigint").alias("deal_duration_seconds"),
        whole_days(duration).alias("days_to_close"),
        F.coalesce(F.col("messages_count"), F.lit(0)).cast("bigint").alias("messages_count"),
        F.col("max_call_duration").cast("bigint").alias("max_call_duration"),
    )


def deal_patterns_basic_from(deals: DataFrame, activities: DataFrame) -> DataFrame:
    """Simple features for deals having activities: rows as touches, non-zero mean duration."""
    owned = deal_owned(activities)
    nonzero = F.when(F.col("call_duration") != 0, F.col("call_duration"))
    feats = owned.groupBy("deal_id").agg(
        F.count(F.lit(1)).alias("touches_count"),
        F.count_if(_is(CALL)).alias("calls_count"),
        F.count_if(_is(EMAIL)).alias("emails_count"),
        F.count_if(_is(MEETING)).alias("meetings_count"),
        F.avg(nonzero).alias("avg_call_duration"),
        F.min("created").alias("first_activity_date"),
        F.max("created").alias("last_activity_date"),
    )
    return feats.join(deals.select(F.col("id").alias("deal_id")), "deal_id", "left_semi")


def longest_silence_from(deals: DataFrame, activities: DataFrame, pause_days: int = 7) -> DataFrame:
    """Largest gap in whole days between consecutive activities of each deal.

    Activities at the same instant collapse first (their gap is zero).  Gaps
    are then taken inside (deal, calendar day) partitions, and the gaps that
    cross days come from one (first, last) row per active day, so a deal with
    a very large share of activities is spread over its active days instead
    of one ordered window.
    """
    owned = deal_owned(activities).where(F.col("created").isNotNull())
    instants = owned.groupBy("deal_id", "created").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "day", F.to_date("created")
    )
    in_day = Window.partitionBy("deal_id", "day").orderBy("created")
    gaps = instants.select(
        "deal_id", "day", "n", "created", seconds_between(F.lag("created").over(in_day), F.col("created")).alias("gap")
    )
    days = gaps.groupBy("deal_id", "day").agg(
        F.sum("n").alias("n"), F.max("gap").alias("gap"), F.min("created").alias("first"),
        F.max("created").alias("last"),
    )
    across = Window.partitionBy("deal_id").orderBy("day")
    day_gaps = days.select(
        "deal_id", "n", "gap", seconds_between(F.lag("last").over(across), F.col("first")).alias("cross")
    )
    per_deal = day_gaps.groupBy("deal_id").agg(
        F.sum("n").alias("n"), F.greatest(F.max("gap"), F.max("cross")).alias("gap")
    )
    silence = F.when(F.col("n") >= 2, whole_days(F.coalesce(F.col("gap"), F.lit(0))))
    base = deals.select(F.col("id").alias("deal_id"))
    out = base.join(per_deal.select("deal_id", silence.alias("longest_silence_days")), "deal_id", "left")
    return out.select(
        "deal_id",
        F.col("longest_silence_days").cast("bigint"),
        F.coalesce(F.col("longest_silence_days") > pause_days, F.lit(False)).alias("has_long_pause"),
    )


def response_time_from(deals: DataFrame, activities: DataFrame) -> DataFrame:
    """Mean seconds from each incoming activity to the deal's next outgoing one.

    The reply is searched inside the activity's (deal, calendar day)
    partition first, then among the first outgoing activities of the deal's
    later days (one row per active day), so no single ordered window holds
    all of a deal's activities.
    """
    owned = deal_owned(activities).where(F.col("created").isNotNull())
    per_instant = owned.groupBy("deal_id", "created").agg(
        F.count_if(_dir(INCOMING)).alias("incoming"),
        F.count_if(_dir(OUTGOING)).alias("outgoing"),
    ).withColumn("day", F.to_date("created"))
    out_time = F.when(F.col("outgoing") > 0, F.col("created"))
    same_day = Window.partitionBy("deal_id", "day").orderBy(F.col("created").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_same_day = per_instant.withColumn("reply_same_day", F.min(out_time).over(same_day))
    firsts = per_instant.groupBy("deal_id", "day").agg(F.min(out_time).alias("first_out"))
    later_days = Window.partitionBy("deal_id").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = firsts.select("deal_id", "day", F.min("first_out").over(later_days).alias("reply_later"))
    asked = with_same_day.where(F.col("incoming") > 0).join(later, ["deal_id", "day"])
    reply = F.coalesce(F.col("reply_same_day"), F.col("reply_later"))
    answered = asked.select("deal_id", "created", "incoming", reply.alias("reply")).where(F.col("reply").isNotNull())
    wait = F.timestamp_diff("MICROSECOND", F.col("created"), F.col("reply")) / F.lit(1_000_000.0)
    per_deal = answered.groupBy("deal_id").agg(
        F.sum("incoming").alias("answered"),
        F.sum(wait * F.col("incoming")).alias("total_wait"),
    )
    out = per_deal.join(deals.select(F.col("id").alias("deal_id")), "deal_id", "left_semi")
    return out.select(
        "deal_id",
        F.col("answered").cast("bigint"),
        (F.col("total_wait") / F.col("answered")).alias("avg_response_seconds"),
    )


def first_contact_from(deals: DataFrame, activities: DataFrame) -> DataFrame:
    """Seconds from deal creation to its first activity, and first call, at or after creation.

    Activities are reduced to one row per (deal, day) first; any activity on a
    day after the creation day counts, so those days only contribute their
    earliest times.  Activities of the creation day itself are matched row by
    row on (deal, day), so a deal with very many activities spreads over days.
    """
    owned = deal_owned(activities).where(F.col("created").isNotNull()).select(
        "deal_id", "type_id", "created", F.to_date("created").alias("day")
    )
    call_time = F.when(_is(CALL), F.col("created"))
    base = deals.select(F.col("id").alias("deal_id"), "date_create", F.to_date("date_create").alias("created_day"))
    per_day = owned.groupBy("deal_id", "day").agg(F.min("created").alias("any"), F.min(call_time).alias("call"))
    later = per_day.join(base.select("deal_id", "created_day"), "deal_id").where(F.col("day") > F.col("created_day"))
    later_firsts = later.groupBy("deal_id").agg(F.min("any").alias("any"), F.min("call").alias("call"))
    same_day = owned.join(base.withColumnRenamed("created_day", "day"), ["deal_id", "day"]).where(
        F.col("created") >= F.col("date_create")
    )
    same_firsts = same_day.groupBy("deal_id").agg(F.min("created").alias("any"), F.min(call_time).alias("call"))
    firsts = later_firsts.unionByName(same_firsts).groupBy("deal_id").agg(
        F.min("any").alias("first_any"), F.min("call").alias("first_call")
    )
    out = base.join(firsts, "deal_id", "left")
    return out.select(
        "deal_id",
        seconds_between(F.col("date_create"), F.col("first_any")).cast("bigint").alias("first_contact_seconds"),
        seconds_between(F.col("date_create"), F.col("first_call")).cast("bigint").alias("first_call_seconds"),
    )


# --- (spark, root) jobs ------------------------------------------------------------------

DEAL_INPUT = ["id", "stage_semantic_id", "date_create", "closedate"]


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    wh = Warehouse.open(spark, root)
    return wh.deals(DEAL_INPUT), wh.activities(ACTIVITY_INPUT)


def deal_activities_job(spark: SparkSession, root: str) -> DataFrame:
    """Activities attached to their deals through the polymorphic owner."""
    deals, acts = _inputs(spark, root)
    return deal_activities(deals, acts)


def deal_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Canonical per-deal communication features, one row per deal."""
    deals, acts = _inputs(spark, root)
    return deal_patterns_from(deals, acts).select(*PATTERN_COLUMNS)


def deal_patterns_basic(spark: SparkSession, root: str) -> DataFrame:
    """Simple per-deal features for deals with at least one activity."""
    deals, acts = _inputs(spark, root)
    return deal_patterns_basic_from(deals, acts)


def pattern_extras(spark: SparkSession, root: str) -> DataFrame:
    """Per deal: SMS message count and the longest call."""
    deals, acts = _inputs(spark, root)
    return deal_patterns_from(deals, acts).select("deal_id", "messages_count", "max_call_duration")


def longest_silence(spark: SparkSession, root: str) -> DataFrame:
    """Per deal: the longest gap in days between consecutive activities."""
    deals, acts = _inputs(spark, root)
    return longest_silence_from(deals, acts)


def response_time(spark: SparkSession, root: str) -> DataFrame:
    """Per deal: mean seconds from an incoming activity to the next outgoing one."""
    deals, acts = _inputs(spark, root)
    return response_time_from(deals, acts)


def first_contact(spark: SparkSession, root: str) -> DataFrame:
    """Per deal: seconds from creation to the first activity and the first call."""
    deals, acts = _inputs(spark, root)
    return first_contact_from(deals, acts)
