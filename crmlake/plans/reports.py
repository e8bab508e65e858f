"""Sales reports over the typed tables and the per-deal features.

Every report aggregates before it joins: deal features are grouped per
manager, touch count, hour or segment first (hash aggregates that combine
map-side, so a skewed manager or hour costs one row per partition), and
only the small grouped results meet the managers or dictionary tables.
Money is summed as decimal and rates are rounded from exact counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlake.functions.clean import ntz_literal
from crmlake.plans.entities import (
    ACTIVITY_COLUMNS,
    COMPANY_COLUMNS,
    CONTACT_COLUMNS,
    DEAL_COLUMNS,
)
from crmlake.plans.patterns import (
    ACTIVITY_INPUT,
    CALL,
    EMAIL,
    MEETING,
    TASK,
    deal_owned,
    deal_patterns_from,
    longest_silence_from,
    seconds_between,
    whole_days,
)
from crmlake.plans.warehouse import Warehouse
from crmlake.sources.store import TableStore

WON, LOST, OPEN = "S", "F", "P"
DEAL_FEATURE_INPUT = ["id", "title", "stage_semantic_id", "opportunity", "assigned_by_id", "category_id",
                      "date_create", "closedate", "company_id", "contact_id"]


def manager_name(name: Column, last_name: Column) -> Column:
    """First and last name joined by a space; NULL when either part is NULL."""
    return F.concat(name, F.lit(" "), last_name)


def rate(part: Column, whole: Column, digits: int | None = None) -> Column:
    """100 * part / whole as double; rounded half away from zero when ``digits`` is set.

    The rounded value comes from whole numbers: a quotient of decimals would be
    rounded to its own scale first, and then once more.
    """
    if digits is None:
        return F.try_divide(F.lit(100.0) * part, whole)
    return rounded_quotient(part.cast("bigint") * (100 * 10**digits), whole) / F.lit(float(10**digits))


def rounded_quotient(part: Column, whole: Column) -> Column:
    """part / whole for whole numbers, rounded once to a whole number, half away from zero; NULL over zero."""
    part, whole = part.cast("decimal(37,0)"), F.nullif(whole.cast("decimal(18,0)"), F.lit(0).cast("decimal(18,0)"))
    return F.signum(part).cast("bigint") * F.call_function("div", F.abs(part) * 2 + whole, whole * 2)


def _deals_with_patterns(wh: Warehouse, columns: list[str] | None = None) -> DataFrame:
    deals = wh.deals(columns or DEAL_FEATURE_INPUT)
    pats = deal_patterns_from(deals, wh.activities(ACTIVITY_INPUT))
    return deals.join(pats.withColumnRenamed("deal_id", "id"), "id", "left")


# --- manager ranking ------------------------------------------------------------------


def top_managers_from(managers: DataFrame, deal_features: DataFrame) -> DataFrame:
    """Per manager (including those without deals): deal counts, win rate, revenue, averages."""
    per = deal_features.groupBy(F.col("assigned_by_id").alias("id")).agg(
        F.count(F.lit(1)).alias("total_deals"),
        F.count_if(F.col("stage_semantic_id") == WON).alias("won_deals"),
        F.count_if(F.col("stage_semantic_id") == LOST).alias("lost_deals"),
        F.sum(F.when(F.col("stage_semantic_id") == WON, F.col("opportunity"))).alias("total_revenue"),
        F.avg("touches_count").alias("avg_touches"),
        F.avg("days_to_close").alias("avg_days_to_close"),
    )
    joined = managers.select("id", "name", "last_name").join(per, "id", "left")
    won = F.coalesce(F.col("won_deals"), F.lit(0)).cast("bigint")
    lost = F.coalesce(F.col("lost_deals"), F.lit(0)).cast("bigint")
    return joined.select(
        "id",
        manager_name(F.col("name"), F.col("last_name")).alias("manager_name"),
        F.coalesce(F.col("total_deals"), F.lit(0)).cast("bigint").alias("total_deals"),
        won.alias("won_deals"),
        lost.alias("lost_deals"),
        F.when(won + lost > 0, rate(won, won + lost, 2)).alias("win_rate"),
        F.col("total_revenue").cast("decimal(28,2)").alias("total_revenue"),
        F.col("avg_touches").cast("double").alias("avg_touches"),
        F.col("avg_days_to_close").cast("double").alias("avg_days_to_close"),
    )


def top_managers(spark: SparkSession, root: str) -> DataFrame:
    """Manager ranking: deals, wins, losses, win rate over closed deals, revenue, averages."""
    wh = Warehouse.open(spark, root)
    ranked = top_managers_from(wh.managers(), _deals_with_patterns(wh))
    return ranked.orderBy(F.col("won_deals").desc(), F.col("id"))


def leaderboard(top: DataFrame, k: int = 10, nulls_first: bool = True) -> DataFrame:
    """The ``k`` best managers by win rate; ties by id; NULL rates first by default."""
    order = F.col("win_rate").desc_nulls_first() if nulls_first else F.col("win_rate").desc_nulls_last()
    best = top.orderBy(order, F.col("id")).limit(k)
    w = Window.orderBy(order, F.col("id"))
    return best.select(
        F.row_number().over(w).cast("bigint").alias("rank"),
        "id", "manager_name", "won_deals", "lost_deals", "win_rate", "total_revenue",
    )


def manager_leaderboard(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten best managers by win rate, managers without closed deals first."""
    wh = Warehouse.open(spark, root)
    return leaderboard(top_managers_from(wh.managers(), _deals_with_patterns(wh)), k)


def manager_win_share(spark: SparkSession, root: str) -> DataFrame:
    """Per assigned manager id (NULL included): deals, wins, losses, wins as a share of all."""
    deals = Warehouse.open(spark, root).deals(["id", "assigned_by_id", "stage_semantic_id"])
    per = deals.groupBy("assigned_by_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("stage_semantic_id") == WON).alias("won"),
        F.count_if(F.col("stage_semantic_id") == LOST).alias("lost"),
    )
    return per.select("assigned_by_id", "total", "won", "lost", rate(F.col("won"), F.col("total")).alias("win_share"))


# --- touches and outcomes -----------------------------------------------------------------


def won_deal_averages(spark: SparkSession, root: str) -> DataFrame:
    """One row of averages over won deals: touches, calls, emails, days to close, call minutes."""
    df = _deals_with_patterns(Warehouse.open(spark, root)).where(F.col("stage_semantic_id") == WON)
    return df.agg(
        F.avg("touches_count").cast("double").alias("avg_touches"),
        F.avg("calls_count").cast("double").alias("avg_calls"),
        F.avg("emails_count").cast("double").alias("avg_emails"),
        F.avg("days_to_close").cast("double").alias("avg_days_to_close"),
        F.avg(F.col("total_call_duration") / F.lit(60.0)).cast("double").alias("avg_call_minutes"),
    )


def won_by_touches(spark: SparkSession, root: str) -> DataFrame:
    """Won deals per number of touch days with their mean amount (2 places)."""
    df = _deals_with_patterns(Warehouse.open(spark, root)).where(F.col("stage_semantic_id") == WON)
    per = df.groupBy("touches_count").agg(
        F.count(F.lit(1)).alias("won_deals"),
        F.sum("opportunity").alias("amount"),
        F.count("opportunity").alias("amounts"),
    )
    cents = rounded_quotient(F.col("amount") * 100, F.col("amounts"))
    return per.select(
        "touches_count", "won_deals", (cents.cast("decimal(18,0)") / 100).cast("decimal(18,2)").alias("avg_amount")
    ).orderBy("touches_count")


def win_rate_by_touches(spark: SparkSession, root: str) -> DataFrame:
    """Per number of touch days: deals and the percentage of them won."""
    df = _deals_with_patterns(Warehouse.open(spark, root))
    per = df.groupBy("touches_count").agg(
        F.count(F.lit(1)).alias("deals"),
        F.count_if(F.col("stage_semantic_id") == WON).alias("won"),
    )
    return per.select("touches_count", "deals", rate(F.col("won"), F.col("deals")).alias("win_rate")).orderBy(
        F.col("win_rate").desc(), "touches_count"
    )


def touch_distribution(spark: SparkSession, root: str) -> DataFrame:
    """For deals touched at least once: deals and wins per number of touch days."""
    df = _deals_with_patterns(Warehouse.open(spark, root)).where(F.col("touches_count") > 0)
    return df.groupBy("touches_count").agg(
        F.count(F.lit(1)).alias("deals"),
        F.count_if(F.col("stage_semantic_id") == WON).alias("won_deals"),
    ).orderBy("touches_count")


# --- calls by hour --------------------------------------------------------------------------


def call_hour_success(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of day: calls made on deals and the share of those calls whose deal was won."""
    wh = Warehouse.open(spark, root)
    calls = deal_owned(wh.activities(ACTIVITY_INPUT)).where(
        (F.col("type_id") == CALL) & F.col("created").isNotNull()
    )
    per_deal_hour = calls.groupBy("deal_id", F.hour("created").alias("hour")).agg(F.count(F.lit(1)).alias("calls"))
    deals = wh.deals(["id", "stage_semantic_id"]).withColumnRenamed("id", "deal_id")
    joined = per_deal_hour.join(deals, "deal_id")
    per = joined.groupBy("hour").agg(
        F.sum("calls").alias("calls"),
        F.sum(F.when(F.col("stage_semantic_id") == WON, F.col("calls")).otherwise(0)).alias("won_calls"),
    )
    return per.select(
        F.col("hour").cast("bigint"), F.col("calls").cast("bigint"), rate(F.col("won_calls"), F.col("calls")).alias("won_share")
    ).orderBy(F.col("won_share").desc(), "hour")


def call_hour_duration(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of day: number and mean minutes of calls with a positive duration, any owner."""
    acts = Warehouse.open(spark, root).activities(["type_id", "call_duration", "created"])
    calls = acts.where((F.col("type_id") == CALL) & (F.col("call_duration") > 0) & F.col("created").isNotNull())
    return calls.groupBy(F.hour("created").cast("bigint").alias("hour")).agg(
        F.count(F.lit(1)).alias("calls"),
        (F.avg("call_duration") / F.lit(60.0)).alias("avg_minutes"),
    ).orderBy("hour")


# --- volumes ---------------------------------------------------------------------------------


def deals_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Deals created and their total amount per creation year (NULL year included)."""
    deals = Warehouse.open(spark, root).deals(["id", "date_create", "opportunity"])
    return deals.groupBy(F.year("date_create").cast("bigint").alias("year")).agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum("opportunity").cast("decimal(28,2)").alias("amount"),
    ).orderBy(F.col("year").desc_nulls_last())


# Years the volume profile reports by default.
PROFILE_YEARS = [2021, 2022, 2023, 2024, 2025]

CREATION_COLUMN = {"deal": "date_create", "activity": "created", "contact": "date_create", "company": "date_create"}


def year_range_counts(spark: SparkSession, root: str, years: list[int] | None = None) -> DataFrame:
    """Deals, activities, contacts and companies created in each listed year; empty years give 0."""
    years = years or PROFILE_YEARS
    wh = Warehouse.open(spark, root)
    counts = None
    for entity, col in CREATION_COLUMN.items():
        df = wh.entity(entity, [col])
        part = df.where(F.year(col).isin(years)).groupBy(F.year(col).alias("year")).agg(
            F.count(F.lit(1)).alias("records")
        ).select(F.lit(entity).alias("entity"), "year", "records")
        counts = part if counts is None else counts.unionByName(part)
    spine = spark.createDataFrame(
        [(e, y) for e in CREATION_COLUMN for y in years], "entity string, year int"
    )
    out = spine.join(counts, ["entity", "year"], "left")
    return out.select(
        "entity", F.col("year").cast("bigint"), F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records")
    ).orderBy("entity", "year")


def activity_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Total activities and counts of calls, emails, meetings and tasks."""
    acts = Warehouse.open(spark, root).activities(["type_id"])
    t = F.col("type_id")
    return acts.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(t == CALL).alias("calls"),
        F.count_if(t == EMAIL).alias("emails"),
        F.count_if(t == MEETING).alias("meetings"),
        F.count_if(t == TASK).alias("tasks"),
    )


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the deals, activities, contacts (with stubs) and managers (with stubs) tables."""
    wh = Warehouse.open(spark, root)
    parts = [
        ("deals", wh.deals(["id"])),
        ("activities", wh.activities(["id"])),
        ("contacts", wh.contacts_with_stubs(["id"])),
        ("managers", wh.managers().select("id")),
    ]
    out = None
    for name, df in parts:
        c = df.agg(F.count(F.lit(1)).alias("count")).select(F.lit(name).alias("table_name"), "count")
        out = c if out is None else out.unionByName(c)
    return out


# --- deal lists -------------------------------------------------------------------------------


def stale_deals(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2026, 1, 1),
                min_touches: int = 5, idle_days: int = 7) -> DataFrame:
    """Open deals with few touches whose last contact is over ``idle_days`` before ``as_of``."""
    df = _deals_with_patterns(Warehouse.open(spark, root))
    as_of_col = ntz_literal(as_of)
    cutoff = F.timestamp_add("DAY", F.lit(-idle_days), as_of_col)
    stale = df.where(
        (F.col("stage_semantic_id") == OPEN)
        & (F.col("touches_count") < min_touches)
        & (F.col("last_activity_date") < cutoff)
    )
    return stale.select(
        "id", "title", "assigned_by_id", "touches_count", "last_activity_date",
        whole_days(seconds_between(F.col("last_activity_date"), as_of_col)).alias("days_no_contact"),
    ).orderBy(F.col("days_no_contact").desc(), "id")


def closed_deal_features(spark: SparkSession, root: str, n: int = 200) -> DataFrame:
    """Won and lost deals with touches, calls, emails, days to close and manager; lowest ids."""
    wh = Warehouse.open(spark, root)
    df = _deals_with_patterns(wh).where(F.col("stage_semantic_id").isin(WON, LOST))
    first = df.orderBy("id").limit(n)
    mgr = wh.managers().select(
        F.col("id").alias("assigned_by_id"), manager_name(F.col("name"), F.col("last_name")).alias("manager")
    )
    return first.join(mgr, "assigned_by_id", "left").select(
        "id", "title", F.col("stage_semantic_id").alias("result"), "opportunity", "touches_count",
        "calls_count", "emails_count", "days_to_close", "manager",
    ).orderBy("id")


ANALYTICS_COLUMNS = [
    "id", "title", "stage_semantic_id", "opportunity", "assigned_by_id", "total_activities",
    "calls_count", "emails_count", "touches_count", "days_to_close", "manager_name", "contact_name",
    "company_name",
]


def deals_analytics_from(wh: Warehouse) -> DataFrame:
    """Every deal with its features and the names of its manager, contact and company."""
    df = _deals_with_patterns(wh)
    mgr = wh.managers().select(
        F.col("id").alias("assigned_by_id"), manager_name(F.col("name"), F.col("last_name")).alias("manager_name")
    )
    contacts = wh.contacts_with_stubs(["id", "full_name"]).select(
        F.col("id").alias("contact_id"), F.col("full_name").alias("contact_name")
    )
    companies = wh.companies_with_stubs(["id", "title"]).select(
        F.col("id").alias("company_id"), F.col("title").alias("company_name")
    )
    out = df.join(mgr, "assigned_by_id", "left").join(contacts, "contact_id", "left").join(
        companies, "company_id", "left"
    )
    return out.select(*ANALYTICS_COLUMNS, "meetings_count", "tasks_count", "total_call_duration",
                      "avg_call_duration", "deal_duration_seconds", "last_activity_date",
                      F.lit(None).cast("double").alias("sentiment_score"),
                      F.lit(None).cast("double").alias("win_probability"))


def deals_analytics(spark: SparkSession, root: str) -> DataFrame:
    """Every deal with its communication features and its manager, contact and company names."""
    return deals_analytics_from(Warehouse.open(spark, root)).select(*ANALYTICS_COLUMNS)


# --- segments, funnel, contrast ---------------------------------------------------------------


def win_rate_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Win rate among closed deals: overall, and by manager, UTM source and company type.

    Deals are counted per company before companies are joined, so the many
    deals without one are a few rows by then. Each count emits one row per
    segment kind, so all segments come from one scan.
    """
    wh = Warehouse.open(spark, root)
    deals = wh.deals(["id", "stage_semantic_id", "assigned_by_id", "utm_source", "company_id"]).where(
        F.col("stage_semantic_id").isin(WON, LOST)
    )
    utm = F.nullif(F.lower(F.trim(F.col("utm_source"))), F.lit(""))
    counted = deals.groupBy("company_id", "assigned_by_id", utm.alias("utm")).agg(
        F.count(F.lit(1)).alias("closed"), F.count_if(F.col("stage_semantic_id") == WON).alias("won")
    )
    companies = wh.companies(["id", "company_type"]).select(F.col("id").alias("company_id"), "company_type")
    df = counted.join(companies, "company_id", "left")
    segs = F.array(
        F.struct(F.lit("all").alias("k"), F.lit(None).cast("string").alias("v")),
        F.struct(F.lit("manager").alias("k"), F.col("assigned_by_id").cast("string").alias("v")),
        F.struct(F.lit("utm_source").alias("k"), F.col("utm").alias("v")),
        F.struct(F.lit("company_type").alias("k"), F.col("company_type").alias("v")),
    )
    rows = df.select(F.explode(segs).alias("s"), "closed", "won").select(
        F.col("s.k").alias("segment_kind"), F.col("s.v").alias("segment_value"), "closed", "won"
    )
    per = rows.groupBy("segment_kind", "segment_value").agg(F.sum("closed").alias("closed"), F.sum("won").alias("won"))
    return per.select("segment_kind", "segment_value", "closed", "won",
                      rate(F.col("won"), F.col("closed"), 2).alias("win_rate"))


def stage_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Deals, amount and share per current stage within each pipeline, in stage order.

    Deals without a pipeline are a group of their own. Stages that no deal is in
    appear with 0 deals in the pipeline that lists them.
    """
    wh = Warehouse.open(spark, root)
    deals = wh.deals(["id", "category_id", "stage_id", "opportunity"])
    per = deals.groupBy("category_id", "stage_id").agg(
        F.count(F.lit(1)).alias("deals"), F.sum("opportunity").alias("amount")
    )
    stages = wh.stages().select(
        F.col("id").alias("stage_id"), F.col("category_id").alias("dict_category"),
        F.col("name").alias("stage_name"), "sort",
    )
    joined = per.join(stages, "stage_id", "full_outer")
    cat = F.when(F.col("deals").isNotNull(), F.col("category_id")).otherwise(F.col("dict_category"))
    deals_n = F.coalesce(F.col("deals"), F.lit(0)).cast("bigint")
    out = joined.select(
        cat.alias("category_id"), "stage_id", "stage_name", F.col("sort").cast("bigint"), deals_n.alias("deals"),
        F.col("amount").cast("decimal(28,2)").alias("amount"),
    )
    per_cat = Window.partitionBy("category_id")
    total = F.sum("deals").over(per_cat)
    return out.select(
        "*", F.when(total > 0, F.col("deals") / total).alias("share")
    ).orderBy("category_id", F.col("sort").asc_nulls_last(), "stage_id")


CONTRAST_FEATURES = [
    "total_activities", "calls_count", "emails_count", "meetings_count", "tasks_count", "touches_count",
    "total_call_duration", "avg_call_duration", "days_to_close",
]


def won_lost_contrast(spark: SparkSession, root: str) -> DataFrame:
    """Per feature: mean among won and among lost deals, and correlation with winning."""
    df = _deals_with_patterns(Warehouse.open(spark, root)).where(F.col("stage_semantic_id").isin(WON, LOST))
    won = (F.col("stage_semantic_id") == WON).cast("double")
    long = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in CONTRAST_FEATURES
        ])).alias("f"),
        won.alias("won"),
    ).select("f.feature", "f.value", "won").where(F.col("value").isNotNull())
    per = long.groupBy("feature").agg(
        F.avg(F.when(F.col("won") == 1.0, F.col("value"))).alias("won_mean"),
        F.avg(F.when(F.col("won") == 0.0, F.col("value"))).alias("lost_mean"),
        F.corr("value", "won").alias("correlation"),
    )
    corr = F.when(~F.isnan(F.col("correlation")), F.col("correlation"))
    per = per.select("feature", "won_mean", "lost_mean", corr.alias("correlation"))
    w = Window.orderBy(F.abs(F.col("correlation")).desc_nulls_last(), F.col("feature"))
    return per.select("*", F.row_number().over(w).cast("bigint").alias("rank")).orderBy("rank")


def deal_risk(spark: SparkSession, root: str, pause_days: int = 7, min_touches: int = 5) -> DataFrame:
    """Risk score of each open deal: the share of four warning signals that hold."""
    wh = Warehouse.open(spark, root)
    deals = wh.deals(["id", "stage_semantic_id", "date_create", "closedate"])
    acts = wh.activities(ACTIVITY_INPUT)
    pats = deal_patterns_from(deals, acts)
    silence = longest_silence_from(deals, acts, pause_days)
    open_deals = deals.where(F.col("stage_semantic_id") == OPEN).select(F.col("id").alias("deal_id"))
    df = open_deals.join(pats, "deal_id", "left").join(silence, "deal_id", "left")
    flags = {
        "long_pause": F.col("longest_silence_days") > pause_days,
        "few_touches": F.col("touches_count") < min_touches,
        "email_only": (F.col("emails_count") > 0) & (F.col("calls_count") == 0),
        "no_meeting": F.col("meetings_count") == 0,
    }
    cols = [F.coalesce(expr, F.lit(False)).alias(name) for name, expr in flags.items()]
    out = df.select("deal_id", *cols)
    score = sum(F.col(n).cast("int") for n in flags) / F.lit(float(len(flags)))
    return out.select("*", score.alias("risk_score"))


def _week(c: str) -> Column:
    """Monday of the week of a timestamp column."""
    return F.to_date(F.date_trunc("week", F.col(c)))


def weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Deals created, won and lost, and won revenue per Monday week, with weekly changes."""
    deals = Warehouse.open(spark, root).deals(["id", "date_create", "closedate", "stage_semantic_id", "opportunity"])
    created = deals.where(F.col("date_create").isNotNull()).groupBy(_week("date_create").alias("week_start")).agg(
        F.count(F.lit(1)).alias("created")
    )
    closed = deals.where(F.col("stage_semantic_id").isin(WON, LOST) & F.col("closedate").isNotNull())
    outcomes = closed.groupBy(_week("closedate").alias("week_start")).agg(
        F.count_if(F.col("stage_semantic_id") == WON).alias("won"),
        F.count_if(F.col("stage_semantic_id") == LOST).alias("lost"),
        F.sum(F.when(F.col("stage_semantic_id") == WON, F.col("opportunity"))).alias("revenue"),
    )
    counts = created.join(outcomes, "week_start", "full_outer")
    bounds = counts.agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    full = spine.join(counts, "week_start", "left")
    w = Window.orderBy("week_start")
    filled = full.select(
        "week_start",
        F.coalesce(F.col("created"), F.lit(0)).cast("bigint").alias("created"),
        F.coalesce(F.col("won"), F.lit(0)).cast("bigint").alias("won"),
        F.coalesce(F.col("lost"), F.lit(0)).cast("bigint").alias("lost"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    )
    return filled.select(
        "*",
        (F.col("created") - F.lag("created").over(w)).alias("created_change"),
        (F.col("won") - F.lag("won").over(w)).alias("won_change"),
        (F.col("revenue") - F.lag("revenue").over(w)).cast("decimal(28,2)").alias("revenue_change"),
    ).orderBy("week_start")


def predicted_close(spark: SparkSession, root: str) -> DataFrame:
    """Expected close date of each open deal from the median days to close of won deals in its pipeline.

    ``percentile`` keeps a count per distinct value, and days to close are
    bounded by the calendar span, so each pipeline's state stays small. The medians
    are stored first: knowing their size, Spark needn't shuffle the open deals.
    """
    wh = Warehouse.open(spark, root)
    deals = wh.deals(["id", "stage_semantic_id", "category_id", "date_create", "closedate"])
    pats = deal_patterns_from(deals, wh.activities(ACTIVITY_INPUT)).select("deal_id", "days_to_close")
    won = deals.where(F.col("stage_semantic_id") == WON).select(F.col("id").alias("deal_id"), "category_id")
    medians = won.join(pats, "deal_id").where(F.col("days_to_close").isNotNull()).groupBy("category_id").agg(
        F.floor(F.percentile("days_to_close", 0.5)).cast("bigint").alias("median_days")
    )
    medians = TableStore(spark, name="medians").write(medians, "median_days")
    open_deals = deals.where(F.col("stage_semantic_id") == OPEN)
    out = open_deals.join(medians, "category_id", "left")
    return out.select(
        F.col("id").alias("deal_id"),
        "median_days",
        F.date_add(F.to_date("date_create"), F.col("median_days").cast("int")).alias("predicted_close_date"),
    )


# --- completeness ---------------------------------------------------------------------------

COMPLETENESS_TABLES = {
    "companies": ("company", [c for c in COMPANY_COLUMNS]),
    "contacts": ("contact", [c for c in CONTACT_COLUMNS]),
    "deals": ("deal", [c for c in DEAL_COLUMNS]),
    "activities": ("activity", [c for c in ACTIVITY_COLUMNS]),
}


def field_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Share of non-NULL values of every column of the typed tables (no placeholders)."""
    wh = Warehouse.open(spark, root)
    out = None
    for table, (entity, cols) in COMPLETENESS_TABLES.items():
        df = wh.entity(entity, cols)
        wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in cols])
        long = wide.select(
            F.lit(table).alias("table_name"),
            F.col("_rows").alias("rows"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("f")) for c in cols])).alias("x"),
        ).select("table_name", F.col("x.c").alias("column_name"), "rows", F.col("x.f").alias("filled"))
        out = long if out is None else out.unionByName(long)
    return out.select("*", F.try_divide(F.col("filled"), F.col("rows")).cast("double").alias("share"))


# --- workload and lead sources --------------------------------------------------------------------


def manager_activity_load(spark: SparkSession, root: str) -> DataFrame:
    """Per responsible manager and Monday week: activity mix, call minutes and deals touched.

    One aggregate over the typed activities (map-side combined per manager
    and week); distinct deals are counted from (manager, week, deal) keys.
    """
    acts = Warehouse.open(spark, root).activities(
        ["type_id", "owner_type_id", "owner_id", "created", "call_duration", "responsible_id"]
    ).where(F.col("created").isNotNull())
    t = F.col("type_id")
    deal = F.when(F.col("owner_type_id") == 2, F.col("owner_id"))
    return acts.groupBy("responsible_id", _week("created").alias("week_start")).agg(
        F.count(F.lit(1)).alias("activities"),
        F.count_if(t == CALL).alias("calls"),
        F.count_if(t == EMAIL).alias("emails"),
        F.count_if(t == MEETING).alias("meetings"),
        F.count_if(t == TASK).alias("tasks"),
        (F.sum(F.when(t == CALL, F.col("call_duration"))) / F.lit(60.0)).alias("call_minutes"),
        F.count_distinct(deal).alias("deals_touched"),
    )


def lead_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per lead source: leads, converted (status semantics S), lost (F) and the conversion rate.

    The rate is 100 * converted / leads, rounded to two places; a NULL source is its own group.
    """
    leads = Warehouse.open(spark, root).leads()
    per = leads.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(F.col("status_semantic_id") == "S").alias("converted"),
        F.count_if(F.col("status_semantic_id") == "F").alias("lost"),
    )
    return per.select("source_id", "leads", "converted", "lost",
                      rate(F.col("converted"), F.col("leads"), 2).alias("conversion_rate"))
