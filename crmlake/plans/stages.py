"""Where deals spend their time and where they get lost, from their stage changes.

A deal stays in a stage from entering it until it enters a different one. Its
last stay is unfinished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlake.functions.clean import clean_id, clean_integer, epoch_micros, wall_clock
from crmlake.operators.ordered import medians, with_previous
from crmlake.operators.versions import ORDER_COL, latest_versions
from crmlake.plans.reference_sql import NORMALIZE_DEALS, _int, _ref, _ts
from crmlake.plans.warehouse import Warehouse

MICROS_PER_DAY = 86_400_000_000
WON, LOST = "S", "F"


def change_versions(records: DataFrame) -> DataFrame:
    """Every landing of a stage change (``id``, ``deal_id``, ``stage_id``, ``created``), with its version order."""
    landed = F.struct("landed_at", "run_id", "shard", "page_start", "page_pos").alias(ORDER_COL)
    rows = records.select(clean_integer("ID").alias("id"), clean_id("OWNER_ID").alias("deal_id"), F.col("STAGE_ID").alias("stage_id"), wall_clock("CREATED_TIME").alias("created"), landed)
    return rows.where("id is not null")


def stage_changes(records: DataFrame) -> DataFrame:
    """Stage changes of deals, each once however often it landed."""
    return latest_versions(change_versions(records), "id").where("deal_id is not null and created is not null")


def entries(changes: DataFrame) -> DataFrame:
    """The changes that start a stay: all but those into the stage where the deal already is."""
    moved = with_previous(changes, "deal_id", ["created", "id"], ["stage_id"])
    return moved.where(F.col("previous").isNull() | ~F.col("previous.stage_id").eqNullSafe(F.col("stage_id"))).drop("previous")


def stays(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Finished stays (``deal_id``, ``stage_id``, ``micros``, ``left``) and each deal's last, unfinished one.

    ``left`` orders a deal's finished stays.
    """
    order = ["created", "id"]
    linked = with_previous(entries(changes), "deal_id", order, ["stage_id", "created"]).where("previous is not null")
    micros = epoch_micros(F.col("created")) - epoch_micros(F.col("previous.created"))
    finished = linked.select("deal_id", F.col("previous.stage_id").alias("stage_id"), micros.alias("micros"), F.struct(*order).alias("left"))
    last = changes.groupBy("deal_id").agg(F.max_by("stage_id", F.struct(*order)).alias("stage_id"))
    return finished, last


def stage_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Per stage: how many days deals spent there in all, on average and in the median, and how many still are."""
    finished, last = stays(stage_changes(Warehouse(spark, root).table("deal_stage_records")))
    spent = finished.groupBy("deal_id", "stage_id").agg(F.sum("micros").alias("micros"))
    days = F.avg(F.col("micros") / MICROS_PER_DAY).alias("avg_days")
    per_stage = spent.groupBy("stage_id").agg(F.count("*").alias("deals"), days)
    middle = medians(spent, "stage_id", "micros", MICROS_PER_DAY).select("stage_id", (F.col("median") / MICROS_PER_DAY).alias("median_days"))
    now = last.groupBy("stage_id").agg(F.count("*").alias("still_in"))
    joined = per_stage.join(middle, "stage_id").join(now, "stage_id", "full_outer")
    zero = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("deals", "still_in")}
    return joined.withColumns(zero).select("stage_id", "deals", "avg_days", "median_days", "still_in")


def funnel_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per stage: how many of the deals that reached it were won or lost, and how many were lost from there."""
    wh = Warehouse(spark, root)
    deals = wh.deals(["id", "stage_semantic_id"]).select(F.col("id").alias("deal_id"), "stage_semantic_id")
    changes = stage_changes(wh.table("deal_stage_records"))
    finished, _ = stays(changes)
    before_last = finished.groupBy("deal_id").agg(F.max_by("stage_id", "left").alias("lost_stage"))
    # A deal's stages meet its outcome once each; the stage it left last is marked among them.
    reached = changes.groupBy("deal_id", "stage_id").agg(F.count("*").alias("n")).drop("n")
    outcome = deals.join(before_last, "deal_id", "left")
    rows = reached.join(outcome, "deal_id")
    won, lost = F.col("stage_semantic_id") == WON, F.col("stage_semantic_id") == LOST
    per_stage = rows.groupBy("stage_id").agg(
        F.count("*").alias("entered"), F.count_if(won).alias("won"), F.count_if(lost).alias("lost"),
        F.count_if(lost & (F.col("lost_stage") == F.col("stage_id"))).alias("lost_from"),
    )
    rate = F.try_divide(F.lit(100.0) * F.col("won"), F.col("won") + F.col("lost"))
    return per_stage.select("stage_id", "entered", "won", "lost", rate.alias("win_rate"), "lost_from")


def month_end_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Deals and amount that stood open in each stage at the end of every month.

    Each change moves its deal from one stage's running total to another's, so the
    months in between cost nothing.
    """
    wh = Warehouse(spark, root)
    deals = wh.deals(["id", "opportunity"]).select(F.col("id").alias("deal_id"), "opportunity")
    changes = stage_changes(wh.table("deal_stage_records")).join(deals, "deal_id")
    moved = with_previous(changes, "deal_id", ["created", "id"], ["stage_id"])
    # The end of a month comes after all its changes, except one at the very moment, which is the next month's.
    month = F.trunc("created", "month").alias("month")
    steps = F.explode(F.array(F.struct("stage_id", F.lit(1).alias("n")), F.struct(F.col("previous.stage_id").alias("stage_id"), F.lit(-1).alias("n")))).alias("step")
    steps = moved.select(month, "opportunity", steps).select("month", "step.*", "opportunity").where("stage_id is not null")
    amount = (F.col("n") * F.col("opportunity")).cast("decimal(28,2)")
    totals = {"deals": F.sum("n"), "amount": F.sum(F.coalesce(amount, F.lit(0))), "priced": F.sum(F.when(F.col("opportunity").isNotNull(), F.col("n")).otherwise(0))}
    monthly = steps.groupBy("stage_id", "month").agg(*(total.alias(name) for name, total in totals.items()))
    per_stage = Window.partitionBy("stage_id").orderBy("month")
    last = F.max("month").over(Window.partitionBy())  # a row per stage and month
    until = F.coalesce(F.add_months(F.lead("month").over(per_stage), -1), last)
    standing = monthly.select("stage_id", "month", until.alias("until"), *(F.sum(c).over(per_stage).alias(c) for c in totals))
    closed = wh.stages().where(F.col("semantics").isin(WON, LOST)).select(F.col("id").alias("stage_id")).distinct()
    rows = standing.where("deals > 0").join(closed, "stage_id", "left_anti")
    months = F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("month")
    return rows.select(months, "stage_id", "deals", F.when(F.col("priced") > 0, F.col("amount")).cast("decimal(28,2)").alias("amount"))


_STAYS = f"""changes AS (
  SELECT * FROM (SELECT {_int('ID')} AS id, {_ref('OWNER_ID')} AS deal_id, STAGE_ID AS stage_id, {_ts('CREATED_TIME')} AS created,
      row_number() OVER (PARTITION BY {_int('ID')} ORDER BY landed_at DESC, run_id DESC, shard DESC, page_start DESC, page_pos DESC) AS rn
    FROM deal_stage_records WHERE {_int('ID')} IS NOT NULL)
  WHERE rn = 1 AND deal_id IS NOT NULL AND created IS NOT NULL),
entered AS (SELECT * FROM (SELECT *, lag(stage_id) OVER (PARTITION BY deal_id ORDER BY created, id) AS before FROM changes)
  WHERE before IS NULL OR before <> stage_id),
stays AS (SELECT deal_id, stage_id, created, id, lead(created) OVER w AS until,
    row_number() OVER (PARTITION BY deal_id ORDER BY created DESC, id DESC) AS from_last
  FROM entered WINDOW w AS (PARTITION BY deal_id ORDER BY created, id))"""

STAGE_VELOCITY = f"""WITH {_STAYS},
spent AS (SELECT deal_id, stage_id, sum(epoch_us(until) - epoch_us(created)) / 86400e6 AS days FROM stays
  WHERE until IS NOT NULL GROUP BY ALL)
SELECT stage_id, count(s.deal_id) AS deals, avg(days) AS avg_days, median(days) AS median_days,
  (SELECT count(*) FROM stays x WHERE x.until IS NULL AND x.stage_id = a.stage_id) AS still_in
FROM (SELECT DISTINCT stage_id FROM stays) a LEFT JOIN spent s USING (stage_id) GROUP BY stage_id"""

FUNNEL_CONVERSION = f"""WITH deals AS ({NORMALIZE_DEALS}), {_STAYS},
reached AS (SELECT s.stage_id, s.deal_id, any_value(d.stage_semantic_id) AS outcome, bool_or(from_last = 2) AS left_last
  FROM stays s JOIN deals d ON d.id = s.deal_id GROUP BY ALL)
SELECT stage_id, count(*) AS entered, count(*) FILTER (outcome = 'S') AS won, count(*) FILTER (outcome = 'F') AS lost,
  100.0::DOUBLE * count(*) FILTER (outcome = 'S') / nullif(count(*) FILTER (outcome IN ('S', 'F')), 0) AS win_rate,
  count(*) FILTER (outcome = 'F' AND left_last) AS lost_from
FROM reached GROUP BY stage_id"""
