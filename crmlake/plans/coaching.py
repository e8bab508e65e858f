"""What sets a manager's deals apart from won ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlake.plans.patterns import ACTIVITY_INPUT, deal_patterns_from, first_contact_from, longest_silence_from
from crmlake.plans.reference_sql import FIRST_CONTACT, LONGEST_SILENCE, _BASE, _DA, _PATTERNS
from crmlake.plans.warehouse import Warehouse
from crmlake.session import saved

WON, LOST = "S", "F"
HABITS = ["touches_count", "calls_count", "meetings_count", "avg_call_duration", "first_contact_seconds", "longest_silence_days"]


def habit_gaps(features: DataFrame) -> DataFrame:
    """Each manager's habits against those in won deals, the most harmful difference first.

    ``features`` has one row per closed deal: ``manager_id``, ``won`` and the columns
    named in ``HABITS``. A gap counts standard deviations between the manager's mean
    and that of won deals; it is positive on the side where lost deals are.
    """
    habit = F.explode(F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in HABITS)))
    rows = features.select("manager_id", "won", habit.alias("habit")).select("manager_id", "won", "habit.*")
    everyone = rows.groupBy("feature").agg(
        F.avg(F.when(F.col("won"), F.col("value"))).alias("won_mean"),
        F.avg(F.when(~F.col("won"), F.col("value"))).alias("lost_mean"),
        F.stddev_pop("value").alias("spread"),
    )
    own = rows.groupBy("manager_id", "feature").agg(F.avg("value").alias("own_mean"))
    towards_lost = F.signum(F.col("lost_mean") - F.col("won_mean"))
    gap = F.when(towards_lost != 0, F.try_divide((F.col("own_mean") - F.col("won_mean")) * towards_lost, F.col("spread")))
    compared = own.join(F.broadcast(everyone), "feature").withColumn("gap", gap)  # one row per habit
    order = Window.partitionBy("manager_id").orderBy(F.col("gap").desc_nulls_last(), "feature")
    return compared.select("manager_id", "feature", "own_mean", "won_mean", "lost_mean", "gap", F.row_number().over(order).cast("bigint").alias("rank"))


def manager_coaching(spark: SparkSession, root: str) -> DataFrame:
    """Per manager: which habits set their closed deals apart from won ones."""
    wh = Warehouse.open(spark, root)
    closed = F.col("stage_semantic_id").isin(WON, LOST) & F.col("assigned_by_id").isNotNull()
    deals = saved(wh.deals(["id", "stage_semantic_id", "assigned_by_id", "date_create", "closedate"]).where(closed))
    activities = saved(wh.activities(ACTIVITY_INPUT))  # typed once for three sets of features
    features = deals.select(F.col("id").alias("deal_id"), F.col("assigned_by_id").alias("manager_id"), (F.col("stage_semantic_id") == WON).alias("won"))
    for found in (deal_patterns_from, first_contact_from, longest_silence_from):
        features = features.join(found(deals, activities), "deal_id")
    return habit_gaps(saved(features.select("manager_id", "won", *HABITS)))


MANAGER_COACHING = f"""WITH {_BASE}, {_DA}, {_PATTERNS},
f AS (SELECT d.assigned_by_id AS manager_id, d.stage_semantic_id = 'S' AS won, {', '.join(f'{c}::DOUBLE AS {c}' for c in HABITS)}
  FROM deals d JOIN p ON p.deal_id = d.id JOIN ({FIRST_CONTACT}) c ON c.deal_id = d.id JOIN ({LONGEST_SILENCE}) s ON s.deal_id = d.id
  WHERE d.stage_semantic_id IN ('S', 'F') AND d.assigned_by_id IS NOT NULL),
r AS ({' UNION ALL '.join(f"SELECT manager_id, won, '{c}' AS feature, {c} AS value FROM f" for c in HABITS)}),
e AS (SELECT feature, avg(value) FILTER (won) AS won_mean, avg(value) FILTER (NOT won) AS lost_mean, stddev_pop(value) AS spread FROM r GROUP BY feature),
g AS (SELECT manager_id, feature, avg(value) AS own_mean, any_value(won_mean) AS won_mean, any_value(lost_mean) AS lost_mean,
    CASE WHEN any_value(lost_mean) > any_value(won_mean) THEN avg(value) - any_value(won_mean)
         WHEN any_value(lost_mean) < any_value(won_mean) THEN any_value(won_mean) - avg(value) END / nullif(any_value(spread), 0) AS gap
  FROM r JOIN e USING (feature) GROUP BY manager_id, feature)
SELECT *, row_number() OVER (PARTITION BY manager_id ORDER BY gap DESC NULLS LAST, feature) AS rank FROM g"""
