"""Advice on open deals, learned from how closed ones went."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.operators.ordered import with_previous
from crmlake.plans.patterns import deal_activities
from crmlake.plans.reference_sql import _BASE, _DA
from crmlake.plans.warehouse import Warehouse

WON, LOST, OPEN = "S", "F", "P"


def next_touch(spark: SparkSession, root: str) -> DataFrame:
    """For each open deal, the kind of contact that most often led to a win after the same last contact.

    Closed deals teach, for every kind of contact and the one right before it,
    which share of the deals that took this step was won.
    """
    wh = Warehouse.open(spark, root)
    deals = wh.deals(["id", "stage_semantic_id"])
    touches = deal_activities(deals, wh.activities(["id", "owner_type_id", "owner_id", "type_id", "direction", "created", "call_duration"]))
    touches = touches.where("created is not null and type_id is not null").select("deal_id", "activity_id", "type_id", "created", "stage_semantic_id")
    order = ["created", "activity_id"]
    closed = with_previous(touches.where(F.col("stage_semantic_id").isin(WON, LOST)), "deal_id", order, ["type_id"])
    steps = closed.groupBy("deal_id", F.col("previous.type_id").alias("last_type"), F.col("type_id").alias("next_type")).agg(F.max("stage_semantic_id").alias("outcome"))
    learned = steps.groupBy("last_type", "next_type").agg(F.count("*").alias("deals"), (F.count_if(F.col("outcome") == WON) / F.count("*")).alias("win_share"))
    best = F.max_by(F.struct("next_type", "win_share", "deals"), F.struct("win_share", "deals", -F.col("next_type")))
    advice = learned.groupBy("last_type").agg(best.alias("step")).select(F.col("last_type").alias("after"), "step.*")
    last = touches.where(F.col("stage_semantic_id") == OPEN).groupBy("deal_id").agg(F.max_by("type_id", F.struct(*order)).alias("last_type"))
    still_open = deals.where(F.col("stage_semantic_id") == OPEN).select(F.col("id").alias("deal_id")).join(last, "deal_id", "left")
    found = still_open.join(advice, F.col("last_type").eqNullSafe(F.col("after")), "left")
    return found.select("deal_id", "last_type", "next_type", "win_share", F.coalesce("deals", F.lit(0)).cast("bigint").alias("deals"))


NEXT_TOUCH = f"""WITH {_BASE}, {_DA},
t AS (SELECT *, lag(type_id) OVER w AS last_type, row_number() OVER (PARTITION BY deal_id ORDER BY created DESC, activity_id DESC) AS from_last
  FROM (SELECT da.*, d.stage_semantic_id AS outcome FROM da JOIN deals d ON d.id = da.deal_id WHERE created IS NOT NULL AND da.type_id IS NOT NULL)
  WINDOW w AS (PARTITION BY deal_id ORDER BY created, activity_id)),
s AS (SELECT last_type, type_id AS next_type, count(DISTINCT deal_id) AS deals,
    count(DISTINCT CASE WHEN outcome = 'S' THEN deal_id END) / count(DISTINCT deal_id) AS win_share
  FROM t WHERE outcome IN ('S', 'F') GROUP BY ALL),
b AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY last_type ORDER BY win_share DESC, deals DESC, next_type) = 1)
SELECT d.id AS deal_id, t.type_id AS last_type, b.next_type, b.win_share, coalesce(b.deals, 0) AS deals
FROM deals d LEFT JOIN t ON t.deal_id = d.id AND from_last = 1 LEFT JOIN b ON b.last_type IS NOT DISTINCT FROM t.type_id
WHERE d.stage_semantic_id = 'P'"""
