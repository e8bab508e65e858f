"""What open deals are expected to bring in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.plans.reference_sql import NORMALIZE_DEALS, PREDICTED_CLOSE
from crmlake.plans.reports import OPEN, predicted_close
from crmlake.plans.stages import FUNNEL_CONVERSION, funnel_conversion
from crmlake.plans.warehouse import Warehouse


def revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Amount of open deals per expected month of closing and currency, also weighted by how often deals in their stage are won.

    Deals are added up per stage first, so that only a row per month, currency and
    stage meets the win rates.
    """
    deals = Warehouse.open(spark, root).deals(["id", "stage_semantic_id", "stage_id", "currency_id", "opportunity"])
    deals = deals.where(F.col("stage_semantic_id") == OPEN).withColumnRenamed("id", "deal_id")
    month = F.trunc("predicted_close_date", "month").alias("month")
    expected = deals.join(predicted_close(spark, root).select("deal_id", month), "deal_id", "left")
    per_stage = expected.groupBy("month", "currency_id", "stage_id").agg(F.count("*").alias("deals"), F.coalesce(F.sum("opportunity"), F.lit(0)).alias("amount"))
    rated = per_stage.join(funnel_conversion(spark, root).select("stage_id", "win_rate"), "stage_id", "left")
    weighted = F.col("amount").cast("double") * F.coalesce("win_rate", F.lit(0.0)) / 100
    return rated.groupBy("month", "currency_id").agg(
        F.sum("deals").alias("deals"), F.sum("amount").cast("decimal(28,2)").alias("amount"), F.sum(weighted).alias("expected_amount"))


REVENUE_FORECAST = f"""WITH d AS ({NORMALIZE_DEALS}), p AS ({PREDICTED_CLOSE}), f AS ({FUNNEL_CONVERSION})
SELECT CAST(date_trunc('month', p.predicted_close_date) AS DATE) AS month, d.currency_id, count(*) AS deals,
  sum(coalesce(d.opportunity, 0)) AS amount, sum(coalesce(CAST(d.opportunity AS DOUBLE) * f.win_rate / 100, 0)) AS expected_amount
FROM d LEFT JOIN p ON p.deal_id = d.id LEFT JOIN f ON f.stage_id = d.stage_id
WHERE d.stage_semantic_id = 'P' GROUP BY ALL"""
