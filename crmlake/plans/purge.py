"""Removing deals from a stored warehouse once the source no longer has them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.functions.clean import clean_integer
from crmlake.operators.merge import cascade_delete
from crmlake.plans.patterns import deal_owned
from crmlake.sources.pages import ENVELOPE, distinct_pages
from crmlake.sources.store import TableStore

NOT_FOUND = "NOT_FOUND"


def gone_deals(pages: DataFrame, deal_records: DataFrame) -> DataFrame:
    """Deals whose latest detail page says that they don't exist (``deal_id``, ``gone_at``).

    A deal that was listed again after that page is back. Other errors say nothing.
    """
    details = distinct_pages(pages.where(F.col("entity") == "deal_detail"))
    deal_id = clean_integer(F.get_json_object("params", "$.id")).alias("deal_id")
    error = F.from_json("body", ENVELOPE).getField("error")
    rows = details.select(deal_id, "landed_at", F.struct("landed_at", "run_id", "shard", "page_start", "params").alias("at"), error.alias("error")).where("deal_id is not null")
    latest = rows.groupBy("deal_id").agg(F.max_by(F.struct("error", "landed_at"), "at").alias("page"))
    gone = latest.where(F.col("page.error") == NOT_FOUND).select("deal_id", F.col("page.landed_at").alias("gone_at"))
    listed = deal_records.groupBy(clean_integer("ID").alias("deal_id")).agg(F.max("landed_at").alias("listed_at"))
    back = gone.join(listed, "deal_id").where("listed_at > gone_at")
    return gone.join(back, "deal_id", "left_anti")


def purge(before: TableStore, gone: DataFrame, target: str | None = None) -> tuple[TableStore, DataFrame]:
    """Remove deals (``deal_id``, ``gone_at``) and their feature rows; the next state of the warehouse, and what went.

    Only the two tables are written, to a new folder; the others, activities among
    them, are read where they were. Deals that aren't stored, or were removed
    before, are left out, so a second run removes nothing.
    """
    after = TableStore(before.spark, target, name="purged", base=before)
    stored = before.read("deals").select(F.col("id").alias("deal_id"))
    owned = deal_owned(before.read("activities").select("owner_type_id", "owner_id"))
    kept = owned.join(gone.select("deal_id"), "deal_id", "left_semi").groupBy("deal_id").agg(F.count("*").alias("activities_kept"))
    report = gone.join(stored, "deal_id", "left_semi").join(kept, "deal_id", "left")
    report = after.write(report.select("deal_id", F.col("gone_at").cast("timestamp_ntz").alias("gone_at"), F.coalesce("activities_kept", F.lit(0)).alias("activities_kept")), "purged_deals")
    deals, patterns = cascade_delete(before.read("deals"), before.read("deal_patterns"), report.select("deal_id"))
    after.write(deals, "deals", sort_key="id")
    after.write(patterns, "deal_patterns", sort_key="deal_id")
    return after, report
