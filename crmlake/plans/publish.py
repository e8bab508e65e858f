"""Writing single warehouse tables: each job stores its table in full and returns the columns that readers ask for."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.plans import patterns, reports, sync
from crmlake.plans.catch_up import replace_rows
from crmlake.plans.entities import FULL_COLUMNS, SPECS
from crmlake.plans.integrity import DIMENSIONS, placeholder_uses
from crmlake.plans.loads import apply_refresh, refresh_patterns_for, scored_patterns
from crmlake.plans.warehouse import TABLE_OF, Warehouse
from crmlake.sources.store import TableStore

REFRESHED_COLUMNS = ["deal_id", "total_activities", "calls_count", "touches_count", "last_activity_date", "days_to_close"]
#: Columns that a stored table has although no export fills them, and what stands there.
ABSENT_COLUMNS = {
    "deal": {"created_at": F.localtimestamp, "updated_at": F.localtimestamp, "is_stub": lambda: F.lit(False)},
    "activity": {"created_at": F.localtimestamp, "updated_at": F.localtimestamp, "transcript": lambda: F.lit(None).cast("string")},
}


def with_defaults(rows: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """The rows with every absent column added at its default; columns that exist stay, nulls included."""
    return rows.withColumns({name: value for name, value in defaults.items() if name not in rows.columns})


def _typed(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Store an entity's table with each row's source record as ``raw_data``; its published columns."""
    rows = Warehouse(spark, root).entity(entity, FULL_COLUMNS[entity])
    return TableStore(spark, name=TABLE_OF[entity]).write(rows, TABLE_OF[entity]).select(SPECS[entity][1])


def deals(spark: SparkSession, root: str) -> DataFrame:
    """The stored deals table: one row per deal in its latest version."""
    return _typed(spark, root, "deal")


def activities(spark: SparkSession, root: str) -> DataFrame:
    """The stored activities table: one row per activity in its latest version."""
    return _typed(spark, root, "activity")


def deal_patterns(spark: SparkSession, root: str) -> DataFrame:
    """The stored features of every deal; score columns are there to be filled later."""
    rows = scored_patterns(patterns.deal_patterns(spark, root))
    return TableStore(spark, name="patterns").write(rows, "deal_patterns").select(patterns.PATTERN_COLUMNS)


def top_managers(spark: SparkSession, root: str) -> DataFrame:
    """The stored ranking of managers."""
    return TableStore(spark, name="ranking").write(reports.top_managers(spark, root), "top_managers")


def run_log(spark: SparkSession, root: str) -> DataFrame:
    """The stored log of export runs, one row per run and entity."""
    return TableStore(spark, name="run-log").write(sync.run_ledger(spark, root), "sync_log")


def conforming_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store deals and activities that have all required fields, absent columns at their defaults; the others' quarantine."""
    wh, store = Warehouse(spark, root), TableStore(spark, name="conform")
    for entity, defaults in ABSENT_COLUMNS.items():
        complete = wh.entity(entity, FULL_COLUMNS[entity]).dropna(subset=sync.REQUIRED[entity])
        store.write(with_defaults(complete, {name: value() for name, value in defaults.items()}), TABLE_OF[entity])
    return store.write(sync.table_conform(spark, root), "quarantine")


def refresh_stored_patterns(before: TableStore, root: str, cutoff: dt.datetime = sync.DEFAULT_AS_OF, target: str | None = None) -> tuple[TableStore, DataFrame]:
    """Replace the stored features of deals touched after ``cutoff``; the next state, and those rows.

    Scores stay in every row, and ``calculated_at`` in those of other deals.
    """
    after = TableStore(before.spark, target, name="refreshed", base=before)
    fresh = refresh_patterns_for(before.spark, root, sync.epoch_micros_of(cutoff)).select(patterns.PATTERN_COLUMNS)
    fresh = after.write(fresh.withColumn("calculated_at", F.localtimestamp()), "refreshed_patterns")
    after.write(apply_refresh(before.read("deal_patterns"), fresh), "deal_patterns", sort_key="deal_id")
    return after, fresh.select(REFRESHED_COLUMNS)


def repair_placeholders(before: TableStore, wh: Warehouse, target: str | None = None) -> tuple[TableStore, DataFrame]:
    """Put real rows that have arrived in the place of stored placeholders; the next state, and every placeholder's uses.

    Other rows of the three tables stay as they were stored.
    """
    after = TableStore(before.spark, target, name="repaired", base=before)
    arrived = {"manager": wh.users(), "company": wh.companies(FULL_COLUMNS["company"]), "contact": wh.contacts(FULL_COLUMNS["contact"])}
    stubs, real = {}, {}
    for dimension, table in DIMENSIONS.items():
        stored = before.read(table)
        stubs[dimension] = stored.where("is_stub").select("id")
        rows = arrived[dimension].join(stubs[dimension], "id", "left_semi").withColumn("is_stub", F.lit(False))
        real[dimension] = after.write(replace_rows(stored, rows), table, sort_key="id").where("not is_stub")
    return after, placeholder_uses(wh, stubs, real)
