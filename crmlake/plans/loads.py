"""Warehouse loads: full sync, feature refreshes, deletes and exports.

Loads write snapshots through :class:`crmlake.sources.store.TableStore`
below the shared checkpoint folder.  Parents are written before children
(managers, dictionaries, companies, contacts, leads, deals, activities),
so every written reference resolves.  Tables are pure functions of the
landed rows, so rerunning a load writes identical tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.functions.clean import instant_micros, ntz_literal, order_micros
from crmlake.operators.merge import cascade_delete as drop_with_children
from crmlake.operators.merge import column_patch
from crmlake.plans import sync
from crmlake.plans.dictionaries import lead_statuses
from crmlake.plans.entities import FULL_COLUMNS
from crmlake.plans.patterns import ACTIVITY_INPUT, DEAL_OWNER, PATTERN_COLUMNS, deal_patterns_from
from crmlake.plans.reports import ANALYTICS_COLUMNS, deals_analytics_from, top_managers_from
from crmlake.plans.text import patch_transcripts
from crmlake.plans.warehouse import TABLE_OF, FilteredWarehouse, Warehouse
from crmlake.sources.landed import ENTITIES, MODIFIED_FIELD, RECORD_TABLES, read_records
from crmlake.sources.store import TableStore

# Written tables in load order: parents first.
LOAD_ORDER = ["managers", "deal_categories", "deal_stages", "lead_statuses", "companies", "contacts", "leads",
              "deals", "activities"]

SCORE_COLUMNS = ["sentiment_score", "positive_ratio", "win_probability", "risk_score", "calculated_at"]


def _counts(store: TableStore, tables: list[str]) -> DataFrame:
    out = None
    for name in tables:
        df = store.read(name)
        stub = F.col("is_stub") if "is_stub" in df.columns else F.lit(False)
        part = df.agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.coalesce(stub, F.lit(False))).alias("stubs")
        ).select(F.lit(name).alias("table_name"), "rows", "stubs")
        out = part if out is None else out.unionByName(part)
    return out


def build_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """The nine warehouse tables (with placeholders) of a warehouse, lazily."""
    pages = wh.pages()
    return {
        "managers": wh.managers(),
        "deal_categories": wh.categories(),
        "deal_stages": wh.stages(),
        "lead_statuses": lead_statuses(pages),
        "companies": wh.companies_with_stubs(FULL_COLUMNS["company"]),
        "contacts": wh.contacts_with_stubs(FULL_COLUMNS["contact"]),
        "leads": wh.leads(),
        "deals": wh.deals(FULL_COLUMNS["deal"]),
        "activities": patch_transcripts(wh.activities(FULL_COLUMNS["activity"]), wh.table("call_transcripts")),
    }


def sync_log(counts: DataFrame, run_id: str, sync_type: str, started: dt.datetime) -> DataFrame:
    """One log row per entity table of a finished run; ``counts`` has (table_name, rows)."""
    return counts.where(F.col("table_name").isin(list(TABLE_OF.values()))).select(
        F.lit(run_id).alias("id"),
        F.lit(sync_type).alias("sync_type"),
        F.col("table_name").alias("entity_type"),
        ntz_literal(started).alias("started_at"),
        F.localtimestamp().alias("finished_at"),
        F.lit("completed").alias("status"),
        F.col("rows").alias("records_processed"),
    )


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def scored_patterns(features: DataFrame) -> DataFrame:
    """Feature rows as stored: with empty score columns and the time of calculation."""
    return features.select(*PATTERN_COLUMNS).withColumns(
        {c: F.lit(None).cast("double") for c in SCORE_COLUMNS[:-1]}
    ).withColumn("calculated_at", F.localtimestamp())


def write_warehouse(wh: Warehouse, store: TableStore, run_id: str, sync_type: str) -> DataFrame:
    """Write the tables in load order, deal features, the quarantine and one log row per entity."""
    started = utc_now()
    tables = build_tables(wh)
    for name in LOAD_ORDER:
        store.write(tables[name], name, sort_key="id")
    features = deal_patterns_from(store.read("deals"), store.read("activities").select(*ACTIVITY_INPUT))
    store.write(scored_patterns(features), "deal_patterns", sort_key="deal_id")
    store.write(sync.quarantine({e: wh.table(RECORD_TABLES[e]) for e in ENTITIES}), "quarantine")
    counts = _counts(store, LOAD_ORDER)
    store.write(sync_log(counts, run_id, sync_type, started), "sync_log")
    return counts


def load_warehouse(spark: SparkSession, root: str, target: str | None = None,
                   run_id: str = "full-sync") -> tuple[str, DataFrame]:
    """Write the warehouse of the landed rows below ``root``; its folder and per-table counts.

    The folder can be passed as ``root`` to the report, feature and
    integrity jobs, which then read the written tables.
    """
    store = TableStore(spark, target, name="full-sync")
    counts = write_warehouse(Warehouse(spark, root), store, run_id, "full")
    return store.root, counts


def full_sync(spark: SparkSession, root: str, run_id: str = "full-sync") -> DataFrame:
    """Build every warehouse table from all landed rows; row and placeholder counts per table."""
    return load_warehouse(spark, root, run_id=run_id)[1]


# --- earlier states --------------------------------------------------------------------------


def as_of_warehouse(spark: SparkSession, root: str, as_of_micros: int) -> FilteredWarehouse:
    """The warehouse of record versions modified at or before an instant; pages aren't filtered.

    A version whose modification time can't be read counts as the oldest.
    """
    fields = {RECORD_TABLES[e]: MODIFIED_FIELD[e] for e in ENTITIES}

    def keep(df: DataFrame, name: str) -> DataFrame:
        if name in fields:
            return df.where(order_micros(F.col(fields[name])) <= as_of_micros)
        return df

    return FilteredWarehouse(spark, root, keep)


# --- deal features -------------------------------------------------------------------------


def affected_deals(spark: SparkSession, root: str, cutoff_micros: int) -> DataFrame:
    """Deals touched after the cutoff: changed deals and old and new owners of changed activities."""
    deals = read_records(spark, root, "deal")
    changed_deals = deals.where(instant_micros(F.col("DATE_MODIFY")) > cutoff_micros).select(
        sync.record_id().alias("deal_id")
    )
    acts = read_records(spark, root, "activity")
    act_instant = instant_micros(F.col("LAST_UPDATED"))
    changed_acts = acts.where(act_instant > cutoff_micros).select(sync.record_id().alias("id")).distinct()
    wh = Warehouse(spark, root)
    current = wh.activities(["id", "owner_type_id", "owner_id"])
    before = as_of_warehouse(spark, root, cutoff_micros).activities(["id", "owner_type_id", "owner_id"])
    owners = None
    for state in (current, before):
        part = state.join(changed_acts, "id", "left_semi").where(F.col("owner_type_id") == DEAL_OWNER).select(
            F.col("owner_id").alias("deal_id")
        )
        owners = part if owners is None else owners.unionByName(part)
    ids = changed_deals.unionByName(owners).where(F.col("deal_id").isNotNull()).distinct()
    return ids.join(wh.deals(["id"]).select(F.col("id").alias("deal_id")), "deal_id", "left_semi")


def refresh_patterns_for(spark: SparkSession, root: str, cutoff_micros: int) -> DataFrame:
    """Feature rows recomputed for affected deals only (equal to a full recomputation for them)."""
    wh = Warehouse(spark, root)
    affected = affected_deals(spark, root, cutoff_micros)
    deals = wh.deals(["id", "date_create", "closedate"]).join(
        affected.select(F.col("deal_id").alias("id")), "id", "left_semi"
    )
    acts = wh.activities(ACTIVITY_INPUT).join(
        affected.select(F.col("deal_id").alias("owner_id")), "owner_id", "left_semi"
    )
    return deal_patterns_from(deals, acts)


def apply_refresh(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Overwrite the feature columns of refreshed deals; keep scores of every row."""
    feature_cols = [c for c in fresh.columns if c != "deal_id" and c in stored.columns]
    return column_patch(stored, fresh, "deal_id", feature_cols, insert=True)


def refresh_patterns(spark: SparkSession, root: str,
                     cutoff: dt.datetime = sync.DEFAULT_AS_OF) -> DataFrame:
    """Deal features recomputed only for deals touched by changes after ``cutoff``."""
    fresh = refresh_patterns_for(spark, root, sync.epoch_micros_of(cutoff))
    return fresh.select("deal_id", "total_activities", "calls_count", "touches_count", "last_activity_date",
                        "days_to_close")


def analytics_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild deal features, the deal analytics view and the manager ranking; their row counts."""
    wh = Warehouse(spark, root)
    store = TableStore(spark, name="analytics")
    deals = wh.deals(["id", "title", "stage_semantic_id", "opportunity", "assigned_by_id", "category_id",
                      "date_create", "closedate", "company_id", "contact_id"])
    patterns = store.write(scored_patterns(deal_patterns_from(deals, wh.activities(ACTIVITY_INPUT))),
                           "deal_patterns", sort_key="deal_id")
    with_feats = deals.join(patterns.withColumnRenamed("deal_id", "id"), "id", "left")
    store.write(deals_analytics_from(wh).select(*ANALYTICS_COLUMNS), "deals_analytics", sort_key="id")
    store.write(top_managers_from(wh.managers(), with_feats), "top_managers", sort_key="id")
    out = None
    for name in ["deal_patterns", "deals_analytics", "top_managers"]:
        part = store.read(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


# --- deletes and exports -----------------------------------------------------------------------

# Default retention rule of the purge job: lost deals closed before this day.
PURGE_LOST_BEFORE = dt.datetime(2022, 1, 1)


def cascade_delete(spark: SparkSession, root: str, closed_before: dt.datetime = PURGE_LOST_BEFORE,
                   ids: DataFrame | None = None) -> DataFrame:
    """Delete the deals in ``ids``, or else lost ones closed before a day, with their feature rows; activities stay.

    The deals and deal_patterns that remain are written. Returns rows before and
    after per table (deals, deal_patterns, activities).
    """
    wh = Warehouse(spark, root)
    deals = wh.deals(["id", "stage_semantic_id", "date_create", "closedate"])
    patterns = deal_patterns_from(deals, wh.activities(ACTIVITY_INPUT))
    doomed = deals.where((F.col("stage_semantic_id") == "F") & (F.col("closedate") < ntz_literal(closed_before)))
    kept_deals, kept_patterns = drop_with_children(deals, patterns, doomed.select("id") if ids is None else ids)
    store = TableStore(spark, name="deleted")
    kept_deals = store.write(wh.deals(FULL_COLUMNS["deal"]).join(kept_deals.select("id"), "id", "left_semi"), "deals", sort_key="id")
    kept_patterns = store.write(scored_patterns(kept_patterns), "deal_patterns", sort_key="deal_id")
    acts = wh.activities(["id"])
    befores, afters = None, None
    for name, before, after in [("deals", deals, kept_deals), ("deal_patterns", patterns, kept_patterns),
                                ("activities", acts, acts)]:
        b = before.agg(F.count(F.lit(1)).alias("rows_before")).select(F.lit(name).alias("table_name"), "rows_before")
        a = after.agg(F.count(F.lit(1)).alias("rows_after")).select(F.lit(name).alias("table_name"), "rows_after")
        befores = b if befores is None else befores.unionByName(b)
        afters = a if afters is None else afters.unionByName(a)
    return befores.join(afters, "table_name")


SAMPLE_COLUMNS = ["outcome", "id", "title", "opportunity", "total_activities", "calls_count", "emails_count",
                  "touches_count", "days_to_close", "manager_name"]


def outcome_samples(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Up to ``n`` won and ``n`` lost deals with features, lowest ids first, exported as JSON."""
    analytics = deals_analytics_from(Warehouse(spark, root))
    parts = []
    for stage, outcome in [("S", "won"), ("F", "lost")]:
        parts.append(analytics.where(F.col("stage_semantic_id") == stage).orderBy("id").limit(n)
                     .withColumn("outcome", F.lit(outcome)))
    sample = parts[0].unionByName(parts[1]).select(*SAMPLE_COLUMNS)
    store = TableStore(spark, name="outcome-samples")
    sample.coalesce(1).write.json(store.path("samples"))
    return spark.read.schema(sample.schema).json(store.path("samples"))
