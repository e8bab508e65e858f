"""Bring a stored warehouse up to date with newly landed rows.

Only new landings are typed and compared with the stored tables.  The rows
that win are written first, as the run's change set; every table, placeholder
and deal feature is then derived from the stored snapshot and that set, and
the next snapshot goes to a new folder.  Applying the same landings again
gives the same tables.  Dictionaries and leads are listed anew by each export
and are rebuilt from the response pages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.functions.clean import ntz_literal, order_micros
from crmlake.operators.merge import column_patch
from crmlake.operators.stubs import missing_parents, with_stubs
from crmlake.plans import sync
from crmlake.plans.entities import FULL_COLUMNS
from crmlake.plans.loads import apply_refresh, build_tables, sync_log, utc_now
from crmlake.plans.patterns import ACTIVITY_INPUT, DEAL_OWNER, PATTERN_COLUMNS, deal_patterns_from
from crmlake.plans.text import new_transcripts, patch_transcripts
from crmlake.plans.warehouse import MANAGER_REFS, TABLE_OF, FilteredWarehouse, Warehouse, placeholders
from crmlake.sources.landed import ENTITIES, MODIFIED_FIELD, RECORD_TABLES
from crmlake.sources.store import TableStore

# What happened to a row of the change set.
INSERTED, UPDATED, REPAIRED = "inserted", "updated", "repaired"

# Tables with a change set, parents first.
MERGED_TABLES = ["managers", "companies", "contacts", "deals", "activities"]

# Tables rebuilt from the response pages.
LISTED_TABLES = ["deal_categories", "deal_stages", "lead_statuses", "leads"]

# Columns of the change set that aren't part of the table; owners are those of the replaced row.
CHANGE_COLUMNS = ["change", "previous_owner_type_id", "previous_owner_id"]


def landed_since(spark: SparkSession, root: str, since: dt.datetime) -> FilteredWarehouse:
    """What landed at or after a moment (transcripts: was transcribed)."""

    def keep(df: DataFrame, _name: str) -> DataFrame:
        times = [c for c in ["landed_at", "transcribed_at"] if c in df.columns]
        return df.where(F.col(times[0]) >= ntz_literal(since)) if times else df

    return FilteredWarehouse(spark, root, keep)


def modified_within(spark: SparkSession, root: str, after_micros: int, until_micros: int) -> FilteredWarehouse:
    """Record versions modified after one instant and up to another, however late they landed."""
    fields = {RECORD_TABLES[e]: MODIFIED_FIELD[e] for e in ENTITIES}

    def keep(df: DataFrame, name: str) -> DataFrame:
        if name not in fields:
            return df
        modified = order_micros(F.col(fields[name]))
        return df.where((modified > after_micros) & (modified <= until_micros))

    return FilteredWarehouse(spark, root, keep)


def _is_stub(df: DataFrame) -> Column:
    return F.col("is_stub") if "is_stub" in df.columns else F.lit(False)


def winning_rows(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows that enter the stored table, and whether each inserts, updates or repairs a placeholder.

    A batch row loses only to a stored row modified later; at equal times
    the batch landed last.  Tables without modification times take every row.
    """
    ranked = "modified_micros" in batch.columns
    owned = "owner_id" in stored.columns
    before = stored.select(
        "id",
        _is_stub(stored).alias("_was_stub"),
        (F.col("modified_micros") if ranked else F.lit(None).cast("bigint")).alias("_modified"),
        *([F.col(c).alias(f"previous_{c}") for c in ["owner_type_id", "owner_id"]] if owned else []),
    )
    change = F.when(F.col("_was_stub").isNull(), INSERTED).when(F.col("_was_stub"), REPAIRED).otherwise(UPDATED)
    joined = batch.join(before, "id", "left").withColumn("change", change)
    if ranked:
        joined = joined.where(F.col("_modified").isNull() | (F.col("modified_micros") >= F.col("_modified")))
    return joined.drop("_was_stub", "_modified")


def replace_rows(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """The stored table with whole rows replaced or added by ``id``."""
    return stored.join(rows.select("id"), "id", "left_anti").unionByName(rows, allowMissingColumns=True)


def touched_deals(deals: DataFrame, activities: DataFrame) -> DataFrame:
    """Deals of a change set, and those that own or owned one of its activities."""
    owner = F.when(F.col("owner_type_id") == DEAL_OWNER, F.col("owner_id"))
    previous = F.when(F.col("previous_owner_type_id") == DEAL_OWNER, F.col("previous_owner_id"))
    owners = activities.select(F.explode(F.array(owner, previous)).alias("id")).where(F.col("id").isNotNull())
    return deals.select("id").unionByName(owners).distinct()


def refreshed_patterns(stored: DataFrame, deals: DataFrame, activities: DataFrame, touched: DataFrame) -> DataFrame:
    """Stored deal features with the rows of touched deals recomputed.

    Scores are kept in every row; ``calculated_at`` moves only where a feature changed.
    """
    fresh = deal_patterns_from(
        deals.join(touched, "id", "left_semi"),
        activities.join(touched.withColumnRenamed("id", "owner_id"), "owner_id", "left_semi"),
    ).select(*PATTERN_COLUMNS)
    changed = fresh.subtract(stored.select(*PATTERN_COLUMNS)).withColumn("calculated_at", F.localtimestamp())
    return apply_refresh(stored, changed)


def apply_landings(spark: SparkSession, folder: str, landed: FilteredWarehouse, target: str | None = None,
                   run_id: str = "catch-up", fill_deals: bool = False) -> TableStore:
    """Write the snapshot that follows the stored warehouse in ``folder`` once ``landed`` is applied.

    ``fill_deals`` completes deals that lack a type or pipeline from their
    detail responses.  The result can be opened like any written warehouse;
    its change sets lie below ``changes``.
    """
    started = utc_now()
    before, store = TableStore(spark, folder), TableStore(spark, target, name="catch-up")
    everything = Warehouse(spark, landed.root)

    batches = {TABLE_OF[e]: landed.entity(e, FULL_COLUMNS[e]) for e in ENTITIES} | {"managers": landed.users()}
    changes = {t: store.write(winning_rows(before.read(t), batches[t]), f"changes/{t}") for t in MERGED_TABLES}
    rows = {t: df.drop(*CHANGE_COLUMNS) for t, df in changes.items()}

    references = {
        "managers": [(rows[TABLE_OF[e]], columns) for e, columns in MANAGER_REFS.items()],
        "companies": [(rows["contacts"], "company_id"), (rows["deals"], "company_id")],
        "contacts": [(rows["deals"], "contact_id")],
    }
    for table, refs in references.items():
        real = replace_rows(before.read(table), rows[table])
        missing = placeholders(table, missing_parents(refs, real))
        store.write(with_stubs(real, missing, stubs_are_missing=True), table, sort_key="id")
    listed = build_tables(everything)
    for table in LISTED_TABLES:
        store.write(listed[table], table, sort_key="id")

    deals = replace_rows(before.read("deals"), rows["deals"])
    if fill_deals:
        filled = sync.backfill(deals.select("id", "type_id", "category_id"), sync.deal_details(everything.pages()))
        deals = column_patch(deals, filled.where("backfilled"), "id", ["type_id", "category_id"])
    deals = store.write(deals, "deals", sort_key="id")

    # A new activity may have been transcribed long ago, a stored one only since.
    # Only texts that changed meet the whole stored rows, which then needn't be shuffled for a few of them.
    stored = before.read("activities")
    texts = store.write(new_transcripts(stored, landed.table("call_transcripts")), "changes/transcripts")
    kept = stored.join(rows["activities"].select("id"), "id", "left_anti")
    activities = store.write(
        column_patch(kept, texts, "id", ["call_transcript"]).unionByName(
            patch_transcripts(rows["activities"], everything.table("call_transcripts"))),
        "activities", sort_key="id",
    )

    touched = store.write(touched_deals(changes["deals"], changes["activities"]), "changes/touched_deals")
    store.write(refreshed_patterns(before.read("deal_patterns"), deals, activities.select(*ACTIVITY_INPUT), touched),
                "deal_patterns", sort_key="deal_id")

    rejected = sync.quarantine({e: landed.table(RECORD_TABLES[e]) for e in ENTITIES})
    quarantined = before.read("quarantine")
    store.write(quarantined.unionByName(rejected.subtract(quarantined)), "quarantine")
    done = change_counts(before, store).withColumn("rows", F.col("inserted") + F.col("updated") + F.col("repaired"))
    store.write(before.read("sync_log").unionByName(sync_log(done, run_id, "incremental", started)), "sync_log")
    return store


def change_counts(before: TableStore, after: TableStore) -> DataFrame:
    """Per table: rows inserted, updated and repaired, placeholders added, and all rows afterwards."""
    out = None
    for table in MERGED_TABLES:
        old, new = before.read(table), after.read(table)
        events = after.read(f"changes/{table}").select(F.col("change").alias("event"))
        events = events.unionByName(old.where(_is_stub(old)).select(F.lit("old stub").alias("event")))
        events = events.unionByName(new.select(F.when(_is_stub(new), "stub").otherwise("real").alias("event")))

        def count(*names: str) -> Column:
            return F.count_if(F.col("event").isin(*names))

        part = events.agg(
            count(INSERTED).alias("inserted"),
            count(UPDATED).alias("updated"),
            count(REPAIRED).alias("repaired"),
            (count("stub") - count("old stub") + count(REPAIRED)).alias("stubs_added"),
            count("stub", "real").alias("rows"),
        ).select(F.lit(table).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def catch_up(spark: SparkSession, folder: str, root: str, since: dt.datetime,
             target: str | None = None) -> tuple[str, DataFrame]:
    """Apply everything landed below ``root`` from ``since`` on; the new folder and what changed per table."""
    store = apply_landings(spark, folder, landed_since(spark, root, since), target)
    return store.root, change_counts(TableStore(spark, folder), store)


def sync_window(spark: SparkSession, folder: str, root: str, as_of: dt.datetime = sync.DEFAULT_AS_OF,
                hours: int = sync.DEFAULT_HOURS, target: str | None = None) -> tuple[str, DataFrame]:
    """Apply the changes of one look-back window; the new folder and the keys inserted or updated.

    The window holds versions modified after ``as_of - hours`` and up to
    ``as_of``; a placeholder that becomes a real row counts as inserted.
    """
    end = sync.epoch_micros_of(as_of)
    window = modified_within(spark, root, end - hours * 3600 * 1_000_000, end)
    store = apply_landings(spark, folder, window, target, run_id="incremental-sync", fill_deals=True)
    out = None
    for entity in ENTITIES:
        modified = MODIFIED_FIELD[entity].lower()
        part = store.read(f"changes/{TABLE_OF[entity]}").select(
            F.lit(entity).alias("entity"),
            "id",
            F.when(F.col("change") == UPDATED, "update").otherwise("insert").alias("action"),
            F.col(modified).alias("modified_at"),
        )
        out = part if out is None else out.unionByName(part)
    return store.root, out
