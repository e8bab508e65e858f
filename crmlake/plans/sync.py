"""Export runs: change windows, run logs, replays, backfills and quality checks.

The landed tables are the change feed: every export run re-lists the
records changed in its look-back window.  Version order is the
modification instant (offset applied, no offset meaning the portal zone),
then landing time.  Every job here is a grouped aggregate or a join on
the record key; none loops over runs or ids on the Spark driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlake.functions.clean import (
    clean_amount,
    clean_date,
    clean_integer,
    instant_micros,
    is_present,
    maybe_after,
    ntz_literal,
    order_micros,
    wall_clock,
)
from crmlake.operators.versions import ORDER_COL, landing_order, latest_versions
from crmlake.plans.entities import DEAL_COLUMNS, entity_columns, normalize, versioned
from crmlake.sources.landed import ENTITIES, MODIFIED_FIELD, read_records, read_table
from crmlake.sources.pages import ENVELOPE, distinct_pages, read_pages

# Offset of the portal's wall-clock times, used to read parameters given as local time.
PORTAL_OFFSET = dt.timezone(dt.timedelta(hours=3))

# Look-back window of an incremental export.
DEFAULT_HOURS = 24

# Default moment of the incremental job and the change queries: 2025-12-15 00:00 portal time.
DEFAULT_AS_OF = dt.datetime(2025, 12, 15, 0, 0, tzinfo=PORTAL_OFFSET)


def epoch_micros_of(moment: dt.datetime) -> int:
    """Epoch microseconds of an aware datetime (naive means portal time)."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=PORTAL_OFFSET)
    delta = moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def record_id(c: str = "ID") -> Column:
    return clean_integer(c)


# --- change windows ----------------------------------------------------------------------


def changes_after(records: DataFrame, entity: str, cutoff_micros: int, until_micros: int | None = None) -> DataFrame:
    """Ids with a version modified strictly after the cutoff (and at or before ``until``).

    ``modified_at`` is the wall-clock time of the latest such version.
    """
    mod = F.col(MODIFIED_FIELD[entity])
    cutoff = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=cutoff_micros)
    rows = records.where(maybe_after(mod, cutoff)).select(
        record_id().alias("id"),
        instant_micros(mod).alias("_i"),
        wall_clock(mod).alias("modified_at"),
        landing_order(order_micros(mod)).alias(ORDER_COL),
    ).where(F.col("id").isNotNull() & (F.col("_i") > cutoff_micros))
    if until_micros is not None:
        rows = rows.where(F.col("_i") <= until_micros)
    return latest_versions(rows.drop("_i"), "id", ORDER_COL)


def changed_since(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                  hours: int = DEFAULT_HOURS) -> DataFrame:
    """Records modified strictly after ``as_of - hours``, per entity, at their latest such version."""
    cutoff = epoch_micros_of(as_of) - hours * 3600 * 1_000_000
    out = None
    for entity in ENTITIES:
        part = changes_after(read_records(spark, root, entity), entity, cutoff).select(
            F.lit(entity).alias("entity"), "id", "modified_at"
        )
        out = part if out is None else out.unionByName(part)
    return out


# --- run log -----------------------------------------------------------------------------

LEDGER_COLUMNS = [
    "run_id", "entity_type", "sync_type", "started_at", "finished_at", "status", "records_processed",
    "error_message", "duration_seconds",
]


def ledger(events: DataFrame) -> DataFrame:
    """One row per (run, entity) with a start event; copied events count once."""
    key = ["run_id", "entity_type"]
    starts = events.where(F.col("event") == "start").groupBy(*key).agg(
        F.min_by(F.col("sync_type"), F.col("at")).alias("sync_type"), F.min("at").alias("started_at")
    )
    ends = events.where(F.col("event") == "end").groupBy(*key).agg(
        F.max_by(F.struct("at", "status", "records_processed", "error_message"), F.col("at")).alias("e")
    )
    j = starts.join(ends, key, "left")
    finished = F.col("e.at")
    return j.select(
        "run_id", "entity_type", "sync_type", "started_at",
        finished.alias("finished_at"),
        F.coalesce(F.col("e.status"), F.lit("running")).alias("status"),
        F.when(F.col("e").isNotNull(), F.coalesce(F.col("e.records_processed"), F.lit(0)))
        .otherwise(F.lit(0)).cast("bigint").alias("records_processed"),
        F.col("e.error_message").alias("error_message"),
        (F.timestamp_diff("MICROSECOND", F.col("started_at"), finished) / F.lit(1_000_000.0)).alias("duration_seconds"),
    )


def run_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Export run events turned into one log row per run and entity."""
    return ledger(read_table(spark, root, "run_events"))


def recent_runs(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` latest runs of the run log, with their duration."""
    log = run_ledger(spark, root)
    order = [F.col("started_at").desc(), F.col("run_id"), F.col("entity_type")]
    top = log.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        "run_id", "entity_type", "status", "records_processed", "duration_seconds",
    )


def sync_cursor(spark: SparkSession, root: str) -> DataFrame:
    """Per entity: start of its last completed run and the ids changed since then.

    The cursor is one timestamp per entity type (a handful of rows from the
    run log), read once and applied as a literal filter on the record scan.
    """
    log = run_ledger(spark, root)
    cursors = log.groupBy("entity_type").agg(
        F.max(F.when(F.col("status") == "completed", F.col("started_at"))).alias("last_completed_start")
    )
    starts = {r["entity_type"]: r["last_completed_start"] for r in cursors.collect()}
    changed = None
    for entity in ENTITIES:
        if entity not in starts:
            continue
        recs, start = read_records(spark, root, entity), starts[entity]
        if start is not None:
            modified = MODIFIED_FIELD[entity]
            recs = recs.where(maybe_after(modified, start) & (wall_clock(modified) > ntz_literal(start)))
        recs = recs.select(record_id().alias("id")).where(F.col("id").isNotNull())
        part = recs.select("id").distinct().agg(F.count(F.lit(1)).alias("changed")).select(
            F.lit(entity).alias("entity_type"), "changed"
        )
        changed = part if changed is None else changed.unionByName(part)
    out = cursors if changed is None else cursors.join(changed, "entity_type", "left")
    if changed is None:
        out = out.withColumn("changed", F.lit(None))
    return out.select(
        "entity_type", "last_completed_start", F.coalesce(F.col("changed"), F.lit(0)).cast("bigint").alias("changed")
    )


# --- replay and backfill -------------------------------------------------------------------

RUN_TIME_RE = r"(\d{8}T\d{4})"


def run_time(run_id: Column) -> Column:
    """The time encoded in a run id such as ``inc-20251002T0600``."""
    return F.to_timestamp_ntz(F.regexp_extract(run_id, RUN_TIME_RE, 1), F.lit("yyyyMMdd'T'HHmm"))


def replay_until(records: DataFrame, through_run: str) -> DataFrame:
    """Deal state after applying runs in run-time order up to ``through_run``.

    Applying a run replaces a stored row only with a version that is not
    older (instant, then landing), so the state after any sequence of runs
    is the greatest applied version per id: replays and re-batching cannot
    change it.
    """
    limit_time = run_time(F.lit(through_run))
    applied = records.where(run_time(F.col("run_id")) <= limit_time)
    rows = versioned(applied, "deal", ["id", "stage_id", "opportunity", "date_modify"]).withColumn(
        "run_id", F.col(f"{ORDER_COL}.run_id")
    )
    return latest_versions(rows.where(F.col("id").isNotNull()), "id", ORDER_COL)


def upsert_replay(spark: SparkSession, root: str, through_run: str = "inc-20251115T0000") -> DataFrame:
    """Replay export runs in order into a keyed deal table; the state after ``through_run``."""
    return replay_until(read_records(spark, root, "deal"), through_run).select(
        "id", "stage_id", "opportunity", "date_modify", "run_id"
    )


def enrichment_candidates_from(deals: DataFrame, n: int | None = None) -> DataFrame:
    """The deals whose type or pipeline is missing; with ``n``, those with the lowest ids."""
    missing = deals.where(F.col("type_id").isNull() | F.col("category_id").isNull())
    found = missing if n is None else missing.orderBy("id").limit(n)
    return found.select("id", "type_id", "category_id")


def enrichment_candidates(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Deals whose type or pipeline is missing, lowest ids first."""
    deals = normalize(read_records(spark, root, "deal"), "deal", ["id", "type_id", "category_id"])
    return enrichment_candidates_from(deals, n)


DETAIL_FIELDS = "struct<ID:string,TYPE_ID:string,CATEGORY_ID:string>"


def deal_details(pages: DataFrame) -> DataFrame:
    """Single-deal detail responses: per deal id, the latest landed record."""
    details = distinct_pages(pages.where(F.col("entity") == "deal_detail"))
    result = F.from_json("body", ENVELOPE).getField("result")
    rec = F.from_json(result, DETAIL_FIELDS)
    rows = details.select(rec.alias("r"), "landed_at", "run_id").where(
        F.startswith(F.ltrim(result), F.lit("{")) & F.col("r.ID").isNotNull()
    ).select(
        clean_integer(F.col("r.ID")).alias("id"),
        F.when(F.col("r.TYPE_ID") != "", F.col("r.TYPE_ID")).alias("type_id"),
        clean_integer(F.col("r.CATEGORY_ID")).alias("category_id"),
        F.struct("landed_at", "run_id").alias("_o"),
    ).where(F.col("id").isNotNull())
    return latest_versions(rows, "id", "_o")


def backfill(deals: DataFrame, details: DataFrame, n: int | None = None) -> DataFrame:
    """Overwrite type and pipeline of candidate deals (all, or the first ``n``) that have a detail record."""
    cands = enrichment_candidates_from(deals, n).select("id")
    patch = details.join(cands, "id", "left_semi").select(
        "id", F.col("type_id").alias("_type"), F.col("category_id").alias("_cat"), F.lit(True).alias("_hit")
    )
    j = deals.join(patch, "id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return j.select(
        "id",
        F.when(hit, F.col("_type")).otherwise(F.col("type_id")).alias("type_id"),
        F.when(hit, F.col("_cat")).otherwise(F.col("category_id")).alias("category_id"),
        hit.alias("backfilled"),
    )


def deal_backfill(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Fill missing deal type and pipeline from single-deal detail responses."""
    deals = normalize(read_records(spark, root, "deal"), "deal", ["id", "type_id", "category_id"])
    return backfill(deals, deal_details(read_pages(spark, root)), n)


# --- conformance and quality -----------------------------------------------------------------

REQUIRED = {
    "company": ["id"],
    "contact": ["id"],
    "deal": ["id", "stage_id"],
    "activity": ["id", "owner_id", "owner_type_id", "type_id"],
}


def quarantine(landed: dict[str, DataFrame]) -> DataFrame:
    """Rows lacking a key or a required field: unparseable ids and incomplete latest versions.

    ``landed`` maps entities to their landed records.
    """
    out = None
    for entity, recs in landed.items():
        required = REQUIRED[entity]
        bad_ids = recs.where(record_id().isNull()).select(
            "run_id", "shard", "page_start", "page_pos", F.col("ID").alias("raw_id")
        ).dropDuplicates(["run_id", "shard", "page_start", "page_pos"]).select(
            F.lit(entity).alias("entity"), "raw_id", F.lit("id").alias("reason")
        )
        spec = entity_columns(recs, entity)
        rows = recs.select(
            landing_order(order_micros(F.col(MODIFIED_FIELD[entity]))).alias(ORDER_COL),
            spec["id"].alias("id"),
            F.col("ID").alias("raw_id"),
            *[spec[c].alias(c) for c in required[1:]],
        ).where(F.col("id").isNotNull())
        latest = latest_versions(rows, "id", ORDER_COL)
        reason = F.lit(None).cast("string")
        for c in reversed(required[1:]):
            reason = F.when(F.col(c).isNull(), F.lit(c)).otherwise(reason)
        incomplete = latest.select(F.lit(entity).alias("entity"), "raw_id", reason.alias("reason")).where(
            F.col("reason").isNotNull()
        )
        part = bad_ids.unionByName(incomplete)
        out = part if out is None else out.unionByName(part)
    return out


def table_conform(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of deal and activity rows lacking a key or a required field."""
    return quarantine({entity: read_records(spark, root, entity) for entity in ["deal", "activity"]})


# Typed columns checked for parse failures: warehouse column -> (source field, kind).
PARSED_COLUMNS = {
    "companies": ("company", {
        "id": ("ID", "integer"), "assigned_by_id": ("ASSIGNED_BY_ID", "integer"),
        "created_by_id": ("CREATED_BY_ID", "integer"), "date_create": ("DATE_CREATE", "time"),
        "date_modify": ("DATE_MODIFY", "time"),
    }),
    "contacts": ("contact", {
        "id": ("ID", "integer"), "company_id": ("COMPANY_ID", "integer"),
        "assigned_by_id": ("ASSIGNED_BY_ID", "integer"), "created_by_id": ("CREATED_BY_ID", "integer"),
        "birthdate": ("BIRTHDATE", "date"), "date_create": ("DATE_CREATE", "time"),
        "date_modify": ("DATE_MODIFY", "time"),
    }),
    "deals": ("deal", {
        "id": ("ID", "integer"), "category_id": ("CATEGORY_ID", "integer"),
        "opportunity": ("OPPORTUNITY", "amount"), "tax_value": ("TAX_VALUE", "amount"),
        "begindate": ("BEGINDATE", "time"), "closedate": ("CLOSEDATE", "time"),
        "date_create": ("DATE_CREATE", "time"), "date_modify": ("DATE_MODIFY", "time"),
        "company_id": ("COMPANY_ID", "integer"), "contact_id": ("CONTACT_ID", "integer"),
        "lead_id": ("LEAD_ID", "integer"), "assigned_by_id": ("ASSIGNED_BY_ID", "integer"),
        "created_by_id": ("CREATED_BY_ID", "integer"), "modify_by_id": ("MODIFY_BY_ID", "integer"),
    }),
    "activities": ("activity", {
        "id": ("ID", "integer"), "owner_type_id": ("OWNER_TYPE_ID", "integer"),
        "owner_id": ("OWNER_ID", "integer"), "type_id": ("TYPE_ID", "integer"),
        "direction": ("DIRECTION", "integer"), "description_type": ("DESCRIPTION_TYPE", "integer"),
        "created": ("CREATED", "time"), "last_updated": ("LAST_UPDATED", "time"),
        "start_time": ("START_TIME", "time"), "end_time": ("END_TIME", "time"),
        "deadline": ("DEADLINE", "time"), "completed": ("COMPLETED", "time"),
        "call_duration": ("RESULT_VALUE", "integer"), "responsible_id": ("RESPONSIBLE_ID", "integer"),
        "author_id": ("AUTHOR_ID", "integer"), "editor_id": ("EDITOR_ID", "integer"),
    }),
}

_PARSERS = {"integer": clean_integer, "amount": clean_amount, "time": wall_clock, "date": clean_date}


def field_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per table and typed column: present source values, and those that failed to parse."""
    out = None
    for table, (entity, cols) in PARSED_COLUMNS.items():
        recs = read_records(spark, root, entity)
        sources = sorted({src for src, _ in cols.values()} | {"PROVIDER_ID"} & set(recs.columns))
        latest = latest_versions(
            recs.select(
                landing_order(order_micros(F.col(MODIFIED_FIELD[entity]))).alias(ORDER_COL),
                record_id().alias("_id"),
                *[F.col(s).alias(f"_src_{s}") for s in sources],
            ).where(F.col("_id").isNotNull()),
            "_id",
            ORDER_COL,
        )
        aggs = []
        for col, (src, kind) in cols.items():
            text = F.col(f"_src_{src}")
            if col == "call_duration":
                text = F.when(F.col("_src_PROVIDER_ID") == "VOXIMPLANT", text)
            present = is_present(text)
            failed = present & _PARSERS[kind](text).isNull()
            aggs.append(F.struct(
                F.lit(col).alias("column_name"), F.count_if(present).alias("present"),
                F.count_if(failed).alias("rejects"),
            ))
        wide = latest.agg(F.array(*aggs).alias("cols"))
        part = wide.select(F.explode("cols").alias("c")).select(
            F.lit(table).alias("table_name"), "c.column_name", "c.present", "c.rejects"
        ).where(F.col("present") > 0)
        out = part if out is None else out.unionByName(part)
    return out


def raw_field_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Custom deal fields read from the kept source JSON as typed columns."""
    deals = normalize(read_records(spark, root, "deal"), "deal", ["id", "uf_crm_fields"])
    # As the only element of a list, so that anything after a valid start makes the text invalid.
    parsed = F.try_parse_json(F.concat(F.lit("["), "uf_crm_fields", F.lit("]")))
    deals = deals.withColumn("_raw", F.when(F.try_variant_get(parsed, "$[1]", "variant").isNull(), F.try_variant_get(parsed, "$[0]", "variant")))
    raw = F.col("_raw")
    return deals.select(
        "id",
        F.try_variant_get(raw, "$.UF_CRM_DELIVERY", "string").alias("delivery"),
        F.try_variant_get(raw, "$.UF_CRM_PRIORITY", "string").try_cast("bigint").alias("priority"),
        F.try_variant_get(raw, "$.UF_CRM_CONTRACT_NO", "string").alias("contract_no"),
    )


# --- landing audits --------------------------------------------------------------------------

POSITION = ["run_id", "shard", "page_start", "page_pos"]
PAGE_SIZE = 50


def late_versions(spark: SparkSession, root: str) -> DataFrame:
    """Per entity and run: landed rows, copies, unchanged re-listings and late older versions."""
    out = None
    landing = [F.col("landed_at"), F.col("run_id"), F.col("shard"), F.col("page_start"), F.col("page_pos")]
    for entity in ENTITIES:
        recs = read_records(spark, root, entity)
        mod = MODIFIED_FIELD[entity]
        base = recs.select(
            "run_id", "shard", "page_start", "page_pos", "landed_at",
            F.coalesce(record_id().cast("string"), F.col("ID")).alias("_id"),
            F.col(mod).alias("_mod"),
            order_micros(F.col(mod)).alias("_i"),
            F.xxhash64(*recs.columns).alias("_h"),
        )
        first_copy = Window.partitionBy("_h", *POSITION).orderBy(*landing)
        with_copy = base.withColumn("copy", F.row_number().over(first_copy) > 1).withColumn(
            "_day", F.to_date("landed_at")
        )
        # Newest instant landed earlier for the id: within the landing day by a running maximum,
        # across days from one maximum per (id, day), so a much re-landed id spreads over its days.
        in_day = Window.partitionBy("_id", "_day").orderBy(*landing).rowsBetween(Window.unboundedPreceding, -1)
        day_max = with_copy.groupBy("_id", "_day").agg(F.max("_i").alias("_day_max"))
        earlier_days = Window.partitionBy("_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
        before_day = day_max.select("_id", "_day", F.max("_day_max").over(earlier_days).alias("_before_day"))
        seen = Window.partitionBy("_id", "_mod").orderBy(*landing).rowsBetween(Window.unboundedPreceding, -1)
        flagged = with_copy.withColumn("_before_in_day", F.max("_i").over(in_day)).join(
            before_day, ["_id", "_day"]
        ).withColumn(
            "_newest_before", F.greatest(F.col("_before_in_day"), F.col("_before_day"))
        ).withColumn("_seen", F.count_if(~F.col("copy")).over(seen))
        part = flagged.groupBy("run_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if("copy").alias("copies"),
            F.count_if(~F.col("copy") & (F.col("_seen") > 0)).alias("relisted"),
            F.count_if(F.col("_i") < F.col("_newest_before")).alias("late"),
        ).select(F.lit(entity).alias("entity"), "run_id", "rows", "copies", "relisted", "late")
        out = part if out is None else out.unionByName(part)
    return out


def page_audit(spark: SparkSession, root: str) -> DataFrame:
    """Completeness of each entity listing per run and shard."""
    out = None
    for entity in ENTITIES:
        recs = read_records(spark, root, entity)
        key = ["run_id", "shard"]
        per_pos = recs.groupBy(*key, "page_start", "page_pos").agg(
            F.count_distinct(F.xxhash64(*recs.columns)).alias("versions"),
            F.max("total").alias("total"),
        )
        per_page = per_pos.groupBy(*key, "page_start").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("versions") > 1).alias("repeated"),
            F.max("total").alias("total"),
        )
        per = per_page.groupBy(*key).agg(
            F.sum("rows").alias("loaded"),
            F.max("total").alias("reported_total"),
            F.count(F.lit(1)).alias("pages"),
            F.count_if(F.col("rows") < PAGE_SIZE).alias("_short_any"),
            F.max_by("rows", "page_start").alias("_last_rows"),
            F.count_if((F.col("page_start") % PAGE_SIZE == 0) & (F.col("page_start") >= 0)).alias("_on_grid"),
            F.max("page_start").alias("_last"),
            F.sum("repeated").alias("repeated_positions"),
        )
        short = F.col("_short_any") - F.when(F.col("_last_rows") < PAGE_SIZE, 1).otherwise(0)
        missing = F.greatest(F.floor(F.col("_last") / PAGE_SIZE) + 1 - F.col("_on_grid"), F.lit(0))
        part = per.select(
            F.lit(entity).alias("entity"), "run_id", "shard",
            F.col("loaded").cast("bigint"), F.col("reported_total").cast("bigint"), F.col("pages").cast("bigint"),
            short.cast("bigint").alias("short_pages"), missing.cast("bigint").alias("missing_offsets"),
            F.col("repeated_positions").cast("bigint"),
        )
        complete = (
            (F.col("loaded") == F.col("reported_total")) & (F.col("short_pages") == 0)
            & (F.col("missing_offsets") == 0) & (F.col("repeated_positions") == 0)
        )
        part = part.withColumn("is_complete", F.coalesce(complete, F.lit(False)))
        out = part if out is None else out.unionByName(part)
    return out


__all__ = [
    "DEAL_COLUMNS", "changed_since", "run_ledger", "recent_runs", "sync_cursor",
    "upsert_replay", "enrichment_candidates", "deal_backfill", "table_conform", "field_reject_counts",
    "raw_field_lookup", "late_versions", "page_audit",
]
