"""What each export run changed, and how every deal looked at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlake.functions.clean import clean_integer, order_micros, utc_wall_clock
from crmlake.operators.versions import latest_versions
from crmlake.plans.entities import versioned
from crmlake.plans.reference_sql import RUN_LEDGER, _amount, _instant, _int, _ref, _text
from crmlake.plans.sync import run_ledger
from crmlake.plans.warehouse import Warehouse
from crmlake.sources.landed import ENTITIES, MODIFIED_FIELD, RECORD_TABLES
from crmlake.sources.store import TableStore

#: Hours by which the portal's wall clock is ahead of UTC.
PORTAL_HOURS = 3
STATE_COLUMNS = ["stage_id", "stage_semantic_id", "opportunity", "assigned_by_id"]
LANDED_AT = ["landed_at", "run_id", "shard", "page_start", "page_pos"]


def deal_history(spark: SparkSession, root: str) -> DataFrame:
    """Every landed state of each deal with the time span in which it was valid.

    A state is known by its modification instant, so re-landings add nothing and a
    late version takes its place in time. The newest state of a deal ends with null.
    """
    records = Warehouse(spark, root).table(RECORD_TABLES["deal"])
    rows = versioned(records.withColumn("_at", utc_wall_clock("DATE_MODIFY")), "deal", ["id", *STATE_COLUMNS])
    rows = rows.withColumn("micros", F.col("_version.modified")).where("id is not null")
    states = latest_versions(rows, ["id", "micros"])
    of_deal = Window.partitionBy("id").orderBy("micros")
    parsed = F.when(F.col("micros") > -(2**63), F.col("micros"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    valid_from = F.timestamp_add("MICROSECOND", parsed + PORTAL_HOURS * 3_600_000_000, epoch)
    states = states.select("*", F.row_number().over(of_deal).cast("bigint").alias("version"), valid_from.alias("valid_from"))
    return states.select("id", "version", "valid_from", F.lead("valid_from").over(of_deal).alias("valid_to"), *STATE_COLUMNS)


def landed_counts(records: DataFrame, entity: str) -> DataFrame:
    """Per export run, how many records it inserted, updated, left unchanged or failed to store."""
    modified = order_micros(F.col(MODIFIED_FIELD[entity])).alias("modified")
    rows = records.select(clean_integer("ID").alias("id"), modified, *LANDED_AT)
    failed = rows.where("id is null").groupBy(*LANDED_AT[1:]).agg(F.count("*")).groupBy("run_id").agg(F.count("*").alias("failed"))
    before = Window.partitionBy("id").orderBy(*LANDED_AT).rowsBetween(Window.unboundedPreceding, -1)
    stored = rows.where("id is not null").withColumn("known", F.max("modified").over(before))
    # Per record and run, the best that any of its rows did.
    effect = F.when(F.col("known").isNull(), 2).when(F.col("modified") > F.col("known"), 1).otherwise(0)
    best = stored.groupBy("run_id", "id").agg(F.max(effect).alias("effect"))
    counts = best.groupBy("run_id").agg(*(F.count_if(F.col("effect") == k).alias(name) for k, name in ((2, "inserted"), (1, "updated"), (0, "unchanged"))))
    return counts.join(failed, "run_id", "full_outer").select(F.lit(entity).alias("entity"), "run_id", "inserted", "updated", "unchanged", "failed")


def run_counters(spark: SparkSession, root: str) -> DataFrame:
    """Per entity and export run: records inserted, updated, left unchanged and failed.

    The counts are written into a ``sync_log`` table beside the run log's own columns.
    """
    wh = Warehouse(spark, root)
    counts = None
    for entity in ENTITIES:
        part = landed_counts(wh.table(RECORD_TABLES[entity]), entity)
        counts = part if counts is None else counts.unionByName(part)
    log = run_ledger(spark, root).withColumnRenamed("entity_type", "entity").where(F.col("entity").isin(ENTITIES))
    zero = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("inserted", "updated", "unchanged", "failed")}
    log = log.join(counts, ["entity", "run_id"], "full_outer").withColumns(zero)
    return TableStore(spark, name="run-log").write(log, "sync_log").select("entity", "run_id", *zero)


DEAL_HISTORY = f"""WITH v AS (
  SELECT {_int('ID')} AS id, {_instant('DATE_MODIFY')} AS inst, {_text('STAGE_ID')} AS stage_id, {_text('STAGE_SEMANTIC_ID')} AS stage_semantic_id,
    {_amount('OPPORTUNITY')} AS opportunity, {_ref('ASSIGNED_BY_ID')} AS assigned_by_id,
    row_number() OVER (PARTITION BY {_int('ID')}, {_instant('DATE_MODIFY')} ORDER BY landed_at DESC, run_id DESC, shard DESC, page_start DESC, page_pos DESC) AS rn
  FROM deal_records WHERE {_int('ID')} IS NOT NULL),
s AS (SELECT *, make_timestamp(inst + 3 * 3600000000) AS valid_from FROM v WHERE rn = 1)
SELECT id, row_number() OVER w AS version, valid_from, lead(valid_from) OVER w AS valid_to, stage_id, stage_semantic_id, opportunity, assigned_by_id
FROM s WINDOW w AS (PARTITION BY id ORDER BY inst NULLS FIRST)"""

_EFFECTS = "\nUNION ALL\n".join(f"""SELECT '{e}' AS entity, run_id, {_int('ID')} AS id,
    CASE WHEN {_int('ID')} IS NULL THEN 'failed ' || concat_ws(' ', shard, page_start, page_pos) END AS bad,
    coalesce({_instant(MODIFIED_FIELD[e])}, -9223372036854775807) AS inst, row_number() OVER w AS n,
    max(coalesce({_instant(MODIFIED_FIELD[e])}, -9223372036854775807)) OVER (PARTITION BY {_int('ID')} ORDER BY landed_at, run_id, shard, page_start, page_pos
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known
  FROM {RECORD_TABLES[e]} WINDOW w AS (PARTITION BY {_int('ID')} ORDER BY landed_at, run_id, shard, page_start, page_pos)""" for e in ENTITIES)

RUN_COUNTERS = f"""WITH log AS ({RUN_LEDGER}), rows AS ({_EFFECTS}),
best AS (SELECT entity, run_id, id, min(CASE WHEN n = 1 THEN 1 WHEN inst > known THEN 2 ELSE 3 END) AS effect FROM rows WHERE id IS NOT NULL GROUP BY ALL),
keys AS (SELECT DISTINCT entity, run_id FROM rows UNION SELECT entity_type, run_id FROM log WHERE entity_type IN ('company', 'contact', 'deal', 'activity'))
SELECT entity, run_id, count(*) FILTER (effect = 1) AS inserted, count(*) FILTER (effect = 2) AS updated, count(*) FILTER (effect = 3) AS unchanged,
  (SELECT count(DISTINCT bad) FROM rows r WHERE r.entity = keys.entity AND r.run_id = keys.run_id) AS failed
FROM keys LEFT JOIN best USING (entity, run_id) GROUP BY entity, run_id"""
