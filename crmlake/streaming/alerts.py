"""Alerts on deals that are lost or fall silent, kept right while stage changes and activities stream in.

Each micro-batch finds the deals that it touches and works out their alerts
anew from all their stage changes and activities, so a late row can also
withdraw an alert. What depends on more than one deal is applied on reading:
which stages are lost ones, and how far the landed activities reach in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crmlake.functions.clean import clean_integer
from crmlake.operators.ordered import with_latest, with_previous
from crmlake.plans.patterns import deal_owned
from crmlake.plans.reference_sql import NORMALIZE_ACTIVITIES, NORMALIZE_STAGES
from crmlake.plans.stages import _STAYS, LOST, WON, change_versions, entries
from crmlake.sources.landed import LANDING_COLUMNS
from crmlake.streaming.upsert import BATCH_COL, VersionedTable, _subdirs, record_stream

SILENT_AFTER = "interval '7' day"
KIND = "_kind"
CHANGE, ACTIVITY = "stage change", "activity"
#: The source fields that alerts depend on.
FIELDS = {
    CHANGE: ["ID", "OWNER_ID", "STAGE_ID", "CREATED_TIME", *LANDING_COLUMNS],
    ACTIVITY: ["ID", "OWNER_TYPE_ID", "OWNER_ID", "CREATED", "LAST_UPDATED", *LANDING_COLUMNS],
}


class StageChangeTable(VersionedTable):
    """Stage changes in their latest landing."""

    def typed_versions(self, records: DataFrame) -> DataFrame:
        return change_versions(records)


def possible_alerts(changes: DataFrame, touches: DataFrame) -> DataFrame:
    """Starts of stays and of silences (``deal_id``, ``alert``, ``raised_at``), with the stage the deal was in.

    Takes stage changes and touches (``deal_id``, ``created``) without null keys or times.
    """
    begun = entries(changes)
    lost = begun.select("deal_id", F.lit("lost").alias("alert"), F.col("created").alias("raised_at"), "stage_id")
    moments = touches.select("deal_id", "created").distinct()
    followed = with_previous(moments, "deal_id", ["created"], ["created"]).where("previous is not null")
    until = F.expr(f"previous.created + {SILENT_AFTER}")
    gaps = followed.where(F.col("created") > until).select("deal_id", until.alias("raised_at"))
    since_last = moments.groupBy("deal_id").agg(F.expr(f"max(created) + {SILENT_AFTER}").alias("raised_at"))
    silent = with_latest(gaps.unionByName(since_last), begun, "deal_id", "raised_at", ["created", "id"], "stage_id")
    return lost.unionByName(silent.withColumn("alert", F.lit("silence")))


class AlertStream:
    """Stage changes, touches and possible alerts below one folder.

    A batch writes only folders of its own number, so one that is repeated after
    a failure changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 8):
        self.spark = spark
        self.path = path.rstrip("/")
        self.changes = StageChangeTable(spark, f"{self.path}/changes", CHANGE, compact_every=compact_every)
        columns = ["id", "owner_type_id", "owner_id", "created"]
        self.activities = VersionedTable(spark, f"{self.path}/activities", "activity", compact_every=compact_every, columns=columns)

    def _write(self, rows: DataFrame, table: str, batch_id: int) -> DataFrame:
        folder = f"{self.path}/{table}/{BATCH_COL}={batch_id}"
        rows.write.mode("overwrite").parquet(folder)
        return self.spark.read.parquet(folder)

    def _read(self, table: str) -> DataFrame:
        folders = [f"{self.path}/{table}/{BATCH_COL}={n}" for n in _subdirs(self.spark, f"{self.path}/{table}", BATCH_COL)]
        return self.spark.read.option("basePath", f"{self.path}/{table}").parquet(*folders)

    def apply(self, batch: DataFrame, fields: dict[str, list[str]], batch_id: int) -> None:
        """Take in one micro-batch of landed records, told apart by ``KIND``."""
        batch = batch.persist()
        try:
            self._apply(batch, fields, batch_id)
        finally:
            batch.unpersist()

    def _apply(self, batch: DataFrame, fields: dict[str, list[str]], batch_id: int) -> None:
        changes, activities = (batch.where(F.col(KIND) == kind).select(*fields[kind]) for kind in (CHANGE, ACTIVITY))
        self._write(activities.agg(F.max("landed_at").alias("landed_at")), "reached", batch_id)
        ids = {table: records.select(clean_integer("ID").alias("id")).distinct() for table, records in ((self.changes, changes), (self.activities, activities))}
        # Deals that a changed row belonged to before count as well as those it belongs to now.
        before = self._owners(ids, batch_id - 1)
        self.changes.apply(changes, batch_id)
        self.activities.apply(activities, batch_id)
        now = self._owners(ids, batch_id)
        touched = self._write((now if before is None else now.unionByName(before)).distinct(), "touched", batch_id)
        self._write(possible_alerts(*(rows.join(touched, "deal_id", "left_semi") for rows in self._rows(batch_id))), "alerts", batch_id)

    def _rows(self, through: int) -> list[DataFrame]:
        """Stage changes and touches of deals after a batch; nothing before the first."""
        tables = [table.current_versions(through) for table in (self.changes, self.activities)]
        if any(rows is None for rows in tables):
            return []
        return [rows.where("deal_id is not null and created is not null") for rows in (tables[0], deal_owned(tables[1]))]

    def _owners(self, ids: dict[VersionedTable, DataFrame], through: int) -> DataFrame | None:
        found = [rows.join(changed, "id", "left_semi").select("deal_id") for rows, changed in zip(self._rows(through), ids.values())]
        return found[0].unionByName(found[1]) if found else None

    def current(self, stages: DataFrame) -> DataFrame:
        """The alerts that hold after all batches so far, given the stages (``id``, ``semantics``)."""
        newest = self._read("touched").groupBy("deal_id").agg(F.max(BATCH_COL).alias(BATCH_COL))
        # Alerts pack into small files; taken for a small table, they would be gathered whole on the driver.
        rows = self._read("alerts").hint("merge").join(newest, ["deal_id", BATCH_COL])
        closed = stages.where(F.col("semantics").isin(WON, LOST)).select(F.col("id").alias("stage_id"), "semantics")
        reached = self._read("reached").agg(F.max("landed_at").cast("string")).first()[0]
        rows = rows.join(closed, "stage_id", "left")
        lost = (F.col("alert") == "lost") & (F.col("semantics") == LOST)
        silent = (F.col("alert") == "silence") & F.col("semantics").isNull() & (F.col("raised_at") < F.lit(reached).cast("timestamp_ntz"))
        return rows.where(lost | silent).select("deal_id", "alert", "raised_at").distinct()


def run_alert_stream(spark: SparkSession, change_dir: str, change_schema: StructType, activity_dir: str,
                     activity_schema: StructType, state: AlertStream, checkpoint_dir: str, files_per_batch: int | None = 1) -> None:
    """Apply every available landed stage change and activity file and stop (restartable)."""
    changes = record_stream(spark, change_dir, change_schema, files_per_batch).select(*FIELDS[CHANGE]).withColumn(KIND, F.lit(CHANGE))
    activities = record_stream(spark, activity_dir, activity_schema, files_per_batch).select(*FIELDS[ACTIVITY]).withColumn(KIND, F.lit(ACTIVITY))
    query = (
        changes.unionByName(activities, allowMissingColumns=True)
        .writeStream.foreachBatch(lambda batch, batch_id: state.apply(batch, FIELDS, batch_id))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


DEAL_ALERTS = f"""WITH activities AS ({NORMALIZE_ACTIVITIES}), stages AS ({NORMALIZE_STAGES}), {_STAYS},
touches AS (SELECT DISTINCT owner_id AS deal_id, created FROM activities WHERE owner_type_id = 2 AND owner_id IS NOT NULL AND created IS NOT NULL),
silences AS (SELECT deal_id, created + INTERVAL 7 DAY AS raised_at
  FROM (SELECT *, lead(created) OVER (PARTITION BY deal_id ORDER BY created) AS next FROM touches)
  WHERE next IS NULL OR next > created + INTERVAL 7 DAY),
placed AS (SELECT s.*, e.stage_id FROM silences s JOIN entered e ON e.deal_id = s.deal_id AND e.created <= s.raised_at
  QUALIFY row_number() OVER (PARTITION BY s.deal_id, s.raised_at ORDER BY e.created DESC, e.id DESC) = 1)
SELECT DISTINCT deal_id, 'lost' AS alert, created AS raised_at FROM entered JOIN stages ON stages.id = stage_id WHERE semantics = 'F'
UNION ALL
SELECT deal_id, 'silence', raised_at FROM placed LEFT JOIN stages ON stages.id = stage_id
WHERE coalesce(semantics, '') NOT IN ('S', 'F') AND raised_at < (SELECT max(landed_at) FROM activity_records)"""
