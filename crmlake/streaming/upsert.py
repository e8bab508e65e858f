"""Keyed tables kept current from streams of landed records.

State layout below a table folder:

* ``log/batch=N``: the typed versions of micro-batch N, with their version
  order, written where they are read: versions meet only when the table is
  read or compacted.  Each batch writes only its own folder, and a replayed
  batch (after a failure or restart) rewrites the same folder with the same
  rows, so every batch is applied exactly once in effect.
* ``snapshot/upto=N``: every ``compact_every`` batches, the latest version
  per key of the previous snapshot plus the logs since, so reads never
  scan more than a bounded tail of logs.  Whole rows are shuffled for it, to
  more tasks as the table grows.

The current table is the greatest version per key over the newest
snapshot and the later logs.  Version order is the modification instant,
then landing, so late older versions, copies and re-landings never change
the table and no watermark is needed (late rows are never dropped).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crmlake.operators.versions import ORDER_COL, latest_versions
from crmlake.plans.entities import FULL_COLUMNS, versioned
from crmlake.session import with_shuffle_partitions

BATCH_COL = "batch"
DEFAULT_COMPACT_EVERY = 8

# Stored bytes that one task of a compaction gets at most, about.
COMPACT_TASK_BYTES = 32 * 1024 * 1024


def _subdirs(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numeric suffixes of sub-folders named ``prefix=N`` that hold a finished write."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix + "="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _stored_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the files below ``paths``."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = [spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in paths]
    return sum(p.getFileSystem(conf).getContentSummary(p).getLength() for p in found)


class VersionedTable:
    """A keyed table maintained as a version log plus compacted snapshots."""

    def __init__(self, spark: SparkSession, path: str, entity: str, key: str = "id",
                 compact_every: int = DEFAULT_COMPACT_EVERY, columns: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.entity = entity
        self.key = key
        self.compact_every = compact_every
        self.columns = columns or FULL_COLUMNS.get(entity)

    def log_path(self, batch_id: int) -> str:
        return f"{self.path}/log/{BATCH_COL}={batch_id}"

    def snapshot_path(self, upto: int) -> str:
        return f"{self.path}/snapshot/upto={upto}"

    def typed_versions(self, records: DataFrame) -> DataFrame:
        """Typed rows of landed records with their version order (ids that parse only)."""
        rows = versioned(records, self.entity, self.columns)
        return rows.where(F.col(self.key).isNotNull())

    def apply(self, records: DataFrame, batch_id: int) -> None:
        """Append one micro-batch of landed records (idempotent per batch id)."""
        self.typed_versions(records).write.mode("overwrite").parquet(self.log_path(batch_id))
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch_id)

    def _version_paths(self, through: int | None = None) -> tuple[list[str], list[str]]:
        """The newest snapshot (if any) and the later logs, through batch ``through``."""
        snaps = [s for s in _subdirs(self.spark, f"{self.path}/snapshot", "upto") if through is None or s <= through]
        since = snaps[-1] if snaps else -1
        logs = [b for b in _subdirs(self.spark, f"{self.path}/log", BATCH_COL)
                if b > since and (through is None or b <= through)]
        return [self.snapshot_path(s) for s in snaps[-1:]], [self.log_path(b) for b in logs]

    def _versions(self, through: int | None = None) -> DataFrame | None:
        return self._read(self.spark, self._version_paths(through))

    @staticmethod
    def _read(spark: SparkSession, paths: tuple[list[str], list[str]]) -> DataFrame | None:
        parts = [spark.read.parquet(*p) for p in paths if p]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def compact(self, upto: int) -> None:
        """Write the latest version per key through batch ``upto`` as a snapshot."""
        paths = self._version_paths(upto)
        tasks = -(-_stored_bytes(self.spark, [*paths[0], *paths[1]]) // COMPACT_TASK_BYTES)
        enough = tasks <= int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        versions = self._read(self.spark if enough else with_shuffle_partitions(self.spark, tasks), paths)
        if versions is not None:
            latest = latest_versions(versions, self.key, ORDER_COL, keep_order=True)
            latest.write.mode("overwrite").parquet(self.snapshot_path(upto))

    def current_versions(self, through: int | None = None, columns: list[str] | None = None) -> DataFrame | None:
        """Latest version per key (through batch ``through``), still carrying the version order.

        Naming ``columns`` keeps the others out of the scan and the shuffle.
        """
        versions = self._versions(through)
        if versions is None:
            return None
        if columns:
            versions = versions.select(self.key, *[c for c in columns if c != self.key], ORDER_COL)
        return latest_versions(versions, self.key, ORDER_COL, keep_order=True)

    def current(self, schema_columns: list[str] | None = None) -> DataFrame:
        """The current table (without the version order)."""
        cur = self.current_versions(columns=schema_columns)
        if cur is None:
            raise ValueError(f"no batch has been applied to {self.path}")
        cols = schema_columns or [c for c in cur.columns if c != ORDER_COL]
        return cur.select(*cols)


def record_stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int | None = 1) -> DataFrame:
    """Landed record files of one folder as a stream, oldest files first; all new ones at once if ``files_per_batch`` is None."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def run_upsert_stream(spark: SparkSession, source_dir: str, schema: StructType, table: VersionedTable,
                      checkpoint_dir: str, files_per_batch: int | None = 1) -> None:
    """Apply every available landed file to ``table`` and stop (restartable from the checkpoint)."""
    stream = record_stream(spark, source_dir, schema, files_per_batch)
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: table.apply(df, batch_id))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

