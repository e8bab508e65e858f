"""Writing warehouse snapshots.

A snapshot is a Parquet folder written once and never overwritten in
place: a merge reads the current snapshot and writes the next one to a
new folder, so a failed or repeated job never corrupts what it read.
Written tables also cut the lineage of long plans, which makes a lost
executor cheap to recover from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crmlake.session import new_work_dir


class TableStore:
    """Parquet tables below one run folder of the shared checkpoint root.

    A run that replaces few tables names the store it started from as ``base``,
    where the others are then read.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, name: str = "warehouse",
                 base: TableStore | None = None):
        self.spark = spark
        self.base = base
        self.root = root or new_work_dir(spark, name)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write(self, df: DataFrame, table: str, sort_key: str | None = None) -> DataFrame:
        """Write ``df`` as table ``table`` and return the table read back from storage."""
        out = df.sortWithinPartitions(sort_key) if sort_key else df
        # Rows that keep their source record repeat much, which this codec packs best.
        out.write.mode("errorifexists").parquet(self.path(table), compression="zstd")
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        if self.base and not path_exists(self.spark, self.path(table)):
            return self.base.read(table)
        return self.spark.read.parquet(self.path(table))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can read."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
