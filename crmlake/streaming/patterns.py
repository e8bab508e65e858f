"""Per-deal features kept current while deals and activities stream in.

One streaming query reads both landed record folders (a union of two file
streams).  Each micro-batch:

1. finds the deals it affects: deals in the batch, the current owners of
   its activities, and their owners before the batch (read through the
   previous batch, so a replayed batch finds the same owners);
2. appends the batch to the deal and activity version logs;
3. recomputes the features of the affected deals only, from the current
   deal and activity tables, and appends them to the feature log.

The current feature table is the newest recomputation per deal, so an
activity that moves to another deal leaves the old deal's features and
enters the new one's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crmlake.functions.clean import clean_integer
from crmlake.plans.patterns import ACTIVITY_INPUT, DEAL_OWNER, PATTERN_COLUMNS, deal_patterns_from
from crmlake.sources.landed import LANDING_COLUMNS
from crmlake.streaming.upsert import BATCH_COL, VersionedTable, _subdirs, record_stream

ENTITY_COL = "_entity"

# What features depend on: columns of the two tables, and the source fields that these are typed from.
DEAL_STATE = ["id", "date_create", "closedate"]
ACTIVITY_STATE = ["id", *ACTIVITY_INPUT]
DEAL_FIELDS = ["ID", "DATE_CREATE", "CLOSEDATE", "DATE_MODIFY", *LANDING_COLUMNS]
ACTIVITY_FIELDS = ["ID", "OWNER_TYPE_ID", "OWNER_ID", "TYPE_ID", "PROVIDER_ID", "DIRECTION", "CREATED", "RESULT_VALUE",
                   "LAST_UPDATED", *LANDING_COLUMNS]


class DealPatternStream:
    """The deal feature table, and of deals and activities what it depends on, below one folder."""

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 8):
        self.spark = spark
        self.path = path.rstrip("/")
        self.deals = VersionedTable(spark, f"{self.path}/deals", "deal", compact_every=compact_every, columns=DEAL_STATE)
        self.activities = VersionedTable(spark, f"{self.path}/activities", "activity", compact_every=compact_every, columns=ACTIVITY_STATE)

    def features_path(self, batch_id: int) -> str:
        return f"{self.path}/deal_patterns/{BATCH_COL}={batch_id}"

    def apply(self, batch: DataFrame, deal_fields: list[str], activity_fields: list[str], batch_id: int) -> None:
        batch = batch.persist()
        try:
            self._apply(batch, deal_fields, activity_fields, batch_id)
        finally:
            batch.unpersist()

    def _apply(self, batch: DataFrame, deal_fields: list[str], activity_fields: list[str], batch_id: int) -> None:
        deal_recs = batch.where(F.col(ENTITY_COL) == "deal").select(*deal_fields)
        act_recs = batch.where(F.col(ENTITY_COL) == "activity").select(*activity_fields)
        act_ids = act_recs.select(clean_integer("ID").alias("id")).where(F.col("id").isNotNull()).distinct()
        batch_owners = act_recs.where(clean_integer("OWNER_TYPE_ID") == DEAL_OWNER).select(
            clean_integer("OWNER_ID").alias("deal_id")
        )
        touched = deal_recs.select(clean_integer("ID").alias("deal_id")).unionByName(batch_owners)
        before = self.activities.current_versions(through=batch_id - 1, columns=["owner_type_id", "owner_id"])
        if before is not None:
            old_owners = before.join(act_ids, "id", "left_semi").where(
                F.col("owner_type_id") == DEAL_OWNER
            ).select(F.col("owner_id").alias("deal_id"))
            touched = touched.unionByName(old_owners)
        affected = touched.where(F.col("deal_id").isNotNull()).distinct()
        # The affected keys must be fixed before the logs change below.
        affected.write.mode("overwrite").parquet(f"{self.path}/affected/{BATCH_COL}={batch_id}")
        affected = self.spark.read.parquet(f"{self.path}/affected/{BATCH_COL}={batch_id}")
        self.deals.apply(deal_recs, batch_id)
        self.activities.apply(act_recs, batch_id)
        deals = self.deals.current(DEAL_STATE).join(
            affected.select(F.col("deal_id").alias("id")), "id", "left_semi"
        )
        acts = self.activities.current(ACTIVITY_STATE)
        acts = acts.join(affected.select(F.col("deal_id").alias("owner_id")), "owner_id", "left_semi")
        feats = deal_patterns_from(deals, acts).select(*PATTERN_COLUMNS).withColumn(BATCH_COL, F.lit(batch_id))
        feats.write.mode("overwrite").parquet(self.features_path(batch_id))

    def current(self) -> DataFrame:
        """The newest recomputed feature row of every deal."""
        batches = _subdirs(self.spark, f"{self.path}/deal_patterns", BATCH_COL)
        if not batches:
            raise ValueError("no batch has been applied")
        rows = self.spark.read.parquet(*[self.features_path(b) for b in batches])
        values = [c for c in rows.columns if c not in ("deal_id", BATCH_COL)]
        newest = rows.groupBy("deal_id").agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("r"))
        return newest.select("deal_id", *[F.col("r").getField(c).alias(c) for c in values])


def run_pattern_stream(spark: SparkSession, deal_dir: str, deal_schema: StructType, activity_dir: str,
                       activity_schema: StructType, state: DealPatternStream, checkpoint_dir: str,
                       files_per_batch: int | None = 1) -> None:
    """Apply every available landed deal and activity file and stop (restartable)."""
    deals = record_stream(spark, deal_dir, deal_schema, files_per_batch).select(*DEAL_FIELDS).withColumn(ENTITY_COL, F.lit("deal"))
    acts = record_stream(spark, activity_dir, activity_schema, files_per_batch).select(*ACTIVITY_FIELDS).withColumn(
        ENTITY_COL, F.lit("activity")
    )
    both = deals.unionByName(acts, allowMissingColumns=True)
    query = (
        both.writeStream.foreachBatch(lambda df, batch_id: state.apply(df, DEAL_FIELDS, ACTIVITY_FIELDS, batch_id))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
