"""Streamed tables: what a batch stores, what a read needs, and how arrivals are cut."""

from crmlake.plans.entities import FULL_COLUMNS, normalize
from crmlake.session import new_work_dir
from crmlake.streaming import upsert
from crmlake.streaming.patterns import ACTIVITY_STATE, DealPatternStream, run_pattern_stream
from crmlake.streaming.upsert import VersionedTable, run_upsert_stream


def test_a_batch_is_stored_without_a_shuffle_and_read_by_column(spark, data_dir):
    records = spark.read.parquet(f"{data_dir}/sf0.001/deal_records.parquet")
    table = VersionedTable(spark, new_work_dir(spark, "versions"), "deal")
    table.apply(records.union(records), 0)
    assert spark.read.parquet(table.log_path(0)).count() == 2 * records.where("ID is not null").count()
    found = table.current(["id", "opportunity"])
    assert "raw_data" not in found._jdf.queryExecution().executedPlan().toString()
    expected = normalize(records, "deal", ["id", "opportunity"])
    assert found.exceptAll(expected).count() == 0 and found.count() == expected.count()


def test_all_new_files_can_make_one_batch(spark, data_dir):
    work = new_work_dir(spark, "arrivals")
    records = spark.read.parquet(f"{data_dir}/sf0.001/activity_records.parquet")
    table = VersionedTable(spark, f"{work}/table", "activity")
    for batch in range(2):
        records.repartition(3).write.mode("append").parquet(f"{work}/landing")
        run_upsert_stream(spark, f"{work}/landing", records.schema, table, f"{work}/checkpoint", files_per_batch=None)
        assert spark.read.parquet(table.log_path(batch)).count() == records.count()
    assert table.current(["id"]).count() == records.select("ID").distinct().count()


def test_compaction_gets_more_tasks_as_the_table_grows(spark, monkeypatch):
    records = spark.range(0, 2000, 1, 4).selectExpr(
        "string(id % 1000) ID", "sha2(string(id), 256) SUBJECT", "'2025-10-01T10:00:00+00:00' LAST_UPDATED", "'run' run_id", "0 shard",
        "0 page_start", "id page_pos", "timestamp_ntz'2025-10-01' landed_at")
    table = VersionedTable(spark, new_work_dir(spark, "growing"), "activity", columns=["id", "subject"], compact_every=0)
    table.apply(records, 0)
    expected = normalize(records, "activity", ["id", "subject"])
    monkeypatch.setattr(upsert, "COMPACT_TASK_BYTES", 8000)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # tasks this small would be joined again
    try:
        table.compact(0)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    snapshot = spark.read.parquet(table.snapshot_path(0))
    assert len(snapshot.inputFiles()) > 2 * int(partitions) and spark.conf.get("spark.sql.shuffle.partitions") == partitions
    assert snapshot.count() == 1000 and table.current(["id", "subject"]).exceptAll(expected).count() == 0


def test_feature_state_holds_what_features_need(spark, data_dir):
    work, tables = new_work_dir(spark, "features"), []
    for name in ("deal", "activity"):
        records = spark.read.parquet(f"{data_dir}/sf0.001/{name}_records.parquet")
        records.write.parquet(f"{work}/{name}")
        tables += [f"{work}/{name}", records.schema]
    state = DealPatternStream(spark, f"{work}/state")
    run_pattern_stream(spark, *tables, state, f"{work}/checkpoint")
    assert set(spark.read.parquet(state.activities.log_path(0)).columns) == {*ACTIVITY_STATE, "_version"}


def test_whole_rows_equal_single_columns(spark, data_dir):
    for entity in ("deal", "contact"):
        records = spark.read.parquet(f"{data_dir}/sf0.001/{entity}_records.parquet")
        whole, columns = normalize(records, entity, FULL_COLUMNS[entity]), [c for c in FULL_COLUMNS[entity] if c != "raw_data"]
        assert whole.columns == FULL_COLUMNS[entity]
        single = normalize(records, entity, columns)
        assert whole.select(columns).exceptAll(single).count() == 0 and whole.count() == single.count()
