"""What single jobs write, read back from their tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crmlake.plans import entities, patterns, publish, reports, sync
from crmlake.plans.loads import as_of_warehouse, scored_patterns
from crmlake.plans.patterns import ACTIVITY_INPUT, deal_patterns_from
from crmlake.plans.warehouse import Warehouse, placeholders
from crmlake.sources.store import TableStore


def folder(df) -> str:
    return df.inputFiles()[0].rsplit("/", 1)[0]


def same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("job, plain, extra", [
    (publish.deals, entities.normalize_deals, "raw_data"), (publish.activities, entities.normalize_activities, "raw_data"),
    (publish.deal_patterns, patterns.deal_patterns, "sentiment_score"), (publish.top_managers, reports.top_managers, "win_rate"), (publish.run_log, sync.run_ledger, "status"),
])
def test_written_tables_hold_the_rows(spark, data_dir, job, plain, extra):
    root = f"{data_dir}/sf0.001"
    found = job(spark, root)
    assert found.columns == plain(spark, root).columns and same(found, plain(spark, root))
    assert extra in spark.read.parquet(folder(found)).columns


def test_conforming_rows_and_quarantine_make_up_the_table(spark, data_dir):
    rejected = publish.conforming_tables(spark, f"{data_dir}/sf0.001")
    store = TableStore(spark, folder(rejected).rsplit("/", 1)[0])
    for entity, table in (("deal", "deals"), ("activity", "activities")):
        kept = store.read(table)
        assert kept.where("created_at is null").count() == 0
        wrong = rejected.where((F.col("entity") == entity) & (F.col("reason") != "id")).count()
        assert kept.count() + wrong == entities.load_entity(spark, f"{data_dir}/sf0.001", entity, ["id"]).count()


def test_defaults_fill_only_absent_columns(spark):
    rows = publish.with_defaults(spark.createDataFrame([(1, None)], "id long, a string"), {"a": F.lit("x"), "b": F.lit("y")})
    assert [tuple(r) for r in rows.collect()] == [(1, None, "y")]


def test_refresh_replaces_touched_rows_alone(spark, data_dir):
    root, then = f"{data_dir}/sf0.001", dt.datetime(2020, 1, 1)
    wh = as_of_warehouse(spark, root, sync.epoch_micros_of(sync.DEFAULT_AS_OF))
    before = TableStore(spark, name="test")
    stored = scored_patterns(deal_patterns_from(wh.deals(["id", "date_create", "closedate"]), wh.activities(ACTIVITY_INPUT)))
    before.write(stored.withColumns({"risk_score": F.lit(0.5), "calculated_at": F.lit(then)}), "deal_patterns")
    after, fresh = publish.refresh_stored_patterns(before, root)
    table = after.read("deal_patterns")
    touched = table.join(fresh.select("deal_id"), "deal_id", "left_semi")
    assert 0 < touched.count() == fresh.count() == table.where(F.col("calculated_at") > F.lit(then)).count() < table.count()
    assert same(table.select(patterns.PATTERN_COLUMNS), patterns.deal_patterns(spark, root))
    assert table.where("risk_score is null").join(before.read("deal_patterns"), "deal_id", "left_semi").count() == 0


def test_real_rows_take_the_place_of_placeholders(spark, data_dir):
    wh, before = Warehouse(spark, f"{data_dir}/sf0.001"), TableStore(spark, name="test")
    first = {}
    for table, real in (("managers", wh.users()), ("companies", wh.companies(entities.FULL_COLUMNS["company"])), ("contacts", wh.contacts(entities.FULL_COLUMNS["contact"]))):
        first[table] = real.agg(F.min("id")).first()[0]
        ids = spark.createDataFrame([(first[table],), (-5,)], "id long")
        before.write(real.where("false").unionByName(placeholders(table, ids), allowMissingColumns=True), table)
    after, uses = publish.repair_placeholders(before, wh)
    assert {(r.dimension, r.id): r.repaired for r in uses.collect()} == {(d, i): i > 0 for d, t in (("manager", "managers"), ("company", "companies"), ("contact", "contacts")) for i in (first[t], -5)}
    for table, id_ in first.items():
        assert {r.id: r.is_stub for r in after.read(table).collect()} == {id_: False, -5: True}
    assert after.read("companies").where("not is_stub").first().title == wh.companies(["id", "title"]).where(F.col("id") == first["companies"]).first().title
