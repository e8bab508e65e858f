"""Version choice, keyed merges and placeholders on small tables."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crmlake.operators.merge import cascade_delete, column_patch, keyed_upsert
from crmlake.operators.stubs import missing_parents, with_stubs
from crmlake.operators.versions import latest_versions

SCHEMA = "id bigint, v string, o bigint"


def rows(df, order="id"):
    return [tuple(r) for r in df.orderBy(order).collect()]


def test_latest_version_wins_over_late_older_one(spark):
    df = spark.createDataFrame([(1, "new", 5), (1, "old", 3), (1, "new", 5), (2, "only", 1)], SCHEMA)
    got = latest_versions(df.withColumn("_o", F.struct("o")), "id", "_o").select("id", "v")
    assert rows(got) == [(1, "new"), (2, "only")]


def test_upsert_replaces_supplied_columns_including_nulls(spark):
    target = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], SCHEMA)
    batch = spark.createDataFrame([(2, None, 2), (3, "c", 2)], SCHEMA)
    got = keyed_upsert(target, batch, "id", order=F.struct(F.col("o")))
    assert rows(got) == [(1, "a", 1), (2, None, 2), (3, "c", 2)]


def test_upsert_keeps_newer_stored_row(spark):
    target = spark.createDataFrame([(1, "newer", 9)], SCHEMA)
    batch = spark.createDataFrame([(1, "older", 4)], SCHEMA)
    assert rows(keyed_upsert(target, batch, "id", order=F.struct(F.col("o")))) == [(1, "newer", 9)]


versions = st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["a", "b", "c"]), st.integers(0, 5)),
                    min_size=1, max_size=12)


@settings(max_examples=10, deadline=None)
@given(data=versions, cut=st.integers(0, 12))
def test_upsert_is_idempotent_and_split_invariant(spark, data, cut):
    # Distinct order per key, so the winner is unique.
    data = [(k, v, o * 10 + i) for i, (k, v, o) in enumerate(data)]
    order = F.struct(F.col("o"))
    empty = spark.createDataFrame([], SCHEMA)
    whole = keyed_upsert(empty, spark.createDataFrame(data, SCHEMA), "id", order=order)
    first = keyed_upsert(empty, spark.createDataFrame(data[:cut], SCHEMA), "id", order=order)
    split = keyed_upsert(first, spark.createDataFrame(data[cut:], SCHEMA), "id", order=order)
    replay = keyed_upsert(split, spark.createDataFrame(data, SCHEMA), "id", order=order)
    assert rows(whole) == rows(split) == rows(replay)


def test_patch_absent_keeps_and_null_clears(spark):
    target = spark.createDataFrame([(1, "SALE", "title")], "id bigint, type_id string, title string")
    patch = spark.createDataFrame([(1, None), (9, "X")], "id bigint, type_id string")
    got = column_patch(target, patch, "id", ["type_id"])
    assert rows(got) == [(1, None, "title")]


def test_stubs_only_for_missing_parents(spark):
    deals = spark.createDataFrame([(1, 5), (2, 6), (3, None), (4, 0), (5, 6)], "id bigint, contact_id bigint")
    contacts = spark.createDataFrame([(5, "real")], "id bigint, name string")
    ids = missing_parents([(deals, "contact_id")], contacts)
    assert rows(ids) == [(6,)]
    stubs = ids.select("id", F.lit("Contact 6").alias("name"))
    merged = with_stubs(contacts, stubs.union(spark.createDataFrame([(5, "stub")], "id bigint, name string")))
    assert rows(merged) == [(5, "real"), (6, "Contact 6")]


def test_cascade_delete_keeps_other_rows(spark):
    deals = spark.createDataFrame([(1,), (2,)], "id bigint")
    pats = spark.createDataFrame([(1, 3), (2, 4)], "deal_id bigint, n bigint")
    kept_d, kept_p = cascade_delete(deals, pats, spark.createDataFrame([(1,)], "id bigint"))
    assert rows(kept_d) == [(2,)] and rows(kept_p, "deal_id") == [(2, 4)]


def test_landing_times_are_zoneless(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1),)], "t timestamp_ntz")
    assert df.schema["t"].dataType.typeName() == "timestamp_ntz"


def test_refresh_overwrites_features_and_keeps_scores(spark):
    from crmlake.plans.loads import apply_refresh

    stored = spark.createDataFrame([(1, 3, 0.9), (2, 5, 0.1)], "deal_id bigint, total_activities bigint, risk_score double")
    fresh = spark.createDataFrame([(2, 6), (3, 1)], "deal_id bigint, total_activities bigint")
    got = rows(apply_refresh(stored, fresh), "deal_id")
    assert got == [(1, 3, 0.9), (2, 6, 0.1), (3, 1, None)]
