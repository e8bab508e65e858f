"""Alerts on lost and silent deals: worked by hand, and a stream cut in two against reference SQL."""

import datetime as dt

import pytest

from crmlake.operators.ordered import with_latest
from crmlake.plans.warehouse import Warehouse
from crmlake.session import new_work_dir
from crmlake.streaming import alerts
from tests.compare import duck, duck_rows, spark_rows


def day(n: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=n, hours=hour)


def test_latest_state_before(spark):
    states = spark.createDataFrame([(1, 1, day(1), "a"), (1, 2, day(1, 5), "b"), (1, 3, day(4), "c"), (1, 4, day(4), "d")], "k long, id long, since timestamp_ntz, state string")
    asked = [(1, day(0)), (1, day(1)), (1, day(1, 4)), (1, day(1, 5)), (1, day(3)), (1, day(4)), (1, day(9)), (2, day(9))]
    found = with_latest(spark.createDataFrame(asked, "k long, t timestamp_ntz"), states, "k", "t", ["since", "id"], "state")
    assert {(r.t, r.state) for r in found.collect()} == {(day(1), "a"), (day(1, 4), "a"), (day(1, 5), "b"), (day(3), "b"), (day(4), "d"), (day(9), "d")}


def test_possible_alerts(spark):
    changes = spark.createDataFrame([(1, 1, "NEW", day(0)), (2, 1, "NEW", day(1)), (3, 1, "LOSE", day(20))], "id long, deal_id long, stage_id string, created timestamp_ntz")
    touches = [(1, day(1)), (1, day(1)), (1, day(8)), (1, day(15, 1)), (2, day(3))]  # exactly 7 days isn't silence; deal 2 has no stage
    found = alerts.possible_alerts(changes, spark.createDataFrame(touches, "deal_id long, created timestamp_ntz"))
    assert sorted((r.alert, r.raised_at, r.stage_id) for r in found.collect()) == [
        ("lost", day(0), "NEW"), ("lost", day(20), "LOSE"), ("silence", day(15), "NEW"), ("silence", day(22, 1), "LOSE")]


@pytest.mark.parametrize("first", ["page_pos % 2 = 0", "run_id not like 'full%'"])
def test_stream_equals_reference_sql(spark, data_dir, first):
    """However the landings are cut and ordered, the alerts are those of the whole tables."""
    root, work = f"{data_dir}/sf0.001", new_work_dir(spark, "alerts")
    tables = [spark.read.parquet(f"{root}/{name}.parquet") for name in ("deal_stage_records", "activity_records")]
    state = alerts.AlertStream(spark, f"{work}/state", compact_every=2)
    for part in (first, f"not {first}"):
        for table, name in zip(tables, ("changes", "activities")):
            table.where(part).write.mode("append").parquet(f"{work}/{name}")
        alerts.run_alert_stream(spark, f"{work}/changes", tables[0].schema, f"{work}/activities", tables[1].schema, state, f"{work}/checkpoint")
    con = duck(root)
    con.sql(f"CREATE VIEW deal_stage_records AS SELECT * FROM read_parquet('{root}/deal_stage_records.parquet')")
    found = state.current(Warehouse(spark, root).stages())
    expected = duck_rows(con, alerts.DEAL_ALERTS, found.columns)
    assert {r[1] for r in expected} == {"lost", "silence"} and spark_rows(found) == expected
