"""Stage history: hand-worked deals, and the given tables against reference SQL."""

import datetime as dt

import pytest

from crmlake.operators.ordered import medians
from crmlake.plans import forecast, stages
from tests.compare import duck, duck_rows, spark_rows
from tests.landing import landing, write_root


@pytest.fixture(scope="module")
def root(spark, data_dir):
    # Deals 1 to 4; deal 9 is unknown. Rows are (id, deal, stage, time).
    moves = [
        (1, "1", "NEW", "2025-01-01T00:00:00+03:00"), (2, "1", "NEW", "2025-01-02T00:00:00+03:00"), (3, "1", "OFFER", "2025-01-03T00:00:00+03:00"),
        (4, "1", "NEW", "2025-02-01T00:00:00+03:00"), (5, "1", "LOSE", "2025-02-01T12:00:00+03:00"),
        (6, "2", "NEW", "2025-01-31T00:00:00+03:00"), (8, "2", "WON", "2025-01-31T06:00:00+03:00"), (7, "2", "OFFER", "2025-01-31T06:00:00+03:00"),
        (9, "3", "OFFER", "2025-01-05T00:00:00+03:00"), (10, "9", "NEW", "2025-04-01T00:00:00+03:00"), (11, "", "NEW", "2025-01-01"), (12, "3", "LOSE", "junk"),
    ]
    rows = [{"ID": str(i), "OWNER_ID": deal, "STAGE_ID": stage, "CREATED_TIME": time, **landing(i)} for i, deal, stage, time in moves]
    again = [r | landing(int(r["ID"]), "inc", dt.datetime(2025, 12, 1)) for r in rows[:4]]
    deals = [{"ID": i, "STAGE_SEMANTIC_ID": s, "OPPORTUNITY": o, "STAGE_ID": "x", "DATE_MODIFY": "2025-02-02", **landing(int(i))} for i, s, o in [("1", "F", "10.5"), ("2", "S", ""), ("3", "P", "2"), ("4", "P", "1")]]
    listed = '{"result": [{"STATUS_ID": "LOSE", "NAME": "Lost", "SORT": "30", "SEMANTICS": "F", "ENTITY_ID": "DEAL_STAGE_0"}]}'
    pages = [{"entity": "deal_category", "params": "{}", "body": '{"result": [{"id": 0, "name": "Main"}]}', **landing(1)}, {"entity": "deal_stage", "params": '{"filter": {"ENTITY_ID": "DEAL_STAGE_0"}}', "body": listed, **landing(1)}]
    folder = write_root(spark, data_dir, {"deal_records": deals, "crm_pages": pages})
    schema = spark.read.parquet(f"{data_dir}/sf0.001/deal_stage_records.parquet").schema
    spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows + again], schema).write.parquet(f"{folder}/deal_stage_records.parquet")
    return folder


def test_days_in_each_stage(spark, root):
    found = {r.stage_id: tuple(r)[1:] for r in stages.stage_velocity(spark, root).collect()}
    assert found == {"NEW": (2, (2.5 + 0.25) / 2, (2.5 + 0.25) / 2, 1), "OFFER": (2, 14.5, 14.5, 1), "LOSE": (0, None, None, 1), "WON": (0, None, None, 1)}


def test_where_deals_are_won_and_lost(spark, root):
    found = {r.stage_id: tuple(r)[1:] for r in stages.funnel_conversion(spark, root).collect()}
    assert found == {"NEW": (2, 1, 1, 50.0, 1), "OFFER": (3, 1, 1, 50.0, 0), "LOSE": (1, 0, 1, 0.0, 0), "WON": (1, 1, 0, 100.0, 0)}


def test_what_stood_open_at_the_end_of_each_month(spark, root):
    found = {(r.month.month, r.stage_id): (r.deals, None if r.amount is None else float(r.amount)) for r in stages.month_end_funnel(spark, root).collect()}
    # Deal 1 moved at midnight of 1 February, so January ends in the stage before.
    assert found == {(1, "OFFER"): (2, 12.5), (1, "WON"): (1, None), (2, "OFFER"): (1, 2.0), (2, "WON"): (1, None)}


@pytest.mark.parametrize("job, sql", [(stages.stage_velocity, stages.STAGE_VELOCITY), (stages.funnel_conversion, stages.FUNNEL_CONVERSION),
                                      (forecast.revenue_forecast, forecast.REVENUE_FORECAST)])
def test_reference_sql(spark, data_dir, job, sql):
    con = duck(f"{data_dir}/sf0.01")
    con.sql(f"CREATE VIEW deal_stage_records AS SELECT * FROM read_parquet('{data_dir}/sf0.01/deal_stage_records.parquet')")
    df = job(spark, f"{data_dir}/sf0.01")
    assert spark_rows(df) == duck_rows(con, sql, df.columns)


def test_medians(spark):
    rows = spark.createDataFrame([("a", v) for v in (5, 1, 1, 900)] + [("b", 7), ("b", None), ("c", None)], "k string, v long")
    assert {r.k: r.median for r in medians(rows, "k", "v", 10).collect()} == {"a": 3.0, "b": 7.0}
