"""Habits of managers against those in won deals: worked by hand, and the given tables against reference SQL."""

from crmlake.plans import coaching
from tests.compare import duck, duck_rows, spark_rows


def test_gaps(spark):
    # Won deals have 6 touches on average, lost ones 2; all have one call; only lost deals had meetings.
    rows = [(1, True, 8, 1, None), (1, False, 2, 1, 3), (2, True, 4, 1, None), (2, False, 2, 1, None)]
    rows = [(*r, None, None, None) for r in rows]
    schema = "manager_id long, won boolean, touches_count long, calls_count long, meetings_count long, avg_call_duration long, first_contact_seconds long, longest_silence_days long"
    found = {(r.manager_id, r.feature): r for r in coaching.habit_gaps(spark.createDataFrame(rows, schema)).collect()}
    assert len(found) == 2 * len(coaching.HABITS)
    spread = 6 ** 0.5
    assert abs(found[1, "touches_count"].gap - 1 / spread) < 1e-12 and abs(found[2, "touches_count"].gap - 3 / spread) < 1e-12
    assert found[1, "touches_count"].rank == 1
    assert found[1, "calls_count"].gap is None and found[1, "calls_count"].own_mean == 1
    assert found[1, "meetings_count"].lost_mean == 3 and found[1, "meetings_count"].won_mean is None and found[1, "meetings_count"].gap is None
    assert [r.feature for r in sorted(found.values(), key=lambda r: r.rank) if r.manager_id == 2] == ["touches_count", *sorted(set(coaching.HABITS) - {"touches_count"})]


def test_better_than_won_deals_is_negative(spark):
    schema = "manager_id long, won boolean, " + ", ".join(f"{c} long" for c in coaching.HABITS)
    rows = [(1, True, *[9] * 6), (2, True, *[5] * 6), (2, False, *[1] * 6)]
    gaps = {r.manager_id: r.gap for r in coaching.habit_gaps(spark.createDataFrame(rows, schema)).collect()}
    assert gaps[1] < 0 < gaps[2]


def test_reference_sql(spark, data_dir):
    df = coaching.manager_coaching(spark, f"{data_dir}/sf0.01")
    assert spark_rows(df) == duck_rows(duck(f"{data_dir}/sf0.01"), coaching.MANAGER_COACHING, df.columns)
