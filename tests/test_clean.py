"""Cleaning rules on hand-written values, odd ones included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from crmlake.functions import clean as C


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"s {kind}")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_integers_truncate_toward_zero(spark):
    got = one_column(spark, ["12.9", "-12.9", "1e3", " 7 ", "", "null", "1,5", None, "inf", "0x1p3", "1d"],
                     C.clean_integer)
    assert got == [12, -12, 1000, 7, None, None, None, None, None, None, None]


def test_amounts_keep_fraction(spark):
    got = one_column(spark, ["104400.00", "104400", "0", "", "null", "1,5", "12.5"], C.clean_amount)
    assert got == [Decimal("104400.00"), Decimal("104400.00"), Decimal("0.00"), None, None, None, Decimal("12.50")]


def test_references_drop_zero(spark):
    assert one_column(spark, ["0", "5", "", "0.0"], C.clean_id) == [None, 5, None, None]


def test_times_keep_wall_clock(spark):
    got = one_column(spark, ["2024-03-01T01:30:00+03:00", "2024-03-01", "2024", "2024-02-30", "Y",
                             "2024-03-01T01:30:00Z", "2024-3-1", "20240301"], C.wall_clock)
    assert got == [dt.datetime(2024, 3, 1, 1, 30), dt.datetime(2024, 3, 1), None, None, None,
                   dt.datetime(2024, 3, 1, 1, 30), None, None]


def test_instants_apply_offsets(spark):
    got = one_column(spark, ["2024-01-01T03:00:00+03:00", "2024-01-01T00:00:00Z", "2024-01-01T03:00:00",
                             "2024-01-01T05:00:00+05:00", "junk"], C.instant_micros)
    hour0 = 1704067200 * 1_000_000
    assert got == [hour0, hour0, hour0, hour0, None]
    assert one_column(spark, ["junk"], C.order_micros) == [-(2**63)]


def test_flags_never_null(spark):
    got = one_column(spark, ["y", "TRUE", "1", "N", "t", " Y", None], C.clean_flag)
    assert got == [True, True, True, False, False, False, False]


def test_first_value_and_names(spark):
    df = spark.createDataFrame(
        [([("a", "W"), ("b", "W")],), ([],), (None,), ([(None, "W"), ("b", "W")],)],
        "e array<struct<VALUE:string,TYPE:string>>",
    )
    assert [r[0] for r in df.select(C.first_value("e")).collect()] == ["a", None, None, None]
    names = spark.createDataFrame([("Анна", "", "Ким"), ("", None, ""), ("null", None, "X")], "a string, b string, c string")
    assert [r[0] for r in names.select(C.join_names("a", "b", "c")).collect()] == ["Анна Ким", None, "null X"]


def test_presence_for_reject_counts(spark):
    got = one_column(spark, [None, "", " NULL ", "x", "0"], C.is_present)
    assert got == [False, False, False, True, True]


def test_coarse_text_filter_loses_no_later_time(spark):
    after = dt.datetime(2025, 3, 2, 12)
    texts = ["2025-03-02T12:00:01Z", "2025-03-01T01:00:00-12:00", "2025-02-28T09:00:00-99:00", "2025-03-03", "9999-01-01 00:00"]
    rows = spark.createDataFrame([(t,) for t in [*texts, "2025-02-20", "", None]], "t string")
    assert [r.t for r in rows.where(C.maybe_after("t", after)).collect()] == texts
