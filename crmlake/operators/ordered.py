"""Neighbours and middle values of ordered rows, without one task per key.

A key can hold a large share of all rows. Rows are therefore ordered within a
day or a range of values first, and only one row per day or range is ordered
across them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(rows: DataFrame, key: str, order: list[str], values: list[str], name: str = "previous") -> DataFrame:
    """Each row with a struct of ``values`` of the row before it, null for a key's first row.

    Rows of a key follow the columns in ``order``, the first of which is a
    non-null timestamp; together these must tell its rows apart.
    """
    day = F.to_date(order[0]).alias("_day")
    found = F.struct(*values)
    dated = rows.select("*", day)
    in_day = Window.partitionBy(key, "_day").orderBy(*order)
    dated = dated.withColumn("_in_day", F.lag(found).over(in_day))
    days = dated.groupBy(key, "_day").agg(F.max_by(found, F.struct(*order)).alias("_last"))
    across = Window.partitionBy(key).orderBy("_day")
    days = days.select(F.col(key).alias("_key"), F.col("_day").alias("_date"), F.lag("_last").over(across).alias("_before"))
    # Only the first row of each later day looks across days.
    joined = dated.join(days, (F.col(key) == F.col("_key")) & (F.col("_day") == F.col("_date")))
    return joined.select(*rows.columns, F.coalesce("_in_day", "_before").alias(name))


def with_latest(rows: DataFrame, states: DataFrame, key: str, at: str, order: list[str], value: str) -> DataFrame:
    """Each row with the ``value`` of its key's last state begun by the time ``at``; rows without one go.

    States follow the columns in ``order``, the first of which is a non-null
    timestamp, as is ``at``; together these must tell a key's states apart.
    """
    state = F.struct(*order, value)
    asked = rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row"))
    begun = states.select(F.col(key).alias("_key"), F.col(order[0]).alias("_at"), state.alias("_state"))
    both = asked.unionByName(begun, allowMissingColumns=True).withColumn("_day", F.to_date("_at"))
    # Rows of the same moment share a frame, so a state counts from its first moment on.
    in_day = Window.partitionBy("_key", "_day").orderBy("_at")
    found = both.withColumn("_in_day", F.max("_state").over(in_day)).where("_row is not null")
    days = both.groupBy("_key", "_day").agg(F.max("_state").alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("_key", "_day", F.max("_last").over(earlier).alias("_before"))
    latest = found.join(days, ["_key", "_day"]).select("_row.*", F.coalesce("_in_day", "_before").alias("_state"))
    return latest.where("_state is not null").select(*rows.columns, F.col(f"_state.{value}").alias(value))


def medians(rows: DataFrame, key: str, value: str, width: int) -> DataFrame:
    """The exact median of a whole-numbered ``value`` per ``key``; of an even count, the mean of the middle two.

    Values are counted in ranges of ``width`` first, and only the ranges that hold
    a middle value are ordered. Null values don't count.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count("*").alias("n"))
    counts = counts.withColumn("range", F.floor(F.col(value) / width))
    ranges = counts.groupBy(key, "range").agg(F.sum("n").alias("inside"))
    per_key = Window.partitionBy(key)
    ranges = ranges.withColumns({"upto": F.sum("inside").over(per_key.orderBy("range")), "all": F.sum("inside").over(per_key)})
    low, high = F.floor((F.col("all") + 1) / 2), F.floor(F.col("all") / 2) + 1
    middle = ranges.where((F.col("upto") >= low) & (F.col("upto") - F.col("inside") < high))
    ordered = counts.join(middle, [key, "range"])
    upto = F.col("upto") - F.col("inside") + F.sum("n").over(Window.partitionBy(key, "range").orderBy(value))
    ordered = ordered.select(key, value, upto.alias("reached"), low.alias("low"), high.alias("high"))
    both = [F.min(F.when(F.col("reached") >= F.col(c), F.col(value))) for c in ("low", "high")]
    return ordered.groupBy(key).agg(((both[0] + both[1]) / 2).alias("median"))
