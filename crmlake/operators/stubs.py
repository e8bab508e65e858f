"""Placeholder rows for references whose parent row is missing.

References are collected with one pass per referencing table (its
reference columns exploded into rows), unioned and de-duplicated (a hash
aggregate that combines map-side, so a manager referenced by a third of
all rows costs one row per partition), then matched against the parent
keys.  No id set is ever collected to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def referenced_ids(refs: list[tuple[DataFrame, str | list[str]]]) -> DataFrame:
    """Distinct non-NULL, non-zero ids used by the given (table, column or columns) pairs.

    Several columns of one table are read in one pass (``explode`` of an
    array of the columns), so each table is scanned once.
    """
    parts = []
    for df, cols in refs:
        cols = [cols] if isinstance(cols, str) else list(cols)
        ref = F.col(cols[0]) if len(cols) == 1 else F.explode(F.array(*[F.col(c).cast("bigint") for c in cols]))
        parts.append(df.select(ref.alias("id")).select(F.col("id").cast("bigint").alias("id")))
    ids = parts[0]
    for p in parts[1:]:
        ids = ids.unionByName(p)
    return ids.where(F.col("id").isNotNull() & (F.col("id") != 0)).distinct()


def without_matches(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``left`` whose key has no row in ``right``.

    Written as an outer join plus a NULL filter rather than an anti join:
    the optimizer pushes anti joins below unions and aggregates, which here
    would rebuild the (derived) parent table once per union branch.  The
    outer join keeps one parent side, deduplicated first.
    """
    marks = right.select(*on).distinct().withColumn("__matched", F.lit(True))
    return left.join(marks, on, "left").where(F.col("__matched").isNull()).drop("__matched")


def missing_parents(refs: list[tuple[DataFrame, str | list[str]]], parents: DataFrame, key: str = "id") -> DataFrame:
    """Referenced ids that no parent row has (one row each)."""
    return without_matches(referenced_ids(refs), parents.select(F.col(key).alias("id")), ["id"])


def stub_rows(ids: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Placeholder rows for ``ids``: the given column expressions, marked as stubs."""
    return ids.select("id", *[expr.alias(name) for name, expr in columns.items()])


def with_stubs(real: DataFrame, stubs: DataFrame, stubs_are_missing: bool = False) -> DataFrame:
    """Real rows plus placeholders; a placeholder never replaces a real row.

    Set ``stubs_are_missing`` when the placeholders were built from ids
    absent from ``real`` (as :func:`missing_parents` does), which makes the
    guarding anti join redundant.
    """
    if not stubs_are_missing:
        stubs = without_matches(stubs, real.select("id"), ["id"])
    return real.unionByName(stubs, allowMissingColumns=True)
