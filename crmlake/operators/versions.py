"""Pick the current version of each key.

Selection is one hash aggregate with ``max_by`` over an ordering struct,
not a window: the aggregate combines map-side, so a key that re-lands in
many runs (or a hot key holding a large share of rows) is reduced to one
row per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_COL = "_version"


def latest_versions(df: DataFrame, key: str | list[str], order: str | Column = ORDER_COL,
                    keep_order: bool = False) -> DataFrame:
    """One row per key: the row whose ``order`` struct is greatest.

    ``order`` must be a struct whose fields, compared left to right, rank
    versions; it is dropped from the result unless ``keep_order`` is set.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order_col = F.col(order) if isinstance(order, str) else order
    order_name = order if isinstance(order, str) else None
    values = [c for c in df.columns if c not in keys and (keep_order or c != order_name)]
    if not values:
        return df.select(*keys).distinct()
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*values), order_col).alias("_latest"))
    return picked.select(*keys, *[F.col("_latest").getField(c).alias(c) for c in values])


def landing_order(modified: Column) -> Column:
    """Version rank of a landed row: modification instant, then landing time and place."""
    return F.struct(
        modified.alias("modified"),
        F.col("landed_at"),
        F.col("run_id"),
        F.col("shard"),
        F.col("page_start"),
        F.col("page_pos"),
    )
