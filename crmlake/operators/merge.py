"""Keyed merges of a batch into a table, expressed as joins.

Without a transactional table format there is no ``MERGE``: a merge is a
join that yields the next snapshot, written to a new location.  Both
sides are partitioned by the key, so the join is a single co-partitioned
shuffle, and every function here is pure (the same inputs give the same
snapshot), so replaying a batch is harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlake.operators.versions import latest_versions

MATCH = "__in_batch"


def keyed_upsert(target: DataFrame, batch: DataFrame, key: str, order: Column | None = None) -> DataFrame:
    """Insert new keys and replace the supplied columns of existing ones, NULLs included.

    When ``order`` (a struct expression valid on both sides) is given, a
    batch row replaces a stored row only if its order is not lower, so a
    late, older version never overwrites a newer one and a replay changes
    nothing.  Columns absent from the batch keep their stored values.
    """
    if order is not None:
        batch = latest_versions(batch.withColumn("__order", order), key, "__order")
    cols = [c for c in batch.columns if c != key]
    t = target.select(key, *[F.col(c).alias(f"__stored_{c}") for c in target.columns if c != key],
                      (order.alias("__stored_order") if order is not None else F.lit(None).alias("__stored_order")))
    b = batch.select(key, *[F.col(c).alias(f"__batch_{c}") for c in cols],
                     (order.alias("__batch_order") if order is not None else F.lit(None).alias("__batch_order")),
                     F.lit(True).alias(MATCH))
    j = t.join(b, key, "full_outer")
    take_new = F.coalesce(F.col(MATCH), F.lit(False))
    if order is not None:
        take_new = take_new & (F.col("__stored_order").isNull() | (F.col("__batch_order") >= F.col("__stored_order")))
    out = [F.col(key)]
    for c in target.columns:
        if c == key:
            continue
        if c in cols:
            out.append(F.when(take_new, F.col(f"__batch_{c}")).otherwise(F.col(f"__stored_{c}")).alias(c))
        else:
            out.append(F.col(f"__stored_{c}").alias(c))
    for c in cols:
        if c not in target.columns:
            out.append(F.when(take_new, F.col(f"__batch_{c}")).alias(c))
    return j.select(*out)


def column_patch(target: DataFrame, patch: DataFrame, key: str, columns: list[str],
                 insert: bool = False) -> DataFrame:
    """Overwrite only ``columns`` of matched rows; an explicit NULL in the patch clears the value.

    With ``insert=False`` (update-only) patch keys missing from the target
    are dropped; with ``insert=True`` they become new rows.
    """
    p = patch.select(key, *[F.col(c).alias(f"__patch_{c}") for c in columns], F.lit(True).alias(MATCH))
    how = "full_outer" if insert else "left"
    j = target.join(p, key, how)
    hit = F.coalesce(F.col(MATCH), F.lit(False))
    out = []
    for c in target.columns:
        if c in columns:
            out.append(F.when(hit, F.col(f"__patch_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    for c in columns:
        if c not in target.columns:
            out.append(F.col(f"__patch_{c}").alias(c))
    return j.select(*out)


def cascade_delete(parent: DataFrame, child: DataFrame, ids: DataFrame, parent_key: str = "id",
                   child_key: str = "deal_id") -> tuple[DataFrame, DataFrame]:
    """Remove ``ids`` from the parent table and the child rows that reference them."""
    doomed = ids.select(F.col(ids.columns[0]).alias("_id")).distinct()
    kept_parent = parent.join(doomed, parent[parent_key] == doomed["_id"], "left_anti")
    kept_child = child.join(doomed, child[child_key] == doomed["_id"], "left_anti")
    return kept_parent, kept_child
