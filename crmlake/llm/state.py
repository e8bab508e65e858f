"""Intermediate results kept in the shared folder, so that losing an executor costs no recomputation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlake.session import saved

__all__ = ["hashed_sample", "saved", "small_batches"]


def hashed_sample(rows: DataFrame, key: Column, size: int) -> DataFrame:
    """About ``size`` of the rows, chosen by a hash of their key; all, if there are fewer.

    Each row is judged alone, so no task gathers candidates of the others.
    """
    share = min(1.0, size / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64(F.lit(size), key), F.lit(1 << 40)) < int(share * (1 << 40)))


def small_batches(texts: DataFrame, size: int = 4 << 20) -> DataFrame:
    """The same rows, in a session that hands them to Python in batches of up to ``size`` bytes.

    An executor and its Python workers each hold a batch more than once, and
    Spark's own limit of 64 MB would add up. Batches of short rows stay as they are.
    """
    conf = texts.sparkSession.conf
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if not 0 < int(conf.get(key).rstrip("b")) <= size:
        conf.set(key, size)
    return texts
