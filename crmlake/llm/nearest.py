"""Exact nearest vectors by inner product, without scoring every pair.

Vectors are cut into ranges, and ranges into blocks with the highest and lowest
value of each component. A query's components and these values bound what any
vector of a block can score, so blocks are scored from the highest bound down
until none can reach the query's list any more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlake.llm.state import saved

RANGE = 8192
QUERIES = 1024
BLOCK = 32
PACKED = "part int, ids binary, width int, vectors binary"


def integer_vector(vector: Column, scale: int = 1024) -> Column:
    """Components as floor(scale * x); null if one is null or not finite. What a long can't hold becomes its nearest value."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _narrow(matrix: np.ndarray) -> np.ndarray:
    """Integers in four bytes each if they fit, else in eight."""
    return matrix.astype(np.int32) if len(matrix) and -(2**31) < matrix.min() and matrix.max() < 2**31 else matrix


def _matrix(data: bytes, rows: int, width: int) -> np.ndarray:
    return np.frombuffer(data, f"i{len(data) // (rows * width)}").reshape(rows, width)


def _pack(most: int):
    """Rows of ``part``, ``id`` and ``vector`` as rows of up to ``most`` vectors of one part and width."""

    def pack(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        part = batch.column(0).to_numpy()
        ids = batch.column(1).to_numpy()
        vectors = batch.column(2)
        offsets = vectors.offsets.to_numpy()
        values = vectors.values.to_numpy().astype(np.int64)
        widths = np.diff(offsets)
        for p, width in sorted(set(zip(part.tolist(), widths.tolist()))):
            rows = np.flatnonzero((part == p) & (widths == width))
            for at in range(0, len(rows), most):
                own = rows[at : at + most]
                matrix = _narrow(values[offsets[own][:, None] + np.arange(width)])
                yield pa.RecordBatch.from_pydict({"part": pa.array([p], pa.int32()), "ids": [ids[own].tobytes()], "width": pa.array([width], pa.int32()), "vectors": [matrix.tobytes()]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= most:
                yield from pack(pa.Table.from_batches(held).combine_chunks().to_batches()[0])
                held, rows = [], 0
        if rows:
            yield from pack(pa.Table.from_batches(held).combine_chunks().to_batches()[0])

    return run


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's ``k`` best of these vectors: its number, their ids and scores."""
    # Doubles hold the sums exactly below 2**53, and longs below 2**63; beyond, Python's integers do.
    most = float(np.abs(queries.astype(float)).max(initial=0)) * float(np.abs(vectors.astype(float)).max(initial=0)) * vectors.shape[1]
    kind = np.float64 if most < 2**53 else np.int64 if most < 2**62 else object
    # Vectors with the same strongest component are neighbours, which tightens the bounds.
    strongest = np.abs(vectors.astype(float)).argmax(axis=1)
    order = np.lexsort((vectors[np.arange(len(vectors)), strongest], strongest))
    vectors, ids, queries = vectors[order].astype(kind), ids[order], queries.astype(kind)
    starts = np.arange(0, len(vectors), BLOCK)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    for i, query in enumerate(queries):
        blocks = np.argsort(-bounds[i], kind="stable")
        best_ids, best_scores = np.zeros(0, np.int64), np.zeros(0, kind)
        at, step = 0, 4
        while at < len(blocks):
            chosen = blocks[at : at + step]
            if len(best_ids) == k:  # a block that only ties may hold a smaller id
                chosen = chosen[bounds[i][chosen] >= best_scores[-1]]
                if not len(chosen):
                    break
            rows = (starts[chosen][:, None] + np.arange(BLOCK)).ravel()
            rows = rows[rows < len(vectors)]
            rows = rows[ids[rows] != query_ids[i]]
            best_ids, best_scores = np.concatenate([best_ids, ids[rows]]), np.concatenate([best_scores, vectors[rows] @ query])
            by_id = np.argsort(best_ids, kind="stable")
            top = by_id[np.argsort(-best_scores[by_id], kind="stable")][:k]
            best_ids, best_scores = best_ids[top], best_scores[top]
            at, step = at + step, step * 2
        if kind is object:
            best_scores = np.clip(best_scores, -(2**63), 2**63 - 1)
        yield i, best_ids, best_scores.astype(np.int64)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, without its own id.

    Both tables have ``id`` and an integer ``vector``. Rows with a null in either
    take no part, and vectors are compared with those of the same width. Equal
    scores go to smaller ids, and scores beyond a long become its nearest value. A query id that is repeated counts once, with its
    smallest vector; repeated candidates each count. Returns ``query_id``,
    ``rank`` from 1, ``id`` and ``score``.
    """
    vectors = vectors.where("id is not null and vector is not null").select(F.col("id").cast("long").alias("id"), "vector")
    parts = -(-vectors.count() // RANGE) or 1
    ranges = vectors.repartitionByRange(parts, "id").select(F.spark_partition_id().alias("part"), "id", "vector")
    ranges = saved(ranges.mapInArrow(_pack(RANGE), PACKED))
    asked = queries.where("id is not null and vector is not null").groupBy(F.col("id").cast("long").alias("id")).agg(F.min("vector").alias("vector"))
    asked = asked.select(F.lit(0).alias("part"), "id", "vector").mapInArrow(_pack(QUERIES), PACKED)
    # Every block of queries meets every range: one row for each of the two, not for each pair of vectors.
    numbers = [row[0] for row in ranges.select("part").distinct().collect()]
    asked = asked.select(F.explode(F.array(*map(F.lit, numbers)) if numbers else F.array().cast("array<int>")).alias("part"), "width", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    met = ranges.repartition(parts, "part", "width").join(asked.repartition(parts, "part", "width"), ["part", "width"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, ids, rows, query_ids, asking in zip(*(c.to_pylist() for c in batch.columns)):
                query_ids = np.frombuffer(query_ids, np.int64)
                ids = np.frombuffer(ids, np.int64)
                found = list(_best(_matrix(asking, len(query_ids), width), query_ids, _matrix(rows, len(ids), width), ids, k))
                numbers = np.repeat([i for i, _, _ in found], [len(x) for _, x, _ in found]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[numbers]), pa.array(np.concatenate([x for _, x, _ in found])), pa.array(np.concatenate([x for _, _, x in found]))], ["query_id", "id", "score"])

    scored = met.select("width", "ids", "vectors", "query_ids", "queries").mapInArrow(score, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For every hundredth vector, the ten others with the highest integer inner product."""
    table = spark.read.parquet(f"{root}/embeddings.parquet")
    vectors = table.select(F.col("vec_id").alias("id"), integer_vector(F.col("embedding")).alias("vector"))
    return nearest(vectors, vectors.where("id % 100 = 0")).withColumnRenamed("id", "vec_id")
