"""Quality of documents, learned from labelled ones by boosted trees over their statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.llm import boosting, textscan
from crmlake.llm.state import hashed_sample, small_batches

#: Labelled documents that the trees learn from, about.
SAMPLED = 20_000
PREDICTED_FROM = 0.5
WINDOW = 5

SPACES = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
#: Kinds of bytes whose share of a text counts.
KINDS = {
    "spaces": SPACES,
    "capitals": np.isin(np.arange(256), list(range(65, 91))),
    "digits": np.isin(np.arange(256), list(range(48, 58))),
    "stops": np.isin(np.arange(256), list(b".,;:")),
    "calls": np.isin(np.arange(256), list(b"!?")),
    "marks": np.isin(np.arange(256), list(b"\"'()-")),
    "symbols": np.isin(np.arange(256), list(b"#*$%&|<>@[]^_`{}~=+/\\")),
    "beyond_ascii": np.arange(256) > 127,
    "controls": np.isin(np.arange(256), [*range(0, 9), *range(14, 32), 127]),
}
STATISTICS = [*KINDS, "bytes", "words", "word_length", "length_spread", "words_per_line", "repeated_lines", "different_words", "doubled_words", "repeated_windows", "words_per_stop"]


def _different(owner: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """How many different values each of ``n`` owners has."""
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.append(True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1]))[: len(owner)]
    return np.bincount(owner[new], minlength=n)


def statistics(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each block of texts, a row of ``STATISTICS`` per text; a null text is empty."""
    for block in textscan.blocks(texts):
        n, data = len(block), block.data
        size = block.ends - block.starts

        def within(member: np.ndarray) -> np.ndarray:
            total = np.append(0, np.cumsum(member))
            return total[block.ends] - total[block.starts]

        kinds = {name: within(kind[data]) for name, kind in KINDS.items()}
        starts, ends = textscan.runs(~SPACES[data], block.starts)
        sums = textscan.prefix_hash(data)
        owner = np.searchsorted(block.starts, starts, side="right") - 1
        words, hashes, length = np.bincount(owner, minlength=n), textscan.span_hash(sums, starts, ends), ends - starts
        mean = np.bincount(owner, length, n) / np.maximum(words, 1)
        spread = np.sqrt(np.maximum(np.bincount(owner, length**2, n) / np.maximum(words, 1) - mean**2, 0))
        same = (owner[1:] == owner[:-1]) & (hashes[1:] == hashes[:-1])
        line_starts, line_ends = textscan.runs(data != 10, block.starts)
        line_owner = np.searchsorted(block.starts, line_starts, side="right") - 1
        lines = np.bincount(line_owner, minlength=n)
        windows, at = textscan.windows(owner, hashes, WINDOW)
        found = np.bincount(owner[at], minlength=n)
        columns = [
            *(k / np.maximum(size, 1) for k in kinds.values()),
            np.log1p(size), np.log1p(words), mean, spread, words / np.maximum(lines, 1),
            (lines - _different(line_owner, textscan.span_hash(sums, line_starts, line_ends), n)) / np.maximum(lines, 1),
            _different(owner, hashes, n) / np.maximum(words, 1),
            np.bincount(owner[1:][same], minlength=n) / np.maximum(words, 1),
            (found - _different(owner[at], windows, n)) / np.maximum(found, 1),
            words / (kinds["stops"] + kinds["calls"] + 1),
        ]
        yield np.stack(columns, axis=1)


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from: a fixed third by id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, sampled: int = SAMPLED) -> boosting.Trees:
    """Trees from about ``sampled`` labelled documents that aren't held out, drawn by a hash of their ids.

    A document with several labels is good if all say so; null labels are none.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
    known = hashed_sample(known, F.col("doc_id"), sampled).groupBy("doc_id").agg(F.min("quality").cast("double").alias("quality"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textscan.parts(batches):
            at = 0
            for rows in statistics(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(rows)), *map(pa.array, rows.T)], ["quality", *STATISTICS])
                at += len(rows)

    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")  # bounded by the sample
    columns = ", ".join(f"{name} double" for name in ("quality", *STATISTICS))
    rows = small_batches(texts.select("quality", "text")).mapInArrow(run, columns).toPandas().to_numpy(float)
    rows = rows[np.lexsort(rows.T)]
    return boosting.fit(rows[:, 1:], rows[:, 0])


def score(docs: DataFrame, trees: boosting.Trees) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` from 0 to 1, the higher the better, and ``predicted``.

    Only the whole text counts. Null and empty texts have the statistics of a text
    without a byte, and rows that repeat an id each return.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textscan.parts(batches):
            at = 0
            for rows in statistics(batch.column(1)):
                p = trees.probabilities(rows)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(p)), pa.array(p), pa.array((p >= PREDICTED_FROM).astype(np.int32))], ["doc_id", "score", "predicted"])
                at += len(p)

    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    return small_batches(docs.select("doc_id", "text")).mapInArrow(run, f"doc_id {kind}, score double, predicted int")


def classified_documents(spark: SparkSession, root: str) -> DataFrame:
    """The learned quality of every document, and whether its label was held out of learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    trees = learn(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score(docs, trees).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
