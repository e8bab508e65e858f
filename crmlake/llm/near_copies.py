"""Near copies among documents, by sets of five-word shingles.

Every shingle of a text is a region, as wide as its weight, at which darts are
thrown that depend on the shingle alone. The earliest dart in each of
a signature's coordinates is the same for two texts with a probability equal to
their weighted Jaccard similarity, and drawing it costs time in proportion to
the text, not to text times coordinates. Texts that share a band of coordinates
are candidates, whose similarity is then computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.llm import textscan
from crmlake.operators.components import components
from crmlake.llm.state import saved, small_batches

SHINGLE = 5
SIMILARITY = 0.8
#: A pair at the least similarity shares none of the bands in one of 14,000 cases.
BANDS, BAND_ROWS = 25, 5
COORDINATES = BANDS * BAND_ROWS
#: Darts expected per text: enough for all but a few texts to fill every coordinate.
DARTS = COORDINATES * (np.log(COORDINATES) + 4)
#: Texts of one bucket that are compared with each other in one step.
GROUP = 64
LETTER = np.array([chr(c).isalnum() if c < 128 else True for c in range(256)])


def shingles(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of texts: their number, and the owner, hash and weight of each distinct shingle.

    A shingle weighs 1 however often it occurs: texts that share nothing but a
    line which they repeat aren't alike. Words are runs of letters and digits in lower case. A text with fewer than
    five words is one shingle; one without any is the shingle of its characters.
    """
    texts = pc.utf8_lower(texts.cast(pa.large_string()))
    for block in textscan.blocks(texts):
        starts, ends = textscan.runs(LETTER[block.data], block.starts)
        sums = textscan.prefix_hash(block.data)
        words = textscan.span_hash(sums, starts, ends)
        owner = np.searchsorted(block.starts, starts, side="right") - 1
        hashes, at = textscan.windows(owner, words, SHINGLE)
        owner, hashes = owner[at], hashes
        short = np.flatnonzero(np.bincount(owner, minlength=len(block)) == 0)
        if len(short):
            first, last = np.searchsorted(starts, block.starts[short]), np.searchsorted(starts, block.ends[short])
            whole = [textscan.mix(np.array([hash(tuple(words[a:b].tolist())) & (2**64 - 1)], np.uint64))[0] for a, b in zip(first, last)]
            whole = np.where(first < last, np.array(whole, np.uint64), textscan.span_hash(sums, block.starts[short], block.ends[short]))
            owner, hashes = np.concatenate([owner, short]), np.concatenate([hashes, whole])
        order = np.lexsort((hashes, owner))
        owner, hashes = owner[order], hashes[order]
        new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])))
        yield len(block), owner[new], hashes[new], np.ones(len(new))


#: Chances of 0, 1, 2, ... darts in a region of area one.
_POISSON = np.cumsum(np.exp(-1) / np.cumprod(np.append(1.0, np.arange(1.0, 12.0))))


def _unit(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(11)).astype(np.float64) / 2**53


def signatures(n: int, owner: np.ndarray, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``n`` weighted sets as rows of dart hashes, one per coordinate.

    An element of weight w owns the area [0, w) in weight by [0, inf) in time.
    It is cut into squares, each with its own darts. A set looks at times up to
    a limit that lets enough darts through, and at later ones if a coordinate
    stays empty. Every set has an element.
    """
    result = np.zeros((n, COORDINATES), np.uint64)
    total = np.bincount(owner, weights=weights, minlength=n)
    until = DARTS / np.maximum(total, 1e-9)
    todo = np.arange(n)
    while len(todo):
        rows = np.isin(owner, todo)
        own, element, weight = owner[rows], elements[rows], weights[rows]
        high, late = np.ceil(weight).astype(np.int64), np.ceil(until[own]).astype(np.int64)
        squares = high * late
        each = np.repeat(np.arange(len(own)), squares)
        number = np.arange(len(each)) - np.repeat(np.cumsum(squares) - squares, squares)
        up, time = number // late[each], number % late[each]
        seed = textscan.mix(element[each] + textscan.mix((up << 32 | time).astype(np.uint64)))
        count = np.searchsorted(_POISSON, _unit(seed), side="right")
        dart = np.repeat(np.arange(len(each)), count)
        nth = np.arange(len(dart)) - np.repeat(np.cumsum(count) - count, count)
        darts = textscan.mix(seed[dart] + (nth.astype(np.uint64) + np.uint64(1)) * np.uint64(textscan.BASE))
        when = time[dart] + _unit(darts)
        height = up[dart] + _unit(textscan.mix(darts + np.uint64(1)))
        who = own[each[dart]]
        inside = (height < weight[each[dart]]) & (when < until[who])
        darts, when, who = darts[inside], when[inside], who[inside]
        cell = who * COORDINATES + (textscan.mix(darts + np.uint64(2)) % np.uint64(COORDINATES)).astype(np.int64)
        order = np.lexsort((when, cell))
        cell, darts = cell[order], darts[order]
        first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])) if len(cell) else np.zeros(0, np.int64)
        filled = np.zeros(n * COORDINATES, bool)
        filled[cell[first]] = True
        result.reshape(-1)[cell[first]] = darts[first]
        todo = todo[~filled.reshape(n, COORDINATES)[todo].all(axis=1)]
        until[todo] *= 2
    return result


def _signed(docs: DataFrame) -> DataFrame:
    """``id``, the bucket of each band, and two sums that are equal for equal sets of shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textscan.parts(batches):
            at = 0
            for n, owner, elements, weights in shingles(batch.column(1)):
                rows = signatures(n, owner, elements, weights)
                buckets = np.zeros((n, BANDS), np.uint64)
                for k in range(BAND_ROWS):
                    buckets = textscan.mix(buckets * np.uint64(31) + rows[:, k::BAND_ROWS])
                buckets = textscan.mix(buckets + np.arange(BANDS, dtype=np.uint64))
                first = np.searchsorted(owner, np.arange(n))
                sums = [np.add.reduceat(textscan.mix(elements + np.uint64(s)), first).view(np.int64) for s in (3, 4)]
                flat = pa.ListArray.from_arrays(pa.array(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32)), pa.array(buckets.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, n), flat, *map(pa.array, sums)], ["id", "buckets", "sum1", "sum2"])
                at += n

    return small_batches(docs).mapInArrow(run, "id long, buckets array<long>, sum1 long, sum2 long")


def _sets(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's shingle hashes, in ascending order, and their weights."""
    found = []
    for n, owner, elements, weights in shingles(texts):
        cut = np.searchsorted(owner, np.arange(n + 1))
        found += [(elements[a:b], weights[a:b]) for a, b in zip(cut[:-1], cut[1:])]
    return found


def similarity(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two sets of shingles."""
    _, i, j = np.intersect1d(one[0], other[0], assume_unique=True, return_indices=True)
    shared = np.minimum(one[1][i], other[1][j]).sum()
    return shared / (one[1].sum() + other[1].sum() - shared)


def _similar(pairs: DataFrame, least: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                right = [similarity(x, y) >= least for x, y in zip(_sets(part.column(2)), _sets(part.column(3)))]
                yield part.select(["a", "b"]).filter(pa.array(right, pa.bool_()))
            textscan.release()

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _grouped(members: DataFrame, least: float) -> DataFrame:
    """Links between members of one bucket that belong to different components.

    Members are dealt to groups of bounded size, and each pair of groups is
    compared in one step. A pair that shares several buckets is compared in the
    first of them alone.
    """
    size = members.groupBy("bucket").agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    dealt = members.join(size, "bucket").withColumn("groups", F.ceil(F.col("size") / GROUP).cast("int"))
    dealt = dealt.withColumn("group", F.pmod(F.xxhash64("id"), F.col("groups")).cast("int"))
    groups = dealt.groupBy("bucket", "group", "groups").agg(F.collect_list(F.struct("id", "component", "buckets", "text")).alias("rows"))
    left = groups.select("bucket", F.col("group").alias("i"), F.explode(F.sequence("group", F.col("groups") - 1)).alias("j"), F.col("rows").alias("left"))
    met = left.join(groups.select("bucket", F.col("group").alias("j"), F.col("rows").alias("right")), ["bucket", "j"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                bucket, same = batch.column(0)[row].as_py(), batch.column(1)[row].as_py()
                sides = []
                for column in (2, 3):
                    rows = batch.column(column)[row].values
                    ids, component, buckets, texts = (rows.field(k) for k in range(4))
                    sides.append((ids.to_numpy(), component.to_numpy(), buckets.flatten().to_numpy().reshape(-1, BANDS), _sets(texts)))
                found = []
                for i, (a, c, own, one) in enumerate(zip(*sides[0])):
                    shared = sides[1][2] == own
                    first = own[shared.argmax(axis=1)] == bucket
                    wanted = first & (sides[1][1] != c) & ((sides[1][0] > a) if same else True)
                    found += [(a, sides[1][0][j]) for j in np.flatnonzero(wanted) if similarity(one, sides[1][3][j]) >= least]
                yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"])
            textscan.release()

    return met.select("bucket", F.col("i") == F.col("j"), "left", "right").mapInArrow(run, "a long, b long")


def classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id`` and ``class_id``, the smallest id among its near copies.

    Texts with a weighted Jaccard similarity of at least ``least`` are linked, and
    linked texts share a class. Texts without a word are alike only if they are
    equal. A null text is its own class, and a row without an id has none. Rows
    that repeat an id each return.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    signed = saved(_signed(texts.where("id is not null and text is not null")))
    # Equal sets of shingles need no comparison: the smallest id stands for them.
    same = signed.groupBy("sum1", "sum2").agg(F.min("id").alias("first"))
    firsts = signed.join(same, ["sum1", "sum2"]).select("id", "first", "buckets").distinct()
    bucketed = firsts.where("id = first").select("id", "buckets", F.explode("buckets").alias("bucket"))
    shared = bucketed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = saved(bucketed.select("id", "bucket").join(shared, "bucket"))
    # In each bucket, the text that shares most with others is compared with all: often the one they were copied from.
    central = members.groupBy("id").agg(F.sum("size").alias("others"))
    pivots = members.join(central, "id").groupBy("bucket").agg(F.max(F.struct("others", (-F.col("id")).alias("id"))).alias("top"))
    pairs = members.join(pivots, "bucket").select((-F.col("top.id")).alias("a"), F.col("id").alias("b")).where("a <> b").distinct()
    chosen = members.select("id").distinct()
    known = saved(texts.join(chosen, "id").dropDuplicates(["id"]))
    pairs = pairs.join(known.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(known.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    links = saved(_similar(pairs, least))
    stars = components(links)
    # What a bucket still holds of different components is compared in groups.
    placed = members.join(stars.withColumnsRenamed({"a": "id", "b": "component"}), "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("component"))
    open_buckets = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket")
    rest = placed.join(open_buckets, "bucket").join(known, "id").join(firsts.select("id", "buckets"), "id")
    more = saved(_grouped(rest, least))
    final = components(stars.unionByName(more)) if more.limit(1).count() else stars
    joined = firsts.select("id", "first").join(final.withColumnsRenamed({"a": "first", "b": "lowest"}), "first", "left")
    joined = joined.select(F.col("id").alias("known"), F.coalesce("lowest", "first").alias("class_id"))
    return docs.select("doc_id").join(joined, F.col("doc_id").cast("long") == F.col("known"), "left").select("doc_id", F.coalesce("class_id", F.col("doc_id").cast("long")).alias("class_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the smallest id, with all its columns. Rows without an id stay."""
    copies = classes(docs).where("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def near_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return classes(spark.read.parquet(f"{root}/documents.parquet"))
