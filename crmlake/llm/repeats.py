"""Passages that an earlier document holds too, found exactly, byte by byte.

Every 50-byte string is known by the lowest hash among the 25-byte strings in it,
its anchor: equal strings have equal anchors. Neighbouring strings with the same
anchor form a segment, and only hashes of segments are shuffled. A segment that
an earlier document repeats whole is settled by that. Where documents differ
within segments of one anchor, at the edges of passages and around edits, a
suffix array of these segments decides. Where very many segments of one anchor
differ, around a passage that much of the corpus holds, their strings are dealt
one by one by their own hashes instead, so that no task sorts them all.
"""

from __future__ import annotations

import gc
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.llm import textscan
from crmlake.llm.state import saved, small_batches
from crmlake.llm.suffixes import suffix_array

LENGTH, ANCHOR = 50, 25
#: Strings of a segment at most, so that its size fits a byte; in text that repeats itself anchors reach further.
LONGEST = 255 - LENGTH + 1
#: Bytes of text whose anchors one task compares at a time.
PER_PART = 6 << 20
#: Anchors that a task holds before it sends them on.
HELD = 500_000
#: Undecided segments of one anchor from which their strings are dealt one by one, and the mark of such an anchor.
COMMON, COMMON_MARK = 1_000, np.uint64(1 << 63)

SEGMENT = np.dtype([("anchor", "u8"), ("text", "u8"), ("doc", "i8"), ("start", "i4"), ("end", "i4")])
SPAN = np.dtype([("doc", "i8"), ("start", "i4"), ("end", "i4"), ("anchor", "u8")])
PACKED = "part int, kind int, rows binary"


def _segments(block: textscan.Block, ids: np.ndarray) -> np.ndarray:
    """The segments of a block's texts, with byte positions in their text."""
    n = len(block.data)
    if n < LENGTH:
        return np.zeros(0, SEGMENT)
    sums = textscan.prefix_hash(block.data)
    at = np.arange(n - ANCHOR + 1)
    low = textscan.span_hash(sums, at, at + ANCHOR)
    wanted, width = LENGTH - ANCHOR + 1, 1
    while width < wanted:  # lowest of ever more neighbours
        step = min(width, wanted - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    owner = np.repeat(np.arange(len(block)), block.ends - block.starts)[: len(low)]
    whole = np.arange(len(low)) + LENGTH <= block.ends[owner]
    edge = np.flatnonzero(np.append(True, (low[1:] != low[:-1]) | (owner[1:] != owner[:-1]) | (whole[1:] != whole[:-1])))
    pieces = -(-np.diff(np.append(edge, len(low))) // LONGEST)
    edge = np.repeat(edge, pieces) + LONGEST * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    last = np.append(edge[1:], len(low)) - 1 + LENGTH
    edge, last = edge[whole[edge]], last[whole[edge]]
    rows = np.zeros(len(edge), SEGMENT)
    rows["anchor"], rows["text"], rows["doc"] = low[edge], textscan.span_hash(sums, edge, last), ids[owner[edge]]
    rows["start"], rows["end"] = edge - block.starts[owner[edge]], last - block.starts[owner[edge]]
    return rows


def _settle(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The segments in order, and which of them a smaller document among these repeats whole."""
    rows = rows[np.lexsort((rows["start"], rows["doc"], rows["text"], rows["anchor"]))]
    new = np.append(True, (rows["text"][1:] != rows["text"][:-1]) | (rows["anchor"][1:] != rows["anchor"][:-1]))[: len(rows)]
    return rows, rows["doc"] > rows["doc"][np.flatnonzero(new)[np.cumsum(new) - 1]]


def _merged(spans: np.ndarray) -> np.ndarray:
    """Overlapping and touching spans of a document as one."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort((spans["start"], spans["doc"]))]
    # Positions are shifted by document, so that one running maximum serves all.
    number = np.cumsum(np.append(0, spans["doc"][1:] != spans["doc"][:-1])) * (1 << 32)
    reach = np.maximum.accumulate(spans["end"] + number)
    first = np.flatnonzero(np.append(True, spans["start"][1:] + number[1:] > reach[:-1]))
    result = spans[first].copy()
    result["end"] = (reach - number)[np.append(first[1:], len(spans)) - 1]
    return result


def _as_spans(rows: np.ndarray, open_rows: bool = False) -> np.ndarray:
    spans = np.zeros(len(rows), SPAN)
    for name in ("doc", "start", "end"):
        spans[name] = rows[name]
    if open_rows:
        spans["anchor"] = rows["anchor"] | np.uint64(1)
    return spans


#: How segments are shuffled: byte by byte of each column, in order of document and start, which compresses well.
#: Within a part, 4 bytes of an anchor and 6 of a segment's hash are enough: there are more parts, not larger ones, for more text.
COLUMNS = {"anchor": ("u4", 4), "text": ("u8", 6), "doc": ("i8", 8), "start": ("i4", 4), "size": ("u1", 1)}
ROW_BYTES = sum(width for _, width in COLUMNS.values())


def _bytes_apart(values: np.ndarray, width: int) -> bytes:
    """All lowest bytes of the values, then all second ones, and so on up to ``width`` of them."""
    return values.view("u1").reshape(len(values), values.itemsize).T[:width].tobytes()


def _packed(rows: np.ndarray) -> bytes:
    if rows.dtype != SEGMENT:
        return rows.tobytes()
    values = {name: rows[name] for name in ("text", "doc", "start")} | {"anchor": rows["anchor"] >> np.uint64(32), "size": rows["end"] - rows["start"]}
    return b"".join(_bytes_apart(values[name].astype(kind), width) for name, (kind, width) in COLUMNS.items())


def _segment_rows(packed: list[bytes]) -> np.ndarray:
    result, at = np.zeros(sum(map(len, packed)) // ROW_BYTES, SEGMENT), 0
    for data in packed:
        n, offset = len(data) // ROW_BYTES, 0
        own = result[at : at + n]
        for name, (kind, width) in COLUMNS.items():
            values = np.zeros(n, kind)
            values.view("u1").reshape(n, values.itemsize)[:, :width] = np.frombuffer(data, "u1", n * width, offset).reshape(width, n).T
            offset += n * width
            if name == "size":
                own["end"] = own["start"] + values
            else:
                own[name] = values
        at += n
    return result


def _dealt(rows: np.ndarray, keys: np.ndarray, parts: int, kind: int) -> pa.RecordBatch:
    """Rows packed by the part that their key belongs to."""
    part = (textscan.mix(keys.astype(np.uint64)) % np.uint64(parts)).astype(np.int32)
    order = np.lexsort((rows["start"], rows["doc"], part))
    rows, part = rows[order], part[order]
    cut = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else np.zeros(0, np.int64)
    packed = [_packed(rows[a:b]) for a, b in zip(cut, np.append(cut[1:], len(rows)))]
    return pa.RecordBatch.from_arrays([pa.array(part[cut], pa.int32()), pa.array(np.full(len(cut), kind, np.int32)), pa.array(packed, pa.binary())], ["part", "kind", "rows"])


def _unpacked(table: pa.Table, kind: int, dtype: np.dtype) -> np.ndarray:
    rows = table.filter(pc.equal(table["kind"], kind))["rows"].to_pylist()
    return _segment_rows(rows) if dtype == SEGMENT else np.frombuffer(b"".join(rows), dtype)


def _table(batches: list[pa.RecordBatch]) -> pa.Table:
    return pa.Table.from_batches(batches)


def _find(texts: DataFrame, parts: int) -> DataFrame:
    """Per document: spans that are settled (anchor 0), and those that a suffix array must decide."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def send() -> Iterator[pa.RecordBatch]:
            rows, covered = _settle(np.concatenate(held))
            done = _merged(_as_spans(rows[covered]))
            yield _dealt(rows[~covered], rows["anchor"][~covered], parts, 0)
            yield _dealt(done, done["doc"], parts, 1)

        held: list[np.ndarray] = []
        for batch in textscan.parts(batches):
            ids = batch.column(0).to_numpy()
            for block in textscan.blocks(batch.column(1)):
                held.append(_segments(block, ids[block.first : block.first + len(block)]))
                if sum(map(len, held)) > HELD:
                    yield from send()
                    held = []
        if held:
            yield from send()

    def compare(table: pa.Table) -> pa.Table:
        rows, covered = _settle(_unpacked(table, 0, SEGMENT))
        # An anchor whose segments differ may still share strings.
        new = np.append(True, rows["anchor"][1:] != rows["anchor"][:-1])[: len(rows)]
        first = np.flatnonzero(new)
        text = rows["text"]
        mixed = (np.minimum.reduceat(text, first) != np.maximum.reduceat(text, first))[np.cumsum(new) - 1] if len(rows) else new
        left = ~covered & mixed
        common = (np.add.reduceat(left, first, dtype=np.int64) > COMMON)[np.cumsum(new) - 1] if len(rows) else new
        undecided = _as_spans(rows[left], True)
        undecided["anchor"][common[left]] |= COMMON_MARK
        spans = np.concatenate([_merged(_as_spans(rows[covered])), undecided, _unpacked(table, 1, SPAN)])
        result = _table([_dealt(spans, spans["doc"], parts, 0)])
        del table, rows, covered, new, first, text, mixed, left, common, undecided, spans
        textscan.release()
        return result

    dealt = small_batches(texts).mapInArrow(scan, PACKED).groupBy("part").applyInArrow(compare, PACKED)
    return dealt.groupBy("part").applyInArrow(_by_document, "id long, spans binary, undecided binary")


def _by_document(table: pa.Table) -> pa.Table:
    spans = _unpacked(table, 0, SPAN)
    done, rest = _merged(spans[spans["anchor"] == 0]), spans[spans["anchor"] != 0]
    rest = rest[np.argsort(rest["doc"], kind="stable")]
    ids = np.unique(spans["doc"])
    columns = []
    for rows in (done, rest):
        cut = np.searchsorted(rows["doc"], ids), np.searchsorted(rows["doc"], ids, side="right")
        columns.append(pa.array([rows[a:b].tobytes() if a < b else None for a, b in zip(*cut)], pa.binary()))
    return pa.table([pa.array(ids), *columns], ["id", "spans", "undecided"])


def covered_windows(data: np.ndarray, sizes: np.ndarray, docs: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which of the ``length``-byte strings of these texts a text of a smaller document holds too.

    The texts lie end to end in ``data``; the result has an entry for each string, in order.
    """
    count = sizes - length + 1
    total, begin = np.cumsum(count), np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), count)
    at = np.arange(len(owner)) + np.repeat(begin - (total - count), count)
    result = np.zeros(len(owner), bool)
    # Strings that occur once can't be repeated: only runs of others are sorted, and equal runs once.
    sums = textscan.prefix_hash(data)
    _, each, times = np.unique(textscan.span_hash(sums, at, at + length), return_inverse=True, return_counts=True)
    shared = times[each] > 1
    edge = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (shared[1:] != shared[:-1]))[: len(owner)])
    size = np.diff(np.append(edge, len(owner)))
    edge, size = edge[shared[edge]], size[shared[edge]]
    if not len(edge):
        return result
    doc = docs[owner[edge]]
    _, one, run = np.unique(textscan.span_hash(sums, at[edge], at[edge] + size - 1 + length), return_index=True, return_inverse=True)
    lowest = np.full(len(one), np.iinfo(np.int64).max)
    np.minimum.at(lowest, run, doc)
    letters = size[one] + length  # with a mark, below every byte, after each run
    starts = np.cumsum(letters) - letters
    text = np.zeros(letters.sum(), np.int64)
    inside = np.arange(len(text)) - np.repeat(starts, letters)
    real = inside < np.repeat(letters - 1, letters)
    text[real] = data[(np.repeat(at[edge[one]], letters) + inside)[real]].astype(np.int64) + 1
    order = suffix_array(text)
    order = order[inside[order] < np.repeat(size[one], letters)[order]]
    # Neighbours in the order that begin with the same string form a group.
    strings = np.lib.stride_tricks.sliding_window_view(text.astype(np.int16), length)
    new = np.ones(len(order), bool)
    for a in range(1, len(order), 100_000):
        b = min(a + 100_000, len(order))
        new[a:b] = (strings[order[a:b]] != strings[order[a - 1 : b - 1]]).any(axis=1)
    held_by = np.repeat(lowest, letters)
    group = np.minimum.reduceat(held_by[order], np.flatnonzero(new))
    held_by[order] = group[np.cumsum(new) - 1]
    spread = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    result[np.repeat(edge, size) + spread] = held_by[np.repeat(starts[run], size) + spread] < np.repeat(doc, size)
    return result


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with their id as ``_key``, which is never null.

    Without a filter on null keys, both joins with the texts read the same shuffle.
    """
    return docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), F.lit(np.iinfo(np.int64).min)))


def _strings(spans: np.ndarray, pieces: list[bytes]) -> np.ndarray:
    """Every 50-byte string of these spans as a segment of its own, known by its hash."""
    data, sizes = np.frombuffer(b"".join(pieces), np.uint8), (spans["end"] - spans["start"]).astype(np.int64)
    count = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(spans)), count)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    at = np.repeat(np.cumsum(sizes) - sizes, count) + inside
    rows = np.zeros(len(owner), SEGMENT)
    rows["anchor"] = rows["text"] = textscan.span_hash(textscan.prefix_hash(data), at, at + LENGTH)
    rows["doc"], rows["start"] = spans["doc"][owner], spans["start"][owner] + inside
    rows["end"] = rows["start"] + LENGTH
    return rows


def _shares(spans: np.ndarray, pieces: list[bytes], parts: int) -> Iterator[pa.RecordBatch]:
    """Undecided spans and their bytes by part: strings of common anchors (kind 0), what these settle here (1), and whole segments (2)."""
    common = spans["anchor"] >= COMMON_MARK
    if common.any():
        rows, covered = _settle(_strings(spans[common], [pieces[i] for i in np.flatnonzero(common)]))
        done = _merged(_as_spans(rows[covered]))
        for batch in (_dealt(rows[~covered], rows["anchor"][~covered], parts, 0), _dealt(done, done["doc"], parts, 1)):
            yield batch.append_column("bytes", pa.nulls(batch.num_rows, pa.binary()))
    rest = np.flatnonzero(~common)
    if len(rest):
        part = (textscan.mix(spans["anchor"][rest]) % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        edges = np.flatnonzero(np.append(True, np.diff(part[order]) != 0))
        groups = np.split(rest[order], edges[1:])
        yield pa.RecordBatch.from_arrays([pa.array(part[order[edges]]), pa.array(np.full(len(edges), 2, np.int32)), pa.array([spans[g].tobytes() for g in groups]), pa.array([b"".join(pieces[i] for i in g) for g in groups])], ["part", "kind", "rows", "bytes"])


def _decide(docs: DataFrame, found: DataFrame, parts: int) -> DataFrame:
    """Spans of the undecided segments that smaller documents hold too, per document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column(2)))
            for at in range(0, batch.num_rows, 1000):
                rows, pieces = [], []
                for text, undecided in zip(*(batch.slice(at, 1000).column(k) for k in (0, 1))):
                    text, spans = text.as_py().encode(), np.frombuffer(undecided.as_py(), SPAN)
                    rows.append(spans)
                    pieces += [text[a:b] for a, b in zip(spans["start"].tolist(), spans["end"].tolist())]
                if rows:
                    yield from _shares(np.concatenate(rows), pieces, parts)

    def decide(table: pa.Table) -> pa.Table:
        strings, covered = _settle(_unpacked(table, 0, SEGMENT))
        settled = [_merged(_as_spans(strings[covered])), _unpacked(table, 1, SPAN)]
        del strings, covered
        rows = _unpacked(table, 2, SPAN)
        data = np.frombuffer(b"".join(table.filter(pc.equal(table["kind"], 2))["bytes"].to_pylist()), np.uint8)
        sizes = (rows["end"] - rows["start"]).astype(np.int64)
        gc.disable()  # millions of lists without a cycle
        try:
            hit = covered_windows(data, sizes, rows["doc"])
        finally:
            gc.enable()
            textscan.release()
        count = sizes - LENGTH + 1
        owner = np.repeat(np.arange(len(rows)), count)[hit]
        spans = np.zeros(len(owner), SPAN)
        spans["doc"] = rows["doc"][owner]
        spans["start"] = rows["start"][owner] + (np.arange(len(hit)) - np.repeat(np.cumsum(count) - count, count))[hit]
        spans["end"] = spans["start"] + LENGTH
        spans = _merged(np.concatenate([spans, *settled]))
        return _table([_dealt(spans, spans["doc"], parts, 0)])

    undecided = found.where("undecided is not null").select("id", "undecided")
    texts = _keyed(docs.select("doc_id", "text")).join(undecided, F.col("_key") == F.col("id")).select("text", "undecided", "doc_id")
    dealt = texts.mapInArrow(cut, f"{PACKED}, bytes binary")
    return dealt.groupBy("part").applyInArrow(decide, PACKED).groupBy("part").applyInArrow(_by_document, "id long, spans binary, undecided binary")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``id`` and packed ``spans`` of each document that repeats a smaller one."""
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(8, -(-size // PER_PART))
    found = saved(_find(texts, parts))
    spans = found.select("id", "spans").unionByName(_decide(docs, found, parts).select("id", "spans"))
    return spans.where("spans is not null").groupBy("id").agg(F.collect_list("spans").alias("spans"))


def _kept(text: str | None, spans: list[bytes] | None) -> tuple[bytes, list[bytes]]:
    """A text's bytes, and the pieces of them that stay."""
    data = (text or "").encode()
    removed = _merged(np.frombuffer(b"".join(() if spans is None else spans), SPAN))
    starts, ends = [0, *removed["end"].tolist()], [*removed["start"].tolist(), len(data)]
    return data, [data[a:b] for a, b in zip(starts, ends)]


def _with_spans(docs: DataFrame) -> DataFrame:
    spans = repeated_spans(docs).select(F.col("id").alias("_id"), F.col("spans").alias("_spans"))
    same = (F.col("_key") == F.col("_id")) & F.col("doc_id").isNotNull()
    return _keyed(docs).join(spans, same, "left").drop("_id", "_key")


def digest(docs: DataFrame) -> DataFrame:
    """One row per document: its bytes, how many are removed in how many runs, and a digest of the rest.

    A byte goes if it lies in a 50-byte string that also starts in a document with
    a smaller id. Null texts are empty. Rows without an id are compared with none;
    rows that repeat an id are one document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data, kept = _kept(text.as_py(), spans.as_py())
                rows.append((len(data), len(data) - sum(map(len, kept)), len(kept) - 1, hashlib.sha256(b"".join(kept)).hexdigest()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    joined = _with_spans(docs.select("doc_id", "text"))
    return joined.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def drop_repeats(docs: DataFrame) -> DataFrame:
    """The documents without the passages that earlier ones hold; those of which nothing is left go.

    Characters that a cut would split are dropped. ``n_chars``, if there is one, follows the text.
    """

    @F.pandas_udf("string")
    def rest(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([b"".join(_kept(*row)[1]).decode(errors="ignore") for row in zip(texts, spans)], dtype=object)

    joined = _with_spans(docs)
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(rest("text", "_spans"))
    joined = joined.withColumn("text", text).where("_spans is null or length(trim(text)) > 0")
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return joined.select(docs.columns)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones hold."""
    return digest(spark.read.parquet(f"{root}/documents.parquet"))
