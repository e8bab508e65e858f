"""Spelling variants in a corpus: words one edit apart, each led to its common form.

The vocabulary is an acceptor, a machine whose paths spell its words, in which
states with the same continuations are one. Composed with a transducer that makes
one edit, and with the acceptor again, it spells the pairs of words that are one
edit apart. An edit lies in the first or the second half of a word, so the other
half leads both words to the same state: these states, reached from the front or
from the back, are the partitions, and each is searched on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlake.llm import textscan
from crmlake.llm.state import saved

LEAST_LETTERS = 7
LEAST_OCCURRENCES = 2
#: How many times as common as a variant its form is.
RATIO = 10
#: Words that one task composes at a time, unless a single partition holds more.
HELD = 100_000
#: Code points need so many bits.
POINT = 21
SYMBOL = (1 << POINT) - 1


def runs(docs: DataFrame, least: int = LEAST_LETTERS) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters with at least ``least`` of them, A to Z in lower case."""
    found = F.regexp_extract_all("text", F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{least},}}"), F.lit(0))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", F.explode(found).alias("word")).select("doc_id", F.translate("word", capitals, capitals.lower()).alias("word"))


class Acceptor:
    """Different rows of symbols of one width, in ascending order, as a minimal machine.

    ``arcs[d]`` leave states of depth d, in order of state and symbol. ``skipped``
    words of the state lie before those of the arc, which numbers all words.
    """

    def __init__(self, words: np.ndarray):
        n, self.width = words.shape
        fresh = np.ones((n, self.width), bool)
        fresh[1:] = np.logical_or.accumulate(words[1:] != words[:-1], axis=1)
        #: First word of each node of the tree of prefixes, its state, and a hash of the prefix.
        self.first = [np.zeros(min(n, 1), np.int64)] + [np.flatnonzero(fresh[:, d]) for d in range(self.width)]
        self.state: list[np.ndarray] = [np.zeros(len(f), np.int64) for f in self.first]
        self.prefix = [np.zeros(min(n, 1), np.uint64)]
        self.arcs: list[tuple[np.ndarray, ...]] = [()] * self.width
        spelled = np.zeros(n, np.uint64)
        for d in range(self.width):
            spelled = textscan.mix(spelled * np.uint64(31) + words[:, d].astype(np.uint64))
            self.prefix.append(spelled[self.first[d + 1]])
        for d in reversed(range(self.width)):
            first, below = self.first[d], self.first[d + 1]
            parent = np.searchsorted(first, below, side="right") - 1
            symbol, target = words[below, d].astype(np.int64), self.state[d + 1]
            each = textscan.mix(textscan.mix(symbol.astype(np.uint64)) + target.astype(np.uint64))
            continuations = np.add.reduceat(each, np.searchsorted(below, first)) if n else each
            _, example, self.state[d] = np.unique(continuations, return_index=True, return_inverse=True)
            own = np.zeros(len(first), bool)
            own[example] = True
            own = np.flatnonzero(own[parent])
            key = self.state[d][parent[own]] << POINT | symbol[own]
            order = np.argsort(key)
            own, key = own[order], key[order]
            self.arcs[d] = key, target[own], below[own] - first[parent[own]]

    def leaving(self, depth: int, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The arcs of each state: the state's place among ``states``, and the arc's number."""
        key = self.arcs[depth][0]
        start = np.searchsorted(key, states << POINT)
        count = np.searchsorted(key, (states + 1) << POINT) - start
        each = np.repeat(np.arange(len(states)), count)
        return each, np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count) + start[each]


def _step(one: Acceptor, d: int, other: Acceptor, e: int, rows: np.ndarray) -> np.ndarray:
    """Move pairs of states over equal symbols, from depth ``d`` of one acceptor and ``e`` of the other.

    A pair is a column: where its edit was made (depth and state), the numbers of
    both words so far, both states, and a symbol that mustn't be read now, or -1.
    """
    each, arc = one.leaving(d, rows[4])
    key, target, skipped = one.arcs[d]
    keys, targets, skips = other.arcs[e]
    symbol = key[arc] & SYMBOL
    wanted = rows[5][each] << POINT | symbol
    match = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    hit = (keys[match] == wanted) & (symbol != rows[6][each])
    each, arc, match = each[hit], arc[hit], match[hit]
    return np.stack([*rows[:2, each], rows[2][each] + skipped[arc], rows[3][each] + skips[match], target[arc], targets[match], np.full(len(each), -1)])


def _at_nodes(depth: int, origins: np.ndarray, rows: np.ndarray, i_first: np.ndarray, j_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs whose edit was made at a depth, at every node that has their origin."""
    low, high = np.searchsorted(rows[0], [depth, depth + 1])
    origin, i, j = rows[1:4, low:high]
    start = np.searchsorted(origin, origins)
    count = np.searchsorted(origin, origins, side="right") - start
    node = np.repeat(np.arange(len(origins)), count)
    at = np.arange(len(node)) - np.repeat(np.cumsum(count) - count, count) + start[node]
    return i_first[node] + i[at], j_first[node] + j[at]


def _in_order(rows: np.ndarray) -> np.ndarray:
    return rows[:, np.lexsort((rows[1], rows[0]))]


def replaced(words: Acceptor) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of words with one symbol replaced, each pair once; the first symbol is the partition."""
    rows = np.zeros((7, 0), np.int64)
    for d in range(1, words.width):
        key, target, skipped = words.arcs[d]
        state = key >> POINT
        later = np.searchsorted(state, state, side="right") - np.arange(len(key)) - 1
        a = np.repeat(np.arange(len(key)), later)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(later) - later, later)
        edits = np.stack([np.full(len(a), d), state[a], skipped[a], skipped[b], target[a], target[b], np.full(len(a), -1)])
        rows = np.concatenate([_step(words, d, words, d, rows), edits], axis=1)
    rows = _in_order(rows)
    for d in np.unique(rows[0]):
        yield _at_nodes(d, words.state[d], rows, words.first[d], words.first[d])


def inserted(words: Acceptor, longer: Acceptor, at_end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of words and longer words with one more symbol, each pair once.

    The edit is where the two first differ. Words that the longer one only
    continues are left out unless ``at_end`` is true for them.
    """
    rows, nodes = np.zeros((7, 0), np.int64), {}
    for d in range(1, words.width + 1):
        _, x, y = np.intersect1d(words.prefix[d], longer.prefix[d], assume_unique=True, return_indices=True)
        if d == words.width:
            x, y = x[at_end[x]], y[at_end[x]]
        both, origin = np.unique(words.state[d][x] << 32 | longer.state[d][y], return_inverse=True)
        nodes[d] = origin, words.first[d][x], longer.first[d][y]
        each, arc = longer.leaving(d, both & ((1 << 32) - 1))
        key, target, skipped = longer.arcs[d]
        edits = np.stack([np.full(len(each), d), each, np.zeros(len(each), np.int64), skipped[arc], both[each] >> 32, target[arc], key[arc] & SYMBOL])
        rows = np.concatenate([_step(words, d - 1, longer, d, rows), edits], axis=1)
    rows = _in_order(rows)
    for d in np.unique(rows[0]):
        origin, i_first, j_first = nodes[d]
        yield _at_nodes(d, origin, rows, i_first, j_first)


def _rows_of(partition: np.ndarray, tails: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Partitions and letters as sorted rows, and the order that sorts them."""
    letters = np.frombuffer("".join(tails.to_pylist()).encode("utf-32-le"), np.int32).reshape(-1, width)
    rows = np.column_stack([partition.astype(np.int32), letters])
    order = np.lexsort(rows.T[::-1])
    return rows[order], order


def _near(partitions: pa.Table) -> Iterator[pa.RecordBatch]:
    """Per word with a near one in its partition: their number, and the most common of them with its ``n``."""
    words = partitions["words"].combine_chunks()
    sizes = pc.list_value_length(words).to_numpy()
    own = np.repeat(np.arange(len(sizes)), sizes)
    words = words.flatten()
    tail, n, is_longer = words.field("tail"), words.field("n").to_numpy(), words.field("longer").to_numpy(zero_copy_only=False)
    half, front = (partitions[c].combine_chunks().take(pa.array(own)) for c in ("half", "front"))
    full = pc.if_else(front, pc.binary_join_element_wise(half, tail, ""), pc.binary_join_element_wise(tail, half, ""))
    rank = np.empty(len(full), np.int64)
    rank[pc.sort_indices(full).to_numpy()] = np.arange(len(full))
    front = front.to_numpy(zero_copy_only=False)
    width = pc.utf8_length(tail).to_numpy() - is_longer
    pairs = []
    for w in np.unique(width):
        short, long = (np.flatnonzero((width == w) & (is_longer == x)) for x in (False, True))
        one, order = _rows_of(own[short], tail.take(pa.array(short)), int(w))
        short, one = short[order], Acceptor(one)
        pairs += [(short[i], short[j]) for i, j in replaced(one)]
        if len(long) and len(short):
            other, order = _rows_of(own[long], tail.take(pa.array(long)), int(w) + 1)
            long = long[order]
            pairs += [(short[i], long[j]) for i, j in inserted(one, Acceptor(other), front[short])]
    a, b = (np.concatenate([p[k] for p in pairs]) for k in (0, 1))
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    order = np.lexsort((rank[b], -n[b], a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.append(True, a[1:] != a[:-1])) if len(a) else a
    counts = np.diff(np.append(first, len(a)))
    a, b = a[first], b[first]
    yield pa.RecordBatch.from_arrays([full.take(pa.array(a)), pa.array(counts), full.take(pa.array(b)), pa.array(n[b])], ["word", "n_near", "near", "near_n"])


def _partitions(vocabulary: DataFrame) -> DataFrame:
    """Words that share a half and have or exceed by one letter a length, with their other ends (``words``)."""

    def entry(longer: int, front: bool) -> Column:
        size = F.col("size") - longer
        shared = F.floor(size / 2) if front else size - F.floor(size / 2)
        half, tail = (F.left if front else F.right)("word", shared), (F.right if front else F.left)("word", F.col("size") - shared)
        return F.struct(size.alias("size"), F.lit(front).alias("front"), half.alias("half"), F.struct(tail.alias("tail"), "n", F.lit(bool(longer)).alias("longer")).alias("word"))

    entries = F.explode(F.array(*(entry(longer, front) for longer in (0, 1) for front in (True, False)))).alias("e")
    rows = vocabulary.withColumn("size", F.length("word")).where("size > 1").select(entries).select("e.*")
    return rows.groupBy("size", "front", "half").agg(F.collect_list("word").alias("words")).where("size(words) > 1 and exists(words, w -> not w.longer)")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For each ``word`` that has words one edit away: their number, and the most common one as ``near`` with its ``near_n``.

    The vocabulary has each ``word`` once, with its count ``n``. Of equally common
    words, the first in code-point order counts. Words of one letter have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("words").flatten())
            if size > HELD:
                yield from _near(pa.Table.from_batches(held))
                held, size = [], 0
        if size:
            yield from _near(pa.Table.from_batches(held))
        textscan.release()

    found = _partitions(vocabulary).mapInArrow(run, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.n")).alias("near_n"))


def _ends(forms: DataFrame) -> DataFrame:
    """Each ``word`` with a form and the last form that it leads to, as ``root``; every step doubles how far is seen."""
    links = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        on = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = saved(links.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links


def variants(words: DataFrame, letters: int = LEAST_LETTERS, occurrences: int = LEAST_OCCURRENCES, ratio: int = RATIO) -> DataFrame:
    """Group the words of a corpus, one row of ``words`` per occurrence, around their common forms.

    Words with fewer letters or occurrences take no part. Two are near if they
    differ by one inserted, deleted or replaced code point. A word's ``form`` is its
    most common near word, if that is at least ``ratio`` times as common, and else
    null; its ``root`` is where forms lead in the end, or the word itself. Also
    returns ``n``, ``n_near`` (0 if none) and ``form_n``. Null words count nowhere.
    """
    counted = words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = saved(counted.where(F.col("n") >= occurrences))
    led = F.col("near_n") >= ratio * F.col("n")
    rows = vocabulary.join(near_words(vocabulary), "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(led, F.col("near")).alias("form"), F.when(led, F.col("near_n")).alias("form_n"))
    rows = saved(rows)
    return rows.join(_ends(rows.where("form is not null")), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
