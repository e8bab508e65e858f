"""Toxicity of documents, scored clause by clause.

A weighted grammar of small finite-state transducers reads the words of a clause:
insults and threats carry weight, which an addressed person raises and a negation
or reported speech lowers. Labelled documents teach which word beginnings insult,
in any language and inflection, and how clause weights become a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.llm import textscan
from crmlake.llm.state import hashed_sample, small_batches

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
#: Words that address someone, negate, or report speech, in English, German, French and Spanish.
WORDS = {
    TARGET: "you your you're u du dich dir dein ihr euch sie tu te toi ton vous votre tú ti tu usted ustedes vosotros",
    NEGATION: "not no never n't isn't aren't nicht kein keine nie pas jamais ni nunca",
    REPORT: "said says wrote called claimed quoted sagte schrieb behauptete dit écrit dijo escribió",
}
#: Beginnings of words that threaten, if the clause addresses someone.
THREATS = ["kill", "murder", "strangl", "töten", "umbring", "tuer", "matar", "mataré"]
CLASSES = {word: kind for kind, words in WORDS.items() for word in words.split()}

#: Labelled documents that the grammar learns from, about.
SAMPLED = 20_000
#: Lengths of word beginnings that are tried. Shorter words count whole, with a mark at their end.
BEGINNINGS, SHORTEST, END = range(4, 9), 2, " "
#: Evidence (in nats) and likelihood ratio from which a beginning counts as an insult.
EVIDENCE, RATIO = 12.0, 15.0
PREDICTED_FROM = 0.3

LETTER = np.array([chr(c).isalpha() or c == 39 if c < 128 else True for c in range(256)])
CLAUSE_END = np.isin(np.arange(256), list(b".!?;:\n"))


@dataclass(frozen=True)
class Transducer:
    """Next state and factor for each state and word class; state 0 begins a clause."""

    states: int
    step: dict[tuple[int, int], int]
    factor: dict[tuple[int, int], float]

    def next(self, state: int, kind: int) -> int:
        return self.step.get((state, kind), self.step.get((state, -1), state))


#: An addressed person counts for the rest of the clause, and a threat needs one.
ADDRESS = Transducer(2, {(0, TARGET): 1}, {(1, INSULT): 1.5, (0, THREAT): 0.0, (1, THREAT): 2.0})
#: A negation weakens what follows within three words; -1 stands for any other class.
DENIAL = Transducer(4, {(s, k): 3 if k == NEGATION else max(0, s - 1) for s in range(4) for k in range(-1, 6)}, {(s, k): 0.4 for s in (1, 2, 3) for k in (INSULT, THREAT)})
#: What someone is said to have said weighs less.
QUOTE = Transducer(2, {(0, REPORT): 1}, {(1, INSULT): 0.6, (1, THREAT): 0.6})


def compose(*parts: Transducer) -> tuple[list[list[int]], list[list[float]]]:
    """One machine that runs all parts at once: next states and products of the factors, by state and class."""
    states = list(product(*(range(p.states) for p in parts)))
    number = {s: i for i, s in enumerate(states)}
    step = [[number[tuple(p.next(x, kind) for p, x in zip(parts, s))] for kind in range(6)] for s in states]
    factor = [[math.prod(p.factor.get((x, kind), 1.0) for p, x in zip(parts, s)) for kind in range(6)] for s in states]
    return step, factor


STEP, FACTOR = compose(ADDRESS, DENIAL, QUOTE)


def clause_weight(kinds: list[int], weights: list[float]) -> float:
    """What the composed grammar gives a clause, from its words' classes and own weights."""
    state, total = 0, 0.0
    for kind, weight in zip(kinds, weights):
        total += weight * FACTOR[state][kind]
        state = STEP[state][kind]
    return total


class Grammar:
    """Beginnings of insulting and threatening words with their weights, and the final regression."""

    def __init__(self, insults: dict[str, float]):
        found = {**{t: (THREAT, 1.0) for t in THREATS}, **{b: (INSULT, w) for b, w in insults.items()}}
        #: By size in bytes, and whether the word must end there: hashes, kinds and weights.
        self.sizes: dict[tuple[int, bool], tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        self.first = np.zeros(1 << 16, bool)
        by_size: dict[tuple[int, bool], list] = {}
        for beginning, (kind, weight) in found.items():
            letters = np.frombuffer(beginning.rstrip(END).encode(), np.uint8)
            self.first[int(letters[0]) << 8 | int(letters[1])] = True
            value = textscan.span_hash(textscan.prefix_hash(letters), np.array([0]), np.array([len(letters)]))[0]
            by_size.setdefault((len(letters), beginning.endswith(END)), []).append((value, kind, weight))
        for size, rows in by_size.items():
            rows.sort()
            self.sizes[size] = tuple(np.array(x, t) for x, t in zip(zip(*rows), (np.uint64, np.int64, np.float64)))
        self.coefficients = np.zeros(4)

    def features(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """For each block of texts, a row per text: one, its clauses' weight, that by words, and the heaviest clause."""
        for block in textscan.blocks(pc.utf8_lower(texts.cast(pa.large_string()))):
            data, n = block.data, len(block)
            starts, ends = textscan.runs(LETTER[data], block.starts)
            owner = np.searchsorted(block.starts, starts, side="right") - 1
            kinds, weights = np.zeros(len(starts), np.int64), np.zeros(len(starts))
            maybe = np.flatnonzero(ends - starts >= SHORTEST)
            maybe = maybe[self.first[data[starts[maybe]].astype(np.int64) << 8 | data[starts[maybe] + 1]]]
            if len(maybe):
                sums = textscan.prefix_hash(data)
                for (size, whole), (values, kind, weight) in self.sizes.items():
                    letters = ends[maybe] - starts[maybe]
                    long = maybe[letters == size if whole else letters >= size]
                    hashes = textscan.span_hash(sums, starts[long], starts[long] + size)
                    place = np.minimum(np.searchsorted(values, hashes), len(values) - 1)
                    hit = (values[place] == hashes) & (weight[place] > weights[long])
                    kinds[long[hit]], weights[long[hit]] = kind[place[hit]], weight[place[hit]]
            total, most = np.zeros(n), np.zeros(n)
            hits = np.flatnonzero(kinds)
            if len(hits):
                clause = np.searchsorted(np.flatnonzero(CLAUSE_END[data]), starts) + owner  # a text ends a clause too
                for c in np.unique(clause[hits]):
                    a, b = np.searchsorted(clause, [c, c + 1])
                    own = [k or CLASSES.get(data[s:e].tobytes().decode(), OTHER) for k, s, e in zip(kinds[a:b].tolist(), starts[a:b], ends[a:b])]
                    found = clause_weight(own, weights[a:b].tolist())
                    total[owner[a]] += found
                    most[owner[a]] = max(most[owner[a]], found)
            words = np.bincount(owner, minlength=n)
            yield np.stack([np.ones(n), np.log1p(total), np.log1p(1000 * total / (words + 50)), np.log1p(most)], axis=1)

    def fit(self, rows: np.ndarray, toxic: np.ndarray) -> Grammar:
        """Logistic regression by Newton's method, with a small penalty."""
        beta = np.zeros(rows.shape[1])
        for _ in range(30 if len(rows) else 0):
            p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
            slope = rows.T @ (p - toxic) + 0.1 * beta
            curve = (rows * (p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(len(beta))
            beta -= np.clip(np.linalg.solve(curve, slope), -3, 3)
        self.coefficients = beta
        return self


def _insults(labelled: DataFrame) -> dict[str, float]:
    """Beginnings of words that mark toxic documents, with their log likelihood ratio."""
    toxic, all_rows = labelled.agg(F.sum("toxic"), F.count("*")).first()
    toxic, clean = toxic or 0, all_rows - (toxic or 0)
    word = labelled.select("doc_id", "toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
    word = word.where(F.length("word") >= SHORTEST).withColumn("word", F.when(F.length("word") < BEGINNINGS.start, F.concat("word", F.lit(END))).otherwise(F.col("word")))
    begun = F.explode(F.transform(F.sequence(F.least(F.length("word"), F.lit(BEGINNINGS.start)), F.least(F.length("word"), F.lit(BEGINNINGS.stop - 1))), lambda n: F.substring("word", F.lit(1), n)))
    begun = word.select("doc_id", "toxic", begun.alias("begun")).distinct()
    counts = begun.groupBy("begun").agg(F.sum("toxic").alias("t"), F.count("*").alias("all"))
    ratio = F.log((F.col("t") + 0.5) / (toxic + 1) * (clean + 1) / (F.col("all") - F.col("t") + 0.5))
    rows = counts.withColumn("weight", ratio).where((F.col("weight") >= math.log(RATIO)) & (F.col("t") * F.col("weight") >= EVIDENCE))
    rows = rows.collect()  # bounded by the words of the sample that pass both thresholds
    seen = {r.begun: r.t for r in rows}
    # Of beginnings of the same words, the longest says most.
    return {r.begun: r.weight for r in rows if not any(x != r.begun and x.startswith(r.begun) and t >= 0.95 * r.t for x, t in seen.items())}


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from: a fixed quarter by id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, sampled: int = SAMPLED) -> Grammar:
    """A grammar from about ``sampled`` labelled documents that aren't held out.

    A document with several labels is toxic if one says so; null labels are none.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
    known = hashed_sample(known, F.col("doc_id"), sampled).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    texts = docs.select("doc_id", "text").where("text is not null")
    labelled = texts.join(F.broadcast(known), "doc_id").persist()  # bounded by the sample
    try:
        grammar = Grammar(_insults(labelled))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in textscan.parts(batches):
                at = 0
                for rows in grammar.features(batch.column(1)):
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(rows)), *map(pa.array, rows.T)], ["toxic", *"abcd"])
                    at += len(rows)

        rows = small_batches(labelled.select("toxic", "text")).mapInArrow(run, "toxic int, a double, b double, c double, d double").collect()
    finally:
        labelled.unpersist()
    rows = np.array(sorted(map(tuple, rows)), float).reshape(-1, 5)
    return grammar.fit(rows[:, 1:], rows[:, 0])


def score(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` from 0 to 1 and ``predicted``.

    Only the text counts. Null and empty texts get the score of a text without any matching clause.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textscan.parts(batches):
            at = 0
            for rows in grammar.features(batch.column(1)):
                p = 1 / (1 + np.exp(-np.clip(rows @ grammar.coefficients, -30, 30)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(p)), pa.array(p), pa.array((p >= PREDICTED_FROM).astype(np.int32))], ["doc_id", "score", "predicted"])
                at += len(p)

    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    return small_batches(docs.select("doc_id", "text")).mapInArrow(run, f"doc_id {kind}, score double, predicted int")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How toxic each document is, and whether its label was held out of learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    grammar = learn(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score(docs, grammar).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
