"""Quality rules whose thresholds follow from the corpus itself.

Base counts of every text catch fragments and repetition. Beyond them, each
language and source has its own limits, taken from quantile sketches: counts of
log-spaced bins, which add up in any order and give each quantile within one
percent of its value.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlake.llm import textscan
from crmlake.llm.state import saved, small_batches

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
REPEATED_WINDOW = 8

#: Ratio of neighbouring bin borders; a quantile is off by half of it at most.
GAMMA = 1.02
#: What each signal measures, and how far above its upper quartile it may lie at least.
SIGNALS = {
    "symbols_per_word": ("n_symbols / n_words", 0.25),
    "dup_lines_per_word": ("n_dup_lines / n_words", 0.05),
    "word_length": ("word_chars / n_words", 4.0),
}
#: How many interquartile ranges above the upper quartile a text may lie.
RANGES = 4.0
#: The limits of a source's language weigh as much in its own as so many of its texts.
LANGUAGE_TEXTS = 200


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: whether its owner has it more than once, and whether this isn't the first time."""
    keys = textscan.mix(hashes ^ textscan.mix(owner.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return shared, later


def _measure(block: textscan.Block) -> list[np.ndarray]:
    n, data = len(block), block.data
    starts, ends = textscan.runs(~SPACES[data], block.starts)
    sums = textscan.prefix_hash(data)
    owner = np.searchsorted(block.starts, starts, side="right") - 1
    words = np.bincount(owner, minlength=n)

    def within(member: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(member))
        return total[block.ends] - total[block.starts]

    breaks = np.flatnonzero(data == 10)
    line_owner = np.repeat(np.arange(n), np.searchsorted(breaks, block.ends) - np.searchsorted(breaks, block.starts) + 1)
    line_starts = np.sort(np.concatenate([block.starts, breaks + 1]))
    line_ends = np.sort(np.concatenate([breaks, block.ends]))
    full = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    line_starts, line_ends, line_owner = line_starts[full], line_ends[full], line_owner[full]
    later = _repeats(line_owner, textscan.span_hash(sums, line_starts, line_ends))[1]

    hashes, at = textscan.windows(owner, textscan.span_hash(sums, starts, ends), REPEATED_WINDOW)
    at = at[_repeats(owner[at], hashes)[0]]
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + REPEATED_WINDOW, -1)
    repeated = np.bincount(owner[np.cumsum(cover)[:-1] > 0], minlength=n)
    letters = ~SPACES[data] & ((data & 0xC0) != 0x80)
    return [words, within(letters), within(SYMBOLS[data]), np.bincount(line_owner[later], minlength=n), repeated]


def measure(docs: DataFrame) -> DataFrame:
    """The base counts of every whole text, with its ``doc_id``, ``lang`` and ``source``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textscan.parts(batches):
            found = [_measure(block) for block in textscan.blocks(batch.column(3))]
            if found:
                counts = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], *counts], ["doc_id", "lang", "source", *COUNTS])

    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    columns = ", ".join([*(f"{c} {kinds[c]}" for c in ("doc_id", "lang", "source")), *(f"{c} long" for c in COUNTS)])
    return small_batches(docs.select("doc_id", "lang", "source", "text")).mapInArrow(run, columns)


def sketch(measured: DataFrame) -> DataFrame:
    """Per language, source and signal, how many texts fall into each log-spaced bin.

    Sketches of parts of a corpus merge by adding up the counts of equal bins.
    """
    signals = F.explode(F.array(*(F.struct(F.lit(name).alias("signal"), F.expr(value).alias("value")) for name, (value, _) in SIGNALS.items())))
    rows = measured.where("n_words > 0").select("lang", "source", signals.alias("s"))
    bins = F.when(F.col("s.value") > 1e-6, F.ceil(F.log(F.col("s.value")) / math.log(GAMMA)))
    return rows.groupBy("lang", "source", F.col("s.signal").alias("signal"), bins.alias("bin")).agg(F.count("*").alias("texts"))


def _limits(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """The highest value allowed of each signal, for every group of ``keys``."""
    merged = sketches.groupBy(*keys, "signal", "bin").agg(F.sum("texts").alias("texts"))
    group = Window.partitionBy(*keys, "signal")
    merged = merged.withColumns({"below": F.sum("texts").over(group.orderBy(F.asc_nulls_first("bin"))), "all": F.sum("texts").over(group)})
    value = F.when(F.col("bin").isNull(), 0.0).otherwise(2 * F.pow(F.lit(GAMMA), "bin") / (GAMMA + 1))
    quartiles = [F.min(F.when(F.col("below") >= q * F.col("all"), value)) for q in (0.25, 0.75)]
    found = merged.groupBy(*keys, "signal").agg(quartiles[0].alias("q1"), quartiles[1].alias("q3"), F.max("all").alias("all"))
    slack = F.create_map(*(F.lit(x) for name, (_, least) in SIGNALS.items() for x in (name, least)))
    limit = F.col("q3") + F.greatest(RANGES * (F.col("q3") - F.col("q1")), slack[F.col("signal")])
    return found.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("signal", limit))).alias("limits"), F.max("all").alias("texts"))


def thresholds(sketches: DataFrame) -> DataFrame:
    """Limits per language and source, drawn to those of the language the more, the fewer texts a source has."""
    own, wider = _limits(sketches, ["lang", "source"]), _limits(sketches, ["lang"])
    wider = wider.select(F.col("lang").alias("wider_lang"), F.col("limits").alias("wider_limits"))
    joined = own.join(wider, F.col("lang").eqNullSafe(F.col("wider_lang")))
    own_share = F.col("texts") / (F.col("texts") + LANGUAGE_TEXTS)
    blended = F.map_zip_with("limits", "wider_limits", lambda _, own, wider: own_share * own + (1 - own_share) * wider)
    return joined.select("lang", "source", blended.alias("limits"))


def judge(docs: DataFrame) -> DataFrame:
    """One row per document: base counts, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than 20 words, or if over 30 % of its
    words lie in 8-word windows that it repeats. Others are kept unless a signal
    exceeds the limit of their language and source. Null and empty texts have no
    words and fail. A null language or source is a group like any other.
    """
    measured = saved(measure(docs))
    limits = thresholds(sketch(measured)).select(F.col("lang").alias("l"), F.col("source").alias("s"), "limits")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    beyond = [F.coalesce(F.expr(value) > F.col("limits")[name], F.lit(False)) for name, (value, _) in SIGNALS.items()]
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
    return joined.select("doc_id", *COUNTS, failed.alias("base_failed"), (~failed & ~F.greatest(*beyond)).alias("kept"), "lang", "source")


def drop_rejected(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, unchanged. Rows without an id stay."""
    rejected = judge(docs).where("not kept").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge(spark.read.parquet(f"{root}/documents.parquet"))
