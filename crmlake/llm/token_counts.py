"""How many tokens a corpus has, for every length at which texts may be cut.

Only a histogram of exact encoded lengths leaves the texts. Totals, quantiles
and the tokens left under any context limit follow from its sums.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlake.llm.state import saved, small_batches

#: How texts are split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Lengths summed by one task at a time.
SPAN = 1024


@lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A rank file's bytes; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def length_histogram(docs: DataFrame, ranks: bytes, text_col: str = "text") -> DataFrame:
    """``n_tokens`` and ``documents``: how many texts have exactly that encoded length.

    Null and empty texts have length 0. Repeated rows count each time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(ranks).encode_ordinary
        for batch in batches:
            sizes = [len(encode(text.as_py() or "")) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.int64())], ["n_tokens"])

    lengths = small_batches(docs.select(docs[text_col].alias("text"))).mapInArrow(run, "n_tokens long")
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """For every length that occurs, taken as a context limit, what the corpus holds under it.

    ``shorter_or_equal`` texts fit whole, which over ``all_documents`` is the
    quantile of that length; ``longer`` are cut. ``tokens_fitting`` are those of
    texts that fit, ``tokens_truncated`` all that remain when longer texts are
    cut, and ``all_tokens`` the total. An empty histogram gives no rows.
    """
    rows = histogram.select("n_tokens", "documents", F.floor(F.col("n_tokens") / SPAN).alias("span"), (F.col("n_tokens") * F.col("documents")).alias("tokens"))
    # Suffix sums in two steps: over spans of lengths, then over the lengths of each.
    above = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    spans = rows.groupBy("span").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    spans = spans.select("span", *(F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in "dt"), F.sum("d").over(everything).alias("all_documents"), F.sum("t").over(everything).alias("all_tokens"))
    longer = Window.partitionBy("span").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.join(spans, "span").withColumns({
        "longer": F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("d_above"),
        "tokens_longer": F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("t_above"),
    })
    return rows.select(
        "n_tokens", "documents", (F.col("all_documents") - F.col("longer")).alias("shorter_or_equal"), "longer",
        (F.col("all_tokens") - F.col("tokens_longer")).alias("tokens_fitting"),
        (F.col("all_tokens") - F.col("tokens_longer") + F.col("longer") * F.col("n_tokens")).alias("tokens_truncated"),
        "all_documents", "all_tokens",
    )


def quantile(limits: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least this share of the texts doesn't exceed."""
    return limits.where(F.col("shorter_or_equal") >= share * F.col("all_documents")).agg(F.min("n_tokens").alias("n_tokens"))


def truncated_total(limits: DataFrame, most: int) -> DataFrame:
    """The tokens that remain when every text is cut to ``most``, whether or not a text has that length."""
    longer = F.col("n_tokens") > most
    next_longer = F.min(F.when(longer, F.struct("n_tokens", "longer", "documents", "tokens_fitting")))
    row = limits.agg(next_longer.alias("next"), F.max("all_tokens").alias("all_tokens"))
    fitting = F.col("next.tokens_fitting") - F.col("next.n_tokens") * F.col("next.documents")
    return row.select(F.coalesce(fitting + most * (F.col("next.longer") + F.col("next.documents")), "all_tokens", F.lit(0)).alias("tokens"))


def corpus_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token totals and quantiles of all documents for every context limit."""
    # Stored first, as the limits read the histogram twice and texts are encoded but once.
    return context_limits(saved(length_histogram(spark.read.parquet(f"{root}/documents.parquet"), read_ranks())))
