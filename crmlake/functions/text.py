"""Tokenisation and phrase matching as JVM-side array expressions.

Texts are split into lower-cased maximal runs of Unicode letters and
digits (Cyrillic included; 'ё' and 'е' stay distinct).  Phrase lookup
builds the n-grams of a token array with ``transform`` over a
``sequence`` of start positions, so matching runs inside the projection
without exploding every token into a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token: a maximal run of Unicode letters and digits.
TOKEN_RE = r"[\p{L}\p{N}]+"

# HTML tags and BBCode tags, removed before tokenising.
MARKUP_RE = r"<[^>]*>|\[[^\]]*\]"


def tokens(text: Column, strip_markup: bool = False) -> Column:
    """Lower-cased tokens of a text, in order; an empty array for NULL."""
    t = F.coalesce(text, F.lit(""))
    if strip_markup:
        t = F.regexp_replace(t, MARKUP_RE, " ")
    return F.regexp_extract_all(F.lower(t), F.lit(TOKEN_RE), 0)


def phrase_key(phrase: Column) -> Column:
    """A phrase normalised like text: trimmed, lower-cased tokens joined by one space."""
    return F.array_join(tokens(F.trim(phrase)), " ")


def ngrams(toks: Column, n: int) -> Column:
    """All contiguous n-token sequences of a token array, each joined by one space."""
    starts = F.sequence(F.lit(1), F.size(toks) - F.lit(n - 1))
    grams = F.transform(starts, lambda i: F.array_join(F.slice(toks, i, F.lit(n)), " "))
    return F.when(F.size(toks) >= n, grams).otherwise(F.array().cast("array<string>"))
