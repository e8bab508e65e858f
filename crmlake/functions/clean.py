"""Column expressions that turn landed CRM text into typed values.

Every rule here is a JVM-side expression (regex guard plus ``try_cast``),
so cleaning stays inside whole-stage code generation; no Python runs per
row.  The rules follow how the CRM exports values:

* ``''`` and ``'null'`` mean missing for numbers and times;
* integers accept plain decimal or exponent text and truncate toward zero;
* times are extended ISO-8601; the offset is dropped, keeping wall-clock
  time, while a separate *instant* applies it for version ordering;
* flags are true only for Y, YES, TRUE or 1 in any case.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal or exponent notation, surrounding whitespace allowed.
NUMBER_RE = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Extended ISO-8601: date, optional time, optional Z or numeric offset.
ISO_RE = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?))?"
    r"(Z|[+-]\d{2}(?::?\d{2})?)?$"
)

# Offset assumed for a time written without one (the portal's zone).
DEFAULT_OFFSET_MINUTES = 180

# Text values that mean "true" for a flag, compared upper-cased.
TRUE_WORDS = ["Y", "YES", "TRUE", "1"]

_LONG_MIN = -(2**63)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Text without surrounding whitespace of any kind (tabs and newlines too)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_missing(c) -> Column:
    """True for NULL, '' and 'null' (any case, surrounding space ignored)."""
    c = _col(c)
    t = F.lower(strip(c))
    return c.isNull() | (t == "") | (t == "null")


def is_present(c) -> Column:
    return ~is_missing(c)


def blank_to_null(c) -> Column:
    """Empty text becomes NULL; everything else, including 'null', is kept."""
    c = _col(c)
    return F.when(c != "", c)


def clean_integer(c) -> Column:
    """Integer from text: decimal or exponent, truncated toward zero; else NULL.

    Plain integer text takes the strict cast; only the rest (fractions,
    exponents, junk) goes through the regex guard and the double parse.
    """
    c = _col(c)
    slow = F.when(c.rlike(NUMBER_RE), strip(c).try_cast("double").try_cast("bigint"))
    return F.coalesce(c.try_cast("bigint"), slow)


def clean_amount(c, scale: str = "decimal(18,2)") -> Column:
    """Money from text, keeping the fraction; junk such as '1,5' is NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_RE), strip(c).try_cast(scale))


def clean_id(c) -> Column:
    """An entity reference: integer rules, and zero means no reference."""
    v = clean_integer(c)
    return F.when(v != 0, v)


def wall_clock(c) -> Column:
    """ISO-8601 text as a zoneless timestamp of its own wall-clock time.

    The regex only guards the format; the ``timestamp_ntz`` cast parses the
    text and drops an explicit offset, keeping the wall-clock time.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_RE), c.try_cast("timestamp_ntz"))


# The offset at the end of an ISO time of day (not the day part of a bare date).
OFFSET_RE = r"[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?(Z|[+-]\d{2}(?::?\d{2})?)$"


def offset_minutes(c) -> Column:
    """Offset of an ISO time in minutes east of UTC; the portal zone when absent."""
    c = _col(c)
    off = F.regexp_extract(c, OFFSET_RE, 1)
    sign = F.when(F.substring(off, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    digits = F.regexp_replace(F.substring(off, 2, 5), ":", "")
    hours = F.substring(digits, 1, 2).try_cast("int")
    mins = F.coalesce(F.nullif(F.substring(digits, 3, 2), F.lit("")).try_cast("int"), F.lit(0))
    return (
        F.when(off == "", F.lit(DEFAULT_OFFSET_MINUTES))
        .when(off == "Z", F.lit(0))
        .otherwise(sign * (hours * 60 + mins))
    )


def epoch_micros(ts_ntz: Column) -> Column:
    """Microseconds from 1970-01-01 of a zoneless timestamp, zone-independent."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts_ntz)


def instant_micros(c) -> Column:
    """The UTC instant of an ISO time in epoch microseconds; NULL if unparseable."""
    wc = wall_clock(c)
    return epoch_micros(wc) - offset_minutes(c).cast("bigint") * F.lit(60_000_000)


def order_micros(c) -> Column:
    """Instant for version ordering: unparseable times sort earliest."""
    return F.coalesce(instant_micros(c), F.lit(_LONG_MIN))


def utc_wall_clock(c) -> Column:
    """The instant of an ISO time as a zoneless UTC timestamp."""
    wc = wall_clock(c)
    return F.timestamp_add("MINUTE", -offset_minutes(c), wc)


def maybe_after(c, moment: dt.datetime) -> Column:
    """A text comparison that every ISO time after a UTC or wall-clock moment passes, and few others.

    Scans can skip rows by it before any time is parsed. Its slack covers every offset.
    """
    return _col(c) >= (moment - dt.timedelta(days=5)).date().isoformat()


def clean_date(c) -> Column:
    """Date part of an ISO time; impossible dates are NULL."""
    return F.to_date(wall_clock(c))


def clean_flag(c) -> Column:
    """Y, YES, TRUE or 1 in any case (untrimmed) are true; anything else false."""
    c = _col(c)
    return F.coalesce(F.upper(c).isin(TRUE_WORDS), F.lit(False))


def first_value(list_col) -> Column:
    """VALUE of the first element of a multi-value field, even if that VALUE is NULL."""
    return F.try_element_at(_col(list_col), F.lit(1)).getField("VALUE")


def join_names(*parts) -> Column:
    """Name parts joined by single spaces, skipping NULL and empty parts; NULL if none."""
    cleaned = [F.nullif(_col(p), F.lit("")) for p in parts]
    return F.nullif(F.concat_ws(" ", *cleaned), F.lit(""))


def rejected(c, parsed: Column) -> Column:
    """True when a non-missing source text failed to parse."""
    return is_present(c) & parsed.isNull()


def ntz_literal(moment) -> Column:
    """A zoneless timestamp literal of a wall-clock datetime (any tzinfo is ignored)."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
