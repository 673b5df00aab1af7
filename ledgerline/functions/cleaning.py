"""Column expressions that clean raw text, numbers and times.

All of them are native Spark expressions, so they run inside whole-stage
codegen and never call into Python. Raw input may be anything, so every
conversion uses the ``try_`` form and yields NULL instead of failing under
ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import FEED_NULL_TEXT, NA_MARKERS

# Every character Python's ``str.strip()`` treats as white space: ASCII tabs, line breaks and
# separators (U+0009-U+000D, U+001C-U+001F), space, NEL, no-break space, and the Unicode
# space separators and line/paragraph separators.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_space(c: Column) -> Column:
    """Remove surrounding white space as ``str.strip()`` does (Spark's ``trim`` only removes spaces)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def clean_text(c: Column, width: int | None = None, null_words=FEED_NULL_TEXT) -> Column:
    """Trim, null out blank text and the given placeholder words, cut to ``width``."""
    return finish_text(strip_space(c), width, null_words)


def finish_text(stripped: Column, width: int | None = None, null_words=FEED_NULL_TEXT) -> Column:
    """The rest of :func:`clean_text` for text that is already stripped."""
    blank = stripped == ""
    if null_words:
        blank = blank | stripped.isin(list(null_words))
    s = F.when(blank, F.lit(None).cast("string")).otherwise(stripped)
    if width:
        s = F.substring(s, 1, width)
    return s


def blank_na(c: Column) -> Column:
    """A sheet cell with a spreadsheet NA marker reads as blank (NULL)."""
    return F.when(c.isin(NA_MARKERS), F.lit(None).cast("string")).otherwise(c)


def number_text(c: Column) -> Column:
    """Render a number's text the way a person writes it: ``12.50`` -> ``12.5``, ``7.0`` -> ``7``."""
    trimmed = F.regexp_replace(c, r"^(-?\d+\.\d*?)0+$", "$1")
    return F.regexp_replace(trimmed, r"^(-?\d+)\.$", "$1")


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)


def to_decimal(text: Column, precision: int = 38, scale: int = 10) -> Column:
    """Lenient number parse of text: ``1e3`` and padded text parse; ``1,000``, ``nan`` and words are NULL."""
    return text.try_cast(f"decimal({precision},{scale})")


def to_money(text: Column) -> Column:
    """Parse money text, rounded half away from zero to cents; NULL when unusable or out of range."""
    return _try_cast(_try_cast(text, "decimal(38,10)"), "decimal(18,2)")


def to_whole(text: Column, type_name: str) -> Column:
    """Parse a number and round it to a whole number of the given integral type."""
    return _try_cast(F.round(_try_cast(text, "decimal(38,10)"), 0), type_name)


def to_truncated_id(dec: Column) -> Column:
    """Truncate a parsed decimal toward zero into a 64-bit id; NULL on overflow."""
    return _try_cast(dec, "bigint")


# Accepted time layouts: ISO (``T`` or space, optional offset), yyyy/MM/dd and MM/dd/yyyy,
# each with an optional HH:mm[:ss[.fraction]] part.
_MDY = r"^(\d{1,2})/(\d{1,2})/(\d{4})((?:[T ].*)?)$"
_YMD = r"^(\d{4})/(\d{1,2})/(\d{1,2})((?:[T ].*)?)$"
_OFFSET = r"(\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)\s*(?:Z|[+-]\d{2}(?::?\d{2})?)$"
_CANONICAL = r"^\d{4}-\d{1,2}-\d{1,2}(?:[T ]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?)?$"


def canonical_time_text(text: Column, keep_fraction: bool) -> Column:
    """Rewrite accepted time layouts to ISO order without offset (and without fraction unless kept).

    Each rewrite runs only when the text holds the character it is about
    (a slash, an offset sign or ``Z``, a decimal point), so plain ISO text
    costs no regular expression here.
    """
    s = strip_space(text)
    slash = F.instr(s, "/") > 0
    s = F.when(slash, F.regexp_replace(F.regexp_replace(s, _MDY, "$3-$1-$2$4"), _YMD, "$1-$2-$3$4")).otherwise(s)
    tail = F.substring(s, 11, 64)
    has_offset = (F.instr(tail, "+") > 0) | (F.instr(tail, "-") > 0) | (F.instr(tail, "Z") > 0)
    s = F.when(has_offset, F.regexp_replace(s, _OFFSET, "$1")).otherwise(s)
    frac = r"(:\d{2}\.\d{6})\d+$" if keep_fraction else r"(:\d{2})\.\d+$"
    return F.when(F.instr(s, ".") > 0, F.regexp_replace(s, frac, "$1")).otherwise(s)


def time_from_canonical(s: Column) -> Column:
    """A zoneless timestamp from canonical text; NULL unless it has the ISO shape."""
    return F.when(s.rlike(_CANONICAL), s.try_cast("timestamp_ntz"))


def parse_time(text: Column, keep_fraction: bool) -> Column:
    """Parse ISO, ``yyyy/MM/dd`` or ``MM/dd/yyyy`` text (optional time) to a zoneless timestamp.

    Slash dates are rewritten to ISO order, an offset is dropped without
    converting, and the result is cast to ``timestamp_ntz``, which never
    consults the session time zone. Fractions of a second are dropped unless
    ``keep_fraction`` (then kept to the microsecond). Anything else, including
    bare epoch numbers, is NULL.
    """
    return time_from_canonical(canonical_time_text(text, keep_fraction))


def day_start(ts: Column) -> Column:
    """Midnight of the timestamp's calendar day, still without a zone."""
    return F.to_date(ts).cast("timestamp_ntz")


def money_avg(total: Column, count: Column) -> Column:
    """Sum over count rounded half away from zero to cents; 0 when there is nothing to average."""
    return F.coalesce(
        F.round(F.try_divide(total, count), 2).cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)")
    )


def channel_key(channel: Column) -> Column:
    """Payment channel name folded for grouping: trimmed, lower-cased, ``unknown`` when blank."""
    k = F.lower(strip_space(channel))
    return F.when(k.isNull() | (k == ""), F.lit("unknown")).otherwise(k)


def opaque(c: Column) -> Column:
    """``c`` unchanged, but hidden from predicate pushdown.

    Callers filter on decoded verdicts such as ``reject_reason``. Catalyst
    would push such a filter through every projection below it with all
    aliases inlined, so the raw value would be re-parsed and every field
    re-derived inside one oversized generated method. Guarding the value with
    the partition id (always >= 0, but non-deterministic to the optimizer)
    keeps the filter where it is written.
    """
    return F.when(F.spark_partition_id() >= 0, c)
