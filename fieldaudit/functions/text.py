"""Column-level string helpers shared by every job.

All helpers return ``Column`` expressions built from Spark's built-in
functions, so they stay inside whole-stage code generation and never call
Python per row.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's ``str.isspace`` accepts; derived by rule so the set
# matches what report authors' tools treat as white space (no-break spaces,
# form feeds, ideographic space, ...).
WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())

# Cell values that spreadsheet and CSV tools write for "no value".
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")
# The wider list used when loading quote forms for inspection.
LOAD_NULL_TOKENS = NULL_TOKENS + ("#N/A", "<NA>")

# A decimal literal as Python's float() reads it: sign, digits with single
# underscores between them, optional point and fraction, optional exponent.
_DIGITS = "[0-9](?:_?[0-9])*"
NUMERIC_LITERAL = (
    rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?$"
    r"|(?i)^[+-]?(?:inf|infinity)$"
)

# Words that count as an explicit "yes" in form truth-value fields.
TRUE_WORDS = ("true", "t", "yes", "y", "1")


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (Python ``str.strip``)."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True when the value is null or empty after stripping white space."""
    c = col(c)
    return c.isNull() | (strip(c) == F.lit(""))


def null_tokens(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null out cells that hold one of the missing-value tokens exactly."""
    c = col(c)
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def first_digit_run(c: Column | str) -> Column:
    """First run of ASCII digits as a bigint; null when there is none."""
    return F.regexp_substr(col(c), F.lit("[0-9]+")).try_cast("long")


def last_digit_run(c: Column | str) -> Column:
    """Last run of ASCII digits as a bigint; null when there is none."""
    runs = F.regexp_extract_all(col(c), F.lit("([0-9]+)"), F.lit(1))
    return F.try_element_at(runs, F.lit(-1)).try_cast("long")


def file_name(c: Column | str) -> Column:
    """Last path component."""
    return F.regexp_extract(col(c), r"([^/\\]*)$", 1)


def file_stem(c: Column | str) -> Column:
    """File name without folder and without its last extension."""
    return F.regexp_replace(file_name(c), r"(?<=.)\.[^.]*$", "")


def is_numeric(c: Column | str) -> Column:
    """True when the stripped value is a decimal literal or an infinity."""
    return F.coalesce(strip(c).rlike(NUMERIC_LITERAL), F.lit(False))


def to_number(c: Column | str) -> Column:
    """Numeric value of a literal accepted by :func:`is_numeric`, else null."""
    s = strip(c)
    return F.when(s.rlike(NUMERIC_LITERAL), F.regexp_replace(s, "_", "").try_cast("double"))


def is_true_word(c: Column | str) -> Column:
    """True when the stripped, lower-cased value is an explicit yes."""
    return F.coalesce(F.lower(strip(c)).isin(*TRUE_WORDS), F.lit(False))


def contains_any(c: Column | str, needles: list[str] | tuple[str, ...]) -> Column:
    """Case-insensitive substring test against any needle; null input is false."""
    lowered = F.lower(col(c))
    test = F.lit(False)
    for n in needles:
        test = test | lowered.contains(n.lower())
    return F.coalesce(test, F.lit(False))


def slug(c: Column | str) -> Column:
    """Upper-case the text and turn every run outside A-Z, 0-9 into one '_'."""
    return F.regexp_replace(F.upper(col(c)), "[^A-Z0-9]+", "_")
