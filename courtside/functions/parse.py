"""Parsing of the text fields found in landed documents.

Every parser is a guarded ``try_cast``: a regular expression decides what counts as valid text, so the
result does not depend on how lenient a cast happens to be, and invalid text gives NULL instead of an
error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date, optionally with hours and minutes, optionally seconds, optionally a trailing Z (UTC).
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2})?)?Z?$"
# Whole number with an optional sign.
INT_PATTERN = r"^[+-]?[0-9]+$"
# Plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+([.][0-9]+)?$"
# Digits only (a valid final score).
DIGITS_PATTERN = r"^[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_utc(c) -> Column:
    """ISO text (minutes, seconds or date only, with or without ``Z``) to UTC wall time (timestamp_ntz)."""
    c = _col(c)
    return F.when(c.rlike(ISO_PATTERN),
                  F.regexp_replace(c, "Z$", "").try_cast("timestamp_ntz"))


def int_text(c) -> Column:
    """Integer text to int; anything else (empty, fractional, words, overflow) to NULL."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def decimal_text(c) -> Column:
    """Plain decimal text to double; anything else to NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def score_or_zero(c) -> Column:
    """Score text where empty or NULL means 0; other non-integer text gives NULL."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit(0)).otherwise(int_text(c))


def prefix_before(c, marker: str) -> Column:
    """Text before the first ``marker`` (the league folder of a landed file name)."""
    return F.substring_index(_col(c), marker, 1)


def file_date(c, stem: str) -> Column:
    """Date from the 8 digits after ``stem`` in a file name, NULL when absent or invalid."""
    digits = F.regexp_extract(_col(c), stem + r"([0-9]{8})", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))
