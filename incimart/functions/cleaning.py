"""Column-level cleaning rules shared by the jobs.

All rules are built from Spark's own expressions (``try_*`` casts, regular
expressions, ``translate``), so they run inside whole-stage code generation and
never raise on dirty input, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a CSV reader with default settings takes for a missing value
# (the default NA token list of pandas.read_csv).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

DIGITS = r"^[0-9]+\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DMY_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_missing(col: Column | str) -> Column:
    """True for null and for the missing-value tokens (exact text)."""
    c = _c(col)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_if_missing(col: Column | str) -> Column:
    """Null for missing-value tokens, the value otherwise."""
    c = _c(col)
    return F.when(~is_missing(c), c)


def strip_spaces(col: Column | str) -> Column:
    """Remove surrounding space characters (tabs and other text are kept)."""
    return F.trim(_c(col))


def strip_tabs_and_spaces(col: Column | str) -> Column:
    """Remove every tab, wherever it is, then the surrounding spaces."""
    return F.trim(F.translate(_c(col).cast("string"), "\t", ""))


def decimal_int(col: Column | str, type_: str = "bigint") -> Column:
    """Text made only of decimal digits (leading zeros allowed) as an integer.

    Null for anything else, including signs, decimals and values that overflow.
    """
    c = _c(col)
    return F.when(c.rlike(DIGITS), c.try_cast(type_))


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """A DATE from integer parts; null when a part is null or the date is
    impossible (such as February 30 or month 13)."""
    ts = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return ts.cast("date")


def iso_text(date_col: Column | str) -> Column:
    """A DATE as zero-padded ``YYYY-MM-DD`` text."""
    return F.date_format(_c(date_col), "yyyy-MM-dd")


def is_iso_date_text(col: Column | str) -> Column:
    """Exactly ``YYYY-MM-DD`` naming a real calendar date."""
    c = _c(col)
    return F.coalesce(
        c.rlike(ISO_DATE) & F.try_to_date(c, "yyyy-MM-dd").isNotNull(),
        F.lit(False))


def parse_flexible_date(col: Column | str) -> Column:
    """Parse date text written as ``YYYY-MM-DD``, ``DD/MM/YYYY`` or
    ``YYYY-MM-DD HH:MM:SS`` (time dropped), after removing surrounding
    spaces.  Null when no form fits or the date does not exist."""
    s = F.trim(_c(col))
    return (
        F.when(s.rlike(ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(DMY_DATE), F.try_to_date(s, "dd/MM/yyyy"))
        .when(s.rlike(ISO_DATETIME),
              F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss")).cast("date"))
    )


def clean_int_code(col: Column | str, strict: bool = False) -> Column:
    """A region code from text: every tab and surrounding space removed,
    then digits read as a BIGINT.  Junk, empty text and null give null; with
    ``strict`` they stop the query with an error instead."""
    c = _c(col)
    code = decimal_int(strip_tabs_and_spaces(c))
    if not strict:
        return code
    return F.when(code.isNotNull(), code).otherwise(
        F.raise_error(F.concat(F.lit("invalid region code: "), F.coalesce(c.cast("string"), F.lit("null")))))


def strict_date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """:func:`date_from_parts` that stops the query on a null part or an
    impossible date instead of returning null."""
    d = date_from_parts(year, month, day)
    return F.when(d.isNotNull(), d).otherwise(F.raise_error(F.concat(
        F.lit("invalid date: "), F.concat_ws("-", year.cast("string"), month.cast("string"), day.cast("string")))))


def count_text(col: Column | str) -> Column:
    """A count stored as text: digits after removing surrounding spaces give
    the number, anything else (null, junk, signs) gives 0."""
    return F.coalesce(decimal_int(F.trim(_c(col))), F.lit(0)).cast("bigint")
