"""Column expressions shared by the jobs.

Every helper returns a native Spark ``Column`` so it stays inside whole-stage
code generation; none of them evaluates Python per row. Session ANSI mode is
assumed on, so lenient conversions go through ``try_*`` functions or a
pattern check and yield NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of the loan feed's date-time columns (month first).
MONTH_FIRST_TIMESTAMP = "MM-dd-yyyy HH:mm:ss"

# Optionally signed integer text, and plain decimal text such as 12, -3, 12.50.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def col_of(c: Column | str) -> Column:
    """A Column for a column name, or the Column itself."""
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Text without surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def empty_as_null(c: Column | str) -> Column:
    """NULL for empty text, the value otherwise."""
    c = col_of(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def parse_month_first(c: Column | str,
                      fmt: str = MONTH_FIRST_TIMESTAMP) -> Column:
    """Instant named by month-first text read as UTC, whatever the session
    time zone; NULL for empty or impossible text."""
    return F.try_to_timestamp(F.concat(col_of(c), F.lit("Z")),
                              F.lit(fmt + "X"))


def utc_instant(text: str) -> Column:
    """A timestamp literal for ``yyyy-MM-dd HH:mm:ss`` text read as UTC."""
    return F.to_timestamp(F.lit(text + "Z"), "yyyy-MM-dd HH:mm:ssX")


def parse_iso_date(c: Column | str) -> Column:
    """Date named by ``yyyy-MM-dd`` text; NULL when NULL or not a real date."""
    return F.try_to_date(col_of(c), "yyyy-MM-dd")


def text_to_bigint(c: Column | str) -> Column:
    """BIGINT of optionally signed integer text, ignoring surrounding space."""
    t = strip_space(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def text_to_double(c: Column | str) -> Column:
    """DOUBLE of plain decimal text, ignoring surrounding space."""
    t = strip_space(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def is_decimal_text(c: Column | str) -> Column:
    """TRUE when the text, trimmed, is a plain decimal number; NULL stays NULL."""
    return strip_space(c).rlike(DECIMAL_TEXT)


def parse_iso_instant(c: Column | str) -> Column:
    """Instant named by ISO text with optional fraction and offset (``Z`` = UTC).

    Accepts offsets written ``+0000``, ``+02:00`` or ``Z``; returns NULL for
    anything else instead of failing. Fractions are cut to microseconds.
    """
    t = F.regexp_replace(strip_space(c), r"(\.[0-9]{6})[0-9]+", "$1")
    return F.coalesce(
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XX")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]X")),
    )


def truncating_int(c: Column | str) -> Column:
    """INT of a numeric value, truncated toward zero (-3.5 gives -3)."""
    return col_of(c).cast("double").try_cast("int")
