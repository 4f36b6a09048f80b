"""Column expressions built from Spark's built-in functions.

Day and interval arithmetic works on epoch microseconds, so results do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_start(day: str | Column) -> Column:
    """Midnight UTC at the start of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(_col(day)).cast("long") * F.lit(MICROS_PER_DAY))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from ``start`` to ``end`` as a double, exact to the microsecond."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_SECOND))


def add_seconds(ts: str | Column, seconds: str | Column) -> Column:
    """A timestamp moved forward by a whole or fractional number of seconds."""
    micros = F.round(_col(seconds).cast("double") * F.lit(MICROS_PER_SECOND)).cast("long")
    return F.timestamp_micros(F.unix_micros(_col(ts)) + micros)


def utc_param(value: str | Column) -> Column:
    """A timestamp parameter; text without a zone or offset is read as UTC.

    ``"2026-03-15 00:00:00"`` means that instant in UTC whatever the session
    time zone; text with an offset (``...+02:00``) keeps it.
    """
    if isinstance(value, Column):
        return value
    text = str(value).strip()
    has_zone = text.endswith("Z") or "+" in text[10:] or text[10:].count("-") > 0 or " UTC" in text
    return F.lit(text if has_zone else f"{text}Z").cast("timestamp")


def normalize_status(status: str | Column) -> Column:
    """Status text without surrounding spaces or tabs, in upper case."""
    return F.upper(F.regexp_replace(_col(status), r"^[ \t]+|[ \t]+$", ""))
