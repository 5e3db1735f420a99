"""Time keys in UTC, independent of the session time zone.

Counts are keyed by the UTC minute, hour or day of a timestamp written as
digits (``yyyyMMddHHmm`` and friends).  Spark formats ``TIMESTAMP`` values in
the session time zone, so every key goes through :func:`utc_clock` first,
which yields the UTC wall clock as ``TIMESTAMP_NTZ``.  A ``TIMESTAMP_NTZ``
input is taken to be a UTC wall clock already.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

# Characters of a clock's text, ``yyyy-MM-dd HH:mm:ss``, that a key is made of.
MINUTE_TEXT = 16
HOUR_TEXT = 13
DAY_TEXT = 10

# Group lifetime of a timed group, and the idle time that ends a drain.
GROUP_SECONDS = 64
IDLE_SECONDS = 3


def utc_clock(df: DataFrame, name: str) -> Column:
    """UTC wall clock of column ``name`` of ``df`` as ``TIMESTAMP_NTZ``."""
    if isinstance(df.schema[name].dataType, TimestampNTZType):
        return F.col(name)
    return F.convert_timezone(None, F.lit("UTC"), F.col(name))


def instant_micros(df: DataFrame, name: str) -> Column:
    """Microseconds since the epoch of column ``name`` (NTZ read as UTC)."""
    if isinstance(df.schema[name].dataType, TimestampNTZType):
        return F.unix_micros(F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col(name)).cast("timestamp"))
    return F.unix_micros(F.col(name))


def as_instant(df: DataFrame, name: str) -> Column:
    """Column ``name`` as a ``TIMESTAMP`` instant (NTZ read as UTC)."""
    if isinstance(df.schema[name].dataType, TimestampNTZType):
        return F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col(name)).cast("timestamp")
    return F.col(name)


def clock_digits(clock: Column, length: int) -> Column:
    """The digits in the first ``length`` characters of a ``TIMESTAMP_NTZ``.

    Goes by the clock's text, since formatting functions would read the
    clock in the session's zone, where some times don't exist.
    """
    return F.translate(F.substring(clock.cast("string"), 1, length), "- :", "")


def minute_key(df: DataFrame, name: str) -> Column:
    """UTC minute of ``name`` as 12 digits ``yyyyMMddHHmm``."""
    return clock_digits(utc_clock(df, name), MINUTE_TEXT)


def hour_key(df: DataFrame, name: str) -> Column:
    """UTC hour of ``name`` as ``yyyyMMddHH``."""
    return clock_digits(utc_clock(df, name), HOUR_TEXT)


def day_key(df: DataFrame, name: str) -> Column:
    """UTC date of ``name`` as ``yyyyMMdd``."""
    return clock_digits(utc_clock(df, name), DAY_TEXT)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, microseconds kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
