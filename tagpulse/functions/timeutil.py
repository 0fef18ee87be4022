"""Time buckets computed on epoch microseconds, so they are UTC whatever the
session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """UTC calendar day of a timestamp, as DATE."""
    return F.date_from_unix_date(bucket_index(ts, MICROS_PER_DAY).cast("int"))


def floor_time(ts, width_micros: int) -> Column:
    """Timestamp truncated to a multiple of ``width_micros`` since the epoch (UTC)."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width_micros)))


def bucket_index(ts, width_micros: int) -> Column:
    """Index of the ``width_micros`` bucket holding a timestamp."""
    micros = F.unix_micros(_col(ts))
    # Integer floor division, exact for negative instants too.
    return ((micros - F.pmod(micros, F.lit(width_micros))) / F.lit(width_micros)).cast("long")
