"""Time columns: epoch milliseconds, UTC hour and day buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def epoch_ms(ts: Column) -> Column:
    """A timestamp as whole epoch milliseconds, truncating microseconds."""
    return F.unix_millis(ts)


# Timestamps hold microseconds in 64 bits, so epoch milliseconds beyond this
# magnitude have no timestamp.
MAX_TIMESTAMP_MS = 9_223_372_036_854_775


def ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp; NULL when beyond the timestamp range."""
    return F.when(ms.between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS), F.timestamp_millis(ms))


def floor_ms(ms: Column, width_ms: int) -> Column:
    """Start of the ``width_ms`` bucket holding ``ms``, counted from the epoch; NULL when below 64 bits."""
    return F.try_subtract(ms, F.pmod(ms, F.lit(width_ms)))


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour of a timestamp (session time zone is UTC)."""
    return F.date_trunc("hour", ts)


def hour_start_of_ms(ms: Column) -> Column:
    """Start of the UTC hour of an epoch-millisecond time, as a timestamp."""
    return ms_to_timestamp(floor_ms(ms, HOUR_MS))


def day_of_ms(ms: Column) -> Column:
    """UTC calendar day of an epoch-millisecond time."""
    return F.to_date(ms_to_timestamp(floor_ms(ms, DAY_MS)))


def hour_bucket_name(ts: Column) -> Column:
    """The UTC hour of a timestamp written as ``yyyy-MM-dd--HH``."""
    return F.date_format(ts, "yyyy-MM-dd--HH")


def ms_between(later: Column, earlier: Column) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``, truncated from microseconds."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    # Remainder takes the sign of the dividend, so this truncates toward zero.
    return ((micros - micros % 1000) / 1000).cast("bigint")
