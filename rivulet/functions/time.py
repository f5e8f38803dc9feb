"""Time expressions.  None of them depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def arrival_second(ts: Column | None = None) -> Column:
    """Truncate an instant down to its whole second (UTC; never rounds up).

    Without an argument the current time is used: one value per query or
    micro-batch.
    """
    return F.date_trunc("second", F.current_timestamp() if ts is None else ts)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 UTC, rounded down (23:59:59.5 on 1969-12-31 gives -1)."""
    return F.unix_seconds(ts)


def from_epoch_millis(ms: Column) -> Column:
    """Instant ``ms`` milliseconds after the epoch (never read as microseconds)."""
    return F.timestamp_millis(ms)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def micros_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in microseconds."""
    return F.unix_micros(later) - F.unix_micros(earlier)


def wall_clock_as_utc(ts_ntz: Column) -> Column:
    """Read a time-zone-less timestamp as a UTC wall-clock time and return the instant.

    Unlike a cast, the result does not depend on the session time zone.
    """
    return F.make_timestamp(F.year(ts_ntz), F.month(ts_ntz), F.dayofmonth(ts_ntz), F.hour(ts_ntz),
                            F.minute(ts_ntz), F.date_part(F.lit("SECOND"), ts_ntz), F.lit("UTC"))
