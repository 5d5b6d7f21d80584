"""Event time and epoch-aligned tumbling windows.

Event times are epoch seconds in the payload; window bounds are published in
epoch milliseconds.  Windows are ``[start, end)`` and aligned to the epoch, so
``start = floor(t / size) * size``; only windows that hold a point exist.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricfold.schemas import MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS


def valid_time(ts: Column) -> Column:
    """True for event times between 1970 and the end of year 9999.

    Negative times are skipped; larger ones are nearly always milliseconds
    sent by mistake.  Written as a plain range so it reaches the Parquet scan
    as a pushed filter.
    """
    return (ts >= F.lit(MIN_EPOCH_SECONDS)) & (ts <= F.lit(MAX_EPOCH_SECONDS))


def window_start_s(ts: Column, size_s: int) -> Column:
    """Start of the ``size_s``-second window holding ``ts``, in seconds."""
    return ts - F.pmod(ts, F.lit(size_s).cast("bigint"))


def window_start_ms(ts: Column, size_s: int) -> Column:
    """Start of the window in epoch milliseconds."""
    return window_start_s(ts, size_s) * F.lit(1000)


def event_time(ts: Column) -> Column:
    """The UTC instant of an epoch-seconds column; null outside the valid range."""
    return F.when(valid_time(ts), F.timestamp_seconds(ts))
