"""Event-time arithmetic on epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def floor_to(ms, size: int) -> Column:
    """Round epoch milliseconds down to a multiple of ``size`` (toward -inf)."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return c - F.pmod(c, F.lit(size).cast("bigint"))


def hour_start(ms) -> Column:
    return floor_to(ms, HOUR_MS)


def day_start(ms) -> Column:
    return floor_to(ms, DAY_MS)


def utc_wall_time(ms) -> Column:
    """Epoch milliseconds as a TIMESTAMP_NTZ holding the UTC wall-clock time.

    Formatting it gives UTC text whatever the session time zone is.
    """
    c = F.col(ms) if isinstance(ms, str) else ms
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=(c / F.lit(1000)).cast("decimal(20,3)"))
