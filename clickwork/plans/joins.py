"""Joins whose broadcast side has a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup list up to this many rows is broadcast; beyond it the join shuffles
# and adaptive execution splits skewed keys.
BROADCAST_MAX_ROWS = 200_000


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "left",
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a lookup table, broadcasting it only when its row count is proven
    small (one count over the small side)."""
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on=on, how=how)
