"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""
from clickwork.functions.time import (
    DAY_MS,
    HOUR_MS,
    day_start,
    floor_to,
    hour_start,
    utc_wall_time,
)

__all__ = [
    
    "DAY_MS", "HOUR_MS", "day_start", "floor_to", "hour_start",
    "utc_wall_time",
]
