"""Copies of records dropped from a stream by what positions were read before.

A log or queue numbers its records, and after a restart some come again.  To
know them, the state store holds which positions were read, as intervals: it
grows with the gaps between them and not with the records.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from clickwork.session import ship_package
from clickwork.streaming.keyed import use_rocksdb

#: Positions whose intervals one state entry holds, so that a long log is
#: spread over tasks.
BLOCK = 1 << 20


def covered(starts: np.ndarray, stops: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Whether each position is in one of the sorted intervals [start, stop)."""
    at = np.searchsorted(starts, positions, "right") - 1
    return (at >= 0) & (positions < np.append(stops, 0)[at])


def add_positions(starts: np.ndarray, stops: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The intervals with ``positions`` in them too; adjoining ones are merged."""
    starts, stops = np.append(starts, positions), np.append(stops, positions + 1)
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    new = np.append(True, starts[1:] > reach[:-1])[:len(starts)]
    return starts[new], reach[np.append(new[1:], True)[:len(starts)]]


class _Seen(StatefulProcessor):
    def __init__(self, position: str, columns: list[str]) -> None:
        self.position, self.columns = position, columns

    def init(self, handle) -> None:
        self.intervals = handle.getValueState("intervals", "starts ARRAY<BIGINT>, stops ARRAY<BIGINT>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        known = self.intervals.get() if self.intervals.exists() else ([], [])
        starts, stops = (np.array(x, np.int64) for x in known)
        for frame in rows:
            positions = frame[self.position].to_numpy(np.int64)
            new = ~covered(starts, stops, positions) & ~frame[self.position].duplicated().to_numpy()
            if new.any():
                starts, stops = add_positions(starts, stops, positions[new])
                yield frame.loc[new, self.columns]
        self.intervals.update((starts.tolist(), stops.tolist()))

    def close(self) -> None:
        pass


def drop_seen(stream: DataFrame, position: str, *log: str, block: int = BLOCK, mode: str = "Append") -> DataFrame:
    """The rows of ``stream`` without those read before, also in earlier runs.

    ``position`` numbers the records of each ``log`` (columns such as topic and
    partition; none for a single log) and is never null.
    """
    ship_package(stream.sparkSession)
    use_rocksdb(stream.sparkSession)
    rows = stream.withColumn("_block", F.floor(F.col(position) / block))
    return rows.groupBy(*log, "_block").transformWithStateInPandas(_Seen(position, stream.columns), stream.schema, mode, "None")
