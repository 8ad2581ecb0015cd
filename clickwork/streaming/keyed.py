"""Keyed state and timers on streams, with the same processors as the
batch replay in :mod:`clickwork.operators.keyed`.

A :class:`~clickwork.operators.keyed.KeyedProcessor` runs inside
``transformWithStateInPandas``.  A call into the state store costs far more than
an event, so keys are dealt into a fixed number of groups: a group's processors,
with their state and pending timers, are one value of the store, and Spark has
one timer a group, the earliest.  Within a micro-batch a key's rows are handed
over in ``order``; timers fire between micro-batches, as the watermark advances.
Rows behind the watermark are dropped by Spark before they reach the processor.
"""

from __future__ import annotations

import pickle
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from clickwork.operators.keyed import KeyContext
from clickwork.plans.grouped import records
from clickwork.session import ship_package

#: Groups that keys are dealt into.  A restart needs the same number.
KEY_GROUPS = 4096

_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb(spark: SparkSession) -> None:
    """Select a state store that keyed state and timers can use, if none is set."""
    if "RocksDB" not in (spark.conf.get(_PROVIDER_KEY, "") or ""):
        spark.conf.set(_PROVIDER_KEY, _ROCKSDB)


class _Adapter(StatefulProcessor):
    """Runs the processors of one group of keys at a time."""

    def __init__(self, factory: Callable, key: str, order: str, columns: list[str], event_time: bool):
        self.factory = factory
        self.key = key
        self.order = order
        self.columns = columns
        self.event_time = event_time

    def init(self, handle) -> None:
        self.handle = handle
        self.blob = handle.getValueState("processors", "blob BINARY")
        self.fresh = pickle.dumps((self.factory(), {}))

    def _load(self) -> tuple[int | None, dict]:
        """The time of the group's Spark timer, and by key (with its part) the
        pickled processor and state, None for a fresh one, and pending timers."""
        return pickle.loads(self.blob.get()[0]) if self.blob.exists() else (None, {})

    def _open(self, kept: dict, key: tuple, timer_values) -> tuple:
        """A key's processor and context as the last call left them."""
        saved, timers = kept.get(key, (None, ()))
        proc, state = pickle.loads(saved) if saved else (self.factory(), {})
        ctx = KeyContext(key[0])
        ctx.state = state
        ctx.watermark = timer_values.getCurrentWatermarkInMs()
        ctx.now = timer_values.getCurrentProcessingTimeInMs()
        for t in timers:
            ctx.register_timer(t)
        return proc, ctx

    def _close(self, kept: dict, key: tuple, proc, ctx: KeyContext) -> list[dict]:
        """Put a key back and return its rows; a key that is as good as new is
        forgotten."""
        left = pickle.dumps((proc, ctx.state))
        left, timers = None if left == self.fresh else left, ctx.pending_timers()
        if left or timers:
            kept[key] = left, timers
        else:
            kept.pop(key, None)
        return ctx.rows

    def _save(self, timer: int | None, kept: dict) -> None:
        earliest = min((timers[0] for _, timers in kept.values() if timers), default=None)
        if earliest != timer:
            if timer is not None:
                self.handle.deleteTimer(timer)
            if earliest is not None:
                self.handle.registerTimer(earliest)
        if kept:
            self.blob.update((pickle.dumps((earliest, kept)),))
        else:
            self.blob.clear()

    def _frame(self, rows: list[dict]) -> Iterator[pd.DataFrame]:
        if rows:
            yield pd.DataFrame(rows, columns=self.columns)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        timer, kept = self._load()
        batch = pd.concat(list(rows), ignore_index=True).drop(columns="state_group").sort_values(self.order, kind="stable")
        opened: dict[tuple, tuple] = {}
        for event in records(batch):
            at = event[self.key], event.pop("state_part")
            if at not in opened:
                opened[at] = self._open(kept, at, timerValues)
            proc, ctx = opened[at]
            proc.on_event(event, ctx)
        out = [row for at, found in opened.items() for row in self._close(kept, at, *found)]
        self._save(timer, kept)
        yield from self._frame(out)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        _, kept = self._load()
        clock = timerValues.getCurrentWatermarkInMs() if self.event_time else timerValues.getCurrentProcessingTimeInMs()
        reached = max(clock, expiredTimerInfo.getExpiryTimeInMs())
        out = []
        for at in [at for at, (_, timers) in kept.items() if timers and timers[0] <= reached]:
            proc, ctx = self._open(kept, at, timerValues)
            while (t := ctx._due(reached)) is not None:
                proc.on_timer(t, ctx)
            out += self._close(kept, at, proc, ctx)
        # Spark removes the timer that has fired.
        self._save(None, kept)
        yield from self._frame(out)

    def close(self) -> None:
        pass


def keyed_process_stream(stream: DataFrame, key: str, factory: Callable, out_schema: str,
                         event_time_col: str = "event_ts", delay: str | None = "0 seconds",
                         order: str = "seq", time_mode: str = "EventTime", part: Column | None = None) -> DataFrame:
    """Run a keyed processor over a stream with timers.

    In ``EventTime`` mode timers fire as the watermark passes them; ``delay``
    sets the watermark on ``event_time_col`` (pass None when the stream
    already carries one, for example after de-duplication).  In
    ``ProcessingTime`` mode timers fire by the wall clock (``ctx.now``) and
    no watermark is needed.

    ``part`` states which of a key's events share state and timers, as in
    :func:`clickwork.operators.keyed.keyed_process`, so that a busy key is spread
    over groups.
    """
    columns = [f.name for f in stream.sparkSession.createDataFrame([], out_schema).schema.fields]
    spark = stream.sparkSession
    ship_package(spark)
    use_rocksdb(spark)
    if delay is not None and time_mode == "EventTime":
        stream = stream.withWatermark(event_time_col, delay)
    # Spark hides names with a leading underscore from the processor.
    stream = stream.withColumn("state_part", F.lit(0) if part is None else part)
    stream = stream.withColumn("state_group", F.pmod(F.xxhash64(key, "state_part"), F.lit(KEY_GROUPS)))
    return (stream.groupBy("state_group")
            .transformWithStateInPandas(_Adapter(factory, key, order, columns, time_mode == "EventTime"), out_schema,
                                        "Append", time_mode))
