"""Entry points for caller-supplied logic: map, flat map, per-task setup,
fold, incremental aggregate and whole-window functions.

Prefer a ``Column`` expression where one exists (it stays inside Spark's
generated code).  The pandas forms below run caller functions on Arrow
batches; folds and aggregates run in two levels (per key and seq range, then
per key) so a hot key never lands in a single group whole.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass
from typing import Any, Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwork.functions import floor_to
from clickwork.session import ship_package
from clickwork.plans.grouped import scan_groups, scan_keys
from clickwork.plans.running import DEFAULT_ROWS_PER_BUCKET, plan_buckets


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """One row out per row, computed by a pandas function on Arrow batches."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = fn(batch)
            if len(out) != len(batch):
                raise ValueError("map_rows: the function must return one row per input row")
            yield out
    ship_package(df.sparkSession)
    return df.mapInPandas(run, schema)


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                  schema: str) -> DataFrame:
    """Zero or more rows out per row, computed by a pandas function."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)
    ship_package(df.sparkSession)
    return df.mapInPandas(run, schema)


def partition_map(df: DataFrame, fn: Callable[[pd.DataFrame, Any, int], pd.DataFrame],
                  schema: str, setup: Callable[[int], Any] = lambda task: None,
                  teardown: Callable[[Any], None] = lambda resource: None) -> DataFrame:
    """Per-row logic with setup once per task before its first row and
    teardown once after its last row, also when the task fails."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        task = ctx.partitionId() if ctx is not None else 0
        resource = setup(task)
        try:
            for batch in batches:
                yield fn(batch, resource, task)
        finally:
            teardown(resource)
    ship_package(df.sparkSession)
    return df.mapInPandas(run, schema)


def _with_seq_bucket(df: DataFrame, order: str, rows_per_bucket: int, out: str) -> DataFrame:
    return plan_buckets(df, order, rows_per_bucket).column(df, order, out)


def fold_by_key(df: DataFrame, keys: list[str], combine: Callable[[dict, dict], dict],
                lift: Callable[[dict], dict], schema: str, order: str = "seq",
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Fold each key's rows, in ``order``, with an associative ``combine``.

    ``lift`` turns a row into a value; ``schema`` lists the keys and the value
    fields.  Rows are folded per (key, seq range) first and the partial values
    per key next, in range order, so a hot key is folded by many tasks.
    """
    names = df.sparkSession.createDataFrame([], schema).schema.fieldNames()
    value_fields = [f for f in names if f not in keys]
    bucketed = _with_seq_bucket(df, order, rows_per_bucket, "_fb")

    def start(key):
        return {"key": key, "acc": None}

    def step_rows(st, row):
        value = lift(row)
        st["acc"] = value if st["acc"] is None else combine(st["acc"], value)

    def step_partials(st, row):
        value = {k: row[k] for k in value_fields}
        st["acc"] = value if st["acc"] is None else combine(st["acc"], value)

    def finish_partial(st):
        out = dict(zip(keys, st["key"][:-1]))
        out["_fb"] = st["key"][-1]
        out.update(st["acc"])
        yield out

    def finish(st):
        out = dict(zip(keys, st["key"]))
        out.update(st["acc"])
        yield out

    partial = scan_keys(bucketed, [*keys, "_fb"], [order], schema + ", _fb BIGINT",
                        start, step_rows, finish_partial)
    return scan_keys(partial, keys, ["_fb"], schema, start, step_partials, finish)


#: Comes before every seq range.
_EARLIER = -2**63


@dataclass
class Aggregator:
    """An incremental aggregate: ``create() -> acc``, ``add(acc, row) -> acc``,
    ``merge(a, b) -> acc`` and ``result(acc) -> dict``."""

    create: Callable[[], Any]
    add: Callable[[Any, dict], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], dict]


def _windowed(df: DataFrame, size: int, ts: str) -> DataFrame:
    return (df.withColumn("window_start_ms", floor_to(ts, size))
            .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size)))


def aggregate_windows(df: DataFrame, keys: list[str], size: int, agg: Aggregator,
                      result_schema: str, ts: str = "ts_ms", order: str = "seq",
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """One result per key and tumbling window from an incremental aggregate.

    Rows are added in ``order`` to one accumulator per (key, window, seq
    range); the accumulators travel as pickled bytes and are merged per
    (key, window) in range order.
    """
    group = [*keys, "window_start_ms", "window_end_ms"]
    return window_results(window_accumulators(df, keys, size, agg, ts, order, rows_per_bucket), group, agg, result_schema)


def window_accumulators(df: DataFrame, keys: list[str], size: int, agg: Aggregator, ts: str = "ts_ms", order: str = "seq",
                        rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per key, window and seq range (``_ab``) the pickled accumulator ``_acc``
    of its rows."""
    group = [*keys, "window_start_ms", "window_end_ms"]
    x = _with_seq_bucket(_windowed(df, size, ts), order, rows_per_bucket, "_ab")

    def start(key):
        return {"key": key, "acc": agg.create()}

    def add(st, row):
        st["acc"] = agg.add(st["acc"], row)

    def finish(st):
        yield dict(zip([*group, "_ab"], st["key"])) | {"_acc": pickle.dumps(st["acc"])}

    return scan_keys(x, [*group, "_ab"], [order], _accumulator_schema(x, group), start, add, finish)


def _accumulator_schema(df: DataFrame, group: list[str]) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.select(*group).schema.fields) + ", _ab BIGINT, _acc BINARY"


def _merged(parts: DataFrame, group: list[str], agg: Aggregator, schema: str, result: Callable[[Any], dict]) -> DataFrame:
    def start(key):
        return {"key": key, "acc": None}

    def merge(st, row):
        acc = pickle.loads(row["_acc"])
        st["acc"] = acc if st["acc"] is None else agg.merge(st["acc"], acc)

    def finish(st):
        yield dict(zip(group, st["key"])) | result(st["acc"])

    return scan_keys(parts, group, ["_ab"], schema, start, merge, finish)


def window_results(parts: DataFrame, group: list[str], agg: Aggregator, result_schema: str) -> DataFrame:
    """One result per ``group`` from its accumulators, merged in order of ``_ab``."""
    return _merged(parts, group, agg, result_schema, agg.result)


def merge_accumulators(parts: DataFrame, group: list[str], agg: Aggregator) -> DataFrame:
    """One accumulator per ``group``, ahead of any that are added to it later."""
    return _merged(parts, group, agg, _accumulator_schema(parts, group), lambda acc: {"_ab": _EARLIER, "_acc": pickle.dumps(acc)})


def process_windows(df: DataFrame, keys: list[str], size: int, fn: Callable[[int, int, Any], Any],
                    schema: str, ts: str = "ts_ms", order: str = "seq", frames: bool = True) -> DataFrame:
    """Apply ``fn(window_start_ms, window_end_ms, rows)`` to each key's whole
    tumbling window (rows in ``order``).  The function sees all rows of the
    window at once, so prefer :func:`aggregate_windows` where an incremental
    form exists.

    ``fn`` takes and returns pandas frames.  Making one takes longer than most
    small windows need, so without ``frames`` it takes a list of rows as dicts
    and returns such rows.
    """
    group = [*keys, "window_start_ms", "window_end_ms"]
    windowed = _windowed(df, size, ts)
    if frames:
        return scan_groups(windowed, group, [order], schema, lambda key, rows: fn(int(key[-2]), int(key[-1]), rows))

    def finish(window):
        key, rows = window
        return fn(key[-2], key[-1], rows)

    return scan_keys(windowed, group, [order], schema, lambda key: (key, []), lambda window, row: window[1].append(row), finish)
