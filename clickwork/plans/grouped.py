"""Streaming through key-sorted partitions with pandas.

``groupBy(...).applyInPandas`` pays an Arrow round trip per group, which is
slow for millions of small groups and holds a whole group in memory.  Here
rows are hash-partitioned by key and sorted within each partition by key and
order, then each partition is read as a stream of Arrow batches: a caller
callback sees the rows of one key at a time, in order, and state carries
across batch boundaries, so only one key's state is held at a time.
"""

from __future__ import annotations

import math
from typing import Any, Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from clickwork.session import ship_package

_MISSING = object()


def _plain(v: Any) -> Any:
    """A hashable, comparable form of a cell (nulls of any kind become None)."""
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def records(batch: pd.DataFrame) -> Iterator[dict]:
    """Rows of a batch as dicts with plain Python values (nulls as None)."""
    cols = list(batch.columns)
    for values in zip(*(batch[c].tolist() for c in cols)):
        yield {c: _plain(v) for c, v in zip(cols, values)}


def _frame(rows: list[dict], columns: list[str], integers: list[str]) -> pd.DataFrame:
    """Rows as a frame.  Beside nulls pandas would hold integers as floats, which
    are exact up to 2^53 only; those columns keep Python's integers."""
    frame = pd.DataFrame(rows, columns=columns)
    for c in integers:
        if frame[c].dtype.kind == "f":
            values = (_plain(row.get(c)) for row in rows)
            frame[c] = pd.Series([None if v is None else int(v) for v in values], dtype=object)
    return frame


def sorted_by_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Hash-partition by ``keys`` and sort each partition by keys then order."""
    return df.repartition(*keys).sortWithinPartitions(*keys, *order)


def scan_keys(df: DataFrame, keys: list[str], order: list[str], schema: str,
              start: Callable[[tuple], Any],
              step: Callable[[Any, dict], Iterable[dict] | None],
              finish: Callable[[Any], Iterable[dict] | None]) -> DataFrame:
    """Run ``start(key) -> state``, ``step(state, row)`` per row in order, and
    ``finish(state)`` per key; ``step`` and ``finish`` yield output rows."""
    columns = integers = None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[dict] = []
        current = _MISSING
        state = None
        for batch in batches:
            for row in records(batch):
                key = tuple(row[k] for k in keys)
                if key != current:
                    if current is not _MISSING:
                        out.extend(finish(state) or ())
                    current, state = key, start(key)
                out.extend(step(state, row) or ())
            if len(out) >= 10_000:
                yield _frame(out, columns, integers)
                out = []
        if current is not _MISSING:
            out.extend(finish(state) or ())
        if out:
            yield _frame(out, columns, integers)

    fields = df.sparkSession.createDataFrame([], schema).schema.fields
    columns, integers = [f.name for f in fields], [f.name for f in fields if f.dataType.typeName() == "long"]
    ship_package(df.sparkSession)
    return sorted_by_key(df, keys, order).mapInPandas(run, schema)


def scan_groups(df: DataFrame, keys: list[str], order: list[str], schema: str,
                fn: Callable[[tuple, pd.DataFrame], pd.DataFrame | None]) -> DataFrame:
    """Call ``fn(key, rows)`` with each key's complete rows (in order)."""
    columns = None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Pieces of the key that may go on in the next batch, joined once at its end.
        pieces: list[pd.DataFrame] = []
        current: tuple | None = None
        for batch in batches:
            if not len(batch):
                continue
            tuples = _tuples(batch)
            begin = 0
            if pieces:
                while begin < len(tuples) and tuples[begin] == current:
                    begin += 1
                if begin:
                    pieces.append(batch.iloc[:begin])
                if begin == len(tuples):
                    continue
                yield from _apply_joined(current, pieces)
            current = tuples[-1]
            cut = len(tuples)
            while cut > begin and tuples[cut - 1] == current:
                cut -= 1
            yield from _apply(batch.iloc[begin:cut], tuples[begin:cut])
            pieces = [batch.iloc[cut:]]
        if pieces:
            yield from _apply_joined(current, pieces)

    def _tuples(batch: pd.DataFrame) -> list[tuple]:
        ids = batch[keys].astype(object).where(batch[keys].notna(), None)
        return list(map(tuple, ids.itertuples(index=False, name=None)))

    def _apply_joined(key: tuple, pieces: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(pieces, ignore_index=True)
        pieces.clear()
        yield from _apply(rows, [key] * len(rows))

    def _apply(part: pd.DataFrame, tuples: list[tuple]) -> Iterator[pd.DataFrame]:
        if not len(part):
            return
        outs = []
        begin = 0
        for i in range(1, len(tuples) + 1):
            if i == len(tuples) or tuples[i] != tuples[begin]:
                res = fn(tuples[begin], part.iloc[begin:i])
                if res is not None and len(res):
                    outs.append(res)
                begin = i
        if outs:
            yield pd.concat(outs, ignore_index=True)[columns]

    columns = [f.name for f in df.sparkSession.createDataFrame([], schema).schema.fields]
    ship_package(df.sparkSession)
    return sorted_by_key(df, keys, order).mapInPandas(run, schema)
