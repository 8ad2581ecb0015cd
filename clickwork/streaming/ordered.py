"""Stored tables replayed as a stream in order of arrival.

Spark's file source takes files as they were last modified, and rows of a file
together.  Jobs whose answer depends on the order of arrival read through a
schedule instead: ``seq`` is cut into ranges of a bounded number of rows, each
range is an entry that a stream reads, and its micro-batch reads the rows of
that range alone, whatever files they lie in (statistics rule out the others).
Copies of a row share its ``seq`` and meet in one micro-batch.

A job keeps what it must know of earlier rows as tables, one version per
micro-batch, and writes its outputs the same way.  So a micro-batch that runs
again, after a lost executor or a restart, reads the same state and replaces its
own rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwork.plans.running import plan_buckets
from clickwork.sources import sinks
from clickwork.sources.tables import read_table
from clickwork.streaming.streams import run_available

#: Most rows of a micro-batch, about, and the number of micro-batches that even
#: a small table is cut into, so that results come while it is read.
ROWS_PER_BATCH, LEAST_BATCHES = 1 << 25, 3

_ENTRY = "low BIGINT, high BIGINT, ends BOOLEAN"


@dataclass(frozen=True)
class Step:
    """One micro-batch: the rows with ``low <= seq < high`` (a first one has no
    ``low``).  After one that ``ends`` the input no more can come."""

    spark: SparkSession
    base_dir: str
    folder: str
    number: int
    low: int | None
    high: int | None
    ends: bool

    def rows(self, table: str, *columns: str, copies: bool = False) -> DataFrame:
        """The distinct rows of ``table`` that arrive in this step (``seq`` and
        the named columns); with ``copies`` all rows, for operators that drop
        copies in a shuffle of their own."""
        rows = read_table(self.spark, self.base_dir, table).select("seq", *columns)
        if self.low is not None:
            rows = rows.where(F.col("seq") >= self.low)
        rows = rows.where(F.col("seq") < self.high)
        return rows if copies else rows.distinct()

    def state(self, name: str, schema: str) -> DataFrame:
        """What the step before kept under ``name``; at first nothing."""
        if not self.number:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/state/{name}/{self.number - 1}")

    def keep(self, name: str, rows: DataFrame) -> DataFrame:
        """Store ``rows`` for the next step."""
        path = f"{self.folder}/state/{name}/{self.number}"
        sinks.write_table(rows, path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def write(self, name: str, rows: DataFrame) -> None:
        """Add ``rows`` to the output ``name``."""
        sinks.write_table(rows, f"{self.folder}/{name}/batch_id={self.number}")


def read_output(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """What all steps so far wrote to ``name``."""
    return spark.read.parquet(f"{folder}/{name}").drop("batch_id")


def _schedule(spark: SparkSession, folder: str) -> list[tuple]:
    """The entries so far, in order."""
    if not sinks.path_exists(spark, f"{folder}/schedule"):
        return []
    rows = spark.read.schema(_ENTRY).parquet(f"{folder}/schedule").collect()
    return sorted(((r["low"], r["high"], r["ends"]) for r in rows), key=lambda r: (r[1], r[2]))


def plan(spark: SparkSession, base_dir: str, tables: list[str], folder: str, rows_per_batch: int | None = None, ends: bool = True) -> int:
    """Schedule the rows that arrived since the last call; how many entries are
    there now.

    With ``ends``, the last entry ends the input, after which none can follow.
    """
    known = _schedule(spark, folder)
    if known and known[-1][2]:
        return len(known)
    low = known[-1][1] if known else None
    seqs = None
    for table in tables:
        rows = read_table(spark, base_dir, table).select("seq")
        seqs = rows if seqs is None else seqs.union(rows)
    if low is not None:
        seqs = seqs.where(F.col("seq") >= low)
    count, last = seqs.agg(F.count("seq"), F.max("seq")).first()
    entries: list[tuple] = []
    if count:
        size = rows_per_batch or min(ROWS_PER_BATCH, math.ceil(count / LEAST_BATCHES))
        cuts = sorted({math.ceil(x) for x in plan_buckets(seqs, "seq", size).splits if low is None or x > low})
        bounds = [low, *[c for c in cuts if c <= last], last + 1]
        entries = [(a, b, False) for a, b in zip(bounds[:-1], bounds[1:])]
    if ends:
        low, high, _ = entries.pop() if entries else (low, low or 0, False)
        entries.append((low, high, True))
    if entries:
        # One file an entry, as the stream reads one file a micro-batch.
        rows = spark.createDataFrame(entries, _ENTRY).coalesce(1)
        rows.write.option("maxRecordsPerFile", 1).mode("append").parquet(f"{folder}/schedule")
    return len(known) + len(entries)


def replay_in_order(spark: SparkSession, base_dir: str, tables: list[str], folder: str, process: Callable[[Step], None],
                    rows_per_batch: int | None = None, ends: bool = True) -> None:
    """Run ``process`` on all that arrived in ``tables`` since the last call
    with this ``folder``, step by step.

    The stream's checkpoint says which step is next; every micro-batch takes
    one entry.
    """
    plan(spark, base_dir, tables, folder, rows_per_batch, ends)
    entries = _schedule(spark, folder)

    def run(batch: DataFrame, batch_id: int) -> None:
        low, high, last = entries[batch_id]
        process(Step(spark, base_dir, folder, batch_id, low, high, last))

    stream = spark.readStream.schema(_ENTRY).option("maxFilesPerTrigger", 1).parquet(f"{folder}/schedule")
    run_available(stream.writeStream.foreachBatch(run).option("checkpointLocation", f"{folder}/checkpoint"))

