"""Visits: a user's clicks, parted where the user was idle.

A click more than ``idle_ms`` after the same user's click before it starts a
visit.  Clicks are in order of event time, equal times in order of ``seq``.
The click before is a running maximum, so a busy user's clicks are spread over
many tasks.  Clicks without a user belong to no visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwork.plans.materialize import materialize
from clickwork.plans.running import DEFAULT_ROWS_PER_BUCKET, Measure, plan_buckets, running

IDLE_MS = 1_800_000


def user_sessions(clicks: DataFrame, idle_ms: int = IDLE_MS,
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """One row per visit: its time, clicks, distinct pages, first and last page.

    ``clicks`` may hold replayed copies.
    """
    rows = clicks.where("user_name IS NOT NULL").select("seq", "user_name", "url", "ts_ms")
    ranges = plan_buckets(rows, "ts_ms", rows_per_bucket)
    ordered = running(rows, ["ts_ms", "seq"], [Measure("before", "max", F.col("ts_ms"))], ["user_name"],
                      inclusive=False, bucket_plan=ranges, drop_copies=True)
    starts = F.col("before").isNull() | (F.col("ts_ms") - F.col("before") > idle_ms)
    ordered = materialize(ordered.select("seq", "user_name", "url", "ts_ms", starts.alias("starts")), "visits")
    start = Measure("start_ms", "max", F.when(F.col("starts"), F.col("ts_ms")))
    placed = running(ordered, ["ts_ms", "seq"], [start], ["user_name"], bucket_plan=ranges)

    place = F.struct("ts_ms", "seq", "url")
    pages = placed.groupBy("user_name", "start_ms", "url").agg(
        F.count(F.lit(1)).alias("clicks"), F.min(place).alias("first"), F.max(place).alias("last"))
    return pages.groupBy("user_name", "start_ms").agg(
        F.max("last").alias("last"), F.sum("clicks").alias("clicks"), F.count("url").alias("pages"),
        F.min("first").alias("first")).select(
        "user_name", "start_ms", F.col("last.ts_ms").alias("end_ms"), "clicks", "pages",
        F.col("first.url").alias("entry_url"), F.col("last.url").alias("exit_url"))


def page_transitions(clicks: DataFrame, idle_ms: int = IDLE_MS,
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """How often, and for how many users, one page follows another in a visit.

    A click without a url is a page of its own.  ``clicks`` may hold replayed
    copies.
    """
    rows = clicks.where("user_name IS NOT NULL").select("seq", "user_name", "url", "ts_ms")
    before = Measure("before", "max", F.struct("ts_ms", "seq", "url"))
    ordered = running(rows, ["ts_ms", "seq"], [before], ["user_name"], inclusive=False,
                      rows_per_bucket=rows_per_bucket, drop_copies=True)
    moves = ordered.where(F.col("ts_ms") - F.col("before.ts_ms") <= idle_ms).groupBy(
        F.col("before.url").alias("from_url"), F.col("url").alias("to_url"), "user_name").count()
    return moves.groupBy("from_url", "to_url").agg(F.sum("count").alias("moves"), F.count("user_name").alias("users"))
