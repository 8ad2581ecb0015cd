"""Per-user metrics: counts, latest click, leader, and their running forms.

Final forms are hash aggregates with map-side partial aggregation, so a hot
user costs one partial row per partition.  Running forms ("after every
click") use :func:`clickwork.plans.running.running`, which spreads a hot
user over seq buckets instead of sorting all its rows in one task; with
``copies=True`` their input may still hold replayed copies (identical rows),
dropped after the plan's one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwork.functions import hour_start
from clickwork.plans.materialize import materialize
from clickwork.plans.running import DEFAULT_ROWS_PER_BUCKET, Measure, running


def _latest_key():
    """Order key for "latest": greatest ts_ms, then smallest seq."""
    return F.struct(F.col("ts_ms").alias("ts_ms"), (-F.col("seq")).alias("neg_seq"),
                    F.col("url").alias("url"))


def user_click_count(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("user_name").agg(F.count(F.lit(1)).alias("cnt"))


def latest_per_user(clicks: DataFrame) -> DataFrame:
    """Each user's click with the greatest ts_ms (smallest seq on ties)."""
    best = clicks.groupBy("user_name").agg(F.max(_latest_key()).alias("b"))
    return best.select("user_name", (-F.col("b.neg_seq")).alias("seq"),
                       F.col("b.url").alias("url"), F.col("b.ts_ms").alias("ts_ms"))


def latest_per_user_running(clicks: DataFrame,
                            rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                            copies: bool = False) -> DataFrame:
    """After every click, the latest click so far of that click's user."""
    out = running(clicks, "seq", [Measure("_best", "max", _latest_key())],
                  partition_by=["user_name"], rows_per_bucket=rows_per_bucket,
                  drop_copies=copies)
    return out.select("seq", "user_name", (-F.col("_best.neg_seq")).alias("latest_seq"),
                      F.col("_best.url").alias("latest_url"),
                      F.col("_best.ts_ms").alias("latest_ts_ms"))


def running_user_count(clicks: DataFrame,
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                       copies: bool = False) -> DataFrame:
    """After every click, how many clicks its user has made so far."""
    out = running(clicks, "seq", [Measure("cnt", "sum", F.lit(1).cast("bigint"))],
                  partition_by=["user_name"], rows_per_bucket=rows_per_bucket,
                  drop_copies=copies)
    return out.select("seq", "user_name", "cnt")


def most_active_user(clicks: DataFrame) -> DataFrame:
    """The user with most clicks; a tie goes to the later last click."""
    per_user = clicks.groupBy("user_name").agg(F.count(F.lit(1)).alias("cnt"),
                                               F.max("seq").alias("last_seq"))
    best = per_user.agg(F.max(F.struct("cnt", "last_seq", "user_name")).alias("b"))
    return best.where(F.col("b").isNotNull()).select(
        F.col("b.user_name").alias("user_name"), F.col("b.cnt").alias("cnt"),
        F.col("b.last_seq").alias("last_seq"))


def most_active_user_running(clicks: DataFrame,
                             rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                             copies: bool = False) -> DataFrame:
    """After every click, the leader so far.

    A leader is replaced unless its count is strictly greater, so the leader
    after a click is the click so far with the greatest (running count, seq).
    """
    counts = materialize(running_user_count(clicks, rows_per_bucket, copies),
                         "running_counts")
    key = F.struct(F.col("cnt"), F.col("seq"), F.col("user_name"))
    out = running(counts, "seq", [Measure("_lead", "max", key)],
                  rows_per_bucket=rows_per_bucket)
    return out.select("seq", F.col("_lead.user_name").alias("leader_user"),
                      F.col("_lead.cnt").alias("leader_cnt"))


def user_activity_summary(clicks: DataFrame) -> DataFrame:
    """Per named user: clicks, distinct URLs, first/last time, app clicks."""
    return (clicks.where(F.col("user_name").isNotNull()).groupBy("user_name")
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.count_distinct("url").alias("distinct_urls"),
                 F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms"),
                 F.sum(F.when(F.col("channel") == "app", 1).otherwise(0)).cast("bigint")
                 .alias("app_clicks")))


def route_hourly_counts(routed: DataFrame) -> DataFrame:
    """Clicks and distinct users per route and hour of event time."""
    return (routed.withColumn("hour_start_ms", hour_start("ts_ms"))
            .groupBy("route", "hour_start_ms")
            .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_name").alias("users")))
