"""Bounded-memory estimates: distinct users, delay quantiles, heavy hitters."""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwork.functions import day_start, hour_start
from clickwork.session import ship_package


def window_uv_approx(clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per hour (HyperLogLog++ sketches, merged
    per partition before the shuffle)."""
    return (clicks.withColumn("hour_start_ms", hour_start("ts_ms")).groupBy("hour_start_ms")
            .agg(F.approx_count_distinct("user_name", rsd).cast("bigint").alias("uv_est")))


def lateness_quantiles(clicks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of arrival delay per channel and arrival hour.

    ``percentile_approx`` keeps a mergeable quantile summary per group; its
    answers are values of the group with rank error about rows/accuracy.
    """
    delay = (F.col("arrival_ms") - F.col("ts_ms"))
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    agg = (clicks.withColumn("hour_start_ms", hour_start("arrival_ms"))
           .groupBy("channel", "hour_start_ms")
           .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")))
    return agg.select("channel", "hour_start_ms", "rows",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def _misra_gries(counters: int):
    """Per partition, a Misra-Gries summary of at most ``counters`` entries per
    day, built batch by batch.

    Whenever a day holds more than ``counters`` entries, the (k+1)-th largest
    count is subtracted from all of them and non-positive entries are dropped.
    Each such step removes at least (k+1) times the subtracted amount from the
    total, so the subtracted amounts add up to at most rows/(k+1): every
    estimate is at most that much below its true count, and never above it.
    """
    def shrink(counts: pd.Series) -> pd.Series:
        parts = []
        for _, day in counts.groupby(level=0, sort=False):
            if len(day) > counters:
                cut = day.nlargest(counters + 1).iloc[-1]
                day = day - cut
                day = day[day > 0]
            parts.append(day)
        return pd.concat(parts) if parts else counts

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = None
        for batch in batches:
            if not len(batch):
                continue
            add = batch.groupby(["day_start_ms", "url"], sort=False).size()
            counts = add if counts is None else counts.add(add, fill_value=0)
            if len(counts) > 2 * counters:
                counts = shrink(counts)
        if counts is not None and len(counts):
            out = shrink(counts).rename("n").reset_index()
            out["n"] = out["n"].astype("int64")
            yield out
    return summarize


def top_urls_approx(clicks: DataFrame, error: float = 0.001) -> DataFrame:
    """Heavy-hitter URLs per UTC day with under-estimated counts.

    Each partition keeps a Misra-Gries summary of ``ceil(2/error)`` counters
    per day (error at most rows/(k+1) per partition); summaries are summed per
    (day, url), so the estimate is at most ``error/2 * N`` below the true
    count.  URLs whose estimate reaches ``error/2 * N`` are reported: every
    URL above ``error * N`` appears and none below ``error/2 * N`` does.
    """
    import math

    counters = math.ceil(2 / error)
    x = clicks.where(F.col("url").isNotNull()).select(
        day_start("ts_ms").alias("day_start_ms"), "url")
    ship_package(clicks.sparkSession)
    summaries = x.mapInPandas(_misra_gries(counters),
                              "day_start_ms BIGINT, url STRING, n BIGINT")
    est = summaries.groupBy("day_start_ms", "url").agg(F.sum("n").alias("est_cnt"))
    totals = x.groupBy("day_start_ms").agg(F.count(F.lit(1)).alias("_n"))
    # Adaptive execution broadcasts the per-day totals once their measured
    # size is known to be small.
    return (est.join(totals, on="day_start_ms")
            .where(F.col("est_cnt") >= F.col("_n") * F.lit(error / 2))
            .select("day_start_ms", "url", "est_cnt"))
