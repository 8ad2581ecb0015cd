"""Event-time windows over epoch milliseconds, and per-window metrics.

Windows are ``[start, start + size)`` with ``start`` a multiple of the slide
(epoch aligned), computed with integer arithmetic on the millisecond column.
Every aggregate here is mergeable, so Spark aggregates each partition before
the shuffle and a hot key costs one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwork.functions import floor_to, hour_start


def tumbling(df: DataFrame, size: int, ts: str = "ts_ms") -> DataFrame:
    """Tag each row with its tumbling window."""
    start = floor_to(ts, size)
    return (df.withColumn("window_start_ms", start)
            .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size)))


def sliding(df: DataFrame, size: int, slide: int, ts: str = "ts_ms") -> DataFrame:
    """One row per row and sliding window containing it."""
    per_row = -(-size // slide)
    offsets = F.array(*[F.lit(k * slide).cast("bigint") for k in range(per_row)])
    base = floor_to(ts, slide)
    out = (df.withColumn("_offset", F.explode(offsets))
           .withColumn("window_start_ms", base - F.col("_offset"))
           .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size))
           .drop("_offset"))
    if size % slide:
        out = out.where(F.col("window_end_ms") > F.col(ts))
    return out


def tumbling_window_assign(clicks: DataFrame, size: int = 10_000) -> DataFrame:
    return tumbling(clicks, size).select("seq", "window_start_ms", "window_end_ms")


def sliding_window_assign(clicks: DataFrame, size: int = 10_000, slide: int = 5_000) -> DataFrame:
    return sliding(clicks, size, slide).select("seq", "window_start_ms", "window_end_ms")


def url_view_count(clicks: DataFrame, size: int = 10_000) -> DataFrame:
    """Page views per URL per tumbling window."""
    return (tumbling(clicks, size).groupBy("url", "window_start_ms", "window_end_ms")
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select("url", "cnt", "window_start_ms", "window_end_ms"))


def sliding_url_count(clicks: DataFrame, size: int = 10_000, slide: int = 5_000) -> DataFrame:
    """Page views per URL per sliding window."""
    return (sliding(clicks, size, slide).groupBy("url", "window_start_ms", "window_end_ms")
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select("url", "cnt", "window_start_ms", "window_end_ms"))


def window_user_count(clicks: DataFrame, size: int = 5_000) -> DataFrame:
    """Clicks per user per tumbling window."""
    return (tumbling(clicks, size).groupBy("user_name", "window_start_ms", "window_end_ms")
            .agg(F.count(F.lit(1)).alias("cnt")))


def window_uv(clicks: DataFrame, size: int = 10_000) -> DataFrame:
    """Exact distinct non-null users per tumbling window (0 if all null)."""
    return (tumbling(clicks, size).groupBy("window_start_ms", "window_end_ms")
            .agg(F.count_distinct("user_name").alias("uv")))


def window_pv_per_uv(clicks: DataFrame, size: int = 10_000) -> DataFrame:
    """Views, distinct users and views per user in each tumbling window."""
    agg = (tumbling(clicks, size).groupBy("window_start_ms", "window_end_ms")
           .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("user_name").alias("uv")))
    return agg.withColumn("ratio", F.when(F.col("uv") > 0,
                                          F.col("pv").cast("double") / F.col("uv")))


def window_mean_time(clicks: DataFrame, size: int = 10_000) -> DataFrame:
    """Mean event time per user and window, by exact integer division.

    Times are summed as offsets from the window start (each below ``size``),
    so the sum cannot overflow and the floor is an exact integer division.
    """
    from clickwork.functions import java_timestamp_text

    agg = (tumbling(clicks, size).groupBy("user_name", "window_start_ms", "window_end_ms")
           .agg(F.count(F.lit(1)).alias("cnt"),
                F.sum(F.col("ts_ms") - F.col("window_start_ms")).alias("_off")))
    mean = F.col("window_start_ms") + F.expr("_off div cnt")
    return (agg.withColumn("mean_ts_ms", mean)
            .withColumn("mean_ts_text", java_timestamp_text("mean_ts_ms"))
            .drop("_off"))


def _url_count(e):
    return F.struct(e["url"].alias("url"), e["cnt"].alias("cnt"))


def sorted_url_counts(counts: DataFrame, by: list[str]) -> DataFrame:
    """Per group in ``by``: every (url, cnt), by cnt descending, then url
    ascending by code point, null url last among equal counts."""
    entry = F.struct((-F.col("cnt")).alias("k1"), F.col("url").isNull().alias("k2"),
                     F.col("url").alias("url"), F.col("cnt").alias("cnt"))
    return (counts.groupBy(*by).agg(F.sort_array(F.collect_list(entry)).alias("_l"))
            .select(*by, F.transform("_l", _url_count).alias("urls")))


def window_url_histogram(clicks: DataFrame, size: int = 10_000, slide: int = 5_000) -> DataFrame:
    """For each sliding window, its full ordered (url, cnt) list."""
    return sorted_url_counts(sliding_url_count(clicks, size, slide),
                             ["window_start_ms", "window_end_ms"])


def hourly_pv_uv(clicks: DataFrame) -> DataFrame:
    """Hourly views, distinct users, views per user and app views."""
    agg = (clicks.withColumn("hour_start_ms", hour_start("ts_ms")).groupBy("hour_start_ms")
           .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("user_name").alias("uv"),
                F.sum(F.when(F.col("channel") == "app", 1).otherwise(0)).cast("bigint")
                .alias("app_pv")))
    return agg.select("hour_start_ms", "pv", "uv",
                      F.when(F.col("uv") > 0, F.col("pv").cast("double") / F.col("uv"))
                      .alias("ratio"), "app_pv")
