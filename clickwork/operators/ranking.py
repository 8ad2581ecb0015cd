"""Top-N rankings: per sliding window, per day, and the text report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwork.functions import day_start, java_timestamp_text, null_text
from clickwork.operators.windows import sliding_url_count, sorted_url_counts


def rank_within(counts: DataFrame, by: list[str], n: int, count_col: str = "cnt") -> DataFrame:
    """Keep ranks 1..n per group: count descending, url ascending, null last.

    ``row_number() <= n`` is planned as a window group limit, so each
    partition keeps at most n rows per group before the final sort.
    """
    w = Window.partitionBy(*by).orderBy(F.col(count_col).desc(), F.col("url").asc_nulls_last())
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n))


def top_urls(clicks: DataFrame, n: int = 2, size: int = 10_000, slide: int = 5_000) -> DataFrame:
    """The n most viewed URLs in every sliding window."""
    ranked = rank_within(sliding_url_count(clicks, size, slide),
                         ["window_start_ms", "window_end_ms"], n)
    return ranked.select("window_start_ms", "window_end_ms", "rank", "url", "cnt")


def top_urls_all_window(clicks: DataFrame, n: int = 2, size: int = 10_000,
                        slide: int = 5_000) -> DataFrame:
    """Top n per sliding window read from the head of one ordered list per
    window (the single-list form of :func:`top_urls`).

    The list is built from the rows that survive the per-window limit, so it
    holds at most n entries however many URLs a window has.
    """
    counts = sliding_url_count(clicks, size, slide)
    keys = ["window_start_ms", "window_end_ms"]
    heads = rank_within(counts, keys, n).drop("rank")
    lists = sorted_url_counts(heads, keys)
    return (lists.select(*keys, F.posexplode(F.slice("urls", 1, n)).alias("pos", "e"))
            .select(*keys, (F.col("pos") + 1).alias("rank"),
                    F.col("e.url").alias("url"), F.col("e.cnt").alias("cnt")))


def top_urls_report(top: DataFrame) -> DataFrame:
    """One text report per window from ranked rows (window_end_ms, rank, url, cnt)."""
    rule = "-------------\n"
    line = F.concat(F.lit("No. "), F.col("rank").cast("string"), F.lit(" Url: "), null_text("url"),
                    F.lit(" 访问量： "), F.col("cnt").cast("string"), F.lit(" \n"))
    per_window = (top.groupBy("window_end_ms")
                  .agg(F.sort_array(F.collect_list(F.struct("rank", line.alias("line"))))
                       .alias("_lines")))
    body = F.array_join(F.transform("_lines", lambda e: e["line"]), "")
    end_text = java_timestamp_text("window_end_ms")
    report = F.concat(F.lit(rule), F.lit("窗口结束时间"), end_text,
                      F.lit("\n"), body, F.lit(rule))
    return per_window.select("window_end_ms", report.alias("report"))


def daily_top_urls(clicks: DataFrame, n: int = 10) -> DataFrame:
    """The n most viewed URLs per UTC day with their distinct users."""
    counts = (clicks.where(F.col("url").isNotNull())
              .withColumn("day_start_ms", day_start("ts_ms"))
              .groupBy("day_start_ms", "url")
              .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_name").alias("users")))
    return (rank_within(counts, ["day_start_ms"], n, count_col="clicks")
            .select("day_start_ms", "rank", "url", "clicks", "users"))
