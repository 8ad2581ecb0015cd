"""Window, ranking and traffic jobs over the stored click table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwork.operators import approx, ranking, windows
from clickwork.sources.tables import read_clicks


def tumbling_window_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag each click with its 10-second tumbling window."""
    return windows.tumbling_window_assign(read_clicks(spark, base_dir, "ts_ms"), 10_000)


def sliding_window_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag each click with both 10-second windows (5-second slide) holding it."""
    return windows.sliding_window_assign(read_clicks(spark, base_dir, "ts_ms"), 10_000, 5_000)


def url_view_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per URL per 10-second window."""
    return windows.url_view_count(read_clicks(spark, base_dir, "url", "ts_ms"), 10_000)


def window_user_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per user per 5-second window."""
    return windows.window_user_count(read_clicks(spark, base_dir, "user_name", "ts_ms"), 5_000)


def window_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact unique visitors per 10-second window."""
    return windows.window_uv(read_clicks(spark, base_dir, "user_name", "ts_ms"), 10_000)


def window_uv_buffered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unique visitors per 10-second window as computed when the window
    closes.  Over a stored table every window is closed, so this is the
    exact distinct count, planned as a mergeable aggregate instead of
    buffering a window's rows in one place."""
    return windows.window_uv(read_clicks(spark, base_dir, "user_name", "ts_ms"), 10_000)


def window_pv_per_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views per unique visitor per 10-second window."""
    return windows.window_pv_per_uv(read_clicks(spark, base_dir, "user_name", "ts_ms"), 10_000)


def window_mean_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean event time per user per 10-second window, with its text form."""
    return windows.window_mean_time(read_clicks(spark, base_dir, "user_name", "ts_ms"), 10_000)


def sliding_url_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per URL per 10-second window sliding by 5 seconds."""
    return windows.sliding_url_count(read_clicks(spark, base_dir, "url", "ts_ms"), 10_000, 5_000)


def window_url_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sliding window's ordered URL-count list."""
    return windows.window_url_histogram(read_clicks(spark, base_dir, "url", "ts_ms"), 10_000, 5_000)


def hourly_pv_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly views, unique visitors, views per visitor and app views."""
    return windows.hourly_pv_uv(read_clicks(spark, base_dir, "user_name", "ts_ms", "channel"))


def top_urls(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """The n most viewed URLs per 10-second window sliding by 5 seconds."""
    return ranking.top_urls(read_clicks(spark, base_dir, "url", "ts_ms"), n, 10_000, 5_000)


def top_urls_all_window(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """Top n per sliding window from each window's ordered URL list."""
    clicks = read_clicks(spark, base_dir, "url", "ts_ms")
    return ranking.top_urls_all_window(clicks, n, 10_000, 5_000)


def top_urls_report(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """One text report per sliding window with its top URLs."""
    return ranking.top_urls_report(top_urls(spark, base_dir, n))


def daily_top_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most viewed URLs per UTC day, with unique visitors."""
    return ranking.daily_top_urls(read_clicks(spark, base_dir, "user_name", "url", "ts_ms"), 10)


def top_urls_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heavy-hitter URLs per day (share above 0.1%) with bounded memory."""
    return approx.top_urls_approx(read_clicks(spark, base_dir, "url", "ts_ms"), 0.001)


def window_uv_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated unique visitors per hour."""
    return approx.window_uv_approx(read_clicks(spark, base_dir, "user_name", "ts_ms"), 0.01)
