"""Per-user jobs over the stored click table, and shard assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwork.operators import metrics, sharding, visits
from clickwork.sources.tables import read_clicks, read_deliveries


def user_click_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total clicks per user."""
    return metrics.user_click_count(read_clicks(spark, base_dir, "user_name"))


def latest_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's latest click by event time."""
    return metrics.latest_per_user(read_clicks(spark, base_dir, "user_name", "url", "ts_ms"))


def latest_per_user_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """After every click, that user's latest click so far."""
    return metrics.latest_per_user_running(
        read_deliveries(spark, base_dir, "user_name", "url", "ts_ms"), copies=True)


def running_user_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """After every click, its user's click count so far."""
    return metrics.running_user_count(read_deliveries(spark, base_dir, "user_name"), copies=True)


def most_active_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user with the most clicks (ties to the latest last click)."""
    return metrics.most_active_user(read_clicks(spark, base_dir, "user_name"))


def most_active_user_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """After every click, the leader in clicks so far."""
    return metrics.most_active_user_running(read_deliveries(spark, base_dir, "user_name"),
                                            copies=True)


def user_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user activity profile."""
    clicks = read_clicks(spark, base_dir, "user_name", "url", "ts_ms", "channel")
    return metrics.user_activity_summary(clicks)


def user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's visits, parted by half an hour without a click."""
    return visits.user_sessions(read_deliveries(spark, base_dir, "user_name", "url", "ts_ms"))


def page_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often one page follows another within a visit."""
    return visits.page_transitions(read_deliveries(spark, base_dir, "user_name", "url", "ts_ms"))


def shard_by_key(spark: SparkSession, base_dir: str, n: int = 64) -> DataFrame:
    """Shard clicks so that one user's clicks share a shard."""
    return sharding.shard_by_key(read_clicks(spark, base_dir, "user_name"), "user_name", n)\
        .select("seq", "user_name", "shard")


def shard_random(spark: SparkSession, base_dir: str, n: int = 64, seed: int = 0) -> DataFrame:
    """Shard clicks pseudo-randomly by seq and seed."""
    clicks = read_clicks(spark, base_dir, "seq")
    return sharding.shard_random(clicks, n, seed).select("seq", "shard")


def shard_round_robin(spark: SparkSession, base_dir: str, n: int = 64) -> DataFrame:
    """Shard clicks in turn by arrival order."""
    deliveries = read_deliveries(spark, base_dir)
    return sharding.shard_round_robin(deliveries, n, copies=True).select("seq", "shard")


def shard_replicate(spark: SparkSession, base_dir: str, n: int = 8) -> DataFrame:
    """Copy every click to every shard."""
    return sharding.shard_replicate(read_clicks(spark, base_dir, "user_name", "url", "ts_ms"), n)\
        .select("seq", "shard", "user_name", "url", "ts_ms")


def shard_single(spark: SparkSession, base_dir: str) -> DataFrame:
    """Send every click to shard 0."""
    return sharding.shard_single(read_clicks(spark, base_dir, "seq")).select("seq", "shard")
