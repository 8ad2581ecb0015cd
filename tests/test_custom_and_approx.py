"""Caller-logic entry points against built-in forms; approximate jobs
against their stated error bounds; shard laws."""

import math

from pyspark.sql import functions as F
from clickwork.jobs import custom, users, windows
from clickwork.operators import metrics
from clickwork.operators import windows as wops
from clickwork.sources.tables import read_clicks
from tests.helpers import spark_rows


def test_custom_reduce_equals_builtin(spark, odd_dir):
    got = spark_rows(custom.custom_reduce(spark, odd_dir))
    clicks = read_clicks(spark, odd_dir)
    want = spark_rows(clicks.groupBy("user_name").agg(F.count(F.lit(1)), F.max("ts_ms")))
    assert got == want


def test_custom_reduce_two_levels_with_small_ranges(spark, odd_dir):
    from clickwork.operators.custom import fold_by_key

    clicks = read_clicks(spark, odd_dir, "user_name", "ts_ms")
    folded = fold_by_key(clicks, ["user_name"], lambda a, b: {"n": a["n"] + b["n"]},
                         lambda r: {"n": 1}, "user_name STRING, n BIGINT", rows_per_bucket=500)
    assert spark_rows(folded) == spark_rows(metrics.user_click_count(clicks))


def test_custom_aggregate_equals_window_mean(spark, odd_dir):
    got = spark_rows(custom.custom_aggregate(spark, odd_dir))
    want = spark_rows(windows.window_mean_time(spark, odd_dir)
                      .select("user_name", "window_start_ms", "window_end_ms", "cnt",
                              "mean_ts_ms"))
    assert got == want


def test_custom_window_counts(spark, odd_dir):
    got = custom.custom_window(spark, odd_dir).select("url", "window_start_ms", "clicks")
    want = windows.url_view_count(spark, odd_dir).select("url", "window_start_ms", "cnt")
    assert spark_rows(got) == spark_rows(want)


def test_map_and_flat_map_row_counts(spark, odd_dir):
    n = read_clicks(spark, odd_dir, "seq").count()
    assert custom.custom_map(spark, odd_dir).count() == n
    segs = custom.custom_flat_map(spark, odd_dir)
    assert segs.where(F.col("segment") == "").count() == 0


def test_top_urls_approx_bounds(spark, sf001):
    e = 0.001
    got = {(r.day_start_ms, r.url): r.est_cnt
           for r in windows.top_urls_approx(spark, sf001).collect()}
    clicks = read_clicks(spark, sf001, "url", "ts_ms").where("url is not null") \
        .withColumn("day", F.col("ts_ms") - F.pmod("ts_ms", F.lit(86_400_000)))
    exact = {(r.day, r.url): r["count"] for r in clicks.groupBy("day", "url").count().collect()}
    totals = {r.day: r["count"] for r in clicks.groupBy("day").count().collect()}
    for (day, url), cnt in exact.items():
        n = totals[day]
        if cnt > e * n:
            assert (day, url) in got
        if cnt < e * n / 2:
            assert (day, url) not in got
        if (day, url) in got:
            assert cnt - e * n <= got[(day, url)] <= cnt


def test_top_urls_approx_small_summaries(spark, sf001):
    """With few counters per partition the summaries really truncate."""
    from clickwork.operators.approx import top_urls_approx

    clicks = read_clicks(spark, sf001, "url", "ts_ms").repartition(16)
    e = 0.05
    got = {(r.day_start_ms, r.url): r.est_cnt for r in top_urls_approx(clicks, e).collect()}
    c = clicks.where("url is not null").withColumn(
        "day", F.col("ts_ms") - F.pmod("ts_ms", F.lit(86_400_000)))
    exact = {(r.day, r.url): r["count"] for r in c.groupBy("day", "url").count().collect()}
    totals = {r.day: r["count"] for r in c.groupBy("day").count().collect()}
    for (day, url), cnt in exact.items():
        n = totals[day]
        if cnt > e * n:
            assert cnt - e * n <= got[(day, url)] <= cnt
        if cnt < e * n / 2:
            assert (day, url) not in got


def test_window_uv_approx_error(spark, sf001):
    got = {r.hour_start_ms: r.uv_est for r in windows.window_uv_approx(spark, sf001).collect()}
    clicks = read_clicks(spark, sf001, "user_name", "ts_ms")
    exact = {r.h: r.uv for r in clicks.groupBy(
        (F.col("ts_ms") - F.pmod("ts_ms", F.lit(3_600_000))).alias("h"))
        .agg(F.count_distinct("user_name").alias("uv")).collect()}
    assert got.keys() == exact.keys()
    for h, uv in exact.items():
        assert abs(got[h] - uv) <= max(0.05 * uv, 2 if uv < 40 else 0)


def test_shard_laws(spark, sf001):
    n_rows = read_clicks(spark, sf001, "seq").count()
    rnd = users.shard_random(spark, sf001, n=64, seed=7)
    sizes = [r["count"] for r in rnd.groupBy("shard").count().collect()]
    assert rnd.count() == n_rows and max(sizes) <= 1.1 * n_rows / 64 + 100
    assert spark_rows(rnd) == spark_rows(users.shard_random(spark, sf001, n=64, seed=7))
    rr = [r["count"] for r in users.shard_round_robin(spark, sf001, n=64)
          .groupBy("shard").count().collect()]
    assert max(rr) - min(rr) <= 1
    keyed = users.shard_by_key(spark, sf001).groupBy("user_name").agg(
        F.count_distinct("shard").alias("k"))
    assert keyed.where("k > 1").count() == 0


def test_sliding_counts_sum_to_twice_the_clicks(spark, sf001):
    clicks = read_clicks(spark, sf001, "url", "ts_ms")
    total = wops.sliding_url_count(clicks).agg(F.sum("cnt")).first()[0]
    assert total == 2 * clicks.count()
