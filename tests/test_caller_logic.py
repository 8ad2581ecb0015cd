"""Caller-supplied logic against plain Python, on made-up rows."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickwork.jobs import custom as jobs
from clickwork.operators import custom, keyed
from clickwork.operators.reconcile import tagged_payments
from clickwork.sources.tables import read_clicks, read_payments
from tests.helpers import spark_rows


def test_paths_and_segments(spark):
    clicks = spark.createDataFrame([(1, "Ann", "/a//b?x=/c"), (2, None, "./home"), (3, "BOB", None)],
                                   "seq BIGINT, user_name STRING, url STRING")
    mapped = custom.map_rows(clicks, jobs.click_path, "seq BIGINT, user_key STRING, path STRING, has_query BOOLEAN")
    assert {tuple(r) for r in mapped.collect()} == {(1, "ann", "/a//b", True), (2, None, "./home", False), (3, "bob", None, None)}
    parts = custom.flat_map_rows(clicks.select("seq", "url"), jobs.path_segments, "seq BIGINT, pos INT, segment STRING")
    assert {tuple(r) for r in parts.collect()} == {(1, 0, "a"), (1, 1, "b"), (2, 0, "."), (2, 1, "home")}


def test_teardown_runs_after_a_failing_row(spark, tmp_path):
    folder = str(tmp_path)

    def fail(batch, resource, task):
        raise ValueError("made-up failure")

    rows = custom.partition_map(spark.range(3).coalesce(1), fail, "id BIGINT", setup=lambda task: folder,
                                teardown=lambda path: open(os.path.join(path, "closed"), "w").close())
    with pytest.raises(Exception, match="made-up failure"):
        rows.collect()
    assert os.path.exists(os.path.join(folder, "closed"))


def test_a_window_over_many_batches_is_given_whole(spark):
    rows = spark.range(5000).select(F.col("id").alias("seq"), F.when(F.col("id") % 10 > 0, "busy").otherwise(F.concat(F.lit("u"), F.col("id") % 70)).alias("url"),
                                    (F.col("id") % 20_000).alias("ts_ms"))

    def profile(start, end, part):
        return pd.DataFrame([{"url": part["url"].iloc[0], "n": len(part), "in_order": part["seq"].is_monotonic_increasing}])

    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    try:
        got = spark_rows(custom.process_windows(rows, ["url"], 10_000, profile, "url STRING, n BIGINT, in_order BOOLEAN"))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == spark_rows(rows.groupBy("url").agg(F.count("seq"), F.lit(True)))


def test_window_functions_take_plain_rows(spark):
    rows = spark.range(600).select((-F.col("id")).alias("seq"), F.when(F.col("id") % 7 > 0, F.concat(F.lit("u"), F.col("id") % 7)).alias("url"),
                                   (F.col("id") * 50).alias("ts_ms"))

    def profile(start, end, part):
        yield {"url": part[0]["url"], "start": start, "end": end, "seqs": str([row["seq"] for row in part])}

    got = custom.process_windows(rows, ["url"], 10_000, profile, "url STRING, start BIGINT, end BIGINT, seqs STRING", frames=False)
    want = {}
    for i in reversed(range(600)):
        start = i * 50 // 10_000 * 10_000
        want.setdefault((f"u{i % 7}" if i % 7 else None, start, start + 10_000), []).append(-i)
    assert spark_rows(got) == {(*key, str(seqs)): 1 for key, seqs in want.items()}


def test_parts_of_a_busy_user_give_the_same_rows(spark, odd_dir):
    clicks = read_clicks(spark, odd_dir, "user_name", "ts_ms").select("seq", "user_name", "ts_ms")
    clicks = clicks.withColumn("user_name", F.when(F.col("seq") % 3 > 0, "busy").otherwise(F.col("user_name")))
    events = keyed.with_watermark_before(clicks.withColumn("_input", F.lit("clicks")), {"clicks": 2000}, "_input").cache()
    schema = "kind STRING, user_name STRING, seq BIGINT, time_ms BIGINT"
    whole = keyed.keyed_process(events, "user_name", jobs.FollowUp, schema)
    parts = keyed.keyed_process(events, "user_name", jobs.FollowUp, schema, part=F.floor(F.col("ts_ms") / 60_000))
    assert spark_rows(parts) == spark_rows(whole)


def test_settlements_need_only_first_records(spark, odd_dir, sf0001):
    for base in (odd_dir, sf0001):
        events = keyed.with_watermark_before(tagged_payments(*read_payments(spark, base)).select("side", "seq", "order_id", "ts_ms"),
                                             {"app": 0, "gateway": 0}, "side").cache()
        # One order holds a third of all records.
        busy = events.withColumn("order_id", F.when(F.col("seq") % 3 == 0, "busy").otherwise(F.col("order_id")))
        schema = "kind STRING, order_id STRING, seq BIGINT, detail_ms BIGINT"
        for rows in (events, busy):
            first = keyed.first_records(rows, "order_id", "side")
            assert spark_rows(keyed.keyed_process(first, "order_id", jobs.SettlementTracker, schema)) == \
                spark_rows(keyed.keyed_process(rows, "order_id", jobs.SettlementTracker, schema))
        assert spark_rows(jobs.custom_co_process(spark, base)) == spark_rows(keyed.keyed_process(events, "order_id", jobs.SettlementTracker, schema))


def test_settlement_values(spark):
    rows = [("app", 1, "a", 1000), ("gateway", 2, "b", 1500), ("gateway", 3, "a", 3000), ("app", 4, "a", 3500), ("app", 5, "c", 20_000),
            ("gateway", 6, "d", 20_000), ("app", 7, "b", 20_500)]
    app = spark.createDataFrame([r[1:] for r in rows if r[0] == "app"], "seq BIGINT, order_id STRING, ts_ms BIGINT").withColumn("side", F.lit("app"))
    gateway = spark.createDataFrame([r[1:] for r in rows if r[0] == "gateway"], "seq BIGINT, order_id STRING, ts_ms BIGINT").withColumn("side", F.lit("gateway"))
    events = keyed.with_watermark_before(app.unionByName(gateway), {"app": 0, "gateway": 0}, "side")
    got = keyed.keyed_process(keyed.first_records(events, "order_id", "side"), "order_id", jobs.SettlementTracker,
                              "kind STRING, order_id STRING, seq BIGINT, detail_ms BIGINT")
    # The timer of order b (6,500) is due before its app record comes.
    assert {tuple(r) for r in got.collect()} == {
        ("settled", "a", 3, 2000), ("open_gateway_only", "b", None, 6500), ("settled", "b", 7, -19_000),
        ("open_app_only", "c", None, 25_000), ("open_gateway_only", "d", None, 25_000)}
