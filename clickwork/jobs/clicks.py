"""Click ingestion, loading, row transforms and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwork.functions import event_text, null_text, utc_wall_time
from clickwork.operators import metrics, transforms
from clickwork.session import new_work_dir
from clickwork.sources import sinks
from clickwork.sources.queue import replay_audit
from clickwork.sources.tables import distinct_deliveries, read_clicks, read_table


def click_events_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load clicks with an explicit schema, drop replayed copies, flag rows
    missing a user or URL, and write the clean click table."""
    clean = (distinct_deliveries(read_table(spark, base_dir, "click_events"))
             .select("seq", "user_name", "url", "ts_ms", "arrival_ms", "channel")
             .withColumn("valid", F.col("user_name").isNotNull() & F.col("url").isNotNull()))
    path = new_work_dir(spark, "clean_clicks")
    sinks.write_table(clean, path)
    return spark.read.parquet(path)


def ingest_lines(lines: DataFrame, accepted_path: str, rejected_path: str) -> DataFrame:
    """Parse log lines, write accepted clicks and the quarantine, return all.

    Both outputs are replaced as a whole, so a rerun writes no line twice.
    """
    parsed = transforms.parse_click_lines(lines, keep=["line_id", "file_name", "line_no", "value"])
    sinks.write_table(parsed.where(F.col("status") == "ok")
                      .select("line_id", "user_name", "url", "ts_ms"), accepted_path)
    sinks.write_table(parsed.where(F.col("status") != "ok")
                      .select("line_id", "file_name", "line_no", "value",
                              F.col("status").alias("reason")), rejected_path)
    return parsed.select("line_id", "user_name", "url", "ts_ms", "status")


def click_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw log lines into a typed click table plus a quarantine with reasons."""
    lines = read_table(spark, base_dir, "log_lines")
    accepted, rejected = new_work_dir(spark, "log_clicks"), new_work_dir(spark, "log_rejects")
    ingest_lines(lines, accepted, rejected)
    ok = spark.read.parquet(accepted).withColumn("status", F.lit("ok"))
    bad = spark.read.parquet(rejected).select(
        "line_id", F.lit(None).cast("string").alias("user_name"),
        F.lit(None).cast("string").alias("url"), F.lit(None).cast("bigint").alias("ts_ms"),
        F.col("reason").alias("status"))
    return ok.unionByName(bad)


def click_reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log lines per file and parse outcome."""
    parsed = transforms.parse_click_lines(read_table(spark, base_dir, "log_lines"),
                                          keep=["file_name", "line_no"])
    return (parsed.groupBy("file_name", "status")
            .agg(F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line_no")))


def union_click_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored clicks and accepted log lines merged, keeping every row."""
    parsed = transforms.parse_click_lines(read_table(spark, base_dir, "log_lines"))
    clicks = read_clicks(spark, base_dir, "user_name", "url", "ts_ms")
    return transforms.union_clicks(clicks, parsed)


def text_lines(clicks: DataFrame) -> DataFrame:
    """Each click as its event text, bucketed by UTC hour of event time."""
    bucket = F.date_format(utc_wall_time("ts_ms"), "yyyy-MM-dd--HH")
    return clicks.select("seq", bucket.alias("bucket"), event_text().alias("line"))


def click_text_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click as one UTF-8 text line in hourly folders with rolling files.

    The lines are written through the streaming file sink with a checkpoint:
    a file becomes visible only once its micro-batch commits, so a restart
    re-runs the batch without leaving a second copy of any line.
    """
    from clickwork.streaming.jobs import write_text_stream

    out = write_text_stream(spark, base_dir)
    return out


def queue_values(clicks: DataFrame) -> DataFrame:
    """Queue payload per click: ``user-millis`` (a null user as ``null``)."""
    return clicks.select("seq", F.concat(null_text("user_name"), F.lit("-"),
                                         F.col("ts_ms").cast("string")).alias("value"))


def click_queue_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Queue messages ``user-millis`` with no key, one per distinct click.

    They are published when the session names brokers, a topic and a lasting
    checkpoint folder in ``spark.clickwork.queue.servers``, ``.topic`` and
    ``.checkpoint``; a later run then sends only clicks that are new.
    """
    from clickwork.streaming.jobs import publish_clicks
    from clickwork.streaming.streams import click_stream

    if servers := spark.conf.get("spark.clickwork.queue.servers", None):
        topic, checkpoint = (spark.conf.get(f"spark.clickwork.queue.{name}") for name in ("topic", "checkpoint"))
        publish_clicks(click_stream(spark, base_dir), servers, topic, checkpoint)
    return queue_values(read_clicks(spark, base_dir, "user_name", "ts_ms"))


def queue_replay_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and partition: records, redelivered copies and offset gaps."""
    return replay_audit(read_table(spark, base_dir, "click_messages"))


def project_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click narrowed to user, URL and a unit count."""
    return transforms.project_fields(read_clicks(spark, base_dir, "user_name", "url"))


def filter_user(spark: SparkSession, base_dir: str, user: str | None = "tern_0412") -> DataFrame:
    """The clicks of one user (null-safe, exact)."""
    return transforms.filter_user(read_clicks(spark, base_dir, "user_name", "url", "ts_ms"), user)


def flat_map_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two text rows per click: user, then event time digits."""
    return transforms.flat_map_fields(read_clicks(spark, base_dir, "user_name", "ts_ms"))


def conditional_emit(spark: SparkSession, base_dir: str) -> DataFrame:
    """One to three text rows per click depending on the user."""
    clicks = read_clicks(spark, base_dir, "user_name", "url", "ts_ms")
    return transforms.conditional_emit(clicks, "quill_harbor", "tern_0412")


def split_user_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks split into one output per routed user group plus main."""
    routed = transforms.split_routes(read_clicks(spark, base_dir, "user_name", "url", "ts_ms"),
                                     read_table(spark, base_dir, "route_users"))
    path = new_work_dir(spark, "routes")
    sinks.write_routes(routed, path)
    return spark.read.parquet(path).select("seq", "route", "user_name", "url", "ts_ms")


def route_hourly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks and users per route and hour."""
    routed = transforms.route_clicks(read_clicks(spark, base_dir, "user_name", "ts_ms"),
                                     read_table(spark, base_dir, "route_users"))
    return metrics.route_hourly_counts(routed)


def connect_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Int and long feeds as one labelled text stream."""
    return transforms.connect_numbers(read_table(spark, base_dir, "int_feed"),
                                      read_table(spark, base_dir, "long_feed"))


