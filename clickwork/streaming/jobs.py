"""Streaming jobs over the stored tables read as file streams.

Each job writes through a checkpointed sink (a restart resumes and repeats
nothing), reads the table as it is now available, appends a closing marker
so the last event-time windows close, waits for the stream to finish and
returns what it wrote.  The ``*_stream`` functions are the reusable parts:
they take the stream and the output and checkpoint folders from the caller,
so a caller re-running them with the same folders resumes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwork.functions import floor_to, java_timestamp_text
from clickwork.jobs.clicks import queue_values, text_lines
from clickwork.operators.transforms import route_clicks
from clickwork.plans.running import Measure, running
from clickwork.session import new_work_dir
from clickwork.sources import sinks
from clickwork.sources.queue import RECORD_KEY, decode_clicks, read_kafka_stream
from clickwork.sources.tables import read_clicks, read_stream, read_table, table_path
from clickwork.streaming import levels
from clickwork.streaming.exact import late_window_step
from clickwork.streaming.ordered import read_output, replay_in_order
from clickwork.streaming.seen import drop_seen
from clickwork.streaming.streams import (
    END_MARKER_ID,
    END_OF_INPUT_MS,
    click_end_marker,
    click_stream,
    drop_copies,
    EndMarker,
    replay,
    run_available,
    state_partitions_for,
)


def _sized(spark: SparkSession, base_dir: str, *tables: str) -> int:
    """State partitions for a replay of ``tables``, sized to their bytes."""
    return state_partitions_for(spark, [table_path(base_dir, t) for t in tables])


def _ms(col):
    return F.unix_millis(F.col(col))


# --------------------------------------------------------------------------
# Windowed page views, top URLs and unique visitors
# --------------------------------------------------------------------------

def url_view_count_stream(clicks: DataFrame, out: str, checkpoint: str,
                          size_ms: int = 10_000, disorder_ms: int = 2_000,
                          state_partitions: int | None = None):
    """Append each (url, window) count once its window closes.

    Copies are dropped within the watermark; the watermark delay covers the
    window size plus the disorder, so a click is only ever dropped when it is
    already behind its window's closing time.
    """
    stream = (clicks.withWatermark("event_ts", f"{size_ms + disorder_ms} milliseconds")
              .dropDuplicatesWithinWatermark(["seq"]))
    counts = (stream.groupBy(F.window("event_ts", f"{size_ms} milliseconds"), "url")
              .agg(F.count(F.lit(1)).alias("cnt"))
              .select("url", "cnt", _ms("window.start").alias("window_start_ms"),
                      _ms("window.end").alias("window_end_ms")))
    return run_available(counts.writeStream.outputMode("append").format("parquet")
                         .option("path", out).option("checkpointLocation", checkpoint),
                         state_partitions=state_partitions)


def stream_url_view_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per URL per 10-second window, on the click stream."""
    work = new_work_dir(spark, "stream_url_views")
    end = click_end_marker(spark, f"{work}/end")
    clicks = click_stream(spark, base_dir).unionByName(end.stream)
    size = _sized(spark, base_dir, "click_events")
    replay(lambda: url_view_count_stream(clicks, f"{work}/out", f"{work}/checkpoint", state_partitions=size), end)
    return spark.read.parquet(f"{work}/out")


def top_urls_stream(clicks: DataFrame, out: str, checkpoint: str, n: int = 2,
                    size_ms: int = 10_000, slide_ms: int = 5_000, disorder_ms: int = 2_000,
                    state_partitions: int | None = None):
    """Per sliding window, its top n URLs, emitted once when it closes.

    Counts per (window, url) are kept in append mode, so all counts of a
    window leave the state together, in the micro-batch in which the window
    closes.  Each micro-batch is then ranked with the batch plan (a window
    group limit) and written under its batch id, so no state holds a
    window's URL list and a re-run batch replaces its own output.
    """
    from clickwork.operators.ranking import rank_within

    # The delay covers the window, so that no click of an open window is dropped.
    stream = (clicks.withWatermark("event_ts", f"{size_ms + disorder_ms} milliseconds")
              .dropDuplicatesWithinWatermark(["seq"]))
    counts = (stream.groupBy(F.window("event_ts", f"{size_ms} milliseconds",
                                      f"{slide_ms} milliseconds").alias("w"), "url")
              .agg(F.count(F.lit(1)).alias("cnt"))
              .select(_ms("w.start").alias("window_start_ms"), _ms("w.end").alias("window_end_ms"),
                      "url", "cnt"))

    def rank(batch: DataFrame, batch_id: int) -> None:
        ranked = rank_within(batch, ["window_start_ms", "window_end_ms"], n)
        sinks.write_table(ranked.select("window_start_ms", "window_end_ms", "rank", "url", "cnt"),
                          f"{out}/batch_id={batch_id}")

    return run_available(counts.writeStream.outputMode("append").foreachBatch(rank)
                         .option("checkpointLocation", checkpoint),
                         state_partitions=state_partitions)


def stream_top_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top two URLs per sliding window, on the click stream."""
    work = new_work_dir(spark, "stream_top_urls")
    end = click_end_marker(spark, f"{work}/end")
    clicks = click_stream(spark, base_dir).unionByName(end.stream)
    size = _sized(spark, base_dir, "click_events")
    replay(lambda: top_urls_stream(clicks, f"{work}/out", f"{work}/checkpoint", state_partitions=size), end)
    return spark.read.parquet(f"{work}/out").select(
        "window_start_ms", "window_end_ms", "rank", "url", "cnt")


def window_uv_stream(clicks: DataFrame, out: str, checkpoint: str, size_ms: int = 10_000,
                     disorder_ms: int = 2_000,
                     state_partitions: int | None = None):
    """Exact distinct users per window: distinct (window, user) pairs first,
    then a count per window, both in append mode."""
    stream = (clicks.withWatermark("event_ts", f"{size_ms + disorder_ms} milliseconds")
              .dropDuplicatesWithinWatermark(["seq"]))
    pairs = (stream.groupBy(F.window("event_ts", f"{size_ms} milliseconds").alias("w"),
                            "user_name").agg(F.count(F.lit(1)).alias("n")))
    uv = (pairs.groupBy("w").agg(F.count("user_name").alias("uv"))
          .select(_ms("w.start").alias("window_start_ms"), _ms("w.end").alias("window_end_ms"),
                  "uv"))
    return run_available(uv.writeStream.outputMode("append").format("parquet")
                         .option("path", out).option("checkpointLocation", checkpoint),
                         state_partitions=state_partitions)


def stream_window_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact unique visitors per 10-second window, on the click stream."""
    work = new_work_dir(spark, "stream_window_uv")
    end = click_end_marker(spark, f"{work}/end")
    clicks = click_stream(spark, base_dir).unionByName(end.stream)
    size = _sized(spark, base_dir, "click_events")
    replay(lambda: window_uv_stream(clicks, f"{work}/out", f"{work}/checkpoint", state_partitions=size), end)
    return spark.read.parquet(f"{work}/out")


# --------------------------------------------------------------------------
# Running per-user counts, routing and text files
# --------------------------------------------------------------------------

def user_click_count_stream(clicks: DataFrame, out: str, checkpoint: str,
                            state_partitions: int | None = None):
    """Keep clicks per user up to date: each micro-batch lands the counts that
    it changed (a rerun of a batch replaces them); :func:`newest_rows` reads
    the table."""
    counts = drop_copies(clicks).groupBy("user_name").agg(F.count(F.lit(1)).alias("cnt"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        sinks.write_table(batch.select("user_name", "cnt"), f"{out}/batch_id={batch_id}")

    return run_available(counts.writeStream.outputMode("update").foreachBatch(publish)
                         .option("checkpointLocation", checkpoint),
                         state_partitions=state_partitions)


def newest_rows(changes: DataFrame, *keys: str) -> DataFrame:
    """An upsert table from the changes of each micro-batch (``batch_id``): per
    ``keys`` the row that landed last."""
    rest = F.struct(*[c for c in changes.columns if c not in (*keys, "batch_id")])
    return changes.groupBy(*keys).agg(F.max_by(rest, "batch_id").alias("row")).select(*keys, "row.*")


def stream_user_click_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running clicks per user from the click stream."""
    work = new_work_dir(spark, "stream_user_counts")
    user_click_count_stream(click_stream(spark, base_dir), f"{work}/out", f"{work}/checkpoint",
                            state_partitions=_sized(spark, base_dir, "click_events"))
    return newest_rows(spark.read.parquet(f"{work}/out"), "user_name")


def split_routes_stream(clicks: DataFrame, route_users: DataFrame, out: str, checkpoint: str,
                        state_partitions: int | None = None):
    """Route the click stream into one folder per route."""
    routed = route_clicks(drop_copies(clicks), route_users)
    return run_available(routed.select("seq", "route", "user_name", "url", "ts_ms")
                         .writeStream.format("parquet").partitionBy("route")
                         .option("path", out).option("checkpointLocation", checkpoint),
                         state_partitions=state_partitions)


def stream_split_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuously route clicks into one sink per route group."""
    work = new_work_dir(spark, "stream_routes")
    split_routes_stream(click_stream(spark, base_dir), read_table(spark, base_dir, "route_users"),
                        f"{work}/out", f"{work}/checkpoint",
                        state_partitions=_sized(spark, base_dir, "click_events"))
    return spark.read.parquet(f"{work}/out").select("seq", "route", "user_name", "url", "ts_ms")


def text_stream(clicks: DataFrame, out: str, checkpoint: str, records_per_file: int,
                state_partitions: int | None = None):
    """Each click as an event-text line in hourly folders, rolling files."""
    lines = text_lines(drop_copies(clicks))
    return run_available(lines.select("bucket", "line").writeStream.format("text")
                         .partitionBy("bucket").option("maxRecordsPerFile", records_per_file)
                         .option("path", out).option("checkpointLocation", checkpoint),
                         state_partitions=state_partitions)


def write_text_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the click text files through the checkpointed file sink and
    return the clicks whose lines the files hold (seq, bucket, line).

    Equal lines of a bucket are told apart by count: as many clicks are
    returned, in order of seq, as lines were written.
    """
    work = new_work_dir(spark, "click_text")
    lines = text_lines(read_clicks(spark, base_dir, "user_name", "url", "ts_ms"))
    per_file = sinks.records_per_file(lines, "line")
    text_stream(click_stream(spark, base_dir), f"{work}/out", f"{work}/checkpoint", per_file,
                state_partitions=_sized(spark, base_dir, "click_events"))
    return written_lines(lines, spark.read.text(f"{work}/out"))


def written_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The rows of ``lines`` that ``files`` (value, bucket) hold."""
    held = (files.groupBy(F.col("bucket").cast("string").alias("_bucket"), F.col("value").alias("_line"))
            .agg(F.count(F.lit(1)).alias("_held")))
    nth = F.row_number().over(Window.partitionBy("bucket", "line").orderBy("seq"))
    ranked = lines.withColumn("_nth", nth)
    return (ranked.join(held, (F.col("bucket").cast("string") == F.col("_bucket")) & (F.col("line") == F.col("_line")))
            .where("_nth <= _held").select(lines.columns))


# --------------------------------------------------------------------------
# Late data with a side output
# --------------------------------------------------------------------------

def late_url_counts_stream(clicks: DataFrame, out: str, checkpoint: str, size_ms: int = 10_000,
                           disorder_ms: int = 2_000, lateness_ms: int = 60_000,
                           state_partitions: int | None = None):
    """Per-URL window counts with allowed lateness and a too-late side output,
    for a stream whose micro-batches come in order of arrival.

    Every micro-batch routes its clicks with the exact rule: the greatest
    event time of all earlier clicks (earlier batches, kept in ``progress``,
    and earlier clicks of the batch) against the window's close plus the
    lateness.  Accepted clicks add to ``deltas``; touched windows get their
    corrected totals in ``updates``, from those earlier deltas alone whose
    windows can still be open; too-late clicks go to ``too_late``.
    Each output is written per batch id, so a re-run batch replaces its own
    output and nothing is repeated.
    """
    spark = clicks.sparkSession
    deduped = drop_copies(clicks)

    def process(batch: DataFrame, batch_id: int) -> None:
        prior, since = None, batch_id
        if batch_id:
            earlier = spark.read.parquet(f"{out}/progress").where(F.col("batch_id") < batch_id)
            prior = earlier.agg(F.max("max_ts")).first()[0]
            still_open = F.col("max_ts") >= F.lit(prior) - (size_ms + disorder_ms + lateness_ms)
            since = earlier.where(still_open).agg(F.min("batch_id")).first()[0] or 0
        rows = batch.select("seq", "user_name", "url", "ts_ms").persist()
        scanned = running(rows, "seq", [Measure("_m", "max", F.col("ts_ms"))], inclusive=False)
        m = F.greatest(F.col("_m"), F.lit(prior).cast("bigint"))
        start = floor_to("ts_ms", size_ms)
        routed = (scanned.withColumn("window_start_ms", start)
                  .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))
                  .withColumn("too_late", F.coalesce(
                      m >= F.col("window_end_ms") + F.lit(disorder_ms + lateness_ms),
                      F.lit(False))))
        part = f"batch_id={batch_id}"
        sinks.write_table(routed.where("too_late").select(
            "seq", "user_name", "url", "ts_ms", "window_start_ms"), f"{out}/too_late/{part}")
        delta = (routed.where(~F.col("too_late"))
                 .groupBy("url", "window_start_ms", "window_end_ms")
                 .agg(F.count(F.lit(1)).alias("cnt")))
        sinks.write_table(delta, f"{out}/deltas/{part}")
        sinks.write_table(rows.agg(F.max("ts_ms").alias("max_ts")), f"{out}/progress/{part}")
        key = F.struct("url", "window_start_ms")
        current = (spark.read.parquet(f"{out}/deltas").where(F.col("batch_id").between(since, batch_id))
                   .withColumn("_k", key)
                   .join(spark.read.parquet(f"{out}/deltas/{part}").select(key.alias("_k")),
                         on="_k", how="left_semi")
                   .groupBy("url", "window_start_ms", "window_end_ms")
                   .agg(F.sum("cnt").alias("cnt")))
        sinks.write_table(current, f"{out}/updates/{part}")
        rows.unpersist()

    return run_available(deduped.writeStream.foreachBatch(process)
                         .option("checkpointLocation", checkpoint),
                         state_partitions=state_partitions)


def stream_late_url_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late-data URL counts on the click stream in order of arrival; too-late
    clicks are written to their own output (``too_late``) beside the counts."""
    work = new_work_dir(spark, "stream_late_counts")
    replay_in_order(spark, base_dir, ["click_events"], work, late_window_step)
    return read_output(spark, work, "counts")


# --------------------------------------------------------------------------
# Payments
# --------------------------------------------------------------------------

def reconcile_stream(app: DataFrame, gateway: DataFrame, out: str, checkpoint: str,
                     tolerance_ms: int = 5000,
                     state_partitions: int | None = None):
    """Match the two payment streams within the tolerance.

    A stream-stream full outer join on order id and a time range: matches are
    emitted at once, a record without partner once the watermark passes its
    time plus the tolerance.  A watermark delay of 1 ms keeps records whose
    time equals the watermark.
    """
    a = (app.select(F.col("order_id").alias("a_order"), F.col("seq").alias("app_seq"),
                    F.col("ts_ms").alias("app_ts_ms"), F.timestamp_millis("ts_ms").alias("a_ts"))
         .withWatermark("a_ts", "1 millisecond"))
    g = (gateway.select(F.col("order_id").alias("g_order"), F.col("seq").alias("gateway_seq"),
                        F.col("ts_ms").alias("gateway_ts_ms"),
                        F.timestamp_millis("ts_ms").alias("g_ts"))
         .withWatermark("g_ts", "1 millisecond"))
    tol = F.expr(f"INTERVAL {tolerance_ms} MILLISECONDS")
    cond = ((F.col("a_order") == F.col("g_order"))
            & (F.col("g_ts") >= F.col("a_ts") - tol) & (F.col("g_ts") <= F.col("a_ts") + tol))
    joined = a.join(g, cond, "full_outer")
    outcome = (F.when(F.col("app_seq").isNotNull() & F.col("gateway_seq").isNotNull(),
                      F.lit("matched"))
               .when(F.col("gateway_seq").isNull(), F.lit("missing_third_party"))
               .otherwise(F.lit("missing_app")))
    rows = joined.select(outcome.alias("outcome"),
                         F.coalesce("a_order", "g_order").alias("order_id"),
                         "app_seq", "gateway_seq", "app_ts_ms", "gateway_ts_ms")
    return run_available(rows.writeStream.outputMode("append").format("parquet")
                         .option("path", out).option("checkpointLocation", checkpoint),
                         state_partitions=state_partitions)


def _payment_marker(spark, folder, table):
    values = {"seq": -(2 ** 63), "order_id": END_MARKER_ID, "ts_ms": END_OF_INPUT_MS}
    marker = EndMarker(spark, folder, table, values)
    marker.stream = marker.stream.drop("event_ts")
    return marker


def stream_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment reconciliation on both feeds read as streams."""
    work = new_work_dir(spark, "stream_reconcile")
    tables = ["app_payments", "gateway_payments"]
    ends = [_payment_marker(spark, f"{work}/end_{t}", t) for t in tables]
    app, gw = (read_stream(spark, base_dir, t).unionByName(e.stream) for t, e in zip(tables, ends))
    size = _sized(spark, base_dir, *tables)
    replay(lambda: reconcile_stream(app, gw, f"{work}/out", f"{work}/checkpoint", state_partitions=size), *ends)
    return (spark.read.parquet(f"{work}/out").where(F.col("order_id") != END_MARKER_ID)
            .select("outcome", "order_id", "app_seq", "gateway_seq", "app_ts_ms",
                    "gateway_ts_ms"))


# --------------------------------------------------------------------------
# Queue ingestion and the latest-click table
# --------------------------------------------------------------------------

def queue_ingest_stream(records: DataFrame, out: str, checkpoint: str,
                        state_partitions: int | None = None):
    """Decode queue records into ``clicks`` and a ``quarantine`` with reasons.

    Copies of a record (same topic, partition and offset) are known by the
    intervals of offsets that were read; each micro-batch writes its own output
    folders, so a re-run batch replaces them and no record lands twice.
    """
    decoded = decode_clicks(drop_seen(records.select(*RECORD_KEY, "msg_value"), "msg_offset", *RECORD_KEY[:2]))

    def land(batch: DataFrame, batch_id: int) -> None:
        part = f"batch_id={batch_id}"
        sinks.write_table(batch.where(F.col("status") == "ok").drop("status"),
                          f"{out}/clicks/{part}")
        sinks.write_table(batch.where(F.col("status") != "ok")
                          .select(*RECORD_KEY, F.col("status").alias("reason")),
                          f"{out}/quarantine/{part}")

    return run_available(decoded.writeStream.foreachBatch(land)
                         .option("checkpointLocation", checkpoint),
                         state_partitions=state_partitions)


def ingest_queue(spark: SparkSession, servers: str, topics: str, out: str, checkpoint: str):
    """Land what has arrived in ``topics`` since the checkpoint (at first, what
    arrives from now on)."""
    return queue_ingest_stream(read_kafka_stream(spark, servers, topics), out, checkpoint)


def publish_clicks(clicks: DataFrame, servers: str, topic: str, checkpoint: str):
    """Send each click of the stream to a queue topic as ``user-millis``."""
    return run_available(sinks.queue_writer(queue_values(drop_copies(clicks)), servers, topic, checkpoint))


def queue_click_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Queue records read as a stream, decoded, landed once each."""
    work = new_work_dir(spark, "queue_ingest")
    queue_ingest_stream(read_stream(spark, base_dir, "click_messages"), f"{work}/out",
                        f"{work}/checkpoint",
                        state_partitions=_sized(spark, base_dir, "click_messages"))
    ok = spark.read.parquet(f"{work}/out/clicks").withColumn("status", F.lit("ok"))
    bad = spark.read.parquet(f"{work}/out/quarantine").select(
        *RECORD_KEY, F.lit(None).cast("string").alias("user_name"),
        F.lit(None).cast("string").alias("url"), F.lit(None).cast("bigint").alias("ts_ms"),
        F.col("reason").alias("status"))
    cols = [*RECORD_KEY, "user_name", "url", "ts_ms", "status"]
    return ok.select(*cols).unionByName(bad.select(*cols))


def page_view_feed_stream(records: DataFrame, out: str, checkpoint: str, send: Callable[[DataFrame], None] | None = None,
                          size_ms: int = 10_000, state_partitions: int | None = None):
    """Count page views per url and window from queue records, however late.

    Each micro-batch lands the counts that it changed, with the message for
    each, in ``out`` (:func:`newest_rows` reads the table), from where ``send``
    publishes them (:func:`clickwork.sources.sinks.send_outbox`).
    """
    spark = records.sparkSession
    clicks = decode_clicks(drop_seen(records.where("topic = 'clicks'").select(*RECORD_KEY, "msg_value"), "msg_offset", *RECORD_KEY[:2], mode="Update")).where("status = 'ok'")
    start = floor_to("ts_ms", size_ms)
    counts = (clicks.groupBy("url", start.alias("window_start_ms"), (start + size_ms).alias("window_end_ms"))
              .agg(F.count(F.lit(1)).alias("cnt")))
    message = F.concat(F.lit("UrlViewCount{url='"), "url", F.lit("', count="), F.col("cnt").cast("string"),
                       F.lit(", windowStart="), java_timestamp_text("window_start_ms"),
                       F.lit(", windowEnd="), java_timestamp_text("window_end_ms"), F.lit("}"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        sinks.write_table(batch.withColumn("value", message), f"{out}/batch_id={batch_id}")
        if send:
            sinks.send_outbox(spark, out, batch_id, send)

    return run_available(counts.writeStream.outputMode("update").foreachBatch(publish)
                         .option("checkpointLocation", checkpoint),
                         state_partitions=state_partitions)


def feed_page_views(spark: SparkSession, servers: str, topic: str, out_topic: str, out: str, checkpoint: str):
    """Turn what arrived in the queue's ``topic`` since the checkpoint (at first,
    what arrives from now on) into page-view messages in ``out_topic``."""
    records = read_kafka_stream(spark, servers, topic).withColumn("topic", F.lit("clicks"))
    return page_view_feed_stream(records, out, checkpoint, sinks.send_to_queue(servers, out_topic))


def queue_page_view_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per URL and window from the stored queue records, with the
    last message for each.

    Messages are published when the session names brokers, a topic and a
    lasting folder in ``spark.clickwork.queue.servers``, ``.views_topic`` and
    ``.checkpoint``; a later run then sends only counts that changed.
    """
    work, send = new_work_dir(spark, "page_view_feed"), None
    if topic := spark.conf.get("spark.clickwork.queue.views_topic", None):
        servers, lasting = (spark.conf.get(f"spark.clickwork.queue.{name}") for name in ("servers", "checkpoint"))
        work, send = f"{lasting}/page_views", sinks.send_to_queue(servers, topic)
    page_view_feed_stream(read_stream(spark, base_dir, "click_messages"), f"{work}/out", f"{work}/checkpoint", send,
                          state_partitions=_sized(spark, base_dir, "click_messages"))
    newest = newest_rows(spark.read.parquet(f"{work}/out"), "url", "window_start_ms")
    return newest.select("url", "window_start_ms", "window_end_ms", "cnt", "value")


def latest_clicks(clicks: DataFrame) -> DataFrame:
    """Per user, the click with the greatest ts_ms (smaller seq on ties).

    Taking a maximum is idempotent: the latest clicks of several batches give
    the same table whatever the split, also when a batch is merged again.
    """
    best = F.struct(F.col("ts_ms"), (-F.col("seq")).alias("neg_seq"), F.col("url"))
    return (clicks.where(F.col("user_name").isNotNull()).groupBy("user_name").agg(F.max(best).alias("b"))
            .select("user_name", F.col("b.url").alias("url"), F.col("b.ts_ms").alias("ts_ms"),
                    (-F.col("b.neg_seq")).alias("seq")))


def upsert_latest_stream(clicks: DataFrame, table: str, checkpoint: str,
                         state_partitions: int | None = None):
    """Land each micro-batch's latest click per user in ``table``, whose
    folders are merged in levels; :func:`latest_users` reads it."""
    def land(batch: DataFrame, batch_id: int) -> None:
        levels.land_changes(batch, table, batch_id, latest_clicks)

    return run_available(clicks.writeStream.foreachBatch(land)
                         .option("checkpointLocation", checkpoint),
                         state_partitions=state_partitions)


def latest_users(spark: SparkSession, table: str) -> DataFrame:
    """What :func:`upsert_latest_stream` has landed so far: one row per user."""
    return levels.read_merged(spark, table, latest_clicks, "user_name STRING, url STRING, ts_ms BIGINT, seq BIGINT")


def latest_user_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's latest click, maintained by merging arrivals batch by batch."""
    work = new_work_dir(spark, "latest_users")
    upsert_latest_stream(read_stream(spark, base_dir, "click_events"), f"{work}/table",
                         f"{work}/checkpoint",
                         state_partitions=_sized(spark, base_dir, "click_events"))
    return latest_users(spark, f"{work}/table")


# --------------------------------------------------------------------------
# Keyed state and event-time timers
# --------------------------------------------------------------------------

def event_time_timers_stream(clicks: DataFrame, out: str, checkpoint: str,
                             delay_ms: int = 10_000, disorder_ms: int = 2_000,
                             state_partitions: int | None = None):
    """Arrival rows and follow-ups once the watermark passes click time plus
    the delay, per user, on the click stream.

    Clicks behind the watermark count as well: the keyed step doesn't get the
    time column by which Spark would drop them.  A follow-up concerns only clicks
    of its own time, so each minute of a user's clicks has its own state.
    """
    from clickwork.jobs.custom import FollowUp
    from clickwork.streaming.keyed import keyed_process_stream

    deduped = drop_copies(clicks).withWatermark("event_ts", f"{disorder_ms} milliseconds")
    rows = keyed_process_stream(deduped.select("seq", "user_name", "ts_ms"),
                                "user_name", lambda: FollowUp(delay_ms),
                                "kind STRING, user_name STRING, seq BIGINT, time_ms BIGINT",
                                delay=None, part=F.floor(F.col("ts_ms") / 60_000))
    return run_available(rows.writeStream.outputMode("append").format("parquet")
                         .option("path", out).option("checkpointLocation", checkpoint),
                         state_partitions=state_partitions)


def stream_event_time_timers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user event-time follow-ups 10 s after each click, on the click
    stream (the last timers fire once the input has ended)."""
    work = new_work_dir(spark, "stream_timers")
    end = click_end_marker(spark, f"{work}/end")
    clicks = click_stream(spark, base_dir).unionByName(end.stream)
    size = _sized(spark, base_dir, "click_events")
    replay(lambda: event_time_timers_stream(clicks, f"{work}/out", f"{work}/checkpoint", state_partitions=size), end)
    # The closing marker's own arrival row is not a click.
    return (spark.read.parquet(f"{work}/out")
            .where(~((F.col("kind") == "arrival") & (F.col("seq") < 0))))


def processing_time_timers_stream(clicks: DataFrame, out: str, checkpoint: str,
                                  delay_ms: int = 10_000, trigger: str = "1 second"):
    """Arrival rows and wall-clock follow-ups ``delay_ms`` later, per user, on
    a live click stream.  The query keeps running (timers need the clock to
    move); the caller stops it."""
    from clickwork.jobs.custom import WallClockFollowUp
    from clickwork.streaming.keyed import keyed_process_stream

    rows = keyed_process_stream(drop_copies(clicks).select("seq", "user_name"),
                                "user_name", lambda: WallClockFollowUp(delay_ms),
                                "kind STRING, user_name STRING, seq BIGINT, time_ms BIGINT",
                                time_mode="ProcessingTime")
    return (rows.writeStream.outputMode("append").format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint).trigger(processingTime=trigger).start())
