"""Streams over multi-file inputs: micro-batches, late copies and restarts."""

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickwork.jobs import clicks, users
from clickwork.operators import lateness, metrics
from clickwork.sources.tables import CLICK_EVENTS, SCHEMAS, read_clicks, read_table
from clickwork.streaming import jobs as sj
from clickwork.streaming.streams import _with_times
from tests.helpers import spark_rows


@pytest.fixture(scope="module")
def parts(spark, sf0001, tmp_path_factory):
    """The small click table cut into four files by seq, the last one holding
    replayed copies of rows from the first."""
    root = str(tmp_path_factory.mktemp("click_parts"))
    raw = read_table(spark, sf0001, "click_events")
    distinct = raw.dropDuplicates(["seq"])
    lo, hi = distinct.select(F.percentile_approx("seq", [0.33, 0.66])).first()[0]
    seq = F.col("seq")
    pieces = [distinct.where(seq <= lo), distinct.where((seq > lo) & (seq <= hi)),
              distinct.where(seq > hi), distinct.where(seq <= lo).orderBy("seq").limit(50)]
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.parquet(f"{root}/stage/p{i}")
    return root


def _stream_dir(spark, folder):
    return _with_times(spark.readStream.schema(CLICK_EVENTS).option("maxFilesPerTrigger", 1)
                       .parquet(folder))


def _publish(root, i, target):
    os.makedirs(target, exist_ok=True)
    src = glob.glob(f"{root}/stage/p{i}/*.parquet")[0]
    os.link(src, f"{target}/part-{i}.parquet")


def test_user_counts_survive_restart_and_late_copies(spark, parts, tmp_path, sf0001):
    live = str(tmp_path / "live")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for i in (0, 1):
        _publish(parts, i, live)
    sj.user_click_count_stream(_stream_dir(spark, live), out, ck)
    for i in (2, 3):
        _publish(parts, i, live)
    sj.user_click_count_stream(_stream_dir(spark, live), out, ck)   # restart
    got = spark_rows(sj.newest_rows(spark.read.parquet(out), "user_name"))
    want = spark_rows(metrics.user_click_count(read_clicks(spark, sf0001)))
    assert got == want


def test_late_counts_stream_is_exact_across_batches(spark, parts, tmp_path, sf0001):
    live = str(tmp_path / "live")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for i in range(4):
        _publish(parts, i, live)
    sj.late_url_counts_stream(_stream_dir(spark, live), out, ck)
    got = spark_rows(spark.read.parquet(f"{out}/deltas")
                     .groupBy("url", "window_start_ms", "window_end_ms").agg(F.sum("cnt")))
    routed = lateness.route_late(read_clicks(spark, sf0001))
    assert got == spark_rows(lateness.late_url_final_counts(routed))
    side = spark.read.parquet(f"{out}/too_late").select("seq")
    assert spark_rows(side) == spark_rows(lateness.late_side_output(routed).select("seq"))
    batches = spark.read.parquet(f"{out}/progress").select("batch_id").distinct().count()
    assert batches == 4
    # The last correction of each window is its count.
    updates = spark.read.parquet(f"{out}/updates").groupBy("url", "window_start_ms", "window_end_ms")
    assert got == spark_rows(updates.agg(F.max_by("cnt", "batch_id")))


def test_windows_emitted_once_after_restart(spark, parts, tmp_path, sf0001):
    from clickwork.streaming.streams import click_end_marker, replay

    live = str(tmp_path / "live")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for i in range(4):
        _publish(parts, i, live)
    end = click_end_marker(spark, str(tmp_path / "end"))
    stream = _stream_dir(spark, live).unionByName(end.stream)
    replay(lambda: sj.url_view_count_stream(stream, out, ck), end)
    sj.url_view_count_stream(stream, out, ck)  # restart with nothing new: no repeats
    rows = spark.read.parquet(out)
    assert rows.count() == rows.select("url", "window_start_ms").distinct().count()
    full = {(r.url, r.window_start_ms): r["count"] for r in
            read_clicks(spark, sf0001).transform(
                lambda d: d.groupBy("url", (F.col("ts_ms") - F.pmod("ts_ms", F.lit(10000)))
                                    .alias("window_start_ms")).count()).collect()}
    # Every click counts that is not behind the watermark of the clicks before it.
    newest, due = 0, Counter()
    for r in read_clicks(spark, sf0001, "url", "ts_ms").orderBy("seq").collect():
        due[r.url, r.ts_ms - r.ts_ms % 10000] += r.ts_ms >= newest - 12_000
        newest = max(newest, r.ts_ms)
    got = {(r.url, r.window_start_ms): r.cnt for r in rows.collect()}
    for window, most in full.items():
        assert due[window] <= got.get(window, 0) <= most


@pytest.fixture(scope="module")
def folder_tables(spark, sf0001, tmp_path_factory):
    """Every table as a folder of part files, in no order of arrival."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in SCHEMAS:
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("stream, batch", [
    (sj.stream_user_click_count, users.user_click_count),
    (sj.stream_split_routes, clicks.split_user_routes),
    (sj.latest_user_upsert, lambda s, d: users.latest_per_user(s, d).where("user_name IS NOT NULL")),
    (clicks.click_text_sink, lambda s, d: clicks.text_lines(read_clicks(s, d, "user_name", "url", "ts_ms"))),
])
def test_folder_tables_give_the_batch_answer(spark, folder_tables, stream, batch):
    got, want = stream(spark, folder_tables), batch(spark, folder_tables)
    columns = [c for c in want.columns if c in got.columns]
    assert columns and spark_rows(got.select(columns)) == spark_rows(want.select(columns))


@pytest.mark.parametrize("stream", [sj.stream_url_view_count, sj.stream_top_urls, sj.stream_window_uv, sj.stream_reconcile, sj.stream_late_url_counts,
                                    sj.queue_click_ingest])
def test_folder_tables_are_read(spark, folder_tables, sf0001, stream):
    assert stream(spark, folder_tables).count() >= 0.9 * stream(spark, sf0001).count() > 0


def test_missing_sink_lines_are_not_returned(spark, sf0001):
    lines = clicks.text_lines(read_clicks(spark, sf0001, "user_name", "url", "ts_ms"))
    files = lines.where("seq % 10 != 0").select("bucket", F.col("line").alias("value"))
    assert sj.written_lines(lines, files).count() == files.count() < lines.count()


def test_text_sink_lines_once_per_bucket(spark, sf0001, tmp_path):
    from clickwork.jobs.clicks import text_lines
    from clickwork.streaming.streams import click_stream

    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    expected = text_lines(read_clicks(spark, sf0001))
    sj.text_stream(click_stream(spark, sf0001), out, ck, records_per_file=7)
    sj.text_stream(click_stream(spark, sf0001), out, ck, records_per_file=7)  # restart
    written = spark.read.text(out)   # the sink log lists committed files only
    assert spark_rows(written.select("bucket", F.col("value").alias("line"))) == \
        spark_rows(expected.select("bucket", "line"))
    files = glob.glob(f"{out}/bucket=*/*.txt")
    assert files and max(sum(1 for _ in open(f, encoding="utf-8")) for f in files) <= 7


def test_queue_ingest_lands_each_record_once(spark, sf0001, tmp_path):
    from clickwork.sources.queue import RECORD_KEY
    from clickwork.sources.tables import read_stream

    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for _ in range(2):  # a restart adds nothing
        sj.queue_ingest_stream(read_stream(spark, sf0001, "click_messages"), out, ck)
    landed = spark.read.parquet(f"{out}/clicks").select(*RECORD_KEY).unionByName(
        spark.read.parquet(f"{out}/quarantine").select(*RECORD_KEY))
    records = read_table(spark, sf0001, "click_messages").select(*RECORD_KEY).distinct()
    assert landed.count() == records.count() == landed.distinct().count()


def test_latest_merge_is_idempotent_and_split_free(spark, sf0001):
    rows = read_clicks(spark, sf0001)
    a, b = rows.where(F.pmod("seq", F.lit(3)) == 0), rows.where(F.pmod("seq", F.lit(3)) != 0)
    once = sj.latest_clicks(rows)
    split = sj.latest_clicks(sj.latest_clicks(a).unionByName(sj.latest_clicks(b)))
    again = sj.latest_clicks(once.unionByName(rows.select(once.columns)))
    assert spark_rows(once) == spark_rows(split) == spark_rows(again)


def test_stream_timers_keep_clicks_behind_the_watermark(spark, parts, tmp_path, sf0001):
    live, out, ck = (str(tmp_path / name) for name in ("live", "out", "ck"))
    for i in (2, 0, 1):  # the newest clicks first
        _publish(parts, i, live)
        sj.event_time_timers_stream(_stream_dir(spark, live), out, ck)
    arrivals = spark.read.parquet(out).where("kind = 'arrival'").select("seq")
    assert spark_rows(arrivals) == spark_rows(read_clicks(spark, sf0001, "seq").select("seq"))


class StateStore:
    """Stands in for Spark's store: one value, and timers by their time."""

    def __init__(self):
        self.value, self.timers = None, set()
        self.registerTimer, self.deleteTimer = self.timers.add, self.timers.remove

    def getValueState(self, name, schema):
        return self

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def clear(self):
        self.value = None


def test_many_follow_ups_need_one_timer_of_the_store():
    """Made-up clicks of three users: 300 follow-ups fire in two calls."""
    import pandas as pd
    from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

    from clickwork.jobs.custom import FollowUp
    from clickwork.streaming.keyed import _Adapter

    store = StateStore()
    adapter = _Adapter(lambda: FollowUp(10), "user_name", "seq", ["kind", "user_name", "seq", "time_ms"], True)
    adapter.init(store)
    clicks = pd.DataFrame({"seq": range(300), "user_name": ["a", "b", None] * 100, "ts_ms": range(300), "state_part": 0, "state_group": 7})
    arrivals = pd.concat(adapter.handleInputRows((7,), iter([clicks[100:], clicks[:100]]), TimerValues(0, 0)))
    assert sorted(arrivals["seq"]) == list(range(300)) and store.timers == {10}
    fired = []
    for watermark, left in ((109, {110}), (1000, set())):
        due = store.timers.pop()
        fired.append(pd.concat(adapter.handleExpiredTimer((7,), TimerValues(0, watermark), ExpiredTimerInfo(due))))
        assert store.timers == left
    assert [len(x) for x in fired] == [100, 200] and sorted(pd.concat(fired)["time_ms"]) == list(range(10, 310))
    assert store.value is None


def test_wall_clock_timers_fire(spark, parts, tmp_path):
    import time

    live = str(tmp_path / "live")
    _publish(parts, 0, live)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    schema = "kind STRING, user_name STRING, seq BIGINT, time_ms BIGINT"
    query = sj.processing_time_timers_stream(_stream_dir(spark, live), out, ck, delay_ms=2000)
    try:
        deadline = time.time() + 90
        while time.time() < deadline:
            time.sleep(3)
            if spark.read.schema(schema).parquet(out).where("kind = 'timer'").count() > 0:
                break
    finally:
        query.stop()
    rows = spark.read.schema(schema).parquet(out)
    arrivals = rows.where("kind = 'arrival'")
    timers = rows.where("kind = 'timer'")
    assert arrivals.count() > 0 and timers.count() > 0
    # Each follow-up is due delay_ms after a click of the same user.
    joined = timers.alias("t").join(
        arrivals.alias("a"), F.col("t.user_name").eqNullSafe(F.col("a.user_name"))).where(
        F.col("t.time_ms") == F.col("a.time_ms") + 2000)
    assert joined.select("t.user_name", "t.time_ms").distinct().count() == timers.count()
