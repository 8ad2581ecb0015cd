"""Page views from the queue don't depend on how records reach the stream."""

import pytest

from clickwork.sources.sinks import queue_messages
from clickwork.sources.tables import read_stream, SCHEMAS, read_table
from clickwork.streaming import jobs
from tests.helpers import spark_rows


def test_counts_are_corrected_over_batches(spark, sf0001, tmp_path):
    folder, out, checkpoint = (str(tmp_path / name) for name in ("queue", "out", "checkpoint"))
    records = read_table(spark, sf0001, "click_messages").repartition(3)
    records.write.parquet(folder)
    stream = spark.readStream.schema(SCHEMAS["click_messages"]).option("maxFilesPerTrigger", 1).parquet(folder)
    jobs.page_view_feed_stream(stream, out, checkpoint)
    records.limit(50).write.mode("append").parquet(folder)  # delivered again
    jobs.page_view_feed_stream(stream, out, checkpoint)
    want = jobs.queue_page_view_feed(spark, sf0001)
    got = jobs.newest_rows(spark.read.parquet(out), "url", "window_start_ms").select(want.columns)
    assert spark_rows(got) == spark_rows(want) and got.count() > 0


def test_messages_survive_a_crash_between_sending_and_marking(spark, sf0001, tmp_path):
    out, checkpoint, sent = str(tmp_path / "out"), str(tmp_path / "checkpoint"), []

    def send(rows):
        sent.append(sorted(r.value.decode() for r in queue_messages(rows).collect()))
        if len(sent) == 1:
            raise RuntimeError("lost")

    records = read_stream(spark, sf0001, "click_messages")
    with pytest.raises(Exception, match="lost"):
        jobs.page_view_feed_stream(records, out, checkpoint, send)
    for _ in range(2):  # the second run has nothing new to send
        jobs.page_view_feed_stream(records, out, checkpoint, send)
    landed = sorted(r.value for r in spark.read.parquet(out).collect())
    assert len(sent) == 2 and sent[0] == sent[1] == landed and landed[0].startswith("UrlViewCount{url=")
