"""Queue decoding against a direct Python reading of the same rules."""

import re

import pytest

from clickwork.sources.queue import RECORD_KEY, decode_clicks
from clickwork.sources.tables import read_table

_EDGE = re.compile(r"^[\x00-\x20]+|[\x00-\x20]+$")
_INT = re.compile(r"[+-]?[0-9]+")


def _trim(s):
    return _EDGE.sub("", s)


def _long(s):
    if not _INT.fullmatch(s):
        return None
    v = int(s)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def expected(topic, payload):
    if payload is None:
        return None, None, None, "undecodable"
    try:
        text = bytes(payload).decode("utf-8")
    except UnicodeDecodeError:
        return None, None, None, "undecodable"
    text = _trim(text)
    if topic == "clicks_v0":
        if "-" not in text:
            return None, None, None, "missing_field"
        user, ms = text.rsplit("-", 1)
        ts = _long(_trim(ms))
        return (_trim(user), None, ts, "ok") if ts is not None else (None, None, None, "bad_time")
    fields = text.split(",")
    if len(fields) < 3:
        return None, None, None, "missing_field"
    ts = _long(_trim(fields[2]))
    if ts is None:
        return None, None, None, "bad_time"
    return _trim(fields[0]), _trim(fields[1]), ts, "ok"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_rules(spark, folder):
    import os

    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    records = read_table(spark, base, "click_messages").dropDuplicates(RECORD_KEY)
    got = {tuple(r[k] for k in RECORD_KEY): (r.user_name, r.url, r.ts_ms, r.status)
           for r in decode_clicks(records).collect()}
    want = {(r.topic, r.partition_id, r.msg_offset): expected(r.topic, r.msg_value)
            for r in records.collect()}
    assert got == want
    assert {s for *_, s in got.values()} >= {"ok", "undecodable"}


def test_published_records_have_text_values_and_no_key(spark):
    from clickwork.jobs.clicks import queue_values
    from clickwork.sources.sinks import queue_messages

    clicks = spark.createDataFrame([(1, "zoë", 1000), (2, None, -5)], "seq long, user_name string, ts_ms long")
    rows = queue_messages(queue_values(clicks)).collect()
    assert {(r.key, bytes(r.value)) for r in rows} == {(None, "zoë-1000".encode()), (None, b"null--5")}
