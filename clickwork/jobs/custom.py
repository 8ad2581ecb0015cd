"""Jobs that run caller-supplied logic over the stored tables.

Each job pairs an entry point from :mod:`clickwork.operators.custom` or
:mod:`clickwork.operators.keyed` with a small example function, so the
entry points are exercised over whole tables.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwork.operators import custom, keyed
from clickwork.operators.reconcile import tagged_payments
from clickwork.sources.tables import read_clicks, read_payments


# -- one row per click ------------------------------------------------------

def click_path(batch: pd.DataFrame) -> pd.DataFrame:
    """Example per-row logic: the URL path without its query and whether a
    query was present, plus the user name folded to lower case."""
    url = batch["url"]
    return pd.DataFrame({
        "seq": batch["seq"],
        "user_key": batch["user_name"].str.lower(),
        "path": url.str.split("?", n=1).str[0],
        "has_query": url.str.contains("?", regex=False),
    })


def custom_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click mapped by a caller function to (seq, user_key, path, has_query)."""
    clicks = read_clicks(spark, base_dir, "user_name", "url").select("seq", "user_name", "url")
    return custom.map_rows(clicks, click_path,
                           "seq BIGINT, user_key STRING, path STRING, has_query BOOLEAN")


# -- zero or more rows per click ------------------------------------------

def path_segments(batch: pd.DataFrame) -> pd.DataFrame:
    """Example fan-out: one row per non-empty segment of the URL path."""
    segs = batch["url"].str.split("?", n=1).str[0].str.split("/")
    out = pd.DataFrame({"seq": batch["seq"], "segment": segs}).explode("segment")
    out = out[out["segment"].notna() & (out["segment"] != "")]
    out["pos"] = out.groupby("seq").cumcount().astype("int32")
    return out[["seq", "pos", "segment"]]


def custom_flat_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click fanned out by a caller function into its path segments."""
    clicks = read_clicks(spark, base_dir, "url").select("seq", "url")
    return custom.flat_map_rows(clicks, path_segments, "seq BIGINT, pos INT, segment STRING")


# -- per-task setup and teardown -------------------------------------------

def utf16_units(batch: pd.DataFrame, resource, task: int) -> pd.DataFrame:
    """Example per-row logic: the user name's length in UTF-16 code units."""
    names = batch["user_name"]
    units = names.str.encode("utf-16-le").str.len() // 2
    resource["rows"] += len(batch)
    return pd.DataFrame({"seq": batch["seq"], "name_len": units.astype("Int32"),
                         "task": pd.Series([task] * len(batch), dtype="int32")})


def partition_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """User name lengths in UTF-16 units, with setup and teardown per task."""
    clicks = read_clicks(spark, base_dir, "user_name").select("seq", "user_name")
    return custom.partition_map(clicks, utf16_units, "seq BIGINT, name_len INT, task INT",
                                setup=lambda task: {"task": task, "rows": 0},
                                teardown=lambda resource: resource.clear())


# -- folds and incremental aggregates ---------------------------------------

def custom_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per user and latest event time, folded by a caller function."""
    clicks = read_clicks(spark, base_dir, "user_name", "ts_ms").select("seq", "user_name", "ts_ms")
    return custom.fold_by_key(
        clicks, ["user_name"],
        combine=lambda a, b: {"clicks": a["clicks"] + b["clicks"],
                              "last_ts_ms": max(a["last_ts_ms"], b["last_ts_ms"])},
        lift=lambda row: {"clicks": 1, "last_ts_ms": row["ts_ms"]},
        schema="user_name STRING, clicks BIGINT, last_ts_ms BIGINT")


MEAN_TIME = custom.Aggregator(
    create=lambda: (0, 0),
    add=lambda acc, row: (acc[0] + int(row["ts_ms"]), acc[1] + 1),
    merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
    result=lambda acc: {"cnt": acc[1], "mean_ts_ms": acc[0] // acc[1]},
)


def custom_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean event time per user and 10-second window from an incremental
    accumulator (sum, count) with exact integer arithmetic."""
    clicks = read_clicks(spark, base_dir, "user_name", "ts_ms").select("seq", "user_name", "ts_ms")
    return custom.aggregate_windows(
        clicks, ["user_name"], 10_000, MEAN_TIME,
        "user_name STRING, window_start_ms BIGINT, window_end_ms BIGINT, cnt BIGINT, "
        "mean_ts_ms BIGINT")


def window_profile(start: int, end: int, rows: list[dict]) -> list[dict]:
    """Example whole-window logic: clicks, distinct users, first arrival and
    the event-time span of one URL's window."""
    times = [row["ts_ms"] for row in rows]
    return [{
        "url": rows[0]["url"], "window_start_ms": start, "window_end_ms": end,
        "clicks": len(rows), "users": len({row["user_name"] for row in rows} - {None}),
        "first_seq": rows[0]["seq"], "span_ms": max(times) - min(times),
    }]


def custom_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """A caller function over each URL's complete 10-second window."""
    clicks = read_clicks(spark, base_dir, "user_name", "url", "ts_ms")
    return custom.process_windows(
        clicks, ["url"], 10_000, window_profile,
        "url STRING, window_start_ms BIGINT, window_end_ms BIGINT, clicks BIGINT, "
        "users BIGINT, first_seq BIGINT, span_ms BIGINT", frames=False)


# -- keyed processes with state and timers ----------------------------------

class FollowUp(keyed.KeyedProcessor):
    """Example per-user logic: an arrival row per click and a follow-up row
    once the watermark passes the click's time plus a delay."""

    def __init__(self, delay_ms: int = 10_000):
        self.delay_ms = delay_ms

    def on_event(self, event, ctx):
        ctx.emit(kind="arrival", user_name=ctx.key, seq=event["seq"], time_ms=event["ts_ms"])
        ctx.register_timer(event["ts_ms"] + self.delay_ms)

    def on_timer(self, time_ms, ctx):
        ctx.emit(kind="timer", user_name=ctx.key, seq=None, time_ms=time_ms)


class WallClockFollowUp(keyed.KeyedProcessor):
    """Per-user logic on a live stream: an arrival row per click stamped with
    the wall clock, and a follow-up row a fixed delay later by the wall
    clock (one pending follow-up per user and time)."""

    def __init__(self, delay_ms: int = 10_000):
        self.delay_ms = delay_ms

    def on_event(self, event, ctx):
        ctx.emit(kind="arrival", user_name=ctx.key, seq=event["seq"], time_ms=ctx.now)
        ctx.register_timer(ctx.now + self.delay_ms)

    def on_timer(self, time_ms, ctx):
        ctx.emit(kind="timer", user_name=ctx.key, seq=None, time_ms=time_ms)


def custom_keyed_process(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user state and event-time timers (2 s disorder) over the clicks.

    A follow-up concerns only clicks of its own time, so each minute of a busy
    user's clicks is replayed on its own.
    """
    clicks = read_clicks(spark, base_dir, "user_name", "ts_ms").select("seq", "user_name", "ts_ms")
    events = keyed.with_watermark_before(clicks.withColumn("_input", F.lit("clicks")),
                                         {"clicks": 2000}, "_input")
    return keyed.keyed_process(events, "user_name", FollowUp,
                               "kind STRING, user_name STRING, seq BIGINT, time_ms BIGINT",
                               part=F.floor(F.col("ts_ms") / 60_000))


class SettlementTracker(keyed.KeyedProcessor):
    """Example two-input logic per order: the delay from the first app record
    to the first gateway record, and orders still open when a timer set at
    the first record's time plus the timeout fires."""

    def __init__(self, timeout_ms: int = 5000):
        self.timeout_ms = timeout_ms

    def on_event(self, event, ctx):
        st = ctx.state
        first = st.get(event["side"])
        if first is None:
            st[event["side"]] = event["ts_ms"]
            if len([k for k in ("app", "gateway") if st.get(k) is not None]) == 1:
                ctx.register_timer(event["ts_ms"] + self.timeout_ms)
            elif not st.get("settled"):
                st["settled"] = True
                ctx.emit(kind="settled", order_id=ctx.key, seq=event["seq"],
                         detail_ms=st["gateway"] - st["app"])

    def on_timer(self, time_ms, ctx):
        if not ctx.state.get("settled"):
            side = "app" if ctx.state.get("app") is not None else "gateway"
            ctx.emit(kind=f"open_{side}_only", order_id=ctx.key, seq=None, detail_ms=time_ms)


def custom_co_process(spark: SparkSession, base_dir: str) -> DataFrame:
    """App and gateway payments keyed by order through one stateful function.

    Only an order's first record of each side can change its state; the others
    still move the watermark, but aren't replayed.
    """
    app, gw = read_payments(spark, base_dir)
    events = keyed.with_watermark_before(
        tagged_payments(app, gw).select("side", "seq", "order_id", "ts_ms"),
        {"app": 0, "gateway": 0}, "side")
    return keyed.keyed_process(keyed.first_records(events, "order_id", "side"), "order_id", SettlementTracker,
                               "kind STRING, order_id STRING, seq BIGINT, detail_ms BIGINT")
