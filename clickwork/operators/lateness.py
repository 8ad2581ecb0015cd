"""Watermarks, late-data routing and lateness profiles over stored clicks.

A stored click table replays a stream: ``seq`` is the arrival order, and the
watermark a click meets is derived from the greatest event time among the
clicks that arrived before it.  These values are running maxima over
``seq``, computed with the bucketed plan in :mod:`clickwork.plans.running`.

Late-data rules, with windows ``[s, e)``, tolerated disorder ``d`` and
allowed lateness ``L`` and ``M`` the greatest earlier event time:

* ``on_time``     -- ``M < e + d`` (or no earlier click);
* ``late_update`` -- ``e + d <= M < e + d + L``: the window has fired and the
  click re-emits a corrected count;
* ``too_late``    -- ``M >= e + d + L``: the window is purged and the click
  goes to a side output.

With ``copies=True`` the input may still hold replayed copies (identical
rows); the running plan drops them after its one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwork.functions import floor_to, hour_start
from clickwork.plans.materialize import materialize
from clickwork.plans.running import DEFAULT_ROWS_PER_BUCKET, Measure, running


def with_prior_max(clicks: DataFrame, out: str = "prior_max_ts",
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                   copies: bool = False) -> DataFrame:
    """Add the greatest ts_ms among clicks with a smaller seq (null first)."""
    return running(clicks, "seq", [Measure(out, "max", F.col("ts_ms"))],
                   inclusive=False, rows_per_bucket=rows_per_bucket, drop_copies=copies)


def watermark_audit(clicks: DataFrame, delay_ms: int = 2000,
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                    copies: bool = False) -> DataFrame:
    """Each click with the watermark it met on arrival and whether it is behind."""
    wm = F.col("prior_max_ts") - F.lit(delay_ms + 1)
    return (with_prior_max(clicks, rows_per_bucket=rows_per_bucket, copies=copies)
            .select("seq", "ts_ms", wm.alias("watermark_ms"))
            .withColumn("behind", F.coalesce(F.col("ts_ms") <= F.col("watermark_ms"),
                                             F.lit(False))))


def assign_event_time(clicks: DataFrame, delay_ms: int = 2000,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                      copies: bool = False) -> DataFrame:
    """Event time as a timestamp, and the watermark reached after each click."""
    out = running(clicks, "seq", [Measure("_m", "max", F.col("ts_ms"))],
                  inclusive=True, rows_per_bucket=rows_per_bucket, drop_copies=copies)
    return out.select("seq", F.timestamp_millis("ts_ms").alias("event_ts"),
                      (F.col("_m") - F.lit(delay_ms + 1)).alias("watermark_ms"))


def union_watermark(clicks: DataFrame, delays: dict[str, int] | None = None,
                    input_col: str = "channel",
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                    copies: bool = False) -> DataFrame:
    """Merged watermark of several inputs, each with its own disorder.

    Each input's watermark is its greatest earlier event time minus its delay
    minus 1; the merged watermark is the smallest, and null until every input
    has delivered a click.
    """
    delays = delays or {"web": 2000, "app": 5000}
    names = sorted(delays)
    measures = [Measure(f"_m{i}", "max", F.when(F.col(input_col) == name, F.col("ts_ms")))
                for i, name in enumerate(names)]
    out = running(clicks, "seq", measures, inclusive=False, rows_per_bucket=rows_per_bucket,
                  drop_copies=copies)
    per_input = [F.col(f"_m{i}") - F.lit(delays[name] + 1) for i, name in enumerate(names)]
    all_seen = F.lit(True)
    for i in range(len(names)):
        all_seen = all_seen & F.col(f"_m{i}").isNotNull()
    merged = F.when(all_seen, F.least(*per_input) if len(per_input) > 1 else per_input[0])
    return out.select("seq", input_col, "ts_ms", merged.alias("watermark_ms"))


def route_late(clicks: DataFrame, size: int = 10_000, delay_ms: int = 2000,
               lateness_ms: int = 60_000,
               rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
               copies: bool = False) -> DataFrame:
    """Tag each click with its window and its late-data route."""
    return add_route(with_prior_max(clicks, rows_per_bucket=rows_per_bucket, copies=copies), size, delay_ms, lateness_ms)


def add_route(x: DataFrame, size: int = 10_000, delay_ms: int = 2000, lateness_ms: int = 60_000) -> DataFrame:
    """The window and route of clicks that have their ``prior_max_ts``."""
    start = floor_to("ts_ms", size)
    x = (x.withColumn("window_start_ms", start)
         .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size)))
    fire_at = F.col("window_end_ms") + F.lit(delay_ms)
    m = F.col("prior_max_ts")
    route = (F.when(m.isNull() | (m < fire_at), F.lit("on_time"))
             .when(m < fire_at + F.lit(lateness_ms), F.lit("late_update"))
             .otherwise(F.lit("too_late")))
    return x.withColumn("route", route)


def late_window_updates(routed: DataFrame,
                        rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The fire row of each (url, window) and one corrected count per late click.

    The corrected count is the running count, in seq order, of the accepted
    clicks of that url and window; it is computed with the bucketed running
    plan so one busy url and window cannot pin a task.
    """
    keys = ["url", "window_start_ms", "window_end_ms"]
    routed = materialize(routed.select(*keys, "seq", "route"), "late_routes")
    fires = (routed.where(F.col("route") == "on_time").groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("cnt"))
             .select(F.lit("fire").alias("kind"), *keys, "cnt",
                     F.lit(None).cast("bigint").alias("seq")))
    accepted = routed.where(F.col("route") != "too_late").select(*keys, "seq", "route")
    counted = running(accepted, "seq", [Measure("cnt", "sum", F.lit(1).cast("bigint"))],
                      partition_by=["url", "window_start_ms"], rows_per_bucket=rows_per_bucket)
    updates = (counted.where(F.col("route") == "late_update")
               .select(F.lit("update").alias("kind"), *keys, "cnt", "seq"))
    return fires.unionByName(updates)


def late_side_output(routed: DataFrame) -> DataFrame:
    """Clicks whose window was already purged, as their own output."""
    return (routed.where(F.col("route") == "too_late")
            .select("seq", "user_name", "url", "ts_ms", "window_start_ms"))


def late_url_final_counts(routed: DataFrame) -> DataFrame:
    """Final accepted count per url and window (too-late clicks excluded)."""
    return (routed.where(F.col("route") != "too_late")
            .groupBy("url", "window_start_ms", "window_end_ms")
            .agg(F.count(F.lit(1)).alias("cnt")))


def lateness_profile(routed: DataFrame) -> DataFrame:
    """Per hour of arrival: clicks per late-data route and the largest delay."""
    def n(route):
        return F.sum(F.when(F.col("route") == route, 1).otherwise(0)).cast("bigint").alias(route)
    return (routed.withColumn("hour_start_ms", hour_start("arrival_ms"))
            .groupBy("hour_start_ms")
            .agg(n("on_time"), n("late_update"), n("too_late"),
                 F.max(F.col("arrival_ms") - F.col("ts_ms")).alias("max_delay_ms")))
