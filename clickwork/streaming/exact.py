"""Stream jobs whose answer depends on the order of arrival.

Each is a step for :func:`clickwork.streaming.ordered.replay_in_order`: it takes
the rows of one micro-batch and what earlier ones left, and the rows written are
those of the batch job, however the input is cut.  State is bounded by what the
watermark hasn't closed yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwork.jobs.custom import MEAN_TIME
from clickwork.operators import custom, keyed, lateness
from clickwork.plans.running import Measure, running
from clickwork.session import new_work_dir
from clickwork.streaming.ordered import read_output, replay_in_order, Step

WINDOW = ["url", "window_start_ms", "window_end_ms"]


def _reached(step: Step, rows: DataFrame, by: str = "input") -> tuple[dict, dict]:
    """The greatest event time of each input before this step and after it;
    the second is stored for the next step."""
    schema = "input STRING, max_ts BIGINT"
    before = dict(map(tuple, step.state("reached", schema).collect()))
    after = before | {name: max(ts, before.get(name, ts)) for name, ts in rows.groupBy(by).agg(F.max("ts_ms")).collect()}
    step.keep("reached", step.spark.createDataFrame(list(after.items()), schema).coalesce(1))
    return before, after


def _clicks(step: Step, *columns: str) -> tuple[DataFrame, int | None]:
    """The step's clicks with ``prior_max_ts``, the greatest event time of all
    clicks before each, and that of all clicks so far."""
    clicks = step.rows("click_events", *columns, copies=True)
    before, after = _reached(step, clicks.withColumn("input", F.lit("clicks")))
    clicks = lateness.with_prior_max(clicks, copies=True)
    prior = F.lit(before.get("clicks")).cast("bigint")
    return clicks.withColumn("prior_max_ts", F.greatest("prior_max_ts", prior)), after.get("clicks")


def late_window_step(step: Step, size_ms: int = 10_000, disorder_ms: int = 2_000, lateness_ms: int = 60_000) -> None:
    """Count clicks per URL and window, correct the counts, and purge them.

    ``updates`` gets a window's count once, when the watermark closes it, and
    a corrected one for each click that is late by ``lateness_ms`` at most;
    later clicks go to ``too_late``.  ``counts`` gets a window's last count when
    it can't change any more.  Each open window is one row of state.
    """
    clicks, reached = _clicks(step, "user_name", "url", "ts_ms")
    routed = lateness.add_route(clicks, size_ms, disorder_ms, lateness_ms).drop("prior_max_ts")
    # Clicks in time are only counted, so nothing else of them is stored.
    told = {name: F.when(F.col("route") != "on_time", F.col(name)) for name in ("seq", "user_name", "ts_ms")}
    routed = step.keep("routed", routed.withColumns(told))
    step.write("too_late", lateness.late_side_output(routed))

    windows = step.state("windows", "url STRING, window_start_ms BIGINT, window_end_ms BIGINT, on_time BIGINT, accepted BIGINT, fired BOOLEAN")
    windows = windows.withColumn("late", F.lit(0).cast("bigint"))
    new = routed.where("route != 'too_late'").select(*WINDOW, (F.col("route") == "on_time").cast("bigint").alias("on_time"), F.lit(1).cast("bigint").alias("accepted"),
                                                     F.lit(False).alias("fired"), (F.col("route") == "late_update").cast("bigint").alias("late"))
    counts = [F.sum(name).alias(name) for name in ("on_time", "accepted", "late")]
    windows = windows.union(new).groupBy(*WINDOW).agg(*counts, F.max("fired").alias("fired"))
    # The watermark has passed a window's end by so much.
    past = F.lit(reached).cast("bigint") - F.col("window_end_ms") - disorder_ms
    closed = F.lit(step.ends) | F.coalesce(past >= 0, F.lit(False))
    windows = step.keep("all_windows", windows.withColumn("closed", closed))

    # A window's clicks in time all come before its late ones, so these count on
    # from one row that stands for all clicks before them.
    before = windows.where("late > 0").select(*WINDOW, F.lit(-2**63).alias("seq"), (F.col("accepted") - F.col("late")).alias("clicks"), F.lit(False).alias("is_late"))
    late = routed.where("route = 'late_update'").select(*WINDOW, "seq", F.lit(1).cast("bigint").alias("clicks"), F.lit(True).alias("is_late"))
    counted = running(before.union(late), "seq", [Measure("cnt", "sum", F.col("clicks"))], partition_by=WINDOW[:2])
    updates = counted.where("is_late").select(F.lit("update").alias("kind"), *WINDOW, "cnt", "seq")
    fires = windows.where("closed AND NOT fired AND on_time > 0").select(F.lit("fire").alias("kind"), *WINDOW, F.col("on_time").alias("cnt"), F.lit(None).cast("bigint").alias("seq"))
    step.write("updates", fires.union(updates))
    done = F.lit(step.ends) | F.coalesce(past >= lateness_ms, F.lit(False))
    step.write("counts", windows.where(done).select(*WINDOW, F.col("accepted").alias("cnt")))
    step.keep("windows", windows.where(~done).select(*WINDOW, "on_time", "accepted", F.col("closed").alias("fired")))


def stream_late_window_updates(spark: SparkSession, base_dir: str, rows_per_batch: int | None = None) -> DataFrame:
    """Page views per URL and 10-second window on the click stream: one count
    when the window closes, then a corrected one per late click."""
    folder = new_work_dir(spark, "late_windows")
    replay_in_order(spark, base_dir, ["click_events"], folder, late_window_step, rows_per_batch)
    return read_output(spark, folder, "updates")


def matching_step(step: Step, timeout_ms: int = 5_000) -> None:
    """Match payment records one to one and report those whose partner doesn't
    come; each order with a waiting record or a timer is one row of state."""
    app, gateway = (step.rows(f"{side}_payments", "order_id", "ts_ms").withColumn("side", F.lit(side)) for side in ("app", "gateway"))
    events = app.union(gateway)
    before, after = _reached(step, events, "side")
    watermark = min(after.values()) - 1 if len(after) == 2 else None
    events = keyed.with_watermark_before(events, {"app": 0, "gateway": 0}, "side", reached=before)
    rows = keyed.resume_keyed_process(events, step.state("orders", "order_id STRING, _carried BINARY"), "order_id", lambda: keyed.PaymentMatcher(timeout_ms),
                                      keyed.STATEFUL_OUTCOME_SCHEMA, watermark, step.ends)
    rows = step.keep("rows", rows)
    step.write("outcomes", rows.where("_carried IS NULL").drop("_carried"))
    step.keep("orders", rows.where("_carried IS NOT NULL").select("order_id", "_carried"))


def stream_reconcile_stateful(spark: SparkSession, base_dir: str, rows_per_batch: int | None = None) -> DataFrame:
    """One-to-one payment matching on both feeds as they arrive, with an alarm
    for each record whose partner doesn't come in time."""
    folder = new_work_dir(spark, "payment_matching")
    replay_in_order(spark, base_dir, ["app_payments", "gateway_payments"], folder, matching_step, rows_per_batch)
    return read_output(spark, folder, "outcomes")


def aggregate_step(step: Step, agg: custom.Aggregator, result_schema: str, keys: tuple[str, ...] = ("user_name",), columns: tuple[str, ...] = ("ts_ms",),
                   size_ms: int = 10_000, disorder_ms: int = 3_000) -> None:
    """Add clicks to the caller's accumulator of their key and window.

    ``results`` gets a window's result once, when the watermark closes it;
    clicks that come later are left out.  Open windows keep one accumulator a
    key.  ``columns`` are what the accumulator reads.
    """
    clicks, reached = _clicks(step, *dict.fromkeys((*keys, *columns, "ts_ms")))
    group = [*keys, "window_start_ms", "window_end_ms"]
    in_time = lateness.add_route(clicks, size_ms, disorder_ms, 0).where("route = 'on_time'").drop("route", "prior_max_ts", *group[-2:])
    parts = custom.window_accumulators(in_time, list(keys), size_ms, agg)
    parts = step.state("accumulators", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in parts.schema.fields)).union(parts)
    merged = step.keep("merged", custom.merge_accumulators(parts, group, agg))
    closed = F.lit(step.ends) | F.coalesce(F.col("window_end_ms") + disorder_ms <= F.lit(reached).cast("bigint"), F.lit(False))
    step.write("results", custom.window_results(merged.where(closed), group, agg, result_schema))
    step.keep("accumulators", merged.where(~closed))


def stream_custom_aggregate(spark: SparkSession, base_dir: str, rows_per_batch: int | None = None) -> DataFrame:
    """Each user's mean event time per 10-second window on the click stream, by
    an accumulator that a caller can replace (:func:`aggregate_step`)."""
    folder = new_work_dir(spark, "custom_windows")
    schema = "user_name STRING, window_start_ms BIGINT, window_end_ms BIGINT, mean_ts_ms BIGINT"
    replay_in_order(spark, base_dir, ["click_events"], folder, lambda step: aggregate_step(step, MEAN_TIME, schema), rows_per_batch)
    return read_output(spark, folder, "results")
