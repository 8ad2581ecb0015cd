"""Per-key processing with state and event-time timers, over stored tables.

This is the batch runner for caller-supplied keyed logic (one input or two
tagged inputs).  Spark computes everything global first -- the watermark each
record meets, which depends on all keys -- and ships it with the records, so
each key group can be replayed on its own:

* a timer ``t`` fires before the first later record of the key whose
  watermark (the one left by the previous record of the whole input) is at
  least ``t``, in order of ``t``; timers still pending after the key's last
  record fire at the end of input;
* two timers of one key and time fire once.

Each key's records are processed by one task, in seq order, streaming
through a key-sorted partition.  Where the caller's logic allows it, a busy key
is spread over tasks: by a rule that parts its records (``part``), or by
keeping only the records that can change its state (:func:`first_records`).
"""

from __future__ import annotations

import heapq
import pickle
from typing import Any, Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwork.plans.grouped import scan_keys
from clickwork.plans.materialize import materialize
from clickwork.plans.running import (
    DEFAULT_ROWS_PER_BUCKET,
    Measure,
    first_position_reaching,
    plan_buckets,
    running,
)


class KeyContext:
    """State, timers and output of one key during a replay."""

    def __init__(self, key: Any):
        self.key = key
        self.state: dict[str, Any] = {}
        self.watermark: int | None = None
        self.rows: list[dict] = []
        self._heap: list[int] = []
        self._pending: set[int] = set()

    def register_timer(self, time_ms: int) -> None:
        time_ms = int(time_ms)
        if time_ms not in self._pending:
            self._pending.add(time_ms)
            heapq.heappush(self._heap, time_ms)

    def pending_timers(self) -> list[int]:
        return sorted(self._pending)

    def emit(self, **row) -> None:
        self.rows.append(row)

    def _due(self, watermark: int | None) -> int | None:
        if self._heap and (watermark is None or self._heap[0] <= watermark):
            t = heapq.heappop(self._heap)
            self._pending.discard(t)
            return t
        return None


class KeyedProcessor:
    """Base class for caller logic: override ``on_event`` and ``on_timer``."""

    def on_event(self, event: dict, ctx: KeyContext) -> None:
        raise NotImplementedError

    def on_timer(self, time_ms: int, ctx: KeyContext) -> None:
        pass


def keyed_process(events: DataFrame, key: str | list[str],
                  factory: Callable[[], KeyedProcessor], out_schema: str, order: str = "seq",
                  watermark_col: str = "watermark_ms", part: Column | None = None) -> DataFrame:
    """Replay each key's events, in ``order``, through a fresh processor.

    With several key columns the processor's ``ctx.key`` is the first one (the
    others split a key's history into independently replayed parts).

    ``part`` states which of a key's events share state and timers: events with
    different values never do, so each part is replayed on its own, with fresh
    state and by any task.  Without it a key is one part.

    Events are hash-partitioned by key and sorted within partitions; each
    task streams through its keys one at a time (see
    :func:`clickwork.plans.grouped.scan_keys`).
    """
    keys = [key] if isinstance(key, str) else list(key)
    if part is not None:
        events, keys = events.withColumn("_part", part), [*keys, "_part"]

    def start(k):
        return factory(), KeyContext(k[0])

    def fire_due(proc, ctx, watermark):
        t = ctx._due(watermark)
        while t is not None:
            proc.on_timer(t, ctx)
            t = ctx._due(watermark)

    def step(st, event):
        proc, ctx = st
        wm = event.get(watermark_col)
        if wm is not None:
            ctx.watermark = int(wm)
            fire_due(proc, ctx, ctx.watermark)
        proc.on_event(event, ctx)
        rows, ctx.rows = ctx.rows, []
        return rows

    def finish(st):
        proc, ctx = st
        ctx.watermark = None  # end of input: every pending timer fires
        fire_due(proc, ctx, None)
        rows, ctx.rows = ctx.rows, []
        return rows

    return scan_keys(events, keys, [order], out_schema, start, step, finish)


def first_records(events: DataFrame, *keys: str, order: str = "seq") -> DataFrame:
    """The first record, in ``order``, of each combination of ``keys``.

    For logic that later records of a combination can't change.  They are
    dropped before the shuffle, so a busy key costs its replay nothing.
    """
    rest = [c for c in events.columns if c not in keys]
    first = F.min_by(F.struct(*rest), order).alias("_first")
    return events.groupBy(*keys).agg(first).select(*keys, "_first.*")


def resume_keyed_process(events: DataFrame, carried: DataFrame, key: str, factory: Callable[[], KeyedProcessor],
                         out_schema: str, reached: int | None, ends: bool = False, order: str = "seq",
                         watermark_col: str = "watermark_ms") -> DataFrame:
    """Continue a keyed process with the ``events`` that came since.

    ``carried`` has ``key`` and ``_carried``, what the run before left of each
    key.  The result has its rows, whose ``_carried`` is null, and one row with
    ``_carried`` for each key that still has state or timers.  ``reached`` is
    the watermark after the last event; when the input ``ends``, all timers
    fire.
    """
    def start(k):
        return [factory(), KeyContext(k[0])]

    def fire_due(st, watermark):
        while (t := st[1]._due(watermark)) is not None:
            st[0].on_timer(t, st[1])

    def rows_of(st):
        rows, st[1].rows = st[1].rows, []
        return rows

    def step(st, event):
        if event["_carried"] is not None:
            st[0], st[1].state, timers = pickle.loads(event["_carried"])
            for t in timers:
                st[1].register_timer(t)
            return ()
        if event[watermark_col] is not None:
            st[1].watermark = int(event[watermark_col])
            fire_due(st, st[1].watermark)
        st[0].on_event(event, st[1])
        return rows_of(st)

    def finish(st):
        if ends or reached is not None:
            fire_due(st, None if ends else reached)
        rows = rows_of(st)
        if not ends and (st[1]._pending or any(v is not None for v in st[1].state.values())):
            left = pickle.dumps((st[0], st[1].state, st[1].pending_timers()))
            rows = [*rows, {key: st[1].key, "_carried": left}]
        return rows

    # First of its key, and no null: pandas holds integers beside nulls as floats.
    carried = carried.select(key, "_carried", F.lit(-2**63).alias(order))
    rows = carried.unionByName(events, allowMissingColumns=True)
    return scan_keys(rows, [key], [order], out_schema + ", _carried BINARY", start, step, finish)


def with_watermark_before(events: DataFrame, delays: dict[str, int], input_col: str,
                          lag_ms: int = 1, out: str = "watermark_ms",
                          rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                          reached: dict[str, int] | None = None) -> DataFrame:
    """Add the merged watermark left by the previous record of the input.

    Each input's watermark is its greatest event time so far minus its delay
    minus ``lag_ms``; the merged one is the smallest, null until every input
    has a record.  ``reached`` has the greatest event time of each input before
    ``events``, if there was one.
    """
    names = sorted(delays)
    measures = [Measure(f"_wm{i}", "max", F.when(F.col(input_col) == n, F.col("ts_ms")))
                for i, n in enumerate(names)]
    x = running(events, "seq", measures, inclusive=False, rows_per_bucket=rows_per_bucket)
    for i, n in enumerate(names):
        if (reached or {}).get(n) is not None:
            x = x.withColumn(f"_wm{i}", F.greatest(f"_wm{i}", F.lit(reached[n]).cast("bigint")))
    parts = [F.col(f"_wm{i}") - F.lit(delays[n] + lag_ms) for i, n in enumerate(names)]
    seen = F.lit(True)
    for i in range(len(names)):
        seen = seen & F.col(f"_wm{i}").isNotNull()
    merged = F.when(seen, F.least(*parts) if len(parts) > 1 else parts[0])
    return x.withColumn(out, merged).drop(*[f"_wm{i}" for i in range(len(names))])


class PaymentMatcher(KeyedProcessor):
    """One waiting record per order and side; a partner consumes it.

    A record whose other side is waiting is ``matched`` with it.  Otherwise it
    becomes its side's waiting record (replacing an earlier one) and sets a
    timer at its time plus the timeout.  Any timer reports what is waiting as
    missing its partner and clears both sides; timers are never cancelled.
    """

    def __init__(self, timeout_ms: int = 5000):
        self.timeout_ms = timeout_ms

    def on_event(self, event, ctx):
        side = event["side"]
        other = "gateway" if side == "app" else "app"
        waiting = ctx.state.get(other)
        if waiting is not None:
            app_seq, gw_seq = ((event["seq"], waiting) if side == "app"
                               else (waiting, event["seq"]))
            ctx.emit(outcome="matched", order_id=ctx.key, app_seq=app_seq, gateway_seq=gw_seq)
            ctx.state[other] = None
        else:
            ctx.state[side] = event["seq"]
            ctx.register_timer(event["ts_ms"] + self.timeout_ms)

    def on_timer(self, time_ms, ctx):
        if ctx.state.get("app") is not None:
            ctx.emit(outcome="missing_third_party", order_id=ctx.key,
                     app_seq=ctx.state["app"], gateway_seq=None)
        if ctx.state.get("gateway") is not None:
            ctx.emit(outcome="missing_app", order_id=ctx.key, app_seq=None,
                     gateway_seq=ctx.state["gateway"])
        ctx.state["app"] = None
        ctx.state["gateway"] = None


STATEFUL_OUTCOME_SCHEMA = "outcome STRING, order_id STRING, app_seq BIGINT, gateway_seq BIGINT"


# Deadline of a record whose timer never fires before the input ends.
_NEVER = 9_223_372_036_854_775_807


def independent_segments(events: DataFrame, key: str, timeout_ms: int,
                         rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Cut each key's history where the matching state is provably fresh.

    For record ``i`` of a key, ``deadline_i`` is the key's first later record
    whose watermark (left by the previous record of the whole input) reaches
    ``ts_i + timeout``: were ``i`` to wait, its timer would fire just before
    that record.  At a record ``j`` where every earlier record of the key has
    its deadline at or before ``j``, the previous record either matched or
    was reported by its timer, and no timer is pending -- so the state is
    empty whatever happened before, and the key can be replayed from ``j``
    on its own.  Returns the events with a ``segment`` number per key.

    Every step is a keyed running aggregate, so a busy order id is spread
    over many tasks; only the records between two cut points run in order.
    """
    t = events.withColumn("_due", F.col("ts_ms") + F.lit(timeout_ms))
    plan = plan_buckets(t, "seq", rows_per_bucket)  # shared by the seq-ordered passes
    reach = first_position_reaching(
        t.select(key, "seq", "watermark_ms"), "seq", "watermark_ms",
        t.select(key, "seq", "_due"), "_due", out="_reach",
        rows_per_bucket=rows_per_bucket, partition_by=[key])
    # The key's next record after each record.
    nxt = running(t.select(key, "seq").withColumn("_neg", -F.col("seq")), "_neg",
                  [Measure("_next", "min", F.col("seq"))], partition_by=[key],
                  inclusive=False, bucket_plan=plan.mirrored())
    deadline = (reach.join(nxt.select(key, "seq", "_next"), on=[key, "seq"])
                .select(key, "seq", F.when(F.col("_reach").isNull(), F.lit(_NEVER))
                        .when(F.col("_reach") > F.col("seq"), F.col("_reach"))
                        .otherwise(F.coalesce(F.col("_next"), F.lit(_NEVER)))
                        .alias("_deadline")))
    with_deadline = t.join(deadline, on=[key, "seq"])
    latest = running(with_deadline, "seq",
                     [Measure("_prior_deadline", "max", F.col("_deadline"))],
                     partition_by=[key], inclusive=False, bucket_plan=plan)
    cut = F.when(F.col("_prior_deadline") == F.col("seq"), 1).otherwise(0).cast("bigint")
    return (running(latest.withColumn("_cut", cut), "seq",
                    [Measure("segment", "sum", F.col("_cut"))], partition_by=[key],
                    bucket_plan=plan)
            .drop("_due", "_deadline", "_prior_deadline", "_cut"))


# An order id with more records than this is split into independent segments
# before the replay; below it, a key's replay is one task's comfortable work.
HOT_KEY_EVENTS = 1 << 20


def reconcile_stateful(app: DataFrame, gateway: DataFrame, timeout_ms: int = 5000,
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                       hot_key_events: int = HOT_KEY_EVENTS) -> DataFrame:
    """Exact replay of the keyed two-input matching state machine.

    Both feeds are taken together in seq order.  Each side's watermark is its
    greatest time so far minus 1; the merged watermark is the smaller.  When
    some order id has more than ``hot_key_events`` records, every order's
    history is first cut into independent segments
    (:func:`independent_segments`) that are replayed in parallel.
    """
    from clickwork.operators.reconcile import tagged_payments

    events = with_watermark_before(tagged_payments(app, gateway).select(
        "side", "seq", "order_id", "ts_ms"), {"app": 0, "gateway": 0}, "side",
        rows_per_bucket=rows_per_bucket)
    events = materialize(events, "payment_events")
    busiest = events.groupBy("order_id").count().agg(F.max("count")).first()[0] or 0
    def factory():
        return PaymentMatcher(timeout_ms)

    if busiest <= hot_key_events:
        return keyed_process(events, "order_id", factory, STATEFUL_OUTCOME_SCHEMA)
    segmented = materialize(independent_segments(events, "order_id", timeout_ms,
                                                 rows_per_bucket), "payment_segments")
    return keyed_process(segmented, ["order_id", "segment"], factory, STATEFUL_OUTCOME_SCHEMA)
