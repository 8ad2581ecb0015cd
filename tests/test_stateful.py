"""Stateful replays against direct sequential simulations of their rules."""

import heapq

import pandas as pd

from clickwork.operators.keyed import reconcile_stateful
from clickwork.sources.tables import read_payments


def simulate_reconcile(app: pd.DataFrame, gw: pd.DataFrame):
    """Both feeds in seq order; one waiting record per order and side; timers
    at ts + 5000 fire when the merged watermark (min over sides of max ts - 1)
    reaches them, in order of time; remaining timers fire at the end."""
    events = [("app", r.seq, r.order_id, r.ts_ms) for r in app.itertuples()]
    events += [("gateway", r.seq, r.order_id, r.ts_ms) for r in gw.itertuples()]
    events.sort(key=lambda e: e[1])
    waiting, timers, out = {}, [], []
    pending = set()
    mx = {"app": None, "gateway": None}

    def fire(limit):
        while timers and (limit is None or timers[0][0] <= limit):
            t, oid = heapq.heappop(timers)
            pending.discard((t, oid))
            st = waiting.get(oid, {})
            if st.get("app") is not None:
                out.append(("missing_third_party", oid, st["app"], None))
            if st.get("gateway") is not None:
                out.append(("missing_app", oid, None, st["gateway"]))
            waiting[oid] = {}

    for side, seq, oid, ts in events:
        other = "gateway" if side == "app" else "app"
        st = waiting.setdefault(oid, {})
        if st.get(other) is not None:
            pair = (seq, st[other]) if side == "app" else (st[other], seq)
            out.append(("matched", oid, *pair))
            st[other] = None
        else:
            st[side] = seq
            if (ts + 5000, oid) not in pending:
                pending.add((ts + 5000, oid))
                heapq.heappush(timers, (ts + 5000, oid))
        mx[side] = ts if mx[side] is None else max(mx[side], ts)
        if mx["app"] is not None and mx["gateway"] is not None:
            fire(min(mx["app"], mx["gateway"]) - 1)
    fire(None)
    return sorted(out, key=str)


def _norm(rows):
    return sorted(((r[0], r[1], None if pd.isna(r[2]) else int(r[2]),
                    None if pd.isna(r[3]) else int(r[3])) for r in rows), key=str)


def test_reconcile_stateful_matches_simulation(spark, odd_dir, sf001):
    for base in (odd_dir, sf001):
        app, gw = read_payments(spark, base)
        want = _norm(simulate_reconcile(app.toPandas(), gw.toPandas()))
        for hot in (0, 1 << 20):   # with and without segmenting every history
            got = _norm([tuple(r) for r in reconcile_stateful(
                app, gw, rows_per_bucket=97, hot_key_events=hot).collect()])
            assert got == want


def test_hot_order_is_split_and_exact(spark):
    """One order id holding most records (made-up payments for the test):
    the replay must equal the sequential simulation and the id's history
    must fall into many independently replayed segments."""
    import random

    from clickwork.operators.keyed import independent_segments, with_watermark_before
    from clickwork.operators.reconcile import tagged_payments

    rnd = random.Random(11)
    app_rows, gw_rows, ts = [], [], 1_000_000
    for seq in range(1, 3001):
        ts += rnd.choice([0, 300, 1200, 2500, 7000, 12000])
        jitter = rnd.randint(-3000, 3000)
        oid = "hot" if rnd.random() < 0.8 else f"o{rnd.randint(1, 40)}"
        if rnd.random() < 0.5:
            app_rows.append((seq, oid, "app", ts + jitter))
        else:
            gw_rows.append((seq, oid, "app", rnd.choice(["success", None]), ts + jitter))
    app = spark.createDataFrame(app_rows,
                                "seq bigint, order_id string, source string, ts_ms bigint")
    gw = spark.createDataFrame(gw_rows, "seq bigint, order_id string, source string, "
                                        "status string, ts_ms bigint")
    got = _norm([tuple(r) for r in reconcile_stateful(app, gw, rows_per_bucket=200,
                                                      hot_key_events=100).collect()])
    want = _norm(simulate_reconcile(app.toPandas(), gw.toPandas()))
    assert got == want
    events = with_watermark_before(tagged_payments(app, gw).select("side", "seq", "order_id",
                                                                   "ts_ms"),
                                   {"app": 0, "gateway": 0}, "side", rows_per_bucket=200)
    segments = independent_segments(events, "order_id", 5000, rows_per_bucket=200)
    hot = segments.where("order_id = 'hot'").select("segment").distinct().count()
    assert hot > 10
