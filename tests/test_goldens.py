"""Small hand-built inputs with known answers: ties, boundaries, odd rows.

Every click, log line and payment below is made up for the tests.
"""

from pyspark.sql import functions as F
from clickwork.operators import lateness, metrics, ranking, reconcile, windows
from clickwork.operators.keyed import reconcile_stateful
from clickwork.sources.tables import CLICK_EVENTS

EIGHT = [
    (1, "Mary", "./home", 1000), (2, "Bob", "./home", 2000), (3, "Mary", "./cart", 3001),
    (4, "Alice", "./fav", 4000), (5, "Bob", "./cart", 6000), (6, "Bob", "./prod?id=1", 6000),
    (7, "Cary", "./cart", 9999), (8, "Mary", "./home", 10000),
]


def clicks_df(spark, rows):
    full = [(s, u, r, t, t, "web") for s, u, r, t in rows]
    return spark.createDataFrame(full, CLICK_EVENTS)


def test_latest_counts_and_leaders(spark):
    c = clicks_df(spark, EIGHT)
    latest = {r.user_name: r.seq for r in metrics.latest_per_user(c).collect()}
    assert latest == {"Alice": 4, "Bob": 5, "Cary": 7, "Mary": 8}
    run = {r.seq: r.cnt for r in metrics.running_user_count(c, rows_per_bucket=2).collect()}
    assert [run[i] for i in range(1, 9)] == [1, 1, 2, 1, 2, 3, 1, 3]
    lead = {r.seq: r.leader_user
            for r in metrics.most_active_user_running(c, rows_per_bucket=2).collect()}
    assert [lead[i] for i in range(1, 9)] == ["Mary", "Bob", "Mary", "Mary", "Bob", "Bob", "Bob",
                                              "Mary"]
    top = metrics.most_active_user(c).first()
    assert (top.user_name, top.cnt, top.last_seq) == ("Mary", 3, 8)


def test_windows(spark):
    c = clicks_df(spark, EIGHT)
    per_user = {(r.window_start_ms, r.user_name): r.cnt for r in windows.window_user_count(c).collect()}
    assert per_user == {(0, "Mary"): 2, (0, "Bob"): 1, (0, "Alice"): 1, (5000, "Bob"): 2,
                  (5000, "Cary"): 1, (10000, "Mary"): 1}
    mean_time = {(r.window_start_ms, r.user_name): r.mean_ts_ms
          for r in windows.window_mean_time(c).collect()}
    assert mean_time == {(0, "Mary"): 2000, (0, "Alice"): 4000, (0, "Bob"): 4666, (0, "Cary"): 9999,
                  (10000, "Mary"): 10000}
    url_views = {(r.window_start_ms, r.url): r.cnt for r in windows.url_view_count(c).collect()}
    assert url_views == {(0, "./cart"): 3, (0, "./home"): 2, (0, "./fav"): 1, (0, "./prod?id=1"): 1,
                  (10000, "./home"): 1}
    pv_uv = {r.window_start_ms: (r.pv, r.uv, r.ratio) for r in windows.window_pv_per_uv(c).collect()}
    assert pv_uv == {0: (7, 4, 1.75), 10000: (1, 1, 1.0)}


def test_top_urls_ties_and_short_windows(spark):
    c = clicks_df(spark, EIGHT)
    expected = {(-5000, 1): ("./home", 2), (-5000, 2): ("./cart", 1), (0, 1): ("./cart", 3),
                (0, 2): ("./home", 2), (5000, 1): ("./cart", 2), (5000, 2): ("./home", 1),
                (10000, 1): ("./home", 1)}
    for df in (ranking.top_urls(c), ranking.top_urls_all_window(c)):
        got = {(r.window_start_ms, r.rank): (r.url, r.cnt) for r in df.collect()}
        assert got == expected
    report = {r.window_end_ms: r.report for r in ranking.top_urls_report(
        ranking.top_urls(c).select("window_end_ms", "rank", "url", "cnt")).collect()}
    assert report[20000] == ("-------------\n窗口结束时间1970-01-01 00:00:20.0\n"
                             "No. 1 Url: ./home 访问量： 1 \n-------------\n")


def test_null_url_ranks_last(spark):
    c = clicks_df(spark, [(1, "a", None, 1), (2, "b", "z", 2)])
    got = [(r.rank, r.url) for r in ranking.top_urls(c).where("window_start_ms = 0")
           .orderBy("rank").collect()]
    assert got == [(1, "z"), (2, None)]


def test_late_data_routes_and_updates(spark):
    rows = [(1, "u", "./a", 1000), (2, "u", "./a", 12000), (3, "u", "./a", 9000),
            (4, "u", "./a", 72000), (5, "u", "./a", 8000), (6, "u", "./a", 7000)]
    routed = lateness.route_late(clicks_df(spark, rows), rows_per_bucket=2)
    routes = {r.seq: r.route for r in routed.collect()}
    assert routes == {1: "on_time", 2: "on_time", 3: "late_update", 4: "on_time",
                      5: "too_late", 6: "too_late"}
    updates = {(r.kind, r.window_start_ms, r.seq): r.cnt
               for r in lateness.late_window_updates(routed, rows_per_bucket=2).collect()}
    assert updates == {("fire", 0, None): 1, ("update", 0, 3): 2, ("fire", 10000, None): 1,
                       ("fire", 70000, None): 1}
    assert sorted(r.seq for r in lateness.late_side_output(routed).collect()) == [5, 6]


def test_payments(spark):
    app = spark.createDataFrame([(1, "tea-17", "kiosk", 20_000), (2, "tea-18", "web", 21_500), (3, "tea-20", None, 26_000)],
                                "seq bigint, order_id string, source string, ts_ms bigint")
    gw = spark.createDataFrame([(4, "tea-20", "web", "pending", 24_500), (5, "tea-17", "kiosk", "success", 22_200)],
                               "seq bigint, order_id string, source string, status string, "
                               "ts_ms bigint")
    got = {(r.outcome, r.order_id) for r in reconcile.outcomes(app, gw).collect()}
    assert got == {("matched", "tea-17"), ("missing_third_party", "tea-18"), ("matched", "tea-20")}
    due = {r.order_id: r.due_ms
           for r in reconcile.unmatched(app, gw, reconcile.matched_pairs(app, gw)).collect()}
    assert due == {"tea-18": 26_500}
    stateful = {(r.outcome, r.order_id) for r in reconcile_stateful(app, gw).collect()}
    assert stateful == got


def test_tolerance_boundary(spark):
    app = spark.createDataFrame([(1, "a", None, 10_000), (2, "b", None, 10_000)],
                                "seq bigint, order_id string, source string, ts_ms bigint")
    gw = spark.createDataFrame([(3, "a", None, "ok", 15_000), (4, "b", None, "ok", 4_999)],
                               "seq bigint, order_id string, source string, status string, "
                               "ts_ms bigint")
    pairs = {r.order_id for r in reconcile.matched_pairs(app, gw).collect()}
    assert pairs == {"a"}


def test_shards(spark):
    from clickwork.operators import sharding

    c = clicks_df(spark, EIGHT)
    rr = sorted((r.seq, r.shard) for r in sharding.shard_round_robin(c, 3, rows_per_bucket=2)
                .collect())
    assert [s for _, s in rr] == [0, 1, 2, 0, 1, 2, 0, 1]
    assert sharding.shard_replicate(c, 4).count() == 32
    by_user = sharding.shard_by_key(c, "user_name", 5).groupBy("user_name").agg(
        F.count_distinct("shard").alias("n"))
    assert all(r.n == 1 for r in by_user.collect())


def test_text_is_utc_in_any_session_zone(spark):
    from clickwork.jobs.clicks import text_lines

    c = clicks_df(spark, [(1, "a", "b", 1772431238154)])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = text_lines(c).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.bucket == "2026-03-02--06"
    assert row.line.endswith("timestamp=2026-03-02 06:00:38.154}")
