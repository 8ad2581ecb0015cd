"""Visits, moves between pages and late payment partners, with several ranges."""

from clickwork.operators import reconcile, visits

# Made-up clicks: seq, user, url, time.
CLICKS = [(1, "a", "/x", 0), (2, "a", None, 10), (3, "a", "/x", 20), (4, "a", "/y", 31), (5, "A", "/x", 5),
          (6, None, "/x", 6), (7, "a", "/z", 0), (3, "a", "/x", 20), (8, "a", "/y", 31)]


def clicks(spark):
    return spark.createDataFrame(CLICKS, "seq bigint, user_name string, url string, ts_ms bigint")


def test_a_gap_of_exactly_the_idle_time_stays_in_the_visit(spark):
    for rows_per_bucket in (1, 3, 100):
        got = {tuple(r) for r in visits.user_sessions(clicks(spark), 10, rows_per_bucket).collect()}
        assert got == {("a", 0, 20, 4, 2, "/x", "/x"), ("a", 31, 31, 2, 1, "/y", "/y"), ("A", 5, 5, 1, 1, "/x", "/x")}


def test_moves_within_visits(spark):
    for rows_per_bucket in (1, 3, 100):
        got = {tuple(r) for r in visits.page_transitions(clicks(spark), 10, rows_per_bucket).collect()}
        assert got == {("/x", "/z", 1, 1), ("/z", None, 1, 1), (None, "/x", 1, 1), ("/y", "/y", 1, 1)}


def test_nearest_payment_of_the_other_side(spark):
    # Made-up payments: two equally near partners, equal times, and none at all.
    rows = [("app", 1, "o", 100), ("gateway", 2, "o", 90), ("gateway", 3, "o", 110), ("gateway", 5, "o", 90),
            ("app", 4, "o", 500), ("app", 6, "p", 7), ("app", 8, "O", 90)]
    lone = spark.createDataFrame(rows, "side string, seq bigint, order_id string, ts_ms bigint")
    for rows_per_bucket in (1, 100):
        got = {r.seq: (r.partner_seq, r.partner_ts_ms, r.gap_ms) for r in reconcile.nearest_unmatched(lone, rows_per_bucket).collect()}
        none = (None, None, None)
        assert got == {1: (2, 90, -10), 2: (1, 100, 10), 3: (1, 100, -10), 4: (3, 110, -390), 5: (1, 100, 10), 6: none, 8: none}
