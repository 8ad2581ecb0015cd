"""The bucketed running plan against a plain sequential computation."""

import random

import pytest
from pyspark.sql import functions as F

from clickwork.plans.running import Measure, first_position_reaching, running


def _rows(n, seed):
    rnd = random.Random(seed)
    keys = ["hot"] * 5 + ["a", "b", None]
    return [(i * 7 + rnd.randint(0, 3) * 0 + 1000, rnd.choice(keys), rnd.randint(-50, 50))
            for i in range(n)]


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("keyed", [True, False])
def test_running_matches_sequential(spark, inclusive, keyed):
    rows = _rows(400, 1 + inclusive + 2 * keyed)
    df = spark.createDataFrame(rows, "seq bigint, k string, v bigint")
    out = running(df, "seq", [Measure("mx", "max", F.col("v")), Measure("n", "sum", F.lit(1)),
                              Measure("mn", "min", F.col("v"))],
                  partition_by=["k"] if keyed else [], inclusive=inclusive, rows_per_bucket=17)
    got = {r.seq: (r.mx, r.n, r.mn) for r in out.collect()}
    state = {}
    for seq, k, v in sorted(rows):
        key = k if keyed else "all"
        mx, n, mn = state.get(key, (None, 0, None))
        if not inclusive:
            assert got[seq] == (mx, n, mn), seq
        mx = v if mx is None else max(mx, v)
        mn = v if mn is None else min(mn, v)
        n += 1
        state[key] = (mx, n, mn)
        if inclusive:
            assert got[seq] == (mx, n, mn), seq


def test_a_task_gets_few_ranges(spark):
    """More ranges than shuffle partitions: tasks grow in number, not in size."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        rows = spark.range(4000).select(F.col("id").alias("seq"), (F.col("id") % 3).alias("k"))
        out = running(rows, "seq", [Measure("n", "sum", F.lit(1))], partition_by=["k"], rows_per_bucket=100)
        sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sum(sizes) == 4000 and max(sizes) < 600


def test_first_position_reaching(spark):
    rnd = random.Random(5)
    series = [(i, rnd.randint(0, 1000)) for i in range(300)]
    probes = [(j, rnd.randint(-10, 1100)) for j in range(200)]
    s = spark.createDataFrame(series, "pos bigint, value bigint")
    p = spark.createDataFrame(probes, "probe bigint, t bigint")
    got = {r.probe: r.reach_pos for r in first_position_reaching(
        s, "pos", "value", p, "t", rows_per_bucket=13).collect()}
    for j, t in probes:
        want = min((i for i, v in series if v >= t), default=None)
        assert got[j] == want, (j, t)


def test_ranges_stay_balanced_when_order_values_bunch_up(spark):
    """Nine in ten order values fall in a narrow burst; the ranges still hold
    about the requested number of rows each, and results stay exact."""
    from clickwork.plans.running import plan_buckets

    wide = [(i * 1_000_000, "k", 1) for i in range(300)]
    burst = [(10_000_000_000 + i, "k", 1) for i in range(2700)]
    df = spark.createDataFrame(wide + burst, "seq bigint, k string, v bigint")
    plan = plan_buckets(df, "seq", rows_per_bucket=100)
    sizes = [r["count"] for r in plan.column(df, "seq", "_b").groupBy("_b").count().collect()]
    assert max(sizes) <= 300 and len(sizes) >= 20
    out = running(df, "seq", [Measure("n", "sum", F.col("v"))], rows_per_bucket=100)
    got = sorted((r.seq, r.n) for r in out.collect())
    assert [n for _, n in got] == list(range(1, 3001))


def test_mirrored_ranges_are_monotone_and_balanced(spark):
    """Ranges planned on seq and applied to -seq are contiguous in reverse
    seq order and about as full as the forward ones."""
    from clickwork.plans.running import plan_buckets

    df = spark.createDataFrame([(i * 37 + (i % 5),) for i in range(500)], "seq bigint")
    plan = plan_buckets(df, "seq", rows_per_bucket=40)
    assert plan.splits
    back = plan.mirrored().column(df.withColumn("neg", -F.col("seq")), "neg", "nb")
    ranges = [r.nb for r in back.orderBy("seq").collect()]
    assert ranges == sorted(ranges, reverse=True)
    sizes = [r["count"] for r in back.groupBy("nb").count().collect()]
    assert max(sizes) <= 80


def test_repeated_clicks_count_once_over_many_ranges(spark):
    """Made-up clicks, each delivered twice."""
    from clickwork.operators.metrics import running_user_count

    clicks = spark.range(900).select(F.col("id").alias("seq"), F.when(F.col("id") % 3 > 0, F.lit("busy")).alias("user_name"))
    got = running_user_count(clicks.union(clicks), rows_per_bucket=50, copies=True)
    assert got.rdd.getNumPartitions() >= 2 * 1800 // 50 - 4
    seen = {}
    for r in got.orderBy("seq").collect():
        seen[r.user_name] = seen.get(r.user_name, 0) + 1
        assert r.cnt == seen[r.user_name]
    assert seen == {None: 300, "busy": 600}


def test_tasks_follow_the_number_of_rows(spark, monkeypatch):
    """A range is shared by as many tasks as its rows need."""
    monkeypatch.setattr("clickwork.plans.running.ROWS_PER_TASK", 10, raising=False)
    df = spark.createDataFrame([(i, f"k{i % 40}") for i in range(400)], "seq bigint, k string")
    out = running(df, "seq", [Measure("n", "sum", F.lit(1))], partition_by=["k"], rows_per_bucket=200)
    assert out.rdd.getNumPartitions() >= 40
    assert all(r.n == r.seq // 40 + 1 for r in out.collect())
