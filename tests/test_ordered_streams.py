"""Streams in order of arrival give the batch answer, however they are cut."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from clickwork.jobs.payments import reconcile_stateful
from clickwork.plans.running import running
from clickwork.sources.tables import read_clicks, read_table
from clickwork.streaming import exact, ordered, seen
from clickwork.streaming.streams import run_available
from tests.helpers import diff, spark_rows


@pytest.fixture(scope="module")
def shuffled(spark, sf0001, tmp_path_factory):
    """The feeds as folders of files in no order of arrival."""
    root = str(tmp_path_factory.mktemp("shuffled"))
    for name in ("click_events", "app_payments", "gateway_payments"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def mean_times(spark, base_dir):
    """Kept clicks' mean time per user and window, click by click."""
    newest, kept = None, {}
    for r in read_clicks(spark, base_dir, "user_name", "ts_ms").orderBy("seq").collect():
        start = r.ts_ms - r.ts_ms % 10_000
        if newest is None or newest < start + 13_000:
            kept.setdefault((r.user_name, start), []).append(r.ts_ms)
        newest = max(r.ts_ms, newest or r.ts_ms)
    return {(user, start, start + 10_000, sum(times) // len(times)): 1 for (user, start), times in kept.items()}


@pytest.mark.parametrize("stream, batch, rows", [
    (exact.stream_reconcile_stateful, reconcile_stateful, 60),
    (exact.stream_custom_aggregate, mean_times, 900),
])
def test_any_cut_gives_the_batch_answer(spark, shuffled, stream, batch, rows):
    want = batch(spark, shuffled)
    want = want if isinstance(want, dict) else spark_rows(want)
    for rows_per_batch in (None, rows):
        got = spark_rows(stream(spark, shuffled, rows_per_batch))
        assert got == want, diff(got, want)


def test_copies_are_dropped_without_a_shuffle_of_their_own(spark, shuffled, tmp_path):
    step = ordered.Step(spark, shuffled, str(tmp_path), 0, None, 2**62, True)
    clicks, _ = exact._clicks(step, "url", "ts_ms")
    plan = clicks._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(seq" not in plan
    assert spark_rows(clicks.select("seq")) == spark_rows(read_clicks(spark, shuffled, "seq").select("seq"))


def test_rows_that_arrive_later_are_scheduled(spark, sf0001, tmp_path):
    clicks = read_table(spark, sf0001, "click_events")
    middle = clicks.agg(F.percentile_approx("seq", 0.5)).first()[0]
    base, folder, steps = str(tmp_path / "tables"), str(tmp_path / "run"), []

    def note(step):
        steps.append((step.ends, sorted(r.seq for r in step.rows("click_events").collect())))

    clicks.where(F.col("seq") < middle).write.parquet(f"{base}/click_events.parquet")
    ordered.replay_in_order(spark, base, ["click_events"], folder, note, ends=False)
    ordered.replay_in_order(spark, base, ["click_events"], folder, note, ends=False)
    clicks.where(F.col("seq") >= middle).write.mode("append").parquet(f"{base}/click_events.parquet")
    ordered.replay_in_order(spark, base, ["click_events"], folder, note)
    assert [s for _, seqs in steps for s in seqs] == sorted(r.seq for r in clicks.select("seq").distinct().collect())
    assert len(steps) > 3 and [ends for ends, _ in steps] == [False] * (len(steps) - 1) + [True]


def test_intervals_of_positions():
    r = np.random.default_rng(5)
    for _ in range(200):
        starts, stops, known = np.zeros(0, np.int64), np.zeros(0, np.int64), set()
        for _ in range(4):
            new = np.unique(r.integers(0, 40, r.integers(0, 15)))
            assert seen.covered(starts, stops, new).tolist() == [x in known for x in new.tolist()]
            starts, stops = seen.add_positions(starts, stops, new[~seen.covered(starts, stops, new)])
            known |= set(new.tolist())
            assert [x for a, b in zip(starts, stops) for x in range(a, b)] == sorted(known)
            assert (starts[1:] > stops[:-1]).all()


def test_state_grows_with_gaps_and_copies_count_once(spark, tmp_path):
    """Made-up positions: 5,000 in a row but for two gaps, read twice."""
    live, out, checkpoint = (str(tmp_path / x) for x in ("live", "out", "checkpoint"))
    rows = spark.range(7, 5010).where("id NOT IN (100, 4000, 4001)").select(F.lit("a").alias("log"), "id")
    for part in (rows.where("id % 2 = 0"), rows, rows.where("id < 50")):
        part.write.mode("append").parquet(live)
        stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 3).parquet(live)
        run_available(seen.drop_seen(stream, "id", "log").writeStream.format("parquet").option("path", out)
                      .option("checkpointLocation", checkpoint), state_partitions=2)
    assert spark_rows(spark.read.parquet(out)) == spark_rows(rows)
    state = spark.read.format("statestore").option("stateVarName", "intervals").load(checkpoint).select("value.*").collect()
    assert [(r.starts, r.stops) for r in state] == [([7, 101, 4002], [100, 4000, 5010])]


def test_corrections_read_late_clicks_only(spark, shuffled, tmp_path, monkeypatch):
    """Clicks in time are counted per window, and not shuffled again one by one."""
    counted = []
    monkeypatch.setattr(exact, "running", lambda rows, *args, **kwargs: counted.append(rows.count()) or running(rows, *args, **kwargs))
    ordered.replay_in_order(spark, shuffled, ["click_events"], str(tmp_path), exact.late_window_step)
    updates = ordered.read_output(spark, str(tmp_path), "updates").where("kind = 'update'")
    # One row a late click, and one for all that its window counted before.
    assert 0 < sum(counted) <= 2 * updates.count()


def test_arrival_numbers_that_floats_cannot_hold(spark, sf0001, tmp_path):
    """Payments numbered beyond 2^53 are reported by their own numbers."""
    shift = 2**60
    for name in ("app_payments", "gateway_payments"):
        read_table(spark, sf0001, name).withColumn("seq", F.col("seq") + shift).write.parquet(f"{tmp_path}/{name}.parquet")
    want = spark_rows(reconcile_stateful(spark, sf0001))
    for job in (reconcile_stateful, lambda *args: exact.stream_reconcile_stateful(*args, 60)):
        got = job(spark, str(tmp_path)).withColumns({name: F.col(name) - shift for name in ("app_seq", "gateway_seq")})
        assert spark_rows(got) == want, diff(spark_rows(got), want)
