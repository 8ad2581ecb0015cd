"""Change folders of a growing table, merged in levels."""

from pyspark.sql import functions as F

from clickwork.streaming.jobs import latest_clicks, latest_users
from clickwork.streaming.levels import current_folders, land_changes, read_merged
from tests.helpers import spark_rows

SCHEMA = "seq BIGINT, user_name STRING, url STRING, ts_ms BIGINT"


def test_few_folders_hold_all_batches(spark, tmp_path):
    # Made-up clicks: every user comes back in many batches, sometimes late.
    rows = [(n, f"u{n % 7}", f"./p{n}", (n * 37) % 101) for n in range(140)]
    clicks, table = spark.createDataFrame(rows, SCHEMA).coalesce(1).cache(), str(tmp_path / "table")
    for batch in range(14):
        land_changes(clicks.where(F.floor(F.col("seq") / 10) == batch), table, batch, latest_clicks, fan_out=3)
        if batch in (0, 7, 8):
            seen = clicks.where(F.col("seq") < 10 * (batch + 1))
            assert spark_rows(read_merged(spark, table, latest_clicks, SCHEMA, 3).select("seq", "url")) == spark_rows(latest_clicks(seen).select("seq", "url"))
    names = [f.removeprefix(table) for f in current_folders(spark, table, 3)]
    assert names == ["/level=2/first=0", "/level=1/first=9", "/level=0/first=12", "/level=0/first=13"]
    want = spark_rows(latest_clicks(clicks))
    got = read_merged(spark, table, latest_clicks, "user_name STRING, url STRING, ts_ms BIGINT, seq BIGINT", 3)
    assert spark_rows(got) == want
    # A batch that runs again after a restart changes nothing.
    land_changes(clicks.where("seq BETWEEN 80 AND 89"), table, 8, latest_clicks, fan_out=3)
    assert spark_rows(read_merged(spark, table, latest_clicks, "user_name STRING, url STRING, ts_ms BIGINT, seq BIGINT", 3)) == want


def test_a_table_without_batches_is_empty(spark, tmp_path):
    assert latest_users(spark, str(tmp_path / "none")).count() == 0
