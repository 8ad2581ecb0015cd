"""Explicit schemas and readers for the stored click and payment tables.

Every reader passes an explicit schema: nothing is inferred from the data, so
a drifting file fails loudly instead of changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CLICK_EVENTS = ("seq BIGINT, user_name STRING, url STRING, ts_ms BIGINT, "
                "arrival_ms BIGINT, channel STRING")
LOG_LINES = "line_id BIGINT, file_name STRING, line_no INT, value STRING"
CLICK_MESSAGES = ("topic STRING, partition_id INT, msg_offset BIGINT, msg_ts TIMESTAMP, "
                  "msg_key BINARY, msg_value BINARY")
APP_PAYMENTS = "seq BIGINT, order_id STRING, source STRING, ts_ms BIGINT"
GATEWAY_PAYMENTS = "seq BIGINT, order_id STRING, source STRING, status STRING, ts_ms BIGINT"
INT_FEED = "seq BIGINT, value INT"
LONG_FEED = "seq BIGINT, value BIGINT"
ROUTE_USERS = "user_name STRING, route STRING"

SCHEMAS = {
    "click_events": CLICK_EVENTS,
    "log_lines": LOG_LINES,
    "click_messages": CLICK_MESSAGES,
    "app_payments": APP_PAYMENTS,
    "gateway_payments": GATEWAY_PAYMENTS,
    "int_feed": INT_FEED,
    "long_feed": LONG_FEED,
    "route_users": ROUTE_USERS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def distinct_deliveries(df: DataFrame, key: str | list[str] = "seq",
                        columns: list[str] | tuple = ()) -> DataFrame:
    """Drop replayed copies: rows equal in ``key`` are copies of one delivery.

    Copies are identical, so de-duplicating the key together with any of the
    other columns is exact.  ``distinct`` over the key and just the needed
    ``columns`` is a hash aggregate (copies removed before the shuffle) that
    reads only those columns; without ``columns`` every column is kept.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = list(columns) if columns else [c for c in df.columns if c not in keys]
    return df.select(*keys, *[c for c in cols if c not in keys]).distinct()


def read_clicks(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Distinct clicks (one row per seq) with ``seq`` and the named columns
    (all columns when none are named)."""
    return distinct_deliveries(read_table(spark, base_dir, "click_events"), "seq", columns)


def read_deliveries(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Click deliveries as stored, replayed copies included: ``seq`` and the
    named columns.  For operators that drop copies inside their own shuffle
    (``copies=True``)."""
    cols = [c for c in columns if c != "seq"]
    return read_table(spark, base_dir, "click_events").select("seq", *cols)


def read_payments(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, base_dir, "app_payments"),
            read_table(spark, base_dir, "gateway_payments"))


def read_stream(spark: SparkSession, base_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a file stream with its explicit schema.

    A table stored as a folder is watched for part files.  Of a table stored as
    one file, the folder around it is watched for that very file name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return reader.parquet(table_path(base_dir, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
