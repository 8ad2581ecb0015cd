"""Queue records: decoding click payloads from a message queue.

Two payload formats arrive: topic ``clicks`` carries ``user,url,millis`` and
topic ``clicks_v0`` carries ``user-millis`` (split at the last ``-``, since
user handles may contain ``-``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwork.functions import strict_long, trim_control

RECORD_KEY = ["topic", "partition_id", "msg_offset"]


def decode_clicks(records: DataFrame) -> DataFrame:
    """Decode and parse queue records into clicks with a status.

    ``undecodable``: null payload or not valid UTF-8.  ``missing_field``: too
    few fields.  ``bad_time``: millis not a signed 64-bit base-10 integer.
    """
    raw = F.col("msg_value").cast("string")
    decodable = F.col("msg_value").isNotNull() & F.is_valid_utf8(raw)
    text = trim_control(raw)

    csv = F.split(text, ",", -1)
    csv_ok = F.size(csv) >= 3
    csv_user = trim_control(F.get(csv, 0))
    csv_url = trim_control(F.get(csv, 1))
    csv_ms = strict_long(trim_control(F.get(csv, 2)))

    dash = F.regexp_extract(text, r"(?s)^(.*)-([^-]*)$", 0) != ""
    v0_user = trim_control(F.regexp_extract(text, r"(?s)^(.*)-([^-]*)$", 1))
    v0_ms = strict_long(trim_control(F.regexp_extract(text, r"(?s)^(.*)-([^-]*)$", 2)))

    is_v0 = F.col("topic") == "clicks_v0"
    has_fields = F.when(is_v0, dash).otherwise(csv_ok)
    ms = F.when(is_v0, v0_ms).otherwise(csv_ms)
    status = (F.when(~decodable, F.lit("undecodable"))
              .when(~has_fields, F.lit("missing_field"))
              .when(ms.isNull(), F.lit("bad_time")).otherwise(F.lit("ok")))
    ok = status == "ok"
    return records.select(
        *RECORD_KEY,
        F.when(ok, F.when(is_v0, v0_user).otherwise(csv_user)).alias("user_name"),
        F.when(ok & ~is_v0, csv_url).alias("url"),
        F.when(ok, ms).alias("ts_ms"),
        status.alias("status"))


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: str) -> DataFrame:
    """Queue records as a stream, starting at the latest offsets when no
    checkpoint exists (a checkpoint resumes where it stopped)."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topics).option("startingOffsets", "latest").load()
            .select(F.col("topic"), F.col("partition").alias("partition_id"),
                    F.col("offset").alias("msg_offset"), F.col("timestamp").alias("msg_ts"),
                    F.col("key").alias("msg_key"), F.col("value").alias("msg_value")))


def replay_audit(records: DataFrame) -> DataFrame:
    """Per topic and partition: distinct records, copies and offset gaps."""
    return (records.groupBy("topic", "partition_id")
            .agg(F.count_distinct("msg_offset").alias("records"),
                 F.count(F.lit(1)).alias("_rows"),
                 F.min("msg_offset").alias("min_offset"), F.max("msg_offset").alias("max_offset"))
            .select("topic", "partition_id", "records",
                    (F.col("_rows") - F.col("records")).alias("copies"), "min_offset",
                    "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))
                    .alias("gaps")))
