"""Sinks: parquet tables, rolling text files, routed outputs and the queue."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ONE_GIB = 1 << 30


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write a parquet table; a rerun replaces the same output (no row twice)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def records_per_file(df: DataFrame, line_col: str = "line", max_bytes: int = ONE_GIB) -> int:
    """How many lines fit in one file below ``max_bytes``, from the longest
    line in UTF-8 bytes (one small aggregate job)."""
    longest = df.agg(F.max(F.octet_length(F.col(line_col)))).first()[0] or 1
    return max(1, max_bytes // (int(longest) + 1))


def write_routes(df: DataFrame, path: str, route_col: str = "route") -> None:
    """One output folder per route."""
    write_table(df, path, partition_by=[route_col])


def queue_messages(df: DataFrame, value: str = "value") -> DataFrame:
    """Shape rows as queue records: UTF-8 bytes in ``value`` and no key."""
    return df.select(F.lit(None).cast("binary").alias("key"),
                     F.encode(F.col(value), "UTF-8").alias("value"))


def queue_writer(df: DataFrame, servers: str, topic: str, checkpoint: str):
    """A writer of a stream's ``value`` to a queue topic; the checkpoint resumes
    after a restart without losing messages (a failed batch may be sent again)."""
    return (queue_messages(df).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint))


def path_exists(spark: SparkSession, path: str) -> bool:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def send_to_queue(servers: str, topic: str) -> Callable[[DataFrame], None]:
    """Sends the ``value`` of a stored table's rows to a queue topic."""
    def send(rows: DataFrame) -> None:
        (queue_messages(rows).write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())

    return send


def send_outbox(spark: SparkSession, out: str, batch_id: int, send: Callable[[DataFrame], None]) -> None:
    """Send what micro-batch ``batch_id`` stored in ``out``, then mark it as sent.

    A batch that runs again sends nothing if it is marked.  If it failed after
    sending and before the mark, the same messages go out once more; none is
    ever lost.
    """
    mark = f"{out}_sent/batch_id={batch_id}"
    if not path_exists(spark, f"{mark}/_SUCCESS"):
        send(spark.read.parquet(f"{out}/batch_id={batch_id}"))
        write_table(spark.range(0), mark)
