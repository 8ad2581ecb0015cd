"""Stream readers, replay de-duplication, end-of-input markers and runners."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwork.sources.tables import SCHEMAS, read_stream

# Event time of the closing marker: 2200-01-01 00:00:00 UTC (within the
# range of nanosecond timestamps, so it also passes through pandas).  Once it
# is read the watermark passes every real window, so a bounded replay closes
# and emits its last windows; the marker's own window never closes.
END_OF_INPUT_MS = 7_258_118_400_000
END_MARKER_ID = "\u0000end-of-input"


def click_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The click table as a stream, with event and arrival timestamps."""
    return _with_times(read_stream(spark, base_dir, "click_events"))


def _with_times(df: DataFrame) -> DataFrame:
    out = df.withColumn("event_ts", F.timestamp_millis("ts_ms"))
    if "arrival_ms" in df.columns:
        out = out.withColumn("arrival_ts", F.timestamp_millis("arrival_ms"))
    return out


def drop_copies(stream: DataFrame) -> DataFrame:
    """Drop replayed copies of a delivery across micro-batches and restarts.

    Files may be read in any order, so no delivery is ever too old, and ``seq``
    has wide gaps, so the values seen stay in the state store one by one.
    :mod:`clickwork.streaming.ordered` needs no such state, and
    :func:`clickwork.streaming.seen.drop_seen` holds dense numbers as intervals.
    """
    return stream.dropDuplicates(["seq"])


class EndMarker:
    """Closes a bounded replay of ``table`` once all its rows were read.

    ``stream`` is to be unioned with the table's stream.  It is empty until
    :meth:`write`, whose row moves the watermark past every window; rows that
    are read later are too late.
    """

    def __init__(self, spark: SparkSession, folder: str, table: str, values: dict) -> None:
        self.spark, self.folder = spark, folder
        self.schema = spark.createDataFrame([], SCHEMAS[table]).schema
        self.row = {f.name: values.get(f.name) for f in self.schema.fields}
        spark.createDataFrame([], self.schema).write.parquet(folder)
        self.stream = _with_times(spark.readStream.schema(self.schema).parquet(folder))

    def write(self) -> None:
        rows = self.spark.createDataFrame([self.row], self.schema)
        rows.coalesce(1).write.mode("append").parquet(self.folder)


def click_end_marker(spark: SparkSession, folder: str) -> EndMarker:
    return EndMarker(spark, folder, "click_events", {
        "seq": -(2 ** 63), "user_name": None, "url": END_MARKER_ID,
        "ts_ms": END_OF_INPUT_MS, "arrival_ms": END_OF_INPUT_MS, "channel": "end"})


def replay(run: Callable[[], object], *markers: EndMarker) -> None:
    """Read all that is available with ``run``, then close the input and run
    once more on the same checkpoint for what was still open."""
    run()
    for marker in markers:
        marker.write()
    run()


# Bytes of input per state partition when a job sizes its own state.
BYTES_PER_STATE_PARTITION = 32 << 20


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the files under ``paths`` (Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            total += fs.getContentSummary(path).getLength()
    return total


def state_partitions_for(spark: SparkSession, paths: list[str]) -> int:
    """State partitions sized to the input: about one per 32 MB, and at least
    the default parallelism."""
    floor = spark.sparkContext.defaultParallelism
    wanted = input_bytes(spark, paths) // BYTES_PER_STATE_PARTITION
    return int(max(floor, wanted))


def run_available(writer, timeout_s: float | None = None, state_partitions: int | None = None):
    """Start a stream writer with an available-now trigger and wait for it,
    for ``timeout_s`` seconds at most if given.

    ``state_partitions`` fixes the stream's shuffle and state partitions when
    it starts for the first time (a restart keeps the checkpoint's value); the
    session setting is left as it was.
    """
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    previous = spark.conf.get("spark.sql.shuffle.partitions") if state_partitions else None
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        if state_partitions:
            spark.conf.set("spark.sql.shuffle.partitions", previous)
    finished = query.awaitTermination(timeout_s)
    if timeout_s is not None and not finished:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()
    return query
