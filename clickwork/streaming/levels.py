"""Tables that grow by one folder of changes per micro-batch, merged in levels.

Micro-batch ``n`` lands in ``level=0/first=n``.  Whenever FAN_OUT folders of one
level are complete, they are merged into one folder of the next.  A reader takes
the highest folder that starts where the one before ended, so it reads at most
FAN_OUT - 1 folders per level, whatever the table's history, and a row is merged
once per level.  Merging must be idempotent and independent of the order of
batches, as a maximum per key is; a batch that runs again then writes the same
folders again.  Merged folders stay beside their parts, which nothing reads any
more once the higher one is complete.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickwork.sources.sinks import path_exists, write_table

#: Folders of one level that are merged into one of the next.
FAN_OUT = 8


def _folder(table: str, level: int, first: int) -> str:
    return f"{table}/level={level}/first={first}"


def land_changes(changes: DataFrame, table: str, batch_id: int, merge: Callable[[DataFrame], DataFrame],
                 fan_out: int = FAN_OUT) -> None:
    """Store a micro-batch's ``changes`` and merge the levels that it completes."""
    write_table(merge(changes), _folder(table, 0, batch_id))
    level, size = 1, fan_out
    while (batch_id + 1) % size == 0:
        first, part = batch_id + 1 - size, size // fan_out
        parts = [_folder(table, level - 1, first + k * part) for k in range(fan_out)]
        write_table(merge(changes.sparkSession.read.parquet(*parts)), _folder(table, level, first))
        level, size = level + 1, size * fan_out


def current_folders(spark: SparkSession, table: str, fan_out: int = FAN_OUT) -> list[str]:
    """The fewest complete folders that hold all batches, in order."""
    found, first = [], 0
    while True:
        level = 0
        while first % fan_out ** (level + 1) == 0 and path_exists(spark, f"{table}/level={level + 1}"):
            level += 1
        while level >= 0 and not path_exists(spark, f"{_folder(table, level, first)}/_SUCCESS"):
            level -= 1
        if level < 0:
            return found
        found.append(_folder(table, level, first))
        first += fan_out ** level


def read_merged(spark: SparkSession, table: str, merge: Callable[[DataFrame], DataFrame], schema: str,
                fan_out: int = FAN_OUT) -> DataFrame:
    """The table as of its last complete batch; without one it is empty."""
    folders = current_folders(spark, table, fan_out)
    return merge(spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema))
