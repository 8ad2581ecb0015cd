"""Write an intermediate result once to the shared folder and read it back.

Used where a plan consumes the same intermediate several times: it is
computed once, its lineage is cut (a lost executor re-reads the files
instead of recomputing the upstream shuffles), and later scans are plain
parquet reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickwork.session import new_work_dir


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
