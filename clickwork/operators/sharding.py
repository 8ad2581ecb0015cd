"""Shard assignment: by key, pseudo-random, round robin, replicated, single.

Each operator adds a ``shard`` column; a ``partitionBy("shard")`` write gives
one folder per shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwork.plans.running import DEFAULT_ROWS_PER_BUCKET, Measure, running


def shard_by_key(df: DataFrame, key: str = "user_name", n: int = 64) -> DataFrame:
    """Equal keys share a shard (null keys together)."""
    return df.withColumn("shard", F.pmod(F.xxhash64(F.col(key)), F.lit(n)).cast("int"))


def shard_random(df: DataFrame, n: int = 64, seed: int = 0, id_col: str = "seq") -> DataFrame:
    """Pseudo-random shard from the row id and a seed only: stable on retry."""
    return df.withColumn("shard", F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)),
                                         F.lit(n)).cast("int"))


def shard_round_robin(df: DataFrame, n: int = 64, order: str = "seq",
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                      copies: bool = False) -> DataFrame:
    """Shards in turn by arrival order: the i-th row (from 0) goes to i mod n."""
    ranked = running(df, order, [Measure("_i", "sum", F.lit(1).cast("bigint"))],
                     inclusive=False, rows_per_bucket=rows_per_bucket, drop_copies=copies)
    return ranked.withColumn("shard", F.pmod(F.col("_i"), F.lit(n)).cast("int")).drop("_i")


def shard_replicate(df: DataFrame, n: int = 8) -> DataFrame:
    """Every row once per shard."""
    return df.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))


def shard_single(df: DataFrame) -> DataFrame:
    """Every row on the first shard."""
    return df.withColumn("shard", F.lit(0))
