"""Groups of rows of any size: joining what was found per group back to its
rows, and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwork.plans.materialize import materialize

#: Parts that one group's rows are dealt to, so that a group with a third of
#: all rows is counted and joined by many tasks.
SALTS = 512


def salted(rows: DataFrame, row_id: str = "doc_id") -> DataFrame:
    """``rows`` with ``salt``, a part of their group by ``row_id``."""
    return rows.withColumn("salt", F.pmod(F.xxhash64(row_id), F.lit(SALTS)).cast("int"))


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], row_id: str = "doc_id") -> DataFrame:
    """Inner join of ``rows`` with ``groups`` (one row per ``keys``).

    At most SALTS rows of a group meet its entry; the rows then find their
    part, so no task gets a whole group.
    """
    rows = salted(rows, row_id)
    parts = rows.select(*keys, "salt").distinct().join(groups, keys)
    return rows.join(parts, [*keys, "salt"]).drop("salt")


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node that is not
    the smallest of its component, from links ``a``, ``b``.

    Each round links the neighbours of a node to the smallest of them, first
    those above the node, then those below, until every component is a star.
    The links are stored after each round, which cuts their lineage.
    """
    links = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := _mark(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        up = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        low = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = materialize(down.union(low).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _mark(links: DataFrame) -> tuple:
    """What tells two sets of links apart."""
    return tuple(links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
