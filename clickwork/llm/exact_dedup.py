"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  Each delivery of new
documents is reduced to one candidate per digest, candidates that the index
already holds are removed by a sort-merge anti-join (the index side is not
shuffled), and the rest is appended.  Only digests and ids travel; texts are
read once and never shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwork.llm.groups import join_groups, salted
from clickwork.plans.materialize import materialize


def text_digest(text: str = "text") -> Column:
    """SHA-256 of the text in UTF-8, in lowercase hex; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def digests(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``text_sha256`` of every row."""
    return docs.select(F.col(id_col).alias("doc_id"), text_digest(text).alias("text_sha256"))


def group_copies(rows: DataFrame) -> DataFrame:
    """One row per digest: the largest ``doc_id`` as ``keep_id``, and
    ``group_size``.  Copies are counted per part of a digest first."""
    parts = salted(rows).groupBy("text_sha256", "salt").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return parts.groupBy("text_sha256").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def append_new(rows: DataFrame, index: str) -> None:
    """Add the digests that table ``index`` lacks, creating it if need be.

    ``rows`` is the result of :func:`digests`.  Among equal new texts the
    largest ``doc_id`` enters; a text that the index holds keeps its entry.
    """
    spark = rows.sparkSession
    # Stored, as the optimizer would else join every copy before grouping them.
    new = materialize(group_copies(rows), "candidates")
    if spark.catalog.tableExists(index):
        buckets = bucket_count(spark, index)
        known = spark.table(index).select("text_sha256")
        new = new.join(known.hint("merge"), "text_sha256", "left_anti")
    else:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (new.repartition(buckets, "text_sha256").write.format("parquet").mode("append")
        .bucketBy(buckets, "text_sha256").sortBy("text_sha256").saveAsTable(index))


def bucket_count(spark: SparkSession, index: str) -> int:
    """Into how many buckets the first delivery parted table ``index``."""
    return int(spark.sql(f"DESCRIBE EXTENDED {index}").where("col_name = 'Num Buckets'").first()["data_type"])


def decide(rows: DataFrame, index: str) -> DataFrame:
    """Every row with its index entry: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``.

    ``group_size`` is the number of copies in the delivery that brought the
    text into the index.  Null and empty texts are equal; a repeated id counts
    once per row.
    """
    return join_groups(rows, rows.sparkSession.table(index), ["text_sha256"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "text_sha256")


def new_index(spark: SparkSession) -> str:
    """An unused table name for an index, in the session's current database."""
    return f"text_digests_{uuid.uuid4().hex[:12]}"


def decide_once(docs: DataFrame) -> DataFrame:
    """:func:`decide` for documents that no later delivery follows: their index
    is dropped once the result is stored."""
    spark, rows = docs.sparkSession, materialize(digests(docs), "digests")
    index = new_index(spark)
    append_new(rows, index)
    decided = materialize(decide(rows, index), "copies")
    spark.sql(f"DROP TABLE {index}")
    return decided
