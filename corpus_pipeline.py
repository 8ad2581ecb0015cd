"""From raw documents to a training corpus, one stored stage after another.

Each stage takes the documents that the one before kept.  All but the last
return the columns of ``documents``; the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickwork.llm import byte_bpe, decontaminate, exact_dedup, language_id, ngram_join
from clickwork.plans.materialize import materialize
from clickwork.sources.tables import table_path

#: Cosine below which a text resembles no learned language.  Of labelled texts
#: kept from training, those with 20 different letter runs or more have at least
#: 0.2, and shorter ones 0.046; encoded strings seldom exceed 0.12, and words in
#: unknown letters 0.02.
LEAST_LIKENESS = 0.12
LEAST_LIKENESS_FEW_RUNS = 0.02


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts that resemble no known language."""
    return language_id.keep_known(docs, language_id.train(docs), LEAST_LIKENESS, LEAST_LIKENESS_FEW_RUNS)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts: the one with the largest id."""
    dropped = exact_dedup.decide_once(docs).where("NOT kept")
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of similar texts: the one with the smallest id."""
    dropped = ngram_join.near_duplicates(docs).where("doc_id != component_id")
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of what is left."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode(docs, ranks)


STAGES = [
    ("known languages", known_languages),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark),
    ("byte-level tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return docs
