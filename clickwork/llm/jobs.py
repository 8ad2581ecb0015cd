"""Jobs over stored tables: each applies one operator to its whole table.

``base_dir`` is a folder of ``<table>.parquet`` files or folders; a
``tokenizers`` folder holds public vocabulary files and defaults to the one
that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwork.llm import byte_bpe, chat_format, decontaminate, exact_dedup, filter_audit, html_text, language_id
from clickwork.llm import license_scan, ngram_join, quality, token_counts, token_files
from clickwork.plans.materialize import materialize
from clickwork.session import new_work_dir
from clickwork.sources.tables import table_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def _vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from four in five of them."""
    docs = _table(spark, base_dir, "documents")
    prototypes = language_id.train(docs.where(~language_id.held_out()))
    return language_id.predict(docs, prototypes).select("doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score")


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return ngram_join.near_duplicates(_table(spark, base_dir, "documents"), width=4, percent=85)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases in every document."""
    found = license_scan.phrase_words(_table(spark, base_dir, "documents"))
    return license_scan.scan(materialize(found, "license-words"))


def document_token_files(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files and check them by reading them back."""
    with open(_vocabulary("word_bpe_49k.json", tokenizers), encoding="utf-8") as file:
        definition = file.read()
    path = new_work_dir(spark, "tokens")
    token_files.write_tokens(_table(spark, base_dir, "documents"), definition, path)
    return token_files.summarize(spark, path)


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark."""
    return decontaminate.report(decontaminate.find_passages(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark")))


def document_byte_tokens(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    ranks = byte_bpe.read_ranks(_vocabulary("byte_bpe_multi_50k.tiktoken", tokenizers))
    return byte_bpe.digests(_table(spark, base_dir, "documents"), ranks)


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are exact copies, and which of them stays.

    To keep the digest index for later deliveries, use
    :func:`exact_dedup.append_new` and :func:`exact_dedup.decide`.
    """
    return exact_dedup.decide_once(_table(spark, base_dir, "documents"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract(_table(spark, base_dir, "pages"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    rows = quality.add_labels(quality.featurize(_table(spark, base_dir, "documents")), _table(spark, base_dir, "labels"))
    return quality.score(rows, quality.learn(rows))


def chat_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation that isn't the start of a longer one, as training text."""
    return chat_format.render(_table(spark, base_dir, "conversations"))


def document_token_counts(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How many tokens every document has, and whether it exceeds a context of 4,096."""
    with open(_vocabulary("piece_bpe_32k.model", tokenizers), "rb") as file:
        model = file.read()
    return token_counts.count_tokens(_table(spark, base_dir, "documents"), model)


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of five filters removes from every source, in every order of them."""
    failed = filter_audit.failures(_table(spark, base_dir, "documents"))
    return filter_audit.audit(filter_audit.survivors(failed, _table(spark, base_dir, "labels")))
