"""Token ids in ORC files, in document order.

Documents are dealt to files by ranges of their id and sorted, so the files in
turn hold the corpus in ascending ``doc_id``.  A row holds ``doc_id``, ``part``
(the file's number), ``skip`` (ids before the document in its file),
``n_tokens`` and ``ids``.  ORC stores the integers run-length encoded in
stripes that tasks read apart; row indexes and Bloom filters on ``doc_id`` let
a lookup skip stripes that can't hold it.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwork.llm.arrow_text import map_text, slices
from clickwork.llm.chunk_tokenizer import ChunkTokenizer, once_per_process

END_ID = 1
ORC_OPTIONS = {
    "compression": "none",
    "orc.stripe.size": str(32 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def _tokenizer(definition: str) -> ChunkTokenizer:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return ChunkTokenizer(tokenizer, " \x01 ", fold_case=True)


def write_tokens(docs: DataFrame, definition: str, path: str) -> None:
    """Encode every whole text and write the files to the new folder ``path``.

    ``definition`` is the JSON of a lower-casing tokenizer that drops white
    space.  ``END_ID`` follows each document's ids; a null or empty text is
    that id alone.  Texts move to their file's task before they are encoded,
    as they are smaller than their ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def work(batches):
        tokenizer = once_per_process(zlib.crc32(shared.value.encode()), lambda: _tokenizer(shared.value))
        part, skip = TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids, first = tokenizer.encode(batch["text"])
            ids = np.insert(ids, first[1:], END_ID)
            first = first + np.arange(len(first))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(np.full(len(batch), part, np.int32)), pa.array(skip + first[:-1]), pa.array(np.diff(first)),
                pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids)),
            ], ["doc_id", "part", "skip", "n_tokens", "ids"])
            skip += len(ids)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows = map_text(ordered, work, "doc_id long, part int, skip long, n_tokens long, ids array<int>")
    rows.write.options(**ORC_OPTIONS).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the files; a filter on ``doc_id`` skips stripes."""
    return spark.read.schema("doc_id long, part int, skip long, n_tokens long, ids array<int>").orc(path)


def summarize(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids_crc32`` over the ids as little-endian 32-bit
    integers."""
    rows = read_tokens(spark, path)
    # One row per file.
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))

    def work(batches):
        for batch in batches:
            ids = batch["ids"]
            ends = ids.offsets.to_numpy()
            raw = memoryview(ids.values.to_numpy().astype("<u4")).cast("B")
            sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], batch["skip"], batch["n_tokens"], pa.array(sums, pa.int64())],
                                             ["doc_id", "part", "skip", "n_tokens", "ids_crc32"])

    read = map_text(rows, work, "doc_id long, part int, skip long, n_tokens long, ids_crc32 long")
    return read.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("skip")).alias("start"), "n_tokens", "ids_crc32")
