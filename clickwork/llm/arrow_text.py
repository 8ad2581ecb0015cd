"""Words, shingles and columns of Arrow text batches.

Spark hands text to Python as Arrow batches.  The functions here work on the
UTF-8 bytes of a whole batch at once with NumPy, so no Python code runs per
word.  Batches are cut into slices of about a megabyte first, which bounds the
memory of the work arrays whatever the batch size; a single longer text forms
a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickwork.session import ship_package

SLICE_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
BATCH_ROWS = 4096

_BASE = np.uint64(0x9E3779B97F4A7C15)


def map_text(df: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` with batches small enough for long texts."""
    limit_batches(df.sparkSession)
    return df.mapInArrow(function, schema)


def limit_batches(spark: SparkSession) -> None:
    """Ship this package to the workers and bound the Arrow batches sent there."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches again, cut so that ``column`` holds about SLICE_BYTES each;
    nulls in ``column`` become empty texts."""
    for batch in batches:
        index = batch.schema.get_field_index(column)
        text = batch.column(index).cast(pa.string()).fill_null("")
        batch = batch.set_column(index, column, text)
        ends = utf8(text)[1][1:]
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and each text's offset in them."""
    if not len(text):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = text.buffers()
    offsets = np.frombuffer(ends, np.int32)[text.offset:text.offset + len(text) + 1].astype(np.int64)
    size = int(offsets[-1] - offsets[0])
    if not size:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8, size, int(offsets[0])), offsets - offsets[0]


def word_alphabet(separators: bytes) -> np.ndarray:
    """A random 64-bit value per byte, 0 for separators; A-Z count as a-z."""
    values = np.random.default_rng(20).integers(1, 1 << 63, 256).astype(np.uint64) | np.uint64(1)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(separators)] = 0
    return values


#: Words parted by ASCII white space.
SPACED = word_alphabet(b" \t\n\v\f\r")
#: Words of ASCII letters and digits and of every character beyond ASCII.
ALPHANUMERIC = word_alphabet(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finalizer: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: dict[str, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    kept = _POWERS.get(str(base))
    if kept is None or len(kept) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), np.uint64(base))
        steps[0] = 1
        kept = np.multiply.accumulate(steps)
        if n <= 2 * SLICE_BYTES:
            _POWERS[str(base)] = kept
    return kept[:n]


def hash_words(text: pa.Array, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash (never 0) of every word, and each text's first word.

    The second array has one more entry than there are texts: the words of
    text ``i`` are ``hashes[first[i]:first[i + 1]]``.
    """
    data, offsets = utf8(text)
    values = alphabet[data]
    inside = values != 0
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    here, before = np.append(inside, False), np.append(False, inside)
    starts = np.flatnonzero(here & (~before | edge))
    ends = np.flatnonzero(before & (~here | edge))
    # A polynomial over the whole slice; a word's share of it, shifted to power
    # 0, depends on the word alone.
    base = int(_BASE)
    total = np.append(np.uint64(0), np.cumsum(values * _powers(base, len(data)), dtype=np.uint64))
    hashes = (total[ends] - total[starts]) * _powers(pow(base, -1, 1 << 64), len(data) + 1)[starts]
    hashes = mix(hashes + (ends - starts).astype(np.uint64))
    hashes[hashes == 0] = 1
    return hashes, np.searchsorted(starts, offsets)


def shingles(text: pa.Array, width: int, alphabet: np.ndarray = SPACED) -> list[np.ndarray]:
    """Each text's distinct runs of ``width`` words as sorted 64-bit hashes.

    A text of fewer words has its whole sequence as one run; a text without
    words has none.
    """
    words, first = hash_words(text, alphabet)
    odd = mix(np.arange(1, width + 2, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs += words[k:k + len(runs)] * odd[k]
    runs = mix(runs)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= width:
            out.append(np.unique(runs[a:b - width + 1]))
        elif b > a:
            short = (words[a:b] * odd[:b - a]).sum(dtype=np.uint64) + odd[width] * np.uint64(b - a)
            out.append(mix(np.array([short])))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def list_column(parts: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """A list column with one NumPy array per row."""
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    flat = np.concatenate(parts) if parts else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.astype(kind.to_pandas_dtype()), kind))


def _cased() -> np.ndarray:
    values = np.random.default_rng(21).integers(1, 1 << 63, 256).astype(np.uint64) | np.uint64(1)
    values[list(b" \t\n\v\f\r")] = 0
    return values


#: Words parted by ASCII white space, with A-Z apart from a-z.
CASED = _cased()
