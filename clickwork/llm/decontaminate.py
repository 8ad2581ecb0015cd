"""Benchmark passages in training documents, found with suffix arrays.

Every slice of documents gets a suffix array over its words: the places of its
suffixes, sorted by the words that follow.  Each suffix of each benchmark item
is looked up by binary search, which gives all places where it occurs word for
word.  Suffixes that start with a word pair that no item holds are left out of
the array, as nothing can match them.  Documents never move: the benchmark is
sent to them in blocks of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwork.llm.arrow_text import ALPHANUMERIC, hash_words, map_text, slices

#: Words of a window; an item of fewer words is one window.
WINDOW = 10
#: Benchmark words that are sent to the tasks together (about 90 bytes each).
BLOCK_WORDS = 250_000

FOUND = "doc_id long, n_words long, spans array<struct<start:long,stop:long>>, longest long, items array<string>"


@dataclass
class Block:
    """The windows of some benchmark items, sorted as suffix keys."""

    width: int
    keys: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]
    follows: np.ndarray
    pairs: np.ndarray
    words: np.ndarray


def suffix_keys(words: np.ndarray, places: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` words from each place on as one sortable string; what lies
    beyond the text's end counts as 0."""
    key = np.zeros((len(places), width), ">u8")
    for k in range(width):
        there = places + k < ends
        key[there, k] = words[places[there] + k]
    return key.reshape(-1).view(f"S{8 * width}") if len(places) else np.zeros(0, f"S{8 * width}")


def build_block(rows: list[tuple[str | None, str]], width: int) -> Block:
    """Index the windows of ``(item id, text)`` rows."""
    words, first = hash_words(pa.array([text for _, text in rows], pa.string()), ALPHANUMERIC)
    sizes = np.diff(first)
    count = np.where(sizes > width, sizes - width + 1, (sizes > 0).astype(np.int64))
    owner = np.repeat(np.arange(len(rows)), count)
    places = first[:-1][owner] + np.arange(len(owner)) - (np.cumsum(count) - count)[owner]
    keys, at, which = np.unique(suffix_keys(words, places, first[1:][owner], width), return_index=True, return_inverse=True)
    items: list[set[str]] = [set() for _ in keys]
    for key, row in zip(which.tolist(), owner.tolist(), strict=True):
        if rows[row][0] is not None:
            items[key].add(rows[row][0])
    next_to = owner[1:] == owner[:-1]
    lengths = np.minimum(sizes[owner], width)[at]
    starts = places[at]
    pair = _pairs(words)
    return Block(width, keys, lengths, [sorted(x) for x in items], np.unique(which[:-1][next_to] * len(keys) + which[1:][next_to]),
                 np.unique(pair[starts[lengths > 1]]), np.unique(words[starts[lengths == 1]]))


def _pairs(words: np.ndarray) -> np.ndarray:
    return words * np.uint64(3) + np.append(words[1:], np.uint64(0))


def _holds(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def match(words: np.ndarray, first: np.ndarray, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """All occurrences of the block's windows in a slice of documents: places
    in ``words``, and windows.  A place may hold several windows, but only one
    of full width."""
    starts = np.flatnonzero(_holds(block.pairs, _pairs(words)) | _holds(block.words, words))
    ends = first[np.searchsorted(first, starts, "right")]
    keys = suffix_keys(words, starts, ends, block.width)
    order = np.argsort(keys)
    array, keys = starts[order], keys[order]
    # All suffixes that start with a window lie between it, filled up with the
    # lowest and with the highest words.
    high = np.frombuffer(block.keys.tobytes(), np.uint8).reshape(-1, 8 * block.width).copy()
    high[np.arange(8 * block.width) >= 8 * block.lengths[:, None]] = 0xFF
    low = np.searchsorted(keys, block.keys, "left")
    size = np.searchsorted(keys, high.reshape(-1).view(f"S{8 * block.width}"), "right") - low
    window = np.repeat(np.arange(len(low)), size)
    return array[np.repeat(low - (np.cumsum(size) - size), size) + np.arange(len(window))], window


def _longest(places: np.ndarray, window: np.ndarray, block: Block) -> np.ndarray:
    """For each occurrence, the words of the verbatim match that ends with it.
    Occurrences are in order of their places; a match goes on where windows
    that are neighbours in an item are neighbours in the document."""
    full = np.flatnonzero(block.lengths[window] == block.width)
    on = np.zeros(len(places), np.int64)
    at, of = places[full], window[full]
    joined = np.append(False, (np.diff(at) == 1) & _holds(block.follows, of[:-1] * len(block.keys) + of[1:])) if len(full) else np.zeros(0, bool)
    index = np.arange(len(full))
    on[full] = index - np.maximum.accumulate(np.where(joined, 0, index)) if len(full) else 0
    return on + block.lengths[window]


def _blocks(items: DataFrame, width: int) -> list[Broadcast]:
    """The benchmark in blocks of bounded size, at least one, sent to the tasks."""
    send = lambda rows: items.sparkSession.sparkContext.broadcast(build_block(rows, width))
    rows, size, sent = [], 0, []
    for item, text in items.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit(""))).toLocalIterator():
        rows.append((item, text))
        size += len(text) // 2
        if size > BLOCK_WORDS:
            sent.append(send(rows))
            rows, size = [], 0
    return [*sent, send(rows)] if rows or not sent else sent


def find_passages(docs: DataFrame, items: DataFrame, width: int = WINDOW) -> DataFrame:
    """Where ``docs`` (doc_id, text) hold windows of ``items`` (item_id, text).

    Returns ``doc_id``, ``n_words``, ``spans`` (the hit words, as disjoint
    ranges in order), ``longest`` (words of the longest verbatim match) and
    ``items`` (ids of the items found, sorted as strings).  Null texts have no
    words; an item without an id is matched but not listed; repeated items
    count once.
    """
    found = docs.select("doc_id", F.lit(0).cast("long").alias("n_words"), F.array().cast("array<struct<start:long,stop:long>>").alias("spans"),
                        F.lit(0).cast("long").alias("longest"), F.array().cast("array<string>").alias("items"), "text")
    blocks = _blocks(items, width)
    for k, block in enumerate(blocks, 1):
        # Texts go on to the next block only.
        found = map_text(found, _marker(block, k < len(blocks)), FOUND + ", text string" * (k < len(blocks)))
    return found


def remove_contaminated(docs: DataFrame, items: DataFrame, width: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` without any window of ``items``, as they are."""
    for block in _blocks(items, width):
        docs = map_text(docs, _remover(block), docs.schema)
    return docs


def _marker(shared: Broadcast, keep_text: bool):
    def work(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_pydict(_mark(batch, shared.value) | ({"text": batch["text"]} if keep_text else {}))

    return work


def _remover(shared: Broadcast):
    def work(batches):
        for whole in batches:
            start = 0
            for batch in slices([whole]):
                words, first = hash_words(batch["text"], ALPHANUMERIC)
                hit = np.searchsorted(np.sort(match(words, first, shared.value)[0]), first)
                # Filter the rows as they came: a null text stays null.
                yield whole.slice(start, len(batch)).filter(pa.array(np.diff(hit) == 0))
                start += len(batch)

    return work


def _mark(batch: pa.RecordBatch, block: Block) -> dict[str, pa.Array]:
    """Add one block's finds to those of earlier blocks."""
    words, first = hash_words(batch["text"], ALPHANUMERIC)
    places, window = match(words, first, block)
    order = np.argsort(places, kind="stable")
    places, window = places[order], window[order]
    longest = _longest(places, window, block)
    bounds = np.searchsorted(places, first)
    spans, best, items = batch["spans"].to_pylist(), batch["longest"].to_numpy().copy(), batch["items"].to_pylist()
    for d in np.flatnonzero(np.diff(bounds)).tolist():
        here = slice(bounds[d], bounds[d + 1])
        start = places[here] - first[d]
        stop = start + block.lengths[window[here]]
        start = np.append(start, [x["start"] for x in spans[d]]).astype(np.int64)
        stop = np.append(stop, [x["stop"] for x in spans[d]]).astype(np.int64)
        by = np.argsort(start, kind="stable")
        start, reach = start[by], np.maximum.accumulate(stop[by])
        new = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
        spans[d] = [{"start": a, "stop": b} for a, b in zip(start[new].tolist(), reach[np.append(new[1:], len(start)) - 1].tolist(), strict=True)]
        best[d] = max(best[d], longest[here].max())
        items[d] = sorted({*items[d], *(item for w in np.unique(window[here]).tolist() for item in block.items[w])})
    kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    return {"doc_id": batch["doc_id"], "n_words": pa.array(np.diff(first)), "spans": pa.array(spans, kind),
            "longest": pa.array(best), "items": pa.array(items, pa.list_(pa.string()))}


def report(found: DataFrame) -> DataFrame:
    """Counts instead of texts: ``doc_id``, ``n_words``, ``n_hit``, ``n_items``,
    ``items_sha256`` of the comma-joined item ids, and ``contaminated``."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["stop"] - x["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
