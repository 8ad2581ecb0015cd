"""Byte-level BPE: texts to token ids and back.

The vocabulary is a rank file (base64 of a token's bytes, and its rank, on
each line).  The tokenizers library works on characters, so each byte stands
for one printable character there; encoding runs it over Arrow batches, and
decoding reverses the byte table.  Tokens may end inside a character: offsets
name the character in which a token starts, and text is decoded from the bytes
of the whole document, never token by token.
"""

from __future__ import annotations

import base64
import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickwork.llm.arrow_text import map_text, slices, utf8
from clickwork.llm.chunk_tokenizer import ChunkTokenizer, once_per_process

#: How text is split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file on the driver's disk."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if it is printable and
    no space, else the next free one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


def merges(ranks: dict[bytes, int]) -> list[tuple[bytes, bytes]]:
    """Every way to put a token together from two others, by rank.

    Two ways to make one token can overlap in a text ("an" + "a" and "a" +
    "na"); the order within a rank lets the left one win, as merging by rank
    from the left does.
    """
    out = []
    for token, rank in ranks.items():
        ways = [(rank, not token.startswith(token[k:]), k, token[:k], token[k:]) for k in range(1, len(token))
                if token[:k] in ranks and token[k:] in ranks]
        out += ways
    return [(left, right) for _, _, _, left, right in sorted(out)]


def build_tokenizer(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    """A tokenizer of the tokenizers library that merges as the ranks say."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    shown = byte_characters()
    name = lambda token: "".join(shown[b] for b in token)
    tokenizer = Tokenizer(models.BPE(vocab={name(t): r for t, r in ranks.items()}, merges=[(name(a), name(b)) for a, b in merges(ranks)], ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


def byte_table(ranks: dict[bytes, int]) -> list[bytes]:
    """The bytes of each token id; empty for ids without a token."""
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def character_offsets(text: pa.Array, ids: np.ndarray, first: np.ndarray, table: list[bytes]) -> np.ndarray:
    """The character of its text in which each token starts."""
    data, offsets = utf8(text)
    sizes = np.fromiter(map(len, table), np.int64, len(table))[ids]
    starts = np.cumsum(sizes) - sizes
    characters = np.cumsum((data & 0xC0) != 0x80)
    per_text = np.append(0, characters)[offsets[:-1]]
    return characters[starts] - 1 - np.repeat(per_text, np.diff(first))


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` and ``offsets`` (the character where each token
    starts) of every whole text.  Null and empty texts have no tokens;
    strings of special tokens are ordinary text."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def work(batches):
        tokenizer, table = _loaded(shared.value)
        for batch in slices(batches):
            ids, first = tokenizer.encode(batch["text"])
            places = character_offsets(batch["text"], ids, first, table)
            cut = lambda flat, kind, first=first: pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(flat.astype(np.int32), kind))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], cut(ids, pa.int32()), cut(places, pa.int32())], ["doc_id", "ids", "offsets"])

    return map_text(docs.selectExpr(f"`{id_col}` AS doc_id", f"`{text}` AS text"), work, "doc_id long, ids array<int>, offsets array<int>")


def decode(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``ids``.  Bytes that form no
    character, as in a list of ids that was cut inside one, become U+FFFD; null
    ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(byte_table(ranks))

    def work(batches):
        for batch in batches:
            texts = [b"".join(map(shared.value.__getitem__, ids or ())).decode("utf-8", "replace") for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return map_text(tokens.select("doc_id", "ids"), work, "doc_id long, text string")


def digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode and decode every document and return digests instead of the data:
    ``doc_id``, ``n_tokens``, ``ids_sha256`` over the ids as little-endian
    32-bit integers, and ``decoded_sha256`` over the decoded bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def work(batches):
        tokenizer, table = _loaded(shared.value)
        for batch in slices(batches):
            ids, first = tokenizer.encode(batch["text"])
            raw, ends = ids.astype("<u4").tobytes(), first.tolist()
            pieces = list(map(table.__getitem__, ids.tolist()))
            spans = list(zip(ends[:-1], ends[1:], strict=True))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(np.diff(first)),
                pa.array([hashlib.sha256(raw[4 * a:4 * b]).hexdigest() for a, b in spans], pa.string()),
                pa.array([hashlib.sha256(b"".join(pieces[a:b])).hexdigest() for a, b in spans], pa.string()),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_text(docs.select("doc_id", "text"), work, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _loaded(ranks: dict[bytes, int]) -> tuple[ChunkTokenizer, list[bytes]]:
    table = byte_table(ranks)
    key = zlib.crc32(b"\n".join(table))
    return once_per_process(key, lambda: ChunkTokenizer(build_tokenizer(ranks), "\n")), table
