"""Token ids of Arrow text batches, each distinct chunk encoded once.

A subword tokenizer never merges across the start of a word, so a text can be
cut there and its ids are those of its chunks in turn.  Most chunks of a batch
are repeats: the tokenizers library encodes only those not met before in this
process, and NumPy puts the ids of whole texts together.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from clickwork.llm.arrow_text import utf8

#: Chunks whose ids a process remembers; beyond that it starts anew.
REMEMBERED = 400_000
#: Chunks that the library encodes together as one text, parted by a mark.
JOINED = 64

_ASCII = np.zeros(256, bool)
_ASCII[0x21:0x7F] = True
_LETTER = np.zeros(256, bool)
_LETTER[[b for b in range(128) if chr(b).isalpha()]] = True
_MARKS = _ASCII & ~_LETTER
_MARKS[[b for b in range(128) if chr(b).isdigit()]] = False


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks start: at texts, at a single space or line break between
    two visible characters (and after the break), and at punctuation that
    follows a letter.

    Only characters known to be visible (ASCII and U+00C0 to U+00FF) count, as
    bytes of other characters may spell a rare white space; there the chunk
    just goes on.
    """
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    if len(data) > 2:
        latin = data == 0xC3
        left = _ASCII[data]
        left[1:] |= latin[:-1]
        right = _ASCII[data] | latin
        alone = left[:-2] & right[2:]
        line = (data[1:-1] == 10) & alone
        cut[1:-2] |= (data[1:-1] == 32) & alone | line
        cut[2:-1] |= line
        cut[1:-1] |= _LETTER[data[:-1]] & _MARKS[data[1:]]
    return np.flatnonzero(cut)


class ChunkTokenizer:
    """Encodes text columns with a tokenizer of the tokenizers library.

    ``mark`` is a text that the tokenizer turns into one id, whatever stands
    around it, and that parts the chunks of a joined text.
    """

    def __init__(self, tokenizer, mark: str, fold_case: bool = False) -> None:
        self.tokenizer, self.mark, self.fold_case = tokenizer, mark, fold_case
        (self.mark_id,) = tokenizer.encode(mark, add_special_tokens=False).ids
        self.known: dict[str, bytes] = {}

    def _learn(self, chunks: list[str]) -> None:
        own = self.mark.strip(" ") or self.mark
        joined = [c for c in chunks if own not in c and not c[-1:].isspace()]
        texts = [self.mark.join(joined[k:k + JOINED]) + self.mark for k in range(0, len(joined), JOINED)]
        # A few thousand chunks at a time, as the library's results are large.
        at = 0
        for k in range(0, len(texts), 32):
            found = self.tokenizer.encode_batch_fast(texts[k:k + 32], add_special_tokens=False)
            ids = np.concatenate([np.array(e.ids, np.int32) for e in found])
            stops = np.flatnonzero(ids == self.mark_id).tolist()
            raw, start = ids.tobytes(), 0
            for stop in stops:
                self.known[joined[at]] = raw[4 * start:4 * stop]
                start, at = stop + 1, at + 1
        if at != len(joined):
            raise ValueError(f"the mark {self.mark!r} doesn't part the chunks")
        alone = [c for c in chunks if c not in self.known]
        for k in range(0, len(alone), 1000):
            part = alone[k:k + 1000]
            for chunk, e in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
                self.known[chunk] = np.array(e.ids, np.int32).tobytes()

    def encode(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column in turn, and each text's first id (one more
        entry than texts)."""
        data, offsets = utf8(text)
        if self.fold_case:
            data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        starts = chunk_starts(data, offsets)
        chunks = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data)))
        coded = chunks.dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        parts = list(map(self.known.get, words))
        if new := [k for k, part in enumerate(parts) if part is None]:
            self._learn([words[k] for k in new])
            for k in new:
                parts[k] = self.known[words[k]]
        ids = np.frombuffer(b"".join(parts), np.int32)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        which = coded.indices.to_numpy()
        size = sizes[which]
        ends = np.cumsum(size)
        first = np.append(0, ends)[np.searchsorted(starts, offsets)]
        jump = (np.cumsum(sizes) - sizes)[which] - (ends - size)
        return ids[np.repeat(jump, size) + np.arange(int(size.sum()))], first


_KEPT: dict[int, ChunkTokenizer] = {}


def once_per_process(key: int, make: Callable[[], ChunkTokenizer]) -> ChunkTokenizer:
    """The tokenizer made for ``key`` earlier in this process, or a new one."""
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = make()
    return _KEPT[key]
