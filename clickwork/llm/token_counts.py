"""Token counts by a compiled subword tokenizer, without making the tokens.

A byte-pair tokenizer is a deterministic transducer over characters: how a text
that has been read so far is cut decides how its continuation is.  A state
knows the places at which a piece that is still open may have begun, the piece
before each, and how many tokens have been counted since.  A transition reads
one character and gives the change of the count.  States and transitions are
compiled when a text first needs them.

No piece goes on after a character with a space mark, so there a text is cut
into chunks.  A chunk leads from any state to the start state of the next one,
and what is left of its state map is a count: the maps of a batch's chunks
compose by a prefix sum, whose differences are the documents' counts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwork.llm.arrow_text import map_text, slices, utf8

SPACE = "▁"
#: States, pairs and chunks that a process remembers; beyond that it forgets
#: those of the kind and starts anew.
STATES, PAIRS, CHUNKS = 250_000, 400_000, 250_000
#: Longer chunks aren't remembered.
SHORT = 64


class State(dict):
    """From each character read so far to the next state and the change of the
    count; missing ones are compiled.

    ``open`` has, longest first, the characters since each place where a piece
    may have begun, the piece that ends there and the tokens since.
    """

    __slots__ = ("transducer", "open")

    def __init__(self, transducer: "Transducer", open_pieces: tuple) -> None:
        self.transducer, self.open = transducer, open_pieces

    def __missing__(self, character: str) -> tuple["State", int]:
        self[character] = found = self.transducer.compile(self, character)
        return found


class Transducer:
    """Counts the tokens of normalized text.

    ``scores`` has the score of every piece that characters merge to; the
    merge with the highest score goes first, and the leftmost of equals.  A
    single character that is no piece counts as its bytes in UTF-8.
    """

    def __init__(self, scores: dict[str, float]) -> None:
        self.scores = scores
        self.begun = {piece[:k] for piece in scores for k in range(1, len(piece))}
        self.merges: dict[str, list[tuple[float, str, str]]] = {}
        # Line ends and tabs that are in no piece part chunks as well.
        alone = "".join(c for c in "\n\r\t" if not any(c in piece for piece in scores))
        if any(SPACE in piece.lstrip(SPACE) for piece in scores):
            self.chunks = re.compile("(?s:.+)")
        else:
            self.chunks = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + (f"|[{alone}]" if alone else ""))
        self.states: dict[tuple, State] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.known: dict[str, int] = {}
        self.start = self.state((("", "", 0),))

    def forget(self) -> None:
        """Bound what is remembered."""
        if len(self.states) > STATES:
            for state in self.states.values():
                state.clear()
            self.states = {}
            self.start = self.state((("", "", 0),))
        if len(self.pairs) > PAIRS:
            self.pairs.clear()
        if len(self.known) > CHUNKS:
            self.known.clear()

    def state(self, open_pieces: tuple) -> State:
        found = self.states.get(open_pieces)
        if found is None:
            found = self.states[open_pieces] = State(self, open_pieces)
        return found

    def merge_order(self, piece: str) -> list[tuple[float, str, str]]:
        """How ``piece`` forms by itself: each merge's score, and the first and
        the last part after it."""
        if piece not in self.merges:
            parts = list(piece)
            order = [(0.0, parts[0], parts[-1])]
            while True:
                best = max(((self.scores[a + b], -k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores), default=None)
                if best is None:
                    break
                k = -best[1]
                parts[k:k + 2] = [parts[k] + parts[k + 1]]
                order.append((best[0], parts[0], parts[-1]))
            # A piece that other merges get ahead of never forms.
            self.merges[piece] = order if len(parts) == 1 else []
        return self.merges[piece]

    def fits(self, left: str, right: str) -> bool:
        """Whether two pieces stay apart when they stand side by side."""
        found = self.pairs.get((left, right))
        if found is None:
            found = self.pairs[left, right] = self.stay_apart(left, right)
        return found

    def stay_apart(self, left: str, right: str) -> bool:
        a, b = self.merge_order(left) if left else [(0.0, "", "")], self.merge_order(right)
        if not b:
            return False
        i = j = 0
        none = float("-inf")
        while True:
            of_a = a[i + 1][0] if i + 1 < len(a) else none
            of_b = b[j + 1][0] if j + 1 < len(b) else none
            across = self.scores.get(a[i][2] + b[j][1], none) if left else none
            if across > of_a and across >= of_b and across > none:
                return False
            if of_a == of_b == none:
                return True
            if of_a >= of_b:
                i += 1
            else:
                j += 1

    def compile(self, state: State, character: str) -> tuple[State, int]:
        """The transition of ``character``: just one of the pieces that can end
        with it fits the piece before it."""
        for begun, before, since in state.open:
            piece = begun + character
            if (piece in self.scores or not begun) and self.fits(before, piece):
                break
        else:
            raise ValueError(f"no piece ends with {character!r}")
        change = (1 if piece in self.scores else len(character.encode("utf-8", "surrogatepass"))) - since
        still = [(b + character, before, since + change) for b, before, since in state.open if b + character in self.begun]
        return self.state((*still, ("", piece, 0))), change

    def count_chunk(self, chunk: str) -> int:
        state, total = self.start, 0
        for character in chunk:
            state, change = state[character]
            total += change
        return total

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        self.forget()
        known, counts, ends = self.known, [], [0]
        for text in texts:
            for chunk in self.chunks.findall(text):
                n = known.get(chunk)
                if n is None:
                    n = self.count_chunk(chunk)
                    if len(chunk) <= SHORT:
                        known[chunk] = n
                counts.append(n)
            ends.append(len(counts))
        return np.diff(np.append(0, np.cumsum(np.array(counts, np.int64)))[ends])


_KEPT: dict[int, tuple[Callable, Transducer]] = {}


def _compiled(model: bytes) -> tuple[Callable, Transducer]:
    """The model's text normalizer and its transducer, once per process."""
    key = zlib.crc32(model)
    if key not in _KEPT:
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        ids = [k for k in range(library.get_piece_size()) if not (library.is_control(k) or library.is_unknown(k) or library.is_byte(k))]
        _KEPT[key] = library.normalize, Transducer({library.id_to_piece(k): library.get_score(k) for k in ids})
    return _KEPT[key]


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more
    than ``limit`` tokens) of every whole text.

    ``model`` is a sentencepiece model of byte-pair pieces with byte fallback.
    Null and empty texts have no tokens; names of control pieces in a text are
    ordinary characters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches):
        normalize, transducer = _compiled(shared.value)
        for batch in slices(batches):
            counts = transducer.count([normalize(text) for text in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(utf8(batch["text"])[1])), pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"])

    rows = map_text(docs.select("doc_id", "text"), work, "doc_id long, n_bytes long, n_tokens long")
    return rows.withColumn("over_limit", F.col("n_tokens") > limit)
