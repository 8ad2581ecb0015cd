"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is
bound into one vector by permuting (here: rotating) the letters' vectors by
their place and multiplying them.  The sum of a text's run vectors is its
profile; the sum over the texts of a language is that language's prototype,
and a text belongs to the prototype with the highest cosine.  Sums add up over
batches and tasks, so all training texts take part.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwork.llm.arrow_text import map_text, slices

#: Cosines of unrelated texts are random, with a standard deviation of one by
#: the root of this: 0.0055.
DIMENSIONS = 32768
#: Dimensions of a profile that are summed up in one row.
PART = 512
#: Letters are told apart by 6 bits of a hash of their lower case; 0 is what
#: stands between words.
SYMBOLS = 64
UNKNOWN = "und"
#: Run vectors made at once.
BLOCK = 128
#: Texts with fewer different runs have lower cosines, whatever their language.
FEW_RUNS = 20


@lru_cache(1)
def _symbols() -> np.ndarray:
    """The symbol of every character: 0 unless it is a letter."""
    out = np.zeros(0x110000, np.uint8)
    # a-z have symbols of their own; the others share the rest.
    for code in range(0x110000):
        if (letter := chr(code)).isalpha():
            low = ord(letter.lower()[0])
            out[code] = low - 96 if 97 <= low <= 122 else 27 + low * 2654435761 % 2**32 % (SYMBOLS - 27)
    return out


@lru_cache(1)
def _letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters' vectors at each of the three places of a run."""
    letters = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (SYMBOLS, DIMENSIONS))
    return np.roll(letters, 2, 1), np.roll(letters, 1, 1), letters


def run_vectors(runs: np.ndarray) -> np.ndarray:
    """The bound vector of each run of three symbols (as one number)."""
    first, second, third = _letter_vectors()
    out = first[runs >> 12]
    out *= second[runs >> 6 & 63]
    out *= third[runs & 63]
    return out


def count_runs(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Letter runs per text: the text, the run and how often it occurs, and
    each text's number of letters."""
    texts = text.to_pylist()
    codes = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le", "replace"), np.uint32)
    symbols = _symbols()[codes].astype(np.int32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) + 1 for t in texts])
    del codes
    letters = np.bincount(owner, symbols[1:] > 0, len(texts)) if len(texts) else np.zeros(0)
    # White space, digits and marks between two words count as one gap.
    kept = np.append(True, (symbols[1:] > 0) | (symbols[:-1] > 0))
    symbols, owner = symbols[kept], np.append(owner[:1], owner)[kept]
    middle = np.flatnonzero(symbols[1:-1]) + 1
    runs = symbols[middle - 1] << 12 | symbols[middle] << 6 | symbols[middle + 1]
    # Batches have at most 4,096 texts, so text and run fit into 30 bits.
    keys = np.sort(owner[middle] << 18 | runs)
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[at] >> 18, keys[at] & (1 << 18) - 1, np.diff(np.append(at, len(keys))), letters


def train(docs: DataFrame) -> dict[str, np.ndarray]:
    """Prototypes of the values of ``lang``, from all rows of ``docs`` (text,
    lang) where both are known.  One vector per task and language is shuffled,
    and one per language reaches the driver."""

    def work(batches):
        weights: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            owner, runs, count, letters = count_runs(batch["text"])
            names, lang = np.unique(np.array(batch["lang"].to_pylist(), object).astype(str), return_inverse=True)
            # Every text has the same weight, whatever its length.
            share = count / letters[owner]
            for k, name in enumerate(names.tolist()):
                of = lang[owner] == k
                total = weights.setdefault(name, np.zeros(SYMBOLS**3, np.float32))
                total += np.bincount(runs[of], share[of], SYMBOLS**3)
        for name, weight in weights.items():
            known = np.flatnonzero(weight)
            total = np.zeros(DIMENSIONS)
            for k in range(0, len(known), BLOCK):
                total += weight[known[k:k + BLOCK]] @ run_vectors(known[k:k + BLOCK])
            parts = total.reshape(-1, PART)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(parts), pa.string()), "part": pa.array(range(len(parts)), pa.int32()), "total": pa.array(parts.tolist(), pa.list_(pa.float64()))})

    rows = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    parts = map_text(rows, work, "lang string, part int, total array<double>")
    total = F.array(*[F.sum(F.col("total")[k]) for k in range(PART)])
    found: dict[str, np.ndarray] = {}
    for r in parts.groupBy("lang", "part").agg(total.alias("total")).collect():
        found.setdefault(r["lang"], np.zeros((DIMENSIONS // PART, PART)))[r["part"]] = r["total"]
    return {k: v.ravel() / np.linalg.norm(v) for k, v in sorted(found.items()) if v.any()}


class Classifier:
    """The language of texts by learned prototypes.

    A profile's product with a prototype is the sum of its runs' products, so
    each run is multiplied once.  Run vectors are all but orthogonal, so a
    profile is as long as the counts of its runs say.
    """

    def __init__(self, prototypes: dict[str, np.ndarray]) -> None:
        self.names = list(prototypes)
        self.prototypes = np.array(list(prototypes.values()), np.float32)
        self.place = np.full(SYMBOLS**3, -1, np.int32)  # of each run in products
        self.products = np.zeros((0, len(self.names)), np.float32)

    def __call__(self, text: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The language of each text, its cosine with the prototype, and the
        text's number of different runs."""
        owner, runs, count, letters = count_runs(text)
        if not self.names:
            return [UNKNOWN] * len(text), np.zeros(len(text)), np.bincount(owner, minlength=len(text))
        new = np.unique(runs[self.place[runs] < 0])
        self.place[new] = np.arange(len(self.products), len(self.products) + len(new))
        self.products = np.concatenate([self.products, *(run_vectors(new[k:k + BLOCK]) @ self.prototypes.T for k in range(0, len(new), BLOCK))])
        size = np.sqrt(DIMENSIONS * np.bincount(owner, count.astype(np.float64)**2, len(text))).clip(1)
        best, likeness = np.zeros(len(text), np.int64), np.full(len(text), -np.inf)
        for k in range(len(self.names)):
            cosine = np.bincount(owner, count * self.products[self.place[runs], k], len(text)) / size
            best[cosine > likeness] = k
            likeness = np.maximum(likeness, cosine)
        some = letters > 0
        return [self.names[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), some.tolist(), strict=True)], np.where(some, likeness.clip(0, 1), 0.0), np.bincount(owner, minlength=len(text))


def predict(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (cosine, 0 to 1) per document.
    Texts that are null or hold no letter, and all texts where nothing was
    learned, are ``und`` with score 0."""

    def work(batches):
        classify = Classifier(prototypes)
        for batch in slices(batches):
            lang, score, _ = classify(batch["text"])
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "lang_pred": pa.array(lang, pa.string()), "score": pa.array(score)})

    return map_text(docs.select("doc_id", "text"), work, "doc_id long, lang_pred string, score double")


def keep_known(docs: DataFrame, prototypes: dict[str, np.ndarray], least: float, least_few: float | None = None) -> DataFrame:
    """The rows of ``docs`` whose text is in a learned language: not ``und``,
    with a cosine of at least ``least``, or ``least_few`` if it has fewer than
    FEW_RUNS different runs."""

    def work(batches):
        classify = Classifier(prototypes)
        for batch in slices(batches):
            lang, score, runs = classify(batch["text"])
            enough = score >= np.where(runs < FEW_RUNS, least if least_few is None else least_few, least)
            yield batch.filter(pa.array((np.array(lang, object) != UNKNOWN) & enough))

    return map_text(docs, work, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in five, by its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0
