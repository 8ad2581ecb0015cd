"""Document quality, learned by co-training two views.

One classifier sees the text's content (its words and the kinds of characters
it is made of), the other its metadata (source, language, length, layout).
Both start from the labelled documents.  In each round, either one labels the
documents that it is sure of for the other, among all that have no label.  Their
scores are calibrated on labelled documents, each judged without its own label,
then combined and given to all documents.

Every document is reduced to numbered features once.  A classifier is a weight
per feature, from how many documents of either class hold it, so learning is a
sum over all documents and only such sums reach the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwork.llm.arrow_text import CASED, hash_words, limit_batches, map_text, slices, utf8
from clickwork.plans.materialize import materialize

#: Labelled documents that scores are calibrated on, at most.
CALIBRATION = 20_000
ROUNDS = 3
#: A view labels the documents whose class it gives at least this probability.
CONFIDENT = 0.95
#: Features below NAMES are hashed words or names; those above, binned numbers.
NAMES, BINS, FEATURES = 1 << 13, 32, (1 << 13) + 512
#: Documents of mixed class that every feature is taken to have been seen in.
PRIOR = 2.0

VIEWS = ("content", "metadata")
_KINDS = np.full(256, 5)
for _kind, _members in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\n", ".,;:'\"()?-")):
    _KINDS[[ord(c) for c in _members]] = _kind
_KINDS[128:] = 0


def _binned(columns: list[np.ndarray]) -> np.ndarray:
    """One feature per column and row, from values of 0 to 1."""
    bins = np.clip(np.column_stack(columns) * BINS, 0, BINS - 1).astype(np.int64)
    return NAMES + np.arange(len(columns)) * BINS + bins


def content_features(text: pa.Array) -> list[np.ndarray]:
    """Distinct words, shares of kinds of characters, word length and repetition."""
    data, offsets = utf8(text)
    size = np.maximum(np.diff(offsets), 1)
    kinds = _KINDS[data]
    words, first = hash_words(text, CASED)
    count = np.maximum(np.diff(first), 1)
    bounds = list(zip(first[:-1].tolist(), first[1:].tolist(), strict=True))
    distinct = np.array([len(np.unique(words[a:b])) for a, b in bounds]) / count
    shares = [np.sqrt(np.diff(np.append(0, np.cumsum(kinds == k))[offsets]) / size) for k in range(6)]
    numbers = _binned([*shares, np.log2(size / count + 1) / 16, distinct, distinct * np.log2(count + 1) / 16])
    names = (words % np.uint64(NAMES)).astype(np.int64)
    return [np.append(np.unique(names[a:b]), own) for (a, b), own in zip(bounds, numbers, strict=True)]


def metadata_features(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Source, language, length and lines; unknown values count as a value."""
    data, offsets = utf8(batch["text"])
    size = np.diff(offsets)
    lines = np.diff(np.append(0, np.cumsum(data == 10))[offsets]) + 1
    numbers = _binned([np.log2(size + 1) / 32, np.log2(lines) / 32, np.log2(size / lines + 1) / 32])
    names = [[zlib.crc32(f"{name}={v}".encode()) % NAMES for v in batch[name].to_pylist()] for name in ("source", "lang")]
    return [np.append(np.unique(pair), own) for pair, own in zip(np.array(names, np.int64).T, numbers, strict=True)]


def featurize(docs: DataFrame) -> DataFrame:
    """``doc_id``, whether the text is ``empty``, and each view's features as
    16-bit numbers."""

    def work(batches):
        for batch in slices(batches):
            found = zip(VIEWS, (content_features(batch["text"]), metadata_features(batch)), strict=True)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "empty": pa.array(np.diff(utf8(batch["text"])[1]) == 0)}
                                             | {view: pa.array([x.astype("<u2").tobytes() for x in rows], pa.binary()) for view, rows in found})

    return map_text(docs.select("doc_id", "text", "source", "lang"), work, "doc_id long, empty boolean, content binary, metadata binary")


def _unpack(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All rows' features, and the row of each."""
    rows = [np.frombuffer(x, "<u2") for x in column.to_pylist()]
    return np.concatenate([np.zeros(0, "<u2"), *rows]).astype(np.int64), np.repeat(np.arange(len(rows)), [len(x) for x in rows])


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method, the intercept
    last.  Columns are log odds already, so they aren't scaled: a column that
    hardly varies says nothing and must not be blown up."""
    z = _with_one(x)
    weights, penalty = np.zeros(z.shape[1]), np.eye(z.shape[1]) * ridge
    for _ in range(50):
        p = sigmoid(z @ weights)
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + penalty, z.T @ (y - p) - ridge * weights)
        weights = weights + step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _log_odds(held: np.ndarray, total: np.ndarray) -> np.ndarray:
    """How much holding a feature speaks for class 1, from the documents of
    class 0 and 1 that hold it and those of each class in all."""
    share = (total + 0.5) / (total + 0.5).sum(0)
    odds = (held + PRIOR * share) / share
    return np.log(odds[1] / odds[0])


def _signals(features: np.ndarray, row: np.ndarray, weights: np.ndarray, rows: int) -> np.ndarray:
    """What a document's features say: its names together, evened out for their
    number, and each binned number."""
    name = features < NAMES
    names = np.bincount(row[name], weights[name], rows) / np.sqrt(np.maximum(np.bincount(row[name], minlength=rows), 1))
    return np.column_stack([names, weights[~name].reshape(rows, -1)])


@dataclass
class View:
    """A classifier over one view: a weight per feature, and its calibration."""

    weights: np.ndarray
    calibration: np.ndarray

    def margin(self, column: pa.Array) -> np.ndarray:
        features, row = _unpack(column)
        return _with_one(_signals(features, row, self.weights[features], len(column))) @ self.calibration


@dataclass
class Model:
    views: list[View]
    combine: np.ndarray

    def margins(self, batch: pa.RecordBatch) -> np.ndarray:
        return np.column_stack([view.margin(batch[name]) for name, view in zip(VIEWS, self.views, strict=True)])


def _classes(quality: np.ndarray, margins: np.ndarray | None) -> Iterator[np.ndarray]:
    """For each view, the class to learn every document as: its label, else
    what the other view is sure of, else -1."""
    for k in range(2):
        if margins is None:
            yield quality
        else:
            other = margins[:, 1 - k]
            sure = np.abs(other) >= np.log(CONFIDENT / (1 - CONFIDENT))
            yield np.where(quality >= 0, quality, np.where(sure, other > 0, -1))


def _count(rows: DataFrame, model: Model | None) -> tuple[np.ndarray, np.ndarray]:
    """Documents of each class that hold a feature, and documents of each class,
    by view: two arrays of fixed size, summed in the tasks first."""

    def work(batches):
        held = np.zeros((2, 2, FEATURES + 1), np.int64)
        for batch in filter(len, batches):
            quality = batch["quality"].to_numpy()
            for k, of in enumerate(_classes(quality, model.margins(batch) if model else None)):
                features, row = _unpack(batch[VIEWS[k]])
                for c in range(2):
                    held[k, c, :FEATURES] += np.bincount(features[of[row] == c], minlength=FEATURES)
                    held[k, c, FEATURES] += (of == c).sum()
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"at": pa.array(at), "n": pa.array(held.ravel()[at])})

    held = np.zeros(2 * 2 * (FEATURES + 1), np.int64)
    for at, n in rows.mapInArrow(work, "at long, n long").groupBy("at").agg(F.sum("n")).collect():
        held[at] = n
    held = held.reshape(2, 2, FEATURES + 1)
    return held[..., :FEATURES], held[..., FEATURES]


def _calibrate(known: pa.Table, held: np.ndarray, total: np.ndarray) -> Model:
    """Weights from counts, and calibrations on labelled documents.  Each of these
    is judged by the counts without itself, so none has to be kept apart."""
    quality = known["quality"].to_numpy().astype(np.int64)
    views, margins = [], []
    for k, name in enumerate(VIEWS):
        parts = []
        # A part at a time, to bound the work arrays on the driver.
        for start in range(0, len(quality), 1000):
            features, row = _unpack(known[name].slice(start, 1000))
            own = (quality[start:start + 1000][row] == np.arange(2)[:, None]).astype(np.int64)
            without = _log_odds(held[k][:, features] - own, total[k][:, None] - own)
            parts.append(_signals(features, row, without, len(quality[start:start + 1000])))
        signals = np.concatenate(parts)
        views.append(View(_log_odds(held[k], total[k][:, None]), fit(signals, quality)))
        margins.append(_with_one(signals) @ views[k].calibration)
    return Model(views, fit(np.column_stack(margins), quality))


def add_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Store :func:`featurize` rows with their ``quality`` from ``labels``
    (doc_id, quality 0 or 1; the larger one counts if they differ), else -1."""
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    # Hashed labels spare sorting the wide rows, which would spill.
    rows = features.join(known.hint("shuffle_hash"), "doc_id", "left")
    return materialize(rows.select(*features.columns, F.coalesce("quality", F.lit(-1)).alias("quality")), "quality")


def train(features: DataFrame, labels: DataFrame) -> Model | None:
    """Learn from :func:`featurize` rows and ``labels``; None without labels."""
    return learn(add_labels(features, labels))


def learn(rows: DataFrame) -> Model | None:
    """Learn from :func:`add_labels` rows; None if none is labelled.

    All documents take part.  Only the calibration uses at most CALIBRATION
    labelled ones, drawn by a hash of their id.
    """
    labelled = rows.where("quality >= 0")
    sample = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(CALIBRATION).toArrow()
    if not len(sample):
        return None
    model = _calibrate(sample, *_count(labelled, None))
    for _ in range(ROUNDS):
        model = _calibrate(sample, *_count(rows, model))
    return model


def score(features: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id``, ``score`` (probability of good quality) and ``good`` (0.5 or
    more) of every :func:`featurize` row.  Null and empty texts score 0; without
    a model nothing is known, and all others score 0.5."""

    def work(batches):
        for batch in filter(len, batches):
            value = sigmoid(_with_one(model.margins(batch)) @ model.combine) if model else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "score": pa.array(np.where(batch["empty"].to_numpy(zero_copy_only=False), 0.0, value))})

    limit_batches(features.sparkSession)
    return features.mapInArrow(work, "doc_id long, score double").withColumn("good", F.col("score") >= 0.5)
