"""How quality filters interact: what each removes in every order of the rest.

A document that fails some of the five filters survives exactly those subsets
of filters that leave them out.  The 32 subsets are the bits of one word, the
document's survival word, so a table's survivors under all subsets are the
number of words with each bit set.  Carry-save adders count all 32 bits at
once: three words become one of sums and one of carries, which counts twice.
Only these counts, per part of the corpus, leave the tasks; the figures of all
120 orders of the filters follow from them.

The filters:

====== =======================================================
``A``  fewer than 50 words
``B``  less than 65 % of the words differ
``C``  more than 5 % of the characters are capitals A-Z
``D``  holds one of ``# $ % & * |``
``E``  equal to the text of a document with a smaller id
====== =======================================================
"""

from __future__ import annotations

from hashlib import blake2b
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwork.llm.arrow_text import CASED, hash_words, map_text, slices, utf8
from clickwork.llm.groups import salted
from clickwork.plans.materialize import materialize

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS, MARKS = 50, 65, 5, b"#$%&*|"

_SUBSET = np.arange(SUBSETS)
#: Per set of failed filters, the word of the subsets that the document survives.
SURVIVAL = np.array([sum(1 << int(s) for s in _SUBSET[_SUBSET & failed == 0]) for failed in range(SUBSETS)], np.uint32)


def text_failures(text: pa.Array) -> np.ndarray:
    """Which of the filters A to D each text fails, as bits in that order."""
    data, offsets = utf8(text)

    def count(which: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(which))[offsets])

    hashes, first = hash_words(text, CASED)
    words, owner = np.diff(first), np.repeat(np.arange(len(text)), np.diff(first))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[:len(owner)]
    distinct = np.bincount(owner[new], minlength=len(text))
    capitals, characters = count((data >= 65) & (data <= 90)), count(data & 0xC0 != 0x80)
    fails = [words < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT * words, 100 * capitals > MOST_CAPITALS * characters,
             count(np.isin(data, list(MARKS))) > 0]
    return sum(fail.astype(np.int32) << k for k, fail in enumerate(fails))


def failures(docs: DataFrame, part: str = "source") -> DataFrame:
    """``doc_id``, ``part`` and ``fails`` (a bit per failed filter) of every row.

    A null text is an empty one, a null part the empty name.  Filter E looks at
    the whole table; a row without an id has no smaller one before it, and of
    rows that repeat an id with its text none is a copy of the others.
    """

    def work(batches):
        for batch in slices(batches):
            digests = [blake2b(t.encode("utf-8", "surrogatepass"), digest_size=16).digest() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], pa.array(digests, pa.binary()), pa.array(text_failures(batch["text"]), pa.int32())],
                                             ["doc_id", "part", "digest", "fails"])

    source = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text")
    rows = materialize(map_text(source, work, "doc_id long, part string, digest binary, fails int"), "failed-filters")
    # A text's copies are gone through in parts, so that no task gets them all.
    first = salted(rows).groupBy("digest", "salt").agg(F.min("doc_id").alias("doc_id")).groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    copy = F.col("original").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first.withColumn("original", F.lit(True)), ["digest", "doc_id"], "left").select(
        "doc_id", "part", (F.col("fails") + F.when(copy, 16).otherwise(0)).alias("fails"))


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set."""
    total, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            n = len(words) // 3
            a, b, c = words[:n], words[n:2 * n], words[2 * n:3 * n]
            carries.append(a & b | (a ^ b) & c)
            words = np.concatenate([a ^ b ^ c, words[3 * n:]])
        total += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & np.uint32(1)).sum(0, np.int64)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return total


def survivors(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """Per ``part`` and ``subset`` of the filters: how many documents survive it
    (``n``), and how many of them are labelled ``good`` and ``toxic``.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; a repeated id counts
    as labelled if one of its rows is.
    """

    def work(batches):
        for batch in batches:
            words = SURVIVAL[batch["fails"].to_numpy()]
            good, toxic = (batch[c].to_numpy(zero_copy_only=False) for c in ("good", "toxic"))
            parts = batch["part"].dictionary_encode()
            names, which = parts.dictionary.to_pylist(), parts.indices.to_numpy()
            order = np.argsort(which, kind="stable")
            ends = np.cumsum(np.bincount(which, minlength=len(names)))
            for name, rows in zip(names, np.split(order, ends[:-1])):
                counts = [bit_counts(words[rows]), bit_counts(words[rows[good[rows]]]), bit_counts(words[rows[toxic[rows]]])]
                yield pa.RecordBatch.from_arrays([pa.array([name] * SUBSETS, pa.string()), pa.array(_SUBSET, pa.int32()), *map(pa.array, counts)],
                                                 ["part", "subset", "n", "good", "toxic"])

    marks = labels.groupBy("doc_id").agg(*[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    known = failed.join(marks, "doc_id", "left").select("part", "fails", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
    counts = known.mapInArrow(work, "part string, subset int, n long, good long, toxic long")
    return counts.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])


def audit(counts: DataFrame) -> DataFrame:
    """The figures of every order of the filters, from :func:`survivors`.

    Per ``part``, ``filter_order`` and ``step``, whose filter is the letter at
    that place: documents ``kept`` after the step and ``removed`` by it;
    ``redundant``, which fail it but were removed before; ``unique_fails``,
    which fail nothing else; ``good_lost`` and ``toxic_lost``, labelled ones
    removed here; ``shapley``, what the filter removes summed over all orders.
    """
    orders = ["".join(order) for order in permutations(FILTERS)]
    bits = np.array([[1 << FILTERS.index(letter) for letter in order] for order in orders])
    after = np.cumsum(bits, 1).ravel()
    bits = bits.ravel()
    before, steps = after - bits, np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(orders))
    names = np.repeat(orders, len(FILTERS)).tolist()

    def work(batches):
        for batch in batches:
            for row in batch.to_pylist():
                n, good, toxic = np.array([[x["n"], x["good"], x["toxic"]] for x in row["counts"]]).T
                removed, everything = n[before] - n[after], SUBSETS - 1
                in_all = np.bincount(bits, removed).astype(np.int64)[bits]
                figures = [n[after], removed, n[0] - n[bits] - removed, n[everything - bits] - n[everything], good[before] - good[after], toxic[before] - toxic[after], in_all]
                yield pa.RecordBatch.from_arrays([pa.array([row["part"]] * len(names), pa.string()), pa.array(names), pa.array(steps), *map(pa.array, figures)], columns)

    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    whole = counts.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("subset", "n", "good", "toxic"))).alias("counts"))
    return whole.mapInArrow(work, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in columns[3:]))
