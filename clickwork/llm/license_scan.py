"""Licence scans with a positional index of rare words.

Every phrase is stored as postings (word, phrase, place in the phrase).  One
scan over the texts keeps the places of the words that occur in any phrase.
The corpus frequency of those words gives their weight, and each phrase is
looked up by its rarest word: a place of that word in a file, less its place
in the phrase, is where the phrase would have to start.  All its words are
then verified there.

Passages of licence texts are found without their name.  Each is posted under its
RARE words of highest inverse document frequency.  Where two of them stand as far
apart in a file as in the passage, it is a candidate; it counts if its mandatory
key phrase stands whole at its own place.
"""

from __future__ import annotations

import math
import re
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrase and label; their places are the ones counted.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Further key phrases of well-known licences, reported as labels only.
MORE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

#: Passages of licence texts: label, mandatory key phrase and text.
LICENSE_TEXTS = [
    ("isc", "for any purpose with or without fee is hereby granted",
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("zlib", "permission is granted to anyone to use this software for any purpose",
     "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
     "alter it and redistribute it freely, subject to the following restrictions"),
    ("bsl", "any person or organization obtaining a copy of the software",
     "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
     "accompanying documentation covered by this license"),
    ("mit", "to deal in the software without restriction",
     "to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in "
     "the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
     "distribute, sublicense, and/or sell copies of the Software"),
    ("bsd", "redistributions of source code must retain the above copyright notice",
     "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
     "disclaimer."),
    ("apache-2.0", "unless required by applicable law or agreed to in writing",
     "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
     "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
]
#: Words under which a passage is posted.
RARE = 3

#: What parts words, after A-Z became a-z.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _phrases() -> list[tuple[list[str], str, bool]]:
    return [(phrase.split(), label, base) for base, table in ((True, BASE_PHRASES), (False, MORE_PHRASES))
            for phrase, label in table.items()]


def _passages() -> list[tuple[str, list[str], int, list[str]]]:
    """Label, words of the key phrase, its place in the passage, and all words."""
    found = []
    for label, key, text in LICENSE_TEXTS:
        words, key = re.split(SEPARATORS, text.lower().strip('.,:"')), key.split()
        place = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        found.append((label, key, place, words))
    return found


def _license_words() -> list[str]:
    return sorted({word for words, _, _ in _phrases() for word in words} | {word for *_, words in _passages() for word in words})


def phrase_words(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``found``: place and word of each word of the
    text that occurs in any phrase or licence text."""
    known = _license_words()
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    # Only the first and last part can be empty; places count from the first word.
    words = F.array_remove(F.split(lowered, SEPARATORS), "")
    placed = F.transform("words", lambda w, i: F.when(w.isin(known), F.struct(i.cast("long").alias("at"), w.alias("word"))))
    return (docs.select(F.col(id_col).alias("doc_id"), words.alias("words"))
            .select("doc_id", F.size("words").cast("long").alias("n_words"),
                    F.filter(placed, lambda x: x.isNotNull()).alias("found")))


def rarest_words(found: DataFrame) -> dict[str, float]:
    """Inverse document frequency of the licence words over all documents.

    At most one row per licence word reaches the driver.
    """
    rows = (found.select(F.explode(F.array_distinct(F.transform("found", lambda x: x["word"]))).alias("word"))
            .groupBy("word").count())
    total = found.count()
    seen = {r["word"]: r["count"] for r in rows.collect()}
    return {word: math.log((1 + total) / (1 + seen.get(word, 0))) for word in _license_words()}


def _starts(word: str, place: int, among: str = "found") -> Column:
    """Where a phrase would start for each occurrence of its word ``place``."""
    return F.transform(F.filter(among, lambda x: x["word"] == word), lambda x: x["at"] - place)


def _verified(candidates: str, words: list[str], place: int = 0) -> Column:
    """The candidate starts from which all ``words`` stand, the first at ``place``."""
    starts = F.col(candidates)
    for k, word in enumerate(words, place):
        starts = F.array_intersect(starts, _starts(word, k))
    return F.when(F.size(candidates) > 0, starts).otherwise(F.array().cast("array<bigint>"))


def scan(found: DataFrame) -> DataFrame:
    """Licences per document, from a stored result of :func:`phrase_words`.

    ``n_base`` counts the places of all base phrases, ``first_word`` and
    ``last_word`` are the smallest and largest start (null without one),
    ``base_labels`` and ``labels`` are distinct, sorted and comma-joined (empty
    without one).  ``score`` is the weight of the rarest label phrase found
    against the rarest of all.  A null or empty text has no words.
    """
    weight = rarest_words(found)
    value = lambda words: sum(weight[w] for w in words)
    top = max(value(words) for words in [*(p[0] for p in _phrases()), *(p[1] for p in _passages())]) or 1.0
    posted, candidates, hits = set(), [], []

    def add(starts: Column, key: list[str], place: int, label: str, base: bool) -> None:
        name = f"starts_{len(candidates)}"
        candidates.append(starts.alias(name))
        hits.append(F.struct(_verified(name, key, place).alias("starts"), F.lit(label).alias("label"), F.lit(base).alias("base"),
                             F.lit(value(key) / top).alias("weight")))

    for words, label, base in _phrases():
        anchor = max(range(len(words)), key=lambda i: (weight[words[i]], -i))
        posted.add(words[anchor])
        add(_starts(words[anchor], anchor, "rare"), words, 0, label, base)
    for label, key, place, words in _passages():
        rare = sorted({w for w in words if words.count(w) == 1}, key=lambda w: (-weight[w], w))[:RARE]
        posted.update(rare)
        pairs = combinations([_starts(w, words.index(w), "rare") for w in rare], 2)
        add(F.array_distinct(F.flatten(F.array(*[F.array_intersect(a, b) for a, b in pairs]))), key, place, label, False)
    joined = lambda kept: F.array_join(F.array_sort(F.array_distinct(F.transform(kept, lambda h: h["label"]))), ",")
    # One step after the other, so that each list of places is made once.
    rare = F.filter("found", lambda x: x["word"].isin(sorted(posted))).alias("rare")
    some = (found.where(F.size("found") > 0).select("doc_id", "n_words", "found", rare)
            .select("doc_id", "n_words", "found", *candidates)
            .select("doc_id", "n_words", F.filter(F.array(*hits), lambda h: F.size(h["starts"]) > 0).alias("hits"))
            .withColumn("score", F.coalesce(F.array_max(F.transform("hits", lambda h: h["weight"])), F.lit(0.0))))
    base = F.filter("hits", lambda h: h["base"])
    some = some.withColumn("places", F.flatten(F.transform(base, lambda h: h["starts"]))).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"), joined(base).alias("base_labels"), joined(F.col("hits")).alias("labels"), "score")
    none = found.where(F.size("found") == 0).select(
        "doc_id", "n_words", F.lit(0).cast("long").alias("n_base"), F.lit(None).cast("long").alias("first_word"),
        F.lit(None).cast("long").alias("last_word"), F.lit("").alias("base_labels"), F.lit("").alias("labels"), F.lit(0.0).alias("score"))
    return some.unionByName(none)
