"""Periodic runs, token counts and the filter audit against plain versions.

All texts are made up for these tests."""

import os
import random
import re
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest

from clickwork.llm import filter_audit, periodic_runs, token_counts

WORD = re.compile("[^ \t-\r]+")


def plain_runs(words):
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j - i >= p:
                found.setdefault((i, j + p), p)
            i = j + 1
    return sorted((a, b, p) for (a, b), p in found.items())


def repetitive(r):
    """A sequence of few letters, with repeats inside of repeats."""
    words = [r.randrange(3)]
    while len(words) < r.choice([1, 12, 60, 250]):
        again = words[-r.randrange(1, len(words) + 1):] if r.random() < 0.6 else [r.randrange(4)]
        words += again * r.choice([1, 1, 2, 3])
    return words[:400]


def test_runs_of_repetitive_sequences():
    r, letters = random.Random(3), np.random.default_rng(1).integers(1, 1 << 63, 4).astype(np.uint64)
    fibonacci, longer = [0], [0, 1]
    while len(longer) < 400:
        fibonacci, longer = longer, longer + fibonacci
    thue_morse = [bin(k).count("1") % 2 for k in range(512)]
    joined = [0, 1, 0] * 20 + [1, 0, 0] * 20  # two regions of one period, out of step
    for words in [longer, thue_morse, joined, [1] * 300, *(repetitive(r) for _ in range(400))]:
        assert [tuple(x) for x in periodic_runs.find_runs(letters[words]).tolist()] == plain_runs(words)
    assert not len(periodic_runs.find_runs(letters[:0]))


@pytest.fixture(scope="module")
def texts():
    r = random.Random(8)
    vocabulary = ["one", "One", "two", "thé", "x$", "A-B", "　", "%", "end.\n", "日本"]
    out = [None, "", " \n\t ", "word", "a " * 30, "\x0b".join(["x y"] * 9), "UP " * 60, "one two three " * 5000]
    out += [" ".join(r.choice(vocabulary) for _ in range(r.choice([3, 49, 50, 80]))) for _ in range(80)]
    out += [" ".join(f"w{r.randrange(10**6)}" for _ in range(60)) for _ in range(30)]
    out += [" ".join(vocabulary[k % 10] for k in repetitive(r)) for _ in range(40)]
    return out + out[3:60]


def documents(spark, texts):
    rows = [(3 * k + 1, t, [None, "web", "", "books"][k % 4], "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, digest string").repartition(5)


def test_runs_and_collapsed_texts(spark, texts):
    got = {r["doc_id"]: r for r in periodic_runs.longest_runs(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        words, row = WORD.findall(text or ""), got[3 * k + 1]
        if len(words) > 1000:  # one run of three words a period
            assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (1, 0, 15000, 3, 5_000_000)
            assert row["collapsed"] == "one two three"
            continue
        runs = [(a, b - a, p) for a, b, p in plain_runs(words) if b - a >= 12]
        dropped = {i for a, n, p in runs for i in range(a + p, a + n)}
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=None)
        assert row["n_runs"] == len(runs) and row["collapsed"] == kept
        assert (row["start"], row["length"], row["period"]) == (best or (None,) * 3)
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if best else None)
        assert row["runs_sha256"] == sha256("".join(f"{a},{n},{p}\n" for a, n, p in sorted(runs, key=lambda x: (x[0], x[2]))).encode()).hexdigest()
        assert row["collapsed_sha256"] == sha256(kept.encode()).hexdigest()


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_token_counts_equal_the_library(spark, texts, model):
    import sentencepiece

    library, r = sentencepiece.SentencePieceProcessor(model_proto=model), random.Random(2)
    pieces = [library.id_to_piece(k) for k in range(300, 32000)]
    more = ["<s></s><unk> <0x0A>", "▁▁ ▁a", "é" * 5000, "ab" * 40000, "\x00﻿"]
    more += ["".join(r.choice(pieces) for _ in range(20)).replace("▁", " ") for _ in range(800)]
    more += ["".join(chr(r.choice([32, r.randrange(33, 127), r.randrange(0xA0, 0x3000), r.randrange(0x1F300, 0x1F700)])) for _ in range(40)) for _ in range(800)]
    rows = [*texts, *more]
    got = {r["doc_id"]: r for r in token_counts.count_tokens(documents(spark, rows), model).collect()}
    for k, ids in enumerate(library.encode([t or "" for t in rows])):
        row = got[3 * k + 1]
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len((rows[k] or "").encode()), len(ids), len(ids) > 4096)


def test_forgetting_changes_no_count(monkeypatch, texts, model):
    normalize, transducer = token_counts._compiled(model)
    lines = [normalize(t or "") for t in texts]
    want = transducer.count(lines).tolist()
    monkeypatch.setattr(token_counts, "STATES", 3)
    monkeypatch.setattr(token_counts, "CHUNKS", 3)
    monkeypatch.setattr(token_counts, "PAIRS", 3)
    assert [n for line in lines for n in transducer.count([line]).tolist()] == want


def plain_audit(rows, labels):
    """Every order of the filters, applied one after the other."""
    seen, fails = {}, []
    for doc_id, text, _ in sorted(rows):
        text = text or ""
        words = WORD.findall(text)
        found = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": text in seen}
        seen.setdefault(text, doc_id)
        fails.append({k for k, v in found.items() if v})
    out = {}
    for part in {source or "" for _, _, source in rows}:
        mine = [(f, labels.get(d, (0, 0))) for f, (d, _, source) in zip(fails, sorted(rows)) if (source or "") == part]
        removed_in_all = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left, gone = mine, []
            for step, letter in enumerate(order, 1):
                now = [x for x in left if letter in x[0]]
                left = [x for x in left if letter not in x[0]]
                removed_in_all[letter] += len(now)
                out[part, "".join(order), step] = [len(left), len(now), sum(letter in f for f, _ in gone), sum(f == {letter} for f, _ in mine),
                                                   sum(q == 1 for _, (q, _) in now), sum(t == 1 for _, (_, t) in now), letter]
                gone += now
        for key, value in out.items():
            if key[0] == part:
                value[6] = removed_in_all[value[6]]
    return {k: tuple(v) for k, v in out.items()}


def test_filter_audit_equals_applying_every_order(spark, texts):
    docs = documents(spark, texts)
    labels = {3 * k + 1: (k % 3 % 2, None if k % 5 == 0 else k % 2) for k in range(0, len(texts), 2)}
    table = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(10**9, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = filter_audit.audit(filter_audit.survivors(filter_audit.failures(docs), table)).collect()
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in rows}
    assert len(rows) == 3 * 600 and got == plain_audit([(r["doc_id"], r["text"], r["source"]) for r in docs.collect()], labels)


def test_bit_counts():
    words = np.random.default_rng(4).integers(0, 1 << 32, 1001).astype(np.uint32)
    for n in (0, 1, 2, 3, 1000, 1001):
        assert filter_audit.bit_counts(words[:n]).tolist() == [sum(int(w) >> k & 1 for w in words[:n]) for k in range(32)]


def test_no_documents(spark, model):
    none, labels = documents(spark, []), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert not periodic_runs.longest_runs(none).collect() and not token_counts.count_tokens(none, model).collect()
    assert not filter_audit.audit(filter_audit.survivors(filter_audit.failures(none), labels)).collect()
