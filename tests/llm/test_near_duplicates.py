"""Near-duplicate components against comparing all pairs."""

import random

import pytest

from clickwork.llm import groups, ngram_join


def brute_components(rows, width, percent):
    sets = {}
    for i, text in rows:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = [w for w in low.replace("\n", " ").replace("\t", " ").split(" ") if w]
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    best = {i: i for i in sets}

    def top(i):
        while best[i] != i:
            i = best[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for k, a in enumerate(ids):
        for b in ids[:k]:
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                best[y] = x
    return {i: (len(sets[i]), top(i)) for i in sets}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies with a few changed words, of several degrees, that
    share a first line with unrelated ones; repeats; short and blank texts."""
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(4))
    line = " ".join(word() for _ in range(12))
    texts = [None, "", " \t\n ", "one", "ONE", "one two", "one two three four five", "one two three four five six"]
    for _ in range(12):
        base = [word() for _ in range(r.choice([5, 8, 30, 60, 150]))]
        for _ in range(r.choice([1, 4, 30])):
            copy = list(base)
            for _ in range(r.choice([0, 0, 1, 2, 3, 6])):
                copy[r.randrange(len(copy))] = word()
            texts.append(line + "\n" + " ".join(copy))
    texts += [line + " " + word() for _ in range(40)] + ["again and again " * 50] * 60
    r.shuffle(texts)
    return [(7 * i + 3, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("width, percent, common_from", [(4, 85, 32), (5, 80, 5), (1, 50, 1000)])
def test_components_equal_all_pairs(spark, rows, monkeypatch, width, percent, common_from):
    monkeypatch.setattr(ngram_join, "COMMON_FROM", common_from)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicates(docs, width, percent).collect()}
    assert got == brute_components(rows, width, percent)


def test_no_documents(spark):
    assert ngram_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_connected_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40, 80)] + [(5, k) for k in range(100, 130)] + [(129, 3), (7, 7), (9, 8), (8, 9)]
    got = {r["node"]: r["component"] for r in groups.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {k: 40 for k in range(41, 81)} | {k: 3 for k in [5, *range(100, 130)]} | {9: 8}
    assert got == want
