"""The corpus pipeline on made-up documents."""

import base64
import random

import duckdb

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    words = "the quick brown fox jumps over a lazy dog while seven wizards quietly mix potions in old copper pots near rivers".split()
    text = " ".join(words * 1 + [w[::-1] for w in words])
    rows = [
        (1, text, "en"), (2, text, "en"), (3, text + " extra", None), (4, None, "en"), (5, "123 ... !", "en"), (6, "", None),
        (7, "Something else: " + "one two three four five six seven eight nine ten", "en"), (8, "short but fine", "en"),
    ]
    # Columns of their own, named like those that operators use.
    docs = spark.createDataFrame([(i, t, g, "src", len(t or ""), "x", 1) for i, t, g in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, items string, n int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, "one two three four five six seven eight nine ten")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        left.append(sorted(r["doc_id"] for r in docs.collect()))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "items", "n"]
    assert left == [[1, 2, 3, 7, 8], [2, 3, 7, 8], [2, 7, 8], [2, 8]]
    assert sorted(r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == [2, 8]


def test_only_known_languages_stay(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    r = random.Random(5)
    # Made-up texts without a language: encoded bytes, and words in letters that no document has.
    texts = [base64.b64encode(r.randbytes(r.randint(60, 3000))).decode() for _ in range(50)]
    texts += [" ".join("".join(chr(r.randint(*of)) for _ in range(r.randint(2, 9))) for _ in range(r.randint(1, 99))) for of in ((0x430, 0x44f), (0x3b1, 0x3c9), (0x4e00, 0x9000)) for _ in range(50)]
    more = spark.createDataFrame([(-1 - i, text, None, None, len(text)) for i, text in enumerate(texts)], docs.schema)
    kept = [r["doc_id"] for r in corpus_pipeline.known_languages(spark, docs.unionByName(more), "").select("doc_id").collect()]
    lettered = duckdb.sql(f"SELECT count(*) FROM '{sf001}/documents.parquet' WHERE regexp_matches(text, '\\pL')").fetchall()[0][0]
    assert sum(i >= 0 for i in kept) == lettered
    assert sum(i < 0 for i in kept) <= 2
