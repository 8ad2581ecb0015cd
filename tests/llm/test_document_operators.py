"""Operators on single documents against plain Python versions."""

import hashlib
import os
import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickwork.llm import arrow_text, byte_bpe, decontaminate, exact_dedup, language_id, license_scan, token_files
from clickwork.session import new_work_dir

# Made-up texts: white space of all kinds, characters beyond ASCII, repeats, none at all.
TEXTS = [
    None, "", "  ", "One", "The GNU General Public License, version 2", "cc by cc BY-NC 4.0 cc by", "MIT\nLicense mit license",
    "a b c d e f g h i j k", "A b c d e f g h i j k l m", "x a b c d e f g h i j y a b c d e f g h i j", "short one here",
    "naïve café déjà vu 😀 don't I'll ''s", "banana " * 3000, "\x00\x01 \x01 mark", "line\nbreak\r\n\n  two", "x" * 70_000,
    "<|endoftext|> is text", "İstanbul ǅ ß", "a b c d e f g h i j k",
]
SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 3, t, "en") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def alphanumeric(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_license_places(docs):
    rows = {r["doc_id"]: r for r in license_scan.scan(license_scan.phrase_words(docs).cache()).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words = alphanumeric(text)
        hits = [(k, label) for phrase, label in license_scan.BASE_PHRASES.items() for k in range(len(words))
                if words[k:k + len(phrase.split())] == phrase.split()]
        row = rows[i * 3]
        assert (row["n_words"], row["n_base"]) == (len(words), len(hits))
        assert row["first_word"] == min((k for k, _ in hits), default=None)
        assert row["last_word"] == max((k for k, _ in hits), default=None)
        assert row["base_labels"] == ",".join(sorted({label for _, label in hits}))
        assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1
    assert rows[15]["labels"] == "cc-by,cc-by-nc"


def test_license_texts_without_their_name(spark):
    passages = {label: text for label, _, text in license_scan.LICENSE_TEXTS}
    # Made-up files around real licence passages; two have a changed key phrase or only scattered words.
    files = [(i, f"Some code by Ann\n# {text.upper()}\nmore words") for i, text in enumerate(passages.values())]
    files += [(20, passages["isc"].replace("without fee", "without a fee")), (21, " ".join(sorted(passages["zlib"].split()))),
              (22, passages["zlib"] + " and " + passages["isc"]), (23, "software " * 50_000 + passages["bsd"])]
    rows = spark.createDataFrame(files, "doc_id long, text string")
    got = {r["doc_id"]: r for r in license_scan.scan(license_scan.phrase_words(rows).cache()).collect()}
    for i, label in enumerate(passages):
        assert got[i]["labels"] == label and got[i]["n_base"] == 0 and 0 < got[i]["score"] <= 1, label
    assert [got[i]["labels"] for i in (20, 21, 22, 23)] == ["", "", "isc,zlib", "bsd"]


def overlap(text, items):
    words, hit, found = alphanumeric(text), set(), set()
    for item, other in items:
        other = alphanumeric(other)
        for k in range(max(1, len(other) - 9) if other else 0):
            window = other[k:k + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item))
    return len(words), len(hit), ",".join(sorted(found))


@pytest.mark.parametrize("block_words", [1, 250_000])
def test_benchmark_passages(spark, docs, monkeypatch, block_words):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block_words)
    items = [(10, "q a b c d e f g h i j k"), (9, "MIT license"), (2, None), (3, "!"), (4, "banana " * 12), (5, "break"), (10, "q a b c d e f g h i j k")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_passages(docs, bench)
    got = {r["doc_id"]: r for r in decontaminate.report(found).collect()}
    for i, text in enumerate(TEXTS):
        n_words, n_hit, ids = overlap(text, items)
        row = got[i * 3]
        assert (row["n_words"], row["n_hit"], row["contaminated"]) == (n_words, n_hit, n_hit > 0), text
        assert row["items_sha256"] == hashlib.sha256(ids.encode()).hexdigest()
        assert row["n_items"] == len(ids.split(",")) * bool(ids)
    longest = {r["doc_id"]: r["longest"] for r in found.collect()}
    assert longest[7 * 3] == 11 and longest[9 * 3] == 10 and longest[0] == 0
    clean = {r["doc_id"]: r["text"] for r in decontaminate.remove_contaminated(docs.withColumn("items", F.lit(1)), bench).collect()}
    assert clean == {i: TEXTS[i // 3] for i, r in got.items() if not r["contaminated"]}
    nothing = decontaminate.report(decontaminate.find_passages(docs, bench.limit(0)))
    assert nothing.where("contaminated").count() == 0 and nothing.count() == len(TEXTS)


def test_byte_tokens_equal_merging_by_rank(docs):
    import tiktoken

    ranks = byte_bpe.read_ranks(vocabulary("byte_bpe_multi_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = byte_bpe.encode(docs, ranks).cache()
    rows = {r["doc_id"]: r for r in coded.collect()}
    back = {r["doc_id"]: r["text"] for r in byte_bpe.decode(coded, ranks).collect()}
    short = {r["doc_id"]: r for r in byte_bpe.digests(docs, ranks).collect()}
    for i, text in enumerate(TEXTS):
        text, row = text or "", rows[i * 3]
        ids = plain.encode_ordinary(text)
        assert row["ids"] == ids and back[i * 3] == text
        starts, size = [], 0
        for token in ids:
            starts.append(len(text.encode()[:size + 1].decode(errors="ignore")) if text.encode()[size] & 0xC0 == 0x80 else len(text.encode()[:size].decode()))
            size += len(plain.decode_single_token_bytes(token))
        whole = [k for k, token in enumerate(ids) if plain.decode_single_token_bytes(token)[0] & 0xC0 != 0x80]
        assert [row["offsets"][k] for k in whole] == [starts[k] for k in whole]
        assert short[i * 3]["ids_sha256"] == hashlib.sha256(b"".join(t.to_bytes(4, "little") for t in ids)).hexdigest()
        assert short[i * 3]["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_token_files_round_trip(spark, docs):
    from tokenizers import Tokenizer

    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    path = new_work_dir(spark, "tokens")
    token_files.write_tokens(docs, definition, path)
    rows = {r["doc_id"]: r for r in token_files.summarize(spark, path).collect()}
    start = 0
    for i, text in enumerate(TEXTS):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        row = rows[i * 3]
        assert (row["start"], row["n_tokens"]) == (start, len(ids)), text
        assert row["ids_crc32"] == zlib.crc32(b"".join(t.to_bytes(4, "little") for t in ids))
        start += len(ids)
    assert token_files.read_tokens(spark, path).where("doc_id = 9").first()["ids"] == [*plain.encode("One", add_special_tokens=False).ids, 1]


def test_exact_copies_and_later_deliveries(spark, docs):
    rows, index = exact_dedup.digests(docs), exact_dedup.new_index(spark)
    exact_dedup.append_new(rows, index)
    groups = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault(text or "", []).append(i * 3)
    got = {r["doc_id"]: r for r in exact_dedup.decide(rows, index).collect()}
    for text, ids in groups.items():
        for i in ids:
            assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(ids), len(ids), i == max(ids))
            assert got[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    later = exact_dedup.digests(spark.createDataFrame([(900, "One"), (901, "new"), (902, "new")], "doc_id long, text string"))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5")  # the index keeps its own number
    try:
        exact_dedup.append_new(later, index)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert exact_dedup.bucket_count(spark, index) == int(partitions)
    assert {(r["doc_id"], r["keep_id"]) for r in exact_dedup.decide(later, index).collect()} == {(900, 9), (901, 902), (902, 902)}
    assert spark.table(index).count() == len(groups) + 1
    spark.sql(f"DROP TABLE {index}")


def test_one_delivery_leaves_no_index(spark, docs):
    before = {t.name for t in spark.catalog.listTables()}
    got = exact_dedup.decide_once(docs.withColumn("salt", F.lit(1)).withColumn("keep_id", F.lit(0)))
    assert got.count() == len(TEXTS) and got.where("kept").count() == len({t or "" for t in TEXTS})
    assert {t.name for t in spark.catalog.listTables()} == before
    assert exact_dedup.decide_once(docs.limit(0)).count() == 0


def test_languages_of_unseen_texts(spark):
    # Made-up sentences of two invented languages.
    rows = [(i, f"{a}{b} {b}{a} {a}", lang) for i, (a, b, lang) in enumerate(
        (a, b, lang) for lang, parts in (("aa", ["wok", "tuk", "kow", "kut"]), ("bb", ["leni", "sela", "nile", "éla"])) for a in parts for b in parts)]
    rows += [(100, None, "aa"), (101, "", "bb"), (102, "123 !", "aa"), (103, "wokkow tuk", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    learned = language_id.train(docs.where("doc_id % 4 != 0"))
    got = {r["doc_id"]: r for r in language_id.predict(docs, learned).collect()}
    assert all(got[i]["lang_pred"] == lang and 0 < got[i]["score"] <= 1 for i, _, lang in rows[:32])
    assert [got[i]["lang_pred"] for i in (100, 101, 102, 103)] == ["und", "und", "und", "aa"]
    assert [got[i]["score"] for i in (100, 101, 102)] == [0, 0, 0]
    kept = language_id.keep_known(docs, learned, 0.1)
    assert kept.schema == docs.schema and kept.count() == 33
    assert {r["lang_pred"] for r in language_id.predict(docs, language_id.train(docs.limit(0))).collect()} == {"und"}


def test_work_arrays_are_made_for_a_megabyte_of_text():
    """Work arrays take many times their slice's size in each Python process."""
    texts = ["some words " * 1000] * 500
    parts = [part["text"] for part in arrow_text.slices([pa.RecordBatch.from_pydict({"text": texts})])]
    assert [text for part in parts for text in part.to_pylist()] == texts
    assert max(len(arrow_text.utf8(part)[0]) for part in parts) <= 1 << 20
