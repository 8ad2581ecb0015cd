"""Web page texts, chat texts and quality scores."""

import random
from pathlib import Path

import duckdb
import numpy as np
import pytest

from clickwork.llm import chat_format, html_text, quality
from clickwork.llm.jobs import document_quality
from clickwork.plans import running
from clickwork.session import checkpoint_root

# A made-up page with broken markup.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<div id=menu><a href=/>Home</a><p>menu, text, that, is, long</p></div><div class="cookie-notice">We use cookies</div>
<div class="post"><h1>Title</h1><p><b>One,  two &amp; three&nbsp;four&#33;<br>five<p>Second <a href=x>link</a> here</p>
<ul><li>first<li>second</ul><script>var t = "</p>";</script><!-- no --><form><p>Your name, please</p></form></div>
<section class="comments"><p>Nice, very, nice, indeed, so, good</p></section><footer><p>&copy; us</p></footer></body></html>"""


TEXT = "Title\n\nOne, two & three four! five\n\nSecond link here\n\nfirst\n\nsecond"


def test_article_without_the_rest():
    assert html_text.main_text(PAGE) == TEXT


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("plain  words", "plain words"), ("<p>", ""), ("<div><p>a</div></p><p>b", "a\n\nb"), ("<article><h1>A<p>b</article><p>more, and, more", "A\n\nb"),
    ("<body><nav><p>x<article>never closed</body>", ""), ("<div " * 50, ""), ("<div>" * 5000 + "deep", "deep"), ("&am", "&am"),
])
def test_odd_pages(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("page, text", [
    ('<div class="content has-sidebar"><h2 id="related-work">A</h2><section id="search-algorithms"><p>b</section></div>', "A\n\nb"),
    ('<div class="wide sidebar"><article><h2 class=related>A</h2><p>b</article></div><div class="sidebar-left"><p>c</div>', "A\n\nb"),
    ("<form id=page><main><p>a<form><p>b</form></main></form>", "a"), ("<article><header><h1>A</h1></header><p>b</article>", "A\n\nb"),
    ("<html><head><title>T</title><body><p>a", "a"), ("<head><meta charset=utf-8><p>a", "a"), ("<head><title>T</title>a", "a"),
    ("<article><p class=notice>a<p>b</article>", "b"), ("<article><div><p class=notice>a</div>b</article>", "b"), ("<article><p><span class=ad>a<p>b</article>", "b"),
    ("<article><ul><li class=ad><p>a<li>b</ul><table><tr class=ad><td>c<tr><td>d</table></article>", "b\n\nd"), ("<article><div><aside>a</div><p>b</article>", "b"),
    ("<article><p>a <span class=ad>b <span>c</span> d</span> e<svg/></p><svg><path/></svg>f</article>", "a e\n\nf"),
    ("<article><p>a</p><section class=comments><article><p>b, b, b, b</article></section></article>", "a"),
])
def test_only_what_is_marked_as_a_whole_is_dropped(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("before, after", [
    ("<div><h1>A</h1><p>b</p>", "<p>c</p></div>"), ("<div><div><h1>A</h1></div><div>b</div>", "<div><p>c</div></div>"),
    ("<div><div class=top><h1>A</h1><p>b</div><div><div>", "</div></div><p>c</div>"), ("<table><tr><td><h1>A</h1><p>b<tr><td>", "<tr><td>c</table>"),
])
def test_title_and_short_parts_beside_the_text(before, after):
    long = "long, long text " * 40
    page = f"<body><div><a href=/>Home</a> <a href=/x>More</a></div>{before}<div class=text><p>{long}</p><p>{long}</p></div><p><a href=/y>Next page</a></p>{after}"
    assert html_text.main_text(page) == "\n\n".join(["A", "b", long.strip(), long.strip(), "c"])


def test_pages_as_a_table(spark):
    rows = [(1, "u", PAGE), (2, None, None), (2, "v", "<p>😀</p>")]
    got = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r["page_id"], r["url"] or "", r["n_chars"]) for r in got) == [(1, "u", len(TEXT)), (2, "", 0), (2, "v", 1)]


@pytest.mark.parametrize("rows_per_bucket", [5, 1 << 20])
def test_only_maximal_conversations_stay(spark, monkeypatch, rows_per_bucket):
    monkeypatch.setattr(running.running, "__defaults__", ((), True, rows_per_bucket, None, False))
    monkeypatch.setattr(chat_format, "PART_TURNS", 7)
    r = random.Random(2)
    # Made-up chats: snapshots of the same talks, cut anywhere.
    talks = [[(r.choice(["user", "assistant", None]), r.choice(["a", "b", "", None])) for _ in range(20)] for _ in range(6)]
    chats = {i: r.choice(talks)[:r.randint(1, 20)] for i in range(60)}
    rows = [(i, t, *said) for i, chat in chats.items() for t, said in enumerate(chat)]
    rows += rows[:30] + [(99, None, "user", "no turn number")]
    got = {}
    for row in sorted(chat_format.render(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()):
        got[row["conv_id"]] = got.get(row["conv_id"], "") + row["text"]
    texts = {i: [f"<|im_start|>{a or ''}\n{b or ''}<|im_end|>\n" for a, b in chat] for i, chat in chats.items()}
    texts[99] = ["<|im_start|>user\nno turn number<|im_end|>\n"]
    want = {i: "".join(x) for i, x in texts.items() if not any(y[:len(x)] == x and (len(y) > len(x) or j < i) for j, y in texts.items() if j != i)}
    assert got == want


def test_no_conversations(spark):
    assert chat_format.render(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_quality_of_documents_without_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    features = quality.featurize(docs)
    model = quality.train(features, labels.where("doc_id % 3 != 0"))
    got = {r["doc_id"]: r["good"] for r in quality.score(features, model).collect()}
    known = duckdb.sql(f"SELECT doc_id, quality FROM '{sf001}/labels.parquet' WHERE doc_id % 3 = 0").fetchall()
    assert np.mean([got[i] == bool(q) for i, q in known]) > 0.95


def test_quality_of_odd_rows(spark):
    long = "word " * 300_000
    docs = spark.createDataFrame([(1, None, None, None), (2, "", "s", "en"), (3, "fine text", None, "en"), (3, "again " * 9, "s", None), (None, long, "s", "en")],
                                 "doc_id long, text string, source string, lang string")
    features = quality.featurize(docs.selectExpr("*", "1 AS quality", "2 AS content"))
    for labels in ([], [(3, 1)], [(3, 1), (3, 1), (1, 0), (7, None)]):
        model = quality.train(features, spark.createDataFrame(labels, "doc_id long, quality int"))
        got = [(r["doc_id"], r["score"]) for r in quality.score(features, model).collect()]
        assert len(got) == 5 and all(0 <= s <= 1 for _, s in got) and dict(got)[1] == dict(got)[2] == 0
    assert quality.score(quality.featurize(docs.limit(0)), None).count() == 0


def test_confident_documents_teach_the_other_view(spark):
    """Made-up documents of equal length: those of source c use words that no
    labelled text has, but unlabelled documents of known sources use them too."""
    rows, labels = [], []
    for i in range(400):
        good = i % 2
        old, new = ("calm river" if good else "foul money"), ("warm ocean" if good else "fake loans")
        kind = i % 8 // 2
        text, source = {0: (old, "ab"[good]), 1: (new, "ab"[good]), 2: (new, "ab"[good]), 3: (new, "c")}[kind]
        rows.append((i, f"{text} n{i:03}", source, "en"))
        if kind == 0:
            labels.append((i, good))
    features = quality.featurize(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"))
    model = quality.train(features, spark.createDataFrame(labels, "doc_id long, quality int"))
    got = {r["doc_id"]: r["good"] for r in quality.score(features, model).collect()}
    assert all(got[i] == bool(i % 2) for i in range(400) if i % 8 // 2 == 3)


@pytest.mark.parametrize("tag", ["article", "div"])
def test_elements_named_as_no_part_of_the_article(tag):
    """Made-up pages with and without an article element."""
    text = "<p>" + "The tide tables were printed, bound and sent to every harbour. " * 6 + "</p>"
    left_out = ["post-comments", "user-comments", "ad-slot", "main-nav", "page-footer", "entry-footer"]
    parts = "".join(f'<div class="{name}"><p>Not this, {name}, nor that.</p></div>' for name in left_out)
    page = f'<body class="has-sidebar"><{tag}><h1>Tides</h1>{text}{parts}<section id="related-work"><p>Earlier tables, by hand.</p></section></{tag}></body>'
    found = html_text.main_text(page)
    assert found.startswith("Tides\n\nThe tide tables") and found.endswith("Earlier tables, by hand.") and "Not this" not in found


def test_features_are_stored_once(spark, sf001):
    """Learning and scoring read the same stored rows."""
    stored = lambda: {path.name for path in Path(checkpoint_root(spark)).glob("quality*")}
    before = stored()
    scored = document_quality(spark, sf001).count()
    assert len(stored() - before) == 1
    assert scored == spark.read.parquet(f"{sf001}/documents.parquet").count()
