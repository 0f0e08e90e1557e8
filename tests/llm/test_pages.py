"""Page text, archives and the toxicity model on small made-up rows."""

import base64
import hashlib

import numpy as np
import pytest

from shoplens.llm.page_text import extract_main_text, main_text
from shoplens.llm.toxicity import fit_toxicity, score_toxicity
from shoplens.llm.warc_archive import read_warc, write_warc

LONG = "A long sentence, with commas, and some words. " * 4


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""),
        ("", ""),
        ("<!-- never closed <p>x</p>", ""),
        ("<p>one<p>two &lt;b&gt;\n\n x<br>y", "one\ntwo <b> x y"),
        ("<article><h1>T</h1><p>a &amp;amp; b</p></article><script>var a='</p><p>no';</script>", "T\na &amp; b"),
        (f"<body><nav><a href=/>Home</a></nav><header><h1>Site</h1></header><div id=c><h2>Title</h2><p>{LONG}</p><ul><li>a<li>b</ul></div>"
         f"<div class='reader-comments'><p>{LONG}</p></div><aside>{LONG}</aside><form><p>Sign up, now.</p></form><footer>(c)</footer></body>",
         f"Title\n{LONG.strip()}\na\nb"),
        (f"<div class='cookie-notice'>We use cookies, yes.</div><div class='post has-sidebar'><p>Short.</p><p>{LONG}</p></div>", f"Short.\n{LONG.strip()}"),
    ],
)
def test_main_text(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("wrapper", ["div class='wrapper sidebar-right'", "form id=aspnet", "div class='post comments-open'", "span class=social"])
def test_wrappers_named_after_their_parts(wrapper):
    article = f"<article><h1>Title</h1><p>{LONG}</p></article>"
    thread = f"<div class=comments><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div>"
    page = f"<div class=ad>Buy, now.</div><{wrapper}>{article}<div class=sidebar><p>Other, text.</p></div>{thread}</{wrapper.split()[0]}>"
    assert main_text(page) == main_text(page + thread) == f"Title\n{LONG.strip()}"


def test_adverts_longer_than_the_article():
    assert main_text(f"<div class=ad>{LONG}</div><article><h1>Title</h1><p>Short.</p></article>") == "Title\nShort."


@pytest.mark.parametrize(
    "page, text",
    [
        (f"<div class=lead>{LONG}</div><div class=text>{LONG * 12}</div>", [LONG, LONG * 12]),
        (f"<div><h1>Title</h1><p>Before.</p></div><ul>{f'<li>{LONG}' * 20}</ul>", ["Title", "Before.", *[LONG] * 20]),
        (f"<div><p>{LONG}</p><p>Short.</p></div><div class=code><pre>x = 1</pre></div><div class=more>{f'<p>{LONG}</p>' * 15}</div>", [LONG, "Short.", "x = 1", *[LONG] * 15]),
    ],
)
def test_text_beside_the_largest_box(page, text):
    assert main_text(page).split("\n") == [block.strip() for block in text]


@pytest.mark.parametrize("tag", ["main", "article"])
def test_unnamed_boxes_in_the_article(tag):
    links = "<ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul>"
    page = f"<{tag}><h1>Title</h1>{links}<p>{LONG}</p><div class=x7><p>Buy shoes</p></div><p>Short.</p><p>{LONG}</p><div class=k2>Cheap flights</div>{links}</{tag}>"
    assert main_text(page) == f"Title\n{LONG.strip()}\nShort.\n{LONG.strip()}"


@pytest.mark.parametrize("body", [LONG, "Short, but all there is."])
def test_title_and_lead_before_the_article_and_replies_after_it(body):
    replies = f"<section><h2>3 replies</h2>{f'<p>{LONG}</p>' * 3}</section>"
    whole = ["Title", LONG.strip(), *[body.strip()] * 12]
    article = f"<article>{f'<p>{body}</p>' * 12}</article>"
    for page in (f"<h1>Title</h1><p>{LONG}</p>{article}{replies}", f"<main><h1>Title</h1><p>{LONG}</p>{article}{replies}</main><p>{LONG}</p>"):
        assert main_text(page).split("\n") == whole
    header = f"<header class='entry-header'><h1>Title</h1><p>By A. Writer, on Monday.</p></header><p>{LONG}</p>"
    page = article.replace("<article>", f"<article>{header}")
    assert main_text(f"<header><h1>Site</h1></header><main>{page}{replies}</main>").split("\n") == whole


def test_other_articles_before_the_title():
    cards = f"<div><article><h3>Another</h3><p>{LONG}</p></article></div>"
    assert main_text(f"{cards}<div><h1>Title</h1><p>{LONG * 2}</p></div>").endswith(f"Title\n{(LONG * 2).strip()}")


def test_repeated_pages(spark):
    rows = spark.createDataFrame([(1, "<p>a, b.</p>")] * 3 + [(None, "<p>c, d.</p>")], "page_id long, html string")
    assert sorted((r.id or 0, r.text) for r in extract_main_text(rows).collect()) == [(0, "c, d."), *[(1, "a, b.")] * 3]


def test_broken_pages_end(spark):
    pages = ["<a" * 50_000, '<a "' * 50_000, "<div>" * 50_000 + "deep", "</b>" * 50_000 + "x"]
    rows = spark.createDataFrame([(k, p, "x") for k, p in enumerate(pages)], "page_id long, html string, text string")
    assert {r.id: r.text for r in extract_main_text(rows).collect()} == {0: "", 1: "", 2: "deep", 3: "x"}


def test_archive_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr("shoplens.llm.warc_archive.SHARD_BYTES", 5000)
    texts = [None, "", "é" * 900, "same", "other", "same"] + [f"<p>{k}</p>" * 100 for k in range(30)]
    rows = [(k + 1, None if k == 3 else f"http://x.example/{k} a\r\nX: y", t) for k, t in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    names = []
    for run in ("one", "two"):
        manifest = write_warc(pages.repartition(3), f"file://{scratch}/{run}", most_bytes=1500)
        names.append(sorted((r.name, r.records, r.bytes) for r in manifest.collect()))
    assert names[0] == names[1] and len(names[0]) > 3
    found = {r.id: r for r in read_warc(spark, f"file://{scratch}/one").collect()}
    assert len(found) == len(rows)
    for page, _, text in rows:
        payload, r = (text or "").encode(), found[page]
        first = next(p for p, _, t in rows if (t or "") == (text or ""))
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to, r.payload) == (("response", None, text or "") if first == page else ("revisit", first, None))


def test_archive_keeps_every_payload_of_a_repeated_id(spark, scratch):
    rows = [(1, "same"), (2, "same"), (2, "own"), (2, "other"), (3, "other"), (3, "same"), (3, "third")]
    write_warc(spark.createDataFrame([(k, "http://x.example/", t) for k, t in rows], "page_id long, url string, html string"), f"file://{scratch}/twice")
    found = sorted((r.id, r.payload or "", r.refers_to or 0) for r in read_warc(spark, f"file://{scratch}/twice").collect())
    assert found == [(1, "same", 0), (2, "", 1), (2, "other", 0), (2, "own", 0), (3, "", 1), (3, "", 2), (3, "third", 0)]


def test_shards_span_several_files(spark, scratch, monkeypatch):
    monkeypatch.setattr("shoplens.llm.warc_archive.SHARD_BYTES", 1)
    draw = np.random.Generator(np.random.PCG64(4))
    pages = spark.createDataFrame([(k, "http://x.example/", draw.bytes(300).hex()) for k in range(80)], "page_id long, url string, html string")
    files = write_warc(pages, f"file://{scratch}/files", most_bytes=2000).collect()
    shards = {r.shard for r in files}
    assert len(shards) > 1 and len(files) > 2 * len(shards) and max(r.bytes for r in files) <= 2000


def test_toxicity_on_unseen_spellings(spark):
    draw = np.random.Generator(np.random.PCG64(1))
    word = lambda: "".join(draw.choice(list("abcdefgh"), 5))
    insult = lambda: "zzqx" + "".join(draw.choice(list("ijklmnop"), 3))  # a made-up stem with a new ending each time
    rows = []
    for k in range(1200):
        words = [word() for _ in range(int(draw.integers(5, 80)))]
        if k % 3 == 0:
            words[int(draw.integers(len(words)))] = insult()
        rows.append((k, " ".join(words), int(k % 3 == 0)))
    rows += [(-1, None, None), (-2, "", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, labels = frame.drop("toxic"), frame.drop("text")
    scores = {r.id: r.score for r in score_toxicity(docs, fit_toxicity(docs, labels, usable=labels.doc_id % 4 != 0)).collect()}
    held = [(scores[k] >= 0.5) == bool(toxic) for k, _, toxic in rows if k >= 0 and k % 4 == 0]
    assert np.mean(held) > 0.95 and scores[-1] == scores[-2] < 0.5
    assert score_toxicity(docs, fit_toxicity(docs, labels.limit(0))).filter("score between 0 and 1").count() == len(rows)
