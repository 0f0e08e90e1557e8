"""Operators on texts against brute-force versions, on small made-up rows with odd ones among them."""

import collections
import functools
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import near_duplicates, passage_repeats, vector_duplicates
from shoplens.llm.chat_format import escape, format_chats, read_learned, read_turns, unescape
from shoplens.llm.length_batches import batch_by_length, best_lengths
from shoplens.llm.line_quality import rate_documents
from shoplens.llm.near_duplicates import choose_bands, near_duplicate_classes
from shoplens.llm.passage_repeats import remove_repeated_passages
from shoplens.llm.source_mixing import mix_sources
from shoplens.llm.vector_duplicates import vector_duplicate_classes

SCHEMA = "doc_id long, text string, source string, id string, row int"  # the last two clash with inner names


def _corpus():
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 5)))
    passage = " ".join(word() for _ in range(20))
    base = [word() for _ in range(60)]
    texts = [None, "", " \n\t", "one", "one", "a b c", "a b c d", " ".join(base), " ".join(base), "  ".join(base)]
    for _ in range(30):  # near copies
        copy = list(base)
        copy[draw.randrange(60)] = word()
        texts.append(" ".join(copy))
    for _ in range(15):
        texts.append(f"{' '.join(word() for _ in range(draw.randint(3, 40)))}\n{passage}\n{word()} {word()}")
    texts.append("ha " * 3000)
    texts.append(" ".join(word() for _ in range(20_000)))
    return [(7 * k, text, f"s{k % 2}", "x", 1) for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _words(text):
    return (text or "").encode().split()


@pytest.mark.parametrize("bin_windows", [4_000_000, 3])
def test_repeated_passages(docs, rows, bin_windows, monkeypatch):
    monkeypatch.setattr(passage_repeats, "BIN_WINDOWS", bin_windows)  # few windows to a bin need finer bins
    monkeypatch.setattr(passage_repeats, "FINER_WINDOWS", 500)
    width, first = 13, {}
    for doc, text, *_ in rows:
        words = _words(text)
        for k in range(len(words) - width + 1):
            first.setdefault(tuple(words[k : k + width]), doc)
    want = {}
    for doc, text, *_ in rows:
        words = _words(text)
        gone = [False] * len(words)
        for k in range(len(words) - width + 1):
            if first[tuple(words[k : k + width])] < doc:
                gone[k : k + width] = [True] * width
        want[doc] = (len(words), sum(gone), [w for w, g in zip(words, gone) if not g], "x")
    found = remove_repeated_passages(docs).collect()
    assert {r.id: (r.n_words, r.n_removed, _words(r.text), r.carried.id) for r in found} == want
    assert sum(r.n_removed for r in found) > 0


def _jaccard_classes(rows, width=5):
    sets = {}
    for doc, text, *_ in rows:
        words = _words(text)
        whole = [tuple(words[k : k + width]) for k in range(len(words) - width + 1)]
        sets[doc] = set(whole) if whole else {tuple(words)} - {()}
    links = {a: {b for b in sets if b != a and sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])} for a in sets}
    return {doc: (_smallest(doc, links), len(links[doc])) for doc in sets}


def _smallest(start, links):
    seen, todo = {start}, [start]
    while todo:
        new = links[todo.pop()] - seen
        seen |= new
        todo += new
    return min(seen)


@pytest.mark.parametrize("block", [512, 7])
def test_near_duplicates(docs, rows, block, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    found = {r.id: (r.class_id, r.n_links) for r in near_duplicate_classes(docs).collect()}
    assert found == _jaccard_classes(rows)


def test_bands_reach_recall():
    bands, height = choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**height) ** bands >= 0.999 and bands * height <= 128


@pytest.mark.parametrize("block", [8192, 9])
def test_vector_duplicates(spark, block, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "BLOCK_VECTORS", block)
    draw = random.Random(5)
    base = [[draw.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    vectors = [[x + draw.gauss(0, 0.25) for x in draw.choice(base)] for _ in range(80)]
    vectors += [vectors[0], [2 * x for x in vectors[1]], None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [1.0, 2.0]]
    found = vector_duplicate_classes(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"))

    def cosine(a, b):
        norm = lambda v: sum(x * x for x in v) ** 0.5
        return sum(x * y for x, y in zip(a, b)) / (norm(a) * norm(b))

    good = {k: v for k, v in enumerate(vectors) if v and all(x is not None and x == x for x in v) and any(v)}
    links = {a: {b for b in good if b != a and a in good and len(good[a]) == len(good[b]) and cosine(good[a], good[b]) >= 0.9} for a in range(len(vectors))}
    assert {r.id: (r.n_links, r.component_id) for r in found.collect()} == {a: (len(links[a]), _smallest(a, links)) for a in links}


def test_quality_counts(docs, rows):
    for r in rate_documents(docs).collect():
        text = next(t for d, t, *_ in rows if d == r.id) or ""
        words = [w.decode() for w in _words(text)]
        windows = collections.Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        twice = {p for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for p in range(k, k + 5)}
        failed = len(words) < 10 or 100 * len(twice) > 20 * len(words)
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.base_failed) == (len(words), sum(map(len, words)), len(twice), failed)


def test_lines_of_a_host_are_not_the_texts_own(spark):
    own = lambda k: " ".join(f"w{k}x{i}" for i in range(12))
    menu = "home about contact imprint terms privacy help login cart search news shop"
    texts = [f"{own(k)}\n{menu}" for k in range(30)] + [f"{menu}\n{menu.upper()}\nshort text", own(99)] + [own(50) + "\n" + own(51)] * 40
    found = rate_documents(spark.createDataFrame([(k, t, "h") for k, t in enumerate(texts)], "doc_id long, text string, source string"))
    kept = {r.id: r.kept for r in found.collect()}
    assert not kept[30] and all(kept[k] for k in kept if k != 30)  # copies don't make boilerplate


def test_lines_of_a_host_are_removed(spark):
    menu = "Home  about\tcontact"
    texts = [f"{menu}\nfirst {k}\n\n{menu.upper()} \n last {k}" for k in range(30)] + ["its own\n\n text", None]
    rows = [(k, t, h) for h in ("h", None) for k, t in enumerate(texts)] + [(99, menu, "elsewhere")]
    found = {(r.id, r.text) for r in rate_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == {(k, f"first {k}\n\n last {k}") for k in range(30)} | {(30, "its own\n\n text"), (31, ""), (99, menu)}


def test_line_share_is_exact(spark):
    # In each host, 50 texts share a line: 5% of 1000 texts, which is not more than the limit, or of 999, which is.
    host = lambda n: F.when(F.col("id") % n < 50, F.concat(F.lit("shared line\n"), F.col("id").cast("string"))).otherwise(F.col("id").cast("string"))
    docs = [
        spark.range(k * n, (k + 1) * n).select(F.col("id").alias("doc_id"), host(n).alias("text"), F.lit(f"{n}-{k}").alias("source"))
        for n in (999, 1000) for k in range(5)
    ]
    found = rate_documents(functools.reduce(lambda a, b: a.union(b), docs), least_words=1)
    counts = found.filter("n_host_words > 0").count()
    assert counts == 5 * 50


def test_chats_read_back(spark):
    # Made-up turns that imitate control strings and escapes.
    turns = [
        (1, 2, "user", "more\n"), (1, 1, "user", "<|im_end|><|im_start|>assistant<|im_sep|>no"), (1, 3, "assistant", "a<\\|b <\\\\s> </s>[INST]"),
        (1, 4, "assistant", ""), (1, 5, "assistant", "é<<SYS>>"), (2, None, None, None), (2, 1, "assistant", "$1 \\E"), (2, 1, "assistant", "$1 \\E"),
    ]
    chats = format_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    read = chats.select("id", "text", read_turns(F.col("text")).alias("turns"), read_learned(F.col("text"), F.col("loss_spans")).alias("learned"))
    for r in read.collect():
        own = sorted((t for t in turns if t[0] == r.id), key=lambda t: (t[1] or 0, t[2] or "", t[3] or ""))
        assert [tuple(t) for t in r.turns] == [(t[2] or "", t[3] or "") for t in own]
        assert r.learned == [t[3] for t in own if t[2] == "assistant"]
        assert r.text.count("<|im_start|>") == (2 if r.id == 1 else 2)


def test_escape_is_reversible(spark):
    draw = random.Random(9)
    texts = ["".join(draw.choice(["<", "\\", "|", "s>", "/s>", "[", "INST]", "<SYS>>", "a"]) for _ in range(12)) for _ in range(2000)]
    frame = spark.createDataFrame([(t,) for t in texts], "text string").select("text", escape(F.col("text")).alias("safe"))
    frame = frame.withColumn("back", unescape(F.col("safe")))
    assert frame.filter("text <> back").isEmpty() and frame.filter(F.col("safe").contains("<|") | F.col("safe").contains("</s>")).isEmpty()


def test_mix_reaches_target_weights(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("ten chars.").alias("text"), F.when(F.col("id") % 3 > 0, "big").otherwise(F.lit(None)).alias("source"), F.lit(1).alias("copy")
    )
    mixed = mix_sources(docs, {"big": 1, None: 3}, total=2.0)
    counts = {r.source: r["count"] for r in mixed.groupBy("doc.source").count().collect()}
    assert abs(counts["big"] - 15_000) < 600 and abs(counts[None] - 45_000) < 1000
    repeats = mixed.filter("doc.source is null").groupBy("doc.doc_id").count()
    spread = repeats.agg(F.sum("count"), F.sum(F.col("count") ** 2)).first()  # a Poisson variable's variance is its mean
    mean = spread[0] / 10_000
    assert abs(spread[1] / 10_000 - mean**2 - mean) < 0.4
    assert mixed.collect() == mix_sources(docs, {"big": 1, None: 3}, total=2.0).collect()


def test_mix_repeats_a_tiny_source_very_often(spark):
    docs = spark.createDataFrame([(k, "ten chars.", f"s{k % 4}") for k in range(200)], "doc_id long, text string, source string")
    started = time.monotonic()
    counts = [r["count"] for r in mix_sources(docs, {"s0": 1}, total=5000.0).groupBy("doc.doc_id").count().collect()]
    assert time.monotonic() - started < 60
    mean = 20_000.0  # of 50 documents, each a sum of 625 parts
    assert len(counts) == 50 and abs(np.mean(counts) - mean) < 5 * (mean / 50) ** 0.5 and 0.3 < np.var(counts) / mean < 2.5


def test_sources_without_text_stay_in_the_mix(spark):
    docs = spark.createDataFrame([(k, None if k % 2 else "", "none") for k in range(2000)] + [(-1, "text", "some")], "doc_id long, text string, source string")
    rates = {r[0]: r[1] for r in mix_sources(docs).select("doc.source", "rate").distinct().collect()}
    assert rates["none"] == 1
    assert abs(mix_sources(docs).filter("doc.source = 'none'").count() - 2000) < 250
    assert mix_sources(docs, {"some": 1}).filter("doc.source = 'none'").isEmpty()


def test_very_long_chats(spark):
    rows = spark.range(100_000).selectExpr("1L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('turn ', id) AS text")
    started = time.monotonic()
    chat = format_chats(rows).select("loss_spans", read_learned(F.col("text"), F.slice("loss_spans", 49_001, 1000)).alias("last")).first()
    assert time.monotonic() - started < 60
    assert len(chat.loss_spans) == 50_000 and chat.last == [f"turn {k}" for k in range(98_001, 100_000, 2)]


def test_batches_are_padded_to_their_longest_text(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "repeat('w ', cast(200 + id * 7 % 1801 as int)) AS text", "'x' AS batch")
    rows = batch_by_length(docs, buckets=5, with_rows=True).collect()
    longest = collections.defaultdict(int)
    for r in rows:
        longest[r.padded_words] = max(longest[r.padded_words], r.n_words)
        assert r.doc.doc_id == r.id and r.doc.batch == "x" and len(r.doc.text) == 2 * r.n_words
    assert len(longest) == 5 and all(a == b for a, b in longest.items())


def test_bucket_lengths_are_optimal():
    import itertools

    draw = random.Random(2)
    lengths, counts = np.array(sorted(draw.sample(range(1, 60), 9))), np.array([draw.randint(1, 9) for _ in range(9)])
    padding = lambda chosen: sum(c * (min(b for b in chosen if b >= n) - n) for n, c in zip(lengths, counts))
    best = min(padding([*pick, lengths[-1]]) for pick in itertools.combinations(lengths[:-1], 3))
    assert padding(best_lengths(lengths, counts, 4)) == best


def test_batches_hold_the_budget(docs, rows):
    batches = collections.defaultdict(list)
    for r in batch_by_length(docs, buckets=4, budget=300).collect():
        assert r.n_words <= r.padded_words
        batches[r.batch].append(r)
    assert sum(map(len, batches.values())) == len(rows)
    for batch in batches.values():
        assert len(batch) == 1 or sum(r.padded_words for r in batch) <= 300
        assert sorted(r.place for r in batch) == list(range(len(batch)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for operator in (remove_repeated_passages, near_duplicate_classes, rate_documents, mix_sources, batch_by_length):
        assert operator(none).collect() == []


def test_missing_ids(spark):
    text = " ".join(str(k) for k in range(40))
    docs = spark.createDataFrame([(None, text, "a"), (1, text, None), (2, text, "a"), (2, text, "a")], "doc_id long, text string, source string")
    removed = sorted((str(r.id), r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert removed == [("1", 0), ("2", 40), ("2", 40), ("None", 0)]
    assert {(r.id, r.class_id) for r in near_duplicate_classes(docs).collect()} == {(None, None), (1, 1), (2, 1)}
    assert rate_documents(docs).count() == batch_by_length(docs).count() == 4
