"""Runs of repeated words, token files and vector clusters against brute-force versions, on small made-up rows."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

from shoplens.llm.centroid_clusters import cluster_vectors, nearest
from shoplens.llm.periodic_runs import collapse_runs
from shoplens.llm.storage import open_folder
from shoplens.llm.token_files import Encoder, read_document, read_tokens, write_tokens

BYTE_BPE = "byte_bpe_50k.json"


def _runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for k, equal in enumerate(same):
            if equal and start is None:
                start = k
            if not equal and start is not None:
                if k - start + period >= max(6, 4 * period):
                    found.setdefault((start, k - start + period), period)
                start = None
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_are_found_and_collapsed(spark):
    draw = random.Random(4)
    texts = [None, "", " \n ", "one", "a a a a a", "a a a a a a", "a b a b a b a", "\ta  b a\nb a b a b c "]
    for _ in range(150):
        words = [draw.choice("ab") for _ in range(draw.randint(0, 30))]
        for _ in range(3):  # stretches with periods of up to 70 words, some too short to be runs
            unit = [draw.choice("abcé"[: draw.randint(1, 4)]) for _ in range(draw.randint(1, 70))]
            words += (unit * 8)[: draw.randint(2 * len(unit), 7 * len(unit))]
        texts.append(" ".join(words))
    texts.append("no " * 200_000)
    rows = [(k // 2, t, "x", [k]) for k, t in enumerate(texts)] + [(None, "b b b b b b", "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, runs array<int>")  # the last two clash with inner names
    found = sorted((r.id if r.id is not None else -1, r.text, r.n_words, [tuple(x) for x in r.runs], r.carried.id) for r in collapse_runs(docs).collect())
    want = []
    for doc, text, *_ in rows:
        words = (text or "").split()
        runs = _runs(words) if len(words) < 10_000 else [(0, len(words), 1)]
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        want.append((doc if doc is not None else -1, " ".join(w for k, w in enumerate(words) if k not in gone), len(words), runs, "x"))
    assert found == sorted(want)
    assert any(p > 64 for w in want for _, _, p in w[3])
    assert collapse_runs(docs.limit(0)).collect() == []


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE)


def test_encoding_by_pieces_changes_nothing(tokenizer_file):
    draw = random.Random(6)
    parts = [" ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", " ", "​", "　", "a", "don't", "12", "!", "é", "日本", "<|endoftext|>", "'s", "́"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 14))) for _ in range(5000)]
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = Encoder(file.read(), 2)
    whole = tokenizers.Tokenizer.from_file(tokenizer_file).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(b, "<u2").tolist() for b in encoder.encode(pa.array(texts))] == [e.ids for e in whole]


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json"])
def test_token_files_read_back(spark, scratch, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = [(k, f"text {k}, said  again\n" * (k % 50), None) for k in range(400)]
    rows += [(7, "text again", None), (7, "text again", None), (None, "no id", None), (1000, None, None), (1001, "long " * 100_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string").repartition(5)
    index = write_tokens(docs, f"{scratch}/tokens", path, end_id=2, most_bytes=20_000)
    assert index.select("file").distinct().count() > 3
    found = sorted(read_tokens(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    tokenizer = tokenizers.Tokenizer.from_file(path)
    encode = lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    ids = [np.frombuffer(r.token_ids, "<u4").tolist() for r in found]
    assert [r.id for r in found] == [None, *sorted(r[0] for r in rows if r[0] is not None)]
    assert [r.start for r in found] == [sum(map(len, ids[:k])) for k in range(len(ids))]
    assert sorted((str(r.id), i) for r, i in zip(found, ids)) == sorted((str(r[0]), encode(r[1])) for r in rows)
    for r in index.filter("id % 97 = 0").collect():
        assert read_document(f"{scratch}/tokens", r.file, r.offset).tolist() == encode(rows[r.id][1])


def test_damaged_token_files_are_refused(spark, scratch, tokenizer_file):
    folder = f"{scratch}/tokens"
    index = write_tokens(spark.createDataFrame([(1, "some text")], "doc_id long, text string"), folder, tokenizer_file)
    name = index.first().file
    with open(f"{folder}/data/{name}", "r+b") as file:  # one byte changed on purpose
        file.seek(-6, os.SEEK_END)
        file.write(b"\xff")
    with pytest.raises(ValueError, match="checksum"):
        read_document(folder, name, index.first().offset)


def test_no_documents_give_no_tokens(spark, scratch, tokenizer_file):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/tokens", tokenizer_file)
    assert read_tokens(spark, f"{scratch}/tokens").collect() == []


def test_unknown_storage_is_refused(spark, tokenizer_file):
    with pytest.raises(ValueError, match="dbfs"):
        write_tokens(spark.range(1).withColumn("text", F.lit("a")), "dbfs:/tokens", tokenizer_file, id_column="id")
    assert open_folder("file:/a b/c%d")[1] == open_folder("/a b/c%d")[1] == "/a b/c%d"


def test_nearest_centroid_is_exact():
    draw = np.random.default_rng(1)
    for spread in (3, 400):  # few values give many ties
        vectors, centroids = draw.integers(-spread, spread, (3000, 5)), draw.integers(-spread, spread, (30, 5))
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        cluster, distance = nearest(vectors, centroids)
        assert (cluster == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_clusters(spark):
    draw = random.Random(8)
    good = [[draw.gauss(k % 5, 0.3) for _ in range(3)] for k in range(200)]
    odd = [None, [], [1.0, 2.0], [1.0, None, 2.0], [1.0, float("nan"), 2.0], [float("-inf")] * 3, [1e30] * 3]
    rows = [(k, v, 1) for k, v in enumerate(good)] + [(None, good[0], 1), (3, good[3], 1)] + [(900 + k, v, 1) for k, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int")
    assigned, clusters = cluster_vectors(vectors, dims=3, clusters=6, rounds=4)

    import hashlib

    points = np.floor(256 * np.array([*good, good[0], good[3]])).astype(int)
    ids = [*range(200), "", 3]
    order = sorted(range(202), key=lambda k: (hashlib.sha256(f"2:{ids[k]}".encode()).hexdigest(), points[k].tolist()))
    centroids = points[order[:6]]
    distances = lambda: ((points[:, None] - centroids) ** 2).sum(axis=2)
    for _ in range(4):
        own = distances().argmin(axis=1)
        centroids = np.array([points[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else centroids[c] for c in range(6)])
    own, least = distances().argmin(axis=1), distances().min(axis=1)
    assert sorted((str(r.id), r.cluster, r.distance) for r in assigned.collect()) == sorted((str(i) if i != "" else "None", c, d) for i, c, d in zip(ids, own, least))
    assert {r.cluster: (r.centroid, r.n_vectors, r.inertia) for r in clusters.collect()} == {c: (centroids[c].tolist(), (own == c).sum(), least[own == c].sum()) for c in range(6)}


def test_few_vectors_to_cluster(spark):
    vectors = spark.createDataFrame([(1, [0.5, 1.0]), (2, [3.0, 1.0])], "vec_id long, embedding array<float>")
    assigned, clusters = cluster_vectors(vectors, dims=2)
    assert {r.distance for r in assigned.collect()} == {0} and clusters.count() == 2
    assigned, clusters = cluster_vectors(vectors.limit(0), dims=2)
    assert assigned.count() == clusters.count() == 0
