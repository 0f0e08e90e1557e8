"""Score texts for toxicity with averaged subword vectors.

Every word is the bag of its character n-grams, word ends marked, so a spelling
never seen before shares most of its vectors with those seen. The vectors of a
short span of words are averaged and go through a linear softmax; vectors and
softmax are trained together. A text is as toxic as its most toxic span, so a
few words of abuse count the same in a short note and in a long article.

The softmax is linear, so for scoring each n-gram needs one number: the
difference its vector makes between the two classes. Tasks look these up for
whole batches of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.words import slices

#: Lengths of the character n-grams, number of vectors (a power of two), and words in a span.
GRAMS = (3, 4, 5)
BUCKET_BITS = 18
SPAN_WORDS = 6
#: Training texts that an n-gram must occur in.
LEAST_TEXTS = 4

_NONE = 1 << BUCKET_BITS
#: Whether a character belongs to a word; those above the table's end all do.
_IN_WORD = np.array([chr(c).isalnum() for c in range(0x2000)] + [True])


@dataclass
class Spans:
    """Spans of several texts over the characters of all of them."""

    buckets: np.ndarray  #: for each n-gram length and character, the vector's number or ``_NONE``
    starts: np.ndarray  #: first character of each span
    first: np.ndarray  #: index of each text's first span, and the total


def spans_of(texts: list[str | None]) -> Spans:
    """Cut texts into spans of words and name the n-grams at every character."""
    joined = "\0".join(["", *((t or "").replace("\0", " ") for t in texts), ""]).lower()
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    inside = _IN_WORD[np.minimum(codes, len(_IN_WORD) - 1)]
    limits = np.flatnonzero(codes == 0)
    codes = np.where(inside, codes, np.uint32(32))
    words = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    buckets = np.full((len(GRAMS), len(codes)), _NONE, dtype=np.int32)
    hashes, whole = codes[:-1] * np.uint32(0x01000193) + codes[1:], np.ones(len(codes) - 1, dtype=bool)
    for n in range(3, max(GRAMS) + 1):
        m = len(codes) - n + 1
        if m <= 0:
            break
        whole = whole[:m] & inside[n - 2 : n - 2 + m]  # all but the outer two characters are the word's
        hashes = hashes[:m] * np.uint32(0x01000193) + codes[n - 1 :]
        if n in GRAMS:
            mixed = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * n)
            buckets[GRAMS.index(n), 1 : m + 1] = np.where(whole, (mixed >> np.uint32(32 - BUCKET_BITS)).astype(np.int32), _NONE)
    text = np.searchsorted(limits, words) - 1
    place = np.arange(len(words)) - np.searchsorted(words, limits)[text]
    starts = place % SPAN_WORDS == 0
    return Spans(buckets, words[starts], np.searchsorted(words[starts], limits))


def _span_logits(spans: Spans, weights: np.ndarray, bias: float) -> np.ndarray:
    """Log odds of every span: the mean of its n-grams' weights, and the bias."""
    if not len(spans.starts):
        return np.zeros(0)
    total = weights[spans.buckets].sum(axis=0)
    count = (spans.buckets != _NONE).sum(axis=0)
    return np.add.reduceat(total, spans.starts) / np.maximum(np.add.reduceat(count, spans.starts), 1) + bias


@dataclass
class ToxicityModel:
    """What each n-gram adds to the log odds of a span, and their bias."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic; a text without words has that of the bias."""
        spans = spans_of(texts)
        logits = _span_logits(spans, self.weights, self.bias)
        out = np.full(len(texts), self.bias, dtype=np.float64)
        some = np.flatnonzero(np.diff(spans.first))
        if len(some):
            out[some] = np.maximum.reduceat(logits, spans.first[some])
        return 1 / (1 + np.exp(-np.clip(out, -60, 60)))


def train(
    texts: list[str | None], toxic: np.ndarray, dimensions: int = 8, epochs: int = 24, rate: float = 0.3, seed: int = 5
) -> ToxicityModel:
    """Train vectors and softmax together by stochastic steps with AdaGrad rates.

    In the first quarter of the epochs every text lends some spans at random; then
    each lends the one that scores highest, and clean texts another at random.
    """
    draw = np.random.Generator(np.random.PCG64(seed))
    toxic = np.asarray(toxic, dtype=np.int64)
    spans = spans_of(texts)
    sizes = np.diff(spans.first)
    some = np.flatnonzero(sizes)
    # An n-gram of a few texts only says more about them than about abuse, so it gets no vector.
    seen = np.zeros(_NONE + 1, dtype=np.int64)
    limits = np.append(spans.starts, spans.buckets.shape[1])[spans.first]
    for low, high in zip(limits[:-1], limits[1:]):
        seen[np.unique(spans.buckets[:, low:high])] += 1
    known = seen >= LEAST_TEXTS
    spans.buckets[~known[spans.buckets]] = _NONE
    vectors = draw.normal(0, 0.1, (_NONE + 1, dimensions)).astype(np.float32)
    vectors[~known] = vectors[_NONE] = 0
    softmax = draw.normal(0, 0.5, (dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, dtype=np.float32)
    past = [np.full(x.shape, 1e-6, dtype=np.float32) for x in (vectors, softmax, bias)]
    ends = np.append(spans.starts[1:], spans.buckets.shape[1])

    def move(k: int, values: np.ndarray, slope: np.ndarray, rows=slice(None)) -> None:
        past[k][rows] += slope**2
        values[rows] -= rate * slope / np.sqrt(past[k][rows])

    def step(chosen: np.ndarray, labels: np.ndarray) -> None:
        bags = [b[b != _NONE] for b in (spans.buckets[:, spans.starts[s] : ends[s]].ravel() for s in chosen)]
        full = np.array([len(b) > 0 for b in bags])
        bags, labels = [b for b in bags if len(b)], labels[full]
        if not bags:
            return
        counts = np.array([len(b) for b in bags])
        grams = np.concatenate(bags)
        begin = np.concatenate([[0], np.cumsum(counts)[:-1]])
        means = np.add.reduceat(vectors[grams], begin) / counts[:, None]
        odds = means @ softmax + bias
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        error = odds / odds.sum(axis=1, keepdims=True)
        error[np.arange(len(labels)), labels] -= 1
        back = np.repeat((error @ softmax.T) / counts[:, None], counts, axis=0)
        rows, where = np.unique(grams, return_inverse=True)
        slope = np.stack([np.bincount(where, weights=back[:, d]) for d in range(dimensions)], axis=1).astype(np.float32)
        move(0, vectors, slope, rows)
        move(1, softmax, (means.T @ error).astype(np.float32))
        move(2, bias, error.sum(axis=0).astype(np.float32))

    for epoch in range(epochs if len(some) else 0):
        at_random = lambda rows: spans.first[rows] + (draw.random(len(rows)) * sizes[rows]).astype(np.int64)
        if epoch < epochs // 4:
            rows = np.repeat(some, 4)
            chosen = at_random(rows)
        else:
            logits = _span_logits(spans, vectors @ (softmax[:, 1] - softmax[:, 0]), 0.0)
            peak = np.maximum.reduceat(logits, spans.first[some])
            best = np.flatnonzero(logits == np.repeat(peak, sizes[some]))
            owner = np.searchsorted(spans.first, best, side="right") - 1
            owner, top = np.unique(owner, return_index=True)
            clean = some[toxic[some] == 0]
            rows = np.concatenate([owner, clean])
            chosen = np.concatenate([best[top], at_random(clean)])
        order = draw.permutation(len(rows))
        for part in np.array_split(order, max(1, len(order) // 256)):
            step(chosen[part], toxic[rows[part]])
    return ToxicityModel((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    usable: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    texts_per_label: int = 1500,
    most_chars: int = 10_000,
) -> ToxicityModel:
    """Train on a sample of labelled texts.

    The sample holds about ``texts_per_label`` texts of each label (all if there
    are fewer), those of more than ``most_chars`` characters left out, so what
    reaches the driver is bounded by the two. ``usable`` is a condition on the
    labels' columns. Rows without an id, label or text are not used. Without any
    usable text of either label the model scores every text the same.
    """
    labels = labels.filter(usable) if usable is not None else labels
    labels = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).filter("id is not null and label in (0, 1)")
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    share = F.lit(0.0)
    for label, count in counts.items():
        share = F.when(F.col("label") == label, min(1.0, texts_per_label / count)).otherwise(share)
    picked = labels.filter(F.pmod(F.xxhash64("id", F.lit(17)), F.lit(1 << 20)) < share * (1 << 20)).dropDuplicates(["id"])
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).filter(F.length("text") <= most_chars)
    rows = texts.join(F.broadcast(picked), "id").select("id", "text", "label").toArrow().sort_by([("id", "ascending"), ("text", "ascending")])
    found = rows.column("label").to_numpy()
    if len(np.unique(found)) < 2:
        return ToxicityModel(np.zeros(_NONE + 1, dtype=np.float32), float(-4 if not found.any() else 4))
    return train(rows.column("text").to_pylist(), found)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``text``, ``score`` (0 to 1) and ``carried``, a struct of all other columns, for every row.

    Whole texts are scored, and nothing else is read for a score. Null and empty
    texts get the score of a text without abuse. Repeated rows get equal scores.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (id_column, text_column)]
    docs = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.struct(*others or [F.lit(True).alias("row")]).alias("carried")
    )
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            scores = pa.array(shared.value.score(batch.column("text").to_pylist()), pa.float64())
            yield batch.append_column("score", scores)

    schema = T.StructType([*docs.schema, T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(score, schema).select("id", "text", "score", "carried")
