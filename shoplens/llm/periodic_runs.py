"""Find and collapse stretches of text that repeat themselves, such as a phrase said over and over.

A run is a stretch of words with smallest period ``q`` that is at least four
periods and six words long and can't be made longer on either side. Periods of up
to ``SHORT`` words are found by comparing each word with the one ``q`` words ahead.

Longer periods are searched in scales that double. At the scale for periods up to
``s``, every ``s`` consecutive words get a hash, and each window of ``s / 2`` such
hashes has a minimum. Inside a run, equal hashes stand exactly one period apart, as
do the windows around them, so minima come in pairs one period apart. Each pair of
equal minima is extended word by word to both sides, which also settles whether it
belongs to a run. A text thus costs its length times the logarithm of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.words import hash_words, mix, slices, split_words

#: Longest period found by direct comparison; a power of two.
SHORT = 8
#: A run has at least so many periods, and so many words.
LEAST_PERIODS, LEAST_WORDS = 4, 6

_GRAM = np.uint64(0xC2B2AE3D27D4EB4F)
_RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def _short_runs(words: np.ndarray, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    for period in range(1, min(SHORT, len(words) - 1) + 1):
        same = np.zeros(len(words) - period + 2, dtype=np.int8)
        same[1:-1] = (words[period:] == words[:-period]) & (text[period:] == text[:-period])
        edges = np.diff(same)
        starts, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        whole = stops - starts + period >= max(LEAST_WORDS, LEAST_PERIODS * period)
        yield starts[whole], (stops - starts)[whole] + period, period


def _agree(one: np.ndarray, two: np.ndarray) -> int:
    """How many leading values are equal."""
    at, step = 0, 64
    while at < len(one):
        differ = one[at : at + step] != two[at : at + step]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return len(one)


def _equal_minima(grams: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of windows' minima and, for each, the next place with the same minimum."""
    least, step = grams, 1
    while step < width:
        least, step = np.minimum(least, np.roll(least, -step)), 2 * step
    most, step = least, 1
    while step < width:  # of the windows around a place, the one with the largest minimum
        most, step = np.maximum(most, np.roll(most, step)), 2 * step
    places = np.flatnonzero(most == grams)
    places = places[np.argsort(grams[places], kind="stable")]
    pairs = grams[places[1:]] == grams[places[:-1]]
    return places[:-1][pairs], places[1:][pairs]


def _long_runs(words: np.ndarray, text: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int]]:
    counts = np.diff(first)
    at, grams, size = np.arange(len(words)), words, 1
    scale = 2 * SHORT
    while True:
        large = counts[text[at]] >= LEAST_PERIODS * (scale // 2 + 1)
        at, grams = at[large], grams[large]  # whole texts go, so neighbours stay neighbours
        if not len(at):
            return
        while size < scale:
            grams, size = mix(grams * _GRAM + np.roll(grams, -size)), 2 * size
        one, two = _equal_minima(grams, scale // 2)
        one, two = at[one], at[two]
        period = two - one
        own = (2 * period > scale) & (period <= scale) & (text[one] == text[two]) & (two + scale <= first[text[two] + 1])
        one, period = one[own], period[own]
        order = np.lexsort((one, period))
        one, period = one[order], period[order]
        # Pairs of one period whose words touch belong together, and only the outer ends are open.
        new = np.ones(len(one), dtype=bool)
        new[1:] = (np.diff(period) != 0) | (np.diff(one) > scale) | (np.diff(text[one]) != 0)
        begins = np.flatnonzero(new)
        for low, high, q in zip(one[begins], one[[*begins[1:] - 1, -1]] if len(one) else [], period[begins]):
            start, stop = first[text[low]], first[text[low] + 1]
            left = _agree(words[start:low][::-1], words[start + q : low + q][::-1])
            right = _agree(words[high + scale : stop - q], words[high + scale + q : stop])
            length = high + scale + right + q - (low - left)
            if length >= LEAST_PERIODS * q:
                yield low - left, length, q
        scale *= 2


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All runs of several texts as rows of (start, length, period), sorted; starts count from the first text.

    ``words`` has the hash of every word, ``first`` the index of each text's first word, and the total.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    found = [np.stack([s, n, np.full(len(s), q)], axis=1) for s, n, q in _short_runs(words, text)]
    found.append(np.array([*_long_runs(words, text, first)], dtype=np.int64).reshape(-1, 3))
    runs = np.concatenate(found).astype(np.int64)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    same = (np.diff(runs[:, :2], axis=0) == 0).all(axis=1)  # a multiple of the smallest period
    runs = runs[np.concatenate([[True], ~same])[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = split_words(batch.column("text"))
        runs = find_runs(hash_words(words), words.first)
        cover = np.zeros(len(words.starts) + 1, dtype=np.int64)
        np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
        np.add.at(cover, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(cover)[:-1] == 0
        cuts = np.searchsorted(runs[:, 0], words.first)
        texts = []
        for row, (low, high) in enumerate(zip(words.first, words.first[1:])):
            own = words.data[words.offsets[row] : words.offsets[row + 1]].tobytes().split()
            texts.append(b" ".join(own if cuts[row] == cuts[row + 1] else compress(own, kept[low:high])))
        starts = runs[:, 0] - np.repeat(words.first[:-1], np.diff(cuts))
        columns = [pa.array(c, pa.int64()) for c in (starts, runs[:, 1], runs[:, 2])]
        found = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(columns, names=_RUN.names))
        columns = [batch.column("id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(words.counts, pa.int64()), found, batch.column("carried")]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "text", "n_words", "runs", "carried"])


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Texts in which only the first period of every run is left.

    Returns one row per input row: ``id``; ``text``, the words that are left, joined
    by single spaces; ``n_words`` before; ``runs``, an array of structs ``start``
    (number of the run's first word, from 0), ``length`` and ``period`` in words, by
    start, then period; and ``carried``, a struct of all other input columns,
    whatever their names. Words are runs of characters other than ASCII white space
    and count as equal if their 64-bit hashes are.

    Null and empty texts have no words, no runs and an empty text. Each row is
    judged alone, so repeated rows and ids, or missing ids, change nothing. An empty
    table gives an empty one.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (id_column, text_column)]
    docs = docs.select(
        F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"), F.struct(*others or [F.lit(True).alias("row")]).alias("carried")
    )
    fields = [docs.schema["id"], T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(_RUN)), docs.schema["carried"]]
    return docs.mapInArrow(_collapse, T.StructType(fields))
