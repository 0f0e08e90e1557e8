"""Remove passages that an earlier document already has.

Every window of ``width`` consecutive words gets a Rabin-Karp hash. A word goes
if any window over it also starts in a document with a smaller id; windows that
overlap or touch merge into one maximal interval of removed words.

Windows count as equal if their 64-bit hashes are. They travel packed: tasks deal
them into bins by the first bits of the hash, a few thousand to a row. A large corpus
needs more bins than a task's piece of text can fill, so each of the first bins is then dealt into finer ones. Before that, each task keeps only the smallest document
of every window, as the others are settled already, so a passage that a third of
all documents share puts one entry per task into its bin. What each bin settles
goes to the documents by groups of documents, and texts are shuffled once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.packing import pack, unpack
from shoplens.llm.words import hash_windows, hash_words, slices, split_words

#: Windows that one bin holds at most, on average, and bytes of text in one group of documents.
BIN_WINDOWS = 4_000_000
GROUP_BYTES = 12_000_000
#: Bits of the hash, at least 8, by which pieces of text are dealt at first, and windows dealt into finer bins at a time.
FIRST_BITS = 11
FINER_WINDOWS = 8_000_000

_WINDOWS = "bin int, n int, ids binary, places binary, hashes binary"
_SETTLED = "part long, n int, ids binary, places binary"


def _rows(ids: np.ndarray, places: np.ndarray, hashes: np.ndarray | None, bins: np.ndarray) -> Iterator[tuple]:
    """One packed row for each bin; rows without hashes are settled windows."""
    order = np.argsort(bins, kind="stable")
    ids, places, bins = ids[order], places[order], bins[order]
    hashes = hashes[order] if hashes is not None else None
    cuts = np.flatnonzero(np.diff(bins, prepend=-1))
    for low, high in zip(cuts, [*cuts[1:], len(bins)]):
        packed = b""
        if hashes is not None:  # the first byte is the same throughout a bin
            packed = np.ascontiguousarray(hashes[low:high].view(np.uint8).reshape(-1, 8)[:, :7]).tobytes()
        yield int(bins[low]), high - low, pack(ids[low:high]), pack(places[low:high]), packed


def _unpack_hashes(packed: bytes, n: int) -> np.ndarray:
    """A row's hashes without their first byte."""
    wide = np.zeros((n, 8), dtype=np.uint8)
    wide[:, :7] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, 7)
    return wide.view(np.uint64).ravel()


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["bin", "n", "ids", "places", "hashes"])


def _deal_finer(first: int, bits: int):
    """Deal rows that come sorted by bins of ``first`` bits into bins of ``bits``."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, own = [], 0, None

        def finer() -> pa.RecordBatch:
            ids, places = (np.concatenate([unpack(row[k], row[0]) for row in held]) for k in (1, 2))
            hashes = np.concatenate([_unpack_hashes(row[3], row[0]) for row in held])
            low = (hashes >> np.uint64(64 - bits)).astype(np.int64) & ((1 << bits - first) - 1)
            return _batch([*_rows(ids, places, hashes, (own << bits - first) + low)])

        for batch in batches:
            for bin_, n, ids, places, hashes in zip(*(batch.column(k).to_pylist() for k in range(5))):
                if not hashes:
                    yield _batch([((bin_ << bits - first) + zlib.crc32(ids) % (1 << bits - first), n, ids, places, hashes)])
                    continue
                if held and (bin_ != own or size + n > FINER_WINDOWS):
                    yield finer()
                    held, size = [], 0
                held.append((n, ids, places, hashes))
                size, own = size + n, bin_
        if held:
            yield finer()

    return deal


def _deal(width: int, bits: int):
    """Tasks' side: windows by bin, and those settled already."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            batch = batch.filter(batch.column("id").is_valid())
            words = split_words(batch.column("text"))
            hashes, at = hash_windows(hash_words(words), words.first, width)
            if not len(hashes):
                continue
            text = np.searchsorted(words.first, at, side="right") - 1
            ids = batch.column("id").to_numpy()[text]
            places = at - words.first[text]
            order = np.argsort(hashes, kind="stable")
            new = np.diff(hashes[order], prepend=~hashes[order[0]]) != 0
            least = np.minimum.reduceat(ids[order], np.flatnonzero(new))[np.cumsum(new) - 1]
            open_ = np.empty(len(ids), dtype=bool)
            open_[order] = ids[order] == least
            bins = (hashes >> np.uint64(64 - bits)).astype(np.int64)
            out = [*_rows(ids[open_], places[open_], hashes[open_], bins[open_])]
            if not open_.all():
                done = ~open_
                out += _rows(ids[done], places[done], None, np.full(done.sum(), bins[done][0]))
            yield _batch(out)

    return deal


def _settle(parts: int):
    """A bin's side: the windows that a document with a smaller id has too, by group of documents."""

    def settle(table: pa.Table) -> pa.Table:
        ids, places, hashes, known = [], [], [], []
        for n, i, p, h in zip(*(table.column(c).to_pylist() for c in ("n", "ids", "places", "hashes"))):
            (ids if h else known).append(unpack(i, n))
            (places if h else known).append(unpack(p, n))
            if h:
                hashes.append(_unpack_hashes(h, n))
        found_ids, found_places = known[::2], known[1::2]
        if hashes:
            ids, places, hashes = np.concatenate(ids), np.concatenate(places), np.concatenate(hashes)
            order = np.argsort(hashes)
            hashes = hashes[order]
            new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
            least = np.minimum.reduceat(ids[order], np.flatnonzero(new))[np.cumsum(new) - 1]
            late = order[ids[order] > least]
            found_ids.append(ids[late])
            found_places.append(places[late])
        ids, places = np.concatenate(found_ids), np.concatenate(found_places)
        part = np.mod(ids, parts)
        order = np.lexsort((places, ids, part))
        ids, places, part = ids[order], places[order], part[order]
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        ends = [*cuts[1:], len(part)]
        return pa.table(
            {
                "part": pa.array(part[cuts], pa.int64()),
                "n": pa.array([h - l for l, h in zip(cuts, ends)], pa.int32()),
                "ids": pa.array([pack(ids[l:h]) for l, h in zip(cuts, ends)], pa.binary()),
                "places": pa.array([pack(places[l:h]) for l, h in zip(cuts, ends)], pa.binary()),
            }
        )

    return settle


def _cut(data: bytes, starts: np.ndarray, ends: np.ndarray, gone: np.ndarray) -> bytes:
    """The text without the words of ``gone`` and without the white space that follows each run of them."""
    edges = np.diff(gone.astype(np.int8), prepend=0, append=0)
    kept, at = [], 0
    for low, high in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)):
        kept.append(data[at : starts[low]])
        at = starts[high] if high < len(starts) else ends[high - 1]
    return b"".join([*kept, data[at:]])


def _apply(width: int):
    """A group of documents' side: cut the settled windows out of the texts."""

    def apply(docs: pa.Table, settled: pa.Table) -> pa.Table:
        found = [
            (unpack(i, n), unpack(p, n))
            for n, i, p in zip(*(settled.column(c).to_pylist() for c in ("n", "ids", "places")))
        ]
        ids = np.concatenate([np.zeros(0, np.int64), *(f[0] for f in found)])
        places = np.concatenate([np.zeros(0, np.int64), *(f[1] for f in found)])
        order = np.argsort(ids, kind="stable")
        ids, places = ids[order], places[order]
        pieces = []
        for batch in slices(iter(docs.to_batches()), "text"):
            words, texts, removed = split_words(batch.column("text")), batch.column("text"), []
            changed = {}
            for row, doc in enumerate(batch.column("id").to_pylist()):
                own = places[slice(*np.searchsorted(ids, [doc, doc + 1]))] if doc is not None else places[:0]
                low, high = words.first[row], words.first[row + 1]
                own = own[own <= high - low - width]
                if len(own):
                    cover = np.zeros(high - low + 1, dtype=np.int64)
                    np.add.at(cover, own, 1)
                    np.add.at(cover, own + width, -1)
                    gone = np.cumsum(cover)[:-1] > 0
                    at = words.offsets[row]
                    text = words.data[at : words.offsets[row + 1]].tobytes()
                    changed[row] = _cut(text, words.starts[low:high] - at, words.ends[low:high] - at, gone).decode()
                    removed.append(int(gone.sum()))
                else:
                    removed.append(0)
            if changed:
                texts = pa.array([changed.get(k, t) for k, t in enumerate(texts.to_pylist())], texts.type)
            pieces.append(
                pa.table(
                    {
                        "id": batch.column("id"),
                        "text": texts,
                        "n_words": pa.array(words.counts, pa.int64()),
                        "n_removed": pa.array(removed, pa.int64()),
                        "carried": batch.column("carried"),
                    }
                )
            )
        schema = pa.schema([docs.schema.field("id"), docs.schema.field("text"), ("n_words", pa.int64()), ("n_removed", pa.int64()), docs.schema.field("carried")])
        return pa.concat_tables([p.cast(schema) for p in pieces]) if pieces else schema.empty_table()

    return apply


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 13
) -> DataFrame:
    """Texts without the passages of ``width`` or more words that documents with smaller ids have.

    Returns one row per input row: ``id``, ``text`` (what is left, its white
    space unchanged), ``n_words`` and ``n_removed`` (words before, and removed)
    and ``carried``, a struct of all other input columns, whatever their names.
    Windows are judged on the input, not on what is left.

    A null text stays null and has no words. Texts of fewer than ``width`` words
    stay whole. A row without an id stays whole and removes nothing elsewhere.
    Rows with equal ids count as one document: they don't remove each other's
    passages. An empty table gives an empty one.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (id_column, text_column)]
    docs = docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(text_column).alias("text"),
        F.struct(*others or [F.lit(True).alias("row")]).alias("carried"),
    )
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(30, max(8, int(np.ceil(np.log2(1 + size / 6 / BIN_WINDOWS)))))
    parts = int(size // GROUP_BYTES) * 2 + 1
    first = min(bits, FIRST_BITS)
    windows = docs.select("id", "text").mapInArrow(_deal(width, first), _WINDOWS)
    if bits > first:  # tasks get shares of a bin that are large enough to fill the finer ones
        shares = F.pmod(F.xxhash64("ids"), F.lit(max(1, (BIN_WINDOWS << bits - first) // (4 * FINER_WINDOWS))))
        windows = windows.repartition("bin", shares).sortWithinPartitions("bin").mapInArrow(_deal_finer(first, bits), _WINDOWS)
    settled = windows.groupBy("bin").applyInArrow(_settle(parts), _SETTLED)
    schema = T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("text", T.StringType()),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_removed", T.LongType()),
            docs.schema["carried"],
        ]
    )
    part = F.coalesce(F.pmod("id", F.lit(parts)), F.lit(0)).alias("part")
    grouped = docs.select("*", part).groupBy("part").cogroup(settled.groupBy("part"))
    return grouped.applyInArrow(_apply(width), schema)
