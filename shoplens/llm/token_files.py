"""Store tokenised documents in binary files for training, with an index for reads in any order.

Files hold documents in ascending order of their ids. A file begins with ``HEADER`` and
the number of bytes of a token id; then come its records, all numbers little-endian:

    length of the body, 8 bytes; its masked checksum, 4 bytes
    body: document id, 8 bytes (``NO_ID`` for none), then the token ids
    masked checksum of the body, 4 bytes

Checksums are CRC-32, rotated and shifted so that a checksum of data that holds
checksums keeps its strength. The index is a Parquet table beside the files with
the file, offset and place of every document. Only files that it lists count: it is
written by Spark's commit, so files of lost or repeated tasks stay unread.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import open_folder
from shoplens.llm.words import slices, split_words

HEADER = b"tokens\n"
NO_ID = -(2**63)
#: Different pieces of text whose token ids a worker remembers.
MEMORY_PIECES = 500_000

#: Last bytes of white space outside ASCII, whose first byte is C2, E1, E2 or E3.
_WIDE_SPACE = np.isin(np.arange(256), [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
_LETTER = np.isin(np.arange(256), [*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"])
_INDEX = "id long, part int, number int, file string, offset long, place long, n_tokens long"
_SEQUENCE = "id long, start long, n_tokens long, token_ids binary"


def _masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def _splits_at_spaces(tokenizer: str) -> bool:
    """Whether no token reaches from a character into white space after it, or from a letter into punctuation."""
    parts = json.loads(tokenizer)
    split = parts["pre_tokenizer"] or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    alone = not any(t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in parts["added_tokens"])
    return bool(plain and alone and not any(parts[k] for k in ("normalizer", "truncation", "padding")))


def _pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Texts cut before white space and between ASCII letters and punctuation; the pieces, and each text's first one."""
    words = split_words(texts)
    data, ends = words.data, words.ends
    behind = lambda k: data[np.maximum(ends - k, 0)]
    wide = _WIDE_SPACE[behind(1)] & ((behind(2) == 0xC2) | ((behind(3) >= 0xE1) & (behind(3) <= 0xE3)))
    control = (behind(1) >= 0x1C) & (behind(1) <= 0x1F)
    marks = np.zeros(len(data) + 1, dtype=bool)
    marks[1:-1] = _LETTER[data[:-1]] & ~_LETTER[data[1:]] & (data[1:] < 0x80)
    marks[ends] = ~(wide | control)
    marks[words.offsets] = True
    cuts = np.flatnonzero(marks)
    pieces = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data))
    return pieces, np.searchsorted(cuts, words.offsets)


class Encoder:
    """Encodes whole texts to the bytes of their token ids.

    Where the tokenizer allows it, texts are cut into pieces that share no token and
    each different piece is encoded once; that gives the same ids.
    """

    def __init__(self, tokenizer: str, width: int):
        self._tokenizer = tokenizers.Tokenizer.from_str(tokenizer)
        self._by_piece, self._letter, self._known = _splits_at_spaces(tokenizer), {2: "H", 4: "I"}[width], {}
        self._added = "|".join(re.escape(t["content"]) for t in json.loads(tokenizer)["added_tokens"]) or "$^"

    def _ids(self, texts: list[str]) -> Iterator[bytes]:
        for at in range(0, len(texts), 10_000):
            for encoded in self._tokenizer.encode_batch_fast(texts[at : at + 10_000], add_special_tokens=False):
                ids = encoded.ids
                yield struct.pack(f"<{len(ids)}{self._letter}", *ids)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The token ids of texts of up to 2 GB altogether; null is refused."""
        if not self._by_piece:
            return [*self._ids(texts.to_pylist())]
        special = pc.match_substring_regex(texts, self._added)  # texts with an added token's string stay whole
        pieces, first = _pieces(pc.if_else(special, "", texts))
        pieces = pieces.dictionary_encode()
        different = pieces.dictionary.to_pylist()
        new = [p for p in different if p not in self._known]
        if len(self._known) + len(new) > MEMORY_PIECES:
            self._known, new = {}, different
        self._known.update(zip(new, self._ids(new)))
        joined = pa.array([self._known[p] for p in different], pa.large_binary()).take(pieces.indices)
        _, offsets, data = joined.buffers()
        ends = np.frombuffer(offsets, dtype=np.int64)[first]
        data = memoryview(data or b"")
        found = [bytes(data[low:high]) for low, high in zip(ends, ends[1:])]
        rows = np.flatnonzero(special)
        for row, ids in zip(rows, self._ids(texts.take(pa.array(rows)).to_pylist())):
            found[row] = ids
        return found


@lru_cache(maxsize=1)
def _encoder(tokenizer: str, width: int) -> Encoder:
    """One encoder for all tasks of a worker, with what it remembers."""
    return Encoder(tokenizer, width)


def _write(folder: str, tokenizer: str, width: int, end: int | None, most_bytes: int):
    last = b"" if end is None else end.to_bytes(width, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        store, root = open_folder(folder)
        encoder, part = _encoder(tokenizer, width), TaskContext.get().partitionId()
        out, number, name, offset, place = None, -1, "", 0, 0
        try:
            for batch in slices(batches, "text"):
                rows = []
                for id_, body in zip(batch.column("id").to_pylist(), encoder.encode(batch.column("text"))):
                    tokens = (len(body) + len(last)) // width
                    body = struct.pack("<q", NO_ID if id_ is None else id_) + body + last
                    length = struct.pack("<Q", len(body))
                    record = b"".join([length, struct.pack("<I", _masked(length)), body, struct.pack("<I", _masked(body))])
                    if out is None or offset + len(record) > most_bytes:
                        if out is not None:
                            out.close()
                        number, name = number + 1, f"{part:06d}-{uuid.uuid4().hex}.tokens"
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                        out.write(HEADER + bytes([width]))
                        offset, place = len(HEADER) + 1, 0
                    out.write(record)
                    rows.append((id_, part, number, name, offset, place, tokens))
                    offset, place = offset + len(record), place + tokens
                kinds = (pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[f.split()[0] for f in _INDEX.split(", ")])
        finally:
            if out is not None:
                out.close()

    return write


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    end_id: int | None = 2,
    most_bytes: int = 64 << 20,
) -> DataFrame:
    """Encode every whole text, write the files below ``folder`` (new, on storage that all tasks share) and return the index.

    ``tokenizer_file`` is a tokenizers JSON file that the driver can read. ``end_id``, if given, follows
    every document. Files have up to ``most_bytes``, or a single larger record.
    Token ids take two bytes where the vocabulary allows it, else four.

    The index has a row for each document: ``id``, ``part``, ``number`` (files are in order of these two), ``file``,
    ``offset`` in bytes, ``place`` (token ids before it in its file) and ``n_tokens``.
    A null text is empty. Rows without an id come first; rows with equal
    ids are documents of their own, in order of their texts' hashes. Other columns are ignored.
    An empty table gives an empty index.
    """
    store, root = open_folder(folder)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    largest = max(tokenizers.Tokenizer.from_str(tokenizer).get_vocab_size() - 1, end_id or 0)
    store.create_dir(f"{root}/data", recursive=True)
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    # The hash deals rows with one id over several tasks.
    rows = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.xxhash64(text).alias("hash"), text.alias("text"))
    ordered = rows.repartitionByRange("id", "hash").sortWithinPartitions("id", "hash").select("id", "text")
    write = _write(f"{folder}/data", tokenizer, 2 if largest < 1 << 16 else 4, end_id, most_bytes)
    ordered.mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def _record(stream: pa.NativeFile, name: str, width: int) -> tuple[int | None, bytes] | None:
    """The next record's document id and token ids as 32-bit numbers; None at the end of the file."""
    head = stream.read(12)
    if not head:
        return None
    length, check = struct.unpack("<QI", head)
    if _masked(head[:8]) != check:
        raise ValueError(f"{name}: the length of a record doesn't match its checksum")
    body = stream.read(length)
    if len(body) < length or struct.pack("<I", _masked(body)) != stream.read(4):
        raise ValueError(f"{name}: a record doesn't match its checksum")
    id_ = int.from_bytes(body[:8], "little", signed=True)
    ids = np.frombuffer(body, dtype=f"<u{width}", offset=8).astype("<u4").tobytes()
    return (None if id_ == NO_ID else id_), ids


def _open(store, path: str) -> tuple[pa.NativeFile, int]:
    stream = store.open_input_file(path)
    head = stream.read(len(HEADER) + 1)
    if head[:-1] != HEADER:
        raise ValueError(f"{path} isn't a token file")
    return stream, head[-1]


def read_document(folder: str, file: str, offset: int) -> np.ndarray:
    """Token ids of the document that the index places at ``offset`` of ``file``."""
    store, root = open_folder(folder)
    stream, width = _open(store, f"{root}/data/{file}")
    with stream:
        stream.seek(offset)
        return np.frombuffer(_record(stream, file, width)[1], dtype="<u4")


def _read(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        make = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[f.split()[0] for f in _SEQUENCE.split(", ")])
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                stream, width = _open(store, f"{root}/data/{name}")
                rows, size = [], 0
                with stream:
                    while record := _record(stream, name, width):
                        id_, ids = record
                        rows.append((id_, start, len(ids) // 4, ids))
                        start, size = start + len(ids) // 4, size + len(ids)
                        if size > 8 << 20 or len(rows) >= 10_000:
                            yield make(rows)
                            rows, size = [], 0
                if rows:
                    yield make(rows)

    return read


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents below ``folder``, read from the files and checked against their checksums.

    Columns: ``id``, ``start`` (token ids of all documents before it), ``n_tokens`` and
    ``token_ids``, little-endian unsigned 32-bit numbers.
    """
    index = spark.read.parquet(f"{folder}/index")
    files = index.groupBy("part", "number", "file").agg(F.sum("n_tokens").alias("tokens"))
    # One row for each file: a window over all of them stays small.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    tasks = max(1, index.select("file").distinct().count())
    return files.repartition(tasks, "file").mapInArrow(_read(folder), _SEQUENCE)
