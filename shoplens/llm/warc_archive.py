"""Write pages to WARC archives and read them back.

Records are sorted by id and cut into shards of like size at ids that depend on
the data alone, so the same pages always give the same files. A task writes one
shard at a time and begins a new file when the compressed size would pass the
limit. Files get temporary names first; a manifest lists those of the attempts
that Spark accepted, and only these are then renamed, so tasks that fail or run
twice leave nothing in the archive.

Digests and lengths are computed anew. Of pages with equal payloads, the one with
the smallest id is stored in full and the others become ``revisit`` records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import open_folder

#: Least payload in one shard, on average, and ids drawn for each shard to find where to cut.
SHARD_BYTES = 48 << 20
#: Payload in one shard, in file limits: pages shrink to a half or less, so that a shard usually spans several files.
SHARD_FILES = 6
DRAWS = 64
#: Shards at most, so that ids drawn and cuts between shards stay few megabytes; larger archives get larger shards.
MOST_SHARDS = 50_000

_MANIFEST = "shard int, file int, temporary string, name string, records long, bytes long"
_PAGES = "id long, url string, record_type string, payload string, payload_bytes long, payload_digest string, refers_to long"


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    head = "".join(f"{name}: {value}\r\n" for name, value in headers)
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def _record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts)))}>"


def _page_record(page: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    digest = _digest(payload)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = first is not None
    block = block if revisit else block + payload
    target = urllib.parse.quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else "about:blank"
    headers = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", _record_id(page, digest)),
        ("WARC-Date", date),
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Block-Digest", f"sha1:{_digest(block)}"),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    if page is not None:
        headers.append(("Page-ID", str(page)))
    if revisit:
        headers += [
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ("WARC-Refers-To", _record_id(first, digest)),
            ("Refers-To-Page-ID", str(first)),
        ]
    return _record(headers, block)


def _write(folder: str, most_bytes: int, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        out, shard, number, size, records, name, done = None, None, 0, 0, 0, "", []

        def close() -> None:
            nonlocal out
            if out is not None:
                out.close()
                done.append((shard, number, name, f"pages-{shard:06d}-{number:05d}.warc.gz", records, size))
                out = None

        revisit, first = None, None  # the page and digest that the next rows have, if a note came before them
        for batch in batches:
            for own, page, digest, note, url, payload in zip(*(batch.column(k) for k in range(6))):
                own, page, digest = own.as_py(), page.as_py(), digest.as_py()
                if note.is_valid:
                    revisit, first = (page, digest), note.as_py()
                    continue
                earlier = first if page is not None and (page, digest) == revisit else None
                member = _page_record(page, url.as_py(), payload.as_py().encode(), earlier, date)
                if own != shard:
                    close()
                    shard, number = own, -1
                if out is None or (size + len(member) > most_bytes and records):
                    close()
                    number, records, name = number + 1, 0, f"{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{root}/temporary/{name}", compression=None)
                    info = [("WARC-Type", "warcinfo"), ("WARC-Record-ID", _record_id(shard, number, date)), ("WARC-Date", date), ("Content-Type", "application/warc-fields")]
                    size = out.write(_record(info, b"format: WARC File Format 1.1\r\n"))
                out.write(member)
                size, records = size + len(member), records + 1
        close()
        if done:
            yield pa.RecordBatch.from_pandas(pd.DataFrame(done, columns=["shard", "file", "temporary", "name", "records", "bytes"]).astype({"shard": "int32", "file": "int32"}), preserve_index=False)

    return write


def _rename(folder: str):
    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        for batch in batches:
            for old, new in zip(batch.column("temporary").to_pylist(), batch.column("name").to_pylist()):
                if store.get_file_info(f"{root}/temporary/{old}").type != pafs.FileType.NotFound:  # else an earlier attempt did it
                    store.move(f"{root}/temporary/{old}", f"{root}/{new}")
            yield batch

    return rename


def write_warc(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    most_bytes: int = 8 << 20,
    least_revisit_bytes: int = 0,
    date: str = "2025-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per row below ``folder`` (new, on storage that all tasks share) and return the manifest.

    The manifest has the files' names, records and sizes, and is stored beside
    them as ``manifest``. Files have up to ``most_bytes``, or a single larger record;
    a task writes several of them, so large files suit large archives only. Payloads are UTF-8; a null page is empty. Pages with
    equal payloads of ``least_revisit_bytes`` or more refer to the one with the
    smallest id; rows that repeat that id are stored in full too, and so are rows
    without an id. An empty table gives an empty manifest. Other columns are ignored.
    """
    spark = pages.sparkSession
    store, root = open_folder(folder)
    store.create_dir(f"{root}/temporary", recursive=True)
    pages = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"), F.coalesce(F.col(html_column), F.lit("")).alias("html"))

    digest = F.sha1(F.col("html").cast("binary"))
    slim = pages.select("id", F.octet_length("html").alias("size"), digest.alias("digest"))
    slim.write.parquet(f"{folder}/temporary/digests")
    slim = spark.read.parquet(f"{folder}/temporary/digests")
    firsts = slim.filter(F.col("size") >= least_revisit_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    revisits = slim.join(firsts, "digest").filter("id > first").select("id", "digest", "first").distinct()

    rows, size = slim.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    shards = min(MOST_SHARDS, int(size // max(SHARD_BYTES, SHARD_FILES * most_bytes)) + 1)
    every = max(1, rows // (shards * DRAWS))
    drawn = slim.filter(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).select("id").distinct().toPandas()["id"].dropna().sort_values().to_numpy()
    cuts = drawn[len(drawn) * np.arange(1, shards) // shards] if len(drawn) else np.zeros(0, dtype=np.int64)

    @F.pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.fillna(-(2**63)).to_numpy(), side="right"))

    # Notes of what a page's payload refers to sort before the rows with that page and payload, so pages are shuffled once.
    notes = revisits.withColumns({"url": F.lit(None).cast("string"), "html": F.lit(None).cast("string")})
    records = (
        pages.withColumns({"digest": digest, "first": F.lit(None).cast("long")}).unionByName(notes)
        .select(shard_of("id").alias("shard"), "id", "digest", "first", "url", "html")
        .repartitionById(shards, "shard").sortWithinPartitions("shard", "id", "digest", F.col("first").desc_nulls_last(), "url", "html")
    )
    records.mapInArrow(_write(folder, most_bytes, date), _MANIFEST).write.parquet(f"{folder}/temporary/files")
    written = spark.read.parquet(f"{folder}/temporary/files")
    written.mapInArrow(_rename(folder), _MANIFEST).drop("temporary").write.parquet(f"{folder}/manifest")
    store.delete_dir(f"{root}/temporary")
    return spark.read.parquet(f"{folder}/manifest")


def _members(stream: pa.NativeFile) -> Iterator[bytes]:
    """The unpacked gzip members of a file, one at a time."""
    unpacker, parts, rest = zlib.decompressobj(31), [], b""
    while rest or (rest := stream.read(1 << 20)):
        parts.append(unpacker.decompress(rest))
        rest = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []


def _read(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        schema = pa.schema([("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])
        rows, size = [], 0
        for name in (name for batch in batches for name in batch.column("name").to_pylist()):
            with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                for member in _members(stream):
                    head, _, rest = member.partition(b"\r\n\r\n")
                    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                    if fields["WARC-Type"] not in ("response", "revisit"):
                        continue
                    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    full = fields["WARC-Type"] == "response"
                    if full and _digest(payload) != digest:
                        raise ValueError(f"{name}: the payload of {fields['WARC-Record-ID']} doesn't match its digest")
                    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    number = lambda key: int(fields[key]) if key in fields else None
                    rows.append((number("Page-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], payload.decode() if full else None, length, digest, number("Refers-To-Page-ID")))
                    size += len(payload)
                    if size > 8 << 20 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return read


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """All page records below ``folder``, one row each; payloads are checked against their digests.

    ``payload`` is null for revisits; ``payload_bytes`` and ``payload_digest`` are
    those of the full payload for every record.
    """
    files = spark.read.parquet(f"{folder}/manifest").select("name")
    return files.repartition(max(1, files.count()), "name").mapInArrow(_read(folder), _PAGES)
