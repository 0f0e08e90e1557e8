"""Open the shared folder from tasks, to write and read files that Spark has no writer for."""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.fs as pafs

#: Hadoop's names for stores that Arrow knows under another name.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_folder(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder's address, and the folder's path in it.

    Takes plain paths and the addresses ``file:``, ``s3a://`` (also ``s3n://``,
    ``s3://``), ``gs://``, ``hdfs://``, ``viewfs://`` and ``abfss://``. Anything else is
    refused with a ValueError; callers open the folder before any other work.
    """
    scheme, colon, rest = folder.partition(":")
    if not colon or "/" in scheme:
        return pafs.LocalFileSystem(), folder
    address = f"file:///{rest.lstrip('/')}" if scheme == "file" else f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"
    try:
        return pafs.FileSystem.from_uri(re.sub(r"[ %]", lambda m: f"%{ord(m[0]):02X}", address))
    except pa.ArrowInvalid as error:
        raise ValueError(
            f"{folder!r}: tasks can't write files to {scheme!r} addresses; use a folder on file:, s3a:, gs:, hdfs: or abfss: storage"
        ) from error
