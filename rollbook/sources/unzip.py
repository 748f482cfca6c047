"""Decompress ZIP members inside Spark tasks, since Spark has no reader for the format.

This module emits blocks of raw lines and leaves validation and parsing to the JVM. It imports
nothing from the package, so it can be pickled by value and shipped to executors.

Each input row has ``source``, the archive as bytes or as a URI, and selects one shard of its
members: every ``shares``-th member starting at index ``share``. Other columns are passed through.
"""

from __future__ import annotations

import io
import lzma
import re
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 4 << 20
INPUT_COLUMNS = ["source", "share", "shares"]
BLOCK_COLUMNS = "member string, first_line bigint, lines array<binary>"

# File access errors are deliberately excluded. They fail the task, which Spark then retries.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    RuntimeError,
    ValueError,
)
_BZIP2_CORRUPTION_MESSAGE = "Invalid data stream"


class Block(NamedTuple):
    """A chunk of complete lines from an archive member, without the trailing LF.

    ``text`` is None for an empty member. In a corruption sentinel, ``member`` is also None.
    """

    member: str | None
    first_line: int | None
    text: bytes | None


def _iter_members(file: BinaryIO, share: slice) -> Iterator[tuple[str, BinaryIO]]:
    archive = zipfile.ZipFile(file)
    for info in [info for info in archive.infolist() if info.filename.endswith(".txt")][
        share
    ]:
        if info.header_offset < 0:
            raise zipfile.BadZipFile("the archive's beginning is missing")
        with archive.open(info) as stream:
            yield info.filename, stream


def iter_archive_blocks(
    file: BinaryIO, block_bytes: int = BLOCK_BYTES, share: slice = slice(None)
) -> Iterator[Block]:
    """Stream the ``.txt`` members of a ZIP in one pass, ending with a sentinel if it is corrupt.

    Checksums are verified only at the end of a member, so a sentinel invalidates earlier blocks.
    """
    try:
        for name, stream in _iter_members(file, share):
            line_no = 1
            while text := stream.read(block_bytes):
                text = (text + stream.readline()).removesuffix(b"\n")
                yield Block(name, line_no, text)
                line_no += text.count(b"\n") + 1
            if line_no == 1:
                yield Block(name, None, None)
    except (*_CORRUPT_ARCHIVE_ERRORS, OSError) as error:
        if (
            not isinstance(error, _CORRUPT_ARCHIVE_ERRORS)
            and str(error) != _BZIP2_CORRUPTION_MESSAGE
        ):
            raise
        yield Block(None, None, None)


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _open_archives(batch: pa.RecordBatch) -> Iterator[tuple[BinaryIO, slice]]:
    for row in zip(*(batch[name] for name in INPUT_COLUMNS)):
        source, shard_index, num_shards = (value.as_py() for value in row)
        if isinstance(source, str):
            fs, path = resolve_uri(source)
            file = fs.open_input_file(path)
        else:
            file = io.BytesIO(source or b"")
        with file:
            yield file, slice(shard_index, None, num_shards)


def list_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List the directory at ``uri`` for each ``delivery``, producing one row per file."""
    for folder in (row for batch in batches for row in batch.to_pylist()):
        fs, path = resolve_uri(folder["uri"])
        if fs.get_file_info(path).type != FileType.Directory:
            continue
        archives = [
            {
                "delivery": folder["delivery"],
                "archive_name": entry.base_name,
                "received_at": entry.mtime,
                "size_bytes": entry.size,
                "uri": f"{folder['uri']}/{quote(entry.base_name)}",
            }
            for entry in fs.get_file_info(FileSelector(path))
            if entry.is_file
        ]
        if archives:
            yield pa.RecordBatch.from_pylist(archives)


def inflate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompress the input archives into blocks of lines, buffering only a few in memory."""
    for batch in batches:
        passthrough = batch.drop_columns(INPUT_COLUMNS)
        buffer: list[tuple[int, Block]] = []
        buffered_bytes = 0
        for row_index, (file, share) in enumerate(_open_archives(batch)):
            for block in iter_archive_blocks(file, share=share):
                buffer.append((row_index, block))
                buffered_bytes += len(block.text or b"")
                if buffered_bytes >= BLOCK_BYTES:
                    yield _to_batch(passthrough, buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield _to_batch(passthrough, buffer)


def _to_batch(
    passthrough: pa.RecordBatch, buffer: list[tuple[int, Block]]
) -> pa.RecordBatch:
    row_indices, blocks = zip(*buffer)
    members, first_lines, texts = zip(*blocks)
    return (
        passthrough.take(list(row_indices))
        .append_column("member", pa.array(members, pa.string()))
        .append_column("first_line", pa.array(first_lines, pa.int64()))
        .append_column("lines", pc.split_pattern(pa.array(texts, pa.binary()), b"\n"))
    )
