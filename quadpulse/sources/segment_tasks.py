"""Segment processing functions that run in Python on the executors.

On a corrupt file, Spark's built-in gzip reader either fails the job or keeps the lines read before
the error. A corrupt segment must be rejected entirely, so files are decompressed here instead.
"""

import gzip
import hashlib
import io
import sys
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle these functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
# Files are split into chunks on this delimiter. Any two bytes would work: a given pair occurs
# about every 64 kB in compressed data.
CHUNK_DELIMITER = b"\r\n"

BLOCK_SCHEMA = pa.schema(
    {"object_name": pa.string(), "first_line": pa.int64(), "text": pa.string()}
)
DIGEST_SCHEMA = pa.schema(
    {"object_name": pa.string(), "digest": pa.binary(), "unpacked_bytes": pa.int64()}
)
WRITE_RESULT_SCHEMA = pa.schema({"files": pa.int64()})

_GZIP_ERRORS = (gzip.BadGzipFile, EOFError, zlib.error)

Batches = Iterator[pa.RecordBatch]
Chunks = Iterator[bytes]


class _ChunkReader(io.RawIOBase):
    def __init__(self, chunks: Chunks):
        self._chunks = filter(None, chunks)
        self._rest = memoryview(b"")

    def readinto(self, buffer) -> int:
        self._rest = self._rest or memoryview(next(self._chunks, b""))
        count = min(len(buffer), len(self._rest))
        buffer[:count], self._rest = self._rest[:count], self._rest[count:]
        return count


def _iter_objects(batches: Batches) -> Iterator[tuple[str, Chunks | None]]:
    """Yield each object's name and compressed bytes from one table row or consecutive file rows."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for name, object_rows in groupby(rows, itemgetter("object_name")):
        for row in object_rows:
            if "size" in row:
                yield name, _iter_file_chunks(row, object_rows)
                break
            yield name, (
                None if row["object_bytes"] is None else iter([row["object_bytes"]])
            )


def _iter_file_chunks(first_row: dict, remaining_rows: Iterator[dict]) -> Chunks:
    """Restore CHUNK_DELIMITER after each chunk. The file size determines if the last had one."""
    remaining_bytes = first_row["size"]
    for row in chain([first_row], remaining_rows):
        yield (chunk := (row["object_bytes"] + CHUNK_DELIMITER)[:remaining_bytes])
        remaining_bytes -= len(chunk)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )


def _decompress_blocks(chunks: Chunks | None) -> Iterator[bytes]:
    """Yield decompressed blocks of about BLOCK_BYTES, each ending on a line boundary."""
    if chunks is None:
        raise EOFError("the object could not be fetched")
    with gzip.GzipFile(fileobj=_ChunkReader(chunks), mode="rb") as stream:
        while block := stream.read(BLOCK_BYTES):
            yield block + stream.readline()


def _iter_numbered_blocks(chunks: Chunks | None) -> Iterator[tuple[int, str | None]]:
    """Yield at least one `(first_line, text)` block per object.

    The gzip checksum comes last, so corruption may be detected after blocks have been yielded.
    """
    first_line = 1
    try:
        for block in _decompress_blocks(chunks):
            lines = block.removesuffix(b"\n")
            yield first_line, lines.decode()
            first_line += lines.count(b"\n") + 1
    except (*_GZIP_ERRORS, UnicodeDecodeError):
        yield first_line, None
    else:
        if first_line == 1:
            yield 1, ""


def unpack(batches: Batches) -> Batches:
    """Decompress objects into blocks of lines. A corrupt object's last block has null text."""
    rows, batch_size = [], 0
    for name, chunks in _iter_objects(batches):
        for first_line, text in _iter_numbered_blocks(chunks):
            rows.append((name, first_line, text))
            batch_size += len(name) + len(text or "")
            if batch_size >= BATCH_BYTES:
                yield _to_record_batch(rows, BLOCK_SCHEMA)
                rows, batch_size = [], 0
    yield _to_record_batch(rows, BLOCK_SCHEMA)


def fingerprint(batches: Batches) -> Batches:
    """Compute the SHA-256 and size of each decompressed object, skipping corrupt objects."""
    rows = []
    for name, chunks in _iter_objects(batches):
        digest, size = hashlib.sha256(), 0
        try:
            for block in _decompress_blocks(chunks):
                digest.update(block)
                size += len(block)
        except _GZIP_ERRORS:
            continue
        rows.append((name, digest.digest(), size))
    yield _to_record_batch(rows, DIGEST_SCHEMA)


def write_files(folder_uri: str, batches: Batches) -> Batches:
    """Write each object to a file named after it. Task retries are idempotent."""
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    filesystem, folder = fs.FileSystem.from_uri(
        folder_uri.replace("s3a://", "s3://", 1)
    )
    for batch in batches:
        for name, compressed_bytes in zip(
            batch["object_name"].to_pylist(), batch["object_bytes"]
        ):
            with filesystem.open_output_stream(
                f"{folder}/{name}", compression=None
            ) as stream:
                stream.write(compressed_bytes.as_buffer())
        yield _to_record_batch([(batch.num_rows,)], WRITE_RESULT_SCHEMA)
