"""Read and write WARC records (ISO 28500) as a binary `record` column, without the separator."""

import gzip
import hashlib
import io
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.sources.files import FileSystem

WARC_VERSION = "WARC/1.1"
SEPARATOR = "\r\n\r\n"

_BATCH_BYTES = 2**23
_GZIP_LEVEL = 6
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)


class Message:
    """A WARC record or HTTP response, parsed into a start line, header fields and a body."""

    def __init__(self, raw: bytes):
        crlf_pos = raw.find(b"\n\r\n")
        lf_pos = raw.find(b"\n\n")
        header, _, self.body = raw.partition(
            b"\n\n" if crlf_pos < 0 or 0 <= lf_pos < crlf_pos else b"\n\r\n"
        )
        self.first_line, *lines = (
            header.decode(errors="replace").replace("\r", "").split("\n")
        )
        self.fields: list[tuple[str, str]] = []
        for line in lines:
            if line[:1] in (" ", "\t") and self.fields:
                name, value = self.fields.pop()
                self.fields.append((name, f"{value} {line.strip()}"))
            elif ":" in line:
                name, value = line.split(":", 1)
                self.fields.append((name.strip(), value.strip()))
        self._first_values = {
            name.lower(): value for name, value in reversed(self.fields)
        }

    def get(self, name: str) -> str | None:
        """Return the first value of a header field. The lookup is case-insensitive."""
        return self._first_values.get(name.lower())

    def declared_length(self) -> int | None:
        """Return the `Content-Length`, or None if it is missing or invalid."""
        value = self.get("Content-Length") or ""
        return int(value) if value.isdecimal() and len(value) < 19 else None


def digest(data: bytes, algorithm: str = "sha1") -> str:
    """Return the digest of `data` in the WARC header format, `algorithm:base32`."""
    return f"{algorithm}:{b32encode(hashlib.new(algorithm, data).digest()).decode()}"


def digest_matches(labelled_digest: str | None, data: bytes) -> bool | None:
    """Return whether a base32 or hex digest matches `data`, or None if it cannot be verified."""
    algorithm, _, expected = (labelled_digest or "").partition(":")
    if (algorithm := algorithm.lower().replace("-", "")) not in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    ):
        return None
    actual = hashlib.new(algorithm, data).digest()
    encodings = b32encode(actual).decode().rstrip("="), actual.hex().upper()
    return expected.upper().rstrip("=") in encodings


def build_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Build a WARC record, adding the block's digest and length and omitting fields set to None."""
    fields = [
        *fields,
        ("WARC-Block-Digest", digest(block)),
        ("Content-Length", str(len(block))),
    ]
    lines = [
        WARC_VERSION,
        *(f"{name}: {value}" for name, value in fields if value is not None),
    ]
    return ("\r\n".join(lines) + SEPARATOR).encode() + block


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files as (`path`, `record`) rows. Each file is read by one task.

    Files must be under 2 GB on disk and are decompressed as a stream. Bytes between records are
    skipped. The remainder of a truncated or corrupt file becomes a single null record.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_split_files, "path STRING, record BINARY")


def write_records(records: DataFrame, path: str) -> None:
    """Write the non-null records to a new directory, with one `.warc.gz` file per task.

    Each record is a separate gzip member, so an index can reference it by file offset.
    """
    members = F.arrow_udf(_build_truncated_gzip_members, "BINARY")("record").cast(
        "string"
    )
    # The text writer commits each task's output exactly once, even with retries.
    records.filter(F.col("record").isNotNull()).select(members).write.text(
        path, lineSep="\0"
    )
    fs = FileSystem(records.sparkSession, path)
    for name in fs.names(path):
        fs.rename(f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}.warc.gz")


def _build_truncated_gzip_members(records: pa.Array) -> pa.Array:
    """Gzip each record and drop the final zero byte, which the writer's line separator restores.

    That byte is the most significant byte of the uncompressed size. If it is nonzero, an empty
    member is appended first.
    """
    members = (
        gzip.compress(r.as_py() + SEPARATOR.encode(), _GZIP_LEVEL, mtime=0)
        for r in records
    )
    padded = (member + _EMPTY_MEMBER if member[-1] else member for member in members)
    return pa.array((member[:-1] for member in padded), pa.binary())


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_batch(path: pa.Scalar, records: list[bytes | None]) -> pa.RecordBatch:
        columns = [pa.repeat(path, len(records)), pa.array(records, pa.binary())]
        return pa.record_batch(columns, names=["path", "record"])

    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            is_gzipped = stream.peek(2)[:2] == b"\x1f\x8b"
            buffer = []
            buffer_bytes = 0
            for record in _iter_records(
                gzip.GzipFile(fileobj=stream) if is_gzipped else stream
            ):
                buffer.append(record)
                if (buffer_bytes := buffer_bytes + len(record or b"")) >= _BATCH_BYTES:
                    yield build_batch(path, buffer)
                    buffer, buffer_bytes = [], 0
            yield build_batch(path, buffer)


def _iter_records(stream: BinaryIO) -> Iterator[bytes | None]:
    try:
        for line in stream:
            if not line.startswith(b"WARC/"):
                continue
            parts = [line]
            while parts[-1].strip():
                parts.append(stream.readline())
            remaining_bytes = Message(b"".join(parts)).declared_length() or 0
            while remaining_bytes and (
                part := stream.read(min(remaining_bytes, _BATCH_BYTES))
            ):
                parts.append(part)
                remaining_bytes -= len(part)
            yield None if remaining_bytes else b"".join(parts)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None
