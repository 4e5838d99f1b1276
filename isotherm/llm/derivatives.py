"""Metadata and plain-text derivatives of a crawl's WARC response records.

Each response produces a `metadata` record and a `conversion` record. The first is a JSON block with
all WARC and HTTP headers, the digests, and the page's title and links; the second holds the text.
Both reference the response in `WARC-Refers-To`. Their ids are derived from the response id, so task
retries and reruns write identical bytes. No shuffle is required.
"""

import codecs
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from isotherm.llm.arrays import byte_lengths, slice_by_size
from isotherm.llm.markup import Page, parse_page
from isotherm.llm.warc import Message, build_record, digest, digest_matches

# Payloads that decompress beyond this size are treated as decompression bombs and reported.
MAX_DECOMPRESSED_BYTES = 2**28

_DERIVED_RECORD_SCHEMA = pa.schema(
    {
        "warc_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "source_digest": pa.string(),
        "problem": pa.string(),
        "record": pa.binary(),
    }
)
_PLAIN_TEXT_CONTENT_TYPE = "text/plain; charset=utf-8"
_HTML_TYPES = ("text/html", "application/xhtml+xml", "")
_CHARSET_PATTERN = re.compile(rb"charset\s*=\s*[\"']?([\w:.-]+)", re.IGNORECASE)
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")

# Maps HTTP Content-Encoding values to Arrow codec names.
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}

# Charsets that browsers decode as a superset, and codecs that pages are not allowed to select.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "shift_jis": "cp932",
}
_DISALLOWED_CODECS = (
    "idna",
    "punycode",
    "raw-unicode-escape",
    "unicode-escape",
    "utf-7",
)


def derive_records(records: DataFrame, created_at: str | None = None) -> DataFrame:
    """Return one row per record derived from the binary `record` column.

    Output columns are `warc_type`, `record_id`, `refers_to`, `target_uri`, `source_digest` (the
    payload digest), `problem` and `record`. `created_at` sets `WARC-Date` and defaults to the
    response's date.

    - Record types other than `response` are skipped. Duplicate records produce duplicate rows.
    - An empty page produces an empty conversion. A non-text payload produces only metadata.
    - `problem` is null, `digest mismatch`, `truncated`, or `undecodable` (which has no conversion).
    - A null or malformed record produces one row with only `problem` set, to `unreadable`.
    """

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(byte_lengths(batch["record"]), 2**22):
                raw_records = batch["record"][chunk].to_pylist()
                rows = [
                    row
                    for raw in raw_records
                    for row in _build_derived_records(raw, created_at)
                ]
                yield pa.RecordBatch.from_pylist(rows, _DERIVED_RECORD_SCHEMA)

    return records.select("record").mapInArrow(
        derive_batches, from_arrow_schema(_DERIVED_RECORD_SCHEMA)
    )


def _build_derived_records(raw: bytes | None, created_at: str | None) -> Iterator[dict]:
    source = Message(raw or b"")
    source_id = source.get("WARC-Record-ID")
    length = source.declared_length()
    if not source.first_line.startswith("WARC/") or not source_id or length is None:
        yield {"problem": "unreadable"}
        return
    if source.get("WARC-Type") != "response":
        return
    block = source.body[:length]
    http = Message(block) if block.startswith(b"HTTP/") else None
    payload, page, problem = http.body if http else block, None, None
    try:
        page = _extract_page(http) if http else None
    except (OSError, ValueError, zlib.error):
        problem = "undecodable"
    digest_checks = (("WARC-Block-Digest", block), ("WARC-Payload-Digest", payload))
    if len(block) < length:
        problem = "truncated"
    elif any(
        digest_matches(source.get(header), data) is False
        for header, data in digest_checks
    ):
        problem = "digest mismatch"

    uri = source.get("WARC-Target-URI")
    date = source.get("WARC-Date")
    source_digest = source.get("WARC-Payload-Digest") or digest(payload)

    def build_row(
        warc_type: str,
        content_type: str,
        content: bytes,
        concurrent_to: str | None = None,
    ) -> dict:
        record_id = (
            f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{warc_type}')}>"
        )
        headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": created_at or date,
            "WARC-Target-URI": uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": concurrent_to,
            "WARC-Truncated": (
                source.get("WARC-Truncated") if warc_type == "conversion" else None
            ),
            "Content-Type": content_type,
        }
        record = build_record(headers.items(), content)
        values = warc_type, record_id, source_id, uri, source_digest, problem, record
        return dict(zip(_DERIVED_RECORD_SCHEMA.names, values))

    conversion_row = page and build_row(
        "conversion", _PLAIN_TEXT_CONTENT_TYPE, page.text.encode(errors="replace")
    )
    envelope = _build_metadata_block(source, http, page, source_digest, problem)
    yield build_row(
        "metadata",
        "application/json",
        envelope,
        conversion_row and conversion_row["record_id"],
    )
    if conversion_row:
        yield conversion_row


def _build_metadata_block(
    source: Message,
    http: Message | None,
    page: Page | None,
    payload_digest: str,
    problem: str | None,
) -> bytes:
    """Build a metadata record's JSON block. Headers are lists of pairs because names may repeat."""
    envelope = {"Format": source.first_line, "WARC-Headers": source.fields}
    envelope |= {"Payload-Digest": payload_digest, "Problem": problem}
    if http:
        envelope["HTTP"] = {"Status-Line": http.first_line, "Headers": http.fields}
    if page:
        envelope["HTML"] = {
            "Title": page.title,
            "Metas": page.metas,
            "Links": page.links,
        }
    return json.dumps({"Envelope": envelope}).encode()


def _extract_page(http: Message) -> Page | None:
    content_type = http.get("Content-Type") or ""
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in _HTML_TYPES and media_type != "text/plain":
        return None
    body = http.body
    if "chunked" in (http.get("Transfer-Encoding") or "").lower():
        body = _dechunk_body(body)
    for encoding in reversed(
        (http.get("Content-Encoding") or "").lower().replace(",", " ").split()
    ):
        if body and encoding != "identity":
            body = _decompress_body(body, encoding)
        if len(body) > MAX_DECOMPRESSED_BYTES:
            raise ValueError("the payload inflates too far")
    text = _decode_body(body, content_type)
    return Page(text) if media_type == "text/plain" else parse_page(text)


def _decompress_body(body: bytes, encoding: str) -> bytes:
    """Decompress one content encoding, stopping once the output exceeds `MAX_DECOMPRESSED_BYTES`."""
    if encoding in _ARROW_CODECS:
        stream = pa.CompressedInputStream(
            pa.BufferReader(body), _ARROW_CODECS[encoding]
        )
        decompressed = bytearray()
        while len(decompressed) <= MAX_DECOMPRESSED_BYTES and (
            chunk := stream.read(2**20)
        ):
            decompressed += chunk
        return bytes(decompressed)
    try:
        return zlib.decompressobj(zlib.MAX_WBITS | 32).decompress(
            body, MAX_DECOMPRESSED_BYTES + 1
        )
    except zlib.error:
        if encoding != "deflate":
            raise
        # Many servers send raw deflate, without the zlib header that the standard requires.
        return zlib.decompressobj(-zlib.MAX_WBITS).decompress(
            body, MAX_DECOMPRESSED_BYTES + 1
        )


def _dechunk_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding, unless the crawler already did so but kept the header."""
    chunks, offset = [], 0
    while (size_match := _CHUNK_SIZE_PATTERN.match(body, offset)) and (
        size := int(size_match[1], 16)
    ):
        offset = min(size_match.end() + size, len(body))
        chunks.append(body[size_match.end() : offset])
    return b"".join(chunks) if chunks or size_match else body


def _decode_body(body: bytes, content_type: str) -> str:
    """Decode using the BOM, the header charset, the in-page charset or UTF-8, in that order."""
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    if not body.startswith(codecs.BOM_UTF8):
        # A page must declare its charset in the first 1,024 bytes. If the declaration is readable
        # as ASCII, the page cannot be UTF-16.
        page_charsets = [
            charset
            for charset in _CHARSET_PATTERN.findall(body[:1024])
            if b"utf-16" not in charset.lower()
        ]
        for charset in _CHARSET_PATTERN.findall(content_type.encode()) + page_charsets:
            try:
                if (
                    codec := codecs.lookup(charset.decode()).name
                ) not in _DISALLOWED_CODECS:
                    return body.decode(_CHARSET_SUPERSETS.get(codec, codec), "replace")
            except (LookupError, UnicodeError):
                continue
    return body.decode("utf-8-sig", "replace")
