"""Test WARC files and their derivatives. All sites, pages and corrupt records are synthetic."""

import gzip
import json
import zlib
from base64 import b32encode
from hashlib import sha1

import pyarrow as pa
import pytest

from isotherm.llm import warc
from isotherm.llm.__main__ import run
from isotherm.llm.derivatives import derive_records
from isotherm.llm.markup import parse_page
from tests.building import table
from tests.by_hand import group_by_key
from tests.comparing import assert_rows, collect_records
from tests.llm.corpus import with_conflicting_columns

PAGE_HTML = (
    '<!DOCTYPE html><title>Caf&eacute;</title><meta name=robots content="a > b">'
    '<script src="s.js">var t = "</p>";</script><!-- <p>no</p> --><h1>One\n two</h1>'
    "<p>3 < 4, <A HREF='/x?a=1&amp;b'>a <b>li</b>nk</A><br>é"
)
EXPECTED_TEXT = "One two\n3 < 4, a link\né"


def response(name: str, body: bytes, *headers: str, kind: str = "response") -> bytes:
    http_response = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:{name}>",
        "WARC-Date": "2025-03-19T00:00:00Z",
        "WARC-Target-URI": f"https://example.org/{name}",
        "WARC-Payload-Digest": sha1_label(body),
    }
    return warc.build_record(fields.items(), http_response)


def sha1_label(data: bytes) -> str:
    return "sha1:" + b32encode(sha1(data).digest()).decode()


def create_warc_df(spark, records):
    return with_conflicting_columns(
        table(spark, [(record,) for record in records], "record BINARY")
    )


def test_derivatives_reference_source_response_and_preserve_headers(spark):
    source = response(
        "a", PAGE_HTML.encode(), "Set-Cookie: a", "Set-Cookie: b", "X-Long: c", " d"
    )
    rows = collect_records(derive_records(create_warc_df(spark, [source, source])))
    assert rows[:2] == rows[2:]
    assert [row.warc_type for row in rows[:2]] == ["metadata", "conversion"]
    metadata, conversion = (warc.Message(row.record) for row in rows[:2])
    for record in (metadata, conversion):
        assert record.get("WARC-Refers-To") == "<urn:a>"
        assert record.get("WARC-Target-URI") == "https://example.org/a"
        assert record.get("WARC-Block-Digest") == sha1_label(record.body)
        assert record.declared_length() == len(record.body)
    assert metadata.get("WARC-Concurrent-To") == conversion.get("WARC-Record-ID")
    assert metadata.get("WARC-Record-ID") == rows[0].record_id != rows[1].record_id
    assert conversion.body.decode() == EXPECTED_TEXT

    envelope = json.loads(metadata.body)["Envelope"]
    assert list(map(tuple, envelope["WARC-Headers"])) == warc.Message(source).fields
    assert (
        envelope["Payload-Digest"]
        == rows[0].source_digest
        == sha1_label(PAGE_HTML.encode())
    )
    expected_headers = [["Set-Cookie", "a"], ["Set-Cookie", "b"], ["X-Long", "c d"]]
    assert envelope["HTTP"]["Headers"] == expected_headers
    assert envelope["HTML"] == {
        "Title": "Café",
        "Metas": [{"name": "robots", "content": "a > b"}],
        "Links": [
            {"path": "SCRIPT@/src", "url": "s.js"},
            {"path": "A@/href", "url": "/x?a=1&b", "text": "a link"},
        ],
    }


def test_decodes_payloads_and_reports_corrupt_records(spark):
    gzipped = gzip.compress(b"<p>zipped")
    long_text = "word " * 400_000 + "end"
    chunked = b"".join(
        b"%x\r\n%b\r\n" % (len(c), c) for c in (gzipped[:4], gzipped[4:], b"")
    )
    records = [
        response(
            "chunked", chunked, "Transfer-Encoding: chunked", "Content-Encoding: gzip"
        ),
        response(
            "latin", b"caf\xe9 <b>", "Content-Type: text/plain; charset=ISO-8859-1"
        ),
        response(
            "declared",
            b"<meta charset=cp1251>\xe4\xe0",
            "Content-Type: text/html;charset=x",
        ),
        response("empty", b""),
        response("long", long_text.encode()),
        response("image", b"GIF89a", "Content-Type: image/gif"),
        response("broken", b"not zipped", "Content-Encoding: gzip"),
        response("altered", b"before").replace(b"before", b"after!"),
        response("cut", b"whole")[:-2],
        response("request", b"", kind="request"),
        *(None, b"", b"\xff junk"),
    ]
    rows = collect_records(derive_records(create_warc_df(spark, records)))
    texts = {
        r.refers_to: warc.Message(r.record).body
        for r in rows
        if r.warc_type == "conversion"
    }
    errors_by_id = group_by_key((row.refers_to, row.problem) for row in rows)
    assert {
        record_id: (texts.get(record_id), errors[0])
        for record_id, errors in errors_by_id.items()
    } == {
        "<urn:chunked>": (b"zipped", None),
        "<urn:latin>": ("café <b>".encode(), None),
        "<urn:declared>": ("да".encode(), None),
        "<urn:empty>": (b"", None),
        "<urn:long>": (long_text.encode(), None),
        "<urn:image>": (None, None),
        "<urn:broken>": (None, "undecodable"),
        "<urn:altered>": (b"after!", "digest mismatch"),
        "<urn:cut>": (b"who", "truncated"),
        None: (None, "unreadable"),
    }
    assert len(errors_by_id[None]) == 3
    assert derive_records(create_warc_df(spark, [])).isEmpty()


def test_page_decoding_matches_browser_behaviour(spark):
    page = "<p>“é”".encode()
    brotli, zstd = (
        pa.compress(page, codec, asbytes=True) for codec in ("brotli", "zstd")
    )
    records = [
        response("brotli", brotli, "Content-Encoding: br"),
        response("zstd", zstd, "Content-Encoding: zstd"),
        response("twice", gzip.compress(brotli), "Content-Encoding: br, GZIP"),
        response("deflate", zlib.compress(page), "Content-Encoding: deflate"),
        response("bare", zlib.compress(page, wbits=-15), "Content-Encoding: deflate"),
        response(
            "superset", b"\x93\xe9\x94", "Content-Type: text/html; charset=latin1"
        ),
        response("impossible", b"<meta charset=UTF-16LE>" + page),
        response("hostile", page, "Content-Type: text/html; charset=unicode_escape"),
    ]
    corrupt_record = response("broken", b"not compressed", "Content-Encoding: zstd")
    rows = collect_records(
        derive_records(create_warc_df(spark, [*records, corrupt_record]))
    )
    texts = [
        warc.Message(row.record).body for row in rows if row.warc_type == "conversion"
    ]
    assert texts == ["“é”".encode()] * len(records)
    assert {r.refers_to: r.problem for r in rows if r.problem} == {
        "<urn:broken>": "undecodable"
    }


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    records = [
        response("small", b"\0"),
        response("large", bytes(2**24)),
        response("empty", b""),
    ]
    warc.write_records(
        create_warc_df(spark, records).coalesce(1), str(tmp_path / "crawl")
    )
    (part_file,) = (tmp_path / "crawl").glob("part-*.warc.gz")
    remaining, members = part_file.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert list(filter(None, members)) == [record + b"\r\n\r\n" for record in records]


def test_warc_derivatives_command_writes_derivative_files(spark, tmp_path):
    crawl_dir = str(tmp_path / "crawl")
    derived_dir = str(tmp_path / "derived")
    warc.write_records(
        create_warc_df(spark, [response("a", PAGE_HTML.encode())]), crawl_dir
    )
    run(spark, "warc-derivatives", crawl_dir, derived_dir)
    records = [
        warc.Message(row.record)
        for row in collect_records(warc.read_records(spark, derived_dir))
    ]
    assert [record.get("WARC-Type") for record in records] == ["metadata", "conversion"]
    assert records[1].body.decode() == EXPECTED_TEXT


def test_reads_records_from_gzipped_truncated_and_uncompressed_files(spark, tmp_path):
    records = [
        response("a", bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n"),
        response("b", b""),
    ]
    warc.write_records(create_warc_df(spark, [*records, None]), str(tmp_path / "crawl"))
    members = b"".join(gzip.compress(record + b"\r\n\r\n") for record in records)
    (tmp_path / "crawl" / "cut.warc.gz").write_bytes(members[:-60])
    (tmp_path / "crawl" / "plain.warc").write_bytes(records[1])
    result_df = warc.read_records(spark, str(tmp_path / "crawl")).select("record")
    assert_rows(result_df, [(record,) for record in [*records, *records, None]])


@pytest.mark.parametrize("opening", ["<!--", "<a b='", "<script>", "<a ", "<", "<a = "])
def test_parses_unclosed_markup_in_linear_time(opening):
    assert parse_page("text" + opening * 100_000).text.startswith("text")
