"""Tests for derived WARC records and archive I/O. All pages and corrupt records are synthetic test data."""

import base64
import gzip
import hashlib
import json
import time
import zlib

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from imagetune.llm import html_text, warc, warc_format
from imagetune.session import create_local_df
from tests.llm.helpers import get_executed_plan

HTML_PAGE = (
    '<html><head><meta name=robots content="none"><title>Caf&eacute; </title><script>var t="</p>";</script></head>'
    "<body><!-- <p>hidden --><h1>Grü<b>ße</b></h1>1 < 2<p>See <a title=\"a>b\" HREF='/x?a=1&amp;b'>this</a><br>end"
)
EXPECTED_TEXT = "Grüße\n1 < 2\nSee this\nend"
HTML_CONTENT_TYPE_HEADER = "Content-Type: text/html"


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_response_record(name, body, *headers, kind="response", stated=None):
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{name}>\r\nWARC-Date: 2020-02-02T00:00:00Z\r\n"
        f"WARC-Target-URI: http://example.org/{name}\r\nWARC-Block-Digest: {sha1(block)}\r\n"
        f"WARC-Payload-Digest: {stated or sha1(body)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def derive_warc_records(spark, records):
    df = create_local_df(spark, [(record,) for record in records], "record binary")
    return warc.derive_records(df.withColumn("content", lit("own")))


def test_derived_records_are_linked_and_preserve_headers_and_digests(spark):
    derived_df = derive_warc_records(
        spark,
        [
            build_response_record(
                "a",
                HTML_PAGE.encode(),
                HTML_CONTENT_TYPE_HEADER,
                "Set-Cookie: a=1",
                "Set-Cookie: b=2;\r\n path=/",
            )
        ],
    )
    assert "Exchange" not in get_executed_plan(derived_df)
    metadata, conversion = rows = derived_df.collect()
    for row, sibling in zip(rows, rows[::-1]):
        record = warc_format.parse_record(bytes(row.record))
        assert (record.get("WARC-Type"), record.get("WARC-Record-ID")) == (
            row.warc_type,
            row.record_id,
        )
        assert (record.get("WARC-Refers-To"), record.get("WARC-Concurrent-To")) == (
            "<a>",
            sibling.record_id,
        )
        assert record.get("WARC-Date") == "2020-02-02T00:00:00Z"
        assert record.get("WARC-Target-URI") == "http://example.org/a"
        assert (
            record.get("WARC-Source-Payload-Digest")
            == row.source_digest
            == sha1(HTML_PAGE.encode())
        )
        assert (
            record.get("WARC-Block-Digest")
            == sha1(record.body)
            == sha1(row.content.encode())
        )
    parsed_metadata = json.loads(metadata.content)
    assert (conversion.content, conversion.digests_match) == (EXPECTED_TEXT, True)
    assert parsed_metadata["http"]["headers"][1:] == [
        ["Set-Cookie", "a=1"],
        ["Set-Cookie", "b=2; path=/"],
    ]
    assert len(parsed_metadata["warc"]["headers"]) == 7
    assert parsed_metadata["page"] == {
        "title": "Café",
        "links": [{"path": "A@/href", "url": "/x?a=1&b"}],
        "metas": [{"name": "robots", "content": "none"}],
    }


def test_extracted_text_is_identical_across_encodings_and_charsets(spark):
    raw = HTML_PAGE.encode()
    compressed = gzip.compress(HTML_PAGE.encode())
    chunked = b"9;x\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:9],
        len(compressed) - 9,
        compressed[9:],
    )
    records = [
        build_response_record(
            "chunks",
            chunked,
            HTML_CONTENT_TYPE_HEADER,
            "Transfer-Encoding: chunked",
            "Content-Encoding: gzip",
            stated=sha1(compressed),
        ),
        build_response_record(
            "unchunked", raw, HTML_CONTENT_TYPE_HEADER, "Transfer-Encoding: chunked"
        ),
        build_response_record(
            "deflate",
            zlib.compress(raw, wbits=-15),
            HTML_CONTENT_TYPE_HEADER,
            "Content-Encoding: deflate",
        ),
        build_response_record(
            "zstd",
            zstandard.compress(raw),
            HTML_CONTENT_TYPE_HEADER,
            "Content-Encoding: zstd",
        ),
        build_response_record(
            "latin",
            HTML_PAGE.encode("latin-1"),
            f"{HTML_CONTENT_TYPE_HEADER}; charset=ISO-8859-1",
        ),
        build_response_record(
            "declared",
            b"<meta charset=cp1252>" + HTML_PAGE.encode("cp1252"),
            f"{HTML_CONTENT_TYPE_HEADER}; charset=nonsense",
        ),
        build_response_record(
            "marked", HTML_PAGE.encode("utf-16"), HTML_CONTENT_TYPE_HEADER
        ),
        build_response_record(
            "untyped", raw, stated=f"SHA-256:{hashlib.sha256(raw).hexdigest()}"
        ),
    ]
    conversions_df = (
        derive_warc_records(spark, records)
        .filter("warc_type = 'conversion'")
        .select("content", "digests_match")
    )
    assert conversions_df.collect() == [(EXPECTED_TEXT, True)] * len(records)


def test_derive_records_handles_edge_cases(spark):
    duplicate = build_response_record(
        "twice", b"<p>x", HTML_CONTENT_TYPE_HEADER, stated=sha1(b"other")
    )
    records = [
        *(None, b"", b"junk", duplicate[:-9]),
        build_response_record("request", b"", kind="request"),
        build_response_record("picture", b"\x89PNG", "Content-Type: image/png"),
        build_response_record(
            "damaged",
            b"\x1f\x8bnot gzip",
            HTML_CONTENT_TYPE_HEADER,
            "Content-Encoding: gzip",
        ),
        build_response_record("empty", b"", HTML_CONTENT_TYPE_HEADER),
        build_response_record("long", b"<p>word " * 400_000, HTML_CONTENT_TYPE_HEADER),
        *(duplicate, duplicate),
    ]
    rows = derive_warc_records(spark, records).collect()
    assert all(row.problem and row.record is None for row in rows[:4])
    assert [(row.refers_to, row.warc_type, bool(row.problem)) for row in rows[4:6]] == [
        ("<picture>", "metadata", False),
        ("<damaged>", "metadata", True),
    ]
    assert [row.content for row in rows[7::2]] == [
        "",
        "\n".join(["word"] * 400_000),
        "x",
        "x",
    ]
    assert rows[-4:-2] == rows[-2:] and rows[-1].digests_match is False
    assert derive_warc_records(spark, []).collect() == []


def test_archives_round_trip(spark, tmp_path):
    records = [
        build_response_record(
            str(n), f"<p>{n}\r\n\r\nWARC/1.0\r\n".encode(), HTML_CONTENT_TYPE_HEADER
        )
        for n in range(4)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(records[0] + b"stray line\r\n" + records[1])
    (tmp_path / "in/b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[2:])) + gzip.compress(records[0])[:30]
    )
    records_df = warc.read_archives(spark, str(tmp_path / "in"))
    actual = [row.record for row in records_df.orderBy("path", "number").collect()]
    assert actual == [records[0], b"stray line\r\n", *records[1:], None]

    derived_df = warc.derive_records(records_df)
    warc.write_archives(derived_df, str(tmp_path / "out"))
    written = sorted(
        row.record for row in warc.read_archives(spark, str(tmp_path / "out")).collect()
    )
    assert len(written) == 8 and written == sorted(
        row.record for row in derived_df.dropna(subset="record").collect()
    )


def test_rejects_decompression_bomb():
    with pytest.raises(ValueError, match="unpacks"):
        warc_format.decompress(gzip.compress(bytes(10_000)), "gzip", 9_999)


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        '<a b="',
        "<a b='x' ",
        "<!--",
        "<script>",
        "</title",
        "&#1",
        "1",
        "= ",
    ],
)
def test_malformed_html_parses_in_linear_time(piece):
    start_time = time.process_time()
    html_text.parse_html("&#" + piece * 100_000)
    html_text.parse_html("<a " + piece * 100_000)
    assert time.process_time() - start_time < 3


@settings(deadline=None)
@given(
    st.binary(),
    st.sampled_from(
        [
            "Content-Encoding: deflate",
            "Content-Encoding: zstd",
            "Transfer-Encoding: chunked",
        ]
    ),
)
def test_arbitrary_body_yields_metadata_record(body, header):
    assert (
        next(
            warc._derive_from_record(
                build_response_record("any", body, HTML_CONTENT_TYPE_HEADER, header)
            )
        )["warc_type"]
        == "metadata"
    )
