"""Tests for WARC reading and writing, and the references and digests of derived records. All records are synthetic."""

import base64
import gzip
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from reelcast.llm.derivatives import build_derivatives, derive_records
from reelcast.llm.warc import (
    Record,
    digest,
    header,
    list_archives,
    matches_digest,
    read_records,
    stream_records,
    write_records,
)
from reelcast.llm.web_pages import Page, Response
from tests.support import assert_rows_equal, make_df

RECORD_SCHEMA = "headers array<struct<name: string, value: string>>, block binary"
DATE = "2020-02-02T00:00:00Z"
HTML_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n"


def make_response_record(record_no, block, *extra_headers):
    headers = [
        ("WARC-Type", "response"),
        ("WARC-Record-ID", f"<urn:test:{record_no}>"),
        ("WARC-Date", DATE),
    ]
    return Record(
        [
            *headers,
            ("WARC-Target-URI", f"https://example.org/{record_no}"),
            *extra_headers,
        ],
        block,
    )


def test_records_round_trip_across_multiple_files(spark, tmp_path):
    blocks = [
        b"",
        None,
        b"WARC/1.1\r\n\r\n",
        bytes(range(256)),
        b"long " * 1_000_000,
        b"same",
        b"same",
    ]
    rows = [
        (
            [("WARC-Type", "resource"), ("Note", "two\r\nlines é"), ("Absent", None)],
            block,
        )
        for block in blocks
    ]
    records_df = (
        spark.createDataFrame(rows, RECORD_SCHEMA)
        .withColumn("path", F.lit("clash"))
        .coalesce(1)
    )
    archives_df = write_records(
        records_df, str(tmp_path / "with space"), file_bytes=300
    )
    assert 1 < archives_df.count() < len(blocks)
    result_df = read_records(archives_df).select(
        header("note"), header("Absent"), header("WARC-Block-Digest"), "block"
    )
    assert_rows_equal(
        result_df,
        [
            ("two  lines é", None, digest(block or b""), block or b"")
            for block in blocks
        ],
    )
    assert gzip.decompress(next(tmp_path.rglob("*.warc.gz")).read_bytes()).startswith(
        b"WARC/1.1\r\n"
    )


def test_derived_records_reference_source_responses(spark, tmp_path):
    body = b"<title>A &amp; B</title><p>First<p><a href='/next'>Second</a>"
    page = make_response_record(
        1,
        HTML_RESPONSE_HEADERS + b"\r\n" + body,
        ("WARC-Payload-Digest", digest(body)),
        ("Crawl-Name", "spring"),
    )
    image_block = b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG"
    image = make_response_record(2, image_block, ("WARC-Payload-Digest", "sha1:WRONG"))
    content = b"".join(
        record.to_bytes()
        for record in (Record([("WARC-Type", "request")], b"GET /"), page, image)
    )
    (input_dir := tmp_path / "in").mkdir()
    (input_dir / "a b.warc.gz").write_bytes(content)
    (input_dir / "plain.warc").write_bytes(gzip.decompress(content))
    (input_dir / "cut.warc.gz").write_bytes(
        content[:-40]
    )  # Simulate a truncated archive.
    (input_dir / "notes.txt").write_text("no archive")

    intact, truncated, uncompressed = sorted(
        build_derivatives(
            list_archives(spark, str(input_dir)), str(tmp_path / "out")
        ).collect()
    )
    assert (
        intact[3:] == uncompressed[3:] == (2, 1, None)
        and truncated[3:5] == (1, 1)
        and truncated.damage
    )
    (page_metadata, image_metadata), (text_record,) = stream_records(
        intact.metadata_path
    ), stream_records(intact.text_path)
    assert (
        list(stream_records(uncompressed.text_path)) == [text_record]
        and text_record.block == b"First\nSecond"
    )
    for derived in (page_metadata, text_record):
        expected_headers = {
            "WARC-Refers-To": "<urn:test:1>",
            "WARC-Target-URI": "https://example.org/1",
            "WARC-Date": DATE,
            "WARC-Block-Digest": digest(derived.block),
            "Source-Block-Digest": digest(page.block),
            "Source-Payload-Digest": digest(body),
            "Crawl-Name": "spring",
        }
        assert expected_headers.items() <= set(derived.headers)
    assert (
        dict(page_metadata.headers)["WARC-Concurrent-To"]
        == dict(text_record.headers)["WARC-Record-ID"]
    )
    page_json = json.loads(page_metadata.block)
    image_json = json.loads(image_metadata.block)
    assert [tuple(field) for field in page_json["warc"]["headers"]][:6] == page.headers
    assert page_json["page"] == {
        "title": "A & B",
        "metas": [],
        "links": [{"element": "a", "url": "/next"}],
    }
    assert (
        page_json["warc"]["payload_digest_ok"]
        and image_json["warc"]["payload_digest_ok"] is False
    )
    assert "image/png" in image_json["problem"] and "WARC-Concurrent-To" not in dict(
        image_metadata.headers
    )


def test_empty_input_and_null_paths_produce_no_files(spark, tmp_path):
    archives_df = write_records(
        spark.createDataFrame([], RECORD_SCHEMA), str(tmp_path / "in")
    )
    assert build_derivatives(
        archives_df.union(make_df(spark, [(None,)], "path string")),
        str(tmp_path / "out"),
    ).isEmpty()


@pytest.mark.parametrize("algorithm", ["md5", "sha1", "sha256", "sha512"])
def test_matches_digest_supports_hex_and_base32(algorithm):
    raw_digest = hashlib.new(algorithm, b"content").digest()
    for encoded in (raw_digest.hex(), base64.b32encode(raw_digest).decode()):
        assert matches_digest(b"content", f"{algorithm}:{encoded}")
        assert matches_digest(b"other", f"{algorithm}:{encoded}") is False


def test_response_without_headers_is_referenced_by_digest():
    metadata, conversion = derive_records(Record([], b""), "file", 0)
    assert (
        conversion is None
        and dict(metadata.headers)["WARC-Refers-To"] == f"<urn:{digest(b'')}>"
    )


@pytest.mark.parametrize(
    "block",
    [
        HTML_RESPONSE_HEADERS + b"\r\ncaf\xc3\xa9",
        HTML_RESPONSE_HEADERS + b"\r\n<meta charset=latin-1>caf\xe9",
        HTML_RESPONSE_HEADERS + b"\r\n<meta charset=unheard-of>caf&eacute;",
        HTML_RESPONSE_HEADERS + b"\r\n" + "café".encode("utf-16"),
        HTML_RESPONSE_HEADERS
        + b"Transfer-Encoding: chunked\r\n\r\n2\r\nca\r\n3;x\r\nf\xc3\xa9\r\n0\r\n\r\n",
        HTML_RESPONSE_HEADERS
        + b"Content-Encoding: gzip\r\n\r\n"
        + gzip.compress("café".encode(), mtime=0),
        b"HTTP/1.0 200 OK\ncontent-type: text/plain;\n charset=cp1252\n\ncaf\xe9",
    ],
)
def test_decodes_body_using_declared_encoding(block):
    assert Response.parse(block).page().text == "café"


def test_extracts_only_visible_text():
    markup = """<!DOCTYPE html><script>var p = "</p>";</script><!-- <p>ad --><h1 title="a > b">1 < 2</h1>
        in<b>side</b>   &lt;p&gt;<br/>last<style>unclosed"""
    assert Page.of_html(markup).text == "1 < 2\ninside <p>\nlast"
    assert Page.of_html("<a " * 200_000).text == ""
