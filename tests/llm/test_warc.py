"""Test WARC round trips and derived records. All responses, including malformed ones, are synthetic."""

import base64
import gzip
import hashlib
import json
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pulseloom.llm.warc import field, read_records, with_headers, write_records
from pulseloom.llm.warc_derivatives import derive_archive, derive_records
from pulseloom.llm.web_pages import parse_fields, parse_html, parse_response, read_page
from tests.building import collect_sorted_rows, settings
from tests.llm.texts import with_conflicting_columns

PAGE = (
    '<!DOCTYPE html><html><head><meta name=a content="b"><title>Café &amp; co</title><script>let end = "</p>";</script>'
    '</head><body><!-- <p>hidden --><p title="a > b">One <b>bold</b>\n line<br>1 < 2'
    '<p><A HREF="/x?a=1&amp;b=2">link</a>'
)


def digest(content):
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def http(payload, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + payload


def record(block, record_id="<urn:x:1>", record_type="response", *headers):
    id_header = [f"WARC-Record-ID: {record_id}"] if record_id else []
    return (
        "\r\n".join(
            [
                "WARC/1.0",
                f"warc-type: {record_type}",
                *id_header,
                *headers,
                f"Content-Length: {len(block)}",
                "",
            ]
        ),
        block,
    )


def serialize_record(headers, block):
    return f"{headers}\r\n".encode() + block + b"\r\n\r\n"


def make_records_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "headers string, block binary")
    )


@pytest.mark.parametrize("compress", [False, True])
def test_round_trip_preserves_arbitrary_bytes(spark, tmp_path, compress):
    blocks = [
        b"",
        bytes(range(256)),
        b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        b"\xff" * 9_000_000,
    ]
    records_df = with_headers(
        make_records_df(spark, [(None, block) for block in blocks]),
        {"WARC-Target-URI": F.lit("http://é/\r\nX: y")},
    )
    write_records(records_df, str(tmp_path / "[out]"), compress, records_per_file=2)
    reloaded_df = read_records(spark, str(tmp_path / "[out]"))
    actual_df = reloaded_df.select(
        "block",
        field("warc-block-digest").alias("sha"),
        field("WARC-Target-URI").alias("uri"),
        "damage",
    )
    assert collect_sorted_rows(actual_df) == [
        (block, digest(block), "http://é/%0D%0AX: y", None) for block in blocks
    ]


def test_reports_corruption_and_reads_valid_records(spark, tmp_path):
    valid_record = serialize_record(*record(b"whole"))
    (tmp_path / "a.warc").write_bytes(
        valid_record + b"noise\r\n" + valid_record + valid_record[:-7]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(valid_record) * 2 + gzip.compress(valid_record)[:15]
    )
    errors = [
        error
        for error, _ in collect_sorted_rows(
            read_records(spark, str(tmp_path)), "damage", "block"
        )
    ]
    assert errors == [None] * 4 + ["broken_gzip", "cut_off", "not_a_record"]


def test_reports_oversized_record_and_continues_reading(spark, tmp_path):
    oversized_record = b"WARC/1.1\r\nContent-Length: 50000000000\r\n\r\nbegun\r\n"
    (tmp_path / "a.warc").write_bytes(
        oversized_record + serialize_record(*record(b"whole"))
    )
    actual = collect_sorted_rows(
        read_records(spark, str(tmp_path / "a.warc")), "damage", "block"
    )
    assert actual == [
        (None, b"whole"),
        ("not_a_record", b"begun\r\n"),
        ("too_long", b""),
    ]


def test_streams_file_exceeding_binary_file_max_length(spark, tmp_path):
    folder = tmp_path / "a b%20é"
    folder.mkdir()
    (folder / "c %41+.warc").write_bytes(serialize_record(*record(b"whole")) * 100)
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        assert (
            collect_sorted_rows(read_records(spark, f"{folder}/"), "block", "damage")
            == [(b"whole", None)] * 100
        )


def test_reads_from_hadoop_only_filesystem(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(serialize_record(*record(b"whole")))
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.archives.link./crawl", tmp_path.as_uri()
    )
    assert collect_sorted_rows(
        read_records(spark, "viewfs://archives/crawl"), "block", "damage"
    ) == [(b"whole", None)]
    (tmp_path / "_b.warc").write_bytes(serialize_record(*record(b"hidden")))
    assert collect_sorted_rows(
        read_records(spark, "viewfs://archives/crawl"), "damage"
    ) == [(None,), ("hidden_name",)]


def test_skips_only_writer_metadata_files(spark, tmp_path):
    for name in ("_b.warc", ".c.warc", "_SUCCESS", ".gone.crc"):
        (tmp_path / name).write_bytes(serialize_record(*record(name.encode())))
    (tmp_path / "_temporary").mkdir()
    assert collect_sorted_rows(read_records(spark, str(tmp_path)), "block") == [
        (b".c.warc",),
        (b"_b.warc",),
    ]


@pytest.mark.parametrize(("member", "place"), [(1, 40), (1, -6), (0, 0), (9, 15)])
def test_corrupt_gzip_member_does_not_affect_other_records(
    spark, tmp_path, member, place
):
    members = [
        bytearray(
            gzip.compress(serialize_record(*record(http(b"page %d" % n), f"<{n}>")))
        )
        for n in range(10)
    ]
    members[member][place] ^= 0xFF
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    derived_df = derive_records(read_records(spark, str(tmp_path)))
    conversions = collect_sorted_rows(
        derived_df.filter("record_type = 'conversion'"), "block", "problem"
    )
    assert conversions == [(b"page %d" % n, None) for n in range(10) if n != member]
    ((error, metadata_json),) = collect_sorted_rows(
        derived_df.filter("problem IS NOT NULL"), "problem", "block"
    )
    assert error == "broken_gzip" and json.loads(metadata_json)["Container"][
        "Filename"
    ].endswith("a.warc.gz")


def test_flags_truncated_records_oversized_records_and_compression_bombs(
    spark, tmp_path
):
    compression_bomb = serialize_record(
        *record(http(gzip.compress(b"x" * 2000), "Content-Encoding: gzip"), "<a>")
    )
    oversized_record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <b>\r\nContent-Length: 50000000000\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(
        compression_bomb
        + oversized_record
        + serialize_record(*record(http(b"half a page"), "<c>"))[:-9]
    )
    derived_df = derive_records(
        read_records(spark, str(tmp_path)), max_unpacked_bytes=1000
    )
    assert collect_sorted_rows(derived_df, "refers_to", "record_type", "problem") == [
        ("<a>", "metadata", "compression_bomb"),
        ("<b>", "metadata", "too_long"),
        ("<c>", "conversion", "cut_off"),
        ("<c>", "metadata", "cut_off"),
    ]


class VisibleTextParser(HTMLParser):
    """Reference parser that collects anchor URLs and non-whitespace text outside scripts and styles."""

    def __init__(self, source):
        super().__init__()
        self.characters, self.anchors = "", []
        self.feed(source)
        self.close()

    def handle_starttag(self, tag, attributes):
        self.anchors += [
            url for name, url in attributes if (tag, name) == ("a", "href") and url
        ]

    def handle_data(self, text):
        if self.cdata_elem not in ("script", "style"):
            self.characters += "".join(text.split())


def test_extracted_text_and_links_match_reference_parser(spark, data_root):
    pages = pq.read_table(data_root / "sf0.01" / "pages.parquet")["html"].to_pylist()
    responses = [
        record(http(page.encode(), "Content-Type: text/html; charset=utf-8"))
        for page in pages
    ]
    numbered_records = [
        (headers.replace("<urn:x:1>", f"{n:06d}"), block)
        for n, (headers, block) in enumerate(responses)
    ]
    derived_rows = collect_sorted_rows(
        derive_records(make_records_df(spark, numbered_records)),
        "refers_to",
        "record_type",
        "block",
    )
    for page, (*_, text), (*_, metadata_json) in zip(
        map(VisibleTextParser, pages),
        derived_rows[::2],
        derived_rows[1::2],
        strict=True,
    ):
        html_metadata = json.loads(metadata_json)["Envelope"]["Payload-Metadata"][
            "HTTP-Response-Metadata"
        ]["HTML-Metadata"]
        assert "".join(text.decode().split()) == page.characters
        assert [
            link["url"] for link in html_metadata["Links"] if link["path"] == "A@/href"
        ] == page.anchors


def test_derived_records_are_linked_and_preserve_source_headers_and_digests(
    spark, tmp_path
):
    block = http(
        PAGE.encode(), "Content-Type: text/html", "Set-Cookie: a", "Set-Cookie: b"
    )
    source_headers = [
        "WARC-Target-URI: http://a.example/",
        "WARC-Date: 2024-01-30T00:00:00Z",
        f"WARC-Block-Digest: {digest(block)}",
    ]
    (tmp_path / "in").mkdir()
    sources = [
        record(b"GET /", "<urn:x:0>", "request"),
        record(block, "<urn:x:1>", "response", *source_headers, "X-Own: kept"),
    ]
    (tmp_path / "in" / "crawl.warc.gz").write_bytes(
        b"".join(gzip.compress(serialize_record(*source)) for source in sources)
    )
    derive_archive(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    written = collect_sorted_rows(
        read_records(spark, str(tmp_path / "out")), "headers", "block"
    )
    (conversion, text), (metadata, metadata_json) = (
        (dict(parse_fields(headers)), content) for headers, content in written
    )
    assert text.decode() == "Café & co\nOne bold line\n1 < 2\nlink"
    assert (
        metadata["WARC-Concurrent-To"]
        == conversion["WARC-Record-ID"]
        != metadata["WARC-Record-ID"]
    )
    for derived_headers, content in ((conversion, text), (metadata, metadata_json)):
        assert (
            derived_headers["WARC-Refers-To"],
            derived_headers["WARC-Target-URI"],
        ) == ("<urn:x:1>", "http://a.example/")
        assert derived_headers["WARC-Block-Digest"] == digest(content)
        assert derived_headers["WARC-Source-Block-Digest"] == digest(block)
        assert derived_headers["WARC-Source-Payload-Digest"] == digest(PAGE.encode())
    envelope = json.loads(metadata_json)["Envelope"]
    response = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert envelope["WARC-Header-Metadata"] == dict(parse_fields(sources[1][0]))
    assert envelope["Payload-Metadata"]["Digests-Hold"] is True
    assert response["Headers"] == {
        "Content-Type": "text/html",
        "Set-Cookie": ["a", "b"],
    }
    assert response["HTML-Metadata"] == {
        "Head": {"Title": "Café & co", "Metas": [{"name": "a", "content": "b"}]},
        "Links": [{"path": "A@/href", "url": "/x?a=1&b=2"}],
    }


@pytest.mark.parametrize(
    "block",
    [
        http(
            b"2\r\n\xc3\xa9\r\n3;x=y\r\nt\xc3\xa9\r\n0\r\n\r\n",
            "Transfer-Encoding: chunked",
        ),
        http(
            gzip.compress("été".encode()),
            "Content-Encoding: GZIP",
            "Content-Type: text/plain",
        ),
        http(
            "été".encode("latin-1"), "Content-Type: text/html;\r\n charset=ISO-8859-1"
        ),
        http(
            "<meta charset='cp1252'>été".encode("cp1252"),
            "Content-Type: text/html; charset=unheard-of",
        ),
        http("﻿été".encode(), "Content-Type: text/plain; charset=hex"),
    ],
)
def test_decodes_transfer_content_and_character_encodings(block):
    assert read_page(parse_response(block)).text == "été"


@pytest.mark.parametrize(
    "opening", ["<!--", "<script>", '<a href="', "<a b=", "<", "&#" + "9" * 5000]
)
def test_parses_unterminated_markup_in_one_pass(opening):
    assert parse_html("kept " + opening * (400_000 // len(opening))).text.startswith(
        "kept"
    )


def test_derive_records_handles_edge_cases(spark):
    long_response = http(b"<p>word " * 200_000 + b"<p>end")
    rows = [
        (None, b"no headers"),
        (record(b"", "<a>")[0], None),
        *[record(http(b""), "<b>")] * 2,
        record(
            http(b"\x89PNG", "Content-Type: image/png"),
            "<c>",
            "response",
            f"WARC-Payload-Digest: {digest(b'other')}",
        ),
        record(http(b"plain", "Content-Encoding: gzip"), "<d>"),
        record(long_response, None),
    ]
    derived_df = derive_records(make_records_df(spark, rows))
    assert collect_sorted_rows(
        derived_df.withColumn("of", F.substring("refers_to", 1, 9)),
        "of",
        "record_type",
        "source_intact",
        "problem",
    ) == [
        ("<a>", "metadata", None, "not_http"),
        *[("<b>", "conversion", None, None)] * 2,
        *[("<b>", "metadata", None, None)] * 2,
        ("<c>", "metadata", False, "not_text"),
        ("<d>", "metadata", None, "broken_encoding"),
        ("<urn:sha1", "conversion", None, None),
        ("<urn:sha1", "metadata", None, None),
    ]
    texts = collect_sorted_rows(
        derived_df.filter("record_type = 'conversion'").distinct(), "block"
    )
    assert texts == [(b"",), (b"word\n" * 200_000 + b"end",)]
    assert derive_records(make_records_df(spark, [])).count() == 0
