"""WARC conversion tests. All pages and records, including the malformed ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import time

import pytest

from marketyard.llm import warc
from marketyard.llm.html_text import parse_html
from tests.comparison import get_physical_plan, collect_sorted_rows

HTML_PAGE = (
    '<!DOCTYPE html><html><head><title>A &amp; B</title><meta name=robots content="index"><style>p{}</style>'
    '<script>var t="</p>";</script></head><body><!-- <p>hidden --><h1>Caf&eacute;</h1><p>One <b>bold</b>\n word'
    "<br>1 < 2<p><A title='a>b' HREF='/next?a=1&amp;b=2'>Next</A><table><tr><td>x<td>y"
).encode()
EXPECTED_TEXT = "Café\nOne bold word\n1 < 2\nNext\nx y"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(
    body=HTML_PAGE,
    headers="Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b",
    **overrides,
):
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<urn:test:1>",
        "WARC-Date": "2020-01-02T03:04:05Z",
        "WARC-Target-URI": "https://example.com/",
        "WARC-Payload-Digest": sha1(body),
        "WARC-Block-Digest": sha1(block),
        "Content-Length": len(block),
    } | {name.replace("_", "-"): value for name, value in overrides.items()}
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.0\r\n{warc_header}\r\n".encode() + block + b"\r\n\r\n"


def read_records(data):
    while data:
        warc_header, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(
            line.split(": ", 1) for line in warc_header.decode().split("\r\n")[1:]
        )
        size = int(fields["Content-Length"])
        assert rest[size : size + 4] == b"\r\n\r\n" and fields[
            "WARC-Block-Digest"
        ] == sha1(rest[:size])
        yield fields, rest[:size]
        data = rest[size + 4 :]


def derive_records(record):
    return list(
        read_records(
            b"".join(row[-1] or b"" for row in warc.derive_record_rows(record))
        )
    )


def test_derived_records_are_linked_and_preserve_headers_and_digests():
    (metadata, envelope), (conversion, text) = derive_records(response())
    assert text.decode() == EXPECTED_TEXT
    assert (
        conversion["WARC-Concurrent-To"]
        == metadata["WARC-Record-ID"]
        != conversion["WARC-Record-ID"]
    )
    for fields in (metadata, conversion):
        assert (fields["WARC-Refers-To"], fields["WARC-Source-Payload-Digest"]) == (
            "<urn:test:1>",
            sha1(HTML_PAGE),
        )

    envelope = json.loads(envelope)["Envelope"]
    assert envelope["WARC-Header-Metadata"] == next(read_records(response()))[0]
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert http_metadata["Headers"] == {
        "Content-Type": "text/html",
        "Set-Cookie": ["a", "b"],
    }
    assert http_metadata["HTML-Metadata"] == {
        "Head": {"Title": "A & B", "Metas": [{"name": "robots", "content": "index"}]},
        "Links": [{"path": "A@/href", "url": "/next?a=1&b=2"}],
    }


@pytest.mark.parametrize(
    "declared, verified",
    [
        (sha1(b"other"), False),
        (None, None),
        ("sha256:" + hashlib.sha256(HTML_PAGE).hexdigest(), True),
    ],
)
def test_declared_digest_is_preserved_and_verified(declared, verified):
    (fields, envelope), _ = derive_records(response(WARC_Payload_Digest=declared))
    assert fields["WARC-Source-Payload-Digest"] == (declared or sha1(HTML_PAGE))
    assert (
        json.loads(envelope)["Envelope"]["Payload-Metadata"]["Payload-Digest-Verified"]
        is verified
    )


@pytest.mark.parametrize(
    "body, headers",
    [
        (gzip.compress("<p>Grüße".encode()), "Content-Encoding: gzip"),
        (
            b"4\r\n<p>G\r\n6;x=y\r\n" + "rüße".encode() + b"\r\n0\r\n\r\n",
            "Transfer-Encoding: chunked",
        ),
        (
            "<p>Grüße".encode("latin-1"),
            "content-type: text/html;\r\n charset=ISO-8859-1",
        ),
        ("<meta charset='latin-1'>Grüße".encode("latin-1"), "Content-Type: text/html"),
        ("Grüße".encode(), "Content-Type: text/plain; charset=unheard-of"),
    ],
)
def test_decodes_http_encodings_and_charsets(body, headers):
    assert derive_records(response(body, headers))[1][1].decode() == "Grüße"


def test_reports_body_exceeding_decompression_limit(monkeypatch):
    monkeypatch.setattr(warc, "MAX_INFLATED_BYTES", 1000)
    rows = warc.derive_record_rows(
        response(gzip.compress(b" " * 5000), "Content-Encoding: gzip")
    )
    assert [row[-2] for row in rows] == [None, "body inflates beyond the limit"]


@pytest.mark.parametrize(
    "piece", ["<", "<a ", "<!--", "<script>", "<a href='", "<a = ", "&"]
)
def test_parses_pathological_html_in_linear_time(piece):
    start_time = time.process_time()
    parse_html(piece * 100_000)
    assert time.process_time() - start_time < 3


def test_edge_case_records_are_converted_or_report_an_error(spark):
    records = [
        None,
        b"",
        response(WARC_Type="request"),
        response(WARC_Date=None),
        response()[:-40],
    ]
    records += [
        response(b"\x89PNG", "Content-Type: image/png"),
        response(b""),
        *[response(HTML_PAGE * 9000)] * 2,
    ]
    result = warc.derive_records(
        spark.createDataFrame(
            [(record, 1) for record in records], "record binary, problem int"
        )
    )
    assert collect_sorted_rows(result.filter("record IS NULL"), "problem") == [
        ("body is no text",),
        ("mandatory field absent",),
        ("no WARC record",),
        ("no WARC record",),
        ("no response record",),
        ("shorter than its Content-Length",),
    ]
    assert collect_sorted_rows(result, "count(record)", "count(DISTINCT record)") == [
        (7, 5)
    ]
    assert "Exchange" not in get_physical_plan(result)
    assert warc.derive_records(spark.createDataFrame([], "record binary")).count() == 0


def test_written_records_round_trip(spark, tmp_path):
    records = [(response(WARC_Record_ID=f"<urn:test:{n}>"),) for n in range(5)] + [
        (None,)
    ]
    responses_df = spark.createDataFrame(records, "record binary").coalesce(2)
    warc.write_derived_records(warc.derive_records(responses_df), str(tmp_path / "out"))
    files = (tmp_path / "out" / "warc_type=conversion").glob("*.gz")
    written_records = [
        record
        for file in files
        for record in read_records(gzip.decompress(file.read_bytes()))
    ]
    expected = [(f"<urn:test:{n}>", EXPECTED_TEXT.encode()) for n in range(5)]
    assert (
        sorted((fields["WARC-Refers-To"], text) for fields, text in written_records)
        == expected
    )
