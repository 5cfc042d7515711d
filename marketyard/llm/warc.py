"""Derive metadata (WAT) and plain-text (WET) records from WARC response records (ISO 28500).

Each response is converted in its input partition, so there is no shuffle and a large host cannot cause task skew.
"""

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketyard.llm.html_text import ParsedPage, parse_html
from marketyard.llm.tasks import Columns, to_bytes_array, map_blocks

RECORD_TERMINATOR = b"\r\n\r\n"
# Bodies that inflate to this size or more are reported instead of parsed, so a decompression bomb cannot crash a task.
MAX_INFLATED_BYTES = 1 << 27

_DERIVED_SCHEMA = (
    "warc_type string, record_id string, refers_to string, target_uri string, source_digest string,"
    " block_digest string, problem string, record binary"
)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]+)[^\n]*\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_STATUS_LINE = re.compile(r"(HTTP/\S+) +([0-9]{3}) *(.*)")
_HTML_TYPES = ("", "text/html", "application/xhtml+xml")


class _UnreadableRecordError(ValueError):
    """Raised when a record or its body cannot be converted. The message gives the reason."""


class _Message(NamedTuple):
    """A parsed WARC record or HTTP response."""

    first_line: str
    fields: list[tuple[str, str]]
    by_name: dict[str, str]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "_Message":
        header_bytes, *body_parts = _BLANK_LINE.split(data, maxsplit=1)
        first_line, *lines = (
            re.sub(r"\r?\n[ \t]+", " ", header_bytes.decode(errors="replace"))
            .replace("\r", "")
            .split("\n")
        )
        split_lines = (line.partition(":") for line in lines)
        fields = [
            (name.strip(), value.strip()) for name, colon, value in split_lines if colon
        ]
        return cls(
            first_line,
            fields,
            {name.lower(): value for name, value in reversed(fields)},
            b"".join(body_parts),
        )

    def get(self, name: str) -> str:
        return self.by_name.get(name.lower(), "")

    def headers(self) -> dict[str, str | list[str]]:
        """Return all headers with their original casing. A repeated header maps to a list of values."""
        values_by_name: dict[str, list[str]] = {}
        for name, value in self.fields:
            values_by_name.setdefault(name, []).append(value)
        return {
            name: values[0] if len(values) == 1 else values
            for name, values in values_by_name.items()
        }


def derive_records(responses_df: DataFrame, column: str = "record") -> DataFrame:
    """Derive a `metadata` and a `conversion` record from each WARC response record in the binary `column`.

    Both reference their source in WARC-Refers-To, and the conversion references the metadata record in
    WARC-Concurrent-To. The metadata is JSON containing all WARC and HTTP headers of the source, its digest verification
    results, and the page's title, meta tags and links. Each row has the full `record` plus `warc_type`, `record_id`,
    `refers_to`, `target_uri`, the payload's `source_digest` and the record's own `block_digest`.

    IDs and dates are derived deterministically from the source, so duplicate rows and task retries produce identical
    records. Nothing is dropped silently: if a record cannot be built, a row is emitted with a null `record` and the
    reason in `problem`. This applies to null, malformed or non-response input, and to the conversion of a non-text
    body. An empty page produces an empty conversion. Other columns are ignored.
    """

    def derive_block(block: pa.RecordBatch) -> Columns:
        return zip(
            *(
                row
                for record in to_bytes_array(block["record"])
                for row in derive_record_rows(record)
            )
        )

    return map_blocks(
        responses_df.select(F.col(column).cast("binary").alias("record")),
        derive_block,
        _DERIVED_SCHEMA,
    )


def write_derived_records(derived_df: DataFrame, path: str) -> None:
    """Write the records as gzipped WARC files to the new directory `path`, partitioned by record type."""
    unterminated_record = F.expr(
        f"substring(record, 1, length(record) - {len(RECORD_TERMINATOR)})"
    ).cast("string")
    records_df = derived_df.filter(F.isnotnull("record")).select(
        "warc_type", unterminated_record.alias("value")
    )
    records_df.write.partitionBy("warc_type").text(
        path, compression="gzip", lineSep=RECORD_TERMINATOR.decode()
    )


def derive_record_rows(record: bytes | None) -> Iterator[tuple]:
    """Yield the `derive_records` output rows for a single WARC record."""
    source = _Message.parse(record or b"")
    source_ref = (
        source.get("WARC-Record-ID") or None,
        source.get("WARC-Target-URI") or None,
    )
    source_digest = source.get("WARC-Payload-Digest") or None
    try:
        block = _extract_response_block(source)
        response = _Message.parse(block)
        status = _STATUS_LINE.fullmatch(response.first_line)
        if not status:
            raise _UnreadableRecordError("no HTTP response")
    except _UnreadableRecordError as problem:
        yield None, None, *source_ref, source_digest, None, str(problem), None
        return

    source_digest = source_digest or digest(response.body)
    try:
        page, problem = _parse_body(response), None
    except _UnreadableRecordError as error:
        page, problem = None, str(error)

    def build_row(
        warc_type: str,
        content_type: str,
        content: bytes,
        *extra_headers: tuple[str, str],
    ) -> tuple:
        block_digest = digest(content)
        record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_ref[0]} {warc_type} {block_digest}').urn}>"
        fields = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", record_id),
            ("WARC-Date", source.get("WARC-Date")),
            ("WARC-Target-URI", source_ref[1]),
            ("WARC-Refers-To", source_ref[0]),
            *extra_headers,
            ("WARC-Source-Payload-Digest", source_digest),
            ("WARC-Block-Digest", block_digest),
            ("Content-Type", content_type),
            ("Content-Length", str(len(content))),
        ]
        header = (
            "WARC/1.1\r\n"
            + "".join(f"{name}: {value}\r\n" for name, value in fields if value)
            + "\r\n"
        )
        return (
            warc_type,
            record_id,
            *source_ref,
            source_digest,
            block_digest,
            None,
            header.encode() + content + RECORD_TERMINATOR,
        )

    envelope = _build_metadata_envelope(source, block, response, status.groups(), page)
    metadata_row = build_row(
        "metadata",
        "application/json",
        json.dumps(envelope, separators=(",", ":")).encode(),
    )
    yield metadata_row
    if page:
        text = page.text.encode(errors="replace")
        yield build_row(
            "conversion",
            "text/plain; charset=utf-8",
            text,
            ("WARC-Concurrent-To", metadata_row[1]),
        )
    else:
        yield "conversion", None, *source_ref, source_digest, None, problem, None


def digest(data: bytes) -> str:
    """Return the SHA-1 digest of `data` in the conventional WARC header format, `sha1:<Base32>`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _extract_response_block(source: _Message) -> bytes:
    content_length = source.get("Content-Length")
    if not source.first_line.startswith("WARC/"):
        raise _UnreadableRecordError("no WARC record")
    if not (
        source.get("WARC-Record-ID")
        and source.get("WARC-Date")
        and re.fullmatch("[0-9]{1,18}", content_length)
    ):
        raise _UnreadableRecordError("mandatory field absent")
    if source.get("WARC-Type") != "response":
        raise _UnreadableRecordError("no response record")
    if len(source.body) < int(content_length):
        raise _UnreadableRecordError("shorter than its Content-Length")
    return source.body[: int(content_length)]


def _build_metadata_envelope(
    source: _Message,
    block: bytes,
    response: _Message,
    status: tuple,
    page: ParsedPage | None,
) -> dict:
    http_metadata = {
        "Response-Message": dict(zip(("Version", "Status", "Reason"), status)),
        "Headers": response.headers(),
        "Entity-Length": len(response.body),
    }
    if page:
        http_metadata["HTML-Metadata"] = {
            "Head": {"Title": page.title, "Metas": page.metas},
            "Links": page.links,
        }
    payload_metadata = {
        "Block-Digest-Verified": _verify_digest(source.get("WARC-Block-Digest"), block),
        "Payload-Digest-Verified": _verify_digest(
            source.get("WARC-Payload-Digest"), response.body
        ),
        "HTTP-Response-Metadata": http_metadata,
    }
    return {
        "Envelope": {
            "Format": "WARC",
            "WARC-Header-Metadata": source.headers(),
            "Payload-Metadata": payload_metadata,
        }
    }


def _verify_digest(declared_digest: str, data: bytes) -> bool | None:
    """Check a Base32 or hex digest against `data`. Return None if it is missing or its algorithm is unsupported."""
    algorithm, _, expected = declared_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return expected == actual.hex() or expected.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def _parse_body(response: _Message) -> ParsedPage:
    content_type = response.get("Content-Type")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in _HTML_TYPES and not media_type.startswith("text/"):
        raise _UnreadableRecordError("body is no text")
    body = response.body
    if "chunked" in response.get("Transfer-Encoding").lower():
        body = _decode_chunked(body)
    if response.get("Content-Encoding").lower() not in ("", "identity"):
        body = _decompress_body(body)
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        body[:1024].decode("latin-1")
    )
    try:
        text = body.decode(charset_match[1] if charset_match else "utf-8", "replace")
    except (LookupError, UnicodeError):
        text = body.decode("utf-8", "replace")
    text = text.removeprefix("\ufeff")
    return (
        parse_html(text)
        if media_type in _HTML_TYPES
        else ParsedPage(None, [], [], text)
    )


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding. Some crawlers store the body already decoded but keep the header."""
    chunks, position = [], 0
    while position < len(body) and (size_match := _CHUNK_SIZE.match(body, position)):
        position = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : position])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def _decompress_body(body: bytes) -> bytes:
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        try:
            inflated = zlib.decompressobj(wbits).decompress(body, MAX_INFLATED_BYTES)
        except zlib.error:
            continue
        if len(inflated) == MAX_INFLATED_BYTES:
            raise _UnreadableRecordError("body inflates beyond the limit")
        return inflated
    raise _UnreadableRecordError("content encoding is unknown or broken")
