"""Serialize and parse WARC 1.1 records. Each record is an independently readable gzip member."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from ledgermill.llm.warc.bodies import decode_body

RESPONSE, REVISIT = "response", "revisit"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
PLACEHOLDER_URL = "about:blank"

GZIP, LEVEL = 31, 3
READ_BYTES = 2**16
BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """A response or revisit record. Revisits store no payload of their own."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    digest: str
    payload: bytes


def serialize_record(capture: Capture, warc_date: str) -> bytes:
    """Return a gzipped record, percent-encoding whitespace and control characters in the URL."""
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(capture.payload)}"
    url = re.sub(
        r"[\x00-\x20\x7f]",
        lambda match: quote(match[0]),
        capture.url or PLACEHOLDER_URL,
    )
    fields = {
        "WARC-Type": capture.record_type,
        "WARC-Record-ID": _record_id(capture.page_id, capture.digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{capture.digest}",
        "WARC-Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if capture.record_type == RESPONSE:
        return _compress_record(
            fields, http_headers.encode() + BLANK_LINE + capture.payload
        )
    fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
    fields["WARC-Refers-To"] = _record_id(capture.refers_to, capture.digest)
    fields["WARC-Refers-To-Page-ID"] = capture.refers_to
    return _compress_record(fields, http_headers.encode() + BLANK_LINE)


def deserialize_record(member: bytes) -> Capture | None:
    """Decompress and parse a record. Corrupt data fails the gzip member's checksum."""
    return parse(zlib.decompress(member, GZIP))


def parse(record: bytes) -> Capture | None:
    """Parse an uncompressed record, returning None unless it is a response or revisit."""
    head, _, rest = record.partition(BLANK_LINE)
    version, *lines = head.decode(errors="replace").split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"a WARC record cannot begin with {version[:20]!r}")
    parts = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in parts}
    if fields["warc-type"] not in (RESPONSE, REVISIT):
        return None

    payload = rest[: int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        payload = decode_body(payload)
    digest = fields.get("warc-payload-digest") or hashlib.sha256(payload).hexdigest()
    url = fields.get("warc-target-uri", PLACEHOLDER_URL)
    # The WARC 1.0 grammar wraps the URL in angle brackets, and some writers follow it.
    if version == "WARC/1.0" and url.startswith("<") and url.endswith(">"):
        url = url[1:-1]
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("warc-page-id", "warc-refers-to-page-id")
    )
    return Capture(
        page_id,
        None if url == PLACEHOLDER_URL else url,
        fields["warc-type"],
        refers_to,
        digest.removeprefix("sha256:"),
        payload,
    )


def members(file: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, file.read(READ_BYTES)
    while buffer:
        decompressor = zlib.decompressobj(GZIP)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not buffer:
                raise EOFError(f"the record at offset {offset} is cut short")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data or file.read(READ_BYTES)
        yield offset, length, b"".join(chunks)
        offset += length


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}').urn}>"


def _compress_record(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return zlib.compress(head.encode() + BLANK_LINE + block + BLANK_LINE, LEVEL, GZIP)
