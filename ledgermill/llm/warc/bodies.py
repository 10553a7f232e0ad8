"""Decode the body of a recorded HTTP response (RFC 9112).

Crawlers record responses as received, often chunked and compressed. Some decode the body but keep
the original headers, so a body that does not match a declared encoding is left unchanged.
"""

from __future__ import annotations

import re
import zlib

# A body that would decompress to more than this size is left compressed.
MAX_INFLATED_BYTES = 64 * 2**20

GZIP_OR_ZLIB, BARE_DEFLATE = 47, -15

ENCODING_HEADER_PATTERN = re.compile(
    rb"^(content|transfer)-encoding:(.*)", re.MULTILINE
)
CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n")


def decode_body(response: bytes) -> bytes:
    """Return the response body with any chunked, gzip or deflate encoding removed."""
    head, _, body = response.partition(b"\r\n\r\n")
    # Content encodings are applied before transfer encodings, and each list from left to right.
    headers = sorted(
        ENCODING_HEADER_PATTERN.findall(head.lower()),
        key=lambda header: header[0] == b"transfer",
    )
    for encoding in reversed(
        [name.strip() for _, names in headers for name in names.split(b",")]
    ):
        if encoding == b"chunked":
            body = _decode_chunked(body)
        elif encoding in (b"gzip", b"x-gzip", b"deflate"):
            body = _decompress_body(body)
    return body


def _decode_chunked(body: bytes) -> bytes:
    chunks, offset = [], 0
    while size_match := CHUNK_SIZE_PATTERN.match(body, offset):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[size_match.end() : end])
        offset = end + 2
    return body


def _decompress_body(body: bytes) -> bytes:
    for wbits in (GZIP_OR_ZLIB, BARE_DEFLATE):
        decompressor = zlib.decompressobj(wbits)
        try:
            content = decompressor.decompress(body, MAX_INFLATED_BYTES)
        except zlib.error:
            continue
        if decompressor.eof and not decompressor.unused_data:
            return content
    return body
