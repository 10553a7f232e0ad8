from __future__ import annotations

import gzip
import zlib
from datetime import UTC, datetime
from unittest.mock import patch

import pytest
from pyspark.errors import PythonException

from ledgermill.llm import queries
from ledgermill.llm.warc import bodies, index_archive, open_archive, write_archive
from ledgermill.llm.warc.files import (
    RecordLocation,
    coalesce,
    read_records_at,
    write_files,
)
from ledgermill.llm.warc.records import Capture, serialize_record
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TABLES,
    generate_text,
    run_reference_sql,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows

# Synthetic test pages. One payload mimics a WARC record, and one URL mimics a WARC header.
PAYLOADS = [
    *EDGE_CASE_TEXTS,
    "é" * 50,
    "x" * 99,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 4,
]
PAGES = [
    (50 - n, f"https://example.org/ü/{n}", html) for n, html in enumerate(PAYLOADS * 3)
]
PAGES += [(n, None, generate_text(200, n)) for n in range(100, 140)] + [
    (0, "a b\r\nWARC-Type: x", "")
]


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    pages = with_conflicting_columns(make_df(spark, TABLES["pages"], PAGES)).coalesce(2)
    write_archive(
        pages,
        str(archive_dir),
        captured_at=datetime(2020, 1, 2, tzinfo=UTC),
        file_bytes=5000,
    )
    return archive_dir


def test_warc_round_trip_matches_reference_sql(
    spark, data_root, tmp_path, no_broadcast
):
    for data_dir in (write_tables(tmp_path, pages=PAGES), str(data_root / "sf0.01")):
        expected = run_reference_sql(data_dir, "warc_round_trip")
        assert_same_rows(queries.warc_round_trip(spark, data_dir), expected)


def test_index_points_to_valid_warc_records(spark, location):
    index = open_archive(spark, str(location)).index.collect()
    assert len(index) == len(PAGES) and len({row.file for row in index}) > 4
    for row in index:
        gzip_member = (location / "records" / row.file).read_bytes()[row.offset :][
            : row.length
        ]
        header, _, block = gzip.decompress(gzip_member).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        assert header.startswith(b"WARC/1.1\r\n")
        assert block[int(fields["Content-Length"]) :] == b"\r\n" * 2
        assert fields["WARC-Type"] == row.record_type
        assert fields["WARC-Date"] == "2020-01-02T00:00:00Z"
        assert ("WARC-Refers-To" in fields) == (row.record_type == "revisit")
        assert len(block) < 100 or row.record_type == "response"


def test_revisit_resolves_payload_from_filtered_out_response(spark, location):
    archive = open_archive(spark, str(location))
    pages = archive.read(archive.index.where("page_id IN (0, 43, 100)"))
    assert collect_sorted_rows(
        pages, "page_id", "url", "refers_to", "string(payload)"
    ) == [
        (0, "a%20b%0D%0AWARC-Type:%20x", None, ""),
        (43, "https://example.org/ü/7", 23, "é" * 50),
        (100, None, None, generate_text(200, 100)),
    ]


def test_rebuilt_index_matches_written_index(spark, location, tmp_path):
    scanned = index_archive(spark, str(location / "records"), str(tmp_path / "index"))
    written = open_archive(spark, str(location))
    columns = ("page_id", "digest", "refers_to", "file", "offset", "length")
    assert collect_sorted_rows(scanned.index, *columns) == collect_sorted_rows(
        written.index, *columns
    )
    assert collect_sorted_rows(scanned.read()) == collect_sorted_rows(written.read())


def test_skips_other_record_types_and_detects_corruption(spark, tmp_path):
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    page = b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: dns:a\r\n"
    page += b"Content-Length: 1\r\n\r\nx\r\n\r\n"
    file = tmp_path / "crawl.warc.gz"
    file.write_bytes(gzip.compress(info) + gzip.compress(page))
    archive = index_archive(spark, str(tmp_path), str(tmp_path / "_index"))
    assert collect_sorted_rows(archive.read(), "page_id", "url", "string(payload)") == [
        (None, "dns:a", "x")
    ]
    file.write_bytes(file.read_bytes()[:-8] + bytes(8))
    with pytest.raises(PythonException, match="incorrect data check"):
        archive.read().collect()


def test_reads_files_with_same_name_across_crawl_segments(spark, tmp_path):
    crawl_dir = tmp_path / "crawl ü"
    names = ["0.warc.gz", "a b/warc/0.warc.gz", "day=2/0.warc.gz"]
    for page_id, name in enumerate(names):
        capture = Capture(page_id, "u", "response", None, "d", name.encode())
        (crawl_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (crawl_dir / name).write_bytes(serialize_record(capture, "now"))
    archive = index_archive(spark, f"{crawl_dir}/", str(tmp_path / "index"))
    assert collect_sorted_rows(archive.index, "page_id", "file") == list(
        enumerate(names)
    )
    assert collect_sorted_rows(archive.read(), "page_id", "string(payload)") == list(
        enumerate(names)
    )


def test_s3a_scheme_is_mapped_to_s3_for_arrow():
    with patch("ledgermill.llm.warc.files.FileSystem") as mock_filesystem:
        mock_filesystem.from_uri.return_value = (None, "")
        assert list(read_records_at("s3a://made-up/records", [])) == []
    mock_filesystem.from_uri.assert_called_once_with("s3://made-up/records")


def test_null_and_duplicate_ids_each_get_a_record(spark, tmp_path):
    rows = [(page_id, "u", "y" * 100) for page_id in (None, 1, 1, 2, 2)]
    pages = write_archive(make_df(spark, TABLES["pages"], rows), str(tmp_path)).read()
    expected = [
        (None, 1, 100),
        (1, None, 100),
        (1, None, 100),
        (2, 1, 100),
        (2, 1, 100),
    ]
    assert (
        collect_sorted_rows(pages, "page_id", "refers_to", "length(payload)")
        == expected
    )


def test_write_files_is_idempotent_on_task_retry(tmp_path):
    captures = [
        Capture(n, "u", "response", None, "d", generate_text(99, n).encode())
        for n in range(9)
    ]
    first, second = (
        list(write_files(tmp_path.as_uri(), "p", captures, "now", 900)) for _ in "12"
    )
    assert first == second
    assert {file.name for file in tmp_path.iterdir()} == {
        entry["file"] for entry in first
    }


def test_nearby_byte_ranges_are_coalesced():
    starts = [
        ("a", 25),
        ("a", 0),
        ("a", 10),
        ("a", 10),
        ("a", 41),
        ("b", 51),
        ("b", 61),
        ("b", 71),
    ]
    locations = [
        RecordLocation(file, offset, 10) for file, offset in [*starts, ("b", 81)]
    ]
    runs = [
        [loc.offset for loc in run]
        for run in coalesce(locations, max_gap=5, max_read=35)
    ]
    assert runs == [[0, 10, 25], [41], [51, 61, 71], [81]]


def encode_chunked(body: bytes) -> bytes:
    chunks = [body[offset : offset + 26] for offset in range(0, len(body), 26)]
    return (
        b"".join(b"%X;note=1\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def response(headers: str, body: bytes) -> bytes:
    return f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body


HTML = f"<p>{generate_text(40, 0)}\r\n\r\n0\r\n</p>".encode()
CHUNKED_GZIP_HEADERS = "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"
ENCODED_BODIES = {
    "transfer-encoding: Chunked": encode_chunked(HTML),
    "Content-Encoding: x-gzip": gzip.compress(HTML),
    "Content-Encoding: deflate": zlib.compress(HTML),
    "Content-Encoding:deflate": zlib.compress(HTML, wbits=-15),
    "Transfer-Encoding: gzip, chunked": encode_chunked(gzip.compress(HTML)),
    CHUNKED_GZIP_HEADERS: encode_chunked(gzip.compress(HTML)),
}


@pytest.mark.parametrize("headers", ENCODED_BODIES)
def test_decodes_http_transfer_and_content_encodings(headers):
    assert bodies.decode_body(response(headers, ENCODED_BODIES[headers])) == HTML


def test_undecodable_bodies_are_returned_unchanged(monkeypatch):
    monkeypatch.setattr(bodies, "MAX_INFLATED_BYTES", 1000)
    truncated_bodies = [
        encode_chunked(HTML)[:-20],
        gzip.compress(HTML)[:-9],
        b"f" * 16 + b"\r\nx",
    ]
    for body in (b"", HTML, *truncated_bodies, gzip.compress(bytes(10**6))):
        assert bodies.decode_body(response(CHUNKED_GZIP_HEADERS, body)) == body
    renamed_header_response = response(
        "X-Crawler-Transfer-Encoding: chunked", encode_chunked(HTML)
    )
    assert bodies.decode_body(renamed_header_response) == encode_chunked(HTML)


def test_reads_decoded_pages_from_raw_http_crawl(spark, tmp_path):
    def make_record(record_type: str, body: bytes) -> bytes:
        block = response(CHUNKED_GZIP_HEADERS, body)
        header = (
            f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Target-URI: <https://example.org/{record_type}>\r\n"
            "WARC-Payload-Digest: sha1:MADEUP\r\nContent-Type: application/http\r\n"
            f"Content-Length: {len(block)}\r\n\r\n"
        )
        return gzip.compress(header.encode() + block + b"\r\n\r\n")

    crawl = make_record("response", ENCODED_BODIES[CHUNKED_GZIP_HEADERS]) + make_record(
        "revisit", b""
    )
    (tmp_path / "crawl.warc.gz").write_bytes(crawl)
    archive = index_archive(spark, str(tmp_path), str(tmp_path / "_index"))
    expected = [
        (f"https://example.org/{record_type}", HTML.decode())
        for record_type in ("response", "revisit")
    ]
    assert collect_sorted_rows(archive.read(), "url", "string(payload)") == expected
