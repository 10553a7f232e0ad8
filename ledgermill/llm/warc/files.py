"""Executor-side WARC file I/O: writes, full scans and byte-range reads."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from typing import NamedTuple

import xxhash
from pyarrow.fs import FileSystem

from ledgermill.llm.warc.records import Capture, members, serialize_record, parse

# Reading across a gap of this size is cheaper than another request to an object store.
MAX_GAP_BYTES = 256 * 2**10
MAX_READ_BYTES = 16 * 2**20


class RecordLocation(NamedTuple):
    """The file and byte range of a compressed record."""

    file: str
    offset: int
    length: int

    @property
    def end(self) -> int:
        return self.offset + self.length


def write_files(
    folder: str,
    prefix: str,
    captures: Iterable[Capture],
    warc_date: str,
    file_bytes: int,
) -> Iterator[dict]:
    """Write `captures` to files of about `file_bytes`, and yield their index entries.

    Each file is written to a hidden temporary path and renamed with its content hash once complete,
    so a task that runs twice never corrupts a file referenced by the index.
    """
    fs, path = _resolve_file_system(folder)
    captures = iter(captures)
    for file_number, first_capture in enumerate(captures):
        fs.create_dir(path)
        temp_path = f"{path}/_{uuid.uuid4().hex}"
        hasher = xxhash.xxh3_64()
        entries = []
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            size = 0
            for capture in chain([first_capture], captures):
                record = serialize_record(capture, warc_date)
                file.write(record)
                hasher.update(record)
                entries.append((size, len(record), len(capture.payload), capture[:-1]))
                size += len(record)
                if size >= file_bytes:
                    break
        name = f"{prefix}-{file_number:03d}-{hasher.hexdigest()}.warc.gz"
        fs.move(temp_path, f"{path}/{name}")
        for offset, length, payload_bytes, fields in entries:
            yield _entry(RecordLocation(name, offset, length), payload_bytes, fields)


def scan_file(folder: str, name: str) -> Iterator[dict]:
    """Scan a whole file and yield an index entry for each response and revisit."""
    fs, path = _resolve_file_system(folder)
    with fs.open_input_stream(
        f"{path}/{name}", compression=None, buffer_size=2**23
    ) as file:
        for offset, length, record in members(file):
            if capture := parse(record):
                yield _entry(
                    RecordLocation(name, offset, length),
                    len(capture.payload),
                    capture[:-1],
                )


def coalesce(
    locations: Iterable[RecordLocation],
    max_gap: int = MAX_GAP_BYTES,
    max_read: int = MAX_READ_BYTES,
) -> Iterator[list[RecordLocation]]:
    """Deduplicate and sort `locations`, then yield groups to fetch with one range read each."""
    group = []
    for location in sorted(set(locations)):
        if group and (
            location.file != group[0].file
            or location.offset - group[-1].end > max_gap
            or location.end - group[0].offset > max_read
        ):
            yield group
            group = []
        group.append(location)
    if group:
        yield group


def read_records_at(
    folder: str, locations: Iterable[RecordLocation]
) -> Iterator[tuple[RecordLocation, bytes]]:
    """Yield each location and its compressed record, using coalesced reads in offset order."""
    fs, path = _resolve_file_system(folder)
    for name, groups in groupby(coalesce(locations), key=lambda group: group[0].file):
        with fs.open_input_file(f"{path}/{name}") as file:
            for group in groups:
                start = group[0].offset
                data = file.read_at(group[-1].end - start, start)
                for location in group:
                    yield location, data[location.offset - start : location.end - start]


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a file system and path, mapping Hadoop's `s3a` and `s3n` to Arrow's `s3`."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def _entry(location: RecordLocation, payload_bytes: int, fields: tuple) -> dict:
    return {
        **location._asdict(),
        "payload_bytes": payload_bytes,
        **dict(zip(Capture._fields, fields)),
    }
