"""Read and write archives: folders of WARC files with a Parquet index of one row per record.

Readers select index rows with ordinary filters and joins, and only the byte ranges of those rows
are fetched. The index is committed last and is the source of truth for which files are included.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import islice
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgermill.llm.arrays import bounded_slices
from ledgermill.llm.frames import stored
from ledgermill.llm.warc.files import (
    RecordLocation,
    read_records_at,
    scan_file,
    write_files,
)
from ledgermill.llm.warc.records import RESPONSE, REVISIT, Capture, deserialize_record
from ledgermill.operators.joins import skew_aware_join
from ledgermill.sizing import spread
from ledgermill.sources.files import Folder
from ledgermill.sources.scratch import discard

HEADER_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "digest": pa.string(),
}
LOCATION_FIELDS = {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
INDEX_SCHEMA = pa.schema(
    {**HEADER_FIELDS, "payload_bytes": pa.int64(), **LOCATION_FIELDS}
)
PAGES_SCHEMA = pa.schema({**HEADER_FIELDS, "payload": pa.binary()})

# File split size. Selected records in the same split are read by the same task.
SPLIT_BYTES = 8 * 2**20

# Payload bytes to decompress per batch.
BATCH_BYTES = 16 * 2**20


@dataclass(frozen=True)
class Archive:
    """The WARC files in `folder` and their `index`.

    The index holds each record's `page_id`, `url`, `record_type`, `refers_to`, `digest` and
    `payload_bytes`, and its location: `file`, `offset` and `length`.
    """

    folder: str
    index: DataFrame

    def read(self, selection: DataFrame | None = None) -> DataFrame:
        """Read the records for the selected index rows, or all records by default.

        Returns `page_id`, `url`, `record_type`, `refers_to` and `digest` as stored in the record,
        plus the `payload`. A revisit gets the payload of its response, selected or not, or null if
        the archive has none. A corrupt record fails the job.
        """
        selection = self.index if selection is None else selection
        location = F.struct(*LOCATION_FIELDS, "payload_bytes")
        is_revisit = F.col("record_type") == REVISIT
        # When few revisits are selected, the semi join filters the index without shuffling it.
        revisit_digests = stored(
            selection.where(is_revisit).select("digest").distinct()
        )
        responses = skew_aware_join(
            self.index.where(~is_revisit), revisit_digests, ["digest"], "semi"
        )
        sources = stored(
            responses.groupBy("digest").agg(F.min(location).alias("source"))
        )
        discard(revisit_digests)

        direct_reads = selection.where(~is_revisit).withColumn("source", location)
        reads = direct_reads.unionByName(
            skew_aware_join(selection.where(is_revisit), sources, ["digest"], "left")
        )
        split_id = F.floor(F.col("offset") / SPLIT_BYTES).alias("stretch")
        reads = spread(
            reads.select(*LOCATION_FIELDS, "source", split_id), ["file", "stretch"]
        )
        folder = self.folder
        return reads.sortWithinPartitions("file", "offset").mapInArrow(
            lambda batches: _read_pages(batches, folder),
            from_arrow_schema(PAGES_SCHEMA),
        )


def write_archive(
    pages: DataFrame,
    output_path: str,
    payload_col: str = "html",
    url_col: str = "url",
    id_col: str = "page_id",
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    file_bytes: int = 128 * 2**20,
) -> Archive:
    """Write one record per row of `pages` to a new archive.

    Text is stored as UTF-8, and null as an empty payload. Payloads of at least `min_revisit_bytes`
    are deduplicated: the row with the smallest id becomes a response and the others become revisits
    that refer to it. Smaller payloads are always responses. Null ids sort last, and duplicate rows
    each get a record.
    """
    spark = pages.sparkSession
    content = F.ifnull(F.col(payload_col).cast("binary"), F.lit(b""))
    pages = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.make_valid_utf8(F.col(url_col).cast("string")).alias("url"),
        F.sha2(content, 256).alias("digest"),
        content.alias("payload"),
    )
    groups = pages.where(F.octet_length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    canonical_ids = groups.agg(
        F.min("page_id").alias("first"), F.count("*").alias("copies")
    )
    joined_df = skew_aware_join(
        pages, stored(canonical_ids.where(F.col("copies") > 1)), ["digest"], "left"
    )
    refers_to = F.when(~F.equal_null("first", "page_id"), F.col("first"))
    record_type = F.when(refers_to.isNull(), RESPONSE).otherwise(REVISIT)
    captures = joined_df.withColumns(
        {"refers_to": refers_to, "record_type": record_type}
    )

    folder = Folder(spark, output_path).uri("records")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix = f"part-{TaskContext.get().partitionId():05d}"
        rows = (Capture(**row) for batch in batches for row in batch.to_pylist())
        return _batch_index_entries(
            write_files(folder, prefix, rows, warc_date, file_bytes)
        )

    index = captures.select(*Capture._fields).mapInArrow(
        write_partition, from_arrow_schema(INDEX_SCHEMA)
    )
    index.write.parquet(f"{output_path}/index")
    return open_archive(spark, output_path)


def open_archive(spark: SparkSession, path: str) -> Archive:
    """Open an archive created by `write_archive`."""
    index = spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{path}/index")
    return Archive(Folder(spark, path).uri("records"), index)


def index_archive(spark: SparkSession, input_path: str, index_path: str) -> Archive:
    """Recursively scan the `*.warc.gz` files in `input_path` and write their index to `index_path`.

    Only responses and revisits are indexed, and records written by other tools have no page id.
    Payloads are measured and read after HTTP decoding; digests are kept as recorded.
    """
    folder = Folder(spark, input_path).uri(".")
    reader = spark.read.format("binaryFile")
    files = reader.load(
        input_path, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = (name for batch in batches for name in batch[0].to_pylist())
        return _batch_index_entries(
            entry for name in names for entry in scan_file(folder, name)
        )

    entries = files.select(_relative_path(folder)).mapInArrow(
        scan_partition, from_arrow_schema(INDEX_SCHEMA)
    )
    entries.write.parquet(index_path)
    return Archive(folder, spark.read.schema(entries.schema).parquet(index_path))


def _relative_path(folder: str) -> Column:
    """Return the `path` column relative to the `folder` URI."""
    without_host = F.regexp_replace("path", "^[^:/]+:(//[^/]*)?", "")
    prefix = unquote(urlsplit(folder).path).rstrip("/") + "/"
    return F.substr(without_host, F.lit(len(prefix) + 1))


def _batch_index_entries(entries: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    entries = iter(entries)
    while batch := list(islice(entries, 10_000)):
        yield pa.RecordBatch.from_pylist(batch, INDEX_SCHEMA)


def _read_pages(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    def to_location(row: dict | None) -> RecordLocation | None:
        return row and RecordLocation(*(row[name] for name in LOCATION_FIELDS))

    for batch in batches:
        payload_sizes = np.asarray(batch["source"].flatten()[-1].fill_null(0))
        for row_slice in bounded_slices(payload_sizes, BATCH_BYTES):
            reads = [
                (to_location(row), to_location(row["source"]))
                for row in batch[row_slice].to_pylist()
            ]
            locations = (location for pair in reads for location in pair if location)
            captures = {
                location: deserialize_record(member)
                for location, member in read_records_at(folder, locations)
            }
            pages = (
                captures[location]._replace(payload=source and captures[source].payload)
                for location, source in reads
            )
            yield pa.record_batch(list(zip(*pages)), schema=PAGES_SCHEMA)
