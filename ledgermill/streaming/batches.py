"""Exactly-once publishing of micro-batches.

There is no watermark, because a posting must be counted however late it arrives. State that never
expires should not be held on executors, so these jobs keep it in their target tables. Each
micro-batch commits one release that records its batch ID, so batches replayed after a restart are
skipped. Each micro-batch uses the regular batch operators, with their pre-aggregation and
size-checked joins.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgermill.operators.selection import select_rows
from ledgermill.sources.files import Folder
from ledgermill.sources.schemas import get_schema_ddl
from ledgermill.sources.scratch import cached, working_tables
from ledgermill.sources.store import Release, Store
from ledgermill.sources.tables import Books, read_books

BatchHandler = Callable[[DataFrame, Release], None]

# Cap the input per micro-batch so that a restart during a backlog loses little progress.
BYTES_PER_BATCH = 64 * 2**30


def read_table_stream(
    spark: SparkSession, folder: str, name: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    if not Folder(spark, folder).exists(f"{name}.parquet"):
        raise FileNotFoundError(f"{folder} has no table {name}")
    reader = spark.readStream.schema(get_schema_ddl(name)).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # Unlike a plain path, a glob can match either a single file or a folder.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def read_books_stream(
    spark: SparkSession, folder: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> Books:
    """Read the journal in `folder` as a stream, with master data and weights as static tables."""
    journal = read_table_stream(spark, folder, "journal", bytes_per_batch)
    return replace(read_books(spark, folder), journal=journal)


def publish_batches(
    stream: DataFrame,
    target: str,
    job: str,
    handler: BatchHandler,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that runs `handler` on each micro-batch as one release of the `target` store.

    By default the query processes the available data and stops. With a trigger interval in `every`
    (e.g. "5 minutes") it keeps running. The checkpoint is stored in `target`, so a restart resumes
    after the last committed batch.
    """
    store = Store(stream.sparkSession, target)
    last_batch_key = f"last_batch:{job}"
    checkpoint = f"_checkpoints/{job}"
    if last_batch_key in store.snapshot().properties and not store.root.exists(
        checkpoint
    ):
        # Batch IDs would restart at 0, and new rows would be skipped as replays.
        raise FileNotFoundError(
            f"{target} has tables of {job}, but has lost its checkpoint"
        )

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.snapshot().properties.get(last_batch_key, -1):
            return
        with store.publish() as release, working_tables():
            handler(batch, release)
            release.properties[last_batch_key] = batch_id

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(publish_batch).trigger(**trigger)
    return writer.option("checkpointLocation", store.root.path(checkpoint)).start()


def collect_distinct_values(rows: DataFrame, column: str) -> list:
    """Collect the distinct values of a low-cardinality calendar column, such as the month."""
    return [value for (value,) in rows.select(column).distinct().collect()]


def merge_partitions(
    release: Release,
    table: str,
    updates: DataFrame,
    column: str,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> list:
    """Merge `updates` into `table` and return the affected partition values.

    Those partitions are overwritten with `merge_fn` applied to the union of existing and new rows.
    """
    with cached(updates) as rows:
        partitions = collect_distinct_values(rows, column)
        if table in release:
            existing = select_rows(release.read(table), {column: partitions})
            rows = rows.unionByName(existing.select(rows.columns))
        release.replace_partitions(
            table, merge_fn(rows).hint("rebalance", column), column, partitions
        )
    return partitions
