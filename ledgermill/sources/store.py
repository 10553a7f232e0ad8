"""A table store with atomic multi-table commits.

A job writes each table to its own folder, `<table>/release_id=<id>`, and then commits one
numbered manifest in `_releases` that lists the current folders of all tables. Readers use the
latest manifest, so they never see the output of a failed or running job. Files are never
overwritten or deleted; `Store.unused_folders` lists the candidates for cleanup. A store supports
one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgermill.session import MAX_FILE_WRITERS_KEY, SETTINGS, run_concurrently, holding
from ledgermill.sources.files import Folder

MANIFESTS = "_releases"

# At its fastest level, zstd compresses postings much better than Spark's default codec.
COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


class Snapshot:
    """A point-in-time view of a store's tables, defined by one manifest."""

    def __init__(self, spark: SparkSession, root: Folder, number: int, manifest: dict):
        self.spark = spark
        self.number = number
        self.properties = dict(manifest.get("properties", {}))
        self._root = root
        self._tables = dict(manifest.get("tables", {}))

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    @property
    def tables(self) -> list[str]:
        return sorted(self._tables)

    def folders(self, table: str) -> list[str]:
        """Return the folders that hold the data files of `table`."""
        return [
            self._root.path(f"{table}/{name}") for name in self._entry(table)["folders"]
        ]

    def partition_column(self, table: str) -> str | None:
        return self._entry(table).get("partition_by")

    def scattered_partitions(self, table: str) -> list[str]:
        """Return the partition values whose data is fragmented across multiple folders."""
        folder_counts = Counter(
            folder.rpartition("=")[2] for folder in self.folders(table)
        )
        return [value for value, count in folder_counts.items() if count > 1]

    def schema(self, table: str) -> StructType:
        """Return a Parquet table's schema from the manifest, without reading data files."""
        if "schema" not in self._entry(table):
            raise ValueError(f"{table} is not stored as Parquet")
        return StructType.fromJson(self._entry(table)["schema"])

    def read(self, table: str, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read a Parquet table. Filters on its partition column use partition pruning.

        Passing `partitions` also avoids listing the files of the other partitions.
        """
        schema, folders = self.schema(table), self.folders(table)
        if partitions is not None:
            if not (column := self.partition_column(table)):
                raise ValueError(f"{table} is not partitioned")
            suffixes = _partition_suffixes(column, partitions)
            folders = [folder for folder in folders if folder.endswith(suffixes)]
        reader = self.spark.read.schema(schema).option(
            "basePath", self._root.path(table)
        )
        return reader.parquet(*folders).select(schema.names)

    def create_views(self) -> None:
        """Register each Parquet table as a temp view, e.g. `mart/dim_date` as `mart_dim_date`."""
        for table, entry in self._tables.items():
            if "schema" in entry:
                self.read(table).createOrReplaceTempView(table.replace("/", "_"))

    def _entry(self, table: str) -> dict:
        if table not in self:
            raise FileNotFoundError(
                f"{self._root.location} has no published table {table}"
            )
        return self._tables[table]


class Release(Snapshot):
    """An uncommitted snapshot. Its changes are visible only to the job that writes it."""

    def write(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        """Replace `table` with `rows`."""
        self._write(table, rows, partition_by, kept=[])

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several tables, writing them concurrently."""
        run_concurrently(
            self.spark, (partial(self.write, *table) for table in tables.items())
        )

    def append(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        """Append `rows` to `table`."""
        self._write(table, rows, partition_by, kept=self._existing(table, partition_by))

    def replace_partitions(
        self, table: str, rows: DataFrame, partition_by: str, values: Iterable[int]
    ) -> None:
        """Replace the partitions in `values` with `rows`, clearing those that get no new rows."""
        suffixes = _partition_suffixes(partition_by, values)
        kept = [
            name
            for name in self._existing(table, partition_by)
            if not name.endswith(suffixes)
        ]
        self._write(table, rows, partition_by, kept)

    def clear(self, table: str) -> None:
        """Truncate `table` if it exists."""
        if table in self:
            self._tables[table] = {**self._entry(table), "folders": []}

    def reserve(self, table: str) -> str:
        """Allocate a new path that replaces `table`, for callers that write non-Parquet files."""
        self._tables[table] = {"folders": [_new_folder_name()]}
        return self.folders(table)[0]

    def _existing(self, table: str, partition_by: str | None) -> list[str]:
        if table not in self:
            return []
        if self.partition_column(table) != partition_by:
            raise ValueError(
                f"{table} is partitioned by {self.partition_column(table)}"
            )
        return self._entry(table)["folders"]

    def _write(
        self, table: str, rows: DataFrame, partition_by: str | None, kept: list[str]
    ) -> None:
        folder = _new_folder_name()
        _write_files(rows, self._root.path(f"{table}/{folder}"), partition_by)
        new_folders = [folder]
        if partition_by:
            new_folders = [
                f"{folder}/{name}" for name in self._root.names_in(f"{table}/{folder}")
            ]
        self._tables[table] = {
            "schema": rows.schema.jsonValue(),
            "partition_by": partition_by,
            "folders": kept + new_folders,
        }

    def _commit(self) -> None:
        manifest = {"tables": self._tables, "properties": self.properties}
        self._root.create_once(_manifest_name(self.number), json.dumps(manifest))


class Store:
    """A folder of published tables. It is created by the first release."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Folder(spark, location)
        self._newest = 0

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, which is isolated from later releases."""
        return Snapshot(self.spark, self.root, *self._newest_manifest())

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def publish(self) -> Iterator[Release]:
        """Commit the writes of the `with` block, unless it raises. Other tables are unchanged.

        Raises FileExistsError if another job has published to the store in the meantime.
        """
        number, manifest = self._newest_manifest()
        release = Release(self.spark, self.root, number + 1, manifest)
        yield release
        release._commit()

    def unused_folders(self) -> list[str]:
        """List the superseded or uncommitted folders of published tables."""
        snapshot = self.snapshot()
        return [
            self.root.path(folder)
            for table in snapshot.tables
            for folder in self._unused_in(table, set(snapshot.folders(table)))
        ]

    def _unused_in(self, parent: str, referenced_paths: set[str]) -> Iterator[str]:
        referenced_parents = {path.rpartition("/")[0] for path in referenced_paths}
        for name in self.root.names_in(parent):
            folder = f"{parent}/{name}"
            if self.root.path(folder) in referenced_parents:
                yield from self._unused_in(folder, referenced_paths)
            elif self.root.path(folder) not in referenced_paths:
                yield folder

    def _newest_manifest(self) -> tuple[int, dict]:
        """Return the number and contents of the latest manifest.

        Manifests are listed only once. Later calls probe forward from the last known number.
        """
        if not self._newest and (name := self.root.last_match(f"{MANIFESTS}/*.json")):
            self._newest = int(name.removesuffix(".json"))
        number = self._newest
        while self.root.exists(_manifest_name(number + 1)):
            number += 1
        self._newest = number
        return number, (
            json.loads(self.root.read_text(_manifest_name(number))) if number else {}
        )


def _write_files(rows: DataFrame, path: str, partition_by: str | None) -> None:
    """Write Parquet with concurrent file writers, even if the session has them disabled.

    Without an open writer per partition, each task would first have to sort all its rows.
    """
    spark = rows.sparkSession
    max_writers = (
        int(spark.conf.get(MAX_FILE_WRITERS_KEY)) or SETTINGS[MAX_FILE_WRITERS_KEY]
    )
    with holding(spark, MAX_FILE_WRITERS_KEY, str(max_writers)):
        rows.write.options(**COMPRESSION).parquet(path, partitionBy=partition_by)


def _manifest_name(number: int) -> str:
    return f"{MANIFESTS}/{number:012d}.json"


def _partition_suffixes(column: str, values: Iterable[int]) -> tuple[str, ...]:
    return tuple(f"/{column}={value}" for value in values)


def _new_folder_name() -> str:
    return f"release_id={uuid.uuid4()}"
