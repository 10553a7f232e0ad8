"""Intermediate results materialized on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ledgermill.sources.files import TemporaryFolder

_table_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_active_working_tables: ContextVar[set[DataFrame]] = ContextVar("working_tables")


def shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared temporary folder that is deleted when the Spark application exits."""
    return TemporaryFolder(spark, shared_folder(spark), prefix).location


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch space and read them back.

    This truncates the lineage, makes later reads deterministic and gives Spark accurate size
    statistics.
    """
    spark = rows.sparkSession
    temp_folder = TemporaryFolder(spark, shared_folder(spark), "stage")
    try:
        rows.write.parquet(temp_folder.path("rows"))
    except Exception:
        temp_folder.remove()
        raise
    table = spark.read.schema(rows.schema).parquet(temp_folder.path("rows"))
    _table_folders[table] = temp_folder
    _active_working_tables.get(set()).add(table)
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables returned by `materialize`. Other tables are ignored."""
    for table in tables:
        if temp_folder := _table_folders.pop(table, None):
            temp_folder.remove()


@contextmanager
def working_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Discard the tables this thread materializes in the `with` block on exit, even on error.

    Yields a `retain` function that exempts a table from cleanup and transfers its ownership to
    the enclosing block, if there is one.
    """
    owned_tables = set()
    parent_tables = _active_working_tables.get(set())

    def retain(table: DataFrame) -> DataFrame:
        if table not in owned_tables:
            raise ValueError(
                "only a table that was materialized within the block can be kept"
            )
        owned_tables.remove(table)
        parent_tables.add(table)
        return table

    token = _active_working_tables.set(owned_tables)
    try:
        yield retain
    finally:
        _active_working_tables.reset(token)
        discard(*owned_tables)


def replace_materialized(previous: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize the next state of an iteration, and discard the `previous` one."""
    table = materialize(rows)
    discard(previous)
    return table


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
