"""Load extracts into raw tables, applying column types but no other transformations.

The journal is partitioned by posting year so that corrections need not rewrite closed years.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.postings import posting_year
from ledgermill.session import run_concurrently
from ledgermill.sources.deliveries import (
    accepted_postings,
    is_rejected,
    validate_lines,
    rejected_lines,
)
from ledgermill.sources.extracts import read_extracts
from ledgermill.sources.schemas import EXTRACT_TABLES
from ledgermill.sources.scratch import cached
from ledgermill.sources.store import Release, Snapshot, Store

RAW_JOURNAL = "raw/journal"
MERGED_CORRECTIONS = "raw/merged_corrections"
REJECTED_LINES = "quarantine/journal_lines"

POSTING_YEAR = "posting_year"


def load_extracts(
    spark: SparkSession, source: str, target: str, names: Iterable[str] = EXTRACT_TABLES
) -> Snapshot:
    """Overwrite raw tables with the CSV extracts in `source`. Any malformed line fails the load."""
    with Store(spark, target).publish() as release:
        write_raw(release, read_extracts(spark, source, names))
    return release


def load_journal_lines(spark: SparkSession, lines: DataFrame, target: str) -> Snapshot:
    """Overwrite the raw journal with the valid `lines` and quarantine the invalid ones."""
    with Store(spark, target).publish() as release, screened(
        release, lines
    ) as postings:
        write_raw(release, {"journal": postings})
    return release


@contextmanager
def screened(release: Release, lines: DataFrame) -> Iterator[DataFrame]:
    """Quarantine invalid `lines` and yield the valid ones as postings, parsing each line once."""
    rejected_text = F.when(is_rejected(), F.col("line_text"))
    with cached(
        validate_lines(lines).withColumn("line_text", rejected_text)
    ) as validated:
        release.write(REJECTED_LINES, rejected_lines(validated))
        yield accepted_postings(validated)


def write_raw(release: Release, tables: Mapping[str, DataFrame]) -> None:
    """Overwrite the given raw tables. Writing the journal clears the log of merged corrections."""

    def write_table(name: str, df: DataFrame) -> None:
        if name == "journal":
            release.write(RAW_JOURNAL, with_posting_year(df), POSTING_YEAR)
            release.clear(MERGED_CORRECTIONS)
        else:
            release.write(f"raw/{name}", df)

    run_concurrently(
        release.spark, (partial(write_table, name, df) for name, df in tables.items())
    )


def read_raw(snapshot: Snapshot, name: str) -> DataFrame:
    """Read a raw table with its source columns, dropping the derived partition column."""
    return snapshot.read(f"raw/{name}").drop(POSTING_YEAR)


def with_posting_year(journal: DataFrame) -> DataFrame:
    return journal.withColumn(POSTING_YEAR, posting_year())
