"""Incremental updates and compaction of stored tables between full loads."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.columns import any_of
from ledgermill.functions.dates import in_calendar
from ledgermill.model import Calendar
from ledgermill.operators.mart import star
from ledgermill.operators.mart.corrections import CorrectionBatch, get_unmerged_changes
from ledgermill.plans.raw_layer import (
    MERGED_CORRECTIONS,
    POSTING_YEAR,
    RAW_JOURNAL,
    with_posting_year,
)
from ledgermill.sources.scratch import working_tables
from ledgermill.sources.store import Release, Snapshot, Store


def apply_corrections(
    spark: SparkSession, corrections: DataFrame, target: str
) -> Snapshot:
    """Merge `corrections` into the raw journal in `target`, and into the fact table if it exists.

    Only year partitions with added or removed postings are rewritten. Merged changes are
    tracked until the next reload, so batches may be redelivered or arrive out of order.
    """
    with Store(spark, target).publish() as release, working_tables():
        if MERGED_CORRECTIONS in release:
            corrections = get_unmerged_changes(
                corrections, release.read(MERGED_CORRECTIONS)
            )
        batch = CorrectionBatch(corrections)
        release.append(MERGED_CORRECTIONS, batch.changes)
        years = batch.affected_years(release.read(RAW_JOURNAL))
        is_affected = F.col(POSTING_YEAR).isin(years)
        corrected = batch.apply_to(release.read(RAW_JOURNAL).where(is_affected))
        release.replace_partitions(
            RAW_JOURNAL, with_posting_year(corrected), POSTING_YEAR, years
        )
        if star.FACT_TABLE in release:
            refresh_fact(release, release.read(RAW_JOURNAL).where(is_affected), years)
    return release


def refresh_fact(release: Release, journal: DataFrame, years: Iterable[int]) -> None:
    """Rebuild the fact table partitions for `years` from `journal`, leaving the others untouched.

    If the table has surrogate keys, rebuilt rows get keys above the current maximum to keep
    them unique. The next full reload removes the gaps in the key sequence.
    """
    years = [
        year for year in years if year in star.read_stored_rules(release).calendar.years
    ]
    if not years:
        return
    fact = release.read(star.FACT_TABLE)
    first_key = None
    if "journal_key" in fact.columns:
        first_key = fact.agg(F.zeroifnull(F.max("journal_key"))).first()[0] + 1
    in_years = any_of(
        in_calendar("posting_date", Calendar(year, year)) for year in years
    )
    rebuilt_rows = star.fact_rows(release, journal.where(in_years), first_key)
    release.replace_partitions(star.FACT_TABLE, rebuilt_rows, "year", years)


def compact(spark: SparkSession, target: str, table: str) -> Snapshot:
    """Compact the small files left by streaming appends to `table` without changing its data.

    Partitions already stored in a single directory, as they are after compaction, are skipped.
    """
    with Store(spark, target).publish() as release:
        df = release.read(table)
        partition_column = release.partition_column(table)
        if partition_column is None:
            release.write(table, df.hint("rebalance"))
        else:
            partitions = release.scattered_partitions(table)
            rebalanced = df.where(F.col(partition_column).isin(partitions)).hint(
                "rebalance", partition_column
            )
            release.replace_partitions(table, rebalanced, partition_column, partitions)
    return release
