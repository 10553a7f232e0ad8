"""Streaming ingestion of CSV lines, postings and corrections."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgermill.functions.arithmetic import as_journal_total
from ledgermill.model import DEFAULT_RULES, POSTING_AMOUNT, Rules
from ledgermill.operators.joins import sum_by_keys
from ledgermill.operators.mart.corrections import get_latest_changes
from ledgermill.operators.mart.ledger import JournalLedger
from ledgermill.operators.quality.integrity import rejected_postings
from ledgermill.plans.raw_layer import (
    POSTING_YEAR,
    RAW_JOURNAL,
    REJECTED_LINES,
    with_posting_year,
)
from ledgermill.plans.reload import REJECTED_POSTINGS
from ledgermill.session import run_concurrently
from ledgermill.sizing import estimated_bytes, is_small, repartition_if_small
from ledgermill.sources import deliveries
from ledgermill.sources.scratch import cached, materialize
from ledgermill.sources.store import Release, Snapshot
from ledgermill.sources.tables import Books
from ledgermill.streaming.batches import publish_batches

FILE_STATS = "audit/file_tallies"
LEDGER = "mart/signed_ledger"
DISTINCT_POSTINGS = "raw/distinct_postings"
VOUCHERS = "raw/corrected_vouchers"

# SHA-256 hash of all fields of a stored posting, used as the deduplication key.
FINGERPRINT = "fingerprint"

# Compact appended changes once the table spans this many folders and has doubled in size.
COMPACTION_FOLDERS = 16


def take_in_extracts(
    lines: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Append valid CSV lines to the raw journal, quarantine invalid ones and record file stats."""

    def process_batch(batch: DataFrame, release: Release) -> None:
        with cached(deliveries.validate_lines(batch)) as validated:
            release.append(FILE_STATS, _compute_file_stats(validated))
            postings = with_posting_year(deliveries.accepted_postings(validated))
            run_concurrently(
                release.spark,
                [
                    lambda: release.append(RAW_JOURNAL, postings, POSTING_YEAR),
                    lambda: release.append(
                        REJECTED_LINES, deliveries.rejected_lines(validated)
                    ),
                ],
            )

    return publish_batches(lines, target, "take_in_extracts", process_batch, every)


def file_tallies(intake: Snapshot) -> DataFrame:
    """Return accepted and rejected line counts per source file, summed over all batches."""
    totals = sum_by_keys(
        intake.read(FILE_STATS), ["file_name"], ["accepted", "rejected", "amount"]
    )
    return totals.withColumns(
        {
            "amount": as_journal_total(F.zeroifnull("amount")),
            "is_clean": F.col("rejected") == 0,
        }
    )


def append_to_ledger(
    books: Books, target: str, rules: Rules = DEFAULT_RULES, every: str | None = None
) -> StreamingQuery:
    """Append the ledger rows of a streaming journal, partitioned by year.

    Postings that produce no ledger rows are quarantined.
    """

    def process_batch(batch: DataFrame, release: Release) -> None:
        ledger = JournalLedger(
            replace(books, journal=repartition_if_small(batch)), rules
        )
        rejected = rejected_postings(replace(books, journal=batch), rules)
        run_concurrently(
            release.spark,
            [
                lambda: release.append(LEDGER, ledger.rows(), "year"),
                lambda: release.append(REJECTED_POSTINGS, rejected),
            ],
        )

    return publish_batches(
        books.journal, target, "append_to_ledger", process_batch, every
    )


def drop_redeliveries(
    journal: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Append postings that are not yet stored, deduplicating on all columns.

    Each batch is deduplicated and then anti-joined against the stored postings. Only fingerprints
    are compared, and only within the years and date range that the batch covers.
    """

    def process_batch(batch: DataFrame, release: Release) -> None:
        fingerprinted = batch.distinct().withColumn(
            FINGERPRINT, _fingerprint(batch.columns)
        )
        new_postings = incoming = with_posting_year(fingerprinted)
        if DISTINCT_POSTINGS in release:
            incoming = materialize(incoming)
            new_postings = _exclude_stored_postings(
                incoming, release.read(DISTINCT_POSTINGS)
            )
        sorted_postings = new_postings.sortWithinPartitions(
            POSTING_YEAR, "posting_date"
        )
        release.append(DISTINCT_POSTINGS, sorted_postings, POSTING_YEAR)

    return publish_batches(journal, target, "drop_redeliveries", process_batch, every)


def distinct_postings(snapshot: Snapshot) -> DataFrame:
    """Read the deduplicated postings written by `drop_redeliveries`."""
    return snapshot.read(DISTINCT_POSTINGS).drop(FINGERPRINT, POSTING_YEAR)


def merge_corrections(
    corrections: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest change for each voucher using merge-on-read.

    Cancellations are kept as tombstones so that an older change cannot restore the voucher.

    Each batch appends only its own latest changes, and `corrected_vouchers` resolves them across
    batches. The table is compacted only after it has doubled in size, so the total cost of
    compaction is at most twice that of the appends.
    """

    def process_batch(batch: DataFrame, release: Release) -> None:
        release.append(VOUCHERS, get_latest_changes(batch))
        folder_count = len(release.folders(VOUCHERS))
        size = estimated_bytes(release.read(VOUCHERS))
        compacted_size = release.properties.setdefault("compact_voucher_bytes", size)
        if folder_count >= COMPACTION_FOLDERS and size >= 2 * compacted_size:
            release.write(VOUCHERS, corrected_vouchers(release))
            release.properties["compact_voucher_bytes"] = estimated_bytes(
                release.read(VOUCHERS)
            )

    return publish_batches(
        corrections, target, "merge_corrections", process_batch, every
    )


def corrected_vouchers(snapshot: Snapshot) -> DataFrame:
    """Return the latest change for each voucher processed by `merge_corrections`."""
    return get_latest_changes(snapshot.read(VOUCHERS))


def _compute_file_stats(validated: DataFrame) -> DataFrame:
    accepted_amount = F.when(deliveries.is_accepted(), F.col("amount")).cast(
        POSTING_AMOUNT
    )
    return validated.groupBy("file_name").agg(
        F.count_if(deliveries.is_accepted()).alias("accepted"),
        F.count_if(deliveries.is_rejected()).alias("rejected"),
        F.sum(accepted_amount).alias("amount"),
    )


def _fingerprint(columns: Sequence[str]) -> Column:
    """Hash `columns` with SHA-256, hex-encoding each value so the concatenation is unambiguous."""
    fields = (
        F.ifnull(F.hex(F.col(name).cast("string")), F.lit("null")) for name in columns
    )
    return F.unhex(F.sha2(F.concat_ws(",", *fields), 256))


def _exclude_stored_postings(postings: DataFrame, existing: DataFrame) -> DataFrame:
    """Anti-join `postings`, which must be deduplicated and materialized, against `existing`."""
    # Collect dates as epoch days, because Python cannot represent a mistyped year such as 20240.
    epoch_day = F.unix_date("posting_date")
    date_ranges = (
        postings.groupBy(POSTING_YEAR).agg(F.min(epoch_day), F.max(epoch_day)).collect()
    )
    pruned = existing.where(
        F.col(POSTING_YEAR).isin([year for year, _, _ in date_ranges])
    )
    days = [day for _, *bounds in date_ranges for day in bounds if day is not None] or [
        0
    ]
    min_date, max_date = (
        F.date_from_unix_date(F.lit(bound)) for bound in (min(days), max(days))
    )
    in_range = F.col("posting_date").between(min_date, max_date) | F.isnull(
        "posting_date"
    )

    existing_keys = pruned.where(in_range).select(FINGERPRINT)
    batch_keys = postings.select(FINGERPRINT)
    if is_small(postings):
        # Fingerprints are incompressible and unique, so the batch size bounds both broadcasts.
        existing_keys = F.broadcast(
            existing_keys.join(F.broadcast(batch_keys), FINGERPRINT, "semi")
        )
    return postings.join(existing_keys, FINGERPRINT, "anti").select(postings.columns)
