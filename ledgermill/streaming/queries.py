"""Queries that run each streaming job over a full input table, writing to scratch space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgermill.sources.scratch import scratch_folder
from ledgermill.sources.store import Snapshot, Store
from ledgermill.sources.tables import Books
from ledgermill.streaming import ingest, monitors
from ledgermill.streaming.batches import read_books_stream, read_table_stream


def stream_extract_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all CSV lines and return the statistics for each source file."""
    lines = read_table_stream(spark, data_dir, "journal_csv")
    return ingest.file_tallies(_run(spark, ingest.take_in_extracts, lines))


def stream_ledger_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the journal into the ledger and return monthly totals per scenario and product."""
    snapshot = _run(spark, ingest.append_to_ledger, read_books_stream(spark, data_dir))
    return (
        snapshot.read(ingest.LEDGER)
        .groupBy("year", "month", "scenario_id", "product_id")
        .agg(
            F.count("*").alias("ledger_rows"),
            F.sum("signed_amount").alias("signed_amount"),
        )
    )


def stream_dedupe_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the journal rows, deduplicated across all deliveries."""
    snapshot = _run(
        spark, ingest.drop_redeliveries, read_table_stream(spark, data_dir, "journal")
    )
    return ingest.distinct_postings(snapshot)


def stream_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of every corrected voucher."""
    corrections = read_table_stream(spark, data_dir, "journal_corrections")
    return ingest.corrected_vouchers(_run(spark, ingest.merge_corrections, corrections))


def stream_pl_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all postings and return monthly revenue, EBIT and variance to plan per area."""
    snapshot = _run(spark, monitors.monitor_pl, read_books_stream(spark, data_dir))
    return snapshot.read(monitors.PL_MONITOR).drop(monitors.PERIOD)


def stream_budget_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all postings and return the OpEx alerts that are still open."""
    snapshot = _run(spark, monitors.watch_budget, read_books_stream(spark, data_dir))
    return snapshot.read(monitors.BUDGET_ALERTS).drop(monitors.PERIOD)


def _run(
    spark: SparkSession, job: Callable[..., StreamingQuery], source: DataFrame | Books
) -> Snapshot:
    target = scratch_folder(spark, "stream")
    job(source, target).awaitTermination()
    return Store(spark, target).snapshot()
