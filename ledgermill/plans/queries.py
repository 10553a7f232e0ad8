"""Queries that run the batch jobs on a directory of input tables and write to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.model import MarginPolicy
from ledgermill.operators.mart import corrections, star
from ledgermill.plans import (
    budget_review,
    closing,
    exports,
    maintenance,
    raw_layer,
    reporting,
)
from ledgermill.sources import extracts
from ledgermill.sources.schemas import BUDGET_TABLES
from ledgermill.sources.scratch import scratch_folder
from ledgermill.sources.store import Store
from ledgermill.sources.tables import read_books, read_table

SECOND_QUARTER = reporting.Months(2024, first=4, last=6)


def load_journal_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV lines, quarantine the invalid ones and return the raw journal."""
    lines = read_table(spark, data_dir, "journal_csv")
    snapshot = raw_layer.load_journal_lines(spark, lines, scratch_folder(spark, "raw"))
    return raw_layer.read_raw(snapshot, "journal")


def export_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all four tables as CSV and return the journal read back from its extract."""
    target = scratch_folder(spark, "extracts")
    extracts.export_extracts(spark, read_books(spark, data_dir).extracts, target)
    return extracts.read_extracts(spark, target, ["journal"])["journal"]


def build_plan_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the budget as numbered plan postings and return them."""
    tables = (read_table(spark, data_dir, name) for name in BUDGET_TABLES)
    return exports.build_plan_journal(*tables, scratch_folder(spark, "extracts"))


def adjust_verify_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actuals per period before and after the default margin policy, with export status."""
    books = read_books(spark, data_dir)
    target = scratch_folder(spark, "extracts")
    result = exports.adjust_verify_export(spark, books, target, MarginPolicy())
    return result.periods.withColumn("exported", F.lit(result.exported))


def journal_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the corrections into the stored raw journal and return the result."""
    target = scratch_folder(spark, "raw")
    with Store(spark, target).publish() as release:
        raw_layer.write_raw(
            release, {"journal": read_table(spark, data_dir, "journal")}
        )
    changes = read_table(spark, data_dir, "journal_corrections")
    return raw_layer.read_raw(
        maintenance.apply_corrections(spark, changes, target), "journal"
    )


def incremental_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the year partitions affected by corrections and return fact table totals."""
    books = read_books(spark, data_dir)
    target = scratch_folder(spark, "mart")
    star.load_mart(spark, books, target, numbered=False)
    batch = corrections.CorrectionBatch(
        read_table(spark, data_dir, "journal_corrections")
    )
    years = batch.affected_years(books.journal)
    with Store(spark, target).publish() as release:
        maintenance.refresh_fact(release, batch.apply_to(books.journal), years)
    return (
        release.read(star.FACT_TABLE)
        .groupBy("year", "month", "account_key", "scenario_key")
        .agg(F.count("*").alias("fact_rows"), F.sum("amount").alias("amount"))
        .withColumn("replaced", F.col("year").isin(years))
    )


def restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly amounts restated by corrections, per account, cost centre and scenario."""
    changes = read_table(spark, data_dir, "journal_corrections")
    return corrections.restatement_report(read_books(spark, data_dir), changes)


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten report tables from a freshly loaded mart and return their row counts."""
    mart = scratch_folder(spark, "mart")
    star.load_mart(spark, read_books(spark, data_dir), mart)
    return reporting.refresh_reports(spark, mart, scratch_folder(spark, "reports"))


def period_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten report tables for Q2 2024 and return their control totals."""
    mart = scratch_folder(spark, "mart")
    target = scratch_folder(spark, "reports")
    star.load_mart(spark, read_books(spark, data_dir), mart)
    reporting.refresh_reports(spark, mart, target, SECOND_QUARTER)
    return reporting.control_totals(Store(spark, target).snapshot())


def month_end_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the books and return the monthly row count reconciliation and published EBIT."""
    late_arrivals = (
        read_table(spark, data_dir, name)
        for name in ("journal_csv", "journal_corrections")
    )
    books = read_books(spark, data_dir)
    target = scratch_folder(spark, "warehouse")
    return closing.close_books(spark, books, *late_arrivals, target)


def draft_budget_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the draft budget with the current plan and actuals per area, month and P&L line."""
    tables = (read_table(spark, data_dir, name) for name in BUDGET_TABLES)
    books = read_books(spark, data_dir)
    target = scratch_folder(spark, "draft")
    return budget_review.review_draft_budget(books, *tables, target)
