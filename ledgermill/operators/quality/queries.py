"""Predefined data quality checks that run on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.model import MarginPolicy
from ledgermill.operators.joins import union_all
from ledgermill.operators.mart.star import load_mart
from ledgermill.operators.quality import (
    bookkeeping,
    constraints,
    integrity,
    profiling,
    verification,
)
from ledgermill.sources import deliveries
from ledgermill.sources.scratch import scratch_folder
from ledgermill.sources.tables import read_books, read_table


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every journal and master data column for missing values and length violations."""
    return constraints.check_columns(read_books(spark, data_dir).extracts)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids, names and vouchers, separating exact duplicates from conflicting rows."""
    return constraints.check_unique(read_books(spark, data_dir).extracts)


def check_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that product and cost centre weights sum to 1 and reference existing master data."""
    books = read_books(spark, data_dir)
    center_weights = read_table(spark, data_dir, "center_weights")
    plan_drivers = read_table(spark, data_dir, "plan_drivers")
    product_report = constraints.check_weights(
        books.product_weights, books.accounts, books.products
    )
    center_report = constraints.check_weights(
        center_weights, books.cost_centers, books.cost_centers, required=plan_drivers
    )
    return union_all(
        report.select(F.lit(weight_set).alias("weight_set"), "*")
        for weight_set, report in {
            "product": product_report,
            "cost_center": center_report,
        }.items()
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the postings the fact load would drop, by violated rule and invalid value."""
    return integrity.check_references(read_books(spark, data_dir))


def rejected_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings that produce no ledger rows, with the rules they violate."""
    rejected = integrity.rejected_postings(read_books(spark, data_dir))
    return rejected.withColumn("broken_rules", F.array_join("broken_rules", ","))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the mart and check the stored fact table for orphaned foreign keys."""
    books = read_books(spark, data_dir)
    mart = load_mart(spark, books, scratch_folder(spark, "mart"), numbered=False)
    return integrity.check_foreign_keys(mart)


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the journal total to the fact table total, per scenario and year."""
    return integrity.ledger_reconciliation(read_books(spark, data_dir))


def extract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input CSV lines that cannot be loaded, with their location and rejection reason."""
    lines = read_table(spark, data_dir, "journal_csv")
    return deliveries.rejected_lines(deliveries.validate_lines(lines))


def journal_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actual margin per fiscal period directly from the debit and credit flags."""
    return verification.journal_margins(read_table(spark, data_dir, "journal"))


def verify_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all standard checks on the journal's counts, margins and yearly control totals."""
    books = read_books(spark, data_dir)
    policy = MarginPolicy()
    expectations = verification.standard_expectations(
        books.journal, books.accounts, books.cost_centers, policy
    )
    return verification.verify_journal(books.journal, expectations, policy)


def period_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actuals whose fiscal period does not match the month of their posting date."""
    return bookkeeping.period_cutoff(read_table(spark, data_dir, "journal"))


def side_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report actuals with the wrong debit/credit side for their account, and the EBIT impact."""
    journal, accounts = (
        read_table(spark, data_dir, name) for name in ("journal", "accounts")
    )
    return bookkeeping.side_conflicts(journal, accounts)


def voucher_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each voucher number sequence."""
    return bookkeeping.voucher_gaps(read_table(spark, data_dir, "journal"))


def unusual_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers: actuals above twenty times the median for their account and cost centre."""
    return bookkeeping.unusual_postings(read_table(spark, data_dir, "journal"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each account's actual amounts."""
    journal, accounts = (
        read_table(spark, data_dir, name) for name in ("journal", "accounts")
    )
    return profiling.amount_quantiles(journal, accounts)


def approx_journal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vouchers, centres and account-centre pairs per month and year."""
    return profiling.journal_profile(read_table(spark, data_dir, "journal"))
