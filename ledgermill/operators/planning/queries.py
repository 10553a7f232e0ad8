"""Predefined planning queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermill.model import MarginPolicy
from ledgermill.operators.mart.ledger import read_ledger
from ledgermill.operators.planning import (
    balancing,
    budget,
    settlement,
    vouchers,
    what_if,
)
from ledgermill.sources.schemas import BUDGET_TABLES
from ledgermill.sources.tables import read_table

WHAT_IF_COLUMNS = """
    voucher posting_date account_id costcenter_id side scenario_id fiscal_year fiscal_period amount
""".split()


def expand_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each budget driver over three years, applying growth and seasonal factors."""
    tables = (
        read_table(spark, data_dir, name) for name in ("plan_drivers", "plan_seasons")
    )
    return budget.expand_budget(*tables).drop("text_stem")


def allocate_to_cost_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each area's monthly budget amounts to cost centres, rounded to cents."""
    tables = (read_table(spark, data_dir, name) for name in BUDGET_TABLES)
    allocations = budget.budget_per_cost_center(*tables)
    return allocations.select(
        "account_id", "area", "costcenter_id", "posting_date", "amount"
    )


def number_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the journal into month-end postings, numbering plan before actual."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("journal", "accounts", "cost_centers")
    )
    return vouchers.month_end_journal(*tables)


def margin_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all postings with an `adjusted_amount` that floors actual period margins at 2%."""
    journal = read_table(spark, data_dir, "journal").select(WHAT_IF_COLUMNS)
    return what_if.margin_floor(journal, MarginPolicy().floor, into="adjusted_amount")


def target_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all postings with an `adjusted_amount` that meets the default target margins."""
    journal = read_table(spark, data_dir, "journal").select(WHAT_IF_COLUMNS)
    return what_if.target_margin(
        journal, MarginPolicy().targets, into="adjusted_amount"
    )


def reciprocal_area_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actual OpEx settled on each cost centre after reciprocal area allocation."""
    weights = read_table(spark, data_dir, "center_weights")
    return settlement.reciprocal_area_allocation(read_ledger(spark, data_dir), weights)


def balance_plan_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redistribute the OpEx budget by prior-year actuals, preserving account and centre totals."""
    return balancing.balance_plan_matrix(read_ledger(spark, data_dir))
