"""Predefined mart queries over a directory of input tables. Tables are written to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermill.model import ACTUAL, COGS, DEFAULT_RULES, OVERHEAD_NAME, REVENUE
from ledgermill.operators.mart import allocation, coverage, dimensions, star
from ledgermill.operators.mart.ledger import read_ledger
from ledgermill.operators.selection import Not
from ledgermill.sources.scratch import scratch_folder
from ledgermill.sources.store import Store
from ledgermill.sources.tables import read_books, read_table

ALLOCATED_COLUMNS = (
    "voucher posting_date account_id costcenter_id scenario_id amount".split()
)
DRILL_THROUGH_COLUMNS = """
    full_date account_id pl_line costcenter_id area product_id product_name margin_class
    signed_amount
""".split()


def dim_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the account dimension: key, category, P&L line, sort orders and sign."""
    accounts = read_table(spark, data_dir, "accounts")
    return _publish_dimension(dimensions.dim_account(accounts), "account_key")


def dim_costcenter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the cost centre dimension with consecutive surrogate keys."""
    cost_centers = read_table(spark, data_dir, "cost_centers")
    return _publish_dimension(dimensions.dim_costcenter(cost_centers), "costcenter_key")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the product dimension with consecutive surrogate keys."""
    products = read_table(spark, data_dir, "products")
    return _publish_dimension(dimensions.dim_product(products), "product_key")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the date dimension and return it with the journal row count per day."""
    calendar = DEFAULT_RULES.calendar
    dates = _publish_dimension(dimensions.dim_date(spark, calendar), "date_key")
    return coverage.postings_per_day(
        dates, read_table(spark, data_dir, "journal"), calendar
    )


def dim_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the scenario dimension and return it with plan and actual ledger row counts."""
    scenarios = _publish_dimension(dimensions.dim_scenario(spark), "scenario_key")
    return coverage.ledger_rows_per_member(
        scenarios, read_ledger(spark, data_dir), "scenario_id"
    )


def dim_cost_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cost type dimension and return it with variable and fixed ledger row counts."""
    cost_types = _publish_dimension(dimensions.dim_cost_type(spark), "cost_type_key")
    return coverage.ledger_rows_per_member(
        cost_types, read_ledger(spark, data_dir), "cost_type_id"
    )


def allocate_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each posting to its account's products, falling back to overhead."""
    return allocation.allocate_with_fallback(
        *_read_postings_and_weights(spark, data_dir)
    )


def allocate_to_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate postings to products for accounts that have weights."""
    return allocation.allocate_to_products(*_read_postings_and_weights(spark, data_dir))


def unmapped_to_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings assigned to overhead because their account has no weights."""
    return allocation.unmapped_to_overhead(*_read_postings_and_weights(spark, data_dir))


def fact_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and return its fact table with consecutive surrogate keys."""
    mart = star.load_mart(
        spark, read_books(spark, data_dir), scratch_folder(spark, "mart")
    )
    return mart.read(star.FACT_TABLE)


def signed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ledger and register it as the temporary view `signed_ledger`."""
    return read_ledger(spark, data_dir).create_view()


def slice_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill through to the ledger rows for 2024 actual gross profit, excluding overhead."""
    where = {
        "year": 2024,
        "scenario_id": ACTUAL,
        "pl_line": (REVENUE, COGS),
        "product_name": Not(OVERHEAD_NAME),
    }
    return read_ledger(spark, data_dir).rows(DRILL_THROUGH_COLUMNS, where)


def period_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and plan EBIT for every cost centre and month, with or without postings."""
    return coverage.period_grid(read_ledger(spark, data_dir))


def pl_drilldown_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual, plan and variance for all 27 time, account and organisation grouping sets."""
    return coverage.drilldown_cube(read_ledger(spark, data_dir))


def _read_postings_and_weights(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    postings = read_table(spark, data_dir, "journal").select(ALLOCATED_COLUMNS)
    return postings, read_table(spark, data_dir, "product_weights")


def _publish_dimension(dimension: DataFrame, key: str) -> DataFrame:
    spark = dimension.sparkSession
    with Store(spark, scratch_folder(spark, "mart")).publish() as release:
        release.write(star.DIMENSION_TABLES[key], dimension)
    return release.read(star.DIMENSION_TABLES[key])
