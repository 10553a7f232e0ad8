"""Predefined estimation queries over a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgermill.model import DEFAULT_RULES
from ledgermill.operators.estimation import calibration, forecast, suggestion
from ledgermill.operators.mart.ledger import read_ledger
from ledgermill.sources.tables import read_table

SUGGESTION_COLUMNS = """
    voucher posting_date costcenter_id amount side posting_text
    account_id account_known suggested_account_id
""".split()


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly seasonal factors from the actuals of each account and area."""
    return calibration.seasonal_index(read_ledger(spark, data_dir))


def fit_plan_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate each budget driver's monthly base against actuals."""
    tables = (
        read_table(spark, data_dir, name) for name in ("plan_drivers", "plan_seasons")
    )
    return calibration.fit_plan_drivers(read_ledger(spark, data_dir), *tables)


def cost_behavior_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fixed and revenue-dependent costs per account and cost centre."""
    return calibration.cost_behavior_fit(read_ledger(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the final year's monthly revenue per cost centre, as of the start of that year."""
    return forecast.revenue_forecast(read_ledger(spark, data_dir))


def account_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest accounts for actuals that are in the final year, undated or lack a known account."""
    journal, accounts = (
        read_table(spark, data_dir, name) for name in ("journal", "accounts")
    )
    training_cutoff = date(DEFAULT_RULES.calendar.last_year, 1, 1)
    return suggestion.review_accounts(journal, accounts, training_cutoff).select(
        SUGGESTION_COLUMNS
    )
