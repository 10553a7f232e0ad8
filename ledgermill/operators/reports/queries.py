"""Predefined report queries that run on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermill.operators.mart.ledger import read_ledger
from ledgermill.operators.reports import bridges, responsibility, scorecard, statement


def kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company's eleven KPIs at each month end, with direction and status."""
    return scorecard.kpi_scorecard(read_ledger(spark, data_dir))


def pl_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly P&L per account with subtotals, against plan and prior year."""
    return statement.pl_statement(read_ledger(spark, data_dir))


def statement_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals per account, scenario and cost type, in P&L statement order."""
    ledger = read_ledger(spark, data_dir)
    by = "year month pl_line account_category account_id scenario_id cost_type_id".split()
    return statement.statement_order(ledger.totals(by), ledger.accounts)


def pl_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly waterfall from revenue to EBIT for each area."""
    return bridges.pl_bridge(read_ledger(spark, data_dir), ["area"])


def variance_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly waterfall from planned to actual EBIT for each area."""
    return bridges.variance_bridge(read_ledger(spark, data_dir), ["area"])


def contribution_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose quarterly contribution variance per area and product into volume, mix and rate."""
    return bridges.contribution_bridge(read_ledger(spark, data_dir), ["area"])


def variance_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's variance to plan, pivoted by month."""
    return bridges.variance_heatmap(read_ledger(spark, data_dir))


def cost_center_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly OpEx against plan per cost centre and area, with owner and cost mix."""
    return responsibility.cost_center_report(read_ledger(spark, data_dir))


def cost_control_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return YTD OpEx and cost mix at each month end, for the company, areas and cost centres."""
    return responsibility.cost_control_ytd(read_ledger(spark, data_dir))


def product_margin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's yearly contribution margin against plan and prior year."""
    return responsibility.product_margin_report(read_ledger(spark, data_dir))
