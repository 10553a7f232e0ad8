"""Predefined measure queries over a directory of input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgermill.operators.mart.ledger import read_ledger
from ledgermill.operators.measures import analyses, daily, monitoring, shares
from ledgermill.operators.measures.evaluation import RequestedMeasures, evaluate
from ledgermill.operators.selection import Selection
from ledgermill.sources.tables import read_table

AREA = ("area",)
COST_CENTER = ("costcenter_id",)
ACCOUNT_AT_CENTER = ("account_id", "costcenter_id")

QUARTERLY_REVIEW = tuple(
    """rev_act rev_plan rev_yoy gross_act opex_act opex_var_pct ebit_act ebit_plan ebit_var
    ebit_act_ytd ebit_var_ytd ebit_plan_fy gross_margin_act_ytd ebit_margin_act_ytd
    ebit_margin_py_ytd cm_margin_act staff_intensity break_even_act safety_act cost_owner""".split()
)


def measure_catalog(
    spark: SparkSession,
    data_dir: str,
    measures: RequestedMeasures = QUARTERLY_REVIEW,
    by: Sequence[str] = AREA,
    grain: str = "quarter",
    where: Selection | None = None,
) -> DataFrame:
    """Evaluate measures for any grouping, grain and filters; by default per area and quarter."""
    return evaluate(read_ledger(spark, data_dir), measures, by, grain, where)


def ebit_against_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare company-wide EBIT with plan, monthly and year to date."""
    return analyses.ebit_against_plan(read_ledger(spark, data_dir))


def scenario_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signed actual and plan totals per account, cost centre and month."""
    return analyses.scenario_totals(read_ledger(spark, data_dir), ACCOUNT_AT_CENTER)


def pl_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and plan P&L lines from revenue to EBIT, per area and month."""
    return analyses.pl_lines(read_ledger(spark, data_dir), AREA)


def plan_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly EBIT and OpEx plan variance per cost centre; positive is favourable."""
    return analyses.plan_variance(read_ledger(spark, data_dir), COST_CENTER)


def natural_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly variance to plan and prior year per account; overspending is positive."""
    return analyses.natural_variance(read_ledger(spark, data_dir), ["account_name"])


def ebit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly EBIT margin per cost centre, with plan margin only where actuals exist."""
    return analyses.ebit_margin(read_ledger(spark, data_dir), COST_CENTER, "quarter")


def revenue_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return COGS, OpEx and EBIT as shares of revenue, per area and month."""
    return analyses.revenue_usage(read_ledger(spark, data_dir), AREA)


def contribution_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and plan contribution margin and its ratio per product, area and quarter."""
    ledger = read_ledger(spark, data_dir)
    return analyses.contribution_margin(ledger, ["product_id", "area"], "quarter")


def year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-to-date P&L totals per cost centre, including months without postings."""
    return analyses.year_to_date(read_ledger(spark, data_dir), COST_CENTER)


def ytd_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's year-to-date revenue, gross profit, OpEx and EBIT with plan."""
    return analyses.ytd_variance(read_ledger(spark, data_dir), AREA)


def ytd_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and plan year-to-date margins and cost ratios per area."""
    return analyses.ytd_ratios(read_ledger(spark, data_dir), AREA)


def break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-to-date break-even revenue and margin of safety per area."""
    return analyses.break_even(read_ledger(spark, data_dir), AREA)


def cost_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each area's year-to-date OpEx into staff and other costs."""
    return analyses.cost_mix(read_ledger(spark, data_dir), AREA)


def full_year_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cost centre's year-to-date EBIT with its full-year budget."""
    return analyses.full_year_budget(read_ledger(spark, data_dir), COST_CENTER)


def prior_year_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly year-over-year variance per account and cost centre."""
    return analyses.prior_year_variance(read_ledger(spark, data_dir), ACCOUNT_AT_CENTER)


def day_week_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, weekly, year-to-date and prior-year revenue and EBIT per area."""
    return daily.day_week_comparison(read_ledger(spark, data_dir), AREA)


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly YoY growth of each P&L line per area; rising cost is negative growth."""
    return analyses.yoy_growth(read_ledger(spark, data_dir), AREA, "quarter")


def ytd_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cost centre's year-to-date totals with the same months of the prior year."""
    return analyses.ytd_yoy_growth(read_ledger(spark, data_dir), COST_CENTER)


def prior_year_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prior-year ratios and the change in monthly contribution margin ratio per area."""
    return analyses.prior_year_ratios(read_ledger(spark, data_dir), AREA)


def annual_growth_vs_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cost centre's full-year revenue growth with its planned growth."""
    return analyses.annual_growth_vs_plan(
        read_ledger(spark, data_dir), COST_CENTER, "year"
    )


def share_of_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's share of its category, per area and month."""
    return shares.share_of_category(read_ledger(spark, data_dir), AREA)


def share_of_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each volume or standard product's share of their total monthly contribution margin."""
    where = {"margin_class": ("Volumen", "Standard")}
    return shares.share_of_selection(read_ledger(spark, data_dir), where=where)


def lines_to_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each P&L line as a share of revenue, per area and year."""
    return shares.lines_to_revenue(read_ledger(spark, data_dir), AREA)


def margin_class_leverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each margin class's contribution margin share with its revenue share, per quarter."""
    return shares.margin_class_leverage(read_ledger(spark, data_dir))


def margin_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spread between the highest and lowest product margin, per area and year."""
    return shares.margin_spread(read_ledger(spark, data_dir), AREA)


def accounts_out_of_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts whose year-to-date plan variance exceeds 2.5% at each month end."""
    return monitoring.accounts_out_of_tolerance(read_ledger(spark, data_dir))


def area_months_out_of_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the area-months per year whose OpEx plan variance exceeds 5%."""
    return monitoring.area_months_out_of_tolerance(read_ledger(spark, data_dir))


def top_variance_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten account and cost centre pairs with the largest shortfall to plan."""
    return monitoring.top_shortfalls(read_ledger(spark, data_dir))


def single_cost_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's cost owner, where there is exactly one."""
    return monitoring.single_cost_owner(read_table(spark, data_dir, "cost_centers"))


def data_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest actual posting date, per area and company-wide."""
    return monitoring.data_as_of(read_ledger(spark, data_dir))


def year_end_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-end projection and its variance to budget, per area and P&L line."""
    return monitoring.year_end_projection(
        read_ledger(spark, data_dir), ["area", "pl_line"]
    )
