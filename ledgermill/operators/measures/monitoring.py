"""Monitoring of plan variances, cost ownership and data freshness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.arithmetic import money, only_value, ratio, sum_where
from ledgermill.model import ACTUAL, OPEX, Rate
from ledgermill.operators.joins import join_totals
from ledgermill.operators.mart.ledger import Ledger
from ledgermill.operators.measures.analyses import scenario_totals
from ledgermill.operators.measures.catalog import (
    ACCOUNT_TOLERANCE,
    AREA_MONTH_TOLERANCE,
    build_catalog,
)
from ledgermill.operators.measures.evaluation import evaluate
from ledgermill.operators.periods import period_keys
from ledgermill.operators.selection import Selection, pinned
from ledgermill.sources.scratch import materialize


def accounts_out_of_tolerance(
    ledger: Ledger,
    by: Sequence[str] = (),
    grain: str = "month",
    where: Selection | None = None,
    tolerance: Rate = ACCOUNT_TOLERANCE,
) -> DataFrame:
    """Count all account names and those whose year-to-date plan variance exceeds `tolerance`."""
    catalog = build_catalog(account_tolerance=tolerance)
    measures = {name: catalog[name] for name in ("accounts_out", "accounts_total")}
    return evaluate(ledger, measures, by, grain, where, every_period=True)


def area_months_out_of_tolerance(
    ledger: Ledger,
    grain: str = "year",
    where: Selection | None = None,
    tolerance: Rate = AREA_MONTH_TOLERANCE,
) -> DataFrame:
    """Count all area-months and those whose OpEx plan variance exceeds `tolerance`."""
    catalog = build_catalog(area_month_tolerance=tolerance)
    measures = {
        name: catalog[name]
        for name in ("cells_out", "cells_total", "n_areas", "n_months")
    }
    return evaluate(
        ledger, measures, (), grain, pinned(where, pl_line=OPEX), every_period=True
    )


def top_shortfalls(
    ledger: Ledger,
    by: Sequence[str] = ("account_id", "costcenter_id"),
    grain: str = "month",
    where: Selection | None = None,
    top: int = 10,
) -> DataFrame:
    """Return each period's `top` groups furthest below plan and their share of its shortfall.

    Spark applies the rank limit inside each task first, so no task sorts a whole period.
    """
    period_cols = period_keys(grain)
    measures = ("amount_act", "amount_plan", "var_plan")
    shortfalls = evaluate(ledger, measures, by, grain, where).where(
        F.col("var_plan") < 0
    )
    rank = F.row_number().over(
        Window.partitionBy(*period_cols).orderBy("var_plan", *by)
    )
    top_groups = shortfalls.withColumn("rank_no", rank).where(F.col("rank_no") <= top)
    period_totals = shortfalls.groupBy(*period_cols).agg(
        F.sum("var_plan").alias("shortfall")
    )
    return join_totals(top_groups, period_totals, period_cols).select(
        *period_cols,
        "rank_no",
        *by,
        *measures,
        ratio("var_plan", "shortfall").alias("shortfall_share"),
    )


def single_cost_owner(
    cost_centers: DataFrame, by: Sequence[str] = ("area",)
) -> DataFrame:
    """Return each cost centre group's owner if it has exactly one distinct non-null owner."""
    owner_counts = cost_centers.groupBy(*by, "cost_owner_id").count()
    return owner_counts.groupBy(*by).agg(
        F.sum("count").alias("centers"),
        F.count("cost_owner_id").alias("owners"),
        only_value("cost_owner_id").alias("cost_owner"),
    )


def data_as_of(ledger: Ledger, by: str = "area") -> DataFrame:
    """Return each group's latest actual posting date and its lag behind the latest overall."""
    as_of_col = f"{by}_as_of"
    latest_dates = evaluate(
        ledger, {as_of_col: "data_as_of"}, [by], "total", {"scenario_id": ACTUAL}
    )
    group_dates = join_totals(
        ledger.cost_centers.select(by).distinct(), latest_dates, [by]
    )
    overall_latest = latest_dates.agg(F.max(as_of_col).alias("data_as_of"))
    return join_totals(group_dates, overall_latest).withColumn(
        "days_behind", F.datediff("data_as_of", as_of_col)
    )


def year_end_projection(ledger: Ledger, by: Sequence[str] = ("pl_line",)) -> DataFrame:
    """Project the current year's result as year-to-date actuals plus the remaining months' plan.

    The cut-off is the last month with any actuals in the ledger and is the same for every group.
    """
    monthly_totals = materialize(scenario_totals(ledger, by, "month"))
    last_month = F.max(F.struct("year", F.col("month").alias("cutoff_month"))).alias(
        "last"
    )
    cutoff = (
        monthly_totals.where(F.isnotnull("amount_act")).agg(last_month).select("last.*")
    )
    agg_exprs = {
        "act_ytd": F.sum("amount_act"),
        "plan_rest": sum_where(F.col("month") > F.col("cutoff_month"), "amount_plan"),
        "plan_fy": F.sum("amount_plan"),
    }
    return (
        monthly_totals.join(F.broadcast(cutoff), "year")
        .groupBy(*by, "year", "cutoff_month")
        .agg(
            *(
                money(F.zeroifnull(total)).alias(name)
                for name, total in agg_exprs.items()
            )
        )
        .withColumn("projection", money(F.col("act_ytd") + F.col("plan_rest")))
        .withColumn("gap", money(F.col("projection") - F.col("plan_fy")))
    )
