"""Calibrate budget inputs against actuals. Every fit is a closed-form aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.arithmetic import as_double, ratio
from ledgermill.model import ACTUAL, DEFAULT_ASSUMPTIONS, REVENUE, Assumptions
from ledgermill.operators.joins import skew_aware_join
from ledgermill.operators.mart.ledger import Ledger
from ledgermill.operators.planning.budget import month_factors, with_season_profile
from ledgermill.sizing import is_small

MONTH_KEYS = ["year", "month"]


def seasonal_index(
    ledger: Ledger, by: Sequence[str] = ("account_id", "area")
) -> DataFrame:
    """Compute twelve monthly seasonal factors per group, normalised to sum to 12.

    Only years in which all twelve of the group's monthly totals are positive are used. The totals
    are repartitioned by group once, so the remaining steps need no further shuffle.
    """
    monthly_totals = ledger.totals([*by, *MONTH_KEYS], {"scenario_id": ACTUAL})
    partitioned = monthly_totals.repartition(*by) if by else monthly_totals
    positive_months = F.count_if(F.col("raw_amount") > 0).over(
        Window.partitionBy(*by, "year")
    )
    share = ratio("amount", F.sum("amount").over(Window.partitionBy(*by)))
    return (
        partitioned.withColumn("positive_months", positive_months)
        .where("positive_months = 12")
        .groupBy(*by, F.col("month").alias("month_no"))
        .agg(
            F.count("*").cast("int").alias("years_used"),
            F.sum("raw_amount").alias("amount"),
        )
        .select(*by, "month_no", "years_used", (share * 12).alias("factor"))
    )


def fit_plan_drivers(
    ledger: Ledger,
    plan_drivers: DataFrame,
    seasons: DataFrame,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Fit each budget driver's monthly base to its monthly actuals by least squares."""
    driver_keys = ["account_id", "area"]
    factor = as_double("factor")
    actuals = ledger.totals([*driver_keys, *MONTH_KEYS], {"scenario_id": ACTUAL})
    observations = skew_aware_join(
        with_season_profile(actuals, assumptions),
        month_factors(seasons, assumptions),
        ["season_profile", *MONTH_KEYS],
        small=is_small(seasons),
    )
    fits = observations.groupBy(driver_keys).agg(
        F.count("*").cast("int").alias("months_used"),
        ratio(F.sum(factor * F.col("raw_amount")), F.sum(factor * factor)).alias(
            "fitted_base"
        ),
    )
    return (
        plan_drivers.select(*driver_keys, "monthly_base")
        .join(fits, driver_keys, "left")
        .fillna({"months_used": 0})
        .withColumn("base_ratio", ratio("fitted_base", "monthly_base"))
    )


def cost_behavior_fit(
    ledger: Ledger,
    by: Sequence[str] = ("account_id", "costcenter_id"),
    min_months: int = 12,
) -> DataFrame:
    """Fit each group's fixed cost and variable rate on monthly company revenue by least squares.

    Groups with fewer than `min_months` months, or with constant revenue across their months, are
    excluded. A constant cost has a rate of exactly 0 and a null `r_squared`.
    """
    sales = ledger.totals(MONTH_KEYS, {"scenario_id": ACTUAL, "pl_line": REVENUE})
    costs = ledger.totals([*by, *MONTH_KEYS], {"scenario_id": ACTUAL, "sign": -1})
    # Safe to broadcast: there is at most one row per calendar month.
    monthly_revenue = F.broadcast(
        sales.select(*MONTH_KEYS, F.col("raw_amount").alias("revenue"))
    )

    cost = as_double("raw_amount")
    revenue = as_double("revenue")
    cost_varies = F.min("raw_amount") < F.max("raw_amount")
    fixed_cost = F.when(cost_varies, F.regr_intercept(cost, revenue)).otherwise(
        F.min(cost)
    )
    return (
        costs.join(monthly_revenue, MONTH_KEYS)
        .groupBy(*by)
        .agg(
            F.count("*").cast("int").alias("months_used"),
            fixed_cost.alias("fixed_cost"),
            F.when(cost_varies, F.regr_slope(cost, revenue))
            .otherwise(0.0)
            .alias("variable_rate"),
            F.when(cost_varies, F.regr_r2(cost, revenue)).alias("r_squared"),
            (F.min("revenue") < F.max("revenue")).alias("revenue_varies"),
        )
        .where((F.col("months_used") >= min_months) & F.col("revenue_varies"))
        .drop("revenue_varies")
    )
