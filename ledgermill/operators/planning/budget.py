"""Expand budget drivers into monthly amounts per cost centre.

A budget driver is the monthly base amount of one account in one area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.arithmetic import to_decimal, round_to_cents
from ledgermill.functions.columns import case_when, recode
from ledgermill.functions.postings import on_accounts
from ledgermill.model import DEFAULT_ASSUMPTIONS, Assumptions
from ledgermill.operators.joins import skew_aware_join
from ledgermill.sizing import is_small, spread


def with_season_profile(df: DataFrame, assumptions: Assumptions) -> DataFrame:
    """Add the `season_profile` for each row's `account_id`."""
    profile = case_when(
        (on_accounts(accounts), name) for name, accounts in assumptions.profiles.items()
    )
    return df.withColumn("season_profile", profile)


def month_factors(seasons: DataFrame, assumptions: Assumptions) -> DataFrame:
    """Return the exact `factor` applied to the monthly base per seasonal profile, year and month."""
    year_factors = {
        year: to_decimal(factor) for year, factor in assumptions.year_factors.items()
    }
    return (
        seasons.where(F.col("month_no").between(1, 12))
        .withColumn("year", F.explode(F.lit(list(year_factors))))
        .withColumn("factor", recode("year", year_factors) * F.col("factor"))
        .select("season_profile", "year", F.col("month_no").alias("month"), "factor")
    )


def expand_to_months(
    df: DataFrame, seasons: DataFrame, assumptions: Assumptions
) -> DataFrame:
    """Expand each row to every month-end `posting_date` for which its account has a `factor`."""
    with_profile = with_season_profile(df, assumptions)
    factors = month_factors(seasons, assumptions)
    monthly = skew_aware_join(
        with_profile, factors, ["season_profile"], small=is_small(seasons)
    )
    return monthly.withColumn(
        "posting_date", F.last_day(F.make_date("year", "month", F.lit(1)))
    )


def expand_budget(
    plan_drivers: DataFrame,
    seasons: DataFrame,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Expand each budget driver to every month end that has a factor.

    `amount` is rounded to cents. Other columns of `plan_drivers` are passed through.
    """
    passthrough_cols = plan_drivers.drop("monthly_base").columns
    return expand_to_months(
        spread(plan_drivers, passthrough_cols), seasons, assumptions
    ).select(
        *passthrough_cols,
        "posting_date",
        "season_profile",
        round_to_cents(F.col("monthly_base") * F.col("factor")).alias("amount"),
    )


def allocate_to_cost_centers(
    amounts: DataFrame, center_weights: DataFrame
) -> DataFrame:
    """Allocate each amount to the cost centres that its `area` charges, rounded to cents.

    Weights are not normalised and rounding remainders are not redistributed, so the shares may not
    sum to the original amount.
    """
    return apply_weights(join_center_weights(amounts, center_weights))


def budget_per_cost_center(
    plan_drivers: DataFrame,
    seasons: DataFrame,
    center_weights: DataFrame,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute the monthly budget per cost centre.

    Equivalent to `expand_budget` followed by `allocate_to_cost_centers`, but joins the weights
    before the monthly expansion increases the row count.
    """
    with_weights = join_center_weights(plan_drivers, center_weights)
    return apply_weights(expand_budget(with_weights, seasons, assumptions))


def join_center_weights(df: DataFrame, center_weights: DataFrame) -> DataFrame:
    """Join each row to every cost centre that its `area` charges, adding the centre's `weight`."""
    if is_small(center_weights):
        joined = skew_aware_join(df, center_weights, ["area"])
    else:
        # An area has one amount per account and month, but may charge any number of centres.
        joined = skew_aware_join(center_weights, df, ["area"], small=False)
    return joined.select(*df.columns, "costcenter_id", "weight")


def apply_weights(df: DataFrame) -> DataFrame:
    """Replace `amount` and `weight` with their product, rounded to cents."""
    share = round_to_cents(F.col("amount") * F.col("weight"))
    return df.select(*df.drop("amount", "weight").columns, share.alias("amount"))
