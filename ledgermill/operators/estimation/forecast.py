"""Forecast a year of monthly revenue per cost centre from data available before that year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.arithmetic import ratio
from ledgermill.model import REVENUE
from ledgermill.operators.joins import join_totals
from ledgermill.operators.mart.ledger import Ledger
from ledgermill.operators.measures.evaluation import evaluate
from ledgermill.operators.periods import fill_periods
from ledgermill.sources.scratch import materialize


def revenue_forecast(ledger: Ledger, year: int | None = None) -> DataFrame:
    """Forecast monthly revenue in `year` for each cost centre with prior-year actual revenue.

    For robustness to outliers, the forecast is the median of three estimates: the prior-year
    level times the company's seasonal index; the monthly plan scaled by the centre's historical
    plan attainment; and the year's plan level scaled by both attainment and the seasonal index.
    Actuals for `year` (`rev_act`) and the prior-year monthly mean (`baseline`) are included for
    comparison only. `year` defaults to the last year of the calendar.
    """
    year = year or ledger.calendar.last_year
    center_keys = ["costcenter_id"]
    revenue_filter = {"pl_line": REVENUE}
    revenue = materialize(
        evaluate(ledger, ["rev_act", "rev_plan"], center_keys, where=revenue_filter)
    )
    actual = F.col("rev_act")
    plan = F.col("rev_plan")
    season = F.col("season")
    is_history = F.col("year") < year
    is_target = F.col("year") == year
    monthly_series = (
        fill_periods(revenue, center_keys, ledger.calendar, "month")
        .join(
            F.broadcast(_seasonal_indices(revenue.where(is_history & (actual > 0)))),
            "month",
            "left",
        )
        .fillna({"season": 1.0})
    )

    center_window = Window.partitionBy(center_keys)
    prior_actual = F.when(F.col("year") == year - 1, actual)
    attainment = F.when(is_history & (plan > 0), ratio(actual, plan))
    center_stats = {
        "baseline": ratio(
            F.sum(prior_actual).over(center_window),
            F.count(prior_actual).over(center_window),
        ),
        "level": F.median(prior_actual / season).over(center_window),
        "plan_level": F.median(F.when(is_target, plan / season)).over(center_window),
        "attainment": F.ifnull(F.median(attainment).over(center_window), F.lit(1.0)),
    }
    history_estimate = F.col("level") * season
    plan_level_estimate = F.ifnull(
        F.col("plan_level") * F.col("attainment") * season, history_estimate
    )
    plan_estimate = F.ifnull(plan * F.col("attainment"), plan_level_estimate)
    median_estimate = F.sort_array(
        F.array(history_estimate, plan_level_estimate, plan_estimate)
    )[1]
    return (
        monthly_series.withColumns(center_stats)
        .where(is_target & F.isnotnull("baseline"))
        .withColumn("forecast", F.greatest(median_estimate, F.lit(0.0)))
        .select(*center_keys, "year", "month", "rev_act", "baseline", "forecast")
    )


def _seasonal_indices(history: DataFrame) -> DataFrame:
    """Divide each month's mean revenue by the mean of all months. Returns at most twelve rows."""
    monthly_means = history.groupBy("month").agg(F.avg("rev_act").alias("mean"))
    with_overall_mean = join_totals(
        monthly_means, monthly_means.agg(F.avg("mean").alias("overall"))
    )
    return with_overall_mean.select("month", ratio("mean", "overall").alias("season"))
