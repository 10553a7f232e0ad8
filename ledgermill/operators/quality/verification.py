"""Verify a journal against expected counts, margins and control totals.

Metrics and expectations are tables keyed by `check_name`, so every check is run and reported even
if others fail. Checks use the debit and credit flags and the fiscal period, not the ledger.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.arithmetic import (
    as_double,
    to_decimal,
    as_journal_total,
    ratio,
    sum_where,
)
from ledgermill.functions.columns import explode_rows, is_true
from ledgermill.functions.postings import (
    in_fiscal_period,
    is_actual,
    is_credit,
    is_debit,
)
from ledgermill.model import (
    ACTUAL,
    DEFAULT_RULES,
    SCENARIOS,
    Calendar,
    MarginPolicy,
    Rate,
)
from ledgermill.operators.joins import skew_aware_join, union_all
from ledgermill.sources.scratch import materialize

FISCAL_PERIOD = ("fiscal_year", "fiscal_period")

# Absolute tolerances for margins and for control totals (in euros).
MARGIN_TOLERANCE = Decimal("0.00001")
TOTAL_TOLERANCE = Decimal("0.005")

# One exact type for counts, totals and margins; a double would lose the cents of a large total.
METRIC_TYPE = "decimal(38,18)"


def margin() -> Column:
    """Return a period's margin: (`credits` - `debits`) / `credits`."""
    return ratio(F.col("credits") - F.col("debits"), "credits")


def period_totals(journal: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate counts, credits, debits and `extra_aggs` per scenario and fiscal period."""
    return journal.groupBy("scenario_id", *FISCAL_PERIOD).agg(
        F.count("*").alias("postings"),
        F.count_if(~is_true(F.col("amount") > 0)).alias("not_positive"),
        as_journal_total(sum_where(is_credit(), "amount")).alias("credits"),
        as_journal_total(sum_where(is_debit(), "amount")).alias("debits"),
        *extra_aggs,
    )


def journal_margins(journal: DataFrame, scenario: str = ACTUAL) -> DataFrame:
    """Return credits, debits and margin for each fiscal period of `scenario`."""
    postings = journal.where(
        (F.col("scenario_id") == scenario) & (is_credit() | is_debit())
    )
    return period_totals(postings.dropna(subset=["amount", *FISCAL_PERIOD])).select(
        *FISCAL_PERIOD, "credits", "debits", margin().alias("margin")
    )


def verify_journal(
    journal: DataFrame,
    expectations: DataFrame,
    policy: MarginPolicy,
    calendar: Calendar = DEFAULT_RULES.calendar,
) -> DataFrame:
    """Compute the journal's metrics and evaluate them against `expectations`."""
    period_metrics = compute_period_metrics(
        period_totals(journal), policy, calendar.years
    )
    return evaluate_expectations(
        compute_coverage_metrics(journal).unionByName(period_metrics), expectations
    )


def evaluate_expectations(metrics: DataFrame, expectations: DataFrame) -> DataFrame:
    """Return one pass/fail row per expectation. A missing metric fails its check."""
    within_tolerance = F.abs(F.col("actual") - F.col("expected")) <= F.col("tolerance")
    return expectations.join(metrics, "check_name", "left").select(
        "check_name",
        as_double("actual"),
        as_double("expected"),
        is_true(within_tolerance).alias("ok"),
    )


def failures(checks: DataFrame) -> list[str]:
    """Return a message for each failed check in the output of `evaluate_expectations`."""
    return sorted(
        f"{check.check_name} is {check.actual}, expected {check.expected}"
        for check in checks.where("NOT ok").collect()
    )


def compute_coverage_metrics(journal: DataFrame) -> DataFrame:
    """Count the distinct accounts, cost centres and calendar months in the journal."""
    counts = {
        "accounts": F.count_distinct("account_id"),
        "cost_centers": F.count_distinct("costcenter_id"),
        "months": F.count_distinct(F.trunc("posting_date", "month")),
    }
    return _aggregate_metrics(journal, counts)


def compute_period_metrics(
    periods: DataFrame, policy: MarginPolicy, years: Iterable[int] = ()
) -> DataFrame:
    """Compute invalid amount counts, `policy` margins and control totals from `period_totals`."""
    has_period = F.isnotnull("fiscal_year") & F.isnotnull("fiscal_period")
    actual_margin = F.when(is_actual() & has_period, margin())
    metrics = {
        "not_positive": F.zeroifnull(F.sum("not_positive")),
        "below_floor": F.count_if(
            actual_margin < to_decimal(policy.floor) - MARGIN_TOLERANCE
        ),
    }
    for year, period in policy.targets:
        period_margin = F.when(in_fiscal_period(year, period), actual_margin)
        metrics[f"margin_{year}_{period}"] = F.max(period_margin)
    return _aggregate_metrics(periods, {**metrics, **_control_totals(years)})


def build_expectations(
    spark: SparkSession, checks: Mapping[str, tuple[Rate, Rate]]
) -> DataFrame:
    """Build an expectations table from a mapping of check name to (expected value, tolerance)."""
    expectation_rows = explode_rows(
        {
            "check_name": F.lit(name),
            "expected": F.lit(to_decimal(value)).cast(METRIC_TYPE),
            "tolerance": F.lit(to_decimal(tolerance)).cast(METRIC_TYPE),
        }
        for name, (value, tolerance) in checks.items()
    )
    return spark.range(1, numPartitions=1).select(expectation_rows)


def margin_expectations(policy: MarginPolicy) -> dict[str, tuple[Rate, Rate]]:
    """Return checks that amounts are positive and actual margins meet the floor and all targets."""
    targets = {
        f"margin_{year}_{period}": (target, MARGIN_TOLERANCE)
        for (year, period), target in policy.targets.items()
    }
    return {"not_positive": (0, 0), "below_floor": (0, 0), **targets}


def standard_expectations(
    journal: DataFrame,
    accounts: DataFrame,
    cost_centers: DataFrame,
    policy: MarginPolicy,
    calendar: Calendar = DEFAULT_RULES.calendar,
) -> DataFrame:
    """Build default expectations for when the source system provides no control totals.

    The journal should cover all master data and months, satisfy `policy`, and have the same row
    count and totals after deduplication.
    """
    metrics = [
        _aggregate_metrics(
            _deduplicated_totals(journal), _control_totals(calendar.years)
        ),
        _aggregate_metrics(accounts, {"accounts": F.count("*")}),
        _aggregate_metrics(cost_centers, {"cost_centers": F.count("*")}),
    ]
    static_checks = {
        "months": (12 * len(calendar.years), 0),
        **margin_expectations(policy),
    }
    return (
        union_all(metrics)
        .withColumnRenamed("actual", "expected")
        .withColumn("tolerance", F.lit(TOTAL_TOLERANCE))
        .unionByName(build_expectations(journal.sparkSession, static_checks))
    )


def _deduplicated_totals(journal: DataFrame) -> DataFrame:
    """Compute partial sums that count each distinct row once.

    Only rows with a duplicate hash are compared in full. The rest are summed before the shuffle.
    """
    hashed = journal.withColumn("row_hash", F.xxhash64(*journal.columns))
    duplicate_hashes = materialize(
        hashed.groupBy("row_hash").count().where("count > 1")
    )
    dedup_key = F.when(F.isnotnull("count"), F.struct(*journal.columns))
    amount = F.nvl2("suspect", F.max("amount"), F.sum("amount"))
    return (
        skew_aware_join(hashed, duplicate_hashes, ["row_hash"], "left")
        .withColumn("suspect", dedup_key)
        .groupBy("scenario_id", "fiscal_year", "side", "suspect")
        .agg(
            F.nvl2("suspect", F.lit(1), F.count("*")).alias("postings"),
            F.when(is_credit(), amount).alias("credits"),
            F.when(is_debit(), amount).alias("debits"),
        )
    )


def _control_totals(years: Iterable[int]) -> dict[str, Column]:
    """Build aggregates of `period_totals`: total rows, and revenue and EBIT per scenario and year."""
    totals = {"rows": F.zeroifnull(F.sum("postings"))}
    amounts = {
        "revenue": "credits",
        "ebit": F.zeroifnull("credits") - F.zeroifnull("debits"),
    }
    for year in years:
        for scenario in SCENARIOS:
            in_scenario_year = (F.col("scenario_id") == scenario) & (
                F.col("fiscal_year") == year
            )
            for name, amount in amounts.items():
                totals[f"{name}_{scenario}_{year}"] = F.zeroifnull(
                    sum_where(in_scenario_year, amount)
                )
    return totals


def _aggregate_metrics(df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    """Compute global aggregates of `df` and unpivot them to (check_name, actual) rows."""
    wide = df.agg(
        *(expr.cast(METRIC_TYPE).alias(name) for name, expr in aggregates.items())
    )
    return wide.unpivot([], None, "check_name", "actual")
