"""What-if scenarios that scale a period's actual credits to reach a given margin.

Debits, plan rows and periods without positive credits are left unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.arithmetic import (
    to_decimal,
    scale_and_round_to_cents,
    to_integer_cents,
)
from ledgermill.functions.columns import any_of, case_when
from ledgermill.functions.postings import in_fiscal_period, is_actual, is_credit
from ledgermill.model import MarginPolicy, Rate
from ledgermill.operators.joins import skew_aware_join
from ledgermill.operators.quality.verification import FISCAL_PERIOD, period_totals
from ledgermill.sources.scratch import materialize


def margin_floor(journal: DataFrame, floor: Rate, into: str = "amount") -> DataFrame:
    """Scale up credits in periods with a margin below `floor`, just enough to reach it.

    Adjusted amounts are written to the column named by `into`.
    """
    factors = _compute_scale_factors(journal, [(F.lit(True), floor)])
    return _apply_scale_factors(
        journal, factors.where("_numerator > _denominator"), into
    )


def target_margin(
    journal: DataFrame, targets: Mapping[tuple[int, int], Rate], into: str = "amount"
) -> DataFrame:
    """Scale credits up or down to reach the margin for each (year, period) in `targets`.

    Adjusted amounts are written to the column named by `into`.
    """
    margins = [
        (in_fiscal_period(*period), margin) for period, margin in targets.items()
    ]
    return _apply_scale_factors(journal, _compute_scale_factors(journal, margins), into)


def apply_margin_policy(journal: DataFrame, policy: MarginPolicy) -> DataFrame:
    """Apply the margin floor, then apply the target margins to the rounded result."""
    return target_margin(margin_floor(journal, policy.floor), policy.targets)


def _compute_scale_factors(
    journal: DataFrame, margins: Sequence[tuple[Column, Rate]]
) -> DataFrame:
    """Compute debits / ((1 - margin) * credits) as an integer ratio for each matching period."""
    cost_ratios = [
        (condition, 1 - Fraction(to_decimal(margin))) for condition, margin in margins
    ]
    if any(ratio <= 0 for _, ratio in cost_ratios):
        raise ValueError("no revenue gives a margin of 100% or more")
    cost_numerator = case_when(
        (condition, ratio.numerator) for condition, ratio in cost_ratios
    )
    cost_denominator = case_when(
        (condition, ratio.denominator) for condition, ratio in cost_ratios
    )
    matching_actuals = journal.where(
        is_actual() & any_of(condition for condition, _ in margins)
    )
    return (
        period_totals(matching_actuals)
        .where("credits > 0")
        .select(
            *FISCAL_PERIOD,
            (to_integer_cents(F.zeroifnull("debits")) * cost_denominator).alias(
                "_numerator"
            ),
            (to_integer_cents("credits") * cost_numerator).alias("_denominator"),
        )
    )


def _apply_scale_factors(
    journal: DataFrame, factors: DataFrame, into: str
) -> DataFrame:
    should_scale = F.isnotnull("_denominator") & is_actual() & is_credit()
    scaled_amount = scale_and_round_to_cents("amount", "_numerator", "_denominator")
    return (
        skew_aware_join(journal, materialize(factors), FISCAL_PERIOD, "left")
        .withColumn(
            into, F.when(should_scale, scaled_amount).otherwise(F.col("amount"))
        )
        .select(*dict.fromkeys([*journal.columns, into]))
    )
