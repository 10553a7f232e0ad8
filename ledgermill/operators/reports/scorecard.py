"""The management scorecard: each KPI with its comparison value and status."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.arithmetic import (
    as_double,
    change,
    difference,
    ratio_difference,
    growth,
    money,
    proportion,
    ratio,
    relative,
    variance,
)
from ledgermill.functions.columns import explode_rows, recode
from ledgermill.operators.mart.ledger import Ledger
from ledgermill.operators.measures.catalog import CATALOG
from ledgermill.operators.measures.definitions import Formula, Measure
from ledgermill.operators.measures.evaluation import evaluate
from ledgermill.operators.periods import period_keys
from ledgermill.operators.selection import Selection


@dataclass(frozen=True)
class Kpi:
    """A KPI definition: two catalogue measures and how to interpret their difference.

    `up` lists the signs of the difference for which the direction is "up". `good` is the favourable
    sign, or None for a neutral KPI. For an amount, the magnitude of the difference is relative to
    the comparison value; for a rate (a ratio of two sums), it is in percentage points.
    """

    value: str
    comparison: str
    is_amount: bool = False
    up: tuple[int, ...] = (+1,)
    good: int | None = +1
    subtract: Callable[[str, str], Column] = difference


KPIS = {
    "revenue": Kpi("rev_act_ytd", "rev_plan_ytd", is_amount=True),
    "gross_profit": Kpi(
        "gross_act_ytd", "gross_plan_ytd", is_amount=True, subtract=variance
    ),
    # OpEx is negative, so its direction is inverted to track spending.
    "opex": Kpi("opex_act_ytd", "opex_plan_ytd", is_amount=True, up=(-1, 0)),
    "ebit": Kpi("ebit_act_ytd", "ebit_plan_ytd", is_amount=True),
    "ebit_margin": Kpi("ebit_margin_act_ytd", "ebit_margin_plan_ytd"),
    "gross_margin": Kpi("gross_margin_act_ytd", "gross_margin_plan_ytd"),
    "opex_ratio": Kpi("opex_ratio_act_ytd", "opex_ratio_plan_ytd", good=-1),
    "safety": Kpi("safety_act", "safety_plan"),
    "revenue_growth": Kpi("rev_growth_fy_pct", "plan_growth_fy_pct"),
    "staff_intensity": Kpi(
        "staff_intensity", "staff_intensity_py", up=(0, +1), good=None
    ),
    "nonstaff_intensity": Kpi(
        "nonstaff_intensity", "nonstaff_intensity_py", up=(0, +1), good=None
    ),
}

STATUS = {+1: "good", 0: "neutral", -1: "bad"}

# How each rate function derives (numerator, denominator) from its two input sums.
FRACTIONS = {
    ratio: lambda numerator, denominator: (numerator, denominator),
    relative: lambda numerator, denominator: (numerator, F.abs(denominator)),
    proportion: lambda numerator, denominator: (F.abs(numerator), F.abs(denominator)),
    growth: lambda current, previous: (change(current, previous), F.abs(previous)),
}
FRACTION_TERMS = ("value_part", "value_whole", "comparison_part", "comparison_whole")


def kpi_scorecard(
    ledger: Ledger,
    by: Sequence[str] = (),
    grain: str = "month",
    where: Selection | None = None,
    kpis: Mapping[str, Kpi] = KPIS,
) -> DataFrame:
    """Return one row per group, period and KPI. Direction and status treat a null `diff` as 0."""
    keys = [*by, *period_keys(grain)]
    measure_names = [
        name for kpi in kpis.values() for name in (kpi.value, kpi.comparison)
    ]
    measures = dict(
        entry
        for name in measure_names
        for entry in [(name, name), *_get_ratio_components(name)]
    )
    wide = evaluate(ledger, measures, by, grain, where, every_period=True)
    kpi_df = wide.select(
        *keys, explode_rows(_kpi_row(name, kpi) for name, kpi in kpis.items())
    )
    # Compare rates using their exact sums, since equal rates may differ once converted to doubles.
    kpi_df = kpi_df.withColumn(
        "diff", F.ifnull(ratio_difference(*FRACTION_TERMS), "diff")
    )

    sign = F.sign(F.zeroifnull("diff")).cast("int")
    relative_diff = proportion("diff", "comparison")
    diff_pp = F.abs("diff") * 100
    return kpi_df.select(
        *keys,
        "kpi",
        "kpi_value",
        "comparison",
        "diff",
        F.when(F.col("is_amount"), relative_diff).otherwise(diff_pp).alias("magnitude"),
        F.when(F.array_contains("up", sign), "up").otherwise("down").alias("direction"),
        recode(sign * F.col("good"), STATUS).alias("status"),
    )


def _get_ratio_components(name: str) -> list[tuple[str, Measure]]:
    """Return a ratio's two inputs as (column name, measure) pairs, or [] for other measures."""
    measure = CATALOG[name]
    if isinstance(measure, Formula) and measure.function in FRACTIONS:
        return [
            (f"{name}_{index}", component)
            for index, component in enumerate(measure.inputs)
        ]
    return []


def _fraction_columns(name: str) -> list[Column]:
    columns = [column for column, _ in _get_ratio_components(name)]
    terms = (
        FRACTIONS[CATALOG[name].function](*columns) if columns else [F.lit(None)] * 2
    )
    return [money(term) for term in terms]


def _kpi_row(name: str, kpi: Kpi) -> dict[str, Column]:
    return {
        "kpi": F.lit(name),
        "kpi_value": as_double(kpi.value),
        "comparison": as_double(kpi.comparison),
        "diff": as_double(kpi.subtract(kpi.value, kpi.comparison)),
        **dict(
            zip(
                FRACTION_TERMS,
                _fraction_columns(kpi.value) + _fraction_columns(kpi.comparison),
            )
        ),
        "is_amount": F.lit(kpi.is_amount),
        "up": F.lit(list(kpi.up)),
        "good": F.lit(kpi.good),
    }
