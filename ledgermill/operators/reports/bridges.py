"""P&L bridge (waterfall) reports and the variance heat map."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.arithmetic import as_double, money, ratio
from ledgermill.functions.columns import explode_rows
from ledgermill.model import ACTUAL, COGS, OPEX, PLAN, REVENUE
from ledgermill.operators.mart.ledger import Ledger
from ledgermill.operators.measures.analyses import pl_lines
from ledgermill.operators.measures.evaluation import evaluate
from ledgermill.operators.periods import period_keys
from ledgermill.operators.selection import Selection, pinned

LINE_MEASURES = {REVENUE: "rev", COGS: "cogs", OPEX: "opex"}


def pl_bridge(
    ledger: Ledger,
    by: Sequence[str] = (),
    grain: str = "year",
    where: Selection | None = None,
) -> DataFrame:
    """Build the waterfall from actual revenue through COGS and OpEx to EBIT."""
    actuals = {line: f"{measure}_act" for line, measure in LINE_MEASURES.items()}
    totals = evaluate(
        ledger, actuals.values(), by, grain, pinned(where, scenario_id=ACTUAL)
    )
    steps = {line: F.zeroifnull(actual) for line, actual in actuals.items()}
    return _build_waterfall(totals, [*by, *period_keys(grain)], steps, result="EBIT")


def variance_bridge(
    ledger: Ledger,
    by: Sequence[str] = (),
    grain: str = "month",
    where: Selection | None = None,
) -> DataFrame:
    """Build the plan-to-actual EBIT waterfall by P&L line, for groups and periods with actuals."""
    totals = pl_lines(ledger, by, grain, where).where(F.isnotnull("ebit_act"))
    steps = {PLAN: F.zeroifnull("ebit_plan")}
    for line, measure in LINE_MEASURES.items():
        steps[line] = F.zeroifnull(f"{measure}_act") - F.zeroifnull(f"{measure}_plan")
    return _build_waterfall(totals, [*by, *period_keys(grain)], steps, result=ACTUAL)


def contribution_bridge(
    ledger: Ledger,
    by: Sequence[str] = (),
    grain: str = "quarter",
    where: Selection | None = None,
) -> DataFrame:
    """Decompose each product's contribution variance to plan, for groups and periods with actuals.

    `volume_effect` is the change in total revenue, valued at the planned mix and margin rates.
    `mix_effect` is the product's revenue deviation from the planned mix, valued at its planned
    rate. `rate_effect` is the residual of `cm_var`, or all of it if there is no planned revenue.
    """
    measures = ["rev_act", "rev_plan", "cm_act", "cm_plan"]
    group_window = Window.partitionBy(*by, *period_keys(grain))
    attainment = ratio(
        F.sum("rev_act").over(group_window), F.sum("rev_plan").over(group_window)
    )
    revenue_at_planned_mix = F.col("rev_plan") * F.ifnull(attainment, F.lit(1.0))
    planned_rate = F.zeroifnull(ratio("cm_plan", "rev_plan"))
    return (
        evaluate(ledger, measures, [*by, "product_id"], grain, where)
        .dropna(how="all", subset=measures)
        .withColumn(
            "actuals", F.count(F.coalesce("rev_act", "cm_act")).over(group_window)
        )
        .where("actuals > 0")
        .drop("actuals")
        .fillna(0, measures)
        .withColumn("cm_var", money(F.col("cm_act") - F.col("cm_plan")))
        .withColumns(
            {
                "volume_effect": (revenue_at_planned_mix - F.col("rev_plan"))
                * planned_rate,
                "mix_effect": (F.col("rev_act") - revenue_at_planned_mix)
                * planned_rate,
            }
        )
        .withColumn(
            "rate_effect",
            F.col("cm_var") - F.col("volume_effect") - F.col("mix_effect"),
        )
    )


def variance_heatmap(
    ledger: Ledger,
    by: Sequence[str] = ("account_name",),
    where: Selection | None = None,
) -> DataFrame:
    """Pivot variance to plan by month, with an absolute and a relative row per group and year."""
    modes = {"absolute": "var_plan", "relative": "var_plan_pct"}
    mode_rows = explode_rows(
        {"view_mode": F.lit(mode), "variance": as_double(name)}
        for mode, name in modes.items()
    )
    return (
        evaluate(ledger, modes.values(), by, "month", where)
        .select(
            "year", *by, F.format_string("m%02d", "month").alias("month"), mode_rows
        )
        .groupBy("year", *by, "view_mode")
        .pivot("month", [f"m{month:02d}" for month in range(1, 13)])
        .max("variance")
    )


def _build_waterfall(
    totals: DataFrame, keys: Sequence[str], steps: Mapping[str, Column], result: str
) -> DataFrame:
    """Return one row per step, starting at the running total, and a total row starting at 0."""
    zero = money(F.lit(0))
    bars, running_total = [], zero
    for name, amount in steps.items():
        bars.append((name, money(amount), running_total))
        running_total = money(running_total + amount)
    bars.append((result, running_total, zero))
    bar_rows = explode_rows(
        {
            "step_no": F.lit(number),
            "step_name": F.lit(name),
            "amount": amount,
            "start_value": start,
        }
        for number, (name, amount, start) in enumerate(bars, 1)
    )
    end_value = money(F.col("start_value") + F.col("amount"))
    return totals.select(*keys, bar_rows).withColumn("end_value", end_value)
