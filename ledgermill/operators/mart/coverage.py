"""Ledger coverage grids that expose missing data, and a drill-down cube over all hierarchies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.arithmetic import money, relative, sum_where, variance
from ledgermill.functions.columns import explode_rows
from ledgermill.functions.dates import in_calendar
from ledgermill.functions.postings import is_actual, is_plan
from ledgermill.model import Calendar
from ledgermill.operators.joins import sum_by_keys
from ledgermill.operators.mart.ledger import Ledger
from ledgermill.operators.periods import cross_join_periods
from ledgermill.operators.selection import Selection

# Rollup hierarchies within a year, each ordered from coarsest to finest grain.
ORGANISATION_HIERARCHY = ("area", "costcenter_id")
PERIOD_HIERARCHY = ("quarter", "month")
ACCOUNT_HIERARCHY = ("pl_line", "account_category")

AMOUNT_COLUMNS = ("amount_act", "amount_plan")

# Partition count multiplier, since the cube has more rows than the aggregated ledger.
CUBE_EXPANSION_FACTOR = 3


def postings_per_day(
    days: DataFrame, journal: DataFrame, calendar: Calendar
) -> DataFrame:
    """Add the daily journal row count to the date dimension."""
    calendar_postings = journal.where(in_calendar("posting_date", calendar))
    counts = calendar_postings.groupBy(F.col("posting_date").alias("full_date")).count()
    return days.join(counts, "full_date", "left").select(
        *days.columns, F.zeroifnull("count").alias("postings")
    )


def ledger_rows_per_member(
    dimension: DataFrame, ledger: Ledger, id_column: str
) -> DataFrame:
    """Add the number of ledger rows that reference each member of `dimension`."""
    counts = ledger.totals([id_column])
    return dimension.join(counts, id_column, "left").select(
        *dimension.columns, F.zeroifnull("ledger_rows").alias("ledger_rows")
    )


def period_grid(ledger: Ledger) -> DataFrame:
    """Return one row per cost centre and month, including those without postings, to show gaps."""
    keys = ["costcenter_id", "year", "month"]
    monthly_totals = (
        ledger.amounts([*keys, "scenario_id"])
        .groupBy(keys)
        .agg(F.sum("ledger_rows").alias("ledger_rows"), *_sum_actual_and_plan("ebit"))
    )
    return (
        cross_join_periods(ledger.cost_centers, ledger.calendar, "month")
        .join(monthly_totals, keys, "left")
        .select(
            "costcenter_id",
            "area",
            "year",
            "month",
            "ledger_rows",
            "ebit_act",
            "ebit_plan",
        )
        .fillna({"ledger_rows": 0})
    )


def drilldown_cube(ledger: Ledger, where: Selection | None = None) -> DataFrame:
    """Compute actual, plan and variance per year at every period, account and organisation level.

    The hierarchies are rolled up sequentially, each reusing the previous aggregates. The
    organisation is rolled up first. Rows per year and organisation member are then bounded by
    months times categories, and partitioning on those keys lets the other two rollups run without
    a further shuffle.
    """
    keys = ["year", *PERIOD_HIERARCHY, *ACCOUNT_HIERARCHY, *ORGANISATION_HIERARCHY]
    amounts = ledger.amounts([*keys, "scenario_id"], where)
    base_totals = amounts.groupBy(keys).agg(*_sum_actual_and_plan("amount"))
    org_rollup = _rollup_hierarchy(base_totals, ORGANISATION_HIERARCHY)
    partition_keys = ("year", *ORGANISATION_HIERARCHY)
    if (num_tasks := ledger.tasks()) > 1:
        org_rollup = org_rollup.repartition(
            CUBE_EXPANSION_FACTOR * num_tasks, *partition_keys
        )
    else:
        org_rollup = org_rollup.repartition(*partition_keys)
    return (
        _rollup_hierarchy(
            _rollup_hierarchy(org_rollup, PERIOD_HIERARCHY), ACCOUNT_HIERARCHY
        )
        .select(*keys, *(money(name) for name in AMOUNT_COLUMNS))
        .withColumn("var_plan", variance("amount_act", "amount_plan"))
        .withColumn("var_plan_pct", relative("var_plan", "amount_plan"))
    )


def _sum_actual_and_plan(prefix: str) -> list[Column]:
    return [
        money(sum_where(is_actual(), "signed_amount")).alias(f"{prefix}_act"),
        money(sum_where(is_plan(), "signed_amount")).alias(f"{prefix}_plan"),
    ]


def _rollup_hierarchy(df: DataFrame, hierarchy: Sequence[str]) -> DataFrame:
    """Roll up `hierarchy` within the other keys, preserving their partitioning unlike `rollup`."""
    other_keys = [
        name for name in df.columns if name not in (*hierarchy, *AMOUNT_COLUMNS)
    ]
    depth_column = f"_depth_of_{hierarchy[0]}"
    levels = explode_rows(
        {
            depth_column: F.lit(depth),
            **{
                name: name if name in hierarchy[:depth] else F.lit(None)
                for name in hierarchy
            },
        }
        for depth in range(len(hierarchy) + 1)
    )
    exploded = df.select(*other_keys, *AMOUNT_COLUMNS, levels)
    return sum_by_keys(
        exploded, [*other_keys, depth_column, *hierarchy], AMOUNT_COLUMNS
    )
