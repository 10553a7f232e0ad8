"""Reporting grains and helpers for filling in missing periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.model import Calendar

# The period key columns for each grain. "total" treats the whole selection as one period.
GRAINS = {
    "month": ("year", "month"),
    "quarter": ("year", "quarter"),
    "year": ("year",),
    "total": (),
}
PERIODS_PER_YEAR = {"month": 12, "quarter": 4}


def period_keys(grain: str) -> tuple[str, ...]:
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose from {', '.join(GRAINS)}")
    return GRAINS[grain]


def cross_join_periods(df: DataFrame, calendar: Calendar, grain: str) -> DataFrame:
    """Repeat each row of `df` for every month, quarter or year of `calendar`."""
    with_years = df.withColumn(
        "year", _explode_range(calendar.first_year, calendar.last_year)
    )
    if grain == "year":
        return with_years
    return with_years.withColumn(grain, _explode_range(1, PERIODS_PER_YEAR[grain]))


def fill_periods(
    df: DataFrame, by: Sequence[str], calendar: Calendar, grain: str
) -> DataFrame:
    """Add null rows for the periods missing from `df`, which has one row per `by` and period.

    Only groups present in `df` are filled; an empty `by` always yields the full calendar. Each
    group's rows are collected into one map, bounded by the calendar, so `df` is computed only once.
    """
    keys = [*by, *period_keys(grain)]
    values = F.struct(*(name for name in df.columns if name not in keys))
    period_id = F.col("year") if grain == "year" else F.col("year") * 100 + F.col(grain)
    period_map = F.map_from_entries(F.collect_list(F.struct(period_id, values)))
    grid = cross_join_periods(
        df.groupBy(*by).agg(period_map.alias("_cells")), calendar, grain
    )
    return grid.withColumn("_cell", F.try_element_at("_cells", period_id)).select(
        *keys, "_cell.*"
    )


def _explode_range(first: int, last: int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))
