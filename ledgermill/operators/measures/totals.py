"""Compute totals that share grouping keys and filters in a single pass over the ledger."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.arithmetic import money
from ledgermill.functions.columns import any_of, explode_rows, alias_columns
from ledgermill.functions.dates import CALENDAR_ATTRIBUTES
from ledgermill.operators.mart.dimensions import with_derived_attributes
from ledgermill.operators.mart.ledger import ADDITIVE_MEASURES, Ledger
from ledgermill.operators.measures.definitions import Total
from ledgermill.operators.periods import GRAINS, fill_periods
from ledgermill.operators.selection import (
    Selection,
    accepts,
    pinned,
    select_rows,
    split_selection,
)

# The calendar attributes that are constant within a period of each grain, from coarse to fine.
PERIOD_ATTRIBUTES = {
    "year": {"year"},
    "quarter": {"year", "quarter", "quarter_name"},
    "month": set(
        "year quarter quarter_name month month_name month_short year_month".split()
    ),
}

AGGREGATES = {"sum": F.sum, "max": F.max}

# Whether to include periods without ledger rows: never, always, or only if a total is non-null.
EveryPeriod = bool | Literal["with_figures"]


def compute_totals(
    ledger: Ledger,
    totals: Mapping[Total, str],
    keys: Sequence[str],
    where: Selection,
    every_period: EveryPeriod,
) -> DataFrame:
    """Return the `keys` columns and one named column per total.

    The result has one row per group with ledger rows or, with `every_period`, one per selected
    period of each member that has ledger rows in the years scanned.
    """
    if every_period or spans_multiple_periods(totals):
        result = _compute_windowed_totals(
            ledger, totals, keys, where, dense=every_period is True
        )
        if every_period == "with_figures":
            result = result.where(any_of(map(F.isnotnull, totals.values())))
        result = result if every_period or not keys else result.where("_posted")
    else:
        result = _compute_period_totals(ledger, totals, keys, where)
    total_cols = (
        money(name) if total.function == "sum" else name
        for total, name in totals.items()
    )
    return result.select(*keys, *total_cols)


def spans_multiple_periods(totals: Iterable[Total]) -> bool:
    return any(total != total.in_own_period for total in totals)


def _compute_period_totals(
    ledger: Ledger, totals: Mapping[Total, str], keys: Sequence[str], where: Selection
) -> DataFrame:
    pin_flags = _make_column_aliases(
        "_pin", (pin for total in totals for pin in total.pins)
    )
    non_additive_cols = [
        total.column for total in totals if total.column not in ADDITIVE_MEASURES
    ]
    amounts = ledger.amounts(
        [*keys, *(attribute for attribute, _ in pin_flags), *non_additive_cols], where
    )
    flagged = amounts.withColumns(
        {
            flag: F.col(attribute).isin(*values)
            for (attribute, values), flag in pin_flags.items()
        }
    )
    # Unlike sum(when(...)), a FILTER clause skips the aggregate update for non-matching rows.
    agg_exprs = {"_posted": F.lit(True)}
    for total, name in totals.items():
        condition = " AND ".join(pin_flags[pin] for pin in total.pins) or "true"
        agg_exprs[name] = F.expr(
            f"{total.function}({total.column}) FILTER (WHERE {condition})"
        )
    return flagged.groupBy(*keys).agg(*alias_columns(agg_exprs))


def _compute_windowed_totals(
    ledger: Ledger,
    totals: Mapping[Total, str],
    keys: Sequence[str],
    where: Selection,
    dense: bool,
) -> DataFrame:
    """Aggregate per period and compute cross-period totals before applying the time filters."""
    time_filters, scan_filters = split_selection(where, CALENDAR_ATTRIBUTES)
    by = [key for key in keys if key not in CALENDAR_ATTRIBUTES]
    time_attributes = {*keys, *time_filters} - {*by}
    grain = _infer_grain(time_attributes)
    grain_keys = [*by, *GRAINS[grain]]

    if "year" in where:
        years = [year for year in ledger.calendar.years if accepts(where, "year", year)]
        lags = {0, *(total.years_back for total in totals)}
        scan_filters = pinned(
            scan_filters, year=sorted({year - lag for year in years for lag in lags})
        )
    base_aliases = _make_column_aliases(
        "_base", (total.in_own_period for total in totals)
    )
    period_totals = _compute_period_totals(
        ledger, base_aliases, grain_keys, scan_filters
    )
    if dense or any(total.span != "period" for total in totals):
        grid = _apply_period_windows(
            fill_periods(period_totals, by, ledger.calendar, grain),
            totals,
            base_aliases,
            by,
            grain,
        )
    else:
        grid = _expand_to_later_years(
            period_totals, totals, base_aliases, grain_keys, ledger.calendar.last_year
        )

    with_dates = grid.withColumn("full_date", _period_start_date(grain))
    filtered = select_rows(
        with_derived_attributes(with_dates, sorted(time_attributes)), time_filters
    )
    if {*grain_keys} <= {*keys}:
        return filtered
    agg_exprs = {
        name: _aggregate_across_periods(total, name) for total, name in totals.items()
    }
    return filtered.groupBy(*keys).agg(
        F.bool_or("_posted").alias("_posted"), *alias_columns(agg_exprs)
    )


def _expand_to_later_years(
    period_totals: DataFrame,
    totals: Mapping[Total, str],
    base_aliases: Mapping[Total, str],
    keys: Sequence[str],
    last_year: int,
) -> DataFrame:
    """Explode each row into the later years that reference it, without adding empty periods."""

    def shift_by_years(years: int) -> dict[str, Column]:
        total_exprs = {
            name: (
                F.col(base_aliases[total.in_own_period])
                if total.years_back == years
                else F.lit(None)
            )
            for total, name in totals.items()
        }
        return {
            "year": F.col("year") + years,
            "_posted": F.lit(years == 0),
            **total_exprs,
        }

    lags = sorted({0, *(total.years_back for total in totals)})
    exploded = period_totals.select(
        *(key for key in keys if key != "year"), explode_rows(map(shift_by_years, lags))
    )
    agg_exprs = {name: F.max(name) for name in ("_posted", *totals.values())}
    return (
        exploded.where(F.col("year") <= last_year)
        .groupBy(*keys)
        .agg(*alias_columns(agg_exprs))
    )


def _apply_period_windows(
    grid: DataFrame,
    totals: Mapping[Total, str],
    base_aliases: Mapping[Total, str],
    by: Sequence[str],
    grain: str,
) -> DataFrame:
    """Compute year-to-date, full-year and prior-year totals with window functions.

    Each partition holds one member's periods, so the calendar bounds its size regardless of skew.
    """
    year_window = Window.partitionBy(*by, "year")
    yoy_window = Window.partitionBy(*by, *GRAINS[grain][1:]).orderBy("year")
    span_windows = {
        "full_year": year_window,
        "year_to_date": year_window.orderBy(grain),
    }
    span_aliases = _make_column_aliases(
        "_span", (total.in_own_year for total in totals)
    )

    def aggregate_over_span(total: Total) -> Column:
        base_col = base_aliases[total.in_own_period]
        if total.span == "period" or grain == "year":
            return F.col(base_col)
        return AGGREGATES[total.function](base_col).over(span_windows[total.span])

    def apply_year_lag(total: Total) -> Column:
        span_col = span_aliases[total.in_own_year]
        if not total.years_back:
            return F.col(span_col)
        return F.lag(span_col, total.years_back).over(yoy_window)

    span_totals = grid.withColumns(
        {name: aggregate_over_span(total) for total, name in span_aliases.items()}
    )
    return span_totals.withColumns(
        {name: apply_year_lag(total) for total, name in totals.items()}
    )


def _aggregate_across_periods(total: Total, name: str) -> Column:
    """Roll up a total across periods. Year-to-date and full-year totals take the last value."""
    if total.span == "period":
        return AGGREGATES[total.function](name)
    return F.max_by(name, "full_date")


def _period_start_date(grain: str) -> Column:
    start_months = {
        "year": F.lit(1),
        "quarter": F.col("quarter") * 3 - 2,
        "month": F.col("month"),
    }
    return F.make_date("year", start_months[grain], F.lit(1))


def _infer_grain(attributes: set[str]) -> str:
    """Return the coarsest grain from which all `attributes` can be derived."""
    for grain, grain_attributes in PERIOD_ATTRIBUTES.items():
        if attributes <= grain_attributes:
            return grain
    unsupported = ", ".join(sorted(attributes - PERIOD_ATTRIBUTES["month"]))
    raise ValueError(
        f"measures over time cannot use {unsupported}; see day_week_comparison for days"
    )


def _make_column_aliases(prefix: str, items: Iterable[Hashable]) -> dict:
    """Map each distinct item to a temporary column name."""
    return {item: f"{prefix}{index}" for index, item in enumerate(dict.fromkeys(items))}
