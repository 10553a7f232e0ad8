"""Evaluate measures, using one aggregation for all that share grouping keys and filters."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.columns import alias_columns
from ledgermill.functions.dates import CALENDAR_ATTRIBUTES
from ledgermill.operators.joins import join_totals
from ledgermill.operators.mart.dimensions import dim_date
from ledgermill.operators.mart.ledger import Ledger
from ledgermill.operators.measures.catalog import CATALOG
from ledgermill.operators.measures.definitions import (
    Formula,
    Label,
    MasterData,
    Measure,
    Summary,
    Total,
)
from ledgermill.operators.measures.totals import (
    EveryPeriod,
    compute_totals,
    spans_multiple_periods,
)
from ledgermill.operators.periods import period_keys
from ledgermill.operators.selection import (
    Selection,
    accepts,
    select_rows,
    split_selection,
)

RequestedMeasures = Iterable[str] | Mapping[str, Measure | str]


class Scope(NamedTuple):
    """The subset of the query's grouping keys and filters that applies to a measure."""

    keys: tuple[str, ...]
    conditions: frozenset[str]

    def without(
        self, ignoring: Iterable[str] = (), across: Iterable[str] = ()
    ) -> Scope:
        """Drop `across` from the grouping keys, and `ignoring` from both keys and filters."""
        excluded_keys = {*ignoring, *across}
        keys = tuple(key for key in self.keys if key not in excluded_keys)
        return Scope(keys, self.conditions - {*ignoring})

    def selection(self, where: Selection) -> Selection:
        return split_selection(where, self.conditions)[0]


def evaluate(
    ledger: Ledger,
    measures: RequestedMeasures,
    by: Sequence[str] = (),
    grain: str = "month",
    where: Selection | None = None,
    every_period: EveryPeriod = False,
) -> DataFrame:
    """Return the `by` columns, the period columns of `grain` and one column per measure.

    `measures` lists catalogue names, or maps column names to catalogue names or custom measures.
    `grain` is month, quarter, year or total. The result has one row per group and period with
    matching ledger rows. `every_period` also fills in the other selected periods of those groups,
    as running totals usually require. `every_period="with_figures"` keeps only the periods with at
    least one non-null total, such as a prior-year value.

    A filter that one measure overrides (as revenue overrides `pl_line="OpEx"`) still applies to
    the other measures, but only removes result rows if its attribute is a grouping key.
    """
    keys, where = tuple(dict.fromkeys([*by, *period_keys(grain)])), where or {}
    measures = _resolve(measures)
    overridden = {
        name
        for total in _find_totals(measures.values())
        for name in _find_overridden_filters(total, where)
    }
    return _evaluate(ledger, measures, keys, where, every_period, overridden - {*keys})


def _resolve(measures: RequestedMeasures) -> dict[str, Measure]:
    requested = (
        measures if isinstance(measures, Mapping) else {name: name for name in measures}
    )
    unknown = [m for m in requested.values() if isinstance(m, str) and m not in CATALOG]
    if unknown:
        raise ValueError(f"the catalogue has no measure {', '.join(unknown)}")
    return {
        name: CATALOG[m] if isinstance(m, str) else m for name, m in requested.items()
    }


def _evaluate(
    ledger: Ledger,
    measures: Mapping[str, Measure],
    keys: tuple[str, ...],
    where: Selection,
    every_period: EveryPeriod,
    measure_only_filters: Iterable[str] = (),
) -> DataFrame:
    """Group the parts of `measures` by scope, compute each scope once, and join the results.

    Filters on the attributes in `measure_only_filters` affect measure values but remove no rows.
    """
    query_scope = Scope(keys, frozenset(where))
    columns: dict[Measure, Column] = {}
    totals = defaultdict(dict)
    summaries = defaultdict(dict)
    master_data = defaultdict(dict)
    for index, part in enumerate(_parts(measures.values())):
        name = f"_part{index}"
        columns[part] = F.col(name)
        match part:
            case Total():
                totals[_resolve_total_scope(part, query_scope, where)][part] = name
            case Summary():
                summaries[_resolve_summary_scope(part, query_scope), part.over][
                    part
                ] = name
            case MasterData():
                master_data[query_scope.without(part.ignoring), part.dimension][
                    part
                ] = name
            case Label():
                columns[part] = (
                    F.col(part.attribute) if part.attribute in keys else F.lit(None)
                )

    row_scope = Scope(keys, query_scope.conditions - {*measure_only_filters})
    result = _build_result_rows(
        ledger,
        totals.pop(row_scope, {}),
        keys,
        row_scope.selection(where),
        every_period,
    )
    for scope, parts in totals.items():
        dense = spans_multiple_periods(parts)
        scope_totals = compute_totals(
            ledger, parts, scope.keys, scope.selection(where), dense
        )
        result = join_totals(result, scope_totals, scope.keys)
    for (scope, member_keys), parts in summaries.items():
        result = join_totals(
            result,
            _summarize(ledger, parts, member_keys, scope.keys, where),
            scope.keys,
        )
    for (scope, name), parts in master_data.items():
        dimension = (
            _build_calendar(ledger) if name == "calendar" else getattr(ledger, name)
        )
        result = _attach_master_data(result, dimension, parts, scope, where)
    measure_exprs = {
        name: _resolve_column(measure, columns) for name, measure in measures.items()
    }
    return result.select(*keys, *alias_columns(measure_exprs))


def _parts(measures: Iterable[Measure]) -> list[Measure]:
    return list(dict.fromkeys(part for measure in measures for part in measure.parts()))


def _resolve_column(measure: Measure, columns: dict[Measure, Column]) -> Column:
    """Return the column for `measure`. Formulas are built recursively and cached in `columns`."""
    if isinstance(measure, Formula) and measure not in columns:
        columns[measure] = measure.function(
            *(_resolve_column(m, columns) for m in measure.inputs)
        )
    return columns[measure]


def _find_totals(measures: Iterable[Measure]) -> list[Total]:
    return [part for part in _parts(measures) if isinstance(part, Total)]


def _find_overridden_filters(total: Total, where: Selection) -> list[str]:
    """Return attributes whose filter rejects a pinned value. Keeping the rest saves a pass."""
    return [
        attribute
        for attribute, values in total.pins
        if not all(accepts(where, attribute, value) for value in values)
    ]


def _resolve_total_scope(total: Total, query_scope: Scope, where: Selection) -> Scope:
    ignoring = [*total.ignoring, *_find_overridden_filters(total, where)]
    return query_scope.without(ignoring, across=[*total.across, *dict(total.pins)])


def _resolve_summary_scope(summary: Summary, query_scope: Scope) -> Scope:
    """Return the summary's scope. Keys pinned by all of its totals are dropped as redundant."""
    pins = [{*dict(total.pins)} for total in _find_totals([summary.measure])]
    always_pinned = set.intersection(*pins) - {*summary.over} if pins else set()
    return query_scope.without(across=summary.across | always_pinned)


def _build_result_rows(
    ledger: Ledger,
    totals: Mapping[Total, str],
    keys: Sequence[str],
    where: Selection,
    every_period: EveryPeriod,
) -> DataFrame:
    """Build the base result rows, with the totals that can be computed in the same pass."""
    only_calendar_keys = keys and CALENDAR_ATTRIBUTES.keys() >= {*keys}
    if every_period and only_calendar_keys and not totals:
        time_filters, _ = split_selection(where, CALENDAR_ATTRIBUTES)
        return (
            select_rows(_build_calendar(ledger), time_filters).select(*keys).distinct()
        )
    return compute_totals(ledger, totals, keys, where, every_period)


def _summarize(
    ledger: Ledger,
    summaries: Mapping[Summary, str],
    member_keys: Sequence[str],
    keys: Sequence[str],
    where: Selection,
) -> DataFrame:
    """Aggregate over members with a non-null measure, even if it uses rows `where` excludes."""
    inner_measures = {name: summary.measure for summary, name in summaries.items()}
    totals = _find_totals(inner_measures.values())
    overridden = {
        name for total in totals for name in _find_overridden_filters(total, where)
    } - {*member_keys}
    detail_keys = tuple(dict.fromkeys([*keys, *member_keys]))
    member_values = _evaluate(
        ledger,
        inner_measures,
        detail_keys,
        where,
        spans_multiple_periods(totals),
        overridden,
    )
    agg_exprs = {
        name: summary.function(F.col(name)) for summary, name in summaries.items()
    }
    return member_values.groupBy(*keys).agg(*alias_columns(agg_exprs))


def _attach_master_data(
    result: DataFrame,
    dimension: DataFrame,
    parts: Mapping[MasterData, str],
    scope: Scope,
    where: Selection,
) -> DataFrame:
    """Join aggregates of `dimension` to `result`, grouped and filtered only on its own columns."""
    keys = [key for key in scope.keys if key in dimension.columns]
    dimension_filters, _ = split_selection(scope.selection(where), dimension.columns)
    agg_exprs = {
        name: part.function(F.col(part.attribute)) for part, name in parts.items()
    }
    grouped = select_rows(dimension, dimension_filters).groupBy(*keys)
    return join_totals(result, grouped.agg(*alias_columns(agg_exprs)), keys)


def _build_calendar(ledger: Ledger) -> DataFrame:
    """Build the date dimension with a `prior_year` column, null in the calendar's first year."""
    dates = dim_date(ledger.accounts.sparkSession, ledger.calendar)
    return dates.withColumn(
        "prior_year", F.nullif("year", F.lit(ledger.calendar.first_year)) - 1
    )
