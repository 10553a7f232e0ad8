"""Measure types, used to define both the built-in `catalog` and custom measures."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column


class Measure:
    """Base class for a metric with one value per group and period."""

    def parts(self) -> Iterator[Measure]:
        """Yield the measures that must be available as columns to compute this one."""
        yield self


@dataclass(frozen=True)
class Total(Measure):
    """An aggregate of ledger rows, by default the sum of their signed amounts.

    `pins` filters attributes to fixed values, overriding any grouping or filter on them. For
    example, revenue keeps its value on the row of another P&L line. Attributes in `ignoring` are
    removed from both the grouping keys and the filters; those in `across` only from the keys.
    """

    pins: tuple[tuple[str, tuple[str, ...]], ...] = ()
    ignoring: frozenset[str] = frozenset()
    across: frozenset[str] = frozenset()
    span: Literal["period", "year_to_date", "full_year"] = "period"
    years_back: int = 0
    function: Literal["sum", "max"] = "sum"
    column: str = "signed_amount"

    def pinned(self, attribute: str, *values: str) -> Total:
        return replace(self, pins=(*self.pins, (attribute, values)))

    @property
    def in_own_year(self) -> Total:
        """A copy of this total with no year offset."""
        return replace(self, years_back=0)

    @property
    def in_own_period(self) -> Total:
        """A copy of this total with a single-period span and no year offset."""
        return replace(self, span="period", years_back=0)


@dataclass(frozen=True)
class Formula(Measure):
    """A derived measure that applies a row-level `function` to the columns of its `inputs`."""

    function: Callable[..., Column]
    inputs: tuple[Measure, ...]

    def parts(self) -> Iterator[Measure]:
        for measure in self.inputs:
            yield from measure.parts()


@dataclass(frozen=True)
class Summary(Measure):
    """An aggregate `function` of `measure`, evaluated per dimension member in `over`.

    Attributes in `across` are removed from the grouping keys, so the aggregate on each member's
    row also covers its peers.
    """

    function: Callable[[Column], Column]
    measure: Measure
    over: tuple[str, ...]
    across: frozenset[str] = frozenset()


@dataclass(frozen=True)
class MasterData(Measure):
    """An aggregate `function` of a dimension `attribute`, including members with no postings."""

    dimension: Literal["accounts", "cost_centers", "products", "calendar"]
    function: Callable[[Column], Column]
    attribute: str
    ignoring: frozenset[str] = frozenset()


@dataclass(frozen=True)
class Label(Measure):
    """The group's value of `attribute`, or null if it is not a grouping key."""

    attribute: str


def formula(function: Callable[..., Column], *inputs: Measure) -> Formula:
    return Formula(function, inputs)


def year_to_date(measure: Measure) -> Measure:
    """Return `measure` accumulated from 1 January to the end of the last selected period."""
    return _map_totals(measure, lambda total: replace(total, span="year_to_date"))


def full_year(measure: Measure) -> Measure:
    """Return `measure` over the entire last selected year, regardless of month filters."""
    return _map_totals(measure, lambda total: replace(total, span="full_year"))


def prior_year(measure: Measure) -> Measure:
    """Return `measure` for the same calendar periods one year earlier."""
    return _map_totals(
        measure, lambda total: replace(total, years_back=total.years_back + 1)
    )


def _map_totals(measure: Measure, transform: Callable[[Total], Total]) -> Measure:
    if isinstance(measure, Total):
        return transform(measure)
    if isinstance(measure, Formula):
        return formula(
            measure.function, *(_map_totals(part, transform) for part in measure.inputs)
        )
    raise TypeError(
        f"only totals and their formulas can be moved in time, not {measure}"
    )
