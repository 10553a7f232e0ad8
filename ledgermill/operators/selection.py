"""Selections: per-attribute filter conditions combined with AND.

A selection maps an attribute to a value (equality), a collection of values (membership) or
`Not` of either. None matches null. Keying conditions by attribute lets a measure ignore some of
them, for example when computing the denominator of a share.
"""

from __future__ import annotations

from collections.abc import Collection, Container, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Selection = Mapping[str, Any]


@dataclass(frozen=True)
class Not:
    """Null-safe negation: matches every value that `condition` does not, including null."""

    condition: Any


def pinned(where: Selection | None, **overrides: Any) -> Selection:
    """Return `where` merged with `overrides`, which replace conditions on the same attributes."""
    return {**(where or {}), **overrides}


def accepts(where: Selection, attribute: str, value: Any) -> bool:
    """Return whether `value` satisfies the condition on `attribute` in `where`, if there is one."""
    return attribute not in where or _matches_condition(where[attribute], value)


def split_selection(
    where: Selection, attributes: Container[str]
) -> tuple[Selection, Selection]:
    """Split `where` into the conditions on `attributes` and the remaining conditions."""
    matched = {
        name: condition for name, condition in where.items() if name in attributes
    }
    return matched, {
        name: condition for name, condition in where.items() if name not in matched
    }


def select_rows(df: DataFrame, where: Selection | None) -> DataFrame:
    """Filter `df` to the rows that satisfy every condition in `where`."""
    for attribute, condition in (where or {}).items():
        df = df.where(_build_predicate(F.col(attribute), condition))
    return df


def _values(condition: Any) -> list:
    is_collection = isinstance(condition, Collection) and not isinstance(condition, str)
    return list(condition) if is_collection else [condition]


def _matches_condition(condition: Any, value: Any) -> bool:
    if isinstance(condition, Not):
        return not _matches_condition(condition.condition, value)
    return value in _values(condition)


def _build_predicate(column: Column, condition: Any) -> Column:
    predicate = _build_non_null_predicate(column, condition)
    return (
        predicate | column.isNull()
        if _matches_condition(condition, None)
        else predicate
    )


def _build_non_null_predicate(column: Column, condition: Any) -> Column:
    if isinstance(condition, Not):
        return column.isNotNull() & ~_build_non_null_predicate(
            column, condition.condition
        )
    return column.isin([value for value in _values(condition) if value is not None])
