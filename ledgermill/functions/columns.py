"""Helpers for building column expressions from lists and mappings."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column with its mapping key, for use in `select` or `agg`."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def is_true(condition: Column) -> Column:
    """Treat a null `condition` as false, so that its negation matches all remaining rows."""
    return F.ifnull(condition, F.lit(False))


def cast_or_fail(column: ColumnOrName, dtype: str) -> Column:
    """Cast `column` to `dtype`. An invalid value fails the job, even with ANSI mode off."""
    column = as_column(column)
    error_message = F.concat(column.cast("string"), F.lit(f" is no {dtype}"))
    return F.coalesce(
        column.cast(dtype), F.when(column.isNotNull(), F.raise_error(error_message))
    )


def case_when(branches: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN expression from ordered (condition, result) pairs; null if none match."""
    expr = None
    for condition, result in branches:
        expr = (
            F.when(condition, result) if expr is None else expr.when(condition, result)
        )
    return F.lit(None) if expr is None else expr


def recode(column: ColumnOrName, mapping: Mapping) -> Column:
    """Map the values of `column` to constants using `mapping`. Unmapped values become null."""
    column = as_column(column)
    return case_when((column == code, value) for code, value in mapping.items())


def explode_rows(rows: Iterable[Mapping[str, ColumnOrName]]) -> Column:
    """Expand each input row into `rows`, which must have the same column names and types."""
    rows = list(rows)
    names = list(rows[0])
    return F.stack(
        F.lit(len(rows)), *(row[name] for row in rows for name in names)
    ).alias(*names)
