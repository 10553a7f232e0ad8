"""Year-to-date and prior-year measures at day and week grain.

Weeks do not align across years, so a window function cannot look up the prior year. Instead, a
small bridge table maps each day to its own periods and to the matching periods of the next year.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from datetime import date, timedelta
from itertools import count, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.arithmetic import money, sum_where
from ledgermill.functions.columns import alias_columns
from ledgermill.functions.dates import CALENDAR_ATTRIBUTES
from ledgermill.model import Calendar
from ledgermill.operators.mart.dimensions import with_derived_attributes
from ledgermill.operators.mart.ledger import Ledger
from ledgermill.operators.measures.evaluation import evaluate
from ledgermill.operators.selection import Selection, select_rows, split_selection
from ledgermill.sizing import spread

# A day's role in a period: it contributes to the current, prior-year or prior-year YTD total.
OWN, PRIOR, PRIOR_SO_FAR = range(3)


class Period(NamedTuple):
    """A day, or a Monday-to-Sunday week split at the year boundary. Both bounds are inclusive."""

    grain: str
    first_day: date
    last_day: date


def day_week_comparison(
    ledger: Ledger,
    by: Sequence[str] = (),
    lines: Sequence[str] = ("rev", "ebit"),
    where: Selection | None = None,
) -> DataFrame:
    """Return five totals for each of `lines`, for every day and week of each non-empty group.

    The totals are actual, prior year, and YTD actual, plan and prior year. The prior year uses the
    same dates, with 29 February mapped to the 28th. Calendar filters select periods by their last
    day and do not affect the totals.
    """
    spark = ledger.accounts.sparkSession
    periods = list(iter_periods(ledger.calendar))
    period_filters, posting_filters = split_selection(where or {}, CALENDAR_ATTRIBUTES)
    base_measures = [
        f"{line}_{scenario}" for line in lines for scenario in ("act", "plan")
    ]
    daily_totals = evaluate(
        ledger, base_measures, [*by, "full_date"], "total", posting_filters
    )

    def create_broadcast_lookup(rows: Iterable[tuple], *column_names: str) -> DataFrame:
        columns = dict(zip(column_names, map(list, zip(*rows))))
        return F.broadcast(spark.createDataFrame(pa.table(columns)))

    bridge_df = create_broadcast_lookup(
        _iter_day_period_roles(periods), "full_date", "period", "role"
    )
    periods_df = create_broadcast_lookup(
        zip(count(), *zip(*periods)), "period", *Period._fields
    )
    period_index = F.explode(F.sequence(F.lit(0), F.lit(len(periods) - 1))).alias(
        "period"
    )
    period_spine = daily_totals.select(*by).distinct().select(*by, period_index)
    entries = daily_totals.join(bridge_df, "full_date").unionByName(
        period_spine, allowMissingColumns=True
    )
    entries = entries.join(periods_df, "period").withColumn("year", F.year("first_day"))

    # The calendar bounds the rows per group and year, and the window needs no additional shuffle.
    partition_keys = [*by, "grain", "year"]
    ytd_window = Window.partitionBy(partition_keys).orderBy("first_day")
    agg_exprs = {}
    for line in lines:
        actual, prior, prior_increment = (
            sum_where(F.col("role") == role, f"{line}_act")
            for role in (OWN, PRIOR, PRIOR_SO_FAR)
        )
        plan = sum_where(F.col("role") == OWN, f"{line}_plan")
        agg_exprs |= {f"{line}_act": money(actual), f"{line}_py": money(prior)}
        for suffix, increment in {
            "act": actual,
            "plan": plan,
            "py": prior_increment,
        }.items():
            agg_exprs[f"{line}_{suffix}_ytd"] = money(F.sum(increment).over(ytd_window))
    grouped = spread(entries, partition_keys).groupBy(
        *partition_keys, "first_day", "last_day"
    )
    period_totals = grouped.agg(*alias_columns(agg_exprs)).withColumn(
        "full_date", F.col("last_day")
    )
    enriched_df = with_derived_attributes(period_totals, ["week", *period_filters])
    return select_rows(enriched_df, period_filters).select(
        *by, *Period._fields, "week", *agg_exprs
    )


def iter_periods(calendar: Calendar) -> Iterator[Period]:
    days = _date_range(calendar.first_day, calendar.last_day)
    yield from (Period("day", day, day) for day in days)
    for _, week in groupby(days, key=lambda day: (day.year, day.isocalendar().week)):
        start, *remaining_days = week
        yield Period("week", start, max(remaining_days, default=start))


def _iter_day_period_roles(
    periods: Sequence[Period],
) -> Iterator[tuple[date, int, int]]:
    """Yield (day, period index, role) for each day that contributes to a period."""
    for index, (_, start, end) in enumerate(periods):
        previous_day = start - timedelta(1)
        role_ranges = {
            OWN: (start, end),
            PRIOR: (_same_day_prior_year(start), _same_day_prior_year(end)),
            # The running total must count every day exactly once, even around 29 February.
            PRIOR_SO_FAR: (
                _same_day_prior_year(previous_day) + timedelta(1),
                _same_day_prior_year(end),
            ),
        }
        yield from (
            (day, index, role)
            for role, bounds in role_ranges.items()
            for day in _date_range(*bounds)
        )


def _same_day_prior_year(day: date) -> date:
    return date(
        day.year - 1, day.month, 28 if (day.month, day.day) == (2, 29) else day.day
    )


def _date_range(start: date, end: date) -> list[date]:
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]
