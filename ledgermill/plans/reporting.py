"""Refresh the tables used by the five report pages."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgermill.functions.arithmetic import as_double
from ledgermill.functions.columns import alias_columns, recode
from ledgermill.operators.joins import union_all
from ledgermill.operators.mart.ledger import Ledger, SummaryLedger
from ledgermill.operators.mart.star import read_mart_ledger, count_table_rows
from ledgermill.operators.measures.analyses import break_even
from ledgermill.operators.measures.monitoring import area_months_out_of_tolerance
from ledgermill.operators.measures.shares import margin_class_leverage
from ledgermill.operators.periods import PERIODS_PER_YEAR
from ledgermill.operators.reports.bridges import (
    pl_bridge,
    variance_bridge,
    variance_heatmap,
)
from ledgermill.operators.reports.responsibility import (
    cost_center_report,
    product_margin_report,
)
from ledgermill.operators.reports.scorecard import kpi_scorecard
from ledgermill.operators.reports.statement import pl_statement
from ledgermill.operators.selection import Selection, select_rows
from ledgermill.session import run_concurrently
from ledgermill.sources.scratch import working_tables
from ledgermill.sources.store import Release, Snapshot, Store

# The fact table is aggregated once per set of grouping keys, and the reports read those aggregates.
AREA_KEYS = ("year", "month", "scenario_id", "area", "pl_line")
CENTER_KEYS = (
    "year",
    "scenario_id",
    "area",
    "costcenter_name",
    "pl_line",
    "account_category",
)
CHART_KEYS = tuple(
    """year quarter month scenario_id cost_type_id account_id account_name account_category pl_line
    product_id product_name margin_class""".split()
)


@dataclass(frozen=True)
class Months:
    """An inclusive range of months within one year."""

    year: int
    first: int = 1
    last: int = 12

    def __post_init__(self) -> None:
        if not 1 <= self.first <= self.last <= 12:
            raise ValueError(f"{self.first} to {self.last} is no range of months")

    def selection(self, grain: str = "month") -> Selection:
        """Return a filter for these months or the quarters they overlap, depending on `grain`."""
        months_per_period = 12 // PERIODS_PER_YEAR[grain]
        periods = {
            (month - 1) // months_per_period + 1
            for month in range(self.first, self.last + 1)
        }
        return {"year": self.year, grain: sorted(periods)}


@dataclass(frozen=True)
class Report:
    """A table on a report `page`, built by `compute` from the ledger aggregated by `attributes`.

    If `per` sets a monthly or quarterly grain, the month filter applies to the output rows.
    Otherwise it applies to the input before aggregation.
    """

    page: str
    compute: Callable[..., DataFrame]
    attributes: tuple[str, ...]
    per: str | None = None

    def table(self, ledger: Ledger, months: Months | None) -> DataFrame:
        if months and self.per:
            return select_rows(self.compute(ledger), months.selection(self.per))
        return self.compute(ledger, where=months and months.selection())


REPORTS = {
    "kpi_scorecard": Report("overview", kpi_scorecard, CHART_KEYS, per="month"),
    "pl_bridge": Report("overview", partial(pl_bridge, by=["area"]), AREA_KEYS),
    "pl_statement": Report("structure", pl_statement, CHART_KEYS),
    "break_even": Report(
        "structure", partial(break_even, by=["area"]), AREA_KEYS, per="month"
    ),
    "variance_bridge": Report(
        "variance", partial(variance_bridge, by=["area"]), AREA_KEYS, "month"
    ),
    "variance_heatmap": Report("variance", variance_heatmap, CHART_KEYS),
    "cost_center_report": Report("costs", cost_center_report, CENTER_KEYS),
    "area_months_out_of_tolerance": Report(
        "costs", area_months_out_of_tolerance, AREA_KEYS
    ),
    "product_margin_report": Report("products", product_margin_report, CHART_KEYS),
    "margin_class_leverage": Report(
        "products", margin_class_leverage, CHART_KEYS, per="quarter"
    ),
}


def refresh_reports(
    spark: SparkSession, mart: str, target: str, months: Months | None = None
) -> DataFrame:
    """Publish all report tables to `target` and return their pages and row counts.

    The reports cover `months`, or the whole calendar by default. Year-to-date and prior-year
    measures read outside that range as needed. All tables are computed from a single snapshot of
    the `mart` directory, even if a concurrent reload completes during the refresh.
    """
    snapshot = Store(spark, mart).snapshot()
    store = Store(spark, target)
    ledger = read_mart_ledger(snapshot)
    grouping_sets = {report.attributes for report in REPORTS.values()}
    if months and months.year not in ledger.calendar.years:
        raise ValueError(f"the mart does not cover {months.year}")
    with store.publish() as release:
        writers = (
            partial(_write_reports, release, ledger, keys, months)
            for keys in grouping_sets
        )
        run_concurrently(spark, writers)
        release.properties |= {
            "mart_release": snapshot.number,
            "months": months and asdict(months),
        }
    page = recode("table_name", {name: report.page for name, report in REPORTS.items()})
    counts = count_table_rows(release, [f"reports/{name}" for name in REPORTS])
    return counts.select(page.alias("page"), "*")


def control_totals(snapshot: Snapshot) -> DataFrame:
    """Return the row count, non-null count and sum of absolute values per numeric report column.

    Downstream consumers can use these totals to verify that no table was truncated or altered.
    """

    def compute_table_totals(name: str, report: Report) -> DataFrame:
        df = snapshot.read(f"reports/{name}")
        column_totals = (
            F.struct(
                F.lit(column).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count(column).alias("filled"),
                as_double(F.sum(F.abs(column))).alias("abs_total"),
            )
            for column in df.columns
            if isinstance(df.schema[column].dataType, NumericType)
        )
        labels = alias_columns({"page": F.lit(report.page), "table_name": F.lit(name)})
        return df.agg(F.array(*column_totals).alias("totals")).select(
            *labels, F.inline("totals")
        )

    return union_all(starmap(compute_table_totals, REPORTS.items()))


def _write_reports(
    release: Release, ledger: Ledger, attributes: tuple[str, ...], months: Months | None
) -> None:
    needs_month = months and "month" not in attributes

    def write_report(name: str, summary: Ledger) -> None:
        with working_tables():
            release.write(f"reports/{name}", REPORTS[name].table(summary, months))

    names = [
        name for name, report in REPORTS.items() if report.attributes == attributes
    ]
    with working_tables():
        summary = SummaryLedger(
            ledger, (*attributes, "month") if needs_month else attributes
        )
        run_concurrently(
            release.spark, (partial(write_report, name, summary) for name in names)
        )
