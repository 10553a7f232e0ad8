"""Streaming jobs that incrementally update monthly metrics and alerts as postings arrive."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgermill.functions.arithmetic import beyond_tolerance, money, relative, variance
from ledgermill.model import DEFAULT_RULES, OPEX, Rate, Rules
from ledgermill.operators.mart.ledger import JournalLedger
from ledgermill.operators.measures.catalog import AREA_MONTH_TOLERANCE
from ledgermill.operators.measures.evaluation import evaluate
from ledgermill.sources.store import Release
from ledgermill.sources.tables import Books
from ledgermill.streaming.batches import merge_partitions, publish_batches

PL_MONITOR = "monitor/pl"
OPEX_MONITOR = "monitor/opex"
BUDGET_ALERTS = "monitor/budget_alerts"

# The tables are partitioned by this yyyymm integer, so a batch rewrites only the affected months.
PERIOD = "period"
AREA_MONTH = ("area", "year", "month", PERIOD)

# Spark cannot prune columns across a micro-batch boundary, so the streams select these up front.
LEDGER_INPUTS = ["posting_date", "account_id", "costcenter_id", "amount", "scenario_id"]


def monitor_pl(
    books: Books, target: str, rules: Rules = DEFAULT_RULES, every: str | None = None
) -> StreamingQuery:
    """Maintain monthly revenue, EBIT and variance per area from a streaming journal."""

    def sum_with_variance(rows: DataFrame) -> DataFrame:
        return _sum_by_area_month(rows).withColumn(
            "ebit_var", variance("ebit_act", "ebit_plan")
        )

    def process_batch(batch: DataFrame, release: Release) -> None:
        ledger = JournalLedger(replace(books, journal=batch), rules)
        updates = evaluate(
            ledger, ["rev_act", "rev_plan", "ebit_act", "ebit_plan"], ["area"]
        )
        merge_partitions(
            release, PL_MONITOR, _with_period(updates), PERIOD, sum_with_variance
        )

    return publish_batches(
        books.journal.select(LEDGER_INPUTS), target, "monitor_pl", process_batch, every
    )


def watch_budget(
    books: Books,
    target: str,
    tolerance: Rate = AREA_MONTH_TOLERANCE,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain alerts for area-months whose OpEx deviates from plan by more than `tolerance`.

    Alerts are recomputed for the months affected by each batch, which covers opening, updating
    and clearing them.
    """

    def process_batch(batch: DataFrame, release: Release) -> None:
        ledger = JournalLedger(replace(books, journal=batch), rules)
        updates = evaluate(
            ledger, ["opex_act", "opex_plan"], ["area"], where={"pl_line": OPEX}
        )
        periods = merge_partitions(
            release, OPEX_MONITOR, _with_period(updates), PERIOD, _sum_by_area_month
        )
        actual = F.col("opex_act")
        plan = F.col("opex_plan")
        alerts = (
            release.read(OPEX_MONITOR)
            .where(
                F.col(PERIOD).isin(periods) & beyond_tolerance(actual, plan, tolerance)
            )
            .withColumn("opex_var_pct", relative(variance(actual, plan), plan))
            .withColumn("overspent", actual < plan)
        )
        release.replace_partitions(BUDGET_ALERTS, alerts, PERIOD, periods)

    return publish_batches(
        books.journal.select(LEDGER_INPUTS),
        target,
        "watch_budget",
        process_batch,
        every,
    )


def _with_period(rows: DataFrame) -> DataFrame:
    return rows.withColumn(PERIOD, F.col("year") * 100 + F.col("month"))


def _sum_by_area_month(rows: DataFrame) -> DataFrame:
    sums = (
        money(F.sum(name)).alias(name)
        for name in rows.columns
        if name not in AREA_MONTH
    )
    return rows.groupBy(*AREA_MONTH).agg(*sums)
