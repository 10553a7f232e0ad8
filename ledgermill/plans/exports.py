"""Jobs that produce CSV extracts for the next load."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.arithmetic import as_journal_total, sum_where
from ledgermill.functions.columns import is_true
from ledgermill.functions.postings import is_actual, is_credit, is_debit
from ledgermill.model import DEFAULT_ASSUMPTIONS, Assumptions, MarginPolicy
from ledgermill.operators.planning.vouchers import plan_journal
from ledgermill.operators.planning.what_if import apply_margin_policy
from ledgermill.operators.quality import verification
from ledgermill.sources.extracts import export_extracts, write_extracts
from ledgermill.sources.store import Release, Store
from ledgermill.sources.tables import Books

UNUSABLE_POSTINGS = "quarantine/unusable_postings"
PERIOD_REPORT = "audit/periods"
CHECK_REPORT = "audit/checks"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportResult:
    """Actuals per period before and after adjustment, and any checks that blocked the export."""

    periods: DataFrame
    failures: list[str]

    @property
    def exported(self) -> bool:
        return not self.failures


def build_plan_journal(
    plan_drivers: DataFrame,
    seasons: DataFrame,
    center_weights: DataFrame,
    target: str,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Overwrite the journal extract in `target` with the budget postings and return them."""
    postings = plan_journal(plan_drivers, seasons, center_weights, assumptions)
    export_extracts(postings.sparkSession, {"journal": postings}, target)
    return postings


def adjust_verify_export(
    spark: SparkSession, books: Books, target: str, policy: MarginPolicy
) -> ExportResult:
    """Apply `policy` to the journal, verify the result, and export only if all checks pass.

    Unusable postings and check results are always published. If a check fails, `target` keeps
    the extracts from the last successful run.
    """
    usable = books.journal.where(_is_usable()).withColumn(
        "amount_before", F.col("amount")
    )
    adjusted = apply_margin_policy(usable, policy)
    credits_before = as_journal_total(sum_where(is_credit(), "amount_before")).alias(
        "credits_before"
    )
    with Store(spark, target).publish() as release:
        release.write_all(
            {
                UNUSABLE_POSTINGS: books.journal.where(~_is_usable()),
                PERIOD_REPORT: verification.period_totals(adjusted, credits_before),
            }
        )
        failures = _verify(release, policy)
        if failures:
            log.error("nothing exported: %s", "; ".join(failures))
        else:
            write_extracts(release, {**books.extracts, "journal": adjusted})
    periods = release.read(PERIOD_REPORT).where(is_actual())
    summary = periods.select(
        *verification.FISCAL_PERIOD,
        "credits_before",
        F.col("credits").alias("credits_after"),
        "debits",
        verification.margin().alias("margin_after"),
    )
    return ExportResult(summary, failures)


def _is_usable() -> Column:
    """Match postings usable for margins: positive debits or credits in a regular fiscal period."""
    in_regular_period = F.isnotnull("fiscal_year") & F.col("fiscal_period").between(
        1, 12
    )
    return is_true(
        (F.col("amount") > 0) & (is_credit() | is_debit()) & in_regular_period
    )


def _verify(release: Release, policy: MarginPolicy) -> list[str]:
    """Run all checks on the period report, write the results and return the failure messages."""
    metrics = verification.compute_period_metrics(release.read(PERIOD_REPORT), policy)
    expectations = verification.build_expectations(
        release.spark, verification.margin_expectations(policy)
    )
    release.write(
        CHECK_REPORT, verification.evaluate_expectations(metrics, expectations)
    )
    return verification.failures(release.read(CHECK_REPORT))
