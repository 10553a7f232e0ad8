"""Apply corrections for late-arriving, amended and cancelled vouchers.

Each correction either upserts a complete voucher or deletes it. Only the latest correction per
voucher applies, so results are unaffected by out-of-order or duplicate delivery.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.arithmetic import difference, money, sum_where
from ledgermill.functions.postings import posting_year
from ledgermill.model import DEFAULT_RULES, Rules
from ledgermill.operators.joins import skew_aware_join
from ledgermill.operators.mart.ledger import JournalLedger
from ledgermill.sources.schemas import JOURNAL
from ledgermill.sources.scratch import materialize
from ledgermill.sources.tables import Books

REPORTING_GRAIN = ("year", "month", "account_id", "costcenter_id", "scenario_id")


def get_latest_changes(corrections: DataFrame) -> DataFrame:
    """Return the latest change per voucher, breaking ties by the highest `change_id`."""
    latest_change = F.max_by(
        F.struct(*corrections.columns), F.struct("changed_at", "change_id")
    )
    return (
        corrections.groupBy("voucher")
        .agg(latest_change.alias("winner"))
        .select("winner.*")
    )


def get_unmerged_changes(
    corrections: DataFrame, merged_changes: DataFrame
) -> DataFrame:
    """Return the latest correction per voucher, unless it is already merged or superseded."""
    latest_changes = get_latest_changes(corrections.unionByName(merged_changes))
    return latest_changes.join(merged_changes, ["voucher", "change_id"], "anti")


class CorrectionBatch:
    """A batch of corrections, deduplicated to the latest change per voucher in `changes`."""

    def __init__(self, corrections: DataFrame):
        self.changes = materialize(get_latest_changes(corrections))
        self._vouchers = self.changes.select("voucher", F.lit(True).alias("corrected"))
        self._added = self.changes.where(~F.col("is_deleted")).select(
            *JOURNAL, "change_id"
        )

    def apply_to(self, journal: DataFrame) -> DataFrame:
        """Apply the corrections to `journal`. `change_id` is null for rows never corrected."""
        unchanged = self._matched(journal, "anti")
        return self._added.unionByName(unchanged, allowMissingColumns=True)

    def removed_from(self, journal: DataFrame) -> DataFrame:
        """Return the rows of `journal` that this batch deletes or replaces."""
        return self._matched(journal, "semi")

    def affected_years(self, journal: DataFrame) -> list[int]:
        """Return the years in which postings are added or removed, with 0 for undated postings."""
        removed = self.removed_from(journal)
        years = removed.select(posting_year()).union(self._added.select(posting_year()))
        return sorted(year for (year,) in years.distinct().collect())

    def both_versions(self, journal: DataFrame) -> DataFrame:
        """Return the original and corrected journal rows, with `in_before` and `in_after` flags."""
        before = self._matched(journal, "left").select(
            *JOURNAL,
            F.lit(True).alias("in_before"),
            F.isnull("corrected").alias("in_after"),
        )
        added = self._added.select(
            *JOURNAL, F.lit(False).alias("in_before"), F.lit(True).alias("in_after")
        )
        return before.unionByName(added)

    def _matched(self, journal: DataFrame, how: str) -> DataFrame:
        return skew_aware_join(journal, self._vouchers, ["voucher"], how, unique=True)


def restatement_report(
    books: Books,
    corrections: DataFrame,
    by: Sequence[str] = REPORTING_GRAIN,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report the totals changed by `corrections`, computing before and after in one aggregation."""
    versions = CorrectionBatch(corrections).both_versions(books.journal)
    ledger = JournalLedger(replace(books, journal=versions), rules)
    return (
        ledger.amounts([*by, "in_before", "in_after"])
        .groupBy(*by)
        .agg(
            money(sum_where(F.col("in_before"), "signed_amount")).alias(
                "amount_before"
            ),
            money(sum_where(F.col("in_after"), "signed_amount")).alias("amount_after"),
        )
        .withColumn("amount_change", money(difference("amount_after", "amount_before")))
        .where(F.col("amount_change") != 0)
    )
