"""Evaluate a draft budget in a separate mart and compare it with the current plan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.arithmetic import difference, money, sum_where, variance
from ledgermill.functions.columns import is_true
from ledgermill.functions.postings import is_actual, is_plan
from ledgermill.model import (
    DEFAULT_ASSUMPTIONS,
    DEFAULT_RULES,
    PLAN,
    Assumptions,
    Rules,
)
from ledgermill.operators.mart import star
from ledgermill.operators.mart.ledger import JournalLedger, Ledger
from ledgermill.operators.planning.vouchers import plan_journal
from ledgermill.plans.raw_layer import read_raw, write_raw
from ledgermill.plans.reload import load_postings
from ledgermill.session import run_concurrently
from ledgermill.sources.extracts import read_export, write_extracts
from ledgermill.sources.schemas import JOURNAL
from ledgermill.sources.store import Release, Store
from ledgermill.sources.tables import Books

REVIEW_KEYS = ("area", "year", "month", "pl_line")


def review_draft_budget(
    books: Books,
    plan_drivers: DataFrame,
    seasons: DataFrame,
    center_weights: DataFrame,
    target: str,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish a mart to `target` with the draft as its plan and return the `compare_plans` result.

    The draft follows the same load path as an approved budget: it is written as a journal
    extract and then read back. The extract and the mart are published atomically.
    """

    def write_journal(release: Release) -> None:
        draft_postings = plan_journal(
            plan_drivers, seasons, center_weights, assumptions
        )
        write_extracts(release, {"journal": draft_postings})
        non_plan = books.journal.where(~is_true(is_plan())).select(*JOURNAL)
        write_raw(
            release, {"journal": non_plan.unionByName(read_export(release, "journal"))}
        )

    store = Store(books.journal.sparkSession, target)
    with store.publish() as release:
        run_concurrently(
            store.spark,
            [
                lambda: write_journal(release),
                lambda: star.write_dimensions(release, books, rules),
            ],
        )
        load_postings(
            release, replace(books, journal=read_raw(release, "journal")), rules
        )
    return compare_plans(
        star.read_mart_ledger(store.snapshot()), JournalLedger(books, rules)
    )


def compare_plans(
    draft: Ledger, current: Ledger, by: Sequence[str] = REVIEW_KEYS
) -> DataFrame:
    """Return actuals, both plans, the change between plans and the actual-to-draft variance."""
    columns = [*by, "scenario_id"]
    is_draft = F.col("is_draft")
    current_plan = current.amounts(columns, {"scenario_id": PLAN}).withColumn(
        "is_draft", F.lit(False)
    )
    sum_conditions = {
        "amount_act": is_actual(),
        "plan_current": ~is_draft,
        "plan_draft": is_draft & is_plan(),
    }
    return (
        draft.amounts(columns)
        .withColumn("is_draft", F.lit(True))
        .unionByName(current_plan)
        .groupBy(*by)
        .agg(
            *(
                money(sum_where(condition, "signed_amount")).alias(name)
                for name, condition in sum_conditions.items()
            )
        )
        .withColumn("plan_change", money(difference("plan_draft", "plan_current")))
        .withColumn("var_draft", variance("amount_act", "plan_draft"))
    )
