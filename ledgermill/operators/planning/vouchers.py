"""Convert amounts into journal postings with a side, text and sequential voucher number."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.columns import ColumnOrName
from ledgermill.functions.postings import (
    expected_side,
    is_actual,
    passes_validation_rules,
    posting_text,
    voucher,
)
from ledgermill.model import (
    DEFAULT_ASSUMPTIONS,
    DEFAULT_RULES,
    PLAN,
    POSTING_AMOUNT,
    Assumptions,
    Calendar,
)
from ledgermill.operators.joins import repartition_for_aggregation, skew_aware_join
from ledgermill.operators.numbering import add_row_numbers
from ledgermill.operators.planning.budget import (
    expand_budget,
    expand_to_months,
    apply_weights,
    join_center_weights,
)
from ledgermill.sizing import broadcast_if_small, estimate_aggregation_tasks
from ledgermill.sources.schemas import JOURNAL
from ledgermill.sources.scratch import materialize

POSTING_ORDER = ("posting_date", "account_id", "costcenter_id")


def number_postings(
    amounts: DataFrame, then_by: ColumnOrName, tasks: int = 1
) -> DataFrame:
    """Build numbered journal rows from `amounts`, which must include `scenario_id` and `text_stem`.

    Voucher numbers are gapless, restart at 1 each year, and are ordered by date, account, cost
    centre and `then_by`. See `add_row_numbers` for `tasks`.
    """
    numbered = add_row_numbers(
        amounts.withColumn("fiscal_year", F.year("posting_date")),
        "number",
        order=[*POSTING_ORDER, then_by],
        restart=["fiscal_year"],
        keep=[*POSTING_ORDER, "amount", "scenario_id", "text_stem", "fiscal_year"],
        tasks=tasks,
    )
    return _as_postings(numbered)


def plan_journal(
    plan_drivers: DataFrame,
    seasons: DataFrame,
    center_weights: DataFrame,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Convert the budget to plan postings. Areas that charge the same centre get separate postings.

    Every month has the same lines in the same order, except that an account is omitted entirely if
    its profile has no factor for that month. Lines are therefore ranked once, and voucher numbers
    are derived by adding an offset per month and account.
    """
    with_weights = join_center_weights(plan_drivers, center_weights)
    lines = add_row_numbers(
        with_weights, "line", ["account_id", "costcenter_id", "area"]
    )
    line_aggs = F.count("*").alias("size"), F.max("line").alias("end")
    monthly = expand_to_months(
        lines.groupBy("account_id").agg(*line_aggs), seasons, assumptions
    )
    ytd_window = Window.partitionBy(F.year("posting_date")).orderBy(
        "posting_date", "account_id"
    )
    offset = (F.sum("size").over(ytd_window) - F.col("end")).alias("shift")
    offsets = materialize(monthly.select("posting_date", "account_id", offset))

    allocations = apply_weights(expand_budget(lines, seasons, assumptions))
    derived_cols = {
        "scenario_id": F.lit(PLAN),
        "fiscal_year": F.year("posting_date"),
        "number": F.col("line") + F.col("shift"),
    }
    return _as_postings(
        skew_aware_join(
            allocations, offsets, ["posting_date", "account_id"]
        ).withColumns(derived_cols)
    )


def month_end_journal(
    journal: DataFrame,
    accounts: DataFrame,
    cost_centers: DataFrame,
    calendar: Calendar = DEFAULT_RULES.calendar,
) -> DataFrame:
    """Aggregate valid postings into one per month, account, cost centre and scenario."""
    postings = (
        journal.where(passes_validation_rules(calendar))
        .withColumn("posting_date", F.last_day("posting_date"))
        .select(*POSTING_ORDER, "scenario_id", "amount")
    )
    tasks = estimate_aggregation_tasks(postings)
    totals = (
        repartition_for_aggregation(postings, "costcenter_id", ["amount"], tasks)
        .groupBy(*POSTING_ORDER, "scenario_id")
        .agg(F.sum("amount").cast(POSTING_AMOUNT).alias("amount"))
        .join(broadcast_if_small(cost_centers.select("costcenter_id")), "costcenter_id")
    )
    account_names = accounts.select(
        "account_id", F.col("account_name").alias("text_stem")
    )
    return number_postings(
        skew_aware_join(totals, account_names, ["account_id"]),
        then_by=is_actual(),
        tasks=tasks,
    )


def _as_postings(numbered: DataFrame) -> DataFrame:
    derived_cols = {
        "voucher": voucher("fiscal_year", "number"),
        "side": expected_side(),
        "posting_text": posting_text("text_stem", "posting_date"),
        "fiscal_period": F.month("posting_date"),
    }
    return numbered.withColumns(derived_cols).select(*JOURNAL)
