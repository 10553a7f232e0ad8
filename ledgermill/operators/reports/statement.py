"""The profit and loss statement, and the P&L sort order for report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.arithmetic import money, negated_if, proportion, variance
from ledgermill.operators.joins import skew_aware_join
from ledgermill.operators.mart.dimensions import COST_TYPE_CODES, SCENARIO_CODES
from ledgermill.operators.mart.ledger import Ledger
from ledgermill.operators.measures.catalog import ACCOUNT_ATTRIBUTES
from ledgermill.operators.measures.evaluation import evaluate
from ledgermill.operators.periods import cross_join_periods
from ledgermill.operators.selection import Selection, select_rows, split_selection

# Maps each level of the statement hierarchy to its sort column.
LEVELS = {
    "pl_line": "pl_sort",
    "account_category": "account_category_sort",
    "account_name": "account_id",
}
AMOUNTS = ("amount_act", "amount_plan", "amount_py")


def pl_statement(ledger: Ledger, where: Selection | None = None) -> DataFrame:
    """Build the yearly P&L by account name, including unused accounts, subtotals and the total.

    `depth` is 3 for an account, 2 for a category, 1 for a P&L line and 0 for the total. `row_no`
    sorts each subtotal right after its child rows. Account filters hide other accounts, but
    `category_share` is still relative to the whole category. Each window partition is bounded by
    the size of the chart of accounts.
    """
    account_filters, posting_filters = split_selection(where or {}, ACCOUNT_ATTRIBUTES)
    year_filters, _ = split_selection(posting_filters, ["year"])
    totals = evaluate(
        ledger, AMOUNTS, ["account_id"], "year", posting_filters, every_period=True
    )
    category_window = Window.partitionBy("year", "account_category")
    accounts = (
        select_rows(
            cross_join_periods(ledger.accounts, ledger.calendar, "year"), year_filters
        )
        .join(totals, ["account_id", "year"], "left")
        .withColumn("category_act", F.sum("amount_act").over(category_window))
    )

    row_order_window = Window.partitionBy("year").orderBy(
        *map(F.asc_nulls_last, LEVELS.values())
    )
    is_account = F.col("depth") == len(LEVELS)
    return _with_subtotals(select_rows(accounts, account_filters)).select(
        "year",
        F.row_number().over(row_order_window).alias("row_no"),
        "depth",
        *LEVELS,
        *AMOUNTS,
        negated_if("cost_only", variance("amount_act", "amount_plan")).alias("var_nat"),
        negated_if("cost_only", variance("amount_act", "amount_py")).alias(
            "var_py_nat"
        ),
        F.when(is_account, proportion("amount_act", "category_act")).alias(
            "category_share"
        ),
    )


def statement_order(report: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sort `report` in P&L statement order, using whichever sort columns it contains.

    The order is period, P&L line, category, account, plan before actual, variable before fixed
    cost, and then the remaining columns. `accounts` is the classified chart of accounts.
    """
    levels = [name for name in (*LEVELS, "account_id") if name in report.columns]
    sort_columns = [
        F.col(name) for name in ("year", "quarter", "month") if name in report.columns
    ]
    df = report
    if levels:
        sort_keys = accounts.groupBy(levels).agg(
            F.min(F.struct(*LEVELS.values())).alias("_place")
        )
        df = skew_aware_join(report, sort_keys, levels, "left")
        sort_columns.append(F.asc_nulls_last("_place"))
    for codes in (SCENARIO_CODES, COST_TYPE_CODES):
        if f"{codes.name}_id" in report.columns:
            sort_columns.append(codes.from_id(f"{codes.name}_order"))
    return df.orderBy(*sort_columns, *report.columns).select(report.columns)


def _with_subtotals(accounts: DataFrame) -> DataFrame:
    """Roll up amounts to every hierarchy level. Subtotals have null sort keys for lower levels."""
    grouping_sets = [
        ["year", *list(LEVELS)[:depth]] for depth in range(len(LEVELS) + 1)
    ]
    return accounts.groupingSets(grouping_sets, "year", *LEVELS).agg(
        (len(LEVELS) - F.bit_count(F.grouping_id())).alias("depth"),
        *(money(F.sum(name)).alias(name) for name in AMOUNTS),
        F.max("category_act").alias("category_act"),
        (F.max("sign") < 0).alias("cost_only"),
        *(
            F.when(F.grouping(level) == 0, F.min(sort_key)).alias(sort_key)
            for level, sort_key in LEVELS.items()
        ),
    )
