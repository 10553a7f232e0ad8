"""Share-of-total and peer comparisons between dimension members.

The catalogue provides the same measures for any grouping, but needs a second pass for the
denominators. These operators fix the member level and need only one. Their window partitions hold
one row per account, product or margin class, so their size depends on master data, not the journal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.arithmetic import money, point_gap, proportion, ratio
from ledgermill.functions.columns import explode_rows
from ledgermill.model import ACTUAL, COGS, MARGIN_CLASSES, OPEX, OVERHEAD_NAME, REVENUE
from ledgermill.operators.mart.ledger import Ledger
from ledgermill.operators.measures.catalog import ACCOUNT_ATTRIBUTES
from ledgermill.operators.measures.evaluation import evaluate
from ledgermill.operators.periods import period_keys
from ledgermill.operators.selection import Selection, pinned


def share_of_category(
    ledger: Ledger,
    by: Sequence[str] = (),
    grain: str = "month",
    where: Selection | None = None,
) -> DataFrame:
    """Return each account name's share of its category total, which ignores account filters."""
    where = pinned(where, scenario_id=ACTUAL)
    category_keys = [*by, *period_keys(grain), "account_category"]
    if not ACCOUNT_ATTRIBUTES.isdisjoint([*by, *where]):
        measures = ["amount_act", "category_act", "category_share"]
        return evaluate(
            ledger, measures, [*category_keys, "account_name"], grain, where
        )
    return (
        evaluate(ledger, ["amount_act"], [*category_keys, "account_name"], grain, where)
        .withColumn(
            "category_act",
            money(F.sum("amount_act").over(Window.partitionBy(category_keys))),
        )
        .withColumn("category_share", proportion("amount_act", "category_act"))
    )


def share_of_selection(
    ledger: Ledger,
    by: Sequence[str] = (),
    grain: str = "month",
    where: Selection | None = None,
) -> DataFrame:
    """Return each product name's share of the selected products' contribution margin.

    Also includes the maximum revenue and contribution margin among those products.
    """
    where = pinned(where, scenario_id=ACTUAL)
    products = evaluate(
        ledger, ["rev_act", "cm_act"], [*by, "product_name"], grain, where
    )
    group_window = Window.partitionBy(*by, *period_keys(grain))
    return products.withColumns(
        {
            "cm_share_selected": ratio("cm_act", F.sum("cm_act").over(group_window)),
            "rev_peak": F.max("rev_act").over(group_window),
            "cm_peak": F.max("cm_act").over(group_window),
        }
    )


def lines_to_revenue(
    ledger: Ledger,
    by: Sequence[str] = (),
    grain: str = "year",
    where: Selection | None = None,
) -> DataFrame:
    """Return each P&L line with actuals, its revenue share, and the group's revenue and OpEx."""
    line_measures = {REVENUE: "rev_act", COGS: "cogs_act", OPEX: "opex_act"}
    line_rows = explode_rows(
        {"pl_line": F.lit(line), "amount_act": name}
        for line, name in line_measures.items()
    )
    return (
        evaluate(
            ledger, line_measures.values(), by, grain, pinned(where, scenario_id=ACTUAL)
        )
        .select(*by, *period_keys(grain), line_rows, "rev_act", "opex_act")
        .where(F.isnotnull("amount_act"))
        .withColumn("share_of_revenue", proportion("amount_act", "rev_act"))
    )


def margin_class_leverage(
    ledger: Ledger,
    by: Sequence[str] = (),
    grain: str = "quarter",
    where: Selection | None = None,
) -> DataFrame:
    """Return each margin class's contribution margin share divided by its revenue share."""
    measure_prefixes = {
        "class_cm": "cm",
        "class_rev": "rev",
        "class_cm_share": "cm_share",
        "class_rev_share": "rev_share",
        "leverage": "leverage",
    }
    class_measures = {
        name: {
            column: f"{prefix}_{name.lower()}"
            for column, prefix in measure_prefixes.items()
        }
        for name in MARGIN_CLASSES
    }
    measures = [measure for row in class_measures.values() for measure in row.values()]
    wide_df = evaluate(ledger, measures, by, grain, where, every_period=True)
    class_rows = explode_rows(
        {"margin_class": F.lit(name), **row} for name, row in class_measures.items()
    )
    return wide_df.select(*by, *period_keys(grain), class_rows)


def margin_spread(
    ledger: Ledger,
    by: Sequence[str] = (),
    grain: str = "year",
    where: Selection | None = None,
) -> DataFrame:
    """Return the range of contribution margin ratios across product names, excluding overhead."""
    where = pinned(where, scenario_id=ACTUAL)
    return (
        evaluate(ledger, ["cm_margin_act"], [*by, "product_name"], grain, where)
        .where(F.isnotnull("cm_margin_act") & (F.col("product_name") != OVERHEAD_NAME))
        .groupBy(*by, *period_keys(grain))
        .agg(
            F.count("*").alias("n_products"),
            F.max("cm_margin_act").alias("cm_margin_max"),
            F.min("cm_margin_act").alias("cm_margin_min"),
        )
        .withColumn("cm_spread_pp", point_gap("cm_margin_max", "cm_margin_min"))
    )
