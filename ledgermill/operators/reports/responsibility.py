"""Reports for cost centre owners and product managers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.arithmetic import (
    only_value,
    proportion,
    ratio,
    relative,
    variance,
)
from ledgermill.functions.dates import CALENDAR_ATTRIBUTES
from ledgermill.model import OPEX
from ledgermill.operators.joins import join_totals
from ledgermill.operators.mart.ledger import Ledger, SubtotalLedger
from ledgermill.operators.measures.evaluation import evaluate
from ledgermill.operators.periods import period_keys
from ledgermill.operators.selection import (
    Selection,
    pinned,
    select_rows,
    split_selection,
)

ORGANISATION = ("area", "costcenter_name")


def cost_center_report(ledger: Ledger, where: Selection | None = None) -> DataFrame:
    """Return OpEx vs plan, cost mix and owner per cost centre (depth 2), area (1) and total (0).

    The cost mix is year-to-date through the last selected month. The owner is populated only when
    the row's selected cost centres have exactly one distinct non-null owner.
    """
    mix_suffix = (
        "act_ytd" if CALENDAR_ATTRIBUTES.keys() & {*(where or {})} - {"year"} else "act"
    )
    measures = [
        "opex_act",
        "opex_plan",
        f"opex_{mix_suffix}",
        f"staff_{mix_suffix}",
        f"nonstaff_{mix_suffix}",
    ]
    subtotal_ledger = SubtotalLedger(ledger, ORGANISATION)
    costs = evaluate(
        subtotal_ledger,
        measures,
        ["depth", *ORGANISATION],
        "year",
        pinned(where, pl_line=OPEX),
    )

    depth = (len(ORGANISATION) - F.bit_count(F.grouping_id())).alias("depth")
    center_filters, _ = split_selection(where or {}, ledger.cost_centers.columns)
    owners = (
        select_rows(ledger.cost_centers, center_filters)
        .rollup(*ORGANISATION)
        .agg(depth, only_value("cost_owner_id").alias("cost_owner"))
    )

    opex_variance = variance("opex_act", "opex_plan")
    return join_totals(costs, owners, ["depth", *ORGANISATION]).select(
        "year",
        "depth",
        *ORGANISATION,
        "cost_owner",
        F.abs("opex_act").alias("opex_act_abs"),
        F.abs("opex_plan").alias("opex_plan_abs"),
        opex_variance.alias("opex_var"),
        relative(opex_variance, "opex_plan").alias("opex_var_pct"),
        proportion(f"staff_{mix_suffix}", f"opex_{mix_suffix}").alias(
            "staff_intensity"
        ),
        proportion(f"nonstaff_{mix_suffix}", f"opex_{mix_suffix}").alias(
            "nonstaff_intensity"
        ),
    )


def cost_control_ytd(
    ledger: Ledger, grain: str = "month", where: Selection | None = None
) -> DataFrame:
    """Return year-to-date OpEx against plan, and cost mix against prior year, at each period end.

    There are rows for the total (depth 0), each area (1) and each cost centre (2) that has OpEx.
    """
    measures = """opex_act_ytd_abs opex_plan_ytd_abs opex_var_ytd opex_var_ytd_pct
        staff_intensity nonstaff_intensity staff_intensity_py nonstaff_intensity_py""".split()
    subtotal_ledger = SubtotalLedger(ledger, ORGANISATION)
    by = ["depth", *ORGANISATION]
    costs = evaluate(
        subtotal_ledger,
        measures,
        by,
        grain,
        pinned(where, pl_line=OPEX),
        every_period=True,
    )
    return costs.select(*period_keys(grain), *by, *measures)


def product_margin_report(ledger: Ledger, where: Selection | None = None) -> DataFrame:
    """Return each product's contribution, margin rate vs plan and prior year, and yearly share."""
    measures = """rev_act cm_act cm_margin_act cm_margin_plan cm_margin_py
        cm_margin_var_pp cm_margin_var_py_pp""".split()
    product_columns = ("product_id", "product_name", "margin_class")
    share = ratio("cm_act", F.sum("cm_act").over(Window.partitionBy("year")))
    return evaluate(ledger, measures, product_columns, "year", where).withColumn(
        "cm_share", share
    )
