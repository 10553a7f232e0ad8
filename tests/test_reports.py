"""Tests for the report tables, using hand-written input rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pytest import approx

from ledgermill.operators.reports import bridges, responsibility, scorecard, statement
from tests.support import (
    make_ledger,
    make_plan_posting,
    make_posting,
    collect_sorted_rows,
)

PLAN = {"4000": 1000, "5000": 600, "6000": 200, "6300": 100}
ACTUAL = {"4000": 1100, "5000": 715, "6000": 240, "6310": 80}


def make_january_ledger(spark, actual, plan):
    def get_cost_center(account):
        return {"6000": "K1", "6300": "K3", "6310": "K3"}.get(account, "K2")

    return make_ledger(
        spark,
        *(
            make_posting("2024-01-09", a, x, costcenter_id=get_cost_center(a))
            for a, x in actual.items()
        ),
        *(
            make_plan_posting("2024-01-31", a, x, costcenter_id=get_cost_center(a))
            for a, x in plan.items()
        ),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    return make_january_ledger(spark, ACTUAL, PLAN)


def collect_kpi_ratings(ledger):
    scorecard_rows = scorecard.kpi_scorecard(
        ledger, where={"year": 2024, "month": 3}
    ).collect()
    return {
        row.kpi: (row.magnitude, row.direction, row.status) for row in scorecard_rows
    }


def test_scorecard_rates_each_kpi_by_its_favourable_direction(ledger):
    ratings = collect_kpi_ratings(ledger)
    assert ratings["revenue"] == (approx(0.1), "up", "good")
    assert ratings["gross_margin"] == (approx(5), "down", "bad")
    assert ratings["opex"] == (approx(20 / 300), "up", "bad")
    assert ratings["opex_ratio"] == (approx(30 - 320 / 11), "down", "good")
    assert ratings["staff_intensity"] == (approx(75), "up", None)
    assert ratings["revenue_growth"] == (None, "down", "neutral")


def test_status_is_neutral_when_actuals_equal_plan(spark):
    ratings = collect_kpi_ratings(make_january_ledger(spark, PLAN, PLAN))
    assert ratings["revenue"] == ratings["safety"] == (0, "down", "neutral")
    assert ratings["opex"] == (0, "up", "neutral")


@pytest.mark.parametrize("factor", ["3", "1.1"])
def test_status_is_neutral_for_equal_ratios_with_different_totals(spark, factor):
    plan = {"4000": "1000.10", "5000": "600.70", "6000": "200.30", "6300": "100.10"}
    actual = {
        account: Decimal(amount) * Decimal(factor) for account, amount in plan.items()
    }
    ratings = collect_kpi_ratings(make_january_ledger(spark, actual, plan))
    for kpi in ("ebit_margin", "gross_margin", "opex_ratio", "safety"):
        assert ratings[kpi] == (0, "down", "neutral")


def test_scorecard_detects_ratio_differences_below_double_precision(spark):
    plan = {"4000": "900000000000.00", "5400": "0.01"}
    ratings = collect_kpi_ratings(
        make_january_ledger(spark, plan | {"4000": "900000000000.01"}, plan)
    )
    assert ratings["gross_margin"][1:] == ("up", "good")


def test_monthly_cost_mix_uses_year_to_date_amounts(spark):
    ledger = make_ledger(
        spark,
        make_posting("2023-02-01", "6000", 1, costcenter_id="K2"),
        make_posting("2023-02-01", "6300", 3, costcenter_id="K2"),
        make_posting("2024-01-10", "6000", 30, costcenter_id="K2"),
        make_posting("2024-03-10", "6000", 10),
        make_posting("2024-03-10", "6300", 10),
        make_plan_posting("2024-02-29", "6000", 40),
    )
    march_filter = {"year": 2024, "month": 3}
    columns = ("depth", "costcenter_name", "staff_intensity")
    assert collect_sorted_rows(
        responsibility.cost_center_report(ledger, march_filter),
        *columns,
        "opex_act_abs",
    ) == [
        (0, None, 0.8, 20),
        (1, None, 0.8, 20),
        (2, "Counter", 0.5, 20),
    ]
    ytd_report = responsibility.cost_control_ytd(ledger, where=march_filter)
    assert collect_sorted_rows(
        ytd_report, *columns, "opex_plan_ytd_abs", "opex_var_ytd", "staff_intensity_py"
    ) == [
        (0, None, 0.8, 40, -10, 0.25),
        (1, None, 0.8, 40, -10, 0.25),
        (2, "Counter", 0.5, 40, 20, None),
        (2, "Window", 1, None, -30, 0.25),
    ]


def test_statement_subtotals_follow_their_detail_rows(ledger):
    statement_df = statement.pl_statement(ledger, {"year": 2024})
    label = "coalesce(account_name, account_category, pl_line)"
    assert collect_sorted_rows(
        statement_df,
        "row_no",
        "depth",
        label,
        "amount_act",
        "var_nat",
        "category_share",
    ) == [
        (1, 3, "Tea sales", 1100, 100, 1),
        (2, 3, "Pot sales", None, None, None),
        (3, 3, "Cup sales", None, None, None),
        (4, 2, "Erlöse", 1100, 100, None),
        (5, 1, "Umsatz", 1100, 100, None),
        (6, 3, "Purchases", -715, 115, 1),
        (7, 3, "Breakage", None, None, None),
        (8, 2, "COGS", -715, 115, None),
        (9, 1, "COGS", -715, 115, None),
        (10, 3, "Wages", -240, 40, 1),
        (11, 2, "Personalkosten", -240, 40, None),
        (12, 3, "Upkeep", -80, -20, 1),
        (13, 2, "Sachkosten", -80, -20, None),
        (14, 1, "OpEx", -320, 20, None),
        (15, 0, None, 65, -35, None),
    ]


def test_filtered_statement_computes_shares_from_unfiltered_category_total(spark):
    ledger = make_january_ledger(spark, {"4000": 30, "4100": 10}, {})
    statement_df = statement.pl_statement(ledger, {"year": 2024, "account_id": "4100"})
    shares = collect_sorted_rows(statement_df, "row_no", "amount_act", "category_share")
    assert shares[:2] == [(1, 10, 0.25), (2, 10, None)]


def test_statement_order_sorts_arbitrary_reports(ledger):
    totals = ledger.totals(["scenario_id", "account_category"])
    ordered_rows = statement.statement_order(totals, ledger.accounts).collect()
    categories = ["Erlöse", "COGS", "Personalkosten", "Sachkosten"]
    assert [(row.account_category, row.scenario_id) for row in ordered_rows] == [
        (category, scenario) for category in categories for scenario in ("Plan", "Ist")
    ]


def test_pl_and_variance_bridges_end_at_actual_ebit(ledger):
    assert collect_sorted_rows(bridges.pl_bridge(ledger, grain="total")) == [
        (1, "Umsatz", 1100, 0, 1100),
        (2, "COGS", -715, 1100, 385),
        (3, "OpEx", -320, 385, 65),
        (4, "EBIT", 65, 0, 65),
    ]
    assert collect_sorted_rows(bridges.variance_bridge(ledger, grain="total")) == [
        (1, "Plan", 100, 0, 100),
        (2, "Umsatz", 100, 100, 200),
        (3, "COGS", -115, 200, 85),
        (4, "OpEx", -20, 85, 65),
        (5, "Ist", 65, 0, 65),
    ]


def test_contribution_variance_splits_into_volume_mix_and_rate(spark):
    plan = {"4000": 100, "4100": 100, "5000": 80}
    actual = {"4000": 200, "4100": 90, "4200": 10, "5000": 160}
    bridge = bridges.contribution_bridge(make_january_ledger(spark, actual, plan))
    assert collect_sorted_rows(
        bridge, "product_id", "volume_effect", "mix_effect", "rate_effect"
    ) == [
        ("P1", approx(20), approx(20), approx(0)),
        ("P2", approx(40), approx(-48), approx(-22)),
        ("P3", 0, 0, 10),
    ]
    assert (
        collect_sorted_rows(
            bridges.contribution_bridge(make_january_ledger(spark, {}, plan))
        )
        == []
    )


def test_heatmap_aggregates_accounts_with_same_name(ledger):
    upkeep_df = bridges.variance_heatmap(ledger).where("account_name = 'Upkeep'")
    assert collect_sorted_rows(upkeep_df, "view_mode", "m01", "m02") == [
        ("absolute", 20, None),
        ("relative", 0.2, None),
    ]


def test_cost_center_report_recomputes_ratios_and_owner_at_each_level(ledger):
    report = responsibility.cost_center_report(ledger)
    assert collect_sorted_rows(
        report, "depth", "area", "cost_owner", "opex_var_pct", "staff_intensity"
    ) == [
        (0, None, None, approx(-20 / 300), 0.75),
        (1, "Office", "E2", 0.2, None),
        (1, "Shop", "E1", -0.2, 1),
        (2, "Office", "E2", 0.2, None),
        (2, "Shop", "E1", -0.2, 1),
    ]


def test_product_report_ratios_are_null_without_revenue(ledger):
    report = responsibility.product_margin_report(ledger)
    assert collect_sorted_rows(
        report, "product_id", "cm_margin_var_pp", "cm_share"
    ) == [
        ("P1", approx(-3.75), approx(563.75 / 385)),
        ("P2", None, approx(-178.75 / 385)),
        ("PRD-900", None, None),
    ]
