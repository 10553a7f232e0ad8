"""Tests for measure evaluation rules, using manually calculated expected values."""

from __future__ import annotations

from datetime import date

import pytest
from pytest import approx

from ledgermill.functions.arithmetic import relative
from ledgermill.model import Calendar, Rules
from ledgermill.operators.mart.ledger import JournalLedger, read_ledger
from ledgermill.operators.measures import daily, monitoring, shares
from ledgermill.operators.measures.catalog import CATALOG
from ledgermill.operators.measures.definitions import formula, prior_year, year_to_date
from ledgermill.operators.measures.evaluation import evaluate
from ledgermill.operators.selection import Not
from tests.support import (
    assert_same_rows,
    make_books,
    make_df,
    make_ledger,
    make_plan_posting,
    make_posting,
    collect_sorted_rows,
)


def evaluate_single_row(ledger, measures, **where):
    (row,) = collect_sorted_rows(
        evaluate(ledger, measures.split(), grain="total", where=where)
    )
    return row


@pytest.fixture(scope="module")
def steady_sales(spark):
    """Build a 2023-2024 ledger with a monthly plan of 110 and monthly sales of 100 through June 2024."""
    dates = [
        f"{year}-{month:02d}-15" for year in (2023, 2024) for month in range(1, 13)
    ]
    actuals = [make_posting(day, "4000", 100) for day in dates[:18]]
    return make_ledger(
        spark, *actuals, *(make_plan_posting(day, "4000", 110) for day in dates)
    )


@pytest.fixture(scope="module")
def three_products(spark):
    """Build a ledger with product revenues of 50, 40 and 50 and contribution margins of 20, 30 and 50."""
    amounts = {"4000": 50, "4100": 40, "4200": 50, "5000": 40, "6000": 5}
    return make_ledger(
        spark, *(make_posting("2023-01-01", *entry) for entry in amounts.items())
    )


@pytest.fixture(scope="module")
def overspent(spark):
    return make_ledger(
        spark,
        make_posting("2023-01-01", "6000", 110),
        make_plan_posting("2023-01-31", "6000", 100),
    )


def test_overspend_variance_is_unfavorable_with_positive_natural_sign(overspent):
    measures = "ebit_var ebit_var_pct on_plan var_nat var_nat_pct"
    assert evaluate_single_row(overspent, measures, account_id="6000") == (
        -10,
        -0.1,
        False,
        10,
        0.1,
    )


def test_cost_center_with_only_cost_postings_keeps_variance_sign(overspent):
    result_df = evaluate(
        overspent, ["cost_only", "var_nat"], ["costcenter_id"], "total"
    )
    assert collect_sorted_rows(result_df) == [("K1", False, -10)]


def test_plan_without_actuals_has_only_ytd_variance(spark):
    ledger = make_ledger(spark, make_plan_posting("2024-01-31", "4000", 100))
    measures = "rev_var on_plan rev_var_ytd gross_var_ytd ebit_margin_plan"
    assert evaluate_single_row(ledger, measures) == (None, True, -100, None, None)


def test_relative_variance_is_null_without_plan(spark):
    ledger = make_ledger(spark, make_posting("2024-01-31", "4000", 100))
    assert evaluate_single_row(ledger, "rev_plan rev_var rev_var_pct") == (
        None,
        100,
        None,
    )


def test_ytd_totals_forward_fill_gaps_and_reset_in_january(spark):
    ledger = make_ledger(
        spark,
        make_posting("2023-02-01", "4000", 10),
        make_posting("2023-04-01", "4000", 5),
    )
    result_df = evaluate(ledger, ["rev_act_ytd"], ["area"], every_period=True)
    ytd_totals = [total for *_, total in collect_sorted_rows(result_df)]
    assert ytd_totals == [None] * 13 + [10, 10] + [15] * 9 + [None] * 12


def test_prior_year_uses_same_calendar_month(spark):
    journal = [
        make_posting("2024-02-29", "5000", 100),
        make_posting("2025-02-01", "5000", 120),
    ]
    journal.append(make_posting("2024-03-01", "5000", 50))
    ledger = JournalLedger(make_books(spark, journal), Rules(Calendar(2024, 2025)))
    assert evaluate_single_row(
        ledger, "cogs_py var_py cogs_yoy", year=2025, month=2
    ) == (-100, -20, -0.2)
    assert evaluate_single_row(
        ledger, "cogs_py var_py cogs_yoy", year=2025, month=3
    ) == (-50, None, 1)


def test_period_filters_do_not_truncate_lookback_windows(steady_sales):
    measures = "rev_act rev_act_ytd rev_py rev_py_ytd ebit_plan_fy n_months"
    assert evaluate_single_row(steady_sales, measures, year=2024, month=5) == (
        100,
        500,
        100,
        500,
        1320,
        1,
    )
    assert evaluate_single_row(steady_sales, measures, year=2024, month=[2, 8]) == (
        100,
        600,
        200,
        800,
        1320,
        2,
    )
    assert evaluate_single_row(steady_sales, measures, year_month="2023-03") == (
        100,
        300,
        None,
        None,
        1320,
        1,
    )


def test_ytd_totals_use_latest_selected_year(steady_sales):
    assert evaluate_single_row(steady_sales, "rev_act rev_act_ytd prior_year") == (
        1800,
        600,
        2023,
    )
    assert evaluate_single_row(
        steady_sales, "rev_act_ytd prior_year", year=Not(2024)
    ) == (1200, 2022)
    assert evaluate_single_row(steady_sales, "rev_act_ytd prior_year", year=2022) == (
        None,
        None,
    )


def test_month_filter_applies_at_coarser_grain(steady_sales):
    where = {"year": 2024, "month": range(1, 6)}
    result_df = evaluate(
        steady_sales, ["rev_act", "rev_act_ytd"], grain="quarter", where=where
    )
    assert collect_sorted_rows(result_df) == [(2024, 1, 300, 300), (2024, 2, 200, 500)]


def test_annual_growth_compares_partial_year_with_full_year(steady_sales):
    measures = (
        "rev_growth_fy_pct plan_growth_fy_pct growth_gap growth_gap_pct rev_ytd_yoy"
    )
    assert evaluate_single_row(steady_sales, measures, year=2024, month=6) == (
        -0.5,
        0,
        -600,
        None,
        0,
    )


def test_data_as_of_returns_latest_actual_date_ignoring_period_filter(steady_sales):
    assert evaluate_single_row(steady_sales, "data_as_of", year=2023) == (
        date(2024, 6, 15),
    )
    assert collect_sorted_rows(
        monitoring.data_as_of(steady_sales), "area", "days_behind"
    ) == [
        ("Office", None),
        ("Shop", 0),
    ]


def test_date_filter_is_allowed_only_for_current_period_measures(steady_sales):
    assert evaluate_single_row(
        steady_sales, "rev_act", full_date=date(2023, 1, 15)
    ) == (100,)
    with pytest.raises(ValueError, match="cannot use full_date"):
        evaluate_single_row(steady_sales, "rev_act_ytd", full_date=date(2023, 1, 15))


def test_day_week_comparison_handles_leap_day(spark):
    sales = {
        "2023-02-28": 1,
        "2023-03-01": 2,
        "2024-02-28": 10,
        "2024-02-29": 20,
        "2024-03-01": 40,
    }
    books = make_books(
        spark, [make_posting(day, "4000", amount) for day, amount in sales.items()]
    )
    comparison_df = daily.day_week_comparison(
        JournalLedger(books, Rules(Calendar(2023, 2025)))
    )
    rows = collect_sorted_rows(
        comparison_df, "grain", "string(first_day)", "rev_act", "rev_py", "rev_py_ytd"
    )
    revenue_by_period = {row[:2]: row[2:] for row in rows}
    assert revenue_by_period["day", "2024-02-28"] == (10, 1, 1)
    assert revenue_by_period["day", "2024-02-29"] == (20, 1, 1)
    assert revenue_by_period["week", "2024-02-26"] == (70, 3, 3)
    assert revenue_by_period["day", "2025-02-28"] == (None, 10, 10)
    assert revenue_by_period["day", "2025-03-01"] == (None, 40, 70)
    assert revenue_by_period["week", "2025-02-24"] == (None, 70, 70)
    assert revenue_by_period["week", "2024-12-30"] == (None, None, 3)
    assert revenue_by_period["week", "2025-01-01"] == (None, None, None)


def test_filter_overridden_by_measure_does_not_drop_months(spark):
    sales = make_posting("2024-01-01", "4000", 100), make_posting(
        "2024-02-01", "4000", 50
    )
    ledger = make_ledger(spark, *sales, make_posting("2024-01-01", "6000", 7))
    monthly, yearly = (
        collect_sorted_rows(
            evaluate(ledger, ["rev_act", "amount_act"], (), grain, {"pl_line": "OpEx"})
        )
        for grain in ("month", "year")
    )
    assert monthly == [(2024, 1, 100, -7), (2024, 2, 50, None)]
    assert yearly == [(2024, 150, -7)]


def test_year_end_projection_sums_ytd_actuals_and_remaining_plan(spark, steady_sales):
    rows = collect_sorted_rows(monitoring.year_end_projection(steady_sales))
    assert rows == [("Umsatz", 2024, 6, 600, 660, 1320, 1260, -60)]
    plan_only_ledger = make_ledger(spark, make_plan_posting("2024-01-31", "4000", 1))
    assert collect_sorted_rows(monitoring.year_end_projection(plan_only_ledger)) == []


def test_measure_pl_line_overrides_grouping_and_filters(three_products):
    by_line_df = evaluate(
        three_products, ["amount_act", "rev_act"], ["pl_line"], "total"
    )
    assert collect_sorted_rows(by_line_df) == [
        ("COGS", -40, 140),
        ("OpEx", -5, 140),
        ("Umsatz", 140, 140),
    ]
    assert evaluate_single_row(
        three_products, "amount_act gross_act", pl_line="COGS"
    ) == (-40, 100)
    assert evaluate_single_row(three_products, "rev_act", scenario_id="Plan") == (140,)
    assert evaluate_single_row(three_products, "rev_act", account_category="COGS") == (
        None,
    )


def test_class_shares_use_all_products_and_selection_shares_use_filtered_products(
    three_products,
):
    where = {"margin_class": ("Volumen", "Standard")}
    measures = ["cm_share_volumen", "cm_share_selected", "cm_peak"]
    assert collect_sorted_rows(
        evaluate(three_products, measures, ["product_name"], "total", where)
    ) == [
        ("Pots", None, 0.6, 30),
        ("Tea", 0.2, 0.4, 30),
    ]
    assert evaluate_single_row(three_products, "leverage_hochmarge", **where) == (
        approx(0.5 / (50 / 140)),
    )


def test_category_share_is_relative_to_category_total(three_products):
    account_share_df = shares.share_of_category(
        three_products, where={"account_id": "4100"}
    )
    assert collect_sorted_rows(account_share_df, "category_act", "category_share") == [
        (140, approx(40 / 140))
    ]
    by_category_df = evaluate(
        three_products, ["category_share"], ["account_category"], "total"
    )
    assert collect_sorted_rows(by_category_df, "category_share") == [(None,)] * 3


def test_rates_are_ratios_of_sums(three_products):
    measures = "cm_margin_act cm_margin_max cm_margin_min cm_spread_pp n_products"
    assert evaluate_single_row(three_products, measures) == approx(
        (100 / 140, 1, 0.4, 60, 3)
    )


def test_unmapped_cost_reduces_gross_profit_but_not_contribution_margin(spark):
    ledger = make_ledger(
        spark,
        make_posting("2023-01-01", "4000", 100),
        make_posting("2023-01-01", "5400", 10),
    )
    assert evaluate_single_row(ledger, "gross_act cm_act") == (90, 100)


@pytest.mark.parametrize(
    "cogs, expected", [(600, (750, 0.25)), (1000, (None, 1)), (1500, (-600, 1.6))]
)
def test_break_even_and_margin_of_safety(spark, cogs, expected):
    amounts = {"4000": 1000, "5000": cogs, "6000": 300}
    ledger = make_ledger(
        spark, *(make_posting("2024-01-01", *entry) for entry in amounts.items())
    )
    assert evaluate_single_row(ledger, "break_even_act safety_act") == expected


def test_outliers_are_counted_by_account_name_with_exclusive_threshold(spark):
    amounts = {"6300": 110, "6310": 90, "6000": "102.5"}
    ledger = make_ledger(
        spark,
        *(make_posting("2024-01-01", *entry) for entry in amounts.items()),
        *(make_plan_posting("2024-01-31", account, 100) for account in amounts),
    )
    measures = "accounts_out accounts_total cells_out cells_total n_areas"
    assert evaluate_single_row(ledger, measures, year=2024) == (0, 7, None, 1, 2)
    low_tolerance_df = monitoring.accounts_out_of_tolerance(
        ledger, grain="year", tolerance=0.02
    )
    assert collect_sorted_rows(low_tolerance_df) == [
        (2022, 0, 7),
        (2023, 0, 7),
        (2024, 1, 7),
    ]


def test_single_cost_owner_is_null_unless_unique(spark):
    owners = [("A", "E1"), ("A", None), ("B", "E1"), ("B", "e1"), ("C", None)]
    cost_centers = [
        (f"K{n}", "name", area, owner) for n, (area, owner) in enumerate(owners)
    ]
    assert collect_sorted_rows(
        monitoring.single_cost_owner(make_df(spark, "cost_centers", cost_centers))
    ) == [
        ("A", 2, 1, "E1"),
        ("B", 2, 2, None),
        ("C", 1, 0, None),
    ]


def test_measures_are_computed_for_null_group_keys(spark):
    ledger = make_ledger(
        spark,
        make_posting("2024-01-01", "4000", 5),
        cost_centers=[("K1", "Counter", "Shop", None)],
    )
    measures = ["rev_act_ytd", "rev_peak", "single_area"]
    result_df = evaluate(ledger, measures, ["cost_owner_id"], "total")
    assert collect_sorted_rows(result_df) == [(None, 5, 5, "Shop")]


def test_top_shortfalls_breaks_ties_by_account_id(spark):
    amounts = {"6310": 30, "6300": 30, "6000": 20, "5400": 20, "4000": 500}
    ledger = make_ledger(
        spark, *(make_posting("2024-01-01", *entry) for entry in amounts.items())
    )
    shortfalls_df = monitoring.top_shortfalls(ledger, top=3)
    assert collect_sorted_rows(
        shortfalls_df, "rank_no", "account_id", "shortfall_share"
    ) == [
        (1, "6300", 0.3),
        (2, "6310", 0.3),
        (3, "5400", 0.2),
    ]


def test_evaluate_supports_custom_measures(steady_sales):
    shop_revenue = CATALOG["rev_act"].pinned("area", "Shop")
    plan_attainment = prior_year(
        year_to_date(formula(relative, shop_revenue, CATALOG["rev_plan"]))
    )
    result_df = evaluate(
        steady_sales, {"attained": plan_attainment, "sales": "rev_act"}, grain="year"
    )
    assert collect_sorted_rows(result_df) == [
        (2023, None, 1200),
        (2024, approx(100 / 110), 600),
    ]


def test_evaluate_rejects_unknown_measure_or_grain(steady_sales):
    with pytest.raises(ValueError, match="no measure profit"):
        evaluate(steady_sales, ["rev_act", "profit"])
    with pytest.raises(ValueError, match="unknown grain 'week'"):
        evaluate(steady_sales, ["rev_act"], grain="week")


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return read_ledger(spark, str(data_root / "sf0.001"))


def test_every_catalog_measure_has_non_null_values(sample):
    account_measures = ["category_share"]
    area_measures = [name for name in CATALOG if name not in account_measures]
    for group_column, measures in (
        ("account_name", account_measures),
        ("area", area_measures),
    ):
        result = evaluate(sample, measures, [group_column], "quarter").toArrow()
        assert [
            name for name in measures if result[name].null_count == len(result)
        ] == []


@pytest.mark.parametrize(
    "operator, members, grain",
    [
        (shares.share_of_category, ["account_category", "account_name"], "month"),
        (shares.share_of_selection, ["product_name"], "month"),
        (shares.lines_to_revenue, ["pl_line"], "year"),
    ],
)
def test_single_pass_shares_match_catalog_measures(sample, operator, members, grain):
    single_pass_df = operator(sample, ["area"], grain)
    measures = [name for name in single_pass_df.columns if name in CATALOG]
    catalog_df = evaluate(
        sample, measures, ["area", *members], grain, {"scenario_id": "Ist"}
    )
    assert_same_rows(single_pass_df, catalog_df.select(*single_pass_df.columns))
