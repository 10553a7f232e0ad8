"""Tests for budgeting, what-if scenarios, reciprocal allocation and matrix balancing."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from ledgermill.model import Assumptions, MarginPolicy
from ledgermill.operators.planning import (
    balancing,
    budget,
    flows,
    queries,
    settlement,
    vouchers,
    what_if,
)
from ledgermill.operators.quality import verification
from ledgermill.registry import load_sql_statements
from ledgermill.sources.schemas import BUDGET_TABLES
from ledgermill.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_books,
    make_df,
    make_ledger,
    make_plan_posting,
    make_posting,
    collect_sorted_rows,
    run_sql,
)

# Sample retailer budget: monthly base amounts (in thousands of euros) and cost centre weights by
# area, and monthly seasonality factors by profile.
RETAILER_BASES = {
    "Marketing": {
        4000: 960,
        4100: 660,
        4200: 500,
        4300: 210,
        4400: 170,
        6010: 46,
        6300: 48,
    },
    "Einkauf": {5000: 1820, 6000: 40},
    "Logistik": {5100: 90, 6500: 20},
    "Service": {5300: 57, 6020: 34},
    "Verwaltung": {
        5200: 55,
        6030: 36,
        6100: 40,
        6200: 8,
        6400: 12,
        6600: 8,
        6700: 6,
        6800: 5,
    },
}
RETAILER_WEIGHTS = {
    "Marketing": {200: 0.50, 210: 0.30, 220: 0.20},
    "Einkauf": {100: 0.75, 110: 0.25},
    "Logistik": {400: 0.45, 410: 0.35, 420: 0.20},
    "Service": {300: 0.65, 310: 0.35},
    "Verwaltung": {500: 0.30, 600: 0.25, 700: 0.20, 900: 0.25},
}
RETAILER_SEASONALITY = {
    "revenue": (0.88, 0.82, 0.90, 0.90, 0.95, 0.92, 0.88, 0.92, 1.00, 1.08, 1.48, 1.27),
    "cost": (0.95, 0.93, 0.95, 0.96, 0.98, 0.97, 0.95, 0.98, 1.02, 1.08, 1.20, 1.03),
    "flat": (1.00,) * 12,
}
# Expected plan revenue and EBIT for the retailer, calculated with floating-point arithmetic.
RETAILER_TOTALS = {
    2022: ("30000000.00", "2100000.00"),
    2023: ("32100000.00", "2246999.99"),
    2024: ("34500000.00", "2415000.00"),
}


def test_retailer_plan_matches_control_totals_within_one_cent(spark):
    bases = [
        (str(account), area, base * 1000, "Plan")
        for area, accounts in RETAILER_BASES.items()
        for account, base in accounts.items()
    ]
    weights = [
        (area, f"KST-{center}", weight)
        for area, centers in RETAILER_WEIGHTS.items()
        for center, weight in centers.items()
    ]
    seasonality = [
        (profile, month, factor)
        for profile, factors in RETAILER_SEASONALITY.items()
        for month, factor in enumerate(factors, 1)
    ]
    journal = vouchers.plan_journal(
        make_df(spark, "plan_drivers", bases),
        make_df(spark, "plan_seasons", seasonality),
        make_df(spark, "center_weights", weights),
    )
    control_totals = {
        "rows": (2412, 0),
        "accounts": (21, 0),
        "cost_centers": (14, 0),
        "months": (36, 0),
    }
    for year, (revenue, ebit) in RETAILER_TOTALS.items():
        control_totals |= {
            f"revenue_Plan_{year}": (revenue, 0),
            f"ebit_Plan_{year}": (ebit, "0.01"),
        }
    expectations = verification.build_expectations(spark, control_totals)
    checks = verification.verify_journal(journal, expectations, MarginPolicy())
    assert collect_sorted_rows(checks, "ok") == [(True,)] * 10
    first_voucher = journal.where("voucher = 'BLG-2022-00001'")
    assert collect_sorted_rows(
        first_voucher, "posting_date", "account_id", "costcenter_id", "amount", "side"
    ) == [(date(2022, 1, 31), "4000", "KST-200", 422400, "H")]


def test_expand_budget_rounds_half_even_and_skips_months_without_factor(spark):
    bases = [("6200", "A", "0.05", ""), ("6200", "B", "0.07", ""), ("6300", "A", 1, "")]
    seasonality = make_df(spark, "plan_seasons", [("flat", 2, "0.5"), ("flat", 13, 1)])
    assumptions = Assumptions(year_factors={2028: 1})
    expanded_df = budget.expand_budget(
        make_df(spark, "plan_drivers", bases), seasonality, assumptions
    )
    assert collect_sorted_rows(expanded_df, "area", "posting_date", "amount") == [
        ("A", date(2028, 2, 29), Decimal("0.02")),
        ("B", date(2028, 2, 29), Decimal("0.04")),
    ]


def test_voucher_numbers_are_consecutive_when_profile_lacks_month(spark):
    bases = [(account, "A", 1, "") for account in ("6300", "6200", "4000")]
    journal = vouchers.plan_journal(
        make_df(spark, "plan_drivers", bases),
        make_df(
            spark, "plan_seasons", [("revenue", 1, 1), ("cost", 1, 1), ("flat", 2, 1)]
        ),
        make_df(spark, "center_weights", [("A", "K2", 1), ("A", "K1", 1)]),
    )
    lines = [(1, "4000"), (1, "6300"), (2, "6200")]
    lines = [(*line, center) for line in lines for center in ("K1", "K2")]
    expected = [
        (f"BLG-{year}-0000{number}", *line)
        for year in (2022, 2023, 2024)
        for number, line in enumerate(lines, 1)
    ]
    assert (
        collect_sorted_rows(
            journal, "voucher", "fiscal_period", "account_id", "costcenter_id"
        )
        == expected
    )


def test_month_end_journal_orders_plan_first_and_restarts_numbering_each_year(spark):
    books = make_books(
        spark,
        [
            make_posting("2023-03-02", "4000", 5),
            make_posting("2023-03-09", "4000", 2),
            make_plan_posting("2023-03-31", "4000", 8),
            make_posting("2023-02-27", "6000", 1),
            make_posting("2024-02-01", "4000", 3),
            make_posting("2024-01-01", "9999", 4),
        ],
    )
    journal = vouchers.month_end_journal(
        books.journal, books.accounts, books.cost_centers
    )
    columns = ("voucher", "day(posting_date)", "scenario_id", "amount", "posting_text")
    assert collect_sorted_rows(journal, *columns) == [
        ("BLG-2023-00001", 28, "Ist", 1, "Wages Februar 2023"),
        ("BLG-2023-00002", 31, "Plan", 8, "Tea sales Maerz 2023"),
        ("BLG-2023-00003", 31, "Ist", 7, "Tea sales Maerz 2023"),
        ("BLG-2024-00001", 29, "Ist", 3, "Tea sales Februar 2024"),
    ]


def test_rounding_remainders_are_not_redistributed(spark):
    amounts = make_df(
        spark, "area string, amount decimal(18,2)", [("A", "0.05"), ("B", 1)]
    )
    weights = make_df(spark, "center_weights", [("A", "K1", "0.5"), ("A", "K2", "0.5")])
    allocations = collect_sorted_rows(budget.allocate_to_cost_centers(amounts, weights))
    assert allocations == [("A", "K1", Decimal("0.02")), ("A", "K2", Decimal("0.02"))]


def test_joining_cost_centers_before_month_expansion_gives_same_allocations(
    spark, data_root
):
    *inputs, weights = (
        read_table(spark, str(data_root / "sf0.001"), t) for t in BUDGET_TABLES
    )
    expanded_first_df = budget.allocate_to_cost_centers(
        budget.expand_budget(*inputs), weights
    )
    joined_first_df = budget.budget_per_cost_center(*inputs, weights)
    assert_same_rows(
        joined_first_df.select(expanded_first_df.columns), expanded_first_df
    )


def test_margin_floor_increases_only_actual_credits_in_low_margin_periods(spark):
    amounts = {"4000": 60, "4100": 40, "6000": 147}
    low_margin_postings = [
        make_posting("2023-01-01", *entry) for entry in amounts.items()
    ]
    unaffected_postings = [
        make_posting("2023-01-01", "4000", None),
        make_posting("2023-01-01", "4000", 5, fiscal_period=None),
        make_plan_posting("2023-01-31", "4000", 1),
        make_posting("2023-02-01", "4000", 100),
        make_posting("2023-02-01", "6000", 98),
        make_posting("2023-03-01", "4000", -3),
        make_posting("2023-03-01", "6000", 50),
    ]
    adjusted_df = what_if.margin_floor(
        make_df(spark, "journal", low_margin_postings + unaffected_postings),
        0.02,
        into="new",
    )
    pairs = collect_sorted_rows(adjusted_df, "amount", "new")
    assert len(pairs) == 10
    assert [pair for pair in pairs if pair[0] != pair[1]] == [(40, 60), (60, 90)]


def test_target_margin_can_scale_revenue_down(spark):
    days = ("2023-01-01", "2023-02-01")
    journal = [
        make_posting(day, *entry)
        for day in days
        for entry in (("4000", 200), ("6000", 90))
    ]
    adjusted_df = what_if.target_margin(
        make_df(spark, "journal", journal), {(2023, 1): 0.1}
    )
    assert collect_sorted_rows(adjusted_df, "fiscal_period", "amount") == [
        (1, 90),
        (1, 100),
        (2, 90),
        (2, 200),
    ]
    assert collect_sorted_rows(
        what_if.target_margin(adjusted_df, {})
    ) == collect_sorted_rows(adjusted_df)
    with pytest.raises(ValueError, match="100%"):
        what_if.target_margin(adjusted_df, {(2023, 1): 1})


def allocate_area_costs(spark, costs, weights):
    """Return settled OpEx by area, giving each area one cost centre with the same name."""
    areas = sorted({*costs, *(area for area, _, _ in weights)})
    ledger = make_ledger(
        spark,
        *(
            make_posting("2023-01-01", "6000", cost, costcenter_id=area)
            for area, cost in costs.items()
        ),
        cost_centers=[(area, area, area, None) for area in areas],
    )
    result = settlement.reciprocal_area_allocation(
        ledger, make_df(spark, "center_weights", weights)
    )
    return dict(
        collect_sorted_rows(result.where("year = 2023"), "area", "settled_opex")
    )


def solve(costs, weights):
    """Solve the reciprocal allocation as a dense linear system. All costs must eventually settle."""
    areas = sorted(costs)
    shares = np.zeros((len(areas), len(areas)))
    for area, center, weight in weights:
        shares[areas.index(area), areas.index(center)] = float(weight)
    shares /= shares.sum(axis=1, keepdims=True)
    retained_shares = np.diag(shares)
    coefficients = np.eye(len(areas)) - (shares - np.diag(retained_shares)).T
    return dict(
        zip(
            areas,
            np.linalg.solve(coefficients, [costs[area] for area in areas])
            * retained_shares,
        )
    )


def test_costs_settle_in_cycles_with_retention_but_not_in_closed_cycles(spark):
    costs = {"a": 100, "closed1": 7, "closed2": 9, "dead": 5, "split": 40}
    weights = [
        ("a", "b", 1),
        ("b", "c", "0.5"),
        ("c", "a", "0.9999"),
        ("c", "c", "0.0001"),
        ("closed1", "closed2", 1),
        ("closed1", "closed1", 0),
        ("closed2", "closed1", 1),
        ("split", "split", "0.2"),
        ("split", "dead", "0.1"),
        ("split", "closed1", "0.1"),
        ("split", "unknown", "0.6"),
    ]
    settled_costs = allocate_area_costs(spark, costs, weights)
    assert settled_costs == approx(
        {**dict.fromkeys(settled_costs, 0), "c": 100, "split": 20}, rel=1e-9
    )


def test_hub_network_settles_without_pairwise_edges(spark):
    rng = random.Random(3)
    areas = [f"area{n:03d}" for n in range(150)]
    costs = {area: rng.randint(1, 999) for area in ["hub", *areas]}
    weights = [("hub", area, rng.randint(1, 99) / 100) for area in areas]
    weights += [(area, "hub", rng.randint(1, 20) / 1000) for area in areas]
    weights += [(area, area, 1) for area in areas]
    assert allocate_area_costs(spark, costs, weights) == approx(
        solve(costs, weights), rel=1e-9
    )


def test_low_retention_hub_network_converges_with_doubling_only(spark, monkeypatch):
    monkeypatch.delattr(flows, "solve")
    rng, hubs = random.Random(4), ["hub1", "hub2"]
    areas = [f"area{n:03d}" for n in range(80)]
    costs = {area: rng.randint(-99, 999) for area in [*hubs, *areas]}
    weights = [(hub, area, rng.randint(1, 99) / 100) for hub in hubs for area in areas]
    weights += [(area, rng.choice(hubs), 1) for area in areas]
    weights += [(area, areas[n ^ 1], "0.5") for n, area in enumerate(areas)]
    weights += [(area, area, "0.05") for area in areas]
    assert allocate_area_costs(spark, costs, weights) == approx(
        solve(costs, weights), rel=1e-9
    )


def test_fully_connected_network_matches_linear_solution(spark):
    costs = {f"area{n:02d}": n * n for n in range(flows.HUB_ROUTES + 4)}
    weights = [
        (area, target, 1 if area == target else "0.0002")
        for area in costs
        for target in costs
    ]
    assert allocate_area_costs(spark, costs, weights) == approx(
        solve(costs, weights), rel=1e-9
    )


@pytest.mark.parametrize("even", [True, False])
def test_dense_low_retention_networks_converge_in_few_iterations(
    spark, monkeypatch, even
):
    """Each area retains about 1/40 or 1/10,000 of its cost, and one also feeds a closed cycle."""
    calls, rng = [], random.Random(5)
    original_sent = flows._sent
    monkeypatch.setattr(
        flows, "_sent", lambda *tables: calls.append(1) or original_sent(*tables)
    )
    costs = {f"area{n:02d}": rng.randint(1, 999) for n in range(40)}
    weights = [
        (
            area,
            target,
            (
                "0.025"
                if even
                else "0.0001" if area == target else rng.randint(1, 500) / 10_000
            ),
        )
        for area in costs
        for target in costs
    ]
    cycle_weights = [("area00", "in", "0.0001"), ("in", "out", 1), ("out", "in", 1)]
    sink_weights = [cycle_weights[0], ("in", "in", 1)]
    expected = solve(costs | {"in": 0}, weights + sink_weights) | {"in": 0, "out": 0}
    assert allocate_area_costs(spark, costs, weights + cycle_weights) == approx(
        expected, rel=1e-9
    )
    assert len(calls) < 25


def test_settled_cost_is_zero_without_weights(spark):
    assert allocate_area_costs(spark, {"a": 1}, []) == {"a": 0}


def test_reciprocal_allocation_matches_iterative_reference_on_sample_data(
    spark, data_root
):
    data_dir = data_root / "sf0.01"
    charges = """SELECT w.area, costcenter_id, c.area AS to_area,
            weight / sum(weight) OVER (PARTITION BY w.area) AS share
        FROM center_weights AS w JOIN cost_centers AS c USING (costcenter_id) WHERE weight > 0"""
    opex_sql = f"""SELECT costcenter_id, area, year, sum(raw_amount)::DOUBLE AS amount
        FROM ({load_sql_statements()["signed_ledger"]})
        WHERE scenario_id = 'Ist' AND pl_line = 'OpEx' GROUP BY ALL"""
    charges, cost_pools = (
        run_sql(data_dir, statement).to_pandas() for statement in (charges, opex_sql)
    )
    key_columns = ["costcenter_id", "year"]
    settled_parts = []
    own_opex = cost_pools.set_index(key_columns).amount
    for _ in range(200):
        allocations = (
            cost_pools.groupby(["area", "year"], as_index=False)
            .amount.sum()
            .merge(charges)
        )
        allocations["amount"] *= allocations.share
        settled_parts.append(allocations[allocations.area == allocations.to_area])
        cost_pools = allocations.assign(area=allocations.to_area)[
            allocations.area != allocations.to_area
        ]
    expected = {
        "own_opex": own_opex,
        "settled_opex": pd.concat(settled_parts).groupby(key_columns).amount.sum(),
    }

    result = (
        queries.reciprocal_area_allocation(spark, str(data_dir))
        .toPandas()
        .set_index(key_columns)
    )
    assert len(result) == 3 * len(run_sql(data_dir, "FROM cost_centers"))
    for name, amounts in expected.items():
        expected_amounts = amounts.reindex(result.index, fill_value=0)
        np.testing.assert_allclose(
            result[name].astype(float), expected_amounts, rtol=1e-10
        )


def test_balancing_matches_iterative_proportional_fitting_on_sample_data(
    spark, data_root
):
    data_dir = data_root / "sf0.01"
    key_columns = ["account_id", "costcenter_id"]
    pairs = f"""SELECT account_id, costcenter_id,
            sum(raw_amount) FILTER (scenario_id = 'Ist' AND year = 2023)::DOUBLE AS fitted,
            sum(raw_amount) FILTER (scenario_id = 'Plan' AND year = 2024)::DOUBLE AS plan
        FROM ({load_sql_statements()["signed_ledger"]}) WHERE pl_line = 'OpEx'
        GROUP BY ALL HAVING fitted > 0 AND plan > 0 ORDER BY ALL"""
    pairs = run_sql(data_dir, pairs).to_pandas()
    for key in key_columns * 1000:
        totals = pairs.groupby(key)[["plan", "fitted"]].transform("sum")
        pairs["fitted"] *= totals.plan / totals.fitted
    result = (
        queries.balance_plan_matrix(spark, str(data_dir))
        .orderBy(key_columns)
        .toPandas()
    )
    assert result[key_columns].equals(pairs[key_columns])
    np.testing.assert_allclose(result.balanced_plan, pairs.fitted, rtol=1e-8)


ACCOUNT_CENTER_SCHEMA = "account_id string, costcenter_id string, prior_act decimal(28,6), current_plan decimal(28,6)"


def test_balancing_matches_iterative_proportional_fitting(spark):
    rng = np.random.default_rng(5)
    mask = np.zeros((8, 40), dtype=bool)
    mask[:5, :30], mask[5:7, 30:39], mask[7, 39] = rng.random((5, 30)) < 0.7, True, True
    mask[0, :30] = True
    prior, plan = (rng.integers(1, 1000, mask.shape) * mask for _ in range(2))
    expected = prior.astype(float)
    for _ in range(2000):
        expected *= (plan.sum(axis=1) / expected.sum(axis=1))[:, None]
        expected *= plan.sum(axis=0) / expected.sum(axis=0)
    cells = [
        (f"{a}", f"{c:02d}", prior[a, c], plan[a, c]) for a, c in np.argwhere(mask)
    ]
    balanced_rows = collect_sorted_rows(
        balancing.balance(make_df(spark, ACCOUNT_CENTER_SCHEMA, cells))
    )
    assert [row[-1] for row in balanced_rows] == approx(expected[mask], rel=1e-8)


def test_balancing_converges_when_prior_actuals_are_far_from_plan(spark):
    cells = [
        ("a", "only a", 1_000_000, 1_000_000),
        ("b", "only b", 1_000_000, 2_000_000),
        ("a", "shared", "0.01", 900),
        ("b", "shared", 50_000, 100),
    ]
    balanced_rows = collect_sorted_rows(
        balancing.balance(make_df(spark, ACCOUNT_CENTER_SCHEMA, cells))
    )
    assert [row[-1] for row in balanced_rows] == approx(
        [float(row[-2]) for row in balanced_rows], rel=1e-6
    )


def test_balancing_scales_to_large_chart_of_accounts(spark):
    pairs = spark.range(240_000).selectExpr(
        "string(id div 2) AS account_id",
        "string(id % 7) AS costcenter_id",
        "CAST(1 + id % 5 AS decimal(28,6)) AS prior_act",
        "CAST(1 + id % 3 AS decimal(28,6)) AS current_plan",
    )
    balanced_pdf = balancing.balance(pairs).toPandas().astype({"current_plan": float})
    for key in ("account_id", "costcenter_id"):
        totals = balanced_pdf.groupby(key)[["balanced_plan", "current_plan"]].sum()
        np.testing.assert_allclose(
            totals.balanced_plan, totals.current_plan, rtol=1e-10
        )
