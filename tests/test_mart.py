"""Tests for dimensions, product allocation, the fact table and the ledger, using handwritten rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from ledgermill.model import (
    STANDARD_CHART,
    AccountRange,
    AccountRule,
    Calendar,
    ConstraintViolation,
    Rules,
)
from ledgermill.operators.mart import allocation, coverage, dimensions, star
from ledgermill.operators.mart.ledger import JournalLedger
from ledgermill.operators.selection import Not
from tests.support import (
    COST_CENTERS,
    PRODUCT_WEIGHTS,
    assert_same_rows,
    make_books,
    make_df,
    make_ledger,
    make_plan_posting,
    make_posting,
    collect_sorted_rows,
    setting,
)

JOURNAL = [
    make_plan_posting("2023-01-31", "4000", 90),
    make_posting("2023-01-31", "4000", 100),
    make_posting("2023-01-31", "4000", 100),
    make_posting("2022-12-01", "5000", 40, costcenter_id="K2"),
    make_posting("2024-02-29", "6000", 7, costcenter_id="K3"),
]


def test_dim_account_classifies_by_id_only(spark):
    ids = ["7000", "6040", "6030", "5999", "4000", "0400", " 4000"]
    accounts_df = make_df(
        spark, "accounts", [(account_id, "name", "Erlös") for account_id in ids]
    )
    dim_df = dimensions.dim_account(accounts_df)
    assert collect_sorted_rows(
        dim_df, "account_key", "account_id", "account_category", "pl_line", "sign"
    ) == [
        (1, " 4000", "Sachkosten", "OpEx", -1),
        (2, "0400", "Sachkosten", "OpEx", -1),
        (3, "4000", "Erlöse", "Umsatz", 1),
        (4, "5999", "COGS", "COGS", -1),
        (5, "6030", "Personalkosten", "OpEx", -1),
        (6, "6040", "Sachkosten", "OpEx", -1),
        (7, "7000", "Sachkosten", "OpEx", -1),
    ]


def test_dim_costcenter_rejects_duplicate_ids(spark):
    cost_centers_df = make_df(
        spark, "cost_centers", [*COST_CENTERS, ("K2", "Other", "Shop", None)]
    )
    with pytest.raises(ConstraintViolation, match="costcenter_id 'K2' occurs 2 times"):
        dimensions.dim_costcenter(cost_centers_df)


def test_rejects_duplicate_weights_to_prevent_double_counting(spark, tmp_path):
    books = make_books(
        spark, JOURNAL, product_weights=[*PRODUCT_WEIGHTS, PRODUCT_WEIGHTS[0]]
    )
    with pytest.raises(
        ConstraintViolation, match="'4000' with product_id 'P1' occurs 2 times"
    ):
        star.load_mart(spark, books, str(tmp_path))


def test_surrogate_keys_follow_id_order_without_broadcast(spark, no_broadcast):
    ids = ["b", "Z", "\U0001f600", "￮", "a", "10", "9"]
    cost_centers_df = make_df(
        spark, "cost_centers", [(center_id, "name", "area", None) for center_id in ids]
    )
    rows = collect_sorted_rows(
        dimensions.dim_costcenter(cost_centers_df), "costcenter_key", "costcenter_id"
    )
    assert rows == list(enumerate(sorted(ids), 1))


def test_dim_date_uses_iso_weeks_and_calendar_years(spark):
    days = {
        row.date_key: row for row in dimensions.dim_date(spark, Calendar()).collect()
    }
    assert len(days) == 1096
    first, last = days[20220101], days[20241231]
    assert (first.year, first.week, first.weekday_name) == (2022, 52, "Samstag")
    assert (last.year, last.week, last.quarter_name) == (2024, 1, "Q4")
    assert first.is_weekend and not last.is_weekend
    assert (days[20230301].month_short, days[20230301].year_month) == ("Mär", "2023-03")


def test_allocated_amounts_are_exact_and_sum_to_posting_amount(spark):
    weights = [
        ("5000", f"P{n}", w)
        for n, w in enumerate(["0.44", "0.29", "0.17", "0.04", "0.06"])
    ]
    allocated_df = allocation.allocate_to_products(
        make_df(spark, "journal", [make_posting("2023-01-01", "5000", "100.01")]),
        make_df(spark, "product_weights", weights),
    )
    amounts = [
        amount
        for _, amount in collect_sorted_rows(allocated_df, "product_id", "amount")
    ]
    assert amounts == [
        Decimal(x) for x in "44.0044 29.0029 17.0017 4.0004 6.0006".split()
    ]
    assert sum(amounts) == Decimal("100.01")


def test_allocates_unmapped_and_null_accounts_to_overhead(spark):
    journal = [
        make_posting(None, None, None),
        make_posting(None, "6000", 5),
        make_posting(None, "4000", 9),
    ]
    overhead_df = allocation.unmapped_to_overhead(
        make_df(spark, "journal", journal),
        make_df(spark, "product_weights", PRODUCT_WEIGHTS),
    )
    assert collect_sorted_rows(
        overhead_df, "account_id", "product_id", "cost_type_id", "weight", "amount"
    ) == [
        (None, "PRD-900", "fix", 1, None),
        ("6000", "PRD-900", "fix", 1, 5),
    ]


def test_allocation_raises_on_decimal_overflow(spark):
    books = make_books(spark, [make_posting("2023-01-01", "4000", 10**12)])
    with pytest.raises(PySparkException, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        allocation.allocate_with_fallback(
            books.journal, books.product_weights
        ).collect()
    with setting(spark, "spark.sql.ansi.enabled", "false"):
        with pytest.raises(PySparkException, match="is no decimal"):
            JournalLedger(books).rows().collect()


def test_ledger_derives_sign_from_account_and_month_from_date(spark):
    ledger = make_ledger(
        spark,
        make_posting("2023-01-05", "4000", 10, side="S", fiscal_period=13),
        make_posting("2023-02-05", "6000", 3, side="H", fiscal_year=None),
    )
    ledger_df = ledger.rows(["month", "raw_amount", "signed_amount"])
    assert collect_sorted_rows(ledger_df) == [(1, 10, 10), (2, 3, -3)]


def test_ledger_includes_only_postings_with_exact_key_matches(spark):
    ledger = make_ledger(
        spark,
        make_posting("2022-01-01", "4000", 0),
        make_posting("2024-12-31", "4000", -1),
        make_posting("2021-12-31", "4000", 2),
        make_posting("2025-01-01", "4000", 3),
        make_posting(None, "4000", 4),
        make_posting("2023-01-01", "4000", None),
        make_posting("2023-01-01", "4000 ", 5),
        make_posting("2023-01-01", "4000", 6, costcenter_id="k1"),
        make_posting("2023-01-01", "4000", 7, scenario_id="ist"),
        make_posting("2023-01-01", "4100", 8),
        product_weights=[("4000", "P1", 1), ("4100", "unknown", 1)],
    )
    assert collect_sorted_rows(ledger.rows(["raw_amount"])) == [(-1,), (0,)]


def test_totals_without_product_allocation_match_row_level_sums(spark):
    weights = [
        ("5000", "P1", "0.7"),
        ("5000", "P2", "0.3333"),
        ("5000", "P3", 0),
        ("5000", "?", 1),
    ]
    ledger = make_ledger(
        spark, make_posting("2023-01-01", "5000", "0.07"), product_weights=weights
    )
    expected = [("COGS", Decimal("0.072331"), Decimal("-0.072331"), 3)]
    assert collect_sorted_rows(ledger.totals(["pl_line"])) == expected
    agg_exprs = ("max(pl_line)", "sum(raw_amount)", "sum(signed_amount)", "count(*)")
    assert collect_sorted_rows(ledger.rows(), *agg_exprs) == expected


def test_unknown_attribute_error_includes_name(spark):
    with pytest.raises(ValueError, match="no attribute region"):
        make_ledger(spark).totals(["region"])


@pytest.fixture(scope="module")
def mart(spark, tmp_path_factory):
    return star.load_mart(
        spark, make_books(spark, JOURNAL), str(tmp_path_factory.mktemp("mart"))
    )


def test_fact_keys_are_ordered_by_date_with_actuals_first(mart):
    columns = (
        "journal_key date_key product_key scenario_key cost_type_key amount".split()
    )
    assert collect_sorted_rows(mart.read(star.FACT_TABLE), *columns) == [
        (1, 20221201, 1, 2, 1, 30),
        (2, 20221201, 2, 2, 1, 10),
        (3, 20230131, 1, 2, 1, 100),
        (4, 20230131, 1, 2, 1, 100),
        (5, 20230131, 1, 1, 1, 90),
        (6, 20240229, 4, 2, 2, 7),
    ]


@pytest.mark.parametrize(
    "where",
    [
        {},
        {"year": 2023, "scenario_label": "Budget"},
        {"area": "Shop", "product_name": Not("Tea")},
    ],
)
def test_mart_ledger_matches_journal_ledger(spark, mart, where):
    mart_ledger = star.read_mart_ledger(mart)
    journal_ledger = make_ledger(spark, *JOURNAL)
    assert_same_rows(mart_ledger.rows(where=where), journal_ledger.rows(where=where))
    group_by = ["quarter", "cost_type_label"]
    assert_same_rows(
        mart_ledger.totals(group_by, where), journal_ledger.totals(group_by, where)
    )


def test_ledger_can_be_queried_as_sql_view(spark, mart):
    star.read_mart_ledger(mart).create_view("books")
    costs_df = spark.sql(
        "SELECT full_date, signed_amount FROM books WHERE area = 'Office'"
    )
    assert collect_sorted_rows(costs_df) == [(date(2024, 2, 29), -7)]


def test_ledgers_apply_custom_rules(spark, tmp_path):
    grants_rule = AccountRule(
        AccountRange(ids=("6000",)), "Zuschüsse", 0, "Umsatz", 1, +1
    )
    rules = Rules(Calendar(2024, 2025), (grants_rule, *STANDARD_CHART), "P3", "CHF")
    books = make_books(spark, JOURNAL)
    mart_ledger = star.read_mart_ledger(
        star.load_mart(spark, books, str(tmp_path), rules)
    )
    columns = ["account_category", "product_id", "currency", "signed_amount"]
    for ledger in (mart_ledger, JournalLedger(books, rules)):
        assert ledger.calendar == rules.calendar
        assert collect_sorted_rows(ledger.rows(columns)) == [
            ("Zuschüsse", "P3", "CHF", 7)
        ]


def test_period_grid_includes_cost_centers_and_months_without_postings(spark):
    grid_df = coverage.period_grid(
        make_ledger(spark, make_posting("2022-12-01", "5000", 40))
    )
    rows = collect_sorted_rows(grid_df, "ledger_rows", "ebit_act", "ebit_plan")
    assert rows == [(0, None, None)] * (3 * 36 - 1) + [(2, -40, None)]


def test_all_cube_levels_sum_to_same_total(spark):
    cube_df = coverage.drilldown_cube(make_ledger(spark, *JOURNAL))
    totals = {}
    for *keys, actual in collect_sorted_rows(cube_df, *cube_df.columns[:8]):
        level = tuple(key is None for key in keys)
        totals[level] = totals.get(level, 0) + actual
    assert list(totals.values()) == [153] * 27
