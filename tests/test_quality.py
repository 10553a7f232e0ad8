"""Tests for data quality checks, using synthetic rows with known errors."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal
from statistics import median_low

import pytest

from ledgermill.model import MarginPolicy
from ledgermill.operators.mart import star
from ledgermill.operators.quality import (
    bookkeeping,
    constraints,
    integrity,
    profiling,
    queries,
    verification,
)
from ledgermill.sources.store import Store
from tests.support import (
    COST_CENTERS,
    PRODUCTS,
    make_books,
    make_df,
    sort_rows,
    make_plan_posting,
    make_posting,
    collect_sorted_rows,
    run_sql,
)

POSTING_DATE = "2023-05-05"


def test_length_counts_code_points_and_whitespace_is_not_missing(spark):
    ids = ["\U0001f600" * 4, "é" * 3, "4000 ", " ", "", None]
    accounts = make_df(
        spark, "accounts", [(account_id, "name", "type") for account_id in ids]
    )
    report = constraints.check_columns({"accounts": accounts})
    assert collect_sorted_rows(
        report, "column_name", "row_count", "missing", "too_long", "ok"
    ) == [
        ("account_id", 6, 2, 2, False),
        ("account_name", 6, 0, 0, True),
        ("account_type", 6, 0, 0, True),
    ]
    assert accounts.where(constraints.meets_constraints(accounts)).count() == 2


def test_uniqueness_check_distinguishes_exact_duplicates_from_conflicts(spark):
    duplicate = make_posting(None, None, 1, voucher="again")
    conflicting_postings = [
        make_posting(POSTING_DATE, "4000", amount, voucher="clash")
        for amount in (1, 1, None)
    ]
    unique_postings = [
        make_posting(POSTING_DATE, "4000", 1, voucher=voucher)
        for voucher in ("Again", "again ")
    ]
    journal = make_df(
        spark,
        "journal",
        [duplicate, duplicate, *conflicting_postings, *unique_postings],
    )
    assert collect_sorted_rows(constraints.check_unique({"journal": journal})) == [
        ("journal", "voucher", "again", 2, 1),
        ("journal", "voucher", "clash", 3, 2),
    ]


def test_weights_must_sum_to_one_and_reference_known_sources_and_members(spark):
    weights = [
        ("Shop", "K1", "0.5"),
        ("Shop", "K3", "0.5"),
        ("Office", "K9", 1),
        ("Yard", "K1", 1),
    ]
    centers_df = make_df(spark, "cost_centers", COST_CENTERS)
    budget_areas_df = make_df(spark, "area string", [("Shop",), ("Roof",), ("Roof",)])
    weights_df = make_df(spark, "center_weights", weights)
    assert collect_sorted_rows(
        constraints.check_weights(weights_df, centers_df, centers_df, budget_areas_df)
    ) == [
        ("Office", 1, 1, 1, True, False),
        ("Roof", 0, 0, 0, False, False),
        ("Shop", 2, 1, 0, True, True),
        ("Yard", 1, 1, 0, False, False),
    ]


@pytest.fixture(scope="module")
def faulty_books(spark):
    journal = [
        make_posting(POSTING_DATE, "5000", 100, voucher="partly"),
        make_posting(POSTING_DATE, "6000", 10, voucher="overhead"),
        make_posting(
            "2031-01-02",
            None,
            1,
            voucher="hopeless",
            costcenter_id="k1",
            scenario_id="ist",
        ),
        make_posting(POSTING_DATE, "5000", None, voucher="blank"),
    ]
    weights = [("5000", "P1", "0.7"), ("5000", "gone", "0.4")]
    return make_books(spark, journal, product_weights=weights, products=PRODUCTS[:1])


def test_posting_is_counted_for_each_violated_rule(faulty_books):
    assert collect_sorted_rows(integrity.check_references(faulty_books)) == [
        ("account", None, 1, 1),
        ("amount", None, 1, None),
        ("cost_center", "k1", 1, 1),
        ("date", "2031-01-02", 1, 1),
        ("product", "PRD-900", 2, 11),
        ("product", "gone", 2, 100),
        ("scenario", "ist", 1, 1),
    ]


def test_posting_with_one_valid_allocation_is_not_rejected(faulty_books):
    assert collect_sorted_rows(
        integrity.rejected_postings(faulty_books), "voucher", "broken_rules"
    ) == [
        ("blank", ["amount", "product"]),
        ("hopeless", ["date", "account", "cost_center", "scenario", "product"]),
        ("overhead", ["product"]),
    ]


def test_reconciliation_accounts_for_all_differences(faulty_books):
    assert collect_sorted_rows(integrity.ledger_reconciliation(faulty_books)) == [
        ("Ist", 2023, 110, 0, 10, 50, 70),
        ("ist", 2031, 1, 1, 0, 0, 0),
    ]


def test_foreign_key_check_finds_orphans_after_dimension_row_is_deleted(
    spark, tmp_path
):
    star.load_mart(
        spark,
        make_books(spark, [make_posting(POSTING_DATE, "5000", 4)] * 3),
        str(tmp_path),
    )
    product_table = star.DIMENSION_TABLES["product_key"]
    with Store(spark, str(tmp_path)).publish() as release:
        release.write(
            product_table, release.read(product_table).where("product_id <> 'P2'")
        )
    failed_checks = integrity.check_foreign_keys(release).where("NOT ok")
    assert collect_sorted_rows(failed_checks) == [("product_key", 2, 1, 3, False)]


def test_detects_period_cutoff_errors_and_debit_credit_conflicts(spark):
    books = make_books(
        spark,
        [
            make_posting("2023-12-31", "6000", 5, fiscal_period=13, side="H"),
            make_posting("2023-12-31", "6000", None, fiscal_period=13),
            make_posting(
                "2023-12-31", "6000", 1, fiscal_year=2024, fiscal_period=None, side="h"
            ),
            make_posting(POSTING_DATE, "4000", 7, side="S"),
            make_plan_posting(POSTING_DATE, "4000", 9, side="S", fiscal_period=6),
        ],
    )
    assert collect_sorted_rows(bookkeeping.period_cutoff(books.journal)) == [
        (2023, 12, 2023, 13, 2, 5, 0)
    ]
    assert collect_sorted_rows(
        bookkeeping.side_conflicts(books.journal, books.accounts)
    ) == [
        ("4000", 2023, 1, 1, 7, -14),
        ("6000", 2023, 2, 1, 5, 10),
    ]


def test_voucher_gaps_are_detected_per_series(spark):
    vouchers = [
        "A-1",
        "A-2",
        "A-02",
        "A-4",
        "A-9",
        "A-9",
        "A1-20",
        "7",
        "9",
        "B",
        "B" + "1" * 19,
    ]
    journal = make_df(
        spark,
        "journal",
        [make_posting(POSTING_DATE, "4000", 1, voucher=v) for v in vouchers],
    )
    assert collect_sorted_rows(bookkeeping.voucher_gaps(journal)) == [
        (None, None, None, None, "B"),
        (None, None, None, None, "B" + "1" * 19),
        ("", 8, 8, 1, None),
        ("A-", 3, 3, 1, None),
        ("A-", 5, 8, 4, None),
    ]


def test_voucher_gap_check_ignores_suffixes_and_padding(spark):
    vouchers = ["A-1", "A-2/NACHTRAG", "A-" + "0" * 50 + "3", "A-4\n", "A-6 b"]
    journal = make_df(
        spark,
        "journal",
        [make_posting(POSTING_DATE, "4000", 1, voucher=v) for v in vouchers],
    )
    assert collect_sorted_rows(bookkeeping.voucher_gaps(journal)) == [
        ("A-", 5, 5, 1, None)
    ]


def test_margin_requires_both_credits_and_debits(spark):
    journal = [
        make_posting("2023-01-01", "4000", 200),
        make_posting("2023-02-09", "6000", 150, fiscal_period=1),
        make_plan_posting("2023-01-31", "6000", 999),
        make_posting("2023-01-01", "4000", 999, side="X"),
        make_posting("2023-02-01", "4000", 10),
        make_posting("2023-03-01", "4000", 0),
        make_posting("2023-03-01", "6000", 5),
    ]
    assert collect_sorted_rows(
        verification.journal_margins(make_df(spark, "journal", journal))
    ) == [
        (2023, 1, 200, 150, 0.25),
        (2023, 2, 10, None, None),
        (2023, 3, 0, 5, None),
    ]


def test_quantiles_preserve_decimal_precision_for_large_amounts(spark):
    amounts = {
        "4000": "1234567890123456.78",
        "5000": "9999999999999999.99",
        "6000": "-0.01",
    }
    books = make_books(
        spark, [make_posting(POSTING_DATE, *entry) for entry in amounts.items()]
    )
    expected = [
        (account, 1, *[Decimal(amount)] * 3) for account, amount in amounts.items()
    ]
    assert (
        collect_sorted_rows(profiling.amount_quantiles(books.journal, books.accounts))
        == expected
    )


def test_outlier_postings_match_exact_median_reference(spark):
    rng = random.Random(7)
    groups = {
        f"K{n}": [
            Decimal(int(rng.lognormvariate(n % 9 + 1, 2)) + 1) / 100
            for _ in range(9 + n)
        ]
        for n in range(40)
    }
    groups["close"] = [Decimal(100_000 + n) / 100 for n in range(50)] + [
        Decimal("20005.01")
    ] * 2
    groups["edge"] = [Decimal(1)] * 11 + [Decimal(20), Decimal("20.01")]
    journal = [
        make_posting(POSTING_DATE, "1", x, costcenter_id=c)
        for c in groups
        for x in groups[c]
    ]
    journal += [
        make_posting(POSTING_DATE, "1", x, costcenter_id="edge") for x in (0, -1, None)
    ] * 9
    expected = [
        (center, amount, median_low(amounts), len(amounts))
        for center, amounts in groups.items()
        for amount in amounts
        if len(amounts) >= 12 and amount > 20 * median_low(amounts)
    ]
    outliers_df = bookkeeping.unusual_postings(make_df(spark, "journal", journal))
    assert {"close", "edge"} < {center for center, *_ in expected}
    columns = ("costcenter_id", "amount", "median_amount", "group_rows")
    assert collect_sorted_rows(outliers_df, *columns) == sort_rows(expected)


def test_verification_reports_every_failure(spark):
    journal = make_df(
        spark,
        "journal",
        [
            make_posting(POSTING_DATE, "4000", 100),
            make_posting(POSTING_DATE, "6000", 99),
        ],
    )
    policy = MarginPolicy(targets={(2023, 5): 0.01, (2023, 6): 0.01})
    control_totals = {
        "rows": (2, 0),
        "revenue_Ist_2023": ("100.01", "0.005"),
        "ebit_Ist_2023": (2, "0.005"),
        "ebit_Plan_2023": (0, "0.005"),
    }
    expectations = verification.build_expectations(
        spark, control_totals | verification.margin_expectations(policy)
    )
    assert collect_sorted_rows(
        verification.verify_journal(journal, expectations, policy)
    ) == [
        ("below_floor", 1, 0, False),
        ("ebit_Ist_2023", 1, 2, False),
        ("ebit_Plan_2023", 0, 0, True),
        ("margin_2023_5", 0.01, 0.01, True),
        ("margin_2023_6", None, 0.01, False),
        ("not_positive", 0, 0, True),
        ("revenue_Ist_2023", 100, 100.01, False),
        ("rows", 2, 2, True),
    ]


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_root):
    data_dir = data_root / "sf0.1"
    actuals_sql = """SELECT account_id, amount FROM journal SEMI JOIN accounts USING (account_id)
        WHERE scenario_id = 'Ist' AND amount IS NOT NULL ORDER BY amount"""
    amounts_by_account = defaultdict(list)
    for account_id, amount in zip(*run_sql(data_dir, actuals_sql).to_pydict().values()):
        amounts_by_account[account_id].append(amount)
    estimates = queries.approx_amount_quantiles(spark, str(data_dir)).collect()
    assert {row.account_id: row.postings for row in estimates} == {
        account_id: len(amounts) for account_id, amounts in amounts_by_account.items()
    }
    for row in estimates:
        amounts, tolerance = (
            amounts_by_account[row.account_id],
            0.002 * row.postings + 1,
        )
        for name, quantile in profiling.QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * row.postings <= max_rank + tolerance
            )


def test_approx_distinct_counts_are_within_five_percent(spark, data_root):
    data_dir = data_root / "sf0.1"
    counts_sql = """SELECT y, coalesce(m, 0), count(*), count(DISTINCT voucher),
        count(DISTINCT costcenter_id), count(DISTINCT account_id || '/' || costcenter_id)
        FROM (SELECT *, year(posting_date) AS y, month(posting_date) AS m FROM journal)
        WHERE y IS NOT NULL GROUP BY y, ROLLUP (m) ORDER BY ALL"""
    exact_counts = zip(*run_sql(data_dir, counts_sql).to_pydict().values())
    estimates = collect_sorted_rows(
        queries.approx_journal_profile(spark, str(data_dir))
    )
    for estimate, expected in zip(estimates, exact_counts, strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_journal_profile_counts_empty_strings_but_not_nulls(spark):
    journal = [
        make_posting(POSTING_DATE, "ab", 1, costcenter_id="", voucher=""),
        make_posting(POSTING_DATE, "a", 1, costcenter_id="b"),
        make_posting("2023-06-01", "a", 1, costcenter_id=None),
        make_posting(None, "a", 1),
    ]
    assert collect_sorted_rows(
        profiling.journal_profile(make_df(spark, "journal", journal))
    ) == [
        (2023, 0, 3, 2, 2, 2),
        (2023, 5, 2, 2, 2, 2),
        (2023, 6, 1, 1, 0, 0),
    ]
