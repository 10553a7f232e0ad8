"""Test model fitting on synthetic series and predictions against held-out actuals."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F
from pytest import approx

from ledgermill.operators.estimation import calibration, forecast, queries, suggestion
from ledgermill.operators.mart.ledger import JournalLedger
from ledgermill.sources.tables import read_books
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

MONTHS = range(1, 13)


def day(year, month):
    return f"{year}-{month:02d}-10"


def test_seasonal_index_uses_only_complete_positive_years(spark):
    complete_year = [make_posting(day(2022, month), "6000", month) for month in MONTHS]
    year_with_zero_month = [
        make_posting(day(2023, month), "6000", month - 1) for month in MONTHS
    ]
    ledger = make_ledger(
        spark,
        *complete_year,
        *year_with_zero_month,
        make_posting(day(2024, 1), "6000", 500),
    )
    index = collect_sorted_rows(
        calibration.seasonal_index(ledger), "month_no", "years_used", "factor"
    )
    assert index == [(month, 1, approx(12 * month / 78)) for month in MONTHS]
    assert collect_sorted_rows(calibration.seasonal_index(ledger, by=[])) == index


def test_fitted_base_is_adjusted_for_growth_and_seasonality(spark):
    actuals = {day(2022, 1): 100, day(2024, 2): 345, day(2024, 3): 999}
    ledger = make_ledger(
        spark,
        *(
            make_posting(posting_date, "4000", amount)
            for posting_date, amount in actuals.items()
        ),
    )
    drivers = make_df(
        spark, "plan_drivers", [("4000", "Shop", 160, ""), ("4000", "Office", 0, "")]
    )
    seasons = make_df(
        spark, "plan_seasons", [("revenue", 1, "0.5"), ("revenue", 2, "1.5")]
    )
    assert collect_sorted_rows(
        calibration.fit_plan_drivers(ledger, drivers, seasons)
    ) == [
        ("4000", "Office", 0, 0, None, None),
        ("4000", "Shop", 160, 2, approx(200), approx(1.25)),
    ]


def test_costs_split_into_fixed_and_variable_components(spark):
    series = {
        "4000": lambda m: 100 * m,
        "5000": lambda m: 7 + 60 * m,
        "6000": lambda m: "33.33",
    }
    journal = [
        make_posting(day(2023, m), a, amount(m))
        for a, amount in series.items()
        for m in MONTHS
    ]
    journal += [make_posting(day(2023, month), "6300", month) for month in MONTHS[1:]]
    assert collect_sorted_rows(
        calibration.cost_behavior_fit(make_ledger(spark, *journal))
    ) == [
        ("5000", "K1", 12, approx(7), approx(0.6), approx(1)),
        ("6000", "K1", 12, 33.33, 0, None),
    ]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_forecast_outperforms_prior_year_mean_on_held_out_year(spark, data_root, size):
    rows = queries.revenue_forecast(spark, str(data_root / size)).collect()
    assert all(math.isfinite(row.forecast) and row.forecast >= 0 for row in rows)
    eval_rows = [row for row in rows if row.rev_act is not None]
    total_abs_error = sum(abs(row.forecast - float(row.rev_act)) for row in eval_rows)
    assert (
        0
        < total_abs_error
        <= 0.8 * sum(abs(row.baseline - float(row.rev_act)) for row in eval_rows)
    )


def test_held_out_actuals_do_not_leak_into_forecast(spark, data_root):
    books = read_books(spark, str(data_root / "sf0.001"))
    held_out = "scenario_id = 'Ist' AND year(posting_date) = 2024"
    altered_journal = books.journal.withColumn(
        "amount", F.expr(f"IF({held_out}, -amount, amount)")
    )
    forecasts = [
        collect_sorted_rows(
            forecast.revenue_forecast(JournalLedger(version)).drop("rev_act")
        )
        for version in (books, replace(books, journal=altered_journal))
    ]
    assert forecasts[0] == forecasts[1] != []


def test_forecast_handles_sparse_or_negative_history(spark):
    ledger = make_ledger(
        spark,
        make_posting(day(2023, 3), "4000", 30),
        make_posting(day(2023, 4), "4000", -8, costcenter_id="K2"),
        make_plan_posting(day(2023, 4), "4000", 0, costcenter_id="K2"),
        make_posting(day(2024, 1), "4000", 1, costcenter_id="K3"),
    )
    result = collect_sorted_rows(
        forecast.revenue_forecast(ledger), "costcenter_id", "baseline", "forecast"
    )
    assert result == [("K1", 30, 30)] * 12 + [("K2", -8, 0)] * 12


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_suggestions_cover_all_open_postings_and_meet_accuracy_threshold(
    spark, data_root, size
):
    suggestions_df = queries.account_suggestion(spark, str(data_root / size))
    open_postings_sql = """
        SELECT voucher, posting_date, costcenter_id, amount, side, posting_text, account_id,
               coalesce(account_id IN (SELECT account_id FROM accounts), false) AS account_known
        FROM journal WHERE scenario_id = 'Ist'
         AND NOT (account_known AND coalesce(posting_date < DATE '2024-01-01', false))"""
    expected = run_sql(data_root / size, open_postings_sql)
    assert_same_rows(suggestions_df.drop("suggested_account_id"), expected)
    accuracy_expr = (
        "avg(int(suggested_account_id = account_id)) FILTER (WHERE account_known)"
    )
    [(accuracy, null_count)] = collect_sorted_rows(
        suggestions_df, accuracy_expr, "count_if(suggested_account_id IS NULL)"
    )
    assert accuracy >= 0.7 and null_count == 0


def test_suggestion_ignores_booked_account_and_applies_fallbacks_in_order(spark):
    train_date = day(2023, 1)
    review_date = day(2024, 1)
    books = make_books(
        spark,
        [
            *[make_posting(train_date, "6000", 1, posting_text="Lohn Mai")] * 4,
            *[
                make_posting(
                    train_date, "6300", 1, posting_text="Miete Mai", costcenter_id="K3"
                )
            ]
            * 2,
            make_posting(train_date, "6300", 1, posting_text="Miete Mai"),
            *[make_posting(train_date, "4000", 1, posting_text="Kasse")] * 2,
            make_posting(review_date, "6000", 1, posting_text="MIETE 07/2024"),
            make_posting(None, "6310", 2, posting_text="MIETE 07/2024"),
            make_posting(train_date, "9999", 3, posting_text=None, costcenter_id="K3"),
            make_posting(
                review_date, None, 4, posting_text="", costcenter_id=None, side="H"
            ),
            make_posting(
                review_date, None, 5, posting_text=None, costcenter_id=None, side=None
            ),
        ],
    )

    def get_suggestions(training_cutoff):
        reviewed_df = suggestion.review_accounts(
            books.journal, books.accounts, training_cutoff
        )
        return [
            account
            for _, account in collect_sorted_rows(
                reviewed_df, "amount", "suggested_account_id"
            )
        ]

    assert get_suggestions(date(2024, 1, 1)) == ["6300", "6300", "6300", "4000", "6000"]
    assert get_suggestions(date(2000, 1, 1)) == [None] * 14
