"""Test that operators support custom groupings and filters on both a journal and a mart."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from ledgermill.operators.estimation import calibration
from ledgermill.operators.mart import coverage, star
from ledgermill.operators.mart.ledger import JournalLedger
from ledgermill.operators.measures import analyses, monitoring, shares
from ledgermill.operators.reports import bridges, responsibility, scorecard, statement
from ledgermill.operators.selection import Not
from ledgermill.sources.tables import read_books
from tests.support import MAX_CONCURRENT_QUERIES, assert_same_rows

SPRING_FILTER = {
    "year": 2024,
    "month": (3, 4, 5),
    "product_name": Not("Rare"),
    "area": Not("shop"),
}
TOTAL_OPTIONS = {"grain": "total", "where": SPRING_FILTER}
BY_OWNER_OPTIONS = {"by": ["cost_owner_id"], "grain": "quarter", "where": SPRING_FILTER}

QUERIES = {
    "scorecard": partial(scorecard.kpi_scorecard, **BY_OWNER_OPTIONS),
    "statement": partial(statement.pl_statement, where=SPRING_FILTER),
    "cost centres": partial(responsibility.cost_center_report, where=SPRING_FILTER),
    "products": partial(responsibility.product_margin_report, where=SPRING_FILTER),
    "heat map": partial(bridges.variance_heatmap, by=[], where=SPRING_FILTER),
    "contribution": partial(bridges.contribution_bridge, **TOTAL_OPTIONS),
    "growth": partial(analyses.annual_growth_vs_plan, **TOTAL_OPTIONS),
    "selection": partial(shares.share_of_selection, **TOTAL_OPTIONS),
    "leverage": partial(shares.margin_class_leverage, **BY_OWNER_OPTIONS),
    "spread": partial(shares.margin_spread, **TOTAL_OPTIONS),
    "shortfalls": partial(monitoring.top_shortfalls, **TOTAL_OPTIONS),
    "area-months": partial(monitoring.area_months_out_of_tolerance, **TOTAL_OPTIONS),
    "freshness": partial(monitoring.data_as_of, by="cost_owner_id"),
    "projection": partial(monitoring.year_end_projection, by=[]),
    "cube": partial(coverage.drilldown_cube, where=SPRING_FILTER),
    "seasons": partial(calibration.seasonal_index, by=["account_id"]),
    "cost behaviour": partial(calibration.cost_behavior_fit, by=["account_category"]),
}


@pytest.fixture(scope="module")
def answers(spark, odd_tables, tmp_path_factory):
    def run_query(name, ledger):
        return QUERIES[name](ledger).toArrow()

    books = read_books(spark, str(odd_tables))
    mart = star.load_mart(
        spark, books, str(tmp_path_factory.mktemp("mart")), numbered=False
    )
    ledgers = JournalLedger(books), star.read_mart_ledger(mart)
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        return {
            name: [pool.submit(run_query, name, ledger) for ledger in ledgers]
            for name in QUERIES
        }


@pytest.mark.parametrize("name", QUERIES)
def test_journal_and_mart_results_match(answers, name):
    journal_result, mart_result = (future.result() for future in answers[name])
    assert len(journal_result) > 0
    assert_same_rows(mart_result, journal_result)
