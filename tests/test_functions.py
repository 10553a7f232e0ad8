"""Test row-level arithmetic, text functions and filters."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgermill.functions import arithmetic
from ledgermill.functions.columns import (
    all_of,
    any_of,
    explode_rows,
    case_when,
    is_true,
    recode,
)
from ledgermill.functions.dates import CALENDAR_ATTRIBUTES, date_from_key
from ledgermill.functions.postings import posting_text, voucher
from ledgermill.model import STANDARD_CHART, Calendar, Rules
from ledgermill.operators.selection import Not, accepts, select_rows
from tests.support import make_df, sort_rows, collect_sorted_rows


def evaluate_expression(spark, expression, *pairs):
    df = make_df(spark, "a decimal(28,6), b decimal(28,6)", pairs)
    return [row[0] for row in df.select(expression).collect()]


def test_difference_requires_one_operand_and_variance_requires_actual(spark):
    pairs = [(5, 3), (5, None), (None, 3), (None, None)]
    assert evaluate_expression(spark, arithmetic.difference("a", "b"), *pairs) == [
        2,
        5,
        -3,
        None,
    ]
    assert evaluate_expression(spark, arithmetic.variance("a", "b"), *pairs) == [
        2,
        5,
        None,
        None,
    ]


def test_growth_is_relative_to_absolute_base(spark):
    pairs = [(120, 100), (-120, -100), (None, 100), (100, None), (100, 0)]
    assert evaluate_expression(spark, arithmetic.growth("a", "b"), *pairs) == [
        0.2,
        -0.2,
        -1,
        None,
        None,
    ]


def test_tolerance_boundary_is_inclusive(spark):
    pairs = [("0.315", "0.3"), ("0.315001", "0.3"), (-94, -100), (1, 0), (None, 1)]
    is_outlier = arithmetic.beyond_tolerance("a", "b", 0.05)
    assert evaluate_expression(spark, is_outlier, *pairs) == [
        False,
        True,
        True,
        False,
        None,
    ]


SCALING_INPUTS = st.tuples(
    st.integers(-(10**14), 10**14),
    st.integers(-(10**22), 10**22),
    st.integers(10**19, 10**22),
) | st.tuples(st.integers(-50, 50), st.integers(-9, 9), st.integers(1, 8))


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(SCALING_INPUTS, min_size=30, max_size=60))
def test_scaling_rounds_exact_quotient_half_to_even(spark, generated_cases):
    near_ties = [(1, 10**21 + offset, 2 * 10**21) for offset in (-1, 0, 1)] + [
        (3, 1, 2),
        (-5, 1, 2),
    ]
    cases = generated_cases + near_ties
    df = make_df(
        spark,
        "amount decimal(18,2), n decimal(38,0), d decimal(38,0)",
        [(Decimal(cents) / 100, n, d) for cents, n, d in cases],
    )
    scaled = df.select(
        arithmetic.scale_and_round_to_cents("amount", "n", "d")
    ).collect()
    assert [row[0] * 100 for row in scaled] == [
        round(Fraction(c * n, d)) for c, n, d in cases
    ]


def test_voucher_numbers_are_padded_but_not_truncated(spark):
    numbers = make_df(spark, "n bigint", [(7,), (99999,), (1234567,)])
    assert collect_sorted_rows(numbers.select(voucher(F.lit(2022), "n"))) == sort_rows(
        [("BLG-2022-00007",), ("BLG-2022-99999",), ("BLG-2022-1234567",)]
    )


def test_posting_texts_spell_march_without_umlaut(spark):
    df = make_df(spark, "stem string, day date", [("Löhne", "2023-03-31")])
    assert collect_sorted_rows(df.select(posting_text("stem", "day"))) == [
        ("Löhne Maerz 2023",)
    ]


def test_recode_preserves_quotes_and_backslashes(spark):
    text = 'it\'s a \\n, not a "line" \\'
    codes = make_df(spark, "code string", [(text,), ("other",), (None,)])
    assert collect_sorted_rows(codes.select(recode("code", {text: text}))) == [
        (None,),
        (None,),
        (text,),
    ]


def test_condition_helpers_handle_empty_and_null_inputs(spark):
    null_condition = F.lit(None).cast("boolean")
    row = (
        spark.range(1)
        .select(all_of([]), any_of([]), case_when([]), ~is_true(null_condition))
        .first()
    )
    assert tuple(row) == (True, False, None, True)


def test_explode_rows_aligns_columns_by_name(spark):
    per_side = explode_rows(
        [{"side": F.lit("S"), "x": "a"}, {"x": "b", "side": F.lit("H")}]
    )
    df = make_df(spark, "a int, b int", [(1, None)]).select(per_side)
    assert collect_sorted_rows(df, "side", "x") == [("H", None), ("S", 1)]


def test_date_key_round_trips_for_all_dates(spark):
    days = spark.range(3_652_059).select(
        F.expr("date_add('0001-01-01', int(id)) AS day")
    )
    recovered = date_from_key(CALENDAR_ATTRIBUTES["date_key"](F.col("day")))
    assert days.where(~recovered.eqNullSafe(F.col("day"))).isEmpty()


@pytest.mark.parametrize(
    "condition, expected",
    [
        ("a", ["a"]),
        (["a", "b"], ["a", "b"]),
        ([], []),
        (None, [None]),
        (["a", None], [None, "a"]),
        (Not("a"), [None, "ab", "b"]),
        (Not(["a", None]), ["ab", "b"]),
        (Not(Not("a")), ["a"]),
    ],
)
def test_filter_semantics_match_in_spark_and_python(spark, condition, expected):
    values = [None, "a", "ab", "b"]
    where = {"x": condition}
    filtered_df = select_rows(
        make_df(spark, "x string", [(value,) for value in values]), where
    )
    assert [value for (value,) in collect_sorted_rows(filtered_df)] == expected
    assert [value for value in values if accepts(where, "x", value)] == expected


def test_rejects_invalid_calendar_and_incomplete_rules():
    with pytest.raises(ValueError, match="starts in 2025"):
        Calendar(2025, 2024)
    with pytest.raises(ValueError, match="last rule"):
        Rules(chart=STANDARD_CHART[:-1])
