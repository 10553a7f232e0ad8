"""Null-aware arithmetic on amounts.

A sum over no postings is null, not 0, to distinguish "nothing was posted" from "the postings net
to zero". These functions define how nulls propagate through differences and ratios.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermill.functions.columns import ColumnOrName, as_column
from ledgermill.model import LEDGER_TOTAL, POSTING_AMOUNT, POSTING_TOTAL, Rate

CENT = Decimal("0.01")


def to_decimal(rate: Rate) -> Decimal:
    """Convert `rate` to a Decimal via its string form, so that 0.05 is exactly five percent."""
    return Decimal(str(rate))


def money(amount: ColumnOrName) -> Column:
    """Cast `amount` to the ledger total type."""
    return as_column(amount).cast(LEDGER_TOTAL)


def as_journal_total(amount: ColumnOrName) -> Column:
    """Cast `amount` to the journal total type."""
    return as_column(amount).cast(POSTING_TOTAL)


def as_double(value: ColumnOrName) -> Column:
    return as_column(value).cast("double")


def sum_where(condition: Column, amount: ColumnOrName) -> Column:
    """Sum `amount` over the rows matching `condition`; null if none match."""
    return F.sum(F.when(condition, as_column(amount)))


def only_value(column: ColumnOrName) -> Column:
    """Aggregate `column` to its distinct non-null value; null unless the group has exactly one."""
    min_value = F.min(column)
    return F.when(min_value == F.max(column), min_value)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double; null if either operand is null or the denominator is 0."""
    return F.try_divide(numerator, as_double(denominator))


def relative(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return `value / abs(base)`, so that a negative base does not flip the sign."""
    return ratio(value, F.abs(base))


def proportion(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `abs(part) / abs(total)`."""
    return relative(F.abs(part), total)


def difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return `left - right`, treating a single null operand as 0; null if both are null."""
    return F.ifnull(as_column(left) - F.zeroifnull(right), F.negative(right))


def variance(actual: ColumnOrName, comparison: ColumnOrName) -> Column:
    """Return `actual - comparison` as a ledger total; null if `actual` is null."""
    return money(as_column(actual) - F.zeroifnull(comparison))


def change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return `current - previous` as a ledger total; null if `previous` is null."""
    return money(F.zeroifnull(current) - as_column(previous))


def growth(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the relative change of a signed value, treating a null `current` as 0."""
    return relative(change(current, previous), previous)


def point_gap(rate: ColumnOrName, comparison: ColumnOrName) -> Column:
    """Return the difference between two rates in percentage points."""
    return difference(rate, comparison) * 100


def negated_if(condition: ColumnOrName, value: ColumnOrName) -> Column:
    """Negate `value` where `condition` is true. Decimal types are preserved."""
    value = as_column(value)
    return F.when(as_column(condition), F.negative(value)).otherwise(value)


def beyond_tolerance(
    actual: ColumnOrName, plan: ColumnOrName, tolerance: Rate
) -> Column:
    """Check whether `actual` deviates from a non-zero `plan` by more than the relative `tolerance`.

    The comparison uses decimals, so a deviation of exactly the tolerance is never an outlier.
    """
    actual, plan = as_column(actual), as_column(plan)
    return (plan != 0) & (F.abs(actual - plan) > F.abs(plan) * to_decimal(tolerance))


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round an exact decimal `amount` to cents, half to even, and cast it to a posting amount."""
    return F.bround(amount, 2).cast(POSTING_AMOUNT)


def to_integer_cents(amount: ColumnOrName) -> Column:
    """Convert a two-decimal amount to integer cents, with enough precision for exact products."""
    return (as_column(amount) * 100).cast("decimal(38,0)")


def scale_and_round_to_cents(
    amount: ColumnOrName, numerator: ColumnOrName, denominator: ColumnOrName
) -> Column:
    """Multiply `amount` by a ratio of integers, rounding half to even. Requires `denominator` > 0.

    Decimal division has too little precision to distinguish a tie from a near tie, so the exact
    remainder determines the rounding direction.
    """
    product = to_integer_cents(amount) * as_column(numerator)
    divisor = as_column(denominator)
    cents = (product / divisor).cast("bigint")
    twice_remainder = F.abs(product - cents * divisor) * 2
    away_from_zero = twice_remainder + F.abs(cents % 2) > divisor
    rounded = cents + F.when(away_from_zero, F.sign(product).cast("int")).otherwise(0)
    return (rounded * CENT).cast(POSTING_AMOUNT)


def ratio_difference(
    a: ColumnOrName, b: ColumnOrName, c: ColumnOrName, d: ColumnOrName
) -> Column:
    """Return `a / b - c / d` for ledger totals as a double with the exact sign, or 0 if equal.

    The result is null if either quotient is null or the cross products would exceed 38 digits.
    """
    a, b, c, d = (
        (money(total) * 10**6).cast("decimal(38,0)") for total in (a, b, c, d)
    )
    return ratio(
        F.try_subtract(F.try_multiply(a, d), F.try_multiply(c, b)), as_double(b) * d
    )
