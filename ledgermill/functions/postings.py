"""Predicates on journal rows, and posting fields derived from the account and date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermill.functions.columns import ColumnOrName, all_of, any_of, as_column
from ledgermill.functions.dates import MONTH_NAMES, in_calendar, name_at_position
from ledgermill.model import (
    ACTUAL,
    CREDIT,
    DEBIT,
    PLAN,
    REVENUE_PREFIX,
    SCENARIOS,
    AccountRange,
    Calendar,
)

# Voucher ids have the format BLG-2024-00001; the number is zero-padded to at least five digits.
VOUCHER_PREFIX, VOUCHER_DIGITS = "BLG-", 5


def is_actual() -> Column:
    return F.col("scenario_id") == ACTUAL


def is_plan() -> Column:
    return F.col("scenario_id") == PLAN


def is_credit() -> Column:
    return F.col("side") == CREDIT


def is_debit() -> Column:
    return F.col("side") == DEBIT


def in_fiscal_period(year: int, period: int) -> Column:
    return (F.col("fiscal_year") == year) & (F.col("fiscal_period") == period)


def on_accounts(accounts: AccountRange) -> Column:
    """Check whether a row's `account_id` belongs to `accounts`."""
    account_id = F.col("account_id")
    id_conditions = [account_id.isin(*accounts.ids)] if accounts.ids else []
    return any_of([*map(account_id.startswith, accounts.prefixes), *id_conditions])


def validation_rules(calendar: Calendar) -> dict[str, Column]:
    """Return the checks a posting must pass before any master data lookup, keyed by rule name."""
    return {
        "date": in_calendar("posting_date", calendar),
        "scenario": F.col("scenario_id").isin(*SCENARIOS),
        "amount": F.isnotnull("amount"),
    }


def passes_validation_rules(calendar: Calendar) -> Column:
    return all_of(validation_rules(calendar).values())


def posting_year() -> Column:
    """Return a posting's partition year: the year of `posting_date`, or 0 if the date is null."""
    return F.zeroifnull(F.year("posting_date"))


def expected_side() -> Column:
    """Return credit for revenue accounts and debit for all others."""
    return F.when(F.col("account_id").startswith(REVENUE_PREFIX), CREDIT).otherwise(
        DEBIT
    )


def posting_text(prefix: ColumnOrName, date: ColumnOrName) -> Column:
    """Append the month name and year to `prefix`. Posting texts spell the month without umlauts."""
    month = name_at_position(
        F.month(date), (name.replace("ä", "ae") for name in MONTH_NAMES)
    )
    return F.concat_ws(" ", prefix, month, F.year(date))


def voucher(year: ColumnOrName, sequence_number: ColumnOrName) -> Column:
    """Format a voucher id from `year` and the posting's sequence number within that year."""
    digits = as_column(sequence_number).cast("string")
    padding = F.repeat(F.lit("0"), VOUCHER_DIGITS - F.length(digits))
    return F.concat(F.lit(VOUCHER_PREFIX), year, F.lit("-"), padding, digits)
