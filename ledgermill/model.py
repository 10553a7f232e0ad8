"""Ledger domain constants and the accounting rules that each company can configure."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal

# A factor, margin or tolerance, interpreted as the exact decimal value written.
Rate = Decimal | float | str

# Codes and labels as they appear in the source extracts and reports.
ACTUAL, PLAN = "Ist", "Plan"
CREDIT, DEBIT = "H", "S"
REVENUE, COGS, OPEX = "Umsatz", "COGS", "OpEx"
STAFF, NONSTAFF = "Personalkosten", "Sachkosten"
VARIABLE, FIXED = "variabel", "fix"
MARGIN_CLASSES = ("Hochmarge", "Standard", "Volumen")
OVERHEAD_PRODUCT = "PRD-900"
OVERHEAD_NAME = "Gemeinkosten"

# Id and label of each scenario and cost type. Keys and sort orders start at 1 in this order.
SCENARIOS = {PLAN: "Budget", ACTUAL: "Ist"}
COST_TYPES = {VARIABLE: "Variable Kosten", FIXED: "Fixkosten"}

# Number ranges of the standard chart of accounts.
REVENUE_PREFIX, COGS_PREFIX = "4", "5"
STAFF_ACCOUNTS = ("6000", "6010", "6020", "6030", "6100", "6200")

# Postings have scale 2 and weights scale 4, so ledger amounts with scale 6 are never rounded.
POSTING_AMOUNT = "decimal(18,2)"
POSTING_TOTAL = "decimal(28,2)"
LEDGER_AMOUNT = "decimal(18,6)"
LEDGER_TOTAL = "decimal(28,6)"
WEIGHT = "decimal(5,4)"
WEIGHT_TOTAL = "decimal(15,4)"


class ConstraintViolation(ValueError):
    """Raised when a table violates constraints that must fail the load. Lists all violations."""

    def __init__(self, violations: list[str]):
        super().__init__("; ".join(violations))
        self.violations = violations


@dataclass(frozen=True)
class Calendar:
    """The range of full years that the ledger covers. Postings dated outside it are excluded."""

    first_year: int = 2022
    last_year: int = 2024

    def __post_init__(self) -> None:
        if self.first_year > self.last_year:
            raise ValueError(
                f"calendar starts in {self.first_year} but ends in {self.last_year}"
            )

    @property
    def years(self) -> range:
        return range(self.first_year, self.last_year + 1)

    @property
    def first_day(self) -> date:
        return date(self.first_year, 1, 1)

    @property
    def last_day(self) -> date:
        return date(self.last_year, 12, 31)


@dataclass(frozen=True)
class AccountRange:
    """Matches accounts whose id starts with one of `prefixes` or is listed in `ids`."""

    prefixes: tuple[str, ...] = ()
    ids: tuple[str, ...] = ()


EVERY_ACCOUNT = AccountRange(prefixes=("",))


@dataclass(frozen=True)
class AccountRule:
    """Maps a range of accounts to a P&L line. The first matching rule applies."""

    accounts: AccountRange
    account_category: str
    account_category_sort: int
    pl_line: str
    pl_sort: int
    sign: int

    def __post_init__(self) -> None:
        if self.sign not in (+1, -1):
            raise ValueError(
                f"the sign of {self.account_category} is {self.sign}, not +1 or -1"
            )


# Standard chart of accounts: category and its sort order, P&L line and its sort order, sign.
STANDARD_CHART = (
    AccountRule(AccountRange(prefixes=(REVENUE_PREFIX,)), "Erlöse", 1, REVENUE, 1, +1),
    AccountRule(AccountRange(prefixes=(COGS_PREFIX,)), "COGS", 2, COGS, 2, -1),
    AccountRule(AccountRange(ids=STAFF_ACCOUNTS), STAFF, 3, OPEX, 3, -1),
    AccountRule(EVERY_ACCOUNT, NONSTAFF, 4, OPEX, 3, -1),
)


@dataclass(frozen=True)
class Rules:
    """Configuration for transforming postings into ledger rows."""

    calendar: Calendar = Calendar()
    chart: tuple[AccountRule, ...] = STANDARD_CHART
    overhead_product: str = OVERHEAD_PRODUCT
    currency: str = "EUR"

    def __post_init__(self) -> None:
        if not self.chart or self.chart[-1].accounts != EVERY_ACCOUNT:
            raise ValueError("the last rule of the chart must cover EVERY_ACCOUNT")


DEFAULT_RULES = Rules()

# Multiplier applied to the monthly base for each budget year. The factors do not compound.
YEAR_FACTORS = {2022: Decimal("1.00"), 2023: Decimal("1.07"), 2024: Decimal("1.15")}

# Each account uses the first matching seasonal profile. Pensions and depreciation are flat, and
# COGS follows the seasonality of revenue.
SEASON_PROFILES = {
    "flat": AccountRange(ids=("6200", "6700")),
    "revenue": AccountRange(prefixes=(REVENUE_PREFIX, COGS_PREFIX)),
    "cost": EVERY_ACCOUNT,
}


@dataclass(frozen=True)
class Assumptions:
    """Planning assumptions: each budget year's multiplier and each seasonal profile's accounts."""

    year_factors: Mapping[int, Rate] = field(default_factory=YEAR_FACTORS.copy)
    profiles: Mapping[str, AccountRange] = field(default_factory=SEASON_PROFILES.copy)


DEFAULT_ASSUMPTIONS = Assumptions()

# Target margins for Q1 2024, keyed by fiscal year and period.
STANDARD_TARGETS = {
    (2024, 1): Decimal("0.032"),
    (2024, 2): Decimal("0.02"),
    (2024, 3): Decimal("0.0675"),
}


@dataclass(frozen=True)
class MarginPolicy:
    """The minimum margin for any period of actuals, and exact targets for specific periods."""

    floor: Rate = Decimal("0.02")
    targets: Mapping[tuple[int, int], Rate] = field(
        default_factory=STANDARD_TARGETS.copy
    )
