"""The six dimensions of the star schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.columns import case_when, alias_columns, recode
from ledgermill.functions.dates import CALENDAR_ATTRIBUTES, calendar_columns
from ledgermill.functions.postings import on_accounts
from ledgermill.model import (
    COST_TYPES,
    SCENARIOS,
    STANDARD_CHART,
    AccountRule,
    Calendar,
)
from ledgermill.operators.numbering import add_row_numbers
from ledgermill.operators.quality.constraints import require_unique
from ledgermill.sizing import is_small

# Attributes that a chart-of-accounts rule assigns to matching accounts.
CLASSIFICATION_COLUMNS = (
    "account_category",
    "account_category_sort",
    "pl_line",
    "pl_sort",
    "sign",
)


@dataclass(frozen=True)
class StaticDimension:
    """A small dimension of fixed codes. Keys and sort orders are 1-based positions in `labels`."""

    name: str
    labels: Mapping[str, str]

    @property
    def attributes(self) -> list[str]:
        return [f"{self.name}_{suffix}" for suffix in ("key", "id", "label", "order")]

    def from_id(self, attribute: str) -> Column:
        """Map the id column to the requested key, label or sort order."""
        positions = {code: position for position, code in enumerate(self.labels, 1)}
        return recode(
            f"{self.name}_id",
            self.labels if attribute.endswith("_label") else positions,
        )

    def id_from_key(self) -> Column:
        return recode(f"{self.name}_key", dict(enumerate(self.labels, 1)))

    def dimension(self, spark: SparkSession) -> DataFrame:
        codes = F.explode(F.lit(list(self.labels))).alias(f"{self.name}_id")
        members = spark.range(1, numPartitions=1).select(codes)
        return with_derived_attributes(members, self.attributes).select(self.attributes)


SCENARIO_CODES = StaticDimension("scenario", SCENARIOS)
COST_TYPE_CODES = StaticDimension("cost_type", COST_TYPES)


def dim_account(
    accounts: DataFrame, chart: Sequence[AccountRule] = STANDARD_CHART
) -> DataFrame:
    """Build the account dimension with a surrogate key and P&L classification."""
    return with_surrogate_key(
        classify_accounts(accounts, chart), "account_key", "account_id"
    )


def dim_costcenter(cost_centers: DataFrame) -> DataFrame:
    """Build the cost centre dimension by adding a surrogate key."""
    return with_surrogate_key(cost_centers, "costcenter_key", "costcenter_id")


def dim_product(products: DataFrame) -> DataFrame:
    """Build the product dimension, including overhead, by adding a surrogate key."""
    return with_surrogate_key(products, "product_key", "product_id")


def dim_date(
    spark: SparkSession,
    calendar: Calendar,
    attributes: Iterable[str] = CALENDAR_ATTRIBUTES,
) -> DataFrame:
    """Build the date dimension: one row per day of `calendar`, with German names and ISO weeks."""
    num_days = (calendar.last_day - calendar.first_day).days + 1
    day = F.date_add(F.lit(calendar.first_day), F.col("id").cast("int"))
    return spark.range(num_days, numPartitions=1).select(
        alias_columns(calendar_columns(day, attributes))
    )


def dim_scenario(spark: SparkSession) -> DataFrame:
    """Build the scenario dimension: plan and actual, in reporting order."""
    return SCENARIO_CODES.dimension(spark)


def dim_cost_type(spark: SparkSession) -> DataFrame:
    """Build the cost type dimension: variable and fixed, in reporting order."""
    return COST_TYPE_CODES.dimension(spark)


def classify_accounts(
    accounts: DataFrame, chart: Sequence[AccountRule] = STANDARD_CHART
) -> DataFrame:
    """Assign each account a category, P&L line, sort orders and sign based on its id."""
    rule_index = case_when(
        (on_accounts(rule.accounts), index) for index, rule in enumerate(chart)
    )
    classification = {
        name: F.get(F.lit([getattr(rule, name) for rule in chart]), rule_index)
        for name in CLASSIFICATION_COLUMNS
    }
    return accounts.select("account_id", "account_name", *alias_columns(classification))


def with_surrogate_key(
    df: DataFrame, surrogate_key: str, natural_key: str
) -> DataFrame:
    """Add a sequential, 1-based `surrogate_key` ordered by `natural_key`, which must be unique."""
    require_unique(df, natural_key)
    if is_small(df):
        ordered = df.coalesce(1).sortWithinPartitions(natural_key)
        numbered = ordered.withColumn(
            surrogate_key, F.monotonically_increasing_id() + 1
        )
    else:
        numbered = add_row_numbers(df, surrogate_key, [natural_key])
    return numbered.select(F.col(surrogate_key).cast("int"), *df.columns)


def with_derived_attributes(df: DataFrame, attributes: Iterable[str]) -> DataFrame:
    """Derive any `attributes` missing from `df` using its date or code columns.

    This avoids joins to the date, scenario and cost type dimensions.
    """
    missing_columns = {
        name: _derive_attribute(name) for name in attributes if name not in df.columns
    }
    return df.withColumns(missing_columns) if missing_columns else df


def _derive_attribute(attribute: str) -> Column:
    if attribute in CALENDAR_ATTRIBUTES:
        return CALENDAR_ATTRIBUTES[attribute](F.col("full_date"))
    for dimension in (SCENARIO_CODES, COST_TYPE_CODES):
        if attribute in dimension.attributes:
            return dimension.from_id(attribute)
    raise ValueError(f"the ledger has no attribute {attribute}")
