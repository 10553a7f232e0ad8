"""The signed ledger: postings allocated to products and joined with all dimension attributes.

Revenue is positive and cost negative, so every level of the P&L is a plain sum. Measures and
reports are written against `Ledger`, and run unchanged on a raw journal (`JournalLedger`), on a
stored star schema (`MartLedger`) and on pre-aggregated totals of either (`SummaryLedger`).
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.arithmetic import money, negated_if
from ledgermill.functions.columns import cast_or_fail
from ledgermill.functions.dates import date_from_key
from ledgermill.functions.postings import passes_validation_rules
from ledgermill.model import DEFAULT_RULES, LEDGER_AMOUNT, Calendar, Rules
from ledgermill.operators.joins import (
    repartition_for_aggregation,
    skew_aware_join,
    sum_by_keys,
)
from ledgermill.operators.mart.allocation import with_product_shares
from ledgermill.operators.mart.dimensions import (
    COST_TYPE_CODES,
    SCENARIO_CODES,
    classify_accounts,
    with_derived_attributes,
)
from ledgermill.operators.selection import (
    Selection,
    accepts,
    select_rows,
    split_selection,
)
from ledgermill.sizing import should_broadcast_ids, is_small, estimate_aggregation_tasks
from ledgermill.sources.scratch import materialize
from ledgermill.sources.tables import Books, read_books

LEDGER_COLUMNS = """
    full_date year quarter quarter_name month month_name month_short year_month
    account_id account_name account_category pl_line pl_sort sign
    costcenter_id costcenter_name area cost_owner_id
    product_id product_name product_type margin_class
    scenario_id scenario_label scenario_order
    cost_type_id cost_type_label cost_type_order
    raw_amount signed_amount currency
""".split()

AMOUNT_COLUMNS = ("raw_amount", "signed_amount")
ADDITIVE_MEASURES = (*AMOUNT_COLUMNS, "ledger_rows")


class Ledger(ABC):
    """Base class for aggregating ledger rows, with their calendar and master data."""

    def __init__(
        self,
        calendar: Calendar,
        accounts: DataFrame,
        cost_centers: DataFrame,
        products: DataFrame,
    ):
        self.calendar = calendar
        self.accounts = accounts
        self.cost_centers = cost_centers
        self.products = products

    @abstractmethod
    def amounts(
        self, attributes: Iterable[str], where: Selection | None = None
    ) -> DataFrame:
        """Return `attributes`, `raw_amount`, `signed_amount` and `ledger_rows` for aggregation.

        Rows with the same values of `attributes` may be pre-aggregated.
        """

    def tasks(self) -> int:
        """Estimate the tasks needed to aggregate the ledger by cost centre, account and month."""
        return estimate_aggregation_tasks(self.amounts([]))

    def totals(self, by: Sequence[str], where: Selection | None = None) -> DataFrame:
        """Sum `raw_amount`, `signed_amount` and `ledger_rows` for each non-empty group."""
        totals_df = sum_by_keys(self.amounts(by, where), by, ADDITIVE_MEASURES)
        return totals_df.withColumns({name: money(name) for name in AMOUNT_COLUMNS})


class SummaryLedger(Ledger):
    """Materialized totals of `source`, shared by reports that need only `attributes`."""

    def __init__(self, source: Ledger, attributes: Sequence[str]):
        super().__init__(
            source.calendar, source.accounts, source.cost_centers, source.products
        )
        self._totals = materialize(source.totals(attributes))

    def amounts(
        self, attributes: Iterable[str], where: Selection | None = None
    ) -> DataFrame:
        return select_rows(self._totals, where).select(
            *dict.fromkeys(attributes), *ADDITIVE_MEASURES
        )


class SubtotalLedger(Ledger):
    """A rollup of `source`: rows repeat per hierarchy `depth`, with deeper `levels` set to null.

    Grouping measures by `depth` and the levels produces subtotals in a single pass.
    """

    def __init__(self, source: Ledger, levels: Sequence[str]):
        super().__init__(
            source.calendar, source.accounts, source.cost_centers, source.products
        )
        self._source, self._levels = source, list(levels)

    def amounts(
        self, attributes: Iterable[str], where: Selection | None = None
    ) -> DataFrame:
        attributes, levels = list(dict.fromkeys(attributes)), self._levels
        other_columns = [name for name in attributes if name not in ("depth", *levels)]
        depths = F.explode(F.sequence(F.lit(0), F.lit(len(levels))))
        level_exprs = {
            name: F.when(F.col("depth") > i, F.col(name))
            for i, name in enumerate(levels)
        }
        leaf_totals = self._source.totals([*levels, *other_columns], where)
        return (
            leaf_totals.withColumn("depth", depths)
            .withColumns(level_exprs)
            .select(*attributes, *ADDITIVE_MEASURES)
        )


@dataclass(frozen=True)
class LedgerQuery:
    """The attributes to select and the row filters to apply."""

    attributes: Sequence[str]
    where: Selection

    def split(self, columns: Collection[str]) -> tuple[LedgerQuery, LedgerQuery]:
        """Split into one query on `columns` and one on the remaining attributes."""
        matching_filters, remaining_filters = split_selection(self.where, columns)
        return (
            LedgerQuery(
                [name for name in self.attributes if name in columns], matching_filters
            ),
            LedgerQuery(
                [name for name in self.attributes if name not in columns],
                remaining_filters,
            ),
        )

    def serve_from(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Filter `df` and select `extra_columns` plus the requested attributes."""
        enriched_df = with_derived_attributes(df, [*self.attributes, *self.where])
        return select_rows(enriched_df, self.where).select(
            *dict.fromkeys([*extra_columns, *self.attributes])
        )

    def __bool__(self) -> bool:
        return bool(self.attributes or self.where)


class DetailedLedger(Ledger):
    """A ledger that also exposes row-level detail.

    It joins three inputs: entries (postings or fact rows), cost centres (the only dimension that
    grows with the business) and the chart (accounts and products).
    """

    _center_key: str
    _chart_keys: tuple[str, ...]
    _chart_attributes: Collection[str]
    _may_have_unknown_centers: bool

    def rows(
        self, columns: Sequence[str] = LEDGER_COLUMNS, where: Selection | None = None
    ) -> DataFrame:
        """Return the ledger rows matching `where`, one per posting and product."""
        return self.shares_of(self.entries(columns, where), columns, where).select(
            *columns
        )

    def entries(
        self, columns: Sequence[str], where: Selection | None = None
    ) -> DataFrame:
        """Return unallocated entries joined with their cost centres (first step of `rows`).

        Cost centres are joined before allocation so that any shuffle moves fewer, narrower rows.
        """
        entry_query, center_query, _ = self._split(columns, where)
        entries = self._entries(entry_query.where)
        entries = select_rows(
            with_derived_attributes(entries, entry_query.where), entry_query.where
        )
        if (centers := self._centers(center_query)) is not None:
            entries = skew_aware_join(
                entries,
                centers,
                [self._center_key],
                small=_can_broadcast_centers(centers),
            )
        return entries

    def shares_of(
        self, entries: DataFrame, columns: Sequence[str], where: Selection | None = None
    ) -> DataFrame:
        """Allocate `entries` to products and add `columns` (second step of `rows`)."""
        *_, chart_query = self._split(columns, where)
        shares = self._with_chart(entries, chart_query, merge_products=False)
        typed_shares = shares.withColumn(
            "raw_amount", cast_or_fail("raw_amount", LEDGER_AMOUNT)
        )
        return with_derived_attributes(_with_signed_amount(typed_shares), columns)

    def amounts(
        self, attributes: Iterable[str], where: Selection | None = None
    ) -> DataFrame:
        attributes = list(dict.fromkeys(attributes))
        join_key = self._center_key
        unsigned_measures = ("raw_amount", "ledger_rows")
        entry_query, center_query, chart_query = self._split(attributes, where)
        entries = entry_query.serve_from(
            self._entries(entry_query.where),
            join_key,
            *self._chart_keys,
            *unsigned_measures,
        )
        centers = self._centers(center_query)
        # A larger broadcast gains nothing if the aggregation repartitions by cost centre anyway.
        can_broadcast = (
            is_small if "costcenter_id" in attributes else _can_broadcast_centers
        )
        needs_shuffle_join = centers is not None and not can_broadcast(centers)
        if needs_shuffle_join or "costcenter_id" in attributes:
            entries = repartition_for_aggregation(
                entries, join_key, unsigned_measures, self.tasks()
            )
        if needs_shuffle_join:
            # Aggregate before the join to limit skew from high-volume cost centres.
            shares = _with_signed_amount(
                self._with_chart(entries, chart_query, merge_products=True)
            )
            totals_df = sum_by_keys(
                shares,
                [join_key, *entry_query.attributes, *chart_query.attributes],
                ADDITIVE_MEASURES,
            )
            return totals_df.join(centers, join_key).select(
                *attributes, *ADDITIVE_MEASURES
            )

        if centers is not None:
            entries = entries.join(F.broadcast(centers), join_key)
        if not center_query.attributes:
            # Pre-aggregate company-wide figures so that only a few rows per account are allocated.
            entries = sum_by_keys(
                entries, [*self._chart_keys, *entry_query.attributes], unsigned_measures
            )
        shares = _with_signed_amount(
            self._with_chart(entries, chart_query, merge_products=True)
        )
        return shares.select(*attributes, *ADDITIVE_MEASURES)

    def tasks(self) -> int:
        return estimate_aggregation_tasks(self._entries({}))

    def create_view(self, name: str = "signed_ledger") -> DataFrame:
        """Register all ledger rows as the temporary view `name` and return them."""
        ledger_df = self.rows()
        ledger_df.createOrReplaceTempView(name)
        return ledger_df

    @abstractmethod
    def _entries(self, where: Selection) -> DataFrame:
        """Return rows with their keys, `full_date`, `scenario_id`, `raw_amount` and `ledger_rows`.

        `where` is only a hint for pruning the scan.
        """

    @abstractmethod
    def _with_chart(
        self, entries: DataFrame, query: LedgerQuery, merge_products: bool
    ) -> DataFrame:
        """Return the requested product shares of `entries`, with their attributes and `sign`.

        With `merge_products`, shares that match on all requested attributes may be combined.
        """

    def _split(
        self, attributes: Sequence[str], where: Selection | None
    ) -> tuple[LedgerQuery, LedgerQuery, LedgerQuery]:
        center_query, remaining_query = LedgerQuery(attributes, where or {}).split(
            self.cost_centers.columns
        )
        chart_query, entry_query = remaining_query.split(self._chart_attributes)
        return entry_query, center_query, chart_query

    def _centers(self, query: LedgerQuery) -> DataFrame | None:
        """Return the requested cost centres, or None if the join would be a no-op."""
        if query or self._may_have_unknown_centers:
            return query.serve_from(self.cost_centers, self._center_key)
        return None


class JournalLedger(DetailedLedger):
    """A ledger backed by a raw journal. Unclassified accounts are classified with `rules.chart`.

    It includes only postings with an amount, a date in the calendar, and a known scenario, account
    and cost centre, and only their allocations to known products. Other journal columns, such as
    the voucher, can be requested like attributes.
    """

    _center_key = "costcenter_id"
    _chart_keys = ("account_id",)
    _may_have_unknown_centers = True

    def __init__(self, books: Books, rules: Rules = DEFAULT_RULES):
        accounts = books.accounts
        if "pl_line" not in accounts.columns:
            accounts = classify_accounts(accounts, rules.chart)
        super().__init__(rules.calendar, accounts, books.cost_centers, books.products)
        self._journal = books.journal
        self._currency = rules.currency
        shares = with_product_shares(
            accounts, books.product_weights, rules.overhead_product
        )
        self._shares = shares.join(books.products, "product_id")
        self._chart_attributes = {*self._shares.columns, *COST_TYPE_CODES.attributes}
        # IDs are unique, so the shares have at most as many rows as accounts and weights combined.
        self._few_shares = is_small(
            books.accounts, books.product_weights, books.products
        )

    def _entries(self, where: Selection) -> DataFrame:
        years = [year for year in self.calendar.years if accepts(where, "year", year)]
        scan_calendar = Calendar(years[0], years[-1]) if years else self.calendar
        return self._journal.where(passes_validation_rules(scan_calendar)).withColumns(
            {
                "full_date": F.col("posting_date"),
                "raw_amount": F.col("amount"),
                "ledger_rows": F.lit(1),
                "currency": F.lit(self._currency),
            }
        )

    def _with_chart(
        self, entries: DataFrame, query: LedgerQuery, merge_products: bool
    ) -> DataFrame:
        shares = query.serve_from(self._shares, "account_id", "sign", "weight")
        shares = shares.withColumn("products", F.lit(1))
        if merge_products:
            # Coalesce to one partition to avoid shuffling shares that will be broadcast.
            shares = sum_by_keys(
                shares.coalesce(1) if self._few_shares else shares,
                ["account_id", "sign", *query.attributes],
                ["weight", "products"],
            )
        return skew_aware_join(
            entries, shares, ["account_id"], small=self._few_shares
        ).withColumns(
            {
                "raw_amount": F.col("raw_amount") * F.col("weight"),
                "ledger_rows": F.col("ledger_rows") * F.col("products"),
            }
        )


class MartLedger(DetailedLedger):
    """A ledger backed by a fact table whose foreign keys all exist in the given dimensions."""

    _center_key = "costcenter_key"
    _chart_keys = ("account_key", "product_key")
    _may_have_unknown_centers = False

    def __init__(
        self,
        fact: DataFrame,
        accounts: DataFrame,
        cost_centers: DataFrame,
        products: DataFrame,
        calendar: Calendar,
    ):
        super().__init__(calendar, accounts, cost_centers, products)
        self._fact = fact
        self._chart_attributes = {*accounts.columns, *products.columns}

    def _entries(self, where: Selection) -> DataFrame:
        return self._fact.withColumns(
            {
                "full_date": date_from_key("date_key"),
                "scenario_id": SCENARIO_CODES.id_from_key(),
                "cost_type_id": COST_TYPE_CODES.id_from_key(),
                "raw_amount": F.col("amount"),
                "ledger_rows": F.lit(1),
            }
        )

    def _with_chart(
        self, entries: DataFrame, query: LedgerQuery, merge_products: bool
    ) -> DataFrame:
        product_query, account_query = query.split(self.products.columns)
        if product_query:
            products = product_query.serve_from(self.products, "product_key")
            entries = skew_aware_join(entries, products, ["product_key"])
        accounts = account_query.serve_from(self.accounts, "account_key", "sign")
        return skew_aware_join(entries, accounts, ["account_key"])


def read_ledger(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> JournalLedger:
    """Build a ledger from the input tables in `data_dir`."""
    return JournalLedger(read_books(spark, data_dir), rules)


def _can_broadcast_centers(centers: DataFrame) -> bool:
    has_only_ids = {*centers.columns} <= {"costcenter_id", "costcenter_key"}
    return should_broadcast_ids(centers) if has_only_ids else is_small(centers)


def _with_signed_amount(shares: DataFrame) -> DataFrame:
    return shares.withColumn(
        "signed_amount", negated_if(F.col("sign") < 0, "raw_amount")
    )
