"""Write the star schema to a store and read it back."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.dates import calendar_columns, date_from_key
from ledgermill.model import DEFAULT_RULES, Calendar, Rules
from ledgermill.operators.joins import union_all
from ledgermill.operators.mart import dimensions
from ledgermill.operators.mart.ledger import JournalLedger, MartLedger
from ledgermill.operators.numbering import add_row_numbers_from_sizes
from ledgermill.operators.quality.constraints import require_unique
from ledgermill.session import run_concurrently
from ledgermill.sources.scratch import working_tables
from ledgermill.sources.store import Release, Snapshot, Store
from ledgermill.sources.tables import Books

FACT_TABLE = "mart/fact_journal"
PRODUCT_WEIGHTS_TABLE = "mart/product_weights"

# Maps each foreign key of the fact table to its dimension table.
DIMENSION_TABLES = {
    "date_key": "mart/dim_date",
    "account_key": "mart/dim_account",
    "costcenter_key": "mart/dim_costcenter",
    "product_key": "mart/dim_product",
    "cost_type_key": "mart/dim_cost_type",
    "scenario_key": "mart/dim_scenario",
}


def load_mart(
    spark: SparkSession,
    books: Books,
    store_dir: str,
    rules: Rules = DEFAULT_RULES,
    numbered: bool = True,
) -> Snapshot:
    """Atomically publish the dimension and fact tables built from `books` to `store_dir`."""
    with Store(spark, store_dir).publish() as release:
        write_dimensions(release, books, rules)
        write_fact(release, books.journal, numbered)
    return release


def write_dimensions(
    release: Release, books: Books, rules: Rules = DEFAULT_RULES
) -> None:
    """Overwrite the six dimensions and store the weights and rules used to load the fact table."""
    spark = release.spark
    builders = {
        "date_key": partial(dimensions.dim_date, spark, rules.calendar),
        "account_key": partial(dimensions.dim_account, books.accounts, rules.chart),
        "costcenter_key": partial(dimensions.dim_costcenter, books.cost_centers),
        "product_key": partial(dimensions.dim_product, books.products),
        "cost_type_key": partial(dimensions.dim_cost_type, spark),
        "scenario_key": partial(dimensions.dim_scenario, spark),
    }

    def write_dimension(key: str) -> None:
        with working_tables():
            release.write(DIMENSION_TABLES[key], builders[key]())

    def write_weights() -> None:
        weights = require_unique(books.product_weights, "account_id", "product_id")
        release.write(PRODUCT_WEIGHTS_TABLE, weights)

    run_concurrently(
        spark, [*(partial(write_dimension, key) for key in builders), write_weights]
    )
    release.properties["mart"] = {
        "years": [rules.calendar.first_year, rules.calendar.last_year],
        "overhead_product": rules.overhead_product,
        "currency": rules.currency,
    }


def write_fact(release: Release, journal: DataFrame, numbered: bool = True) -> None:
    """Replace the fact, partitioned by year, using the dimensions that `release` holds."""
    with working_tables():
        fact_df = fact_rows(release, journal, 1 if numbered else None)
        release.write(FACT_TABLE, fact_df, partition_by="year")


def fact_rows(
    mart: Snapshot, journal: DataFrame, first_key: int | None = 1
) -> DataFrame:
    """Build fact rows from `journal`, with foreign keys to the dimensions stored in `mart`.

    `journal_key` is a consecutive surrogate key starting at `first_key`. Pass None to omit it and
    skip the sort. Amounts stay unsigned; the account dimension holds the sign.
    """
    rules = read_stored_rules(mart)
    books = Books(
        journal, *_read_master_dimensions(mart), mart.read(PRODUCT_WEIGHTS_TABLE)
    )
    ledger = JournalLedger(books, rules)
    columns = [*DIMENSION_TABLES, "raw_amount"]
    fact_df = (
        ledger.rows(columns)
        if first_key is None
        else _add_surrogate_keys(ledger, columns, first_key)
    )
    fact_df = fact_df.withColumnRenamed("raw_amount", "amount")
    period_columns = calendar_columns(
        date_from_key("date_key"), ["year", "month", "year_month"]
    )
    return fact_df.withColumns({"currency": F.lit(rules.currency), **period_columns})


def read_mart_ledger(mart: Snapshot) -> MartLedger:
    """Return the signed ledger of a mart snapshot."""
    return MartLedger(
        mart.read(FACT_TABLE),
        *_read_master_dimensions(mart),
        read_stored_rules(mart).calendar,
    )


def open_mart(spark: SparkSession, store_dir: str) -> MartLedger:
    """Return the signed ledger of the latest mart published in `store_dir`."""
    return read_mart_ledger(Store(spark, store_dir).snapshot())


def read_stored_rules(mart: Snapshot) -> Rules:
    """Read the rules used to load `mart`, except the chart, which its account dimension replaces."""
    if "mart" not in mart.properties:
        raise FileNotFoundError("no mart has been published in this store")
    properties = mart.properties["mart"]
    return Rules(
        calendar=Calendar(*properties["years"]),
        overhead_product=properties["overhead_product"],
        currency=properties["currency"],
    )


def count_table_rows(snapshot: Snapshot, tables: Iterable[str]) -> DataFrame:
    """Return each table's name, without the layer prefix, and its row count."""
    return union_all(
        snapshot.read(table).select(
            F.lit(table.rpartition("/")[2]).alias("table_name"),
            F.count("*").alias("row_count"),
        )
        for table in tables
    )


def _add_surrogate_keys(
    ledger: JournalLedger, columns: list[str], first_key: int
) -> DataFrame:
    """Assign `journal_key`, sorting on numeric keys (which follow ID order) with actuals first.

    Rows are counted per day and account, and postings are shuffled before product allocation.
    """
    group_keys = ["posting_date", "account_id"]
    group_sizes = ledger.totals(group_keys).select(
        *group_keys, F.col("ledger_rows").alias("size")
    )
    sort_keys = [
        "costcenter_key",
        F.desc("scenario_key"),
        "product_key",
        "voucher",
        "raw_amount",
    ]
    postings = ledger.entries(columns)
    allocate = partial(ledger.shares_of, columns=columns)
    numbered_df = add_row_numbers_from_sizes(
        postings, "journal_key", group_sizes, sort_keys, allocate, columns
    )
    return numbered_df.withColumn("journal_key", F.col("journal_key") + (first_key - 1))


def _read_master_dimensions(mart: Snapshot) -> list[DataFrame]:
    return [
        mart.read(DIMENSION_TABLES[key])
        for key in ("account_key", "costcenter_key", "product_key")
    ]
