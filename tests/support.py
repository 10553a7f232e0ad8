"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timezone
from decimal import Decimal
from functools import cache
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgermill import sizing
from ledgermill.operators.mart.ledger import JournalLedger
from ledgermill.sources.schemas import JOURNAL, SCHEMAS, get_schema_ddl
from ledgermill.sources.tables import Books

# Spark planning and scheduling dominate query time on small tables, so run queries concurrently.
MAX_CONCURRENT_QUERIES = 6

# Master data for a small fictional company.
ACCOUNTS = [
    ("4000", "Tea sales", "Erlös"),
    ("4100", "Pot sales", "Erlös"),
    ("4200", "Cup sales", "Erlös"),
    ("5000", "Purchases", "Aufwand"),
    ("5400", "Breakage", "Aufwand"),
    ("6000", "Wages", "Aufwand"),
    ("6300", "Upkeep", "Aufwand"),
    ("6310", "Upkeep", "Aufwand"),
]
COST_CENTERS = [
    ("K1", "Counter", "Shop", "E1"),
    ("K2", "Window", "Shop", "E1"),
    ("K3", "Desk", "Office", "E2"),
]
PRODUCTS = [
    ("P1", "Tea", "Ware", "Volumen"),
    ("P2", "Pots", "Ware", "Standard"),
    ("P3", "Cups", "Ware", "Hochmarge"),
    ("PRD-900", "Gemeinkosten", "Intern", "n/a"),
]
PRODUCT_WEIGHTS = [
    ("4000", "P1", "1"),
    ("4100", "P2", "1"),
    ("4200", "P3", "1"),
    ("5000", "P1", "0.75"),
    ("5000", "P2", "0.25"),
]


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table for an input table name or DDL schema, coercing dates and decimals."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(get_schema_ddl(schema) if schema in SCHEMAS else schema)
    )
    records = [
        {
            field.name: _coerce_value(value, field.type)
            for field, value in zip(arrow_schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_posting(
    day: str | None, account_id: str | None, amount: object, **overrides: object
) -> tuple:
    """Build a journal row, by default an actual for cost centre K1 on the account's normal side."""
    year, month = (int(day[:4]), int(day[5:7])) if day else (None, None)
    side = "H" if (account_id or "").startswith("4") else "S"
    values = (day, "V", account_id, "K1", amount, side, "text", "Ist", year, month)
    defaults = dict(zip(JOURNAL, values, strict=True))
    assert overrides.keys() <= defaults.keys()
    return tuple({**defaults, **overrides}.values())


def make_plan_posting(
    day: str, account_id: str, amount: object, **overrides: object
) -> tuple:
    return make_posting(day, account_id, amount, scenario_id="Plan", **overrides)


def make_correction(
    change_id: int, hour: int, voucher: str, posting: tuple | None
) -> tuple:
    """Build a correction that sets `voucher` to `posting`, or cancels it if `posting` is None."""
    fields = list(posting or [None] * len(JOURNAL))
    fields[list(JOURNAL).index("voucher")] = voucher
    return (
        change_id,
        datetime(2024, 10, 1, hour, tzinfo=timezone.utc),
        posting is None,
        *fields,
    )


def make_books(
    spark: SparkSession, journal: Iterable[tuple], **tables: Iterable[tuple]
) -> Books:
    """Build `Books` from `journal` and the default master data, with overrides from `tables`."""
    defaults = {
        "journal": journal,
        "accounts": ACCOUNTS,
        "cost_centers": COST_CENTERS,
        "products": PRODUCTS,
        "product_weights": PRODUCT_WEIGHTS,
    }
    return Books(
        **{
            name: make_df(spark, name, rows)
            for name, rows in {**defaults, **tables}.items()
        }
    )


def make_ledger(
    spark: SparkSession, *journal: tuple, **tables: Iterable[tuple]
) -> JournalLedger:
    return JournalLedger(make_books(spark, journal, **tables))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `df` as sorted tuples with nulls first, selecting only `columns` if given."""
    rows = (
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    )
    return sort_rows(rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use a tolerance."""
    actual_table = _sort_table(actual)
    expected_table = _sort_table(expected)
    assert actual_table.column_names == expected_table.column_names
    assert actual_table.schema.types == expected_table.schema.types
    assert len(actual_table) == len(expected_table)
    for name in actual_table.column_names:
        if pa.types.is_floating(actual_table[name].type):
            assert (
                actual_table[name].is_null().equals(expected_table[name].is_null())
            ), name
            np.testing.assert_allclose(
                actual_table[name], expected_table[name], 1e-8, 1e-9, err_msg=name
            )
        elif not actual_table[name].equals(expected_table[name]):
            pairs = zip(actual_table.to_pylist(), expected_table.to_pylist())
            raise AssertionError(
                next((name, a, b) for a, b in pairs if a[name] != b[name])
            )


def run_sql(data_dir: Path, statement: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in `data_dir`."""
    return _connect_duckdb(data_dir).sql(statement).to_arrow_table()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


@contextmanager
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Temporarily treat every table as too large to broadcast."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        patch.object(sizing, "ALWAYS_SMALL_BYTES", -1),
    ):
        yield


@cache
def _connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = data_dir / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    return value


def list_scratch_tables(spark: SparkSession) -> set[Path]:
    """Return the paths of the intermediate tables in the session's checkpoint directory."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("stage-*"))
