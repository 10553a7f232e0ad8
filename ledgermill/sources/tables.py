"""Readers for the input tables, stored in one folder as NAME.parquet (a file or a folder)."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from ledgermill.sources.schemas import EXTRACT_TABLES, get_schema_ddl


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(get_schema_ddl(name)).parquet(f"{folder}/{name}.parquet")


@dataclass(frozen=True)
class Books:
    """A journal with its associated master data and product weights."""

    journal: DataFrame
    accounts: DataFrame
    cost_centers: DataFrame
    products: DataFrame
    product_weights: DataFrame

    @property
    def extracts(self) -> dict[str, DataFrame]:
        """The four tables that the bookkeeping system delivers, keyed by name."""
        return {name: getattr(self, name) for name in EXTRACT_TABLES}


def read_books(spark: SparkSession, folder: str) -> Books:
    """Read the journal, master data and product weights from `folder`."""
    return Books(*(read_table(spark, folder, field.name) for field in fields(Books)))
