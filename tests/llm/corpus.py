"""Small synthetic test corpora and brute-force reference implementations."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.registry import load_sql_statements
from tests.support import make_arrow_table, make_df

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "12 345 !?",
    "x",
    "é\0\U0001f600 漢字",
    "ab " * 400_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    id size count block column row component part rank score key first copies digest payload vector
    tokens piece group lot found encoded repeated n_tokens refers_to record_type
""".split()


def generate_words(
    count: int, seed: object, syllables: str = "ka lo mi su te ra ni vo pe du"
) -> list[str]:
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(count: int, seed: object, **options: str) -> str:
    return " ".join(generate_words(count, seed, **options))


def document_rows(texts: Iterable[str | None], lang: str | None = "aa") -> list[tuple]:
    return [
        (doc_id, text, lang, "test", text and len(text) or None)
        for doc_id, text in enumerate(texts)
    ]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with zero-based IDs and extra columns to expose name collisions."""
    return with_conflicting_columns(
        make_df(spark, TABLES["documents"], document_rows(texts))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def write_tables(directory: Path, **tables: Sequence[tuple]) -> str:
    """Write all corpus tables to `directory` and return its path. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def read_rows(directory: Path, name: str) -> list[dict]:
    return pq.read_table(directory / f"{name}.parquet").to_pylist()


def run_reference_sql(directory: Path | str, name: str) -> pa.Table:
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{directory}/{table}.parquet").create_view(table)
    return connection.sql(load_sql_statements()[name]).to_arrow_table()


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    neighbours = {node: set() for node in ids}
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    component_ids = {}
    for start in sorted(neighbours):
        frontier = {start} - component_ids.keys()
        while frontier:
            component_ids.update(dict.fromkeys(frontier, start))
            frontier = {
                neighbour
                for node in frontier
                for neighbour in neighbours[node]
                if neighbour not in component_ids
            }
    return component_ids
