"""CSV extracts of the journal and master data: UTF-8, one header per file, RFC 4180 quoting."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgermill.functions.csv_fields import parse_decimal
from ledgermill.session import run_concurrently
from ledgermill.sizing import repartition_if_small
from ledgermill.sources.files import Folder
from ledgermill.sources.schemas import EXTRACT_TABLES, SCHEMAS, get_schema_ddl
from ledgermill.sources.store import Release, Snapshot, Store

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which the parser would then drop from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap each file at a size that one task can handle.
ROWS_PER_FILE = 1_000_000

GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Extract file names used by German bookkeeping systems.
GERMAN_FILE_NAMES = {
    "journal": "buchungsjournal.csv",
    "accounts": "kontenplan.csv",
    "cost_centers": "kostenstellen.csv",
    "products": "produktkatalog.csv",
}


def write_extracts(
    release: Release, tables: Mapping[str, DataFrame], gzip: bool = False
) -> None:
    """Overwrite the named extracts. Values round-trip, except that empty strings become null.

    With `gzip` the files are compressed; the loaders decompress them transparently.
    """
    compression = GZIP_OPTIONS if gzip else {}

    def write_extract(name: str, rows: DataFrame) -> None:
        extract = repartition_if_small(rows.select(*SCHEMAS[name]))
        writer = extract.write.options(maxRecordsPerFile=ROWS_PER_FILE, **compression)
        writer.csv(
            release.reserve(f"extracts/{name}"),
            emptyValue="",
            lineSep="\n",
            **CSV_OPTIONS,
        )

    run_concurrently(
        release.spark, (partial(write_extract, *table) for table in tables.items())
    )


def export_extracts(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str,
    gzip: bool = False,
) -> None:
    """Atomically publish `tables` as CSV extracts in `folder`."""
    with Store(spark, folder).publish() as release:
        write_extracts(release, tables, gzip)


def read_extracts(
    spark: SparkSession,
    folder: str,
    names: Iterable[str] = EXTRACT_TABLES,
    line_breaks: bool = False,
) -> dict[str, DataFrame]:
    """Read the extracts in `folder`, applying schemas by position and ignoring headers.

    `folder` holds either an export from this library or external files such as `journal.csv`.
    A missing extract raises immediately. A record that does not match its schema, or a number that
    would need rounding to fit its type, fails the job that reads it.

    External files are split across tasks, so multiline values produce malformed records. Pass
    `line_breaks=True` to support them, which limits parallelism to one task per file. Exports
    always support multiline values, because their file size is bounded.
    """
    store = Store(spark, folder)
    snapshot = store.snapshot()

    def read_extract(name: str) -> DataFrame:
        if f"extracts/{name}" in snapshot:
            return read_export(snapshot, name)
        return _read_csv(
            spark, [_find_extract_file(store.root, name)], name, line_breaks
        )

    return {name: read_extract(name) for name in names}


def read_export(snapshot: Snapshot, name: str) -> DataFrame:
    """Read an extract written by `write_extracts`."""
    return _read_csv(
        snapshot.spark, snapshot.folders(f"extracts/{name}"), name, line_breaks=True
    )


def _read_csv(
    spark: SparkSession, paths: list[str], table: str, line_breaks: bool
) -> DataFrame:
    """Read CSV files with the schema of `table`, failing on malformed records.

    Decimals are read as strings first, because Spark's reader would parse "1,5" as 15.
    """
    decimals = {
        name: dtype
        for name, dtype in SCHEMAS[table].items()
        if dtype.startswith("decimal")
    }
    schema = get_schema_ddl(table, **dict.fromkeys(decimals, "string"))
    # With column pruning enabled, the parser would not detect truncated records.
    reader = spark.read.option("columnPruning", False)
    rows = reader.csv(
        paths, schema, mode="FAILFAST", multiLine=line_breaks, **CSV_OPTIONS
    )
    return rows.withColumns(
        {name: parse_decimal(name, dtype) for name, dtype in decimals.items()}
    )


def _find_extract_file(folder: Folder, name: str) -> str:
    for file_name in filter(None, (f"{name}.csv", GERMAN_FILE_NAMES.get(name))):
        if folder.exists(file_name):
            return folder.path(file_name)
    raise FileNotFoundError(f"{folder.location} has no extract of {name}")
