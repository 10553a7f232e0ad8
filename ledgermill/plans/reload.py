"""Nightly full reload of the raw layer and star schema from four CSV extracts."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgermill.model import DEFAULT_RULES, ConstraintViolation, Rules
from ledgermill.operators.mart import star
from ledgermill.operators.quality.constraints import check_columns
from ledgermill.operators.quality.integrity import rejected_postings
from ledgermill.plans.raw_layer import RAW_JOURNAL, read_raw, write_raw
from ledgermill.session import run_concurrently
from ledgermill.sources.extracts import read_extracts
from ledgermill.sources.store import Release, Snapshot, Store
from ledgermill.sources.tables import Books

COLUMN_REPORT = "audit/columns"
REJECTED_POSTINGS = "quarantine/postings"

log = logging.getLogger(__name__)


def full_reload(
    spark: SparkSession,
    source: str,
    target: str,
    product_weights: DataFrame,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
    line_breaks: bool = False,
    after_step: Callable[[str], None] = lambda step: log.info(
        "reload: %s written", step
    ),
) -> DataFrame:
    """Rebuild all tables in `target` from the extracts in `source`, and return their row counts.

    Readers see the previous tables until the new ones are complete. To restart an interrupted
    run, call this function again. A missing extract or a duplicate master data id fails the run.
    Missing or over-length values fail it if `strict`, and are otherwise only reported in
    `audit/columns`. Postings excluded from the fact table are written to `quarantine/postings`.
    `after_step` is called with "raw tables", "dimensions" and "fact" as each step completes.
    `line_breaks` allows multiline values in the delivered files; see `read_extracts`.
    """
    extracts = read_extracts(spark, source, line_breaks=line_breaks)
    store = Store(spark, target)
    with store.publish() as release:
        write_raw(release, extracts)
        after_step("raw tables")
        raw_tables = {name: read_raw(release, name) for name in extracts}
        books = Books(**raw_tables, product_weights=product_weights)
        run_concurrently(
            spark,
            [
                lambda: _report_columns(release, books, strict),
                lambda: star.write_dimensions(release, books, rules),
            ],
        )
        after_step("dimensions")
        load_postings(release, books, rules)
        after_step("fact")
    return row_count_audit(store.snapshot())


def load_postings(release: Release, books: Books, rules: Rules) -> None:
    """Overwrite the fact table and quarantine the postings excluded from it."""
    run_concurrently(
        release.spark,
        [
            lambda: star.write_fact(release, books.journal),
            lambda: release.write(REJECTED_POSTINGS, rejected_postings(books, rules)),
        ],
    )


def row_count_audit(snapshot: Snapshot) -> DataFrame:
    """Return the row counts of the raw journal, the six dimensions and the fact table."""
    return star.count_table_rows(
        snapshot, [RAW_JOURNAL, *star.DIMENSION_TABLES.values(), star.FACT_TABLE]
    )


def _report_columns(release: Release, books: Books, strict: bool) -> None:
    release.write(COLUMN_REPORT, check_columns(books.extracts))
    violations = [
        f"{row.table_name}.{row.column_name}: {row.missing} missing, {row.too_long} too long"
        for row in release.read(COLUMN_REPORT).where("NOT ok").collect()
    ]
    if violations and strict:
        raise ConstraintViolation(sorted(violations))
    for violation in sorted(violations):
        log.warning("reload: %s", violation)
