"""Period close: consolidate the journal, CSV deliveries and corrections into a published mart."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.arithmetic import money
from ledgermill.functions.columns import alias_columns
from ledgermill.functions.dates import calendar_columns
from ledgermill.model import DEFAULT_RULES, Rules
from ledgermill.operators.joins import union_all
from ledgermill.operators.mart import star
from ledgermill.operators.mart.corrections import CorrectionBatch
from ledgermill.operators.measures.evaluation import evaluate
from ledgermill.plans.raw_layer import MERGED_CORRECTIONS, read_raw, screened, write_raw
from ledgermill.plans.reload import REJECTED_POSTINGS, load_postings
from ledgermill.session import run_concurrently
from ledgermill.sources.schemas import JOURNAL
from ledgermill.sources.scratch import discard, materialize
from ledgermill.sources.store import Release, Store
from ledgermill.sources.tables import Books

CLOSING_REPORT = "audit/closing"

COUNT_COLUMNS = """
    journal_rows delivered_rows repeat_rows removed_rows added_rows rejected_rows loaded_rows
""".split()
RESULT_MEASURES = ("ebit_act", "ebit_plan")


def close_books(
    spark: SparkSession,
    books: Books,
    lines: DataFrame,
    corrections: DataFrame,
    target: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Atomically publish the consolidated journal and its mart to `target`.

    The journal is unioned with the valid CSV `lines`, deduplicated and then corrected. Invalid
    lines and postings that produce no ledger row are quarantined with their rejection reasons.

    Returns a row count reconciliation and the published EBIT per posting month. The counts
    satisfy: journal + delivered - duplicates - removed + added = rejected + loaded.
    """
    with Store(spark, target).publish() as release:
        deduplicated, batch, _ = run_concurrently(
            spark,
            [
                lambda: _deduplicate_postings(release, books.journal, lines),
                lambda: CorrectionBatch(corrections),
                lambda: star.write_dimensions(release, books, rules),
            ],
        )
        write_raw(release, {"journal": batch.apply_to(deduplicated.select(*JOURNAL))})
        release.write(MERGED_CORRECTIONS, batch.changes)
        load_postings(
            release, replace(books, journal=read_raw(release, "journal")), rules
        )
        release.write(
            CLOSING_REPORT, _reconcile_row_counts(release, deduplicated, batch)
        )
    discard(deduplicated, batch.changes)
    return release.read(CLOSING_REPORT)


def _deduplicate_postings(
    release: Release, journal: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return distinct postings with their occurrence counts in the journal and the deliveries."""
    with screened(release, lines) as postings:
        journal_postings = journal.select(*JOURNAL, F.lit(False).alias("delivered"))
        combined = journal_postings.unionByName(
            postings.withColumn("delivered", F.lit(True))
        )
        counts = {
            "journal_rows": F.count_if(~F.col("delivered")),
            "delivered_rows": F.count_if("delivered"),
        }
        return materialize(combined.groupBy(*JOURNAL).agg(*alias_columns(counts)))


def _reconcile_row_counts(
    release: Release, deduplicated: DataFrame, batch: CorrectionBatch
) -> DataFrame:
    """Reconcile input counts from the sources with output counts from the newly written tables."""

    def select_counts(postings: DataFrame, **counts: Column | int) -> DataFrame:
        month_columns = calendar_columns(F.col("posting_date"), ["year", "month"])
        count_columns = {
            name: F.lit(counts.get(name, 0)).cast("bigint") for name in COUNT_COLUMNS
        }
        return postings.select(alias_columns(month_columns | count_columns))

    journal_rows = F.col("journal_rows")
    delivered_rows = F.col("delivered_rows")
    duplicate_rows = journal_rows + delivered_rows - 1
    is_added = F.isnotnull("change_id")
    stage_counts = [
        select_counts(
            deduplicated,
            journal_rows=journal_rows,
            delivered_rows=delivered_rows,
            repeat_rows=duplicate_rows,
        ),
        select_counts(batch.removed_from(deduplicated), removed_rows=1),
        select_counts(read_raw(release, "journal"), added_rows=is_added, loaded_rows=1),
        select_counts(release.read(REJECTED_POSTINGS), rejected_rows=1, loaded_rows=-1),
    ]
    return (
        union_all(stage_counts)
        .unionByName(
            evaluate(star.read_mart_ledger(release), RESULT_MEASURES),
            allowMissingColumns=True,
        )
        .groupBy("year", "month")
        .agg(
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
            *(money(F.sum(name)).alias(name) for name in RESULT_MEASURES),
        )
    )
