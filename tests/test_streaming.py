"""Test that streaming matches batch output regardless of batching, restarts and replays."""

from __future__ import annotations

import shutil
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgermill.plans.maintenance import compact
from ledgermill.plans.raw_layer import read_raw
from ledgermill.registry import load_sql_statements
from ledgermill.sources.files import Folder
from ledgermill.sources.schemas import MASTER_TABLES
from ledgermill.sources.store import Store
from ledgermill.streaming import ingest, monitors
from ledgermill.streaming.batches import read_books_stream, read_table_stream
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_books,
    make_correction,
    make_plan_posting,
    make_posting,
    collect_sorted_rows,
    run_sql,
)

STATIC_TABLES = (*MASTER_TABLES, "product_weights")


@pytest.fixture
def sample(data_root):
    return data_root / "sf0.001"


@pytest.fixture
def expected(sample):
    return lambda name: run_sql(sample, load_sql_statements()[name])


@pytest.fixture
def run_with_crashes(spark, sample, tmp_path, monkeypatch):
    """Stream a table in three random batches, crashing once before and once after publishing."""
    source_dir = tmp_path / "inbox"
    target_dir = str(tmp_path / "target")
    original_create_once = Folder.create_once

    def simulate_crash(*manifest_args, after_publish):
        if after_publish:
            original_create_once(*manifest_args)
        raise OSError("power cut")

    def run(job, table, as_books=False):
        (source_dir / f"{table}.parquet").mkdir(parents=True)
        for name in STATIC_TABLES:
            shutil.copyfile(sample / f"{name}.parquet", source_dir / f"{name}.parquet")
        read_stream = (
            read_books_stream if as_books else partial(read_table_stream, name=table)
        )
        rows = pq.read_table(sample / f"{table}.parquet")
        batch_indices = np.array_split(
            np.random.default_rng(1).permutation(len(rows)), 3
        )
        for batch_id, after_publish in enumerate([None, False, True]):
            pq.write_table(
                rows.take(batch_indices[batch_id]),
                source_dir / f"{table}.parquet/{batch_id}.parquet",
            )
            if after_publish is not None:
                with monkeypatch.context() as patch:
                    patch.setattr(
                        Folder,
                        "create_once",
                        lambda *args: simulate_crash(
                            *args, after_publish=after_publish
                        ),
                    )
                    with pytest.raises(StreamingQueryException, match="power cut"):
                        job(
                            read_stream(spark, str(source_dir)), target_dir
                        ).awaitTermination()
            job(read_stream(spark, str(source_dir)), target_dir).awaitTermination()
        snapshot = Store(spark, target_dir).snapshot()
        assert snapshot.number == 3
        return snapshot

    return run


def test_lines_are_ingested_exactly_once(run_with_crashes, expected):
    snapshot = run_with_crashes(ingest.take_in_extracts, "journal_csv")
    assert_same_rows(ingest.file_tallies(snapshot), expected("stream_extract_intake"))
    assert_same_rows(read_raw(snapshot, "journal"), expected("load_journal_csv"))
    assert_same_rows(snapshot.read(ingest.REJECTED_LINES), expected("extract_rejects"))


def test_postings_are_written_to_ledger_or_quarantine_exactly_once(
    run_with_crashes, expected
):
    snapshot = run_with_crashes(ingest.append_to_ledger, "journal", as_books=True)
    assert_same_rows(snapshot.read(ingest.LEDGER), expected("signed_ledger"))
    assert_same_rows(
        snapshot.read(ingest.REJECTED_POSTINGS).drop("broken_rules"),
        expected("rejected_postings").drop_columns("broken_rules"),
    )
    assert all("/year=" in folder for folder in snapshot.folders(ingest.LEDGER))


def test_deduplicates_across_restarts(run_with_crashes, expected):
    snapshot = run_with_crashes(ingest.drop_redeliveries, "journal")
    deduplicated_df = ingest.distinct_postings(snapshot)
    assert_same_rows(deduplicated_df, expected("stream_dedupe_postings"))


def test_deduplicates_across_restarts_without_broadcast(
    run_with_crashes, expected, no_broadcast
):
    snapshot = run_with_crashes(ingest.drop_redeliveries, "journal")
    deduplicated_df = ingest.distinct_postings(snapshot)
    assert_same_rows(deduplicated_df, expected("stream_dedupe_postings"))


def test_stream_resumes_after_compaction(spark, tmp_path):
    target_dir = str(tmp_path / "target")
    table = ingest.DISTINCT_POSTINGS
    old, new, undated = (
        make_posting(day, "4000", 1) for day in ("2022-01-01", "2024-01-01", None)
    )
    newer = make_posting("2024-01-02", "4000", 1)
    (tmp_path / "journal.parquet").mkdir()

    def ingest_batch(name, *rows):
        pq.write_table(
            make_arrow_table("journal", rows),
            tmp_path / f"journal.parquet/{name}.parquet",
        )
        journal_stream = read_table_stream(spark, str(tmp_path), "journal")
        ingest.drop_redeliveries(journal_stream, target_dir).awaitTermination()
        return Store(spark, target_dir).snapshot()

    ingest_batch("first", old, new, undated)
    folders_before = ingest_batch("second", newer, undated).folders(table)
    folders_after = compact(spark, target_dir, table).folders(table)
    assert (
        len(folders_before),
        len(folders_after),
        len({*folders_before} & {*folders_after}),
    ) == (4, 3, 2)
    deduplicated_df = ingest.distinct_postings(ingest_batch("third", old, new, newer))
    assert_same_rows(
        deduplicated_df, make_arrow_table("journal", [old, new, newer, undated])
    )


@pytest.mark.parametrize("copies", [1, 100_000])
def test_deduplicates_postings_with_invalid_dates(spark, tmp_path, copies):
    # Synthetic date typos: the years 0 and 20240, and 10 October 1582.
    dates = pa.array([-719_528, 6_672_980, -141_432, None, 19_000], pa.int32()).cast(
        pa.date32()
    )
    rows = make_arrow_table("journal", [make_posting(None, "4000", 1)] * 5)
    rows = rows.set_column(0, "posting_date", dates)
    (tmp_path / "journal.parquet").mkdir()
    for batch_id, batch in enumerate(
        [rows[:4], rows.take(np.tile(np.arange(5), copies))]
    ):
        pq.write_table(batch, tmp_path / f"journal.parquet/{batch_id}.parquet")
        journal_stream = read_table_stream(spark, str(tmp_path), "journal")
        ingest.drop_redeliveries(
            journal_stream, str(tmp_path / "target")
        ).awaitTermination()
    deduplicated_df = ingest.distinct_postings(
        Store(spark, str(tmp_path / "target")).snapshot()
    )
    assert_same_rows(deduplicated_df, rows)


def test_small_correction_batch_does_not_rewrite_existing_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ingest, "COMPACTION_FOLDERS", 2)
    source_dir = tmp_path / "journal_corrections.parquet"
    target_dir = str(tmp_path / "target")
    source_dir.mkdir()

    def ingest_batch(hour, num_vouchers):
        changes = [
            make_correction(hour * 10**6 + n, hour, f"V{n}", None)
            for n in range(num_vouchers)
        ]
        pq.write_table(
            make_arrow_table("journal_corrections", changes),
            source_dir / f"{hour}.parquet",
        )
        corrections_stream = read_table_stream(
            spark, str(tmp_path), "journal_corrections"
        )
        ingest.merge_corrections(corrections_stream, target_dir).awaitTermination()
        return Store(spark, target_dir).snapshot()

    initial = ingest_batch(5, 5000)
    after_small = ingest_batch(9, 100)
    after_large = ingest_batch(1, 10_000)
    assert after_small.folders(ingest.VOUCHERS)[:-1] == initial.folders(ingest.VOUCHERS)
    assert spark.read.parquet(after_small.folders(ingest.VOUCHERS)[-1]).count() == 100
    assert ingest.corrected_vouchers(after_small).count() == 5000
    compacted_df = after_large.read(ingest.VOUCHERS).selectExpr(
        "hour(changed_at) AS hour"
    )
    assert collect_sorted_rows(compacted_df.groupBy("hour").count()) == [
        (1, 5000),
        (5, 4900),
        (9, 100),
    ]


def test_resuming_without_checkpoint_raises(spark, sample, tmp_path):
    with Store(spark, str(tmp_path)).publish() as release:
        release.properties["last_batch:drop_redeliveries"] = 7
    with pytest.raises(FileNotFoundError, match="lost its checkpoint"):
        ingest.drop_redeliveries(
            read_table_stream(spark, str(sample), "journal"), str(tmp_path)
        )


def test_merge_keeps_latest_change_regardless_of_arrival_order(
    run_with_crashes, expected
):
    snapshot = run_with_crashes(ingest.merge_corrections, "journal_corrections")
    vouchers_df = ingest.corrected_vouchers(snapshot)
    assert_same_rows(vouchers_df, expected("stream_corrections_merge"))


def test_pl_monitor_aggregates_late_data_by_posting_month(run_with_crashes, expected):
    snapshot = run_with_crashes(monitors.monitor_pl, "journal", as_books=True)
    metrics_df = snapshot.read(monitors.PL_MONITOR).drop(monitors.PERIOD)
    assert_same_rows(metrics_df, expected("stream_pl_monitor"))


def test_open_budget_alerts_match_batch_result(run_with_crashes, expected):
    snapshot = run_with_crashes(monitors.watch_budget, "journal", as_books=True)
    alerts_df = snapshot.read(monitors.BUDGET_ALERTS).drop(monitors.PERIOD)
    assert_same_rows(alerts_df, expected("stream_budget_alerts"))


def test_read_table_stream_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table journal"):
        read_table_stream(spark, str(tmp_path), "journal")


def test_running_stream_opens_updates_and_clears_alert(spark, tmp_path):
    books = make_books(spark, [])
    target_dir = str(tmp_path / "target")
    for name in STATIC_TABLES:
        pq.write_table(getattr(books, name).toArrow(), tmp_path / f"{name}.parquet")
    (tmp_path / "journal.parquet").mkdir()
    steps = [
        (make_plan_posting("2022-01-31", "6000", 100), []),
        (make_posting("2022-01-03", "6000", 50), [(0.5, False)]),
        (make_posting("2024-06-01", "4000", 1), [(0.5, False)]),
        (make_posting("2022-01-04", "6300", 70), [(-0.2, True)]),
        (make_posting("2022-01-05", "6300", -15), []),
    ]
    books_stream = read_books_stream(spark, str(tmp_path))
    query = monitors.watch_budget(books_stream, target_dir, every="0 seconds")
    try:
        for batch_id, (posting, expected_alerts) in enumerate(steps):
            pq.write_table(make_arrow_table("journal", [posting]), tmp_path / "upload")
            (tmp_path / "upload").rename(
                tmp_path / f"journal.parquet/{batch_id}.parquet"
            )
            query.processAllAvailable()
            alerts_df = Store(spark, target_dir).read(monitors.BUDGET_ALERTS)
            assert (
                collect_sorted_rows(alerts_df, "opex_var_pct", "overspent")
                == expected_alerts
            )
    finally:
        query.stop()
