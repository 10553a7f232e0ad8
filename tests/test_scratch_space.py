"""Check that jobs that publish results clean up their tables in the shared scratch directory."""

from __future__ import annotations

from ledgermill.operators.mart.star import load_mart
from ledgermill.plans.maintenance import apply_corrections
from ledgermill.plans.raw_layer import write_raw
from ledgermill.plans.reporting import REPORTS, refresh_reports
from ledgermill.sources.scratch import materialize
from ledgermill.sources.store import Store
from ledgermill.sources.tables import read_books, read_table
from ledgermill.streaming.batches import publish_batches, read_table_stream
from tests.support import list_scratch_tables


def test_load_report_and_correction_jobs_clean_up_scratch_tables(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.001")
    mart_dir = f"{tmp_path}/mart"
    initial_tables = list_scratch_tables(spark)
    load_mart(spark, read_books(spark, data_dir), mart_dir)
    assert refresh_reports(spark, mart_dir, f"{tmp_path}/reports").count() == len(
        REPORTS
    )
    with Store(spark, mart_dir).publish() as release:
        write_raw(release, {"journal": read_table(spark, data_dir, "journal")})
    apply_corrections(
        spark, read_table(spark, data_dir, "journal_corrections"), mart_dir
    )
    assert list_scratch_tables(spark) == initial_tables


def test_micro_batch_cleans_up_scratch_tables(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    initial_tables = list_scratch_tables(spark)

    def append_batch(batch_df, release):
        release.append("copy", materialize(batch_df))

    stream = read_table_stream(spark, data_dir, "journal")
    publish_batches(stream, str(tmp_path), "copy", append_batch).awaitTermination()
    assert list_scratch_tables(spark) == initial_tables
    copied_df = Store(spark, str(tmp_path)).read("copy")
    assert copied_df.count() == read_table(spark, data_dir, "journal").count()
