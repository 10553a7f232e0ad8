"""Test that task count, not task size, grows with the input and that jobs limit data movement."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from ledgermill import sizing
from ledgermill.model import ConstraintViolation
from ledgermill.operators import numbering
from ledgermill.operators.joins import repartition_for_aggregation, sum_by_keys
from ledgermill.operators.mart import star
from ledgermill.operators.mart.corrections import CorrectionBatch
from ledgermill.plans import raw_layer, reload
from ledgermill.registry import discover_queries, load_sql_statements
from ledgermill.session import MAX_FILE_WRITERS_KEY
from ledgermill.sources.extracts import export_extracts
from ledgermill.sources.store import Store
from ledgermill.sources.tables import read_books
from ledgermill.streaming import ingest
from ledgermill.streaming.batches import read_books_stream
from tests.support import (
    assert_same_rows,
    make_books,
    make_correction,
    make_df,
    make_posting,
    collect_sorted_rows,
    run_sql,
    setting,
)
from tests.test_scaling import largest_partition_fraction, get_physical_plan

NUM_TASKS = 13

# Skewed cost centres are pre-aggregated using the session's shuffle partition count.
PRE_AGGREGATION_TASKS = 8


@pytest.fixture
def large_books(spark, data_root, monkeypatch):
    """Return a data directory whose journal is treated as large, and its expected task count."""
    data_dir = data_root / "sf0.001"
    size_bytes = sizing.estimated_bytes(
        spark.read.parquet(str(data_dir / "journal.parquet"))
    )
    monkeypatch.setattr(sizing, "SUMMING_BYTES", size_bytes // NUM_TASKS + 1)
    return data_dir, max(NUM_TASKS, spark.sparkContext.defaultParallelism)


@pytest.fixture
def open_files(spark, monkeypatch):
    """Record each partitioned write's open file limit, with the session set to Spark's default."""
    original_parquet = DataFrameWriter.parquet
    writer_limits = []

    def parquet_spy(writer, path, **options):
        if options.get("partitionBy"):
            writer_limits.append(writer._spark.conf.get(MAX_FILE_WRITERS_KEY))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    with setting(spark, MAX_FILE_WRITERS_KEY, "0"):
        yield writer_limits
        assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "0"


@pytest.fixture
def corrected_journal(spark, no_broadcast):
    """Return a journal and a correction batch that is treated as too large to broadcast."""
    old = make_posting("2024-02-29", "4000", 5)
    new = make_posting("2024-03-01", "4000", 7)
    postings = [
        make_posting("2024-02-29", "4000", 5, voucher=name) for name in [*"AABCC", None]
    ]
    changes = [(1, 1, "A", old), (2, 2, "A", new), (3, 1, "B", None), (4, 1, "D", new)]
    corrections_df = make_df(
        spark, "journal_corrections", [make_correction(*fields) for fields in changes]
    )
    return make_df(spark, "journal", postings), CorrectionBatch(corrections_df)


def get_validated_plan(spark, data_dir, name):
    result_df = discover_queries()[name](spark, str(data_dir))
    plan = get_physical_plan(result_df)
    actual = result_df.toArrow()
    assert_same_rows(
        actual, run_sql(data_dir, load_sql_statements()[name]).cast(actual.schema)
    )
    return plan


def shuffle_partition_counts(plan, column):
    """Return the partition count of each shuffle whose first key is `column`."""
    return [
        int(n) for n in re.findall(rf"partitioning\({column}#.*, (\d+)\), [A-Z]", plan)
    ]


def test_repartition_for_aggregation_preserves_sums_and_avoids_skew(spark):
    df = spark.range(30_000).selectExpr("nullif(id % 2 * id, 0) AS key", "id AS amount")
    repartitioned_df = repartition_for_aggregation(df, "key", ["amount"], 20)
    assert_same_rows(
        sum_by_keys(repartitioned_df, ["key"], ["amount"]),
        sum_by_keys(df, ["key"], ["amount"]),
    )
    assert largest_partition_fraction(repartitioned_df) < 0.07


def test_cube_task_count_scales_with_journal_size(spark, large_books):
    data_dir, num_tasks = large_books
    plan = get_validated_plan(spark, data_dir, "pl_drilldown_cube")
    assert shuffle_partition_counts(plan, "costcenter_id") == [
        num_tasks,
        PRE_AGGREGATION_TASKS,
    ]
    assert 3 * num_tasks in shuffle_partition_counts(plan, "year")


def test_stream_writes_ledger_without_sorting(spark, data_root, tmp_path, open_files):
    books_stream = read_books_stream(spark, str(data_root / "sf0.001"))
    ingest.append_to_ledger(books_stream, str(tmp_path)).awaitTermination()
    assert open_files == ["16"]


def test_gzip_extract_loads_unchanged_into_zstd_parquet(spark, tmp_path):
    books = make_books(
        spark, [make_posting("2024-02-29", "4000", 5, posting_text=' ä,"b"\n')] * 2
    )
    source_dir = tmp_path / "source"
    target_dir = tmp_path / "target"
    export_extracts(spark, {"journal": books.journal}, str(source_dir), gzip=True)
    assert list(source_dir.rglob("*.csv.gz")) and not list(source_dir.rglob("*.csv"))
    loaded = raw_layer.load_extracts(
        spark, str(source_dir), str(target_dir), ["journal"]
    )
    assert_same_rows(raw_layer.read_raw(loaded, "journal"), books.journal)
    row_groups = (
        pq.read_metadata(file).row_group(0) for file in target_dir.rglob("*.parquet")
    )
    assert {row_group.column(0).compression for row_group in row_groups} == {"ZSTD"}


def test_restatement_task_count_scales_with_journal_size(spark, large_books):
    data_dir, num_tasks = large_books
    repartition_tasks, pre_aggregation_tasks = shuffle_partition_counts(
        get_validated_plan(spark, data_dir, "restatement_report"), "costcenter_id"
    )
    assert (
        num_tasks <= repartition_tasks < 2 * num_tasks
        and pre_aggregation_tasks == PRE_AGGREGATION_TASKS
    )


def test_fact_rows_are_shuffled_before_allocation_join(
    spark, data_root, tmp_path, monkeypatch
):
    monkeypatch.setattr(numbering, "TASK_ROWS", 8000)
    data_dir = data_root / "sf0.001"
    books = read_books(spark, str(data_dir))
    mart = star.load_mart(spark, books, str(tmp_path))
    post_shuffle_plan, _ = get_physical_plan(star.fact_rows(mart, books.journal)).split(
        "Exchange hashpart"
    )
    assert "BroadcastHashJoin [account_id" in post_shuffle_plan
    actual = mart.read(star.FACT_TABLE).toArrow()
    assert_same_rows(
        actual,
        run_sql(data_dir, load_sql_statements()["fact_journal"]).cast(actual.schema),
    )


def test_posting_numbering_task_count_scales_with_journal_size(
    spark, large_books, monkeypatch
):
    data_dir, num_tasks = large_books
    original_materialize = numbering.materialize
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(numbering, "materialize", materialize_spy)
    get_validated_plan(spark, data_dir, "number_postings")
    assert (
        shuffle_partition_counts(plans[0], "costcenter_id")
        == shuffle_partition_counts(plans[0], "fiscal_year")
        == [num_tasks]
    )


def test_upsert_writes_journal_without_sorting(spark, data_root, open_files):
    get_validated_plan(spark, data_root / "sf0.001", "journal_upsert")
    assert open_files == ["16", "16"]


def test_large_correction_batch_uses_shuffled_hash_join_without_sorting(
    corrected_journal,
):
    journal_df, correction_batch = corrected_journal
    for transform in (
        correction_batch.apply_to,
        correction_batch.removed_from,
        correction_batch.both_versions,
    ):
        plan = get_physical_plan(transform(journal_df))
        assert re.search("ShuffledHashJoin .* BuildRight", plan) and "Sort" not in plan
    expected = [
        (None, 5, None),
        ("A", 7, 2),
        ("C", 5, None),
        ("C", 5, None),
        ("D", 7, 4),
    ]
    assert (
        collect_sorted_rows(
            correction_batch.apply_to(journal_df), "voucher", "amount", "change_id"
        )
        == expected
    )
    assert collect_sorted_rows(
        correction_batch.removed_from(journal_df), "voucher"
    ) == [("A",), ("A",), ("B",)]


def test_join_task_count_scales_with_correction_batch_size(
    spark, corrected_journal, monkeypatch
):
    journal_df, correction_batch = corrected_journal
    expected = correction_batch.apply_to(journal_df).toArrow()
    size_bytes = sizing.estimated_bytes(correction_batch.changes)
    monkeypatch.setattr(sizing, "SUMMING_BYTES", size_bytes // NUM_TASKS + 1)
    num_tasks = max(NUM_TASKS, spark.sparkContext.defaultParallelism)
    assert shuffle_partition_counts(
        get_physical_plan(correction_batch.apply_to(journal_df)), "voucher"
    ) == [num_tasks, num_tasks]
    assert_same_rows(correction_batch.apply_to(journal_df), expected)


def test_strict_reload_validates_gzip_extracts(spark, tmp_path):
    books = make_books(spark, [make_posting("2024-02-29", None, 5)])
    source_dir = str(tmp_path / "source")
    target_dir = str(tmp_path / "target")
    export_extracts(spark, books.extracts, source_dir, gzip=True)
    with pytest.raises(ConstraintViolation, match="journal.account_id: 1 missing"):
        reload.full_reload(
            spark, source_dir, target_dir, books.product_weights, strict=True
        )


def test_strict_reload_joins_cost_centres_without_shuffling_postings(
    spark, tmp_path, monkeypatch
):
    valid_posting = make_posting("2024-02-29", "4000", 5)
    books = make_books(
        spark,
        [
            valid_posting,
            valid_posting,
            make_posting("2024-02-29", "4000", 7, costcenter_id="gone"),
        ],
    )
    source_dir = str(tmp_path / "source")
    original_parquet = DataFrameWriter.parquet
    plans = []
    export_extracts(spark, books.extracts, source_dir)

    def parquet_spy(writer, path, **options):
        if "/raw/journal" in (plan := get_physical_plan(writer._df)):
            plans.append(plan)
        original_parquet(writer, path, **options)

    def run_reload(max_broadcast_ids):
        plans.clear()
        target_dir = str(tmp_path / f"target_{max_broadcast_ids}")
        monkeypatch.setattr(sizing, "BROADCAST_IDS", max_broadcast_ids)
        reload.full_reload(
            spark, source_dir, target_dir, books.product_weights, strict=True
        )
        return Store(spark, target_dir), sum(
            bool(shuffle_partition_counts(plan, "costcenter_id")) for plan in plans
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    monkeypatch.setattr(sizing, "ALWAYS_SMALL_BYTES", 0)
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1"),
        setting(spark, "spark.sql.maxMetadataStringLength", "5000"),
    ):
        broadcast_store, broadcast_shuffles = run_reload(books.cost_centers.count())
        fallback_store, fallback_shuffles = run_reload(books.cost_centers.count() - 1)
    assert (broadcast_shuffles, fallback_shuffles) == (0, 3)
    assert collect_sorted_rows(
        broadcast_store.read(reload.REJECTED_POSTINGS), "costcenter_id"
    ) == [("gone",)]
    assert collect_sorted_rows(
        broadcast_store.read(star.FACT_TABLE), "sum(amount)"
    ) == [(10,)]
    for table in (star.FACT_TABLE, reload.REJECTED_POSTINGS):
        assert collect_sorted_rows(broadcast_store.read(table)) == collect_sorted_rows(
            fallback_store.read(table)
        )


def test_ids_are_not_broadcast_when_broadcast_is_disabled(spark, no_broadcast):
    assert not sizing.should_broadcast_ids(spark.range(3))


def test_scenario_totals_task_count_scales_with_journal_size(spark, large_books):
    data_dir, num_tasks = large_books
    plan = get_validated_plan(spark, data_dir, "scenario_totals")
    assert shuffle_partition_counts(plan, "costcenter_id") == [
        num_tasks,
        PRE_AGGREGATION_TASKS,
    ]
    assert "partial_sum(signed_amount" in plan.partition("Exchange")[0]


def test_variance_ranking_task_count_scales_with_journal_size(spark, large_books):
    data_dir, num_tasks = large_books
    plan = get_validated_plan(spark, data_dir, "top_variance_drivers")
    assert (
        shuffle_partition_counts(plan, "costcenter_id")
        == [num_tasks, PRE_AGGREGATION_TASKS] * 2
    )


def test_month_end_close_writes_journal_and_fact_without_sorting_by_year(
    spark, data_root, open_files
):
    get_validated_plan(spark, data_root / "sf0.001", "month_end_close")
    assert open_files == ["16", "16"]


def test_row_numbering_sorts_by_group_offset_instead_of_keys(spark):
    df = spark.range(6).selectExpr("string(id div 3) AS key", "id")
    group_sizes_df = df.groupBy("key").count().toDF("key", "size")
    numbered_df = numbering.add_row_numbers_from_sizes(
        df, "number", group_sizes_df, ["id"]
    )
    assert "Sort [_before" in get_physical_plan(numbered_df)
    assert numbered_df.where("number = id + 1").count() == 6
