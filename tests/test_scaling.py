"""Scalability tests covering physical plan structure and data skew handling."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from ledgermill import sizing
from ledgermill.operators import numbering
from ledgermill.operators.joins import skew_aware_join
from ledgermill.operators.mart import star
from ledgermill.operators.mart.ledger import read_ledger
from ledgermill.operators.measures import analyses
from ledgermill.operators.numbering import add_row_numbers
from ledgermill.registry import discover_queries
from ledgermill.sources.tables import read_books, read_table
from tests.support import assert_same_rows, make_df, collect_sorted_rows, setting

QUERIES = discover_queries()


def get_physical_plan(df):
    with setting(df.sparkSession, "spark.sql.maxMetadataStringLength", "5000"):
        return df._jdf.queryExecution().executedPlan().toString()


def find_file_scans(plan, table):
    return [
        line for line in plan.splitlines() if "FileScan" in line and f"/{table}" in line
    ]


def largest_partition_fraction(df):
    """Return the fraction of rows in the largest partition of `df`."""
    partition_counts = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    sizes = [size for _, size in collect_sorted_rows(partition_counts)]
    return max(sizes) / sum(sizes)


@pytest.fixture
def fixed_partitions(spark):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        yield


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows: a third with key 0, a third with a null key, the rest over 2,000 keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 2000 END AS key"
    return spark.range(30_000, numPartitions=10).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_aware_join_matches_regular_join_and_balances_partitions(
    spark, skewed, no_broadcast, fixed_partitions, how
):
    lookup_df = spark.range(2000).selectExpr("id div 2 AS key", "id AS value")
    joined_df = skew_aware_join(skewed, lookup_df, ["key"], how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert (
        largest_partition_fraction(joined_df)
        < 0.12
        < 0.33
        < largest_partition_fraction(skewed.join(lookup_df, "key", how))
    )


def test_row_numbering_distributes_duplicate_keys_across_partitions(
    skewed, fixed_partitions
):
    numbered_df = add_row_numbers(skewed, "number", ["key"])
    assert collect_sorted_rows(numbered_df) == list(
        enumerate((key for (key,) in collect_sorted_rows(skewed)), 1)
    )
    assert len(numbered_df.inputFiles()) == 8


def test_row_numbering_restarts_per_group_within_and_across_range_partitions(
    spark, fixed_partitions
):
    group_sizes = {2021: 1, 2022: 700, 2023: 2, 2024: 300}
    expected = [
        (n, year, -n) for year, size in group_sizes.items() for n in range(1, size + 1)
    ]
    shuffled_rows = random.Random(0).sample(
        [row[1:] for row in expected], len(expected)
    )
    df = make_df(spark, "year int, x int", shuffled_rows)
    numbered_df = add_row_numbers(df, "n", [F.desc("x")], ["year"])
    assert collect_sorted_rows(numbered_df) == sorted(expected)


def test_row_numbering_from_group_sizes_splits_skewed_groups(
    spark, fixed_partitions, monkeypatch
):
    monkeypatch.setattr(numbering, "TASK_ROWS", 1000)
    df = spark.range(30_000, numPartitions=10).selectExpr(
        "if(id % 3 = 0, 50, id % 100) AS key"
    )
    group_sizes = df.groupBy("key").agg(F.count("*").alias("size"))
    numbered_df = numbering.add_row_numbers_from_sizes(
        df, "number", group_sizes, ["key"]
    )
    assert collect_sorted_rows(numbered_df) == list(
        enumerate((key for (key,) in collect_sorted_rows(df)), 1)
    )
    assert largest_partition_fraction(numbered_df) < 0.15


def test_fact_numbering_scans_journal_once_without_range_partitioning(
    spark, data_root, tmp_path
):
    books = read_books(spark, str(data_root / "sf0.001"))
    plan = get_physical_plan(
        star.fact_rows(star.load_mart(spark, books, str(tmp_path)), books.journal)
    )
    assert (
        len(find_file_scans(plan, "journal.parquet")) == 1
        and "rangepartitioning" not in plan
    )


@pytest.mark.parametrize(
    "name, join",
    [("unmapped_to_overhead", "LeftAnti"), ("allocate_to_products", "Inner")],
)
def test_each_allocation_branch_uses_single_hash_join(spark, data_root, name, join):
    plan = get_physical_plan(QUERIES[name](spark, str(data_root / "sf0.001")))
    assert re.findall(r"HashJoin .*\], (\w+), Build", plan) == [join]


def test_verification_does_not_hash_partition_by_posting_text(spark, data_root):
    plan = get_physical_plan(
        QUERIES["verify_journal"](spark, str(data_root / "sf0.001"))
    )
    assert not re.search(r"Exchange hashpartitioning.*posting_text", plan)


@pytest.mark.parametrize(
    "name",
    """pl_lines year_to_date prior_year_ratios kpi_scorecard pl_statement cost_center_report
    natural_variance accounts_out_of_tolerance area_months_out_of_tolerance pl_drilldown_cube
    share_of_category margin_spread seasonal_index pl_bridge variance_bridge variance_heatmap
    lines_to_revenue margin_class_leverage product_margin_report measure_catalog
    cost_control_ytd""".split(),
)
def test_reports_scan_journal_once_with_column_pruning_and_predicate_pushdown(
    spark, data_root, name
):
    plan = get_physical_plan(QUERIES[name](spark, str(data_root / "sf0.001")))
    (scan,) = find_file_scans(plan, "journal.parquet")
    columns = re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    assert columns == [
        "posting_date",
        "account_id",
        "costcenter_id",
        "amount",
        "scenario_id",
    ]
    assert (
        "GreaterThanOrEqual(posting_date,2022-01-01)"
        in scan.partition("PushedFilters")[2]
    )
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan)


def test_large_cost_center_table_is_joined_after_aggregation(
    spark, data_root, monkeypatch
):
    monkeypatch.setattr(sizing, "ALWAYS_SMALL_BYTES", 0)
    data_dir = str(data_root / "sf0.1")
    expected = analyses.pl_lines(read_ledger(spark, data_dir), ["area"]).toArrow()
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "8000"):
        assert not sizing.is_small(read_table(spark, data_dir, "cost_centers"))
        result = analyses.pl_lines(read_ledger(spark, data_dir), ["area"])
        join_subplan = get_physical_plan(result).partition(
            "SortMergeJoin [costcenter_id"
        )[2]
        assert "partial_sum" in join_subplan.partition("/journal.parquet")[0]
        assert_same_rows(result, expected)


def test_top_ten_limit_is_applied_before_shuffle(spark, data_root):
    plan = get_physical_plan(
        QUERIES["top_variance_drivers"](spark, str(data_root / "sf0.001"))
    )
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_mart_yoy_query_prunes_partitions_and_unused_dimensions(
    spark, data_root, tmp_path
):
    books = read_books(spark, str(data_root / "sf0.001"))
    ledger = star.read_mart_ledger(
        star.load_mart(spark, books, str(tmp_path), numbered=False)
    )
    plan = get_physical_plan(analyses.yoy_growth(ledger, where={"year": 2024}))
    (scan,) = find_file_scans(plan, star.FACT_TABLE)
    assert re.search(r"PartitionFilters: \[year#\d+ IN \(2023,2024\)\]", scan)
    joined_dimensions = [
        table
        for table in star.DIMENSION_TABLES.values()
        if find_file_scans(plan, table)
    ]
    assert joined_dimensions == ["mart/dim_account"]
