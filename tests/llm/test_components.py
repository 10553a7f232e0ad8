from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgermill.llm import components
from ledgermill.llm.components import connected_components
from ledgermill.llm.frames import (
    SHUFFLE_CLEANUP,
    shuffle_cleanup,
    deduplicate_by_id,
    sample_by_label,
)
from tests.llm.corpus import generate_text, find_connected_components
from tests.support import make_df, collect_sorted_rows, list_scratch_tables, setting


@pytest.mark.parametrize("task_links", [150, 10**6])
def test_component_id_is_min_node_id_for_chains_stars_and_cycles(spark, task_links):
    rng = random.Random(0)
    nodes = rng.sample(range(-5000, 5000), 1500)
    edges = [
        *zip(nodes[:500], nodes[1:501]),
        *((nodes[600], leaf) for leaf in nodes[601:1100]),
    ]
    edges += [tuple(rng.sample(nodes[1100:], 2)) for _ in range(300)]
    edges_df = make_df(
        spark, "left long, right long", [*edges, *edges[:9], (7777, 7777), (None, 7778)]
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    tables_before = list_scratch_tables(spark)
    assert collect_sorted_rows(connected_components(edges_df, task_links)) == sorted(
        expected.items()
    )
    assert len(list_scratch_tables(spark) - tables_before) == 1


def test_no_single_task_processes_entire_graph(spark, monkeypatch):
    def merge_with_size_check(edges, *args):
        from ledgermill.llm.components import _join_up

        assert len(edges) <= 1000
        return _join_up(edges, *args)

    monkeypatch.setattr(components, "_join_up", merge_with_size_check)
    chain_df = spark.range(4000, numPartitions=4).selectExpr(
        "id AS left", "id + 1 AS right"
    )
    assert collect_sorted_rows(connected_components(chain_df)) == [
        (n, 0) for n in range(4001)
    ]
    assert collect_sorted_rows(connected_components(chain_df.limit(0))) == []


def test_overlapping_shuffle_cleanup_contexts_restore_setting(spark):
    first = shuffle_cleanup(spark)
    second = shuffle_cleanup(spark)
    with setting(spark, SHUFFLE_CLEANUP, "false"):
        first.__enter__()
        with second:
            first.__exit__(None, None, None)
            assert spark.conf.get(SHUFFLE_CLEANUP) == "true"
        assert spark.conf.get(SHUFFLE_CLEANUP) == "false"


def test_deduplicate_keeps_one_row_per_id_and_all_null_ids(spark):
    rows = [(1, "a"), (1, "b"), (2, "c"), (2, "c"), (3, None), (None, "d"), (None, "d")]
    df = make_df(spark, "id long, row string", rows)
    df = df.withColumn("unsortable", F.create_map(F.lit(1), "id"))
    expected = [(None, "d"), (None, "d"), (1, "b"), (2, "c"), (3, None)]
    assert collect_sorted_rows(deduplicate_by_id(df), "id", "row") == expected


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [(n, "common", generate_text(20, n)) for n in range(3000)]
    rows += [(-1, "rare", None), (-2, None, "x")]
    rows += [(n, "copies", "the same") for n in range(3000, 4000)]
    df = make_df(spark, "id long, label string, text string", rows)
    samples = sample_by_label(df, max_rows=90, max_bytes=6000, max_labels=5)
    assert samples["rare"] == (1, [""]) and samples["copies"] == (1000, ["the same"])
    assert samples["common"].rows == 3000
    sizes = [len(text) + 1 for text in samples["common"].texts]
    assert sum(sizes[:-1]) < 2000 <= sum(sizes)
    assert sample_by_label(df.repartition(5), 90, 6000, 5) == samples
    assert [
        len(sample.texts) for sample in sample_by_label(df, 10, 10**6, 2).values()
    ] == [5, 1]
