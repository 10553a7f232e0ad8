from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgermill.llm import queries
from ledgermill.llm.top_k import SortedLists, find_top_k_candidates, top_k_search
from ledgermill.llm.vector_dedup import find_near_duplicate_vectors, required_passes
from tests.llm.corpus import (
    TABLES,
    find_connected_components,
    run_reference_sql,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows

NAN, INF = float("nan"), float("inf")
INVALID_VECTORS = [None, [1.0, None], [NAN, 1.0], [1.0, INF], [-INF, 1.0]]


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vectors_at_cosine(
    vectors: np.ndarray, cosines: np.ndarray | float, rng
) -> np.ndarray:
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return vectors * cosines + orthogonal * np.sqrt(1 - cosines**2)


def actual_and_brute_force_duplicates(
    spark, vectors, labels, **options
) -> tuple[list, list]:
    vectors = vectors.astype(np.float32).astype(float)
    adjacency = (
        l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93
    ) & np.equal.outer(labels, labels)
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = sorted(
        (n, adjacency[n].sum() - 1, min_id, min_id == n)
        for n, min_id in component_ids.items()
    )
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    embeddings_df = with_conflicting_columns(make_df(spark, TABLES["embeddings"], rows))
    return (
        collect_sorted_rows(find_near_duplicate_vectors(embeddings_df, **options)),
        expected,
    )


def test_link_counts_are_exact_for_clusters_larger_than_window(spark):
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.standard_normal((300, 32)))
    cluster = random_vectors_at_cosine(
        np.tile(base[0], (400, 1)), rng.uniform(0.955, 1, (400, 1)), rng
    )
    angles = np.arange(0, 3, 0.1)[:, None]
    arc = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    vectors = np.vstack(
        [base, cluster, cluster[:60], np.tile(base[1] * 7, (150, 1)), arc, base[:40]]
    )
    labels = (np.arange(len(vectors)) >= len(vectors) - 20).astype(int)
    actual, expected = actual_and_brute_force_duplicates(
        spark, vectors, labels, window=128
    )
    assert actual == expected


def test_counts_exact_duplicates_at_chain_ends_without_pairwise_comparison(spark):
    # Four directions on an arc, where only adjacent ones are linked. Each end has 30,000 extra duplicates.
    step = F.when(F.col("id") < 4, F.col("id")).otherwise(F.col("id") % 2 * 3)
    embeddings_df = spark.range(60_004).withColumn(
        "embedding", F.array(F.cos(step / 3), F.sin(step / 3))
    )
    result_df = find_near_duplicate_vectors(
        embeddings_df, label=F.lit(0), identifier="id"
    )
    assert collect_sorted_rows(
        result_df.groupBy("component_id", "n_links", "kept").count()
    ) == [
        (0, 30_001, False, 60_001),
        (0, 30_001, True, 1),
        (0, 30_002, False, 2),
    ]


def test_meets_target_recall_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.standard_normal((1000, 64)))
    vectors = np.vstack(
        [
            base,
            random_vectors_at_cosine(base[:500], 0.9301, rng),
            random_vectors_at_cosine(base[500:], 0.9299, rng),
        ]
    )
    labels = np.zeros(len(vectors), int)
    actual, expected = actual_and_brute_force_duplicates(
        spark, vectors, labels, window=32, recall=0.95
    )
    links, true_links = (
        np.array([row[1] for row in rows]) for rows in (actual, expected)
    )
    assert (links <= true_links).all()
    assert links.sum() >= 0.95 * true_links.sum() == 950


def test_meets_target_recall_for_label_with_anisotropic_vectors(spark):
    rng = np.random.default_rng(2)
    anisotropic = random_vectors_at_cosine(
        np.tile(np.eye(64)[0], (3000, 1)), np.sqrt(0.8), rng
    )
    isotropic = l2_normalize(rng.standard_normal((200, 64)))
    vectors = np.vstack(
        [
            isotropic,
            anisotropic,
            random_vectors_at_cosine(anisotropic[:1000], 0.931, rng),
        ]
    )
    labels = (np.arange(len(vectors)) >= len(isotropic)).astype(int)
    actual, expected = actual_and_brute_force_duplicates(
        spark, vectors, labels, window=128
    )
    links, true_links = (
        np.array([row[1] for row in rows]) for rows in (actual, expected)
    )
    assert (links <= true_links).all()
    assert links.sum() >= 0.999 * true_links.sum() >= 1998


def test_required_passes_increase_with_vector_count():
    assert [required_passes(n, 0.93, 1024, 0.999) for n in (1000, 5000, 10**6)] == [
        1,
        7,
        22,
    ]


def test_degenerate_vectors_have_no_links(spark, no_broadcast):
    degenerate_vectors = [*INVALID_VECTORS, [0.0, 0.0], []]
    rows = [(n, vector, 0) for n, vector in enumerate(degenerate_vectors * 2, 10)]
    rows += [(1, [1.0, 1.0], 0), *[(2, [3e38, 3e38], 0)] * 2, (3, [1.0, 1.0, 0.0], 0)]
    rows += [(4, [1.0, 1.0], None), (5, [1.0, 1.0], None), (None, [1.0, 1.0], 0)]
    singletons = [(n, 0, n, True) for n in [3, 4, 5, *range(10, 24)]]
    expected = [(None, 0, None, True), (1, 1, 1, True), (2, 1, 1, False), *singletons]
    assert (
        collect_sorted_rows(
            find_near_duplicate_vectors(make_df(spark, TABLES["embeddings"], rows))
        )
        == expected
    )


@pytest.mark.parametrize("spread, k", [(2, 7), (1000, 3), (2**30, 3), (5, 400)])
def test_top_k_search_is_exact_across_shards_and_blocks(spark, spread, k):
    rng = np.random.default_rng(k)
    vectors = [
        rng.integers(-spread, spread, n).tolist() for n in rng.choice([0, 5, 6, 6], 300)
    ]
    rows = [
        *enumerate(vectors),
        (0, vectors[0]),
        (None, [9] * 6),
        (777, None),
        (778, [None] * 6),
    ]
    embeddings_df = with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<long>", rows)
    )
    expected = []
    for query_id in range(0, 300, 7):
        scores = {
            n: sum(map(int.__mul__, vectors[query_id], vectors[n])) for n in range(300)
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda n: (-scores[n], n))[:k]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)
        ]
    query_df = embeddings_df.where(F.col("vec_id") % 7 == 0)
    assert (
        collect_sorted_rows(
            top_k_search(query_df, embeddings_df, k, shard_values=400, block_values=90)
        )
        == expected
    )


def test_scan_stops_early_when_unread_candidates_cannot_reach_top_k():
    candidates = np.random.default_rng(0).integers(-10, 10, (4000, 8))
    candidates[[5, 50, 500]] = [1000, -1000] * 4
    sorted_lists = SortedLists(candidates)
    [(_, indices)] = find_top_k_candidates(
        sorted_lists, np.array([[3, -2] * 4]), np.array([-1]), 3
    )
    assert indices.tolist() == [5, 50, 500] and sorted_lists.unread > 3400


def test_scores_are_clipped_to_long_range(spark, tmp_path):
    rows = [
        (0, [1e30, 1.0], 0),
        (1, [1e30, 0.0], 0),
        (2, [0.0, -0.001], 0),
        (3, [-1e30, 0.0], 0),
    ]
    actual = collect_sorted_rows(
        queries.exact_top_k(spark, write_tables(tmp_path, embeddings=rows))
    )
    assert actual == [(0, 1, 1, 2**63 - 1), (0, 2, 2, -256), (0, 3, 3, -(2**63))]


def test_exact_top_k_matches_reference_sql(spark, data_root, tmp_path):
    vectors = [[0.5, -0.001], [0.0, 0.0], *INVALID_VECTORS, [0.5, -0.001], [-1.5, 2.25]]
    edge_case_dir = write_tables(
        tmp_path, embeddings=[(50 * n - 50, v, None) for n, v in enumerate(vectors)]
    )
    for data_dir in (edge_case_dir, str(data_root / "sf0.1")):
        assert_same_rows(
            queries.exact_top_k(spark, data_dir),
            run_reference_sql(data_dir, "exact_top_k"),
        )
