from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgermill.llm import queries
from ledgermill.llm.jaccard import JaccardJoin, drop_near_duplicates, incidence, product
from ledgermill.llm.jaccard.shingles import shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    find_connected_components,
    generate_words,
)
from tests.support import make_df, collect_sorted_rows


def shingle_set(text: str | None, width: int = 5) -> frozenset:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else []
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def brute_force_similar_pairs(
    sets: dict[int, frozenset], threshold: str = "0.8"
) -> dict[tuple[int, int], int]:
    inverted_index = defaultdict(list)
    for doc_id in sorted(sets):
        for shingle in sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    return {
        (a, b): overlap
        for (a, b), overlap in overlaps.items()
        if overlap >= Fraction(threshold) * (len(sets[a]) + len(sets[b]) - overlap)
    }


def assert_components_match(result, sets, threshold="0.8"):
    components = find_connected_components(
        sets, brute_force_similar_pairs(sets, threshold)
    )
    expected = [
        (doc_id, len(sets[doc_id]), components[doc_id]) for doc_id in sorted(sets)
    ]
    assert (
        collect_sorted_rows(result, "doc_id", "n_shingles", "component_id") == expected
    )


def make_near_duplicate_texts() -> list[str | None]:
    """Generate exact duplicates, clusters near the similarity threshold, a long chain and templated texts."""
    rng = random.Random(1)

    def apply_random_edits(base_words: list[str], num_edits: int) -> str:
        words = list(base_words)
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = rng.choice(
                ["oh", "ah", f"w{rng.random()}"]
            )
        return " ".join(words[rng.randrange(4) :])

    chain_words = generate_words(900, "chain")
    template = generate_text(90, "template")
    texts = [
        apply_random_edits(generate_words(70, n % 12), rng.randrange(4))
        for n in range(240)
    ]
    texts += [
        apply_random_edits(generate_words(120, "hot"), rng.randrange(5))
        for _ in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 790, 11)]
    texts += [f"{template} {generate_text(rng.randrange(8, 30), n)}" for n in range(60)]
    texts += [generate_text(30, "copy")] * 40 + [generate_text(30, "copy").upper()]
    texts += ["a b", "A\tB", "a b c", "É", "é", *EDGE_CASE_TEXTS * 2]
    rng.shuffle(texts)
    return texts


@given(
    st.lists(st.none() | st.text("abAB \t\x0b\0É\xa0", max_size=60), max_size=6),
    st.integers(1, 5),
)
def test_hashed_shingles_preserve_set_sizes_and_overlaps(texts, width):
    hashes, offsets = shingle_sets(
        pa.array(["skipped", *texts], pa.string())[1:], width
    )
    hashed = [hashes[start:end].tolist() for start, end in pairwise(offsets)]
    expected = [shingle_set(text, width) for text in texts]
    assert list(map(len, hashed)) == list(map(len, expected))
    for a, b in combinations(range(len(texts)), 2):
        assert len({*hashed[a]} & {*hashed[b]}) == len(expected[a] & expected[b])


def test_sparse_product_matches_dense_product(monkeypatch):
    monkeypatch.setattr(product, "STEP", 500)
    rng = np.random.default_rng(0)
    matrix = rng.random((90, 400)) < rng.random(400) ** 4
    weights = rng.integers(1, 9, 400)
    columns = [np.flatnonzero(row) for row in matrix]
    block = pa.table(
        {"columns": columns, "weights": [weights[indices] for indices in columns]}
    )
    assert (
        product.overlaps(block[:50], block[50:])
        == matrix[:50] * weights @ matrix[50:].T
    ).all()


@pytest.mark.parametrize("threshold, width", [("0.8", 5), ("0.55", 2)])
def test_join_finds_all_pairs_with_small_blocks_and_hot_columns(
    spark, monkeypatch, threshold, width
):
    monkeypatch.setattr(incidence, "PROBE_EVERY", 4)
    texts = make_near_duplicate_texts()
    sets = {doc_id: shingle_set(text, width) for doc_id, text in enumerate(texts)}
    join = JaccardJoin(documents(spark, texts), float(threshold), width, block_rows=8)
    groups = join.groups()
    assert_components_match(groups, sets, threshold)

    representative_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(sets.items(), reverse=True)
        if shingles
    }
    membership = [
        (doc_id, representative_ids.get(shingles, doc_id))
        for doc_id, shingles in sets.items()
    ]
    assert collect_sorted_rows(groups, "doc_id", "representative_id") == membership
    pairs = brute_force_similar_pairs(
        {doc_id: shingles for shingles, doc_id in representative_ids.items()}, threshold
    )
    expected = sorted((*pair, overlap) for pair, overlap in pairs.items())
    assert (
        collect_sorted_rows(join.pairs(), "left_id", "right_id", "overlap") == expected
    )
    degrees = Counter(
        doc_id for pair in brute_force_similar_pairs(sets, threshold) for doc_id in pair
    )
    assert collect_sorted_rows(join.link_counts()) == [
        (doc_id, degrees[doc_id]) for doc_id in sets
    ]


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(
    spark, no_broadcast
):
    base = [f"w{n}" for n in range(104)]
    other = [f"v{n}" for n in range(104)]
    rows = [(1, " ".join(base)), (2, " ".join(base[:84])), (3, " ".join(other))]
    rows += [
        (4, " ".join(other[:83])),
        (None, " ".join(base)),
        (5, None),
        (6, None),
        (7, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, "doc_id long, text string", rows + rows[:4])
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (3,),
        (4,),
        (5,),
        (6,),
        (7,),
    ]


def test_join_matches_brute_force_on_sample_documents(spark, data_root):
    data_dir = data_root / "sf0.01"
    sets = {
        row["doc_id"]: shingle_set(row["text"])
        for row in read_rows(data_dir, "documents")
    }
    assert_components_match(queries.jaccard_join(spark, str(data_dir)), sets)


def test_full_shingle_sets_are_shuffled_only_for_candidates(spark, monkeypatch):
    original_reduced_rows = incidence._reduced_rows
    shuffled_ids = []

    def reduced_rows_spy(texts_df, *args):
        shuffled_ids.extend(collect_sorted_rows(texts_df, "id"))
        return original_reduced_rows(texts_df, *args)

    monkeypatch.setattr(incidence, "_reduced_rows", reduced_rows_spy)
    texts = [" ".join(f"w{n}x{position}" for position in range(900)) for n in range(30)]
    groups = JaccardJoin(
        documents(spark, [*texts, texts[0] + " more", texts[1]])
    ).groups()
    assert shuffled_ids == [(0,), (1,), (30,)]
    assert collect_sorted_rows(
        groups.where("doc_id != component_id"), "component_id"
    ) == [(0,), (1,)]


def test_drop_near_duplicates_does_not_shuffle_text(spark, no_broadcast):
    deduplicated_df = drop_near_duplicates(
        documents(spark, [generate_text(900, n) for n in range(3)])
    )
    assert (
        "Exchange hashpartitioning"
        not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(0,), (1,), (2,)]
