from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgermill.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
    training_costs,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

# Longer sequences are cheaper per token here.
COST_BY_CAPACITY = {4: 6, 8: 10, 16: 18}


def validated_bin_usage(placements) -> list[tuple[int, int]]:
    """Return (tokens used, capacity) per bin, asserting that its pieces are contiguous and fit."""
    bins = defaultdict(lambda: (0, None))
    for row in placements.where("bin_id IS NOT NULL").orderBy("offset").collect():
        assert bins[row.bin_id] in [(row.offset, row.capacity), (row.offset, None)]
        bins[row.bin_id] = (row.offset + row.n_tokens, row.capacity)
    assert all(used <= capacity for used, capacity in bins.values())
    return list(bins.values())


def test_packing_uses_best_fit_rather_than_first_fit():
    assert best_fit_decreasing([12, 7, 7, 2], {16: 1}) == (
        [0, 1, 1, 1],
        [0, 0, 7, 14],
        [16, 16],
    )


def test_costs_determine_new_bin_capacity():
    assert best_fit_decreasing([4] * 4, COST_BY_CAPACITY)[2] == [16]
    assert best_fit_decreasing([4] * 4, {4: 4, 8: 9, 16: 20})[2] == [4] * 4
    assert best_fit_decreasing([5] * 3, {4: 4, 8: 9, 16: 20})[2] == [16]


def test_underfilled_bin_shrinks_to_smaller_capacity():
    assert best_fit_decreasing([11, 6, 5], COST_BY_CAPACITY) == (
        [0, 1, 0],
        [0, 0, 11],
        [16, 8],
    )


@given(st.lists(st.integers(1, 16), min_size=1))
def test_each_bin_uses_cheapest_sufficient_capacity(lengths):
    lengths.sort(reverse=True)
    bins, _, capacities = best_fit_decreasing(lengths, COST_BY_CAPACITY)
    assert capacities == [
        min(c for c in COST_BY_CAPACITY if c >= used)
        for used in np.bincount(bins, lengths)
    ]


def test_multi_group_packing_preserves_tokens_with_high_utilisation(spark):
    lengths = np.random.default_rng(0).lognormal(6, 1.2, 6000).astype(int).tolist()
    rows = [*enumerate(lengths), *[(-1, 300)] * 3000]
    docs = make_df(spark, "doc_id long, length long", rows)
    costs = training_costs([512, 1024, 4096])
    placements = pack_documents(
        with_conflicting_columns(docs), costs, "length", group_pieces=2000
    )
    used, capacities = np.array(validated_bin_usage(placements)).T
    assert used.sum() == sum(lengths) + 900_000 > 0.98 * capacities.sum()
    assert set(capacities) == set(costs)
    assert (
        max(Counter(row.bin_id >> 24 for row in placements.collect()).values()) < 2300
    )
    repartitioned_placements = pack_documents(
        docs.repartition(3), costs, "length", group_pieces=2000
    )
    assert collect_sorted_rows(repartitioned_placements) == collect_sorted_rows(
        placements
    )


def test_packing_handles_edge_case_lengths_and_ids(spark):
    rows = [(1, None), (2, 0), (3, -5), (4, 16), (5, 33), (None, 3), (6, 2), (6, 2)]
    placements = pack_documents(
        make_df(spark, "doc_id long, n_tokens long", rows), COST_BY_CAPACITY
    )
    assert sorted(validated_bin_usage(placements)) == [
        (8, 8),
        (16, 16),
        (16, 16),
        (16, 16),
    ]
    assert collect_sorted_rows(
        placements, "doc_id", "piece", "token_start", "n_tokens", "isnull(bin_id)"
    ) == [
        (None, 0, 0, 3, False),
        *[(doc_id, 0, 0, 0, True) for doc_id in (1, 2, 3)],
        (4, 0, 0, 16, False),
        *[(5, 0, 0, 16, False), (5, 1, 16, 16, False), (5, 2, 32, 1, False)],
        *[(6, 0, 0, 2, False)] * 2,
    ]


def test_assembled_sequences_contain_tokens_and_padding(spark):
    rows = [(1, list(range(100, 118))), (2, [7] * 5), (3, None), (4, [])]
    docs = make_df(spark, "doc_id long, token_ids array<int>", rows)
    placements = pack_documents(docs, COST_BY_CAPACITY, F.size("token_ids"))
    sequences = assemble_sequences(placements, docs, padding=0)
    assert collect_sorted_rows(sequences, "doc_ids", "offsets", "token_ids") == [
        ([1], [0], list(range(100, 116))),
        ([2, 1], [0, 5], [7, 7, 7, 7, 7, 116, 117, 0]),
    ]
