"""Distributed connected components for graphs of any size.

Each round of local contraction (Łącki, Mirrokni and Włodarczyk, 2018) shrinks the graph by a
constant factor, regardless of its diameter. Each task first runs union-find on its own edges, so
few rounds are needed and no task has to load the whole graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.llm.arrays import mix64
from ledgermill.llm.frames import stored
from ledgermill.operators.joins import skew_aware_join
from ledgermill.sources.scratch import discard, working_tables

# This many edges use about 100 MB of memory per task.
MAX_EDGES_PER_TASK = 1_000_000


class UnionFind:
    """Disjoint sets over `range(size)`, each rooted at its smallest member."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    @classmethod
    def of(
        cls, left: pa.ChunkedArray, right: pa.ChunkedArray
    ) -> tuple[np.ndarray, UnionFind]:
        """Return the sorted distinct node ids of the edges and a union-find over their indices."""
        ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
        forest = cls(len(ids))
        forest.join(endpoints[: len(left)], endpoints[len(left) :])
        return ids, forest

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            left, right = self.roots[left], self.roots[right]
            is_disjoint = left != right
            if not is_disjoint.any():
                return
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def links(self, ids: np.ndarray) -> pa.Table:
        """Return a spanning forest of the sets as (`left`, `right`) edges between `ids`."""
        non_roots = np.flatnonzero(self.roots != np.arange(len(ids)))
        return pa.table({"left": ids[self.roots[non_roots]], "right": ids[non_roots]})


def connected_components(
    edges: DataFrame, batch_size: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each node `id` in the (`left`, `right`) `edges` with its connected `component`.

    The label is the smallest reachable id. Ids are longs; self-loops and edges with a null endpoint
    are ignored, and duplicates are allowed. `edges` is read more than once, so it should be
    materialized. Each task processes at most `batch_size` edges at a time.
    """
    edges = edges.select("left", "right").where(F.col("left") != F.col("right"))
    with working_tables() as keep:
        return keep(_components_by_contraction(edges, batch_size))


def with_components(
    rows: DataFrame, components: DataFrame, key: str = "id"
) -> DataFrame:
    """Join `component` onto `rows` by `key`, defaulting to the key itself for isolated nodes."""
    joined = skew_aware_join(
        rows, components.withColumnRenamed("id", key), [key], "left"
    )
    return joined.withColumn("component", F.coalesce("component", key))


def _components_by_contraction(edges: DataFrame, batch_size: int) -> DataFrame:
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(_merge_local_components(edges, batch_size, seed=len(mappings)))
        edges, previous_edges = _contract_edges(edges, mappings[-1]), edges
        discard(previous_edges)

    components = mappings.pop().withColumnRenamed("merged", "component")
    for mapping in reversed(mappings):
        joined = skew_aware_join(
            mapping, components.withColumnRenamed("id", "merged"), ["merged"], "left"
        )
        components = stored(
            joined.select("id", F.coalesce("component", "merged").alias("component"))
        )
    min_ids = stored(components.groupBy("component").agg(F.min("id").alias("smallest")))
    labeled = skew_aware_join(components, min_ids, ["component"])
    return stored(labeled.select("id", F.col("smallest").alias("component")))


def _merge_local_components(edges: DataFrame, batch_size: int, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash reachable within any one batch."""

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_join_up(batch, seed) for batch in _rebatch(batches, batch_size))

    candidates = edges.mapInArrow(find_candidates, "id long, merged long, lot long")
    return stored(
        candidates.groupBy("id").agg(F.min_by("merged", "lot").alias("merged"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel edge endpoints using `mapping`, then drop self-loops and duplicate edges."""
    for endpoint in ("left", "right"):
        joined = skew_aware_join(
            edges, mapping.withColumnRenamed("id", endpoint), [endpoint]
        )
        edges = joined.drop(endpoint).withColumnRenamed("merged", endpoint)
    canonical_edges = edges.where(F.col("left") != F.col("right")).select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )
    return stored(canonical_edges.distinct())


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup `batches` into tables of `size` rows. The last table may be smaller."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        while num_rows >= size:
            rows = pa.Table.from_batches(buffer)
            yield rows.slice(0, size)
            buffer = rows.slice(size).to_batches()
            num_rows = num_rows - size
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _join_up(edges: pa.Table, seed: int) -> pa.RecordBatch:
    """Map each node to the reachable node with the lowest hash (`lot`). Hashes never collide."""
    ids, forest = UnionFind.of(edges["left"], edges["right"])
    hashes = mix64(mix64(ids.astype(np.uint64)) + np.uint64(seed)).view(np.int64)
    hash_order = np.argsort(hashes)
    min_ranks = np.full(len(ids), len(ids))
    np.minimum.at(min_ranks, forest.roots[hash_order], np.arange(len(ids)))
    representatives = hash_order[min_ranks[forest.roots]]
    return pa.record_batch(
        {"id": ids, "merged": ids[representatives], "lot": hashes[representatives]}
    )
