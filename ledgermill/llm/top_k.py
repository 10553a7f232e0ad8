"""Exact top-k inner product search using the no-random-access (NRA) algorithm.

Each candidate shard is indexed as one sorted list per dimension. The lists are scanned from both
ends because query weights can be positive or negative. A candidate's known values and the values
at the scan positions give lower and upper bounds on its score (Fagin, Lotem and Naor, 2001). A
query terminates once no candidate outside the top k has an upper bound reaching the k-th best lower
bound. Exact scores are computed only for the remaining candidates. Queries in a block share scans.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.columns import ColumnOrName
from ledgermill.llm.arrays import to_padded_matrix, bounded_slices
from ledgermill.llm.frames import (
    hash_bucket,
    group_without_coalescing,
    is_finite,
    deduplicate_by_id,
    required_partitions,
)

# Number of (query, candidate) pairs whose score bounds are held in memory at once.
BOUND_CELLS = 2**20

LONG = np.iinfo(np.int64)


def quantize(vector_col: ColumnOrName, scale: int = 256) -> Column:
    """Quantize each component x to floor(`scale` * x), clipped to the range of a long.

    Returns null for a vector with a null or non-finite component.
    """
    limit = F.lit(math.nextafter(LONG.max, 0))

    def quantize_component(component: Column) -> Column:
        return F.floor(
            F.greatest(-limit, F.least(component.cast("double") * scale, limit))
        )

    return F.when(is_finite(vector_col), F.transform(vector_col, quantize_component))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    vector_col: str = "embedding",
    id_col: str = "vec_id",
    exclude_self: bool = True,
    shard_values: int = 2**19,
    block_values: int = 2**21,
) -> DataFrame:
    """Return the top `k` candidates by inner product for each query, or all if there are fewer.

    Vectors are integer arrays; see `quantize`. The output has `query_id`, a 1-based `rank`, the
    candidate id and `score`. Ties are broken by ascending id. With `exclude_self`, the candidate
    with the same id as the query is excluded.

    Rows with a null id, vector or component are dropped, and rows are deduplicated by id. Shorter
    vectors are zero-padded. Scores are clipped to the range of a long. Each task holds a candidate
    shard of about `shard_values` components and a query block of about `block_values` components;
    nothing is broadcast.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, n_blocks = _partition_vectors(queries, id_col, vector_col, block_values)
    candidates, n_shards = _partition_vectors(
        candidates, id_col, vector_col, shard_values
    )
    queries = queries.withColumnRenamed("part", "block").withColumn(
        "shard", _explode_partition_ids(n_shards)
    )
    candidates = candidates.withColumnRenamed("part", "shard").withColumn(
        "block", _explode_partition_ids(n_blocks)
    )
    cogrouped = group_without_coalescing(queries, "block", "shard").cogroup(
        group_without_coalescing(candidates, "block", "shard")
    )
    hits = cogrouped.applyInArrow(
        lambda block, shard: _search_shard(block, shard, k, exclude_self),
        "query_id long, id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked = hits.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


class SortedLists:
    """One sorted (candidate, value) list per dimension, scanned sequentially from both ends."""

    def __init__(self, candidates: np.ndarray):
        self._candidates = np.argsort(candidates, axis=0)
        self._values = np.take_along_axis(candidates, self._candidates, axis=0).astype(
            float
        )
        self._seen = np.zeros(candidates.shape)
        self._is_unread = np.ones(candidates.shape, bool)
        self._depth = 0
        self.largest = np.abs(self._values[[0, -1]]).max(axis=0)

    @property
    def unread(self) -> int:
        """The number of unread entries in each list."""
        return max(len(self._values) - 2 * self._depth, 0)

    def read(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Read `count` more entries from each end of every list.

        Returns the midpoint and half-width of the value bounds for each candidate and dimension.
        """
        size = len(self._values)
        dims = np.arange(self._values.shape[1])
        start, self._depth = self._depth, min(self._depth + count, (size + 1) // 2)
        for entries in (
            slice(start, self._depth),
            slice(size - self._depth, size - start),
        ):
            self._seen[self._candidates[entries], dims] = self._values[entries]
            self._is_unread[self._candidates[entries], dims] = False
        low = self._values[self._depth - 1]
        high = self._values[size - self._depth]
        return (
            self._seen + self._is_unread * (low + high) / 2,
            self._is_unread * (high - low) / 2,
        )


def find_top_k_candidates(
    lists: SortedLists, queries: np.ndarray, excluded_idx: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query's index with the indices of its top `k` candidates, including ties.

    `excluded_idx` holds the candidate index to exclude for each query, or -1 for none.
    """
    queries = queries.astype(float)
    size = lists.unread
    rounding_error = np.abs(queries) @ lists.largest * (queries.shape[1] + 4) * 2.0**-50
    pending = np.arange(len(queries))
    # A shallow scan is enough for skewed data. Each later scan reads 3/4 of the remaining entries.
    read_count = size // 16 + 1
    while len(pending):
        midpoints, half_widths = lists.read(read_count)
        read_count = lists.unread * 3 // 8 + 1
        is_done = np.zeros(len(pending), bool)
        for batch in bounded_slices(np.full(len(pending), size), BOUND_CELLS):
            query_idx = pending[batch]
            estimates = queries[query_idx] @ midpoints.T
            margins = np.abs(queries[query_idx]) @ half_widths.T
            estimates[excluded_idx[query_idx, None] == np.arange(size)] = -np.inf
            kth_lower = np.partition(estimates - margins, max(size - k, 0))[
                :, max(size - k, 0)
            ]
            cutoff = np.maximum(
                kth_lower - rounding_error[query_idx], np.finfo(float).min
            )
            may_qualify = estimates + margins >= cutoff[:, None]
            is_done[batch] = (may_qualify.sum(axis=1) <= k) | (lists.unread == 0)
            for i in np.flatnonzero(is_done[batch]):
                yield query_idx[i], np.flatnonzero(may_qualify[i])
        pending = pending[~is_done]


def _partition_vectors(
    df: DataFrame, id_col: str, vector_col: str, target_size: int
) -> tuple[DataFrame, int]:
    """Return valid rows in hash buckets of about `target_size` components, and the bucket count."""
    df = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<long>").alias("vector"),
    )
    df = deduplicate_by_id(df).where(F.col("id").isNotNull() & is_finite("vector"))
    n_partitions = required_partitions(
        df.agg(F.sum(F.greatest(F.size("vector"), F.lit(1)))).first()[0], target_size
    )
    return df.withColumn("part", hash_bucket(n_partitions, "id")), n_partitions


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1).cast("long")))


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    hits = [np.zeros((3, 0), np.int64)]
    if len(block) and len(shard):
        shard = shard.sort_by("id")
        query_ids = np.asarray(block["id"])
        ids = np.asarray(shard["id"])
        queries, candidates = (
            to_padded_matrix(table["vector"], np.int64) for table in (block, shard)
        )
        n_dims = min(queries.shape[1], candidates.shape[1])
        queries = queries[:, :n_dims]
        candidates = candidates[:, :n_dims]
        excluded_idx = np.where(
            exclude_self & np.isin(query_ids, ids), np.searchsorted(ids, query_ids), -1
        )
        for query_idx, candidate_idx in find_top_k_candidates(
            SortedLists(candidates), queries, excluded_idx, k
        ):
            scores = _exact_scores(candidates[candidate_idx], queries[query_idx])
            top_k = np.argsort(~scores, kind="stable")[:k]
            hits.append(
                [
                    np.full(len(top_k), query_ids[query_idx]),
                    ids[candidate_idx[top_k]],
                    scores[top_k],
                ]
            )
    return pa.table(list(np.hstack(hits)), names=["query_id", "id", "score"])


def _exact_scores(candidates: np.ndarray, query: np.ndarray) -> np.ndarray:
    scores = candidates @ query
    may_overflow = (
        np.abs(candidates.astype(float)) @ np.abs(query.astype(float)) >= 2.0**62
    )
    if may_overflow.any():
        unclipped_scores = candidates[may_overflow].astype(object) @ query.astype(
            object
        )
        scores[may_overflow] = np.clip(unclipped_scores, LONG.min, LONG.max)
    return scores
