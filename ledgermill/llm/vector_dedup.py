"""Near-duplicate detection for embeddings using multi-pass sorted random projections (LSH).

Each pass hashes every vector to a key of random hyperplane sign bits, sorts by key, and compares
each vector with a sliding window of its successors (Charikar, 2002). Similar vectors share a key
prefix in some pass and therefore sort close together. The verified pairs from all passes are merged
into connected components.

Vectors with a common direction share long key prefixes and can overflow the window. Each pass
therefore estimates the probability that it missed a neighbor of each vector, and a label gets
additional passes until that probability is low enough for all its vectors in oversized buckets.

Exact duplicates are collapsed into one vector, weighted by its number of copies. A cluster of near
duplicates may still be far larger than any window. Its members are connected transitively, and
their neighbors are then counted exactly within the component, without materializing the edges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.columns import ColumnOrName, as_column, is_true
from ledgermill.llm.arrays import to_padded_matrix, run_offsets
from ledgermill.llm.components import UnionFind, connected_components
from ledgermill.llm.frames import (
    group_by_block,
    hash_bucket,
    group_without_coalescing,
    is_finite,
    deduplicate_by_id,
    required_partitions,
    stored,
)
from ledgermill.operators.joins import skew_aware_join, union_all
from ledgermill.operators.numbering import add_row_numbers
from ledgermill.sources.scratch import discard, working_tables

KEY_BITS = 48

# Lookup table for the standard normal CDF.
Z_SCORES = np.linspace(0, 8, 801)
NORMAL_CDF = np.array([(1 + math.erf(z / math.sqrt(2))) / 2 for z in Z_SCORES])

WINDOW_SCAN_SCHEMA = (
    "id long, root long, scope long, pass int, miss float, crowded boolean"
)

# Number of passes run together. Each one needs its own copy of the vectors on disk.
PASSES_PER_BATCH = 3

# Size of the sorted block that a task scans, in windows, and the number of vectors per scan step.
STRETCH_WINDOWS, STEP_VECTORS = 8, 256

# Neighbors are counted between partitions of a component. Small partitions improve parallelism;
# once there are enough they grow instead, because each member is shuffled once per partition.
SMALL_PART_VECTORS = 128
LARGE_PART_VECTORS = 2048
ENOUGH_PARTS = 32


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    label: ColumnOrName = "label",
    vector_col: str = "embedding",
    identifier: str = "vec_id",
    window: int = 1024,
    recall: float = 0.999,
) -> DataFrame:
    """Link vectors of the same label and dimension whose cosine similarity is at least `threshold`.

    Returns each vector's id, `n_links`, `component_id` (the smallest id in its connected component)
    and `kept` (whether it has that id). Pairs below the threshold are never linked. Enough passes
    are run to find a pair exactly at the threshold with probability `recall`, estimated from the
    observed keys around each vector; more similar pairs have higher recall. Recall may be lower for
    a single edge to a cluster of near duplicates that is larger than the window.

    A vector gets no links if it is null or zero, contains a null or non-finite element, or has a
    null label or id. Rows are deduplicated by id.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and the window above 0"
        )
    input_df = deduplicate_by_id(
        vectors.select(
            F.col(identifier).cast("long").alias("id"),
            as_column(label).alias("label"),
            F.col(vector_col).alias("vector"),
        )
    )
    valid_df = input_df.where(
        F.col("id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite("vector")
        & F.exists("vector", lambda x: x != 0)
    ).select("id", F.xxhash64("label", F.size("vector")).alias("scope"), "vector")

    with working_tables() as keep:
        duplicates = keep(stored(_find_exact_duplicates(valid_df)))
        distinct_df = stored(
            _with_canonical_id(valid_df, duplicates)
            .where("id = original")
            .drop("original")
        )
        edges = _find_window_edges(
            distinct_df.drop("copies"), threshold, window, recall
        )
        members = stored(distinct_df.join(connected_components(edges), "id"))
        neighbor_counts = keep(
            stored(
                _count_neighbors(stored(_with_core_flag(members, threshold)), threshold)
            )
        )

    canonical_ids = _with_canonical_id(input_df.select("id"), duplicates)
    joined_df = skew_aware_join(
        canonical_ids,
        neighbor_counts.withColumnRenamed("id", "original"),
        ["original"],
        "left",
    )
    component = F.coalesce("component", "original")
    return joined_df.select(
        F.col("id").alias(identifier),
        F.coalesce("n_links", F.col("copies") - 1).alias("n_links"),
        component.alias("component_id"),
        F.equal_null(component, "id").alias("kept"),
    )


def required_passes(
    num_vectors: int, threshold: float, window: int, recall: float
) -> int:
    """Return the passes needed for a pair at `threshold` to share a window with the given `recall`.

    Assumes uniformly distributed sign bits. Every label gets at least this many passes.
    """
    prefix_bits = _required_prefix_bits(num_vectors, window)
    miss_prob = 1 - (1 - math.acos(threshold) / math.pi) ** prefix_bits
    return math.ceil(math.log(1 - recall, miss_prob)) if miss_prob else 1


def _required_prefix_bits(num_vectors: int, window: int) -> int:
    """Return the key prefix length at which a bucket fits in a window, if each bit halves it."""
    return math.ceil(math.log2(max(num_vectors / window, 1)))


def _find_exact_duplicates(vectors: DataFrame) -> DataFrame:
    """Map each duplicated vector's `id` to the smallest id in its group and the number of `copies`.

    Only 128-bit hashes are shuffled, not the vectors.
    """
    fingerprint = F.array(F.xxhash64("scope", "vector"), F.xxhash64("vector", "scope"))
    fingerprints = stored(vectors.select("id", fingerprint.alias("fingerprint")))
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min("id").alias("original"), F.count("*").alias("copies")
    )
    return skew_aware_join(
        fingerprints, stored(groups.where("copies > 1")), ["fingerprint"]
    ).drop("fingerprint")


def _with_canonical_id(df: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add `original` and `copies`, which default to the row's own id and 1 for unique vectors."""
    defaults = {
        "original": F.coalesce("original", "id"),
        "copies": F.coalesce("copies", F.lit(1)),
    }
    return df.join(duplicates, "id", "left").withColumns(defaults)


def _find_window_edges(
    vectors: DataFrame, threshold: float, window: int, recall: float
) -> DataFrame:
    """Return edges connecting the similar vectors found by the window scans of all passes."""
    num_vectors, max_scope_size = (
        vectors.groupBy("scope").count().agg(F.sum("count"), F.max("count")).first()
    )
    num_vectors = num_vectors or 1
    prefix_bits = _required_prefix_bits(max_scope_size or 1, window)
    passes = range(required_passes(max_scope_size or 1, threshold, window, recall))

    edges, below_recall_df = [], None
    while True:
        with working_tables() as keep:
            scan_results = _run_passes(
                vectors, num_vectors, passes, threshold, window, prefix_bits
            )
            pairs = scan_results.select(
                F.col("root").alias("left"), F.col("id").alias("right")
            )
            edges.append(
                keep(stored(pairs.where(F.col("left") != F.col("right")).distinct()))
            )
            if below_recall_df is None and scan_results.where("crowded").isEmpty():
                break
            below_recall_df = keep(
                stored(_filter_below_recall(scan_results, below_recall_df, recall))
            )
        (max_miss_prob,) = below_recall_df.agg(F.max("miss")).first()
        if max_miss_prob is None:
            break
        scopes = stored(below_recall_df.select("scope").distinct())
        vectors, previous_vectors = (
            stored(skew_aware_join(vectors, scopes, ["scope"], "semi")),
            vectors,
        )
        discard(previous_vectors)
        num_vectors = vectors.count()
        passes = _plan_next_passes(passes.stop, max_miss_prob, recall)
    return union_all(edges)


def _filter_below_recall(
    scan_results: DataFrame, previous_df: DataFrame | None, recall: float
) -> DataFrame:
    """Return initially `crowded` vectors whose cumulative miss probability exceeds `1 - recall`."""
    # Where blocks overlap, each block covers only one side of a vector's window.
    per_pass = scan_results.groupBy("id", "scope", "pass").agg(
        F.max("miss").alias("miss"), F.max("crowded").alias("crowded")
    )
    totals = per_pass.groupBy("id", "scope").agg(
        F.product("miss").alias("miss"), F.max("crowded").alias("crowded")
    )
    if previous_df is None:
        totals = totals.where("crowded")
    else:
        totals = totals.join(
            previous_df.select("id", F.col("miss").alias("before")), "id"
        )
        totals = totals.withColumn("miss", F.col("miss") * F.col("before"))
    return totals.where(F.col("miss") > 1 - recall).select("id", "scope", "miss")


def _plan_next_passes(completed: int, miss_prob: float, recall: float) -> range:
    """Extrapolate the passes still needed, capped at `completed` and rounded up to full batches."""
    growth = min(math.log(1 - recall, miss_prob) - 1, 1) if miss_prob < 1 else 1
    return range(
        completed,
        completed
        + PASSES_PER_BATCH
        * required_partitions(math.ceil(completed * growth), PASSES_PER_BATCH),
    )


def _run_passes(
    vectors: DataFrame,
    num_vectors: int,
    passes: range,
    threshold: float,
    window: int,
    prefix_bits: int,
) -> DataFrame:
    """Return the `_scan_windows` results for every vector in each of the `passes`."""
    schema = "pass int, scope long, key long, id long"
    keys = stored(
        vectors.mapInArrow(lambda batches: _compute_sort_keys(batches, passes), schema)
    )
    order_by = ["pass", "scope", "key", F.xxhash64("id", "pass")]
    ranks = add_row_numbers(keys, "rank", order_by, keep=["id", "pass"])

    scan_results = []
    for batch_start in range(0, len(passes), PASSES_PER_BATCH):
        position = F.col("rank") - 1 - batch_start * num_vectors
        num_rows = min(len(passes) - batch_start, PASSES_PER_BATCH) * num_vectors
        block_size = required_partitions(
            num_rows, required_partitions(num_rows, STRETCH_WINDOWS * window)
        )
        # Blocks overlap: the first window of each is replicated to the end of the previous block.
        window_start = F.greatest(position - window, F.lit(0))
        block_ids = F.explode(
            F.sequence(
                F.floor(window_start / block_size), F.floor(position / block_size)
            )
        )
        ranked_df = ranks.where(position.between(0, num_rows - 1)).join(vectors, "id")
        batch_results = group_by_block(
            ranked_df.withColumn("block", block_ids)
        ).applyInArrow(
            lambda block: _scan_windows(block, threshold, window, prefix_bits),
            WINDOW_SCAN_SCHEMA,
        )
        scan_results.append(stored(batch_results))
    return union_all(scan_results)


def _random_hyperplanes(pass_id: int, dimensions: int) -> np.ndarray:
    """Return a pass's hyperplane normals as columns. The last gives the most significant bit."""
    return np.random.default_rng(pass_id).standard_normal((dimensions, KEY_BITS))


def _compute_sort_keys(
    batches: Iterator[pa.RecordBatch], passes: range
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matrix = _rescale_vectors(batch["vector"])
        for pass_id in passes:
            planes = _random_hyperplanes(pass_id, matrix.shape[1])
            yield pa.record_batch(
                {
                    "pass": np.full(len(batch), pass_id, np.int32),
                    "scope": batch["scope"],
                    "key": (matrix @ planes > 0) @ (1 << np.arange(KEY_BITS)),
                    "id": batch["id"],
                }
            )


def _scan_windows(
    block: pa.Table, threshold: float, window: int, prefix_bits: int
) -> pa.Table:
    """Return the union-find `root` and `miss` probability of each vector in a block.

    A vector is `crowded` if its bucket, the vectors sharing the first `prefix_bits` bits of its
    key, extends beyond its window.
    """
    block = block.sort_by("rank")
    matrix = _rescale_vectors(block["vector"])
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    ids, scopes, passes = (np.asarray(block[name]) for name in ("id", "scope", "pass"))

    # Prefilter in float32 to rule out most pairs cheaply. The margin covers its rounding error.
    vectors_f32 = unit_vectors.astype(np.float32)
    prefilter_threshold = threshold - (matrix.shape[1] + 4) * np.finfo(np.float32).eps
    offsets = (
        np.arange(min(STEP_VECTORS + window, len(block)))
        - np.arange(STEP_VECTORS)[:, None]
    )
    in_window = (offsets > 0) & (offsets <= window)
    union_find = UnionFind(len(block))
    for start in range(0, len(block), STEP_VECTORS):
        stop = start + STEP_VECTORS
        is_candidate = (
            vectors_f32[start:stop] @ vectors_f32[start : stop + window].T
            >= prefilter_threshold
        )
        is_candidate &= in_window[: is_candidate.shape[0], : is_candidate.shape[1]]
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        is_similar = (
            _cosine_similarities(matrix[start + rows], matrix[start + columns])
            >= threshold
        )
        left, right = np.nonzero(is_similar & is_candidate[np.ix_(rows, columns)])
        left = start + rows[left]
        right = start + columns[right]
        same_scope = scopes[left] == scopes[right]
        union_find.join(left[same_scope], right[same_scope])

    prefix_lengths = np.zeros(len(block), int)
    miss_probs = np.zeros(len(block), np.float32)
    for start, stop in pairwise(run_offsets(passes)):
        projections = (
            unit_vectors[start:stop]
            @ _random_hyperplanes(passes[start], unit_vectors.shape[1])
        )[:, ::-1]
        prefix_lengths[start:stop] = _window_prefix_lengths(
            projections > 0, scopes[start:stop], window
        )
        miss_probs[start:stop] = _miss_probabilities(
            projections, prefix_lengths[start:stop], threshold, prefix_bits
        )
    # A cluster of near duplicates that fills a window by itself would do so in every later pass.
    miss_probs[np.bincount(union_find.roots)[union_find.roots] > window] = 0
    id_columns = {
        "id": ids,
        "root": ids[union_find.roots],
        "scope": scopes,
        "pass": passes,
    }
    return pa.table(
        {**id_columns, "miss": miss_probs, "crowded": prefix_lengths > prefix_bits}
    )


def _window_prefix_lengths(
    sign_bits: np.ndarray, scopes: np.ndarray, window: int
) -> np.ndarray:
    """Return the prefix length a neighbor must share with each sorted vector to be in its window.

    This is one more than its longest common prefix with the vectors `window` rows before and after.
    """
    mismatches = sign_bits[:-window] != sign_bits[window:]
    common_lengths = np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), KEY_BITS
    )
    required_lengths = np.where(
        scopes[:-window] == scopes[window:], common_lengths + 1, 0
    )
    prefix_lengths = np.zeros(len(sign_bits), int)
    prefix_lengths[:-window] = required_lengths
    prefix_lengths[window:] = np.maximum(prefix_lengths[window:], required_lengths)
    return prefix_lengths


def _miss_probabilities(
    projections: np.ndarray,
    prefix_lengths: np.ndarray,
    threshold: float,
    prefix_bits: int,
) -> np.ndarray:
    """Return the probability that a neighbor at `threshold` differs within the required key prefix.

    Given a unit vector's projection onto a random hyperplane normal, its neighbor's projection is
    normally distributed, with mean cosine times that projection and the sine as standard deviation.
    """
    sine = max(math.sqrt(1 - threshold**2), np.finfo(float).eps)
    z_scores = np.abs(projections[:, : prefix_lengths.max()]) * threshold / sine
    ones = np.ones(len(prefix_lengths))
    bit_match_probs = np.interp(z_scores, Z_SCORES, NORMAL_CDF)
    # Tied keys sort randomly, so they share a window at least as often as any pair in the label.
    factors = np.column_stack([ones, bit_match_probs, ones / 2**prefix_bits])
    return 1 - factors.cumprod(axis=1)[np.arange(len(prefix_lengths)), prefix_lengths]


def _count_neighbors(members: DataFrame, threshold: float) -> DataFrame:
    """Return each member's `id`, `component` and neighbor count `n_links`, including duplicates.

    Each component is compared pairwise in tiles. Pairs of core members need no comparison.
    """
    is_core = F.col("core")
    core_partitions = F.col("core_parts")
    non_core_partitions = F.col("rim_parts")
    counts = members.groupBy("component").agg(
        F.sum(F.when(is_core, F.col("copies"))).alias("core_size"),
        _partition_count(F.count_if(is_core)).alias("core_parts"),
        _partition_count(F.count_if(~is_core)).alias("rim_parts"),
    )
    members = skew_aware_join(members, stored(counts), ["component"])

    partition = F.when(
        is_core, non_core_partitions + hash_bucket(core_partitions, "id")
    ).otherwise(hash_bucket(non_core_partitions, "id"))
    other_partitions = F.sequence(
        F.lit(0),
        non_core_partitions + F.when(is_core, 0).otherwise(core_partitions) - 1,
    )
    replicated_df = members.where(non_core_partitions > 0).select(
        "id",
        "component",
        "vector",
        "copies",
        partition.alias("part"),
        F.explode(other_partitions).alias("other"),
    )
    pair_cols = ("part", "other")
    tiles = replicated_df.withColumns(
        {"low": F.least(*pair_cols), "high": F.greatest(*pair_cols)}
    )
    tile_counts = group_without_coalescing(
        tiles, "component", "low", "high"
    ).applyInArrow(
        lambda tile: _count_tile_neighbors(tile, threshold),
        "id long, component long, n_links long",
    )
    known_neighbors = F.when(is_core, F.col("core_size")).otherwise(F.col("copies")) - 1
    partial_counts = tile_counts.unionByName(
        members.select("id", "component", known_neighbors.alias("n_links"))
    )
    return partial_counts.groupBy("id", "component").agg(
        F.sum("n_links").alias("n_links")
    )


def _partition_count(num_members: Column) -> Column:
    small_partitions = F.least(
        F.ceil(num_members / SMALL_PART_VECTORS), F.lit(ENOUGH_PARTS)
    )
    return F.greatest(small_partitions, F.ceil(num_members / LARGE_PART_VECTORS))


def _with_core_flag(members: DataFrame, threshold: float) -> DataFrame:
    """Flag members of large components within half the threshold angle of the centroid as `core`.

    By the triangle inequality, any two core members of a component are neighbors.
    """
    large_components = stored(
        members.groupBy("component").count().where(F.col("count") > SMALL_PART_VECTORS)
    )
    norm = F.sqrt(_dot("vector", "vector"))
    elements = skew_aware_join(
        members, large_components, ["component"], "semi"
    ).withColumn("length", norm)
    elements = elements.select(
        "component", "length", F.posexplode("vector").alias("axis", "value")
    )
    unit_sum = F.sum(F.try_divide("value", "length")).alias("sum")
    sums = elements.groupBy("component", "axis").agg(unit_sum)
    centroid = F.sort_array(F.collect_list(F.struct("axis", "sum")))["sum"].alias(
        "centre"
    )
    centroids = stored(sums.groupBy("component").agg(centroid))

    cosine = F.try_divide(
        _dot("vector", "centre"), norm * F.sqrt(_dot("centre", "centre"))
    )
    # The margin covers rounding error, and the upper bound excludes sums that overflowed.
    is_core = is_true(cosine.between(math.sqrt((1 + threshold) / 2) + 1e-9, 2)).alias(
        "core"
    )
    return skew_aware_join(members, centroids, ["component"], "left").select(
        *members.columns, is_core
    )


def _count_tile_neighbors(tile: pa.Table, threshold: float) -> pa.Table:
    matrix = _rescale_vectors(tile["vector"])
    partitions = np.asarray(tile["part"])
    low, high = (
        np.flatnonzero(partitions == tile[side][0].as_py()) for side in ("low", "high")
    )
    is_similar = (_cosine_similarities(matrix[low], matrix[high]) >= threshold) & (
        low[:, None] != high
    )
    counts = np.zeros(len(tile), np.int64)
    copies = np.asarray(tile["copies"])
    counts[low], counts[high] = is_similar @ copies[high], copies[low] @ is_similar
    return pa.table(
        {"id": tile["id"], "component": tile["component"], "n_links": counts}
    )


def _dot(left: str, right: str) -> Column:
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow and underflow when squaring."""
    matrix = to_padded_matrix(vectors)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
