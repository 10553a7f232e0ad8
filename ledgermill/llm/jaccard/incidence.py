"""Build the document-by-n-gram incidence matrix, pruned to entries that can affect a match.

These reductions preserve the overlap of any two documents that could meet the threshold:

- Documents with identical shingle sets are deduplicated into one row.
- Columns with a single entry contribute to no overlap and are dropped.
- Identical columns are merged into one weighted column.
- Rows whose remaining weight is too small a fraction of their size cannot match and are dropped.

The last rule removes most rows, and a subset of the columns is enough to identify them. A
prefilter runs on that subset first, so only the rows that pass have all their entries shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F

from ledgermill.llm.arrays import (
    to_list_array,
    pack_blocks,
    lengths_to_offsets,
    run_offsets,
    run_sums,
    mix64,
    text_slices,
    unpack_column,
)
from ledgermill.llm.frames import (
    group_by_block,
    hash_bucket,
    filter_by_ids,
    required_partitions,
    stored,
)
from ledgermill.llm.jaccard.shingles import shingle_sets
from ledgermill.operators.joins import skew_aware_join
from ledgermill.sizing import shuffle_partitions
from ledgermill.sources.scratch import working_tables

SLICE_BYTES = 2 * 2**20

# Target number of matrix entries sorted at once, first by column and then by row.
BLOCK_ENTRIES = 2**20

# Maximum blocks per task, low enough to sort them without spilling.
BLOCKS_PER_TASK = 8

# The prefilter covers the fraction of columns that may be unique to a matching row (1 - threshold)
# plus this margin. It only affects how early a row is pruned, never whether it matches.
PREFILTER_MARGIN = Fraction(1, 10)

# Sentinel hash for all hot n-grams in the prefilter. Always counted as shared.
HOT_SHORT_HASH = 0

# One in this many documents is sampled to detect hot n-grams. It only affects partitioning and
# column order, never whether an entry is counted.
PROBE_EVERY = 128
HOT_PROBES, MAX_HOT_NGRAMS = 8, 2**20

SHINGLE_SETS_SCHEMA = (
    "id long, lot long, size long, screened long, fingerprint binary, probe array<long>"
)
ENTRIES_SCHEMA = "block long, ngram binary, row binary"
SHARED_HASHES_SCHEMA = "block long, row binary, weight binary"
SHARED_ENTRIES_SCHEMA = "block long, row binary, column binary, weight binary"
ROWS_SCHEMA = (
    "id long, size long, columns array<long>, weights array<int>, reaches array<long>"
)


@dataclass(frozen=True)
class IncidenceMatrix:
    """The reduced incidence matrix and its per-document metadata.

    `documents` holds each `id`, its shingle set `size`, and the `representative` id shared by
    documents with identical sets.

    `rows` holds the `id`, `size`, `columns` and `weights` of the representatives that may have a
    match. Columns are sorted from rare to frequent. For each prefix column, `reaches` holds the
    largest set size that could meet the threshold if that were the pair's first shared column.
    The first shared column of a matching pair is always within the prefix.
    """

    documents: DataFrame
    rows: DataFrame


def build_incidence_matrix(
    texts: DataFrame, width: int, threshold: Fraction
) -> IncidenceMatrix:
    """Build the matrix from (`id`, `text`) rows with distinct ids. Null ids get no entries."""
    flagged = texts.withColumn("probed", hash_bucket(PROBE_EVERY, "id") == 0)
    max_hash = _max_prefilter_hash(threshold)
    with working_tables() as keep:
        summaries = stored(
            flagged.mapInArrow(
                lambda batches: _summarize_shingle_sets(batches, width, max_hash),
                SHINGLE_SETS_SCHEMA,
            )
        )
        documents = keep(stored(_with_representatives(summaries)))
        hot = _find_hot_ngrams(summaries)
        representatives = documents.where(
            (F.col("id") == F.col("representative")) & (F.col("size") > 0)
        )
        texts = texts.where(F.col("id").isNotNull())
        candidates = stored(
            _prefilter_candidates(texts, representatives, width, hot, threshold)
        )
        texts, representatives = (
            filter_by_ids(df, candidates, "id", "semi")
            for df in (texts, representatives)
        )
        rows = keep(
            stored(_reduced_rows(texts, representatives, width, hot, threshold))
        )
    return IncidenceMatrix(documents.drop("lot", "screened"), rows)


def _max_prefilter_hash(threshold: Fraction) -> np.uint64:
    """Return the largest n-gram hash included in the prefilter."""
    return np.uint64(int(min(1 - threshold + PREFILTER_MARGIN, 1) * (2**64 - 1)))


def _prefilter_candidates(
    texts: DataFrame, known: DataFrame, width: int, hot: _HotNgrams, threshold: Fraction
) -> DataFrame:
    """Return the ids in `known`, excluding rows with too many unshared prefilter n-grams."""
    num_blocks = _required_blocks(known, "screened")
    max_hash = _max_prefilter_hash(threshold)
    short_hashes = texts.mapInArrow(
        lambda batches: _scatter_short_hashes(
            batches, width, hot, max_hash, num_blocks
        ),
        ENTRIES_SCHEMA,
    )
    shared_counts = _group_blocks(short_hashes, num_blocks).applyInArrow(
        lambda block: _count_shared_hashes(block, num_blocks), SHARED_HASHES_SCHEMA
    )
    return _cogroup_with_rows(shared_counts, known, num_blocks).applyInArrow(
        lambda block, metadata: _filter_by_overlap_bound(block, metadata, threshold),
        "id long",
    )


def _reduced_rows(
    texts: DataFrame, known: DataFrame, width: int, hot: _HotNgrams, threshold: Fraction
) -> DataFrame:
    num_blocks = _required_blocks(known, "size")
    entries = texts.mapInArrow(
        lambda batches: _scatter_entries(batches, width, hot, num_blocks),
        ENTRIES_SCHEMA,
    )
    shared_entries = _group_blocks(entries, num_blocks).applyInArrow(
        lambda block: _merge_columns(block, hot, num_blocks), SHARED_ENTRIES_SCHEMA
    )
    return _cogroup_with_rows(shared_entries, known, num_blocks).applyInArrow(
        lambda block, metadata: _assemble_rows(block, metadata, threshold), ROWS_SCHEMA
    )


def _required_blocks(known: DataFrame, count_col: str) -> int:
    total = known.agg(F.sum(count_col)).first()[0]
    return max(
        required_partitions(total, BLOCK_ENTRIES),
        shuffle_partitions(known.sparkSession),
    )


def _group_blocks(rows: DataFrame, num_blocks: int) -> GroupedData:
    return group_by_block(
        rows, least_tasks=required_partitions(num_blocks, BLOCKS_PER_TASK)
    )


def _cogroup_with_rows(
    shared: DataFrame, known: DataFrame, num_blocks: int
) -> PandasCogroupedOps:
    """Cogroup `shared` with the row metadata in `known` by block."""
    metadata = known.select(
        (F.col("lot") % num_blocks).alias("block"), "id", "size", "screened"
    )
    return _group_blocks(shared, num_blocks).cogroup(
        _group_blocks(metadata, num_blocks)
    )


@dataclass(frozen=True, eq=False)
class _HotNgrams:
    """Sorted n-grams that are too frequent for one task, with their estimated frequencies."""

    ngrams: np.ndarray
    frequencies: np.ndarray

    def frequency(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the estimated frequency of each n-gram, or 0 if it is not hot."""
        if not len(self.ngrams):
            return np.zeros(len(ngrams), np.int64)
        indices = np.searchsorted(self.ngrams[:-1], ngrams)
        return np.where(self.ngrams[indices] == ngrams, self.frequencies[indices], 0)


def _find_hot_ngrams(summaries: DataFrame) -> _HotNgrams:
    counts = (
        summaries.select(F.explode("probe").alias("ngram")).groupBy("ngram").count()
    )
    hottest = counts.where(F.col("count") >= HOT_PROBES).orderBy(
        F.desc("count"), "ngram"
    )
    hot_table = hottest.limit(MAX_HOT_NGRAMS).toArrow()
    ngrams = np.asarray(hot_table["ngram"]).view(np.uint64)
    order = np.argsort(ngrams)
    return _HotNgrams(
        ngrams[order], np.asarray(hot_table["count"])[order] * PROBE_EVERY
    )


def _with_representatives(summaries: DataFrame) -> DataFrame:
    is_matchable = F.col("id").isNotNull() & (F.col("size") > 0)
    groups = summaries.where(is_matchable).groupBy("fingerprint")
    duplicates = groups.agg(F.min("id").alias("first"), F.count("*").alias("n")).where(
        F.col("n") > 1
    )
    representative = F.coalesce(F.when(is_matchable, F.col("first")), "id").alias(
        "representative"
    )
    joined = skew_aware_join(
        summaries.drop("probe"), stored(duplicates), ["fingerprint"], "left"
    )
    return joined.select("id", "lot", "size", "screened", representative)


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for chunk in text_slices(batch["text"], SLICE_BYTES):
            yield batch[chunk], *shingle_sets(batch["text"][chunk], width)


def _summarize_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int, max_hash: np.uint64
) -> Iterator[pa.RecordBatch]:
    for batch, ngrams, offsets in _iter_shingle_sets(batches, width):
        sizes = np.diff(offsets)
        is_sampled = np.asarray(batch["probed"])
        digests = [
            xxhash.xxh3_128_digest(ngrams[a:b]) for a, b in pairwise(offsets.tolist())
        ]
        sampled_ngrams = ngrams[np.repeat(is_sampled, sizes)].view(np.int64)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "lot": _hash_ids(np.asarray(batch["id"].fill_null(0))),
                "size": sizes,
                "screened": np.diff(
                    np.flatnonzero(ngrams <= max_hash).searchsorted(offsets)
                ),
                "fingerprint": digests,
                "probe": to_list_array(
                    sampled_ngrams, lengths_to_offsets(sizes * is_sampled)
                ),
            }
        )


def _scatter_entries(
    batches: Iterator[pa.RecordBatch], width: int, hot: _HotNgrams, num_blocks: int
) -> Iterator[pa.RecordBatch]:
    for batch, ngrams, offsets in _iter_shingle_sets(batches, width):
        rows = np.repeat(np.asarray(batch["id"]), np.diff(offsets))
        keys = _routing_keys(ngrams, rows, hot.frequency(ngrams) > 0)
        yield pack_blocks(keys % num_blocks, ngram=ngrams, row=rows)


def _scatter_short_hashes(
    batches: Iterator[pa.RecordBatch],
    width: int,
    hot: _HotNgrams,
    max_hash: np.uint64,
    num_blocks: int,
) -> Iterator[pa.RecordBatch]:
    """Emit a 32-bit hash of each prefilter n-gram, packed by block.

    Colliding n-grams count as shared, so collisions cannot cause false negatives.
    """
    for batch, ngrams, offsets in _iter_shingle_sets(batches, width):
        indices = np.flatnonzero(ngrams <= max_hash)
        rows = np.repeat(
            np.asarray(batch["id"]), np.diff(indices.searchsorted(offsets))
        )
        ngrams = ngrams[indices]
        is_hot = hot.frequency(ngrams) > 0
        short_hashes = (ngrams >> 24).astype(np.uint32)
        short_hashes[is_hot] = HOT_SHORT_HASH
        yield pack_blocks(
            _routing_keys(ngrams, rows, is_hot) % num_blocks,
            ngram=short_hashes,
            row=rows,
        )


def _routing_keys(
    ngrams: np.ndarray, rows: np.ndarray, is_hot: np.ndarray
) -> np.ndarray:
    """Return keys that partition entries by column, or by row for hot columns to avoid skew."""
    keys = (ngrams >> 1).view(np.int64)
    keys[is_hot] = _hash_ids(rows[is_hot])
    return keys


def _count_shared_hashes(block: pa.Table, num_blocks: int) -> pa.Table:
    """Count each row's short hashes that are hot or occur more than once in this block."""
    short_hashes = unpack_column(block["ngram"], np.uint32)
    rows = unpack_column(block["row"], np.int64)
    order = np.argsort(short_hashes)
    short_hashes = short_hashes[order]
    counts = np.diff(run_offsets(short_hashes))
    is_shared = np.repeat(counts > 1, counts) | (short_hashes == HOT_SHORT_HASH)
    rows, weights = np.unique(rows[order[is_shared]], return_counts=True)
    return pa.table(
        pack_blocks(
            _hash_ids(rows) % num_blocks, row=rows, weight=weights.astype(np.int32)
        )
    )


def _filter_by_overlap_bound(
    block: pa.Table, known: pa.Table, threshold: Fraction
) -> pa.Table:
    """Return the ids of rows that could match if all n-grams outside the prefilter were shared."""
    indices = pc.index_in(unpack_column(block["row"], np.int64), known["id"]).fill_null(
        len(known)
    )
    num_shared = np.zeros(len(known) + 1, np.int32)
    np.add.at(num_shared, np.asarray(indices), unpack_column(block["weight"], np.int32))
    sizes = np.asarray(known["size"])
    num_unshared = np.asarray(known["screened"]) - num_shared[:-1]
    p, q = threshold.as_integer_ratio()
    return pa.table(
        {"id": np.asarray(known["id"])[(sizes - num_unshared) * q >= sizes * p]}
    )


def _merge_columns(block: pa.Table, hot: _HotNgrams, num_blocks: int) -> pa.Table:
    """Merge identical shared columns under a content-based id, and repack the entries by row."""
    ngrams = unpack_column(block["ngram"], np.uint64)
    rows = unpack_column(block["row"], np.int64)
    order = np.argsort(ngrams)
    ngrams, rows = ngrams[order], rows[order]
    offsets = run_offsets(ngrams)
    ngrams = ngrams[offsets[:-1]]
    counts = np.diff(offsets)

    estimates = hot.frequency(ngrams)
    frequencies = np.where(estimates > 0, estimates, counts)
    signatures = np.where(
        estimates > 0, ngrams.view(np.int64), run_sums(_hash_ids(rows), offsets)
    )
    # The high bits of a column id hold the log-scaled frequency, so rare columns sort first.
    column_ids = (6 * np.log2(frequencies + 0.5)).astype(
        np.int64
    ) << 55 | signatures & (2**55 - 1)

    is_shared = frequencies > 1
    rows = rows[np.repeat(is_shared, counts)]
    columns = np.repeat(column_ids[is_shared], counts[is_shared])
    rows, columns, weights = _sum_duplicate_entries(
        rows, columns, np.ones(len(rows), np.int32)
    )
    return pa.table(
        pack_blocks(
            _hash_ids(rows) % num_blocks, row=rows, column=columns, weight=weights
        )
    )


def _assemble_rows(block: pa.Table, known: pa.Table, threshold: Fraction) -> pa.Table:
    rows, columns, weights = _sum_duplicate_entries(
        unpack_column(block["row"], np.int64),
        unpack_column(block["column"], np.int64),
        unpack_column(block["weight"], np.int32),
    )
    offsets = run_offsets(rows)
    ids, counts = rows[offsets[:-1]], np.diff(offsets)
    sizes = np.asarray(known["size"].take(pc.index_in(ids, known["id"])).fill_null(0))

    # Sets of sizes a and b with overlap o match if o / (a + b - o) >= p / q,
    # or equivalently b <= o (p + q) / p - a.
    p, q = threshold.as_integer_ratio()
    cum_weights = lengths_to_offsets(weights)
    max_overlap = np.repeat(cum_weights[offsets[1:]], counts) - cum_weights[:-1]
    size = np.repeat(sizes, counts)
    in_prefix = max_overlap * q >= size * p
    prefix_lengths = run_sums(in_prefix.astype(np.int64), offsets)
    table = {
        "id": ids,
        "size": sizes,
        "columns": to_list_array(columns, offsets),
        "weights": to_list_array(weights, offsets),
        "reaches": to_list_array(
            (max_overlap * (p + q) // p - size)[in_prefix],
            lengths_to_offsets(prefix_lengths),
        ),
    }
    return pa.table(table).filter((sizes > 0) & (prefix_lengths > 0))


def _sum_duplicate_entries(
    rows: np.ndarray, columns: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort entries by (row, column) and sum the weights of duplicates."""
    order = np.lexsort((columns, rows))
    rows, columns = rows[order], columns[order]
    offsets = run_offsets(rows, columns)
    return rows[offsets[:-1]], columns[offsets[:-1]], run_sums(weights[order], offsets)


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    """Return a non-negative hash of each id."""
    return (mix64(ids.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)) >> 1).view(
        np.int64
    )
