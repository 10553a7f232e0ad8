"""Bin packing of documents into training sequences of several allowed lengths.

Uses best-fit decreasing: pieces are placed longest first, each into the open bin with the tightest
fit. If none fits, a new bin is opened with the capacity that has the lowest cost per token, given
the remaining pieces. Finally, each bin is resized to the cheapest capacity that holds its contents
(based on Crainic, Perboli, Rei and Tadei, 2011).

The corpus is hash-partitioned into groups of bounded size, which are packed independently. Each
group has the same length distribution as the corpus, so this wastes only a few bins per group.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from operator import neg

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.columns import ColumnOrName, as_column
from ledgermill.llm.frames import (
    group_by_block,
    hash_bucket,
    deduplicate_by_id,
    required_partitions,
    stored,
)

PLACEMENTS_SCHEMA = "id long, piece long, token_start long, n_tokens long, bin_id long, capacity long, offset long"


def training_costs(
    lengths: Iterable[int], overhead: float = 64, attention_parity: float = 24_576
) -> dict[int, float]:
    """Estimate the training cost, in tokens, of a sequence of each length.

    Each sequence has a fixed `overhead`. Attention doubles the cost at `attention_parity` tokens.
    """
    return {
        length: overhead + length * (1 + length / attention_parity)
        for length in lengths
    }


def pack_documents(
    docs_df: DataFrame,
    costs: Mapping[int, float],
    length: ColumnOrName = "n_tokens",
    id_col: str = "doc_id",
    group_pieces: int = 2**15,
) -> DataFrame:
    """Assign all document tokens to bins. `costs` maps each allowed sequence length to its cost.

    Only documents over the maximum length are split, into pieces of that length plus a remainder.
    Returns one row per piece: the document id, the zero-based `piece` index, `token_start` and
    `n_tokens` within the document, `bin_id`, the bin's `capacity`, and the piece's `offset` in it.

    A document with a null or non-positive length yields one empty piece with no bin.
    Duplicate rows and null ids are packed like any other row. The result is independent of input
    order and partitioning.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "at least one sequence length is needed, and all must be positive"
        )
    costs, max_length = dict(costs), max(costs)
    token_count = F.greatest(as_column(length).cast("long"), F.lit(0)).alias("tokens")
    lengths_df = stored(
        docs_df.select(F.col(id_col).cast("long").alias("id"), token_count)
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("tokens") - 1, F.lit(0)), F.lit(max_length)
    )
    pieces_df = lengths_df.select(
        "*", F.posexplode(starts).alias("piece", "token_start")
    ).select(
        "id",
        F.col("piece").cast("long"),
        "token_start",
        F.least(F.col("tokens") - F.col("token_start"), F.lit(max_length)).alias(
            "n_tokens"
        ),
    )

    nonempty_df = pieces_df.where(F.col("n_tokens") > 0)
    indexed_df = _with_duplicate_index(nonempty_df)
    group_key = hash_bucket(
        required_partitions(nonempty_df.count(), group_pieces), *indexed_df.columns
    ).alias("group")
    packed_df = group_by_block(
        indexed_df.select(*nonempty_df.columns, group_key), "group"
    ).applyInArrow(
        lambda group_table: _pack_group(group_table, costs), PLACEMENTS_SCHEMA
    )
    placements_df = packed_df.unionByName(
        pieces_df.where(F.col("n_tokens") == 0), allowMissingColumns=True
    )
    return placements_df.withColumnRenamed("id", id_col)


def assemble_sequences(
    placements_df: DataFrame,
    docs_df: DataFrame,
    padding: int,
    tokens_col: str = "token_ids",
    id_col: str = "doc_id",
) -> DataFrame:
    """Build one row per bin: `bin_id`, `doc_ids`, `offsets`, and `token_ids` padded to capacity.

    The document id is the join key, so documents with a null id are dropped.
    """
    content_df = deduplicate_by_id(
        docs_df.select(id_col, F.col(tokens_col).alias("content")), id_col
    )
    piece_tokens = F.slice(
        "content", (F.col("token_start") + 1).cast("int"), F.col("n_tokens").cast("int")
    )
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", id_col, piece_tokens.alias("part")))
    )
    joined_df = placements_df.where(F.col("bin_id").isNotNull()).join(
        content_df, id_col
    )
    bins_df = joined_df.groupBy("bin_id", "capacity").agg(sorted_pieces.alias("parts"))
    packed_tokens = F.flatten("parts.part")
    pad_tokens = F.array_repeat(
        F.lit(padding), (F.col("capacity") - F.size(packed_tokens)).cast("int")
    )
    return bins_df.select(
        "bin_id",
        F.col("parts")[id_col].alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        F.concat(packed_tokens, pad_tokens).alias("token_ids"),
    )


def best_fit_decreasing(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Return each piece's bin and offset, and each bin's capacity. `lengths` must be descending."""
    prefix_sums = [0, *accumulate(lengths)]

    def estimate_fill(capacity: int, start: int) -> int:
        """Count the tokens a bin would hold if greedily filled with the longest pieces that fit."""
        remaining = capacity
        while (start := bisect_left(lengths, -remaining, start, key=neg)) < len(
            lengths
        ):
            stop = bisect_right(prefix_sums, prefix_sums[start] + remaining) - 1
            remaining = remaining - (prefix_sums[stop] - prefix_sums[start])
            start = stop
        return capacity - remaining

    bin_ids = []
    offsets = []
    bin_loads = []
    open_bins = []
    for index, length in enumerate(lengths):
        best_fit = bisect_left(open_bins, (length, 0))
        if best_fit < len(open_bins):
            remaining, bin_id = open_bins.pop(best_fit)
        else:
            candidate_sizes = (size for size in sorted(costs) if size >= length)
            remaining = min(
                candidate_sizes,
                key=lambda size: costs[size] / estimate_fill(size, index),
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += length
        if remaining - length >= lengths[-1]:
            insort(open_bins, (remaining - length, bin_id))

    sizes_by_cost = sorted(costs, key=lambda size: (costs[size], size))
    return (
        bin_ids,
        offsets,
        [next(size for size in sizes_by_cost if size >= load) for load in bin_loads],
    )


def _with_duplicate_index(df: DataFrame, chunk_size: int = 10_000) -> DataFrame:
    """Number duplicate rows so that hashing spreads them across all groups, avoiding skew."""
    chunk_starts = F.explode(F.sequence(F.lit(1), "count", F.lit(chunk_size)))
    duplicate_index = F.explode(
        F.sequence("first", F.least(F.col("first") + chunk_size - 1, "count"))
    )
    counts_df = df.groupBy(df.columns).count().withColumn("first", chunk_starts)
    return counts_df.select(*df.columns, duplicate_index.alias("copy"))


def _pack_group(group_table: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    sort_keys = [
        ("n_tokens", "descending"),
        ("id", "ascending"),
        ("piece", "ascending"),
    ]
    pieces = group_table.drop_columns("group").sort_by(sort_keys)
    bin_ids, offsets, capacities = map(
        np.array, best_fit_decreasing(pieces["n_tokens"].to_pylist(), costs)
    )
    return pa.table(
        {
            **dict(zip(pieces.column_names, pieces.columns)),
            "bin_id": (group_table["group"][0].as_py() << 24) + bin_ids,
            "capacity": capacities[bin_ids],
            "offset": offsets,
        }
    )
