"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from ledgermill.functions.columns import ColumnOrName, as_column
from ledgermill.llm.arrays import text_slices
from ledgermill.session import holding
from ledgermill.sizing import shuffle_partitions, spread
from ledgermill.sources.scratch import materialize

# Bytes of text processed per slice. Bounds the size of a task's temporary arrays.
SLICE_BYTES = 2**20

# Maximum number of ids to broadcast (about 100 MB).
BROADCAST_IDS = 2_000_000

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Sample(NamedTuple):
    """The total row count and sampled texts for one label."""

    rows: int
    texts: list[str]


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and clean up the shuffle files used to compute it.

    Downstream steps no longer depend on the executors that computed it, and only one step's
    shuffle files are on disk at a time.
    """
    with shuffle_cleanup(df.sparkSession):
        return materialize(df)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have every action within the block free its shuffle files when it ends."""
    return holding(spark, SHUFFLE_CLEANUP, "true")


def group_without_coalescing(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` without partition coalescing, for small but compute-heavy groups."""
    return spread(df, keys).groupBy(*keys)


def group_by_block(
    df: DataFrame, block_col: str = "block", least_tasks: int = 1
) -> GroupedData:
    """Group by block id, assigning blocks to partitions round-robin instead of by hash.

    Blocks should be numbered from 0 and have similar cost.
    """
    df = df.withColumn(block_col, F.col(block_col).cast("int"))
    num_partitions = max(shuffle_partitions(df.sparkSession), least_tasks)
    return df.repartitionById(num_partitions, block_col).groupBy(block_col)


def filter_by_ids(df: DataFrame, ids_df: DataFrame, id_col: str, how: str) -> DataFrame:
    """Semi or anti join a large `df` with the materialized `ids_df`.

    Shuffling text is expensive enough to justify broadcasting ids above Spark's own threshold.
    """
    if ids_df.count() <= BROADCAST_IDS:
        ids_df = F.broadcast(ids_df)
    return df.join(ids_df, df[id_col] == ids_df[id_col], how)


def hash_bucket(num_buckets: Column | int, *keys: ColumnOrName) -> Column:
    """Return a bucket index in [0, `num_buckets`) from the hash of `keys`."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))


def required_partitions(total: int | None, capacity: int) -> int:
    """Return the number of partitions of size `capacity` needed for `total`, at least one."""
    return max(-(-(total or 0) // capacity), 1)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: ColumnOrName,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, in size-bounded slices of whole texts.

    Invalid UTF-8 bytes are converted to replacement characters first.
    """

    @F.arrow_udf(return_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        results = [func(texts[chunk]) for chunk in text_slices(texts, slice_bytes)]
        # The worker outlives the task and would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return apply_in_slices(F.make_valid_utf8(as_column(text).cast("string")))


def is_held_out(id_col: ColumnOrName, folds: int = 3, fold: int = 1) -> Column:
    """Check whether the CRC-32 of the id string falls in the test fold. False for null ids."""
    checksum = F.crc32(as_column(id_col).cast("string").cast("binary"))
    return F.equal_null(checksum % folds, F.lit(fold))


def is_finite(vector: ColumnOrName) -> Column:
    """Check whether a vector is non-null and all its elements are finite numbers."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.ifnull(all_finite, F.lit(False))


def deduplicate_by_id(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Deduplicate by id, keeping the row whose JSON sorts last. Rows with null ids are all kept.

    Only the id column and the rows with duplicate ids are shuffled.
    """
    counts = df.groupBy(F.col(id_col).alias("repeated")).count()
    duplicate_ids = stored(
        counts.where((F.col("count") > 1) & F.col("repeated").isNotNull())
    )
    if duplicate_ids.isEmpty():
        return df
    join_condition = df[id_col] == duplicate_ids["repeated"]
    duplicates = df.join(duplicate_ids, join_condition, "semi").select(
        F.struct("*").alias("row")
    )
    deduplicated = duplicates.groupBy(F.col("row")[id_col].alias("id")).agg(
        F.max_by("row", F.to_json("row")).alias("row")
    )
    return df.join(duplicate_ids, join_condition, "anti").union(
        deduplicated.select("row.*")
    )


def sample_by_label(
    examples: DataFrame, max_rows: int, max_bytes: int, max_labels: int | None = None
) -> dict[object, Sample]:
    """Collect a bounded sample of (`id`, `label`, `text`) rows, stratified by label.

    `max_rows` and `max_bytes` are split evenly across all labels, or across the `max_labels` most
    frequent if given. A label exceeds its quota by at most one text. Texts are distinct, never
    truncated and selected by hash, so the sample is independent of row order and partitioning.
    Rows with a null label are ignored, and null text is treated as empty.
    """
    text = F.make_valid_utf8(F.ifnull("text", F.lit("")))
    examples = examples.where(F.col("label").isNotNull()).select(
        "label",
        text.alias("text"),
        (F.ifnull(F.octet_length("text"), F.lit(0)) + 1).alias("size"),
        (hash_bucket(2**53, "id", "text") / 2**53).alias("lot"),
    )
    totals = examples.groupBy("label").agg(
        F.count("*").alias("rows"), F.sum("size").alias("bytes")
    )
    if max_labels is not None:
        totals = totals.orderBy(F.desc("rows"), "label").limit(max_labels)
    totals = totals.collect()
    if not totals:
        return {}

    row_quota = max(max_rows // len(totals), 1)
    byte_quota = max(max_bytes // len(totals), 1)
    # Oversample so that no label falls short. The window below enforces the quotas.
    rates = [
        2 * min(row_quota / rows, byte_quota / size) + 16 / rows
        for _, rows, size in totals
    ]
    rate = F.map_from_arrays(F.lit([row.label for row in totals]), F.lit(rates))[
        F.col("label")
    ]
    candidates = examples.where(F.col("lot") < rate).groupBy("label", "text", "size")
    is_oversized = F.col("size") > byte_quota / 16
    window = Window.partitionBy("label").orderBy(is_oversized, "lot", "text")
    ranked = candidates.agg(F.min("lot").alias("lot")).select(
        "label",
        "text",
        F.row_number().over(window).alias("turn"),
        (F.sum("size").over(window) - F.col("size")).alias("spent"),
    )
    selected = ranked.where(
        (F.col("turn") <= row_quota) & (F.col("spent") < byte_quota)
    ).collect()
    samples = {row.label: Sample(row.rows, []) for row in sorted(totals)}
    for row in sorted(selected, key=lambda row: row.turn):
        samples[row.label][1].append(row.text)
    return samples
