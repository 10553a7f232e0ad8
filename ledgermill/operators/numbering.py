"""Assign consecutive row numbers without a single-partition sort."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.columns import ColumnOrName
from ledgermill.operators.joins import join_totals, skew_aware_join, union_all
from ledgermill.sizing import broadcast_if_small, estimate_task_count
from ledgermill.sources.scratch import materialize

# Maximum group size to sort in a single task. The average task gets a quarter of this.
TASK_ROWS = 4_000_000

# Offsets for up to this many groups are always broadcast, to avoid shuffling the input rows.
MAX_BROADCAST_GROUPS = 200_000


def add_row_numbers(
    rows: DataFrame,
    name: str,
    order: Sequence[ColumnOrName],
    restart: Sequence[str] = (),
    keep: Sequence[str] | None = None,
    tasks: int = 1,
) -> DataFrame:
    """Return the `keep` columns (default: all) and a 1-based row number `name`, based on `order`.

    Numbering restarts for each value of the `restart` columns. Rows are range-partitioned, sorted
    and numbered within each partition, then offset by the row count of the preceding partitions.
    The sorted rows are materialized first, because recomputing the sort could sample different
    range boundaries. Spark chooses the partition count unless `tasks` is greater than one.
    """
    keep = list(keep or rows.columns)
    # Break ties on the source partition ID so a skewed sort key can span several range partitions.
    with_source = rows.withColumn("_source", F.spark_partition_id())
    sort_keys = [*restart, *order, "_source"]
    if tasks > 1:
        sorted_rows = with_source.repartitionByRange(
            tasks, *sort_keys
        ).sortWithinPartitions(*sort_keys)
    else:
        sorted_rows = with_source.orderBy(*sort_keys)
    indexed_rows = materialize(
        sorted_rows.select(
            *keep,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_position"),
        )
    )
    range_keys = [*restart, "_range"]
    range_sizes = indexed_rows.groupBy(range_keys).agg(
        F.count("*").alias("size"), F.max("_position").alias("last_position")
    )
    last_row_number = F.sum("size").over(Window.partitionBy(*restart).orderBy("_range"))
    offsets = range_sizes.select(
        *range_keys, (last_row_number - F.col("last_position")).alias("_shift")
    )
    # Without `restart` there is only one offset per partition, so broadcasting is always safe.
    offsets = (
        broadcast_if_small(materialize(offsets)) if restart else F.broadcast(offsets)
    )
    with_offsets = join_totals(indexed_rows, offsets, range_keys)
    return with_offsets.select(
        (F.col("_position") + F.col("_shift")).alias(name), *keep
    )


def add_row_numbers_from_sizes(
    rows: DataFrame,
    name: str,
    group_sizes: DataFrame,
    order: Sequence[ColumnOrName],
    expand: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the `keep` columns and a 1-based row number `name`, by group key and then `order`.

    `group_sizes` holds the non-null key columns and the `size` of every group. The groups must fit
    in a single window partition, e.g. days times accounts. Each group's offset is then known up
    front, so the rows are computed once and not materialized. Only groups too large for one task
    fall back to `add_row_numbers`.

    `expand` turns `rows` into the rows that are counted and numbered, and must keep their columns.
    It is applied after repartitioning, so the rows it adds are not shuffled.
    """
    keys, keep = group_sizes.drop("size").columns, list(keep or rows.columns)
    offset = F.sum("size").over(Window.orderBy(*keys)) - F.col("size")
    is_oversized = F.col("size") > TASK_ROWS
    group_offsets = materialize(
        group_sizes.withColumns({"_before": offset, "_crowded": is_oversized})
    )
    group_count, row_count, has_oversized = group_offsets.agg(
        F.count("*"), F.sum("size"), F.bool_or("_crowded")
    ).first()
    with_offsets = skew_aware_join(
        rows,
        group_offsets.drop("size"),
        keys,
        small=group_count <= MAX_BROADCAST_GROUPS or None,
    )

    # Partition by offset: it is unique per group and faster to sort than the key columns.
    regular_rows = with_offsets.where("NOT _crowded")
    if (
        tasks := estimate_task_count(rows.sparkSession, row_count or 0, TASK_ROWS // 4)
    ) > 1:
        regular_rows = regular_rows.repartition(tasks, "_before")
    group_row_number = F.row_number().over(
        Window.partitionBy("_before").orderBy(*order)
    )
    parts = [expand(regular_rows).withColumn(name, group_row_number)]
    if has_oversized:
        required_cols = list(dict.fromkeys([*keys, "_before", *keep]))
        parts.append(
            add_row_numbers(
                expand(with_offsets.where("_crowded")), name, order, keys, required_cols
            )
        )
    global_row_number = (F.col("_before") + F.col(name)).alias(name)
    return union_all(part.select(global_row_number, *keep) for part in parts)
