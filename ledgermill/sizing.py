"""Size-based heuristics for broadcasting and repartitioning tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables up to this size, such as a chart of accounts, count as small even with broadcasts disabled.
ALWAYS_SMALL_BYTES = 16 * 2**10

# Broadcasting this many ids costs tens of megabytes, far less than shuffling their postings.
BROADCAST_IDS = 1_000_000

# Minimum input size that justifies a separate task when each row is expensive to write.
TASK_BYTES = 2**20

# Stored input per aggregation task: a few hundred thousand postings, whose sums fit in memory.
SUMMING_BYTES = 4 * 2**20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df` without triggering a Spark job.

    The estimate is reliable for stored tables and their filters and aggregates. Materialize the
    result of any operation that multiplies rows before calling this.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(*tables: DataFrame) -> bool:
    """Whether `tables` together fit within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = max(_broadcast_threshold(tables[0].sparkSession), ALWAYS_SMALL_BYTES)
    return sum(map(estimated_bytes, tables)) <= threshold


def should_broadcast_ids(ids: DataFrame) -> bool:
    """Return whether to broadcast `ids`, a stored table projected to its id and key columns.

    The rows are narrow, so the table can also qualify by row count unless broadcasts are disabled.
    """
    if is_small(ids):
        return True
    return _broadcast_threshold(ids.sparkSession) > 0 and ids.count() <= BROADCAST_IDS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if is_small(df) else df


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count before adaptive query execution coalesces partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, total: int, capacity: int) -> int:
    """Return the task count for `total` at `capacity` each: either 1 or at least one per core."""
    if total <= capacity:
        return 1
    return max(-(-total // capacity), spark.sparkContext.defaultParallelism)


def estimate_aggregation_tasks(rows: DataFrame) -> int:
    """Estimate the task count for aggregating `rows` by nearly unique grouping keys.

    The estimate uses the sizes of the source tables, ignoring any whose size is unknown to Spark.
    """
    spark = rows.sparkSession
    default_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return estimate_task_count(
        spark, sum(size for size in sizes if size < default_size), SUMMING_BYTES
    )


def spread(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition `rows` across all shuffle partitions before a step that multiplies them.

    Spark sizes tasks by their input, so it would otherwise use too few tasks for a small input.
    """
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition an input that one or two tasks would read. Larger inputs are not shuffled."""
    num_tasks = estimated_bytes(rows) // TASK_BYTES
    return rows.repartition(num_tasks) if num_tasks > 2 and is_small(rows) else rows


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
