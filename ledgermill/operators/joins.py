"""Helpers for joining large DataFrames to lookup tables that are usually, but not always, small."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_of
from ledgermill.sizing import is_small, shuffle_partitions, estimate_aggregation_tasks

# Fraction of rows sampled to detect hot keys. It affects the join strategy, never the result.
SKEW_SAMPLE_FRACTION = 0.01

# Keys beyond this limit each hold under 0.1% of the rows and are shuffled as usual.
MAX_HOT_KEYS = 1000

# Maximum number of hot-key lookup rows to broadcast. Above this limit, the join relies on
# adaptive query execution (AQE) to split skewed shuffle partitions.
HOT_PARTITION_ROWS = 500_000


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    small: bool | None = None,
    unique: bool = False,
) -> DataFrame:
    """Join `df` to `lookup` without sending all rows of a hot key to a single task.

    A small lookup table is broadcast. Otherwise, only the lookup rows for hot keys are broadcast
    and the remaining keys use a shuffle join. `how` is inner, left, semi or anti.

    Pass `small` if `lookup` is derived from tables that bound its size. Pass `unique` if it is
    materialized and has unique join keys: this enables a shuffle hash join, which avoids sorting
    `df`.
    """
    on = list(on)
    if small is None:
        small = is_small(lookup)
    if small:
        return df.join(F.broadcast(lookup), on, how)

    column_types = dict(df.dtypes)
    key_hash = F.xxhash64(*(F.col(name).try_cast(column_types[name]) for name in on))
    hot_keys = _find_hot_keys(df, key_hash)
    if not hot_keys:
        return _shuffle_join(df, lookup, on, how, unique)
    is_hot = key_hash.isin(hot_keys)
    hot_lookup = lookup.where(is_hot)
    if hot_lookup.count() <= HOT_PARTITION_ROWS:
        hot_lookup = F.broadcast(hot_lookup)
    non_hot_joined = _shuffle_join(
        df.where(~is_hot), lookup.where(~is_hot), on, how, unique
    )
    return df.where(is_hot).join(hot_lookup, on, how).unionByName(non_hot_joined)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on the `on` columns using null-safe equality. `how` is inner, left, semi or anti."""
    key_aliases = {name: f"_other_{name}" for name in on}
    join_condition = all_of(F.equal_null(*pair) for pair in key_aliases.items())
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def join_totals(
    df: DataFrame, totals: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the other columns of `totals`, which has at most one row per `keys`, to `rows`.

    Null keys match each other. Without keys, the one row of `totals` is read as a subquery.
    """
    if keys:
        return null_safe_join(df, totals, keys, "left")
    with_totals = df.withColumn(
        "_totals", totals.select(F.struct(*totals.columns)).scalar()
    )
    return with_totals.select("*", "_totals.*").drop("_totals")


def sum_by_keys(
    df: DataFrame, keys: Iterable[str], amount_columns: Iterable[str]
) -> DataFrame:
    """Group by `keys` and sum each of `amount_columns`, preserving the column names."""
    return df.groupBy(*dict.fromkeys(keys)).agg(
        *(F.sum(name).alias(name) for name in amount_columns)
    )


def repartition_for_aggregation(
    df: DataFrame, key: str, amount_columns: Sequence[str], num_partitions: int
) -> DataFrame:
    """`rows` dealt to `tasks` by `key`, so that sums by it and other columns need no more shuffle.

    A task then holds the groups of a few keys, and not all that occur in its part of the input.
    The `amounts` of hot keys are added up beforehand, so no task gets all the rows of one.
    """
    if num_partitions == 1:
        return df
    key_hash = F.xxhash64(key)
    if hot_keys := _find_hot_keys(df, key_hash):
        is_hot = key_hash.isin(hot_keys)
        hot_totals = sum_by_keys(
            df.where(is_hot), df.drop(*amount_columns).columns, amount_columns
        )
        df = df.where(~is_hot).unionByName(hot_totals)
    return df.repartition(num_partitions, key)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def _shuffle_join(
    df: DataFrame, lookup: DataFrame, on: list[str], how: str, unique: bool
) -> DataFrame:
    """Join `df` to `lookup`, hinting a shuffle hash join if the lookup keys are unique.

    Unique keys partition evenly, so with enough partitions each hash table fits in memory.
    """
    if unique:
        if (num_partitions := estimate_aggregation_tasks(lookup)) > shuffle_partitions(
            lookup.sparkSession
        ):
            lookup = lookup.repartition(num_partitions, *on)
        lookup = lookup.hint("shuffle_hash")
    return df.join(lookup, on, how)


def _find_hot_keys(df: DataFrame, key: Column) -> list[int]:
    """Return the values of `key` estimated to each fill over half an average shuffle partition.

    `key` must be non-null, because null identifies the rollup's grand total.
    """
    sample_counts = (
        df.select(key.alias("key"))
        .sample(SKEW_SAMPLE_FRACTION, seed=0)
        .rollup("key")
        .count()
    )
    top_counts = dict(sample_counts.orderBy(F.desc("count")).take(1 + MAX_HOT_KEYS))
    avg_partition_rows = top_counts.pop(None, 0) / shuffle_partitions(df.sparkSession)
    return [
        value
        for value, count in top_counts.items()
        if count > max(avg_partition_rows / 2, 1)
    ]
