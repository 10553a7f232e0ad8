"""Table-level constraint checks: required values, string lengths, duplicate keys and weights."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.columns import any_of, explode_rows, is_true, alias_columns
from ledgermill.model import WEIGHT_TOTAL, ConstraintViolation
from ledgermill.operators.joins import skew_aware_join, union_all
from ledgermill.session import run_concurrently
from ledgermill.sources.schemas import TEXT_LIMITS
from ledgermill.sources.scratch import materialize

# Columns of each extract that are expected to be individually unique.
IDENTIFYING_COLUMNS = {
    "accounts": ("account_id", "account_name"),
    "cost_centers": ("costcenter_id", "costcenter_name"),
    "products": ("product_id", "product_name"),
    "journal": ("voucher",),
}

# Maximum number of duplicate keys listed in an error message.
MAX_ERROR_EXAMPLES = 10


def is_missing(column: str, dtype: str) -> Column:
    """Return whether a value is null or an empty string. Whitespace-only strings are not missing."""
    return (
        F.isnull(column) | (F.col(column) == "")
        if dtype == "string"
        else F.isnull(column)
    )


def is_too_long(column: str) -> Column:
    """Return whether a value exceeds its column's length limit, measured in code points."""
    return (
        is_true(F.length(column) > TEXT_LIMITS[column])
        if column in TEXT_LIMITS
        else F.lit(False)
    )


def meets_constraints(df: DataFrame) -> Column:
    """Return whether a row of `df` has no missing values and is within all length limits."""
    return ~any_of(
        is_missing(name, dtype) | is_too_long(name) for name, dtype in df.dtypes
    )


def check_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count missing and over-length values per column, in a single pass over each table."""
    reports = union_all(
        _count_column_violations(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    return reports.withColumn("ok", F.col("missing") + F.col("too_long") == 0)


def require_unique(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return `df` unchanged, or raise ConstraintViolation if it has duplicates on `key_cols`."""
    duplicates = (
        df.groupBy(*key_cols).count().where("count > 1").take(MAX_ERROR_EXAMPLES)
    )
    violations = [
        " with ".join(f"{name} {row[name]!r}" for name in key_cols)
        + f" occurs {row['count']} times"
        for row in duplicates
    ]
    if violations:
        raise ConstraintViolation(violations)
    return df


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicate values of `column` with their total and distinct row counts.

    One distinct row indicates a redelivery; more indicate a conflict. Duplicates are first detected
    on the key alone, so only the matching rows need to be compared across all columns.
    """
    duplicate_keys = materialize(
        df.groupBy(column).count().where("count > 1").select(column)
    )
    distinct_rows = (
        skew_aware_join(df, duplicate_keys, [column], "semi")
        .groupBy(df.columns)
        .count()
    )
    return distinct_rows.groupBy(F.col(column).alias("key_value")).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows")
    )


def check_unique(
    tables: Mapping[str, DataFrame],
    keys: Mapping[str, Sequence[str]] = IDENTIFYING_COLUMNS,
) -> DataFrame:
    """Run `find_duplicate_values` on every key column of `tables` and union the results."""

    def report_duplicates(name: str, column: str) -> DataFrame:
        labels = {"table_name": F.lit(name), "column_name": F.lit(column)}
        return find_duplicate_values(tables[name], column).select(
            *alias_columns(labels), "*"
        )

    spark = next(iter(tables.values())).sparkSession
    checks = (
        partial(report_duplicates, name, column)
        for name in tables
        for column in keys[name]
    )
    return union_all(run_concurrently(spark, checks))


def check_weights(
    weights: DataFrame,
    sources: DataFrame,
    members: DataFrame,
    required: DataFrame | None = None,
) -> DataFrame:
    """Check per source that its weights sum to 1 and that it and its members are known.

    `weights` is a (source, member, weight) table. `sources` and `members` are the master tables
    referenced by its first and second columns. Sources listed in `required` are reported even if
    they have no weights.
    """
    source_col, member_col, weight_col = weights.columns
    known_members = members.select(member_col, F.lit(True).alias("member_known"))
    known_sources = sources.select(
        source_col, F.lit(True).alias("source_known")
    ).distinct()
    joined = skew_aware_join(weights, known_members, [member_col], "left")
    if required is not None:
        joined = joined.unionByName(
            required.select(source_col), allowMissingColumns=True
        )
    return (
        joined.groupBy(source_col)
        .agg(
            F.count(member_col).alias("members"),
            F.zeroifnull(F.sum(weight_col)).cast(WEIGHT_TOTAL).alias("weight_sum"),
            (F.count(member_col) - F.count("member_known")).alias("unknown_members"),
        )
        .join(known_sources, source_col, "left")
        .fillna({"source_known": False})
        .withColumnRenamed(source_col, "source_id")
        .withColumn(
            "ok", F.expr("weight_sum = 1 AND unknown_members = 0 AND source_known")
        )
    )


def _count_column_violations(df: DataFrame) -> DataFrame:
    counts = {"row_count": F.count("*")}
    for column, dtype in df.dtypes:
        counts[f"missing_{column}"] = F.count_if(is_missing(column, dtype))
        counts[f"too_long_{column}"] = F.count_if(is_too_long(column))
    column_stats = explode_rows(
        {
            "column_name": F.lit(column),
            "row_count": "row_count",
            "missing": f"missing_{column}",
            "too_long": f"too_long_{column}",
        }
        for column in df.columns
    )
    return df.agg(*alias_columns(counts)).select(column_stats)
