"""Single-pass data profiling with mergeable sketches whose size is independent of journal size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.arithmetic import CENT, to_integer_cents
from ledgermill.functions.columns import all_of, alias_columns
from ledgermill.functions.postings import is_actual
from ledgermill.model import POSTING_AMOUNT
from ledgermill.operators.joins import skew_aware_join

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size has a rank standard error of 0.03% of the row count.
QUANTILE_SKETCH_SIZE = 4000

# Maps each distinct-count metric to its key columns.
DISTINCT_COUNTS = {
    "vouchers": ("voucher",),
    "centers": ("costcenter_id",),
    "pairs": ("account_id", "costcenter_id"),
}

# 2^15 registers give distinct counts a standard error of 0.6%.
SKETCH_PRECISION = 15


def amount_quantiles(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of actual amounts per known account, for review thresholds.

    The sketch stores integer cents, so every estimate is an amount that occurs in the journal.
    """
    actuals = journal.where(is_actual() & F.isnotnull("amount"))
    sketch = F.kll_sketch_agg_bigint(
        to_integer_cents("amount").cast("bigint"), QUANTILE_SKETCH_SIZE
    )
    quantiles = {
        name: (F.kll_sketch_get_quantile_bigint(sketch, F.lit(rank)) * CENT).cast(
            POSTING_AMOUNT
        )
        for name, rank in QUANTILES.items()
    }
    return (
        skew_aware_join(actuals, accounts.select("account_id"), ["account_id"], "semi")
        .groupBy("account_id")
        .agg(F.count("*").alias("postings"), *alias_columns(quantiles))
    )


def journal_profile(journal: DataFrame) -> DataFrame:
    """Count rows and estimate distinct vouchers, centres and account-centre pairs per month.

    Month 0 is the yearly total, computed by merging the monthly sketches to avoid a second scan.
    """
    sketches = {
        name: _distinct_count_sketch(*columns)
        for name, columns in DISTINCT_COUNTS.items()
    }
    estimates = {
        name: F.hll_sketch_estimate(F.hll_union_agg(name)) for name in DISTINCT_COUNTS
    }
    return (
        journal.where(F.isnotnull("posting_date"))
        .groupBy(
            F.year("posting_date").alias("year"), F.month("posting_date").alias("month")
        )
        .agg(F.count("*").alias("postings"), *alias_columns(sketches))
        .groupingSets([["year", "month"], ["year"]], "year", "month")
        .agg(F.sum("postings").alias("postings"), *alias_columns(estimates))
        .fillna({"month": 0})
    )


def _distinct_count_sketch(*columns: str) -> Column:
    """Build an HLL sketch of the null-free value combinations, hashed so empty strings count."""
    is_complete = all_of(map(F.isnotnull, columns))
    return F.hll_sketch_agg(F.when(is_complete, F.xxhash64(*columns)), SKETCH_PRECISION)
