"""Allocate postings to products using per-account weights.

Weights are applied as stored, without normalisation, and allocated amounts are not rounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.columns import cast_or_fail
from ledgermill.model import FIXED, LEDGER_AMOUNT, OVERHEAD_PRODUCT, VARIABLE, WEIGHT
from ledgermill.operators.joins import skew_aware_join


def with_product_shares(
    df: DataFrame, weights: DataFrame, overhead_product: str = OVERHEAD_PRODUCT
) -> DataFrame:
    """Expand each row to one row per product of its `account_id`, adding cost type and weight.

    Accounts with weights are variable cost. All others are allocated entirely to overhead as
    fixed cost.
    """
    return _shares(
        df, skew_aware_join(df, weights, ["account_id"], "left"), overhead_product
    )


def allocate_with_fallback(
    postings: DataFrame, weights: DataFrame, overhead_product: str = OVERHEAD_PRODUCT
) -> DataFrame:
    """Return one row per posting and product, with the allocated share as `amount`."""
    return _apply_weights(with_product_shares(postings, weights, overhead_product))


def allocate_to_products(postings: DataFrame, weights: DataFrame) -> DataFrame:
    """Allocate postings to products, excluding those whose account has no weights."""
    return _apply_weights(
        _shares(
            postings,
            skew_aware_join(postings, weights, ["account_id"]),
            OVERHEAD_PRODUCT,
        )
    )


def unmapped_to_overhead(
    postings: DataFrame, weights: DataFrame, overhead_product: str = OVERHEAD_PRODUCT
) -> DataFrame:
    """Return the postings whose account has no weights, assigned to the overhead product."""
    null_columns = {
        "product_id": F.lit(None).cast("string"),
        "weight": F.lit(None).cast(WEIGHT),
    }
    unmapped = skew_aware_join(postings, weights, ["account_id"], "anti").withColumns(
        null_columns
    )
    return _apply_weights(_shares(postings, unmapped, overhead_product))


def _shares(df: DataFrame, joined: DataFrame, overhead_product: str) -> DataFrame:
    return joined.select(
        *df.columns,
        F.ifnull("product_id", F.lit(overhead_product)).alias("product_id"),
        F.when(F.isnull("product_id"), FIXED).otherwise(VARIABLE).alias("cost_type_id"),
        F.ifnull("weight", F.lit(1).cast(WEIGHT)).alias("weight"),
    )


def _apply_weights(shares: DataFrame) -> DataFrame:
    allocated_amount = cast_or_fail(F.col("amount") * F.col("weight"), LEDGER_AMOUNT)
    return shares.select(
        *shares.drop("amount").columns, allocated_amount.alias("amount")
    )
