"""Reciprocal cost allocation between areas, including transitive and cyclic charges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.arithmetic import as_double, money, ratio
from ledgermill.model import ACTUAL, OPEX
from ledgermill.operators.joins import skew_aware_join, sum_by_keys
from ledgermill.operators.mart.ledger import Ledger
from ledgermill.operators.periods import cross_join_periods
from ledgermill.operators.planning.flows import compute_total_inflow
from ledgermill.session import run_concurrently
from ledgermill.sources.scratch import materialize


def reciprocal_area_allocation(ledger: Ledger, center_weights: DataFrame) -> DataFrame:
    """Return the direct and settled actual OpEx per cost centre and year.

    Each area allocates its cost pool to known centres using its positive weights, normalised to sum
    to 1. Shares allocated to its own centres are settled; shares allocated to another area's
    centres are added to that area's pool. Costs that reach an area without weights, or a cycle
    without outflow, are never settled.
    """
    centers = ledger.cost_centers.select("costcenter_id", "area")
    filters = {"scenario_id": ACTUAL, "pl_line": OPEX}
    direct_opex, allocation_shares = run_concurrently(
        centers.sparkSession,
        [
            lambda: materialize(
                ledger.totals(["costcenter_id", "area", "year"], filters)
            ),
            lambda: materialize(_compute_allocation_shares(center_weights, centers)),
        ],
    )
    intra_area = allocation_shares.where("area = to_area").select(
        "area", "costcenter_id", "share"
    )
    edges = sum_by_keys(
        allocation_shares.where("area <> to_area"), ["area", "to_area"], ["share"]
    )
    pools = direct_opex.groupBy("area", "year").agg(
        as_double(F.sum("raw_amount")).alias("amount")
    )
    inflow = compute_total_inflow(pools, edges, intra_area.select("area").distinct())

    center_shares = centers.join(intra_area.drop("area"), "costcenter_id", "left")
    center_years = cross_join_periods(center_shares, ledger.calendar, "year")
    center_years = center_years.join(
        direct_opex.drop("area"), ["costcenter_id", "year"], "left"
    )
    return skew_aware_join(center_years, inflow, ["area", "year"], "left").select(
        "costcenter_id",
        "area",
        "year",
        money(F.zeroifnull("raw_amount")).alias("own_opex"),
        F.zeroifnull(F.col("amount") * F.col("share")).alias("settled_opex"),
    )


def _compute_allocation_shares(
    center_weights: DataFrame, centers: DataFrame
) -> DataFrame:
    """Compute the normalised `share` that each area allocates to a cost centre in `to_area`."""
    targets = centers.withColumnRenamed("area", "to_area")
    valid_weights = skew_aware_join(
        center_weights.where("weight > 0"), targets, ["costcenter_id"]
    )
    weight_sums = materialize(
        valid_weights.groupBy("area").agg(F.sum("weight").alias("weight_sum"))
    )
    return skew_aware_join(valid_weights, weight_sums, ["area"]).select(
        "area", "costcenter_id", "to_area", ratio("weight", "weight_sum").alias("share")
    )
