"""Compute the total inflow of each area in an allocation graph that may contain cycles.

With cost pools p and edge weights L, the totals x solve x = p + xL. Substituting the equation into
itself gives new pools p + pL and edges LL that span twice the path length (path doubling), so even
a cycle with very little outflow converges in a few steps. Hubs are skipped because joining through
them would make the graph dense; a hub is processed later, once its in-degree has dropped. Any part
of the graph that is too dense for doubling is solved with a Krylov method, which adds no edges.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgermill.functions.arithmetic import as_double, sum_where
from ledgermill.functions.columns import explode_rows
from ledgermill.operators.joins import skew_aware_join, sum_by_keys
from ledgermill.operators.planning.krylov import solve
from ledgermill.session import run_concurrently
from ledgermill.sources.scratch import discard, materialize, replace_materialized

# An area is a hub if both its in-degree and its out-degree exceed this threshold.
HUB_ROUTES = 16

# Maximum join output of one doubling step, as a multiple of the original edge count.
ROUTE_BUDGET = 32

# The totals have converged once less than this fraction of any amount remains to be propagated.
# Edges with a share below its square are negligible at double precision.
NEGLIGIBLE_THRESHOLD = 1e-12

# A cycle that remains after this many doublings has an outflow too small for double precision.
MAX_DOUBLINGS = 64


def compute_total_inflow(
    pools: DataFrame, edges: DataFrame, target_areas: DataFrame
) -> DataFrame:
    """Return the total inflow `amount` per area and year. Only `target_areas` are guaranteed final.

    `pools` holds the initial `amount` per `area` and `year`. `edges` holds the `share` that each
    `area` allocates to `to_area`. No target area may be part of a cycle without outflow.
    """
    pools, edges = _materialize_all(pools, edges)
    max_edges = ROUTE_BUDGET * edges.count()
    prev_stats = None
    for _ in range(MAX_DOUBLINGS):
        node_stats = _compute_node_stats(edges)
        graph_stats = _summarize_network(node_stats, target_areas)
        if graph_stats.to_wanted < NEGLIGIBLE_THRESHOLD:
            return pools
        if (
            _only_hubs_left(prev_stats, graph_stats)
            or graph_stats.joined_routes > max_edges
        ):
            break
        hubs = (
            materialize(node_stats.where("is_hub").select("area"))
            if graph_stats.hubs
            else None
        )
        stale_dfs, (pools, edges) = (pools, edges), _materialize_all(
            *_apply_doubling_step(pools, edges, hubs)
        )
        discard(*stale_dfs)
        prev_stats = graph_stats
    return _solve_inflows(pools, edges, target_areas)


def _only_hubs_left(before: Row | None, after: Row) -> bool:
    """Return whether hubs remain and the last doubling step made no progress.

    Progress means reducing the total edge weight or changing the weight into the target areas.
    """
    if not (before and after.hubs):
        return False
    weight_decreased = after.strength < before.strength * (1 - 1e-9)
    return math.isclose(after.to_wanted, before.to_wanted) and not weight_decreased


def _materialize_all(*tables: DataFrame) -> list[DataFrame]:
    return run_concurrently(
        tables[0].sparkSession, (partial(materialize, table) for table in tables)
    )


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    """Compute each area's in-degree, out-degree and sum of incoming shares, and flag hubs."""
    endpoints = explode_rows(
        [{"area": "area", "share": F.lit(None)}, {"area": "to_area", "share": "share"}]
    )
    return (
        edges.select(endpoints)
        .groupBy("area")
        .agg(
            F.count("share").alias("arriving"),
            F.count_if(F.isnull("share")).alias("leaving"),
            F.sum("share").alias("strength"),
        )
        .withColumn("is_hub", F.least("arriving", "leaving") > HUB_ROUTES)
    )


def _summarize_network(node_stats: DataFrame, target_areas: DataFrame) -> Row:
    flagged = node_stats.join(
        target_areas.withColumn("is_wanted", F.lit(True)), "area", "left"
    )
    join_size = as_double("arriving") * F.col("leaving")
    return flagged.agg(
        F.sum("strength").alias("strength"),
        F.zeroifnull(sum_where(F.col("is_wanted"), "strength")).alias("to_wanted"),
        F.zeroifnull(sum_where(~F.col("is_hub"), join_size)).alias("joined_routes"),
        F.count_if("is_hub").alias("hubs"),
    ).first()


def _apply_doubling_step(
    pools: DataFrame, edges: DataFrame, hubs: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Propagate one step from each non-hub area, returning pools and edges with the same solution."""
    active_edges = edges
    deferred_edges = edges.where(F.lit(False))
    if hubs is not None:
        active_edges, deferred_edges = (
            skew_aware_join(edges, hubs, ["area"], how) for how in ("anti", "semi")
        )
    first_hop = edges.withColumnRenamed("to_area", "via")
    second_hop = active_edges.withColumnsRenamed(
        {"area": "via", "share": "onward_share"}
    )
    two_hop_edges = skew_aware_join(first_hop, second_hop, ["via"]).select(
        "area", "to_area", (F.col("share") * F.col("onward_share")).alias("share")
    )
    edges = sum_by_keys(
        two_hop_edges.unionByName(deferred_edges), ["area", "to_area"], ["share"]
    )
    pools = sum_by_keys(
        pools.unionByName(_sent(pools, active_edges)), ["area", "year"], ["amount"]
    )
    return pools, edges.where(F.col("share") > NEGLIGIBLE_THRESHOLD**2)


def _solve_inflows(
    pools: DataFrame, edges: DataFrame, target_areas: DataFrame
) -> DataFrame:
    """Solve x - xL = p on the subgraph that can reach a target, where every cycle has outflow."""
    areas = _find_upstream_areas(target_areas, edges)
    edges = skew_aware_join(
        edges, areas.withColumnRenamed("area", "to_area"), ["to_area"], "semi"
    )
    edges = materialize(edges)

    def subtract_inflows(amounts: DataFrame) -> DataFrame:
        return amounts.unionByName(
            _sent(amounts, edges).withColumn("amount", -F.col("amount"))
        )

    return solve(
        subtract_inflows,
        skew_aware_join(pools, areas, ["area"], "semi"),
        "area",
        "year",
    )


def _find_upstream_areas(target_areas: DataFrame, edges: DataFrame) -> DataFrame:
    areas, area_count = materialize(target_areas), -1
    while area_count < (area_count := areas.count()):
        in_edges = skew_aware_join(
            edges, areas.withColumnRenamed("area", "to_area"), ["to_area"], "semi"
        )
        areas = replace_materialized(
            areas, areas.union(in_edges.select("area")).distinct()
        )
    return areas


def _sent(amounts: DataFrame, edges: DataFrame) -> DataFrame:
    share = (F.col("amount") * F.col("share")).alias("amount")
    return skew_aware_join(edges, amounts, ["area"]).select(
        F.col("to_area").alias("area"), "year", share
    )
