"""Biproportional (RAS) balancing of the OpEx budget to the prior year's distribution.

Given a factor per account, each cost centre's factor can be derived from its own row, so only the
account factors are solved for. The solver uses Newton's method with conjugate gradients, making one
pass over the centres per iteration. It is matrix-free: it stores a few values per account, and a
centre's row has at most one cell per account.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.arithmetic import as_double, money, sum_where
from ledgermill.functions.postings import is_actual, is_plan
from ledgermill.model import OPEX
from ledgermill.operators.joins import skew_aware_join, sum_by_keys
from ledgermill.operators.mart.ledger import Ledger
from ledgermill.sources.scratch import materialize

# Convergence tolerance for the relative error between each account's total and its budget.
TOLERANCE = 1e-11

# Regularises the Newton system, which is singular because scaling all factors equally is a no-op.
RIDGE = 1e-12


def balance_plan_matrix(ledger: Ledger, year: int | None = None) -> DataFrame:
    """Redistribute the OpEx budget for `year` based on the prior year's actuals.

    Only (account, cost centre) pairs with a positive budget and positive actuals are included.
    `year` defaults to the last year of the calendar.
    """
    year = year or ledger.calendar.last_year
    filters = {"pl_line": OPEX, "year": (year - 1, year)}
    prior_act = sum_where(is_actual() & (F.col("year") == year - 1), "raw_amount")
    current_plan = sum_where(is_plan() & (F.col("year") == year), "raw_amount")
    pairs = (
        ledger.amounts(["account_id", "costcenter_id", "year", "scenario_id"], filters)
        .groupBy("account_id", "costcenter_id")
        .agg(
            money(prior_act).alias("prior_act"),
            money(current_plan).alias("current_plan"),
        )
    )
    return balance(pairs.where("prior_act > 0 AND current_plan > 0"))


def balance(pairs: DataFrame) -> DataFrame:
    """Add `balanced_plan`, which is `prior_act` scaled by an account and a cost centre factor.

    The factors preserve the `current_plan` total of every account and every cost centre.
    """
    pairs = materialize(pairs)
    budget = as_double(F.sum("current_plan")).alias("budget")
    totals = pairs.groupBy("account_id").agg(
        budget, as_double(F.sum("prior_act")).alias("prior")
    )
    accounts = totals.toArrow().sort_by("account_id")
    cells = F.collect_list(
        F.struct("account_id", as_double("prior_act").alias("prior"))
    )
    centers = (
        pairs.groupBy("costcenter_id")
        .agg(budget, cells.alias("cells"))
        .drop("costcenter_id")
    )
    factors = _solve_account_factors(materialize(centers), accounts)

    factor_table = pa.table({"account_id": accounts["account_id"], "factor": factors})
    joined = skew_aware_join(
        pairs, pairs.sparkSession.createDataFrame(factor_table), ["account_id"]
    )
    window = Window.partitionBy("costcenter_id")
    weight = as_double("prior_act") * F.col("factor")
    balanced = F.sum("current_plan").over(window) * (
        weight / F.sum(weight).over(window)
    )
    return joined.select(*pairs.columns, balanced.alias("balanced_plan"))


def _solve_account_factors(centers: DataFrame, accounts: pa.Table) -> np.ndarray:
    ids = accounts["account_id"].combine_chunks()
    budgets = accounts["budget"].to_numpy()
    factors = budgets / accounts["prior"].to_numpy()
    while True:
        matvec = partial(_compute_weighted_totals, centers, ids, factors)
        totals = matvec(np.ones(len(ids)))
        residuals = budgets / totals - 1
        if not np.any(np.abs(residuals) >= TOLERANCE):
            return factors
        step = _newton_step(matvec, totals, residuals)
        # This damping ensures descent without a line search (Sun and Tran-Dinh, 2019).
        step_range = max(np.ptp(step), TOLERANCE)
        factors = factors * np.exp(step * np.log1p(step_range) / step_range)


def _newton_step(
    matvec: Callable[[np.ndarray], np.ndarray],
    totals: np.ndarray,
    residuals: np.ndarray,
) -> np.ndarray:
    """Solve for the log-factor update that cancels the relative `residuals`.

    Uses conjugate gradients with an adaptive tolerance: far from the solution, an inexact step is
    as effective as an exact one and needs fewer passes.
    """
    max_residual = np.abs(residuals).max()
    cg_tolerance = max(min(0.1, np.sqrt(max_residual)) * max_residual, TOLERANCE / 4)
    step, direction = np.zeros(len(totals)), residuals
    for _ in totals:
        hessian_product = (1 + RIDGE) * direction - matvec(direction) / totals
        prev_norm_sq = totals @ residuals**2
        step_size = prev_norm_sq / (totals @ (direction * hessian_product))
        step = step + step_size * direction
        residuals = residuals - step_size * hessian_product
        if np.abs(residuals).max() <= cg_tolerance:
            break
        direction = residuals + totals @ residuals**2 / prev_norm_sq * direction
    return step


def _compute_weighted_totals(
    centers: DataFrame, ids: pa.Array, factors: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Allocate each centre's budget in proportion to its scaled prior actuals and sum by account.

    Each budget is first multiplied by the mean of the per-account `values`, weighted by the
    centre's allocation shares.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(ids))
        for batch in batches:
            cells = batch["cells"].flatten()
            budget = batch["budget"].to_numpy()
            center_idx = np.repeat(
                np.arange(len(batch)), batch["cells"].value_lengths().to_numpy()
            )
            account_idx = pc.index_in(cells.field("account_id"), ids).to_numpy()
            share = cells.field("prior").to_numpy() * factors[account_idx]
            share /= np.bincount(center_idx, share)[center_idx]
            weighted_budget = budget * np.bincount(
                center_idx, share * values[account_idx]
            )
            totals += np.bincount(
                account_idx, share * weighted_budget[center_idx], len(ids)
            )
        nonzero_idx = np.flatnonzero(totals)
        yield pa.record_batch({"account": nonzero_idx, "total": totals[nonzero_idx]})

    partial_sums = centers.mapInArrow(sum_partition, "account bigint, total double")
    merged = sum_by_keys(partial_sums, ["account"], ["total"]).toArrow()
    return np.bincount(
        merged["account"].to_numpy(), merged["total"].to_numpy(), len(ids)
    )
