"""Solver for large sparse linear systems whose vectors are DataFrames.

Implements adaptive simpler GMRES (Jiránek and Rozložník, 2010). Each iteration applies the matrix
to one new search direction and minimises the residual over all directions so far. Slowly converging
modes, such as a cycle with very little outflow, take one iteration each instead of thousands.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.columns import alias_columns
from ledgermill.operators.joins import sum_by_keys, union_all
from ledgermill.sources.scratch import materialize, replace_materialized

# Convergence tolerance for the residual norm, relative to the norm of the right-hand side.
TOLERANCE = 1e-14

# A step has stalled if it leaves more than this fraction of the residual norm. The residual has
# then changed too little to be used as the next search direction.
STALL_RATIO = 0.9


def solve(
    matvec: Callable[[DataFrame], DataFrame],
    rhs: DataFrame,
    key_col: str,
    system_col: str,
) -> DataFrame:
    """Solve `matvec(x) = rhs` for x, where `matvec` is a nonsingular linear operator.

    A vector has one `amount` per `key_col` value. Missing keys are treated as 0, and `matvec` may
    return multiple terms per key. Each value of `system_col` is solved independently, so that
    column must have low cardinality (e.g. year).
    """
    keys = [key_col, system_col]
    zero = F.lit(0.0)
    empty_basis = F.array().cast("array<double>")
    initial_cols = {"total": zero, "residual": "amount", "direction": "amount"}
    state = materialize(
        rhs.select(
            *keys,
            *alias_columns(initial_cols),
            *alias_columns(_basis_columns(empty_basis, empty_basis)),
        )
    )
    rhs_norms = _collect_residual_norms(state, system_col)
    solutions = [rhs.select(*keys, "amount").limit(0)]
    for iteration in count():
        residual_norms = _collect_residual_norms(state, system_col)
        converged = [
            system
            for system, norm in residual_norms.items()
            if norm <= TOLERANCE * rhs_norms[system]
        ]
        is_converged = F.col(system_col).isin(converged)
        if converged:
            solution = state.where(is_converged).select(
                *keys, F.col("total").alias("amount")
            )
            solutions.append(materialize(solution))
        if len(converged) == len(residual_norms):
            return union_all(solutions)

        unconverged = state.where(~is_converged)
        terms = matvec(unconverged.select(*keys, F.col("direction").alias("amount")))
        images = sum_by_keys(terms, keys, ["amount"]).withColumnRenamed(
            "amount", "image"
        )
        zeros = F.array_repeat(zero, iteration)
        basis_cols = _basis_columns(
            F.ifnull("directions", zeros), F.ifnull("images", zeros)
        )
        joined = unconverged.join(images, keys, "full").fillna(
            0.0, [*initial_cols, "image"]
        )
        state = replace_materialized(state, joined.withColumns(basis_cols))
        # Orthogonalise twice to remove components of earlier images left by rounding error.
        orthogonalized = (
            _orthogonalize(
                _orthogonalize(state, system_col, iteration), system_col, iteration
            )
            if iteration
            else state
        )
        state = replace_materialized(
            state, _advance_solution(orthogonalized, system_col)
        )


def _basis_columns(directions: Column, images: Column) -> dict[str, Column]:
    """Return the columns for past search directions and their orthonormal images under the map."""
    return {"directions": directions, "images": images}


def _orthogonalize(state: DataFrame, system_col: str, basis_size: int) -> DataFrame:
    """Apply one Gram-Schmidt pass to the new image and update its search direction to match."""

    def project_out(vector_col: str, basis_col: str) -> Column:
        projections = F.zip_with(
            "overlaps", basis_col, lambda coeff, value: coeff * value
        )
        return F.aggregate(projections, vector_col, lambda acc, x: acc - x)

    dot_products = F.array(
        *(F.sum(F.col("image") * F.get("images", i)) for i in range(basis_size))
    )
    updates = {
        "direction": project_out("direction", "directions"),
        "image": project_out("image", "images"),
    }
    return (
        _with_sums(state, system_col, overlaps=dot_products)
        .withColumns(updates)
        .drop("overlaps")
    )


def _advance_solution(state: DataFrame, system_col: str) -> DataFrame:
    """Take the residual-minimising step along the new direction and choose the next direction."""
    aggs = {
        "length": _norm("image"),
        "stride": F.sum(F.col("image") * F.col("residual")) / _norm("image"),
        "before": _norm("residual"),
    }
    direction = F.col("direction") / F.col("length")
    image = F.col("image") / F.col("length")
    residual = F.col("residual") - F.col("stride") * image
    has_stalled = 1 - (F.col("stride") / F.col("before")) ** 2 > STALL_RATIO**2
    updates = {
        "total": F.col("total") + F.col("stride") * direction,
        "residual": residual,
        "direction": F.when(has_stalled, image).otherwise(residual),
        **_basis_columns(
            F.array_append("directions", direction), F.array_append("images", image)
        ),
    }
    return (
        _with_sums(state, system_col, **aggs).withColumns(updates).drop("image", *aggs)
    )


def _with_sums(state: DataFrame, system_col: str, **aggs: Column) -> DataFrame:
    return state.join(
        F.broadcast(state.groupBy(system_col).agg(*alias_columns(aggs))), system_col
    )


def _collect_residual_norms(state: DataFrame, system_col: str) -> dict[object, float]:
    return dict(state.groupBy(system_col).agg(_norm("residual")).collect())


def _norm(column: str) -> Column:
    return F.sqrt(F.sum(F.col(column) * F.col(column)))
