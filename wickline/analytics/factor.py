"""Estimate the common market factor across all symbols.

Price moves form a sparse matrix with one row per symbol and one column per timestamp. The factor
is its leading left singular vector, computed with the locally optimal conjugate gradient method
(Knyazev, 2001), which needs far fewer iterations than power iteration. The matrix and all vectors
are DataFrames; each iteration collects only a 6x6 matrix of dot products to the driver.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, signum, sqrt, xxhash64

from wickline.operators.skew import find_hot_keys, salted_join
from wickline.schemas import KEY, SYMBOL, TIME
from wickline.workspace import materialize

# The estimate, its residual and the previous step span the search subspace for the next estimate.
_BASIS = ("estimate", "residual", "step")
_IMAGES = tuple(f"{name}_image" for name in _BASIS)


class _RitzApproximation(NamedTuple):
    weights: list[float]
    eigenvalue: float
    relative_residual: float


def common_market_factor(
    clean_candles: DataFrame,
    min_moves: int = 10,
    tolerance: float = 1e-4,
    max_iterations: int = 300,
) -> DataFrame:
    """Compute each symbol's ``loading`` on the common factor and the factor's explained share.

    A move is 1 if a candle closed above its open and -1 if below. Only symbols with at least
    ``min_moves`` moves are included, each normalized to have equal weight.
    """
    direction = signum(col("close") - col("open")).alias("move")
    moves = materialize(clean_candles.select(*KEY, direction).where(col("move") != 0))
    apply_gram_operator = _build_gram_operator(moves)
    # Add jitter so the initial vector is not orthogonal to the factor in a symmetric market.
    initial_vector = sqrt("move_count") * (1 + xxhash64(SYMBOL) / 2.0**66)
    vectors = (
        moves.groupBy(SYMBOL)
        .agg(count("*").alias("move_count"))
        .where(col("move_count") >= min_moves)
        .withColumns({name: lit(0.0) for name in (*_BASIS, *_IMAGES)})
        .withColumn("residual", initial_vector)
    )
    vectors = materialize(vectors)
    for _ in range(max_iterations):
        vectors = materialize(apply_gram_operator(vectors))
        ritz = _solve_rayleigh_ritz(vectors)
        vectors = _update_basis(vectors, ritz)
        if ritz.relative_residual <= tolerance:
            break
    else:
        raise RuntimeError(
            f"the market factor has not converged in {max_iterations} passes"
        )

    symbol_count, loading_sum = vectors.agg(count("*"), F.sum("estimate")).first()
    return vectors.select(
        SYMBOL,
        "move_count",
        (col("estimate") * (-1 if symbol_count and loading_sum < 0 else 1)).alias(
            "loading"
        ),
        lit(ritz.eigenvalue / max(symbol_count, 1)).alias("explained_share"),
    )


def _build_gram_operator(moves: DataFrame):
    """Return a function that sets ``residual_image = M @ M.T @ residual`` for scaled moves M."""
    hot_symbols = find_hot_keys(moves, [SYMBOL])
    hot_times = find_hot_keys(moves, [TIME])
    row_norm = sqrt("move_count")
    dot_product = F.sum(col("move") * col("value")).alias("value")

    def apply_gram_operator(vectors: DataFrame) -> DataFrame:
        by_symbol = vectors.select(SYMBOL, (col("residual") / row_norm).alias("value"))
        by_time = salted_join(moves, by_symbol, [SYMBOL], "inner", hot_symbols).groupBy(
            TIME
        )
        # Materialize so Spark knows the size and, if it is small, can avoid shuffling the moves.
        by_time = materialize(by_time.agg(dot_product))
        gram_product = (
            salted_join(moves, by_time, [TIME], "inner", hot_times)
            .groupBy(SYMBOL)
            .agg(dot_product)
        )
        joined = vectors.join(gram_product, SYMBOL)
        return joined.withColumn("residual_image", col("value") / row_norm).drop(
            "value"
        )

    return apply_gram_operator


def _solve_rayleigh_ritz(vectors: DataFrame) -> _RitzApproximation:
    """Find the unit-norm combination of basis vectors that maximizes the Rayleigh quotient."""
    columns = (*_BASIS, *_IMAGES)
    dot_products_df = vectors.selectExpr(
        *(f"coalesce(sum({a} * {b}), 0)" for a in columns for b in columns)
    )
    gram = np.array(dot_products_df.first()).reshape(len(columns), len(columns))
    basis_gram = gram[:3, :3]
    projected_operator = gram[:3, 3:]
    image_gram = gram[3:, 3:]
    norms = np.sqrt(np.diag(basis_gram))
    if not norms.any():
        return _RitzApproximation([0.0] * 3, 0.0, 0.0)

    scale = np.divide(1, norms, out=np.zeros(3), where=norms > 0)
    gram_eigvals, gram_eigvecs = np.linalg.eigh(basis_gram * np.outer(scale, scale))
    is_independent = gram_eigvals > 1e-10
    orthonormal_basis = (
        scale[:, None]
        * gram_eigvecs[:, is_independent]
        / np.sqrt(gram_eigvals[is_independent])
    )
    eigvals, eigvecs = np.linalg.eigh(
        orthonormal_basis.T @ projected_operator @ orthonormal_basis
    )
    weights = orthonormal_basis @ eigvecs[:, -1]
    eigenvalue = float(eigvals[-1])
    squared_residual = max(weights @ image_gram @ weights - eigenvalue**2, 0.0)
    return _RitzApproximation(
        weights.tolist(), eigenvalue, squared_residual**0.5 / eigenvalue
    )


def _update_basis(vectors: DataFrame, ritz: _RitzApproximation) -> DataFrame:
    def build_updates(
        estimate_col: str, residual_col: str, step_col: str
    ) -> dict[str, Column]:
        estimate_weight, residual_weight, step_weight = ritz.weights
        new_step = col(residual_col) * residual_weight + col(step_col) * step_weight
        return {
            step_col: new_step,
            estimate_col: col(estimate_col) * estimate_weight + new_step,
        }

    residual = col("estimate_image") - col("estimate") * ritz.eigenvalue
    return vectors.withColumns(
        build_updates(*_BASIS) | build_updates(*_IMAGES)
    ).withColumn("residual", residual)
