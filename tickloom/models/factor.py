"""Estimate the market factor, the dominant common component of returns across all symbols.

The loadings are the leading singular vector of the sparse symbol-by-minute return matrix, computed
by restarted block Krylov iteration. The vectors are stored in a DataFrame with one row per symbol,
and each matrix product takes two joins. Only the Gram matrix, a few thousand values, is collected
to the driver, so the method scales to any number of symbols and minutes.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.joins import lookup
from tickloom.workspace import materialize

# Number of vectors multiplied per iteration, and number of top Ritz vectors retained on restart.
_FRESH_VECTORS, _KEPT_VECTORS = 12, 36
# Basis directions with a squared norm below this are treated as rounding noise.
_MIN_SQUARED_NORM = 1e-8
_MAX_ITERATIONS = 500


def _as_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def _linear_combinations(vectors: Column, weights: np.ndarray) -> Column:
    """Compute one linear combination of a block of vectors per column of ``weights``."""

    @F.arrow_udf("array<double>")
    def combine(rows: pa.Array) -> pa.Array:
        offsets = np.arange(len(rows) + 1) * weights.shape[1]
        return pa.ListArray.from_arrays(offsets, (_as_matrix(rows) @ weights).ravel())

    return combine(vectors)


def _compute_gram_matrix(symbols: DataFrame, vectors: Column) -> np.ndarray:
    """Compute the pairwise inner products of a block of vectors."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (_as_matrix(batch[0]) for batch in batches)
        sums = np.ravel(sum((block.T @ block for block in blocks), 0.0))
        yield pa.record_batch({"cell": np.arange(len(sums)), "value": sums})

    partial_sums = symbols.select(vectors.alias("vectors")).mapInArrow(
        compute_partial_sums, "cell long, value double"
    )
    cells = partial_sums.groupBy("cell").sum("value").toArrow().sort_by("cell")
    return cells[1].to_numpy().reshape(math.isqrt(len(cells)), -1)


def _sum_weighted_returns(
    returns: DataFrame, weights: DataFrame, join_key: str, group_key: str
) -> DataFrame:
    """Sum returns by ``group_key``, weighted by the ``fresh`` vectors joined on ``join_key``."""
    sums = [
        F.sum(F.col("fresh")[i] * F.col("minute_return")) for i in range(_FRESH_VECTORS)
    ]
    weighted = lookup(returns, weights.select(join_key, "fresh"), [join_key], "inner")
    return weighted.groupBy(group_key).agg(F.array(*sums).alias("fresh"))


def _extend_basis(symbols: DataFrame, returns: DataFrame) -> DataFrame:
    """Append the ``fresh`` vectors to ``basis`` and their matrix products to ``images``."""
    # Materialize the lookup tables so their sizes are known; returns are shuffled only for large ones.
    symbols = materialize(symbols, "factor-vectors")
    factors = materialize(
        _sum_weighted_returns(returns, symbols, "symbol", "minute_start"), "factors"
    )
    products = _sum_weighted_returns(returns, factors, "minute_start", "symbol")
    joined = symbols.join(products.withColumnRenamed("fresh", "products"), "symbol")
    extended_columns = {
        "basis": F.concat("basis", "fresh"),
        "images": F.concat("images", "products"),
    }
    return materialize(
        joined.withColumns(extended_columns).drop("fresh", "products"), "factor-basis"
    )


def _compute_ritz_pairs(
    gram: np.ndarray, projected_matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Ritz values, largest first, and the basis coefficients of their Ritz vectors."""
    norms = np.sqrt(np.diag(gram))
    scale = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
    squared_norms, directions = np.linalg.eigh(gram * np.outer(scale, scale))
    is_significant = squared_norms > _MIN_SQUARED_NORM
    orthonormal = (
        scale[:, None]
        * directions[:, is_significant]
        / np.sqrt(squared_norms[is_significant])
    )
    ritz_values, rotation = np.linalg.eigh(
        orthonormal.T @ projected_matrix @ orthonormal
    )
    return ritz_values[::-1], (orthonormal @ rotation)[:, ::-1]


def compute_factor_loadings(returns: DataFrame, tolerance: float = 5e-4) -> DataFrame:
    """Compute ``(symbol, minutes, loading)`` from uncentered, unscaled one-minute returns.

    The loadings have unit norm and a non-negative sum, and are null if all returns are zero. They
    have converged once applying the matrix rotates them by at most ``tolerance`` radians and the
    leading Ritz value's relative gain is within ``tolerance``. Raises ``RuntimeError`` if they do
    not converge.
    """
    returns = materialize(returns, "minute-returns")
    counts = returns.groupBy("symbol").agg(F.count("*").alias("minutes"))
    if returns.filter(F.col("minute_return") != 0).isEmpty():
        return counts.withColumn("loading", F.lit(None).cast("double"))
    empty_array = F.array().cast("array<double>")
    initial_block = F.array(
        *(F.xxhash64("symbol", F.lit(i)) / 2.0**63 for i in range(_FRESH_VECTORS))
    )
    symbols = counts.withColumns(
        {"basis": empty_array, "images": empty_array, "fresh": initial_block}
    )
    eigenvalue = 0.0
    basis_and_images = F.concat("basis", "images")
    for _ in range(_MAX_ITERATIONS):
        symbols = _extend_basis(symbols, returns)
        gram = _compute_gram_matrix(symbols, F.array_append(basis_and_images, 1.0))
        basis = slice(0, len(gram) // 2)
        images = slice(len(gram) // 2, -1)
        ritz_values, weights = _compute_ritz_pairs(
            gram[basis, basis], gram[basis, images]
        )
        leading_weights = weights[:, :1]
        relative_gain = 1 - eigenvalue / ritz_values[0]
        eigenvalue = ritz_values[0]
        squared_residual = (
            leading_weights.T @ gram[images, images] @ leading_weights
        ).item() / eigenvalue**2 - 1
        if squared_residual <= tolerance**2 and relative_gain <= tolerance:
            sign = math.copysign(1, (gram[-1, basis] @ leading_weights).item())
            loading = _linear_combinations(F.col("basis"), sign * leading_weights)[0]
            return symbols.select("symbol", "minutes", loading.alias("loading"))
        # Use the residuals of the leading Ritz vectors as the next search directions.
        residuals = np.vstack([-weights * ritz_values, weights]) / eigenvalue
        next_weights = residuals.take(range(_FRESH_VECTORS), axis=1, mode="wrap")
        ritz_vectors = _linear_combinations(F.col("basis"), weights[:, :_KEPT_VECTORS])
        ritz_images = _linear_combinations(F.col("images"), weights[:, :_KEPT_VECTORS])
        symbols = symbols.withColumns(
            {
                "fresh": _linear_combinations(basis_and_images, next_weights),
                "basis": ritz_vectors,
                "images": ritz_images,
            }
        )
    raise RuntimeError(f"The market factor did not settle in {_MAX_ITERATIONS} steps")
