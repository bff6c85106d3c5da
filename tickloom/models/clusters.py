"""Cluster symbols into risk profiles by median absolute return and volume."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.indicators import with_returns
from tickloom.operators.series import Series, running_count
from tickloom.operators.ticks import (
    is_valid_volume,
    symbol_series,
    filter_tradable_ticks,
)
from tickloom.workspace import materialize

MIN_TICKS = 6
FEATURES = ("typical_move", "log_volume")

# Grid cells per standard deviation near the mean. Cells widen in the tails, so even a billion
# symbols occupy at most about 100,000 cells of the coarsest grid. A finer grid is tried only if
# few cells are occupied, and splits each of them into at most 256 cells.
_GRID_DENSITIES = [16**exponent for exponent in range(1, 9)]
_MIN_CELLS_PER_CLUSTER = 6
_NUM_RESTARTS = 40
# K-means has converged once at most this fraction of the symbols would be reassigned.
_CONVERGENCE_FRACTION = 0.001


def _compute_median_moves(tradable_ticks: DataFrame) -> DataFrame:
    """Compute each symbol's exact median absolute return by averaging the middle-ranked values."""
    returns = with_returns(symbol_series(tradable_ticks)).to_frame()
    abs_returns = returns.select(
        "symbol", "seq", F.abs("strict_return").alias("move")
    ).dropna()
    return (
        Series(materialize(abs_returns, "moves"), ["symbol"], ["move", "seq"])
        .split()
        .running(from_least=running_count())
        .reversed()
        .running(from_greatest=running_count())
        .to_frame()
        .filter(F.abs(F.col("from_least") - F.col("from_greatest")) <= 1)
        .groupBy("symbol")
        .agg(F.avg("move").alias("typical_move"))
    )


def risk_features(ticks: DataFrame, min_ticks: int = MIN_TICKS) -> DataFrame:
    """Return ``(symbol, typical_move, log_volume)`` for symbols with enough tradable ticks."""
    tradable_ticks = filter_tradable_ticks(ticks)
    volume = F.when(is_valid_volume(F.col("volume")), F.col("volume"))
    volumes = (
        tradable_ticks.groupBy("symbol")
        .agg(F.count("*").alias("ticks"), F.log1p(F.avg(volume)).alias("log_volume"))
        .filter(F.col("ticks") >= min_ticks)
        .fillna({"log_volume": 0.0})
    )
    return (
        _compute_median_moves(tradable_ticks)
        .join(volumes, "symbol")
        .select("symbol", *FEATURES)
    )


def _standardize_features(features: DataFrame) -> list[Column]:
    stats = [
        F.struct(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name)))
        for name in FEATURES
    ]
    return [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, features.agg(*stats).first())
    ]


def _compute_group_centroids(
    features: DataFrame, group_key: Column, feature_columns: list[Column]
) -> np.ndarray:
    """Collect each group's size and centroid, sorted by key. The group count must be bounded."""
    stats = features.groupBy(group_key.alias("group")).agg(
        F.count("*"), *map(F.avg, feature_columns)
    )
    return np.array([row[1:] for row in sorted(stats.collect())], dtype=float)


def _compute_grid_centroids(
    features: DataFrame, feature_columns: list[Column], n_clusters: int
) -> np.ndarray:
    """Return per-cell counts and centroids for the coarsest grid with enough occupied cells."""
    for density in _GRID_DENSITIES:
        cell = F.array(
            *[F.floor(F.asinh(column) * density) for column in feature_columns]
        )
        grid = _compute_group_centroids(features, cell, feature_columns)
        n_symbols = sum(size for size, *_ in grid)
        if len(grid) >= min(n_symbols, _MIN_CELLS_PER_CLUSTER * n_clusters):
            break
    return grid


def _select_initial_centers(
    points: np.ndarray, weights: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Run weighted k-means++ with restarts and return the centers with the lowest inertia."""
    if len(points) <= n_clusters:
        return points
    rng = np.random.default_rng(0)

    def compute_squared_distances(centers: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centers) ** 2).sum(axis=2)

    def compute_inertia(centers: np.ndarray) -> float:
        return weights @ compute_squared_distances(centers).min(axis=1)

    def run_kmeans() -> np.ndarray:
        centers, sampling_weights = points[:0], weights
        for _ in range(n_clusters):
            centers = np.vstack(
                [
                    centers,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * compute_squared_distances(centers).min(axis=1)
        prev_inertia = np.inf
        while (inertia := compute_inertia(centers)) < prev_inertia:
            member_weights = (
                np.eye(len(centers))[
                    compute_squared_distances(centers).argmin(axis=1)
                ].T
                * weights
            )
            member_weights = member_weights[member_weights.any(axis=1)]
            prev_inertia = inertia
            centers = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            )
        return centers

    return min((run_kmeans() for _ in range(_NUM_RESTARTS)), key=compute_inertia)


def _nearest_center_index(feature_columns: list[Column], centers: np.ndarray) -> Column:
    distances = F.array(
        *[
            sum(
                (column - float(coord)) ** 2
                for column, coord in zip(feature_columns, center)
            )
            for center in centers
        ]
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def assign_risk_clusters(features: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Add ``cluster`` using k-means on standardized features, numbered by increasing volatility.

    Outliers make a single k-means run unreliable, and restarts are expensive on the full dataset.
    The restarts therefore run on a grid summary, and only the best result is refined on all
    symbols. Each iteration reduces inertia, which guarantees termination. Refinement stops once at
    most 0.1% of the symbols would be reassigned.
    """
    features = materialize(features, "risk-features")
    feature_columns = _standardize_features(features)
    grid = _compute_grid_centroids(features, feature_columns, n_clusters)
    if len(grid) == 0:
        return features.withColumn("cluster", F.lit(0))
    centers = _select_initial_centers(grid[:, 1:], grid[:, 0], n_clusters)
    centers = centers[np.argsort(centers[:, 0], kind="stable")]
    while True:
        cluster = _nearest_center_index(feature_columns, centers)
        centers = _compute_group_centroids(features, cluster, feature_columns)[:, 1:]
        is_reassigned = (
            _nearest_center_index(feature_columns, centers) != cluster
        ).cast("int")
        if features.agg(F.avg(is_reassigned)).first()[0] <= _CONVERGENCE_FRACTION:
            return features.withColumn("cluster", cluster)
