"""Daily trend lines per symbol, using outlier-robust least absolute deviations (LAD) regression.

A day's ticks are never collected into one task. They are aggregated into grid cells around a
candidate line, and the next line is fitted to the cell centroids. The optimal error on the
centroids is a lower bound for the optimal error on the ticks, so each iteration also bounds the
candidate's optimality gap (based on Park and Klabjan, Machine Learning 2016). The grid is refined
for days that have not converged until, in the worst case, the centroids are the ticks themselves,
which guarantees convergence.
"""

from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    seconds_between,
    utc_date,
)
from tickloom.functions.numbers import is_finite
from tickloom.operators.joins import lookup
from tickloom.operators.sketches import for_sketching
from tickloom.operators.ticks import filter_tradable_ticks
from tickloom.workspace import materialize

MIN_DISTINCT_TIMES = 5

_GROUP_KEYS = ("symbol", "tick_day")
_OUTPUT_COLUMNS = (
    *_GROUP_KEYS,
    "ticks",
    "first_ts",
    "start_price",
    "slope_per_hour",
    "mean_abs_error",
)
# A line has converged once its error exceeds the lower bound by at most _RELATIVE_TOLERANCE times
# the bound, plus _PRICE_TOLERANCE times the mean price.
_RELATIVE_TOLERANCE = 0.005
_PRICE_TOLERANCE = 5e-7
# Initial grid density (cells per doubling of distance), and the iterations after which it doubles.
_FIRST_DENSITY, _PASSES_PER_DENSITY = 3, 4


def _signed_weights_and_median(
    residuals: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the weights, signed by each point's side of the weighted median, and that median."""
    order = np.argsort(residuals, kind="stable")
    cumulative_weights = np.cumsum(weights[order])
    half_weight = cumulative_weights[-1] / 2
    signed_weights = np.empty_like(weights)
    signed_weights[order] = (
        2 * np.clip(cumulative_weights - half_weight, 0, weights[order])
        - weights[order]
    )
    return (
        signed_weights,
        residuals[order[np.searchsorted(cumulative_weights, half_weight)]],
    )


def fit_line(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> tuple[float, ...]:
    """Fit a weighted LAD line and return ``(intercept, slope, error, lower bound on the error)``.

    The optimal intercept for a given slope is a median, and the error is then convex in the slope.
    The cutting-plane search keeps a falling and a rising tangent and evaluates the slope at their
    intersection. It terminates because there are only finitely many tangents.
    """
    weights = weights / weights.sum()
    y_median = np.median(y)
    y = y - y_median

    def compute_tangent(signed_weights: np.ndarray) -> tuple[float, float]:
        return signed_weights @ y, -(signed_weights @ x)

    falling = compute_tangent(_signed_weights_and_median(x, weights)[0])
    rising = compute_tangent(_signed_weights_and_median(-x, weights)[0])
    best_fit = (np.inf, 0.0, 0.0)
    lower_bound = 0.0
    slope = 0.0
    seen_slopes = set()
    while np.isfinite(slope) and slope not in seen_slopes:
        seen_slopes.add(slope)
        residuals = y - slope * x
        signed_weights, intercept = _signed_weights_and_median(residuals, weights)
        best_fit = min(
            best_fit,
            (weights @ np.abs(residuals - intercept), intercept + y_median, slope),
        )
        offset, gradient = compute_tangent(signed_weights)
        if gradient < 0:
            falling = offset, gradient
        else:
            rising = offset, gradient
        if rising[1] <= falling[1]:
            lower_bound = best_fit[0]
            break
        slope = (falling[0] - rising[0]) / (rising[1] - falling[1])
        lower_bound = falling[0] + falling[1] * slope
        if best_fit[0] - lower_bound <= 1e-4 * best_fit[0] + 1e-12 * abs(y_median):
            break
    return best_fit[1], best_fit[2], best_fit[0], lower_bound


def _fit_line_column(hours: Column, prices: Column, weights: Column) -> Column:
    @F.pandas_udf(
        "start_price double, slope_per_hour double, mean_abs_error double, bound double"
    )
    def fit(xs: pd.Series, ys: pd.Series, cell_weights: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [fit_line(*points) for points in zip(xs, ys, cell_weights)],
            columns=range(4),
        )

    return fit(hours, prices, weights)


def _grid_cell_index(distance: Column, unit: Column | float, density: int) -> Column:
    """Return a signed cell index. Cells are log-scaled, so a few cover a wide range of distances."""
    log_distance = F.log2(1 + F.abs(distance) / unit)
    return F.signum(distance) * F.ceil(log_distance * density)


def _refine_lines(daily_ticks: DataFrame, lines: DataFrame, density: int) -> DataFrame:
    """Add each candidate line's exact error and, as ``next``, the best fit to its cell centroids."""
    hours = seconds_between("first_ts", "ts") / HOUR
    residual = F.col("price") - F.col("start_price") - F.col("slope_per_hour") * hours
    cells = F.col("cells")
    return (
        lookup(daily_ticks, lines, _GROUP_KEYS, "inner")
        .groupBy(
            *_GROUP_KEYS,
            _grid_cell_index(
                micros_between("middle_ts", "ts"), MICROS_PER_SECOND / 1000, density
            ),
            _grid_cell_index(residual, F.col("mean_price") * _PRICE_TOLERANCE, density),
        )
        .agg(
            F.avg(hours).alias("hours"),
            F.avg("price").alias("price"),
            F.count("*").alias("size"),
            F.sum(F.abs(residual)).alias("error"),
        )
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.collect_list(F.struct("hours", "price", "size")).alias("cells"),
            (F.sum("error") / F.sum("size")).alias("mean_abs_error"),
        )
        .withColumn(
            "next", _fit_line_column(cells["hours"], cells["price"], cells["size"])
        )
        .drop("cells")
        .join(lines, list(_GROUP_KEYS))
    )


def _initialize_lines(daily_ticks: DataFrame) -> DataFrame:
    """Initialize a flat line at the median price for each day with enough distinct timestamps."""
    # A theta sketch with 2^6 entries is exact until it reaches capacity.
    distinct_times = F.theta_sketch_estimate(F.theta_sketch_agg(F.unix_micros("ts"), 6))
    return (
        for_sketching(daily_ticks)
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.count("*").alias("ticks"),
            distinct_times.alias("times"),
            F.min("ts").alias("first_ts"),
            F.percentile_approx("ts", 0.5, 1000).alias("middle_ts"),
            F.avg("price").alias("mean_price"),
            F.percentile_approx("price", 0.5, 1000).alias("start_price"),
        )
        .where(F.col("times") >= MIN_DISTINCT_TIMES)
        .withColumns({"slope_per_hour": F.lit(0.0), "bound": F.lit(0.0)})
    )


def fit_daily_trends(ticks: DataFrame) -> DataFrame:
    """Fit the line ``start_price + slope_per_hour * hours since first_ts`` per symbol and day."""
    daily_ticks = filter_tradable_ticks(ticks).select(
        "symbol", utc_date("ts").alias("tick_day"), "ts", "price"
    )
    lines = materialize(_initialize_lines(daily_ticks), "trial-lines")
    max_error = (
        F.col("bound") * (1 + _RELATIVE_TOLERANCE)
        + F.col("mean_price") * _PRICE_TOLERANCE
    )
    # Prices near the limit of the double range overflow, which further iterations cannot fix.
    is_final = (F.col("mean_abs_error") <= max_error) | ~is_finite(
        F.col("mean_abs_error")
    )
    next_coefficients = {
        name: F.col(f"next.{name}") for name in ("start_price", "slope_per_hour")
    }
    final_lines = []
    for iteration in count():
        refined = _refine_lines(
            daily_ticks, lines, _FIRST_DENSITY << iteration // _PASSES_PER_DENSITY
        )
        evaluated = refined.withColumn("bound", F.greatest("bound", "next.bound"))
        evaluated = materialize(evaluated, "trial-lines")
        final_lines.append(evaluated.where(is_final).select(*_OUTPUT_COLUMNS))
        lines = (
            evaluated.where(~is_final)
            .withColumns(next_coefficients)
            .select(*lines.columns)
        )
        if lines.isEmpty():
            return reduce(lambda acc, df: acc.unionByName(df), final_lines)
