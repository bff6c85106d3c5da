"""Unsupervised per-symbol anomaly detection for ticks.

A symbol's baseline is the median and spread of three measures: return, rolling volatility and log
volume. Both statistics are quantile-based, so they are robust to anomalies in the history. A tick's
score is its largest absolute robust z-score: the deviation from the median divided by the spread.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.indicators import with_indicators
from tickloom.operators.joins import lookup
from tickloom.operators.sketches import for_sketching
from tickloom.operators.ticks import normalize_ticks, is_valid_volume, symbol_series
from tickloom.workspace import materialize

# Lower bound on each measure's spread, so a symbol with constant values has a nonzero scale.
MIN_SPREADS = {"price_return": 1e-4, "volatility": 1e-4, "log_volume": 0.05}
ANOMALY_THRESHOLD = 10.0

# The distance from the 10% to the 90% quantile of a normal distribution, in standard deviations.
_INTERDECILE_RANGE_SIGMAS = 2.563


def tick_measures(ticks: DataFrame) -> DataFrame:
    """Compute the scoring measures for every tick that has a symbol and a timestamp."""
    volume = F.col("volume")
    return (
        with_indicators(symbol_series(normalize_ticks(ticks)))
        .to_frame()
        .withColumn(
            "log_volume", F.when(is_valid_volume(volume) & (volume > 0), F.log(volume))
        )
        .select("seq", "symbol", "ts", "price", *MIN_SPREADS)
    )


def normal_profiles(measures: DataFrame) -> DataFrame:
    """Compute per-symbol baselines as ``normal_<measure>`` structs of ``center`` and ``spread``."""
    profiles = []
    for name, min_spread in MIN_SPREADS.items():
        quantiles = F.percentile_approx(name, [0.1, 0.5, 0.9], 1000)
        spread = F.greatest(
            (quantiles[2] - quantiles[0]) / _INTERDECILE_RANGE_SIGMAS, F.lit(min_spread)
        )
        profile = F.struct(quantiles[1].alias("center"), spread.alias("spread"))
        profiles.append(profile.alias(f"normal_{name}"))
    return for_sketching(measures).groupBy("symbol").agg(*profiles)


def score(
    measures: DataFrame, profiles: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Add ``anomaly_score``, ``cause`` (the highest-scoring measure) and ``is_anomaly``.

    A tick with all-null measures, or whose symbol has no profile, scores 0 with a null cause.
    """
    measure_scores = []
    for name in MIN_SPREADS:
        baseline = F.col(f"normal_{name}")
        z_score = F.abs(F.col(name) - baseline["center"]) / baseline["spread"]
        measure_score = F.struct(z_score.alias("score"), F.lit(name).alias("cause"))
        measure_scores.append(F.when(z_score.isNotNull(), measure_score))
    anomaly_score = F.coalesce("worst.score", F.lit(0.0))
    return (
        lookup(measures, profiles, ["symbol"])
        .withColumn("worst", F.greatest(*measure_scores))
        .select(
            *measures.columns,
            anomaly_score.alias("anomaly_score"),
            "worst.cause",
            (anomaly_score > threshold).alias("is_anomaly"),
        )
    )


def compute_anomaly_scores(
    ticks: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Fit baseline profiles on ``ticks`` and score the same ticks against them."""
    measures = materialize(tick_measures(ticks), "tick-measures")
    return score(
        measures, materialize(normal_profiles(measures), "normal-profiles"), threshold
    )
