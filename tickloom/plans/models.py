"""Queries that fit a model to the stored ticks."""

import sys

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import clusters, factor, forecast, trend
from tickloom.operators.bars import minute_returns
from tickloom.sources import datasets


def _report_forecast(result: forecast.Forecast) -> DataFrame:
    print(result.summary, file=sys.stderr)
    return result.predictions


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the dominant common factor of one-minute returns."""
    return factor.compute_factor_loadings(
        minute_returns(datasets.ticks(spark, data_dir))
    )


def robust_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust daily trend line for each symbol."""
    return trend.fit_daily_trends(datasets.ticks(spark, data_dir))


def next_move_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each minute closes higher, holding out the last two days."""
    train_df, test_df = forecast.build_train_test_split(datasets.ticks(spark, data_dir))
    return _report_forecast(forecast.forecast_direction(train_df, test_df))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the magnitude of each one-minute return, holding out the last two days."""
    train_df, test_df = forecast.build_train_test_split(datasets.ticks(spark, data_dir))
    return _report_forecast(forecast.forecast_move_size(train_df, test_df))


def symbol_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four risk profiles by median absolute return and volume."""
    return clusters.assign_risk_clusters(
        clusters.risk_features(datasets.ticks(spark, data_dir))
    )
