"""Approximate queries that trade a small, bounded error for bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import sketches
from tickloom.sources import datasets


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's daily 5th, 50th and 95th price percentiles."""
    return sketches.estimate_daily_price_bands(datasets.ticks(spark, data_dir))


def approx_tail_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's one-minute value at risk at the 1% and 5% levels."""
    return sketches.estimate_value_at_risk(datasets.ticks(spark, data_dir))


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of message arrival lag, for choosing a watermark."""
    return sketches.estimate_arrival_lags(datasets.messages(spark, data_dir))


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct symbol count for each hour and its trailing 24-hour window."""
    return sketches.estimate_active_symbols(datasets.ticks(spark, data_dir))


def approx_hot_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: symbols that account for at least 1% of the topic's messages."""
    return sketches.find_hot_symbols(datasets.messages(spark, data_dir))
