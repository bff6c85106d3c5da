"""Data quality queries over the stored ticks."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.models.anomalies import compute_anomaly_scores
from tickloom.operators import quality
from tickloom.sources import datasets


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of four or more consecutive polls without a tick for each symbol."""
    return quality.find_feed_gaps(datasets.ticks(spark, data_dir))


def unchanged_quote_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of stale quotes that are long enough to flatten the indicators."""
    return quality.find_stale_quotes(datasets.ticks(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks that deviate by more than 5% from the median of the previous five prices."""
    return quality.detect_spikes(datasets.ticks(spark, data_dir))


def tick_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each tick's return, volatility or volume is for its symbol."""
    return compute_anomaly_scores(datasets.ticks(spark, data_dir))
