"""Queries for the dashboard's charts and tiles."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import bars, indicators, prices
from tickloom.operators.dashboard import Dashboard
from tickloom.operators.past_views import get_snapshots_as_of_questions
from tickloom.operators.ticks import get_latest_ticks
from tickloom.sources import datasets


def market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 200 ticks with their moving average, return and volatility."""
    return Dashboard.of(datasets.ticks(spark, data_dir)).snapshot()


def dashboard_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a headline tile with each tracked coin's last price in the latest 200 ticks."""
    return Dashboard.of(datasets.ticks(spark, data_dir)).tiles()


def dashboard_price_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price and moving average series for the latest 200 ticks."""
    return Dashboard.of(datasets.ticks(spark, data_dir)).price_chart()


def dashboard_volume_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume series for the latest 200 ticks."""
    return Dashboard.of(datasets.ticks(spark, data_dir)).volume_chart()


def dashboard_volatility_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volatility series for the latest 200 ticks."""
    return Dashboard.of(datasets.ticks(spark, data_dir)).volatility_chart()


def newest_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored tick as an indicator of table freshness."""
    return get_latest_ticks(datasets.ticks(spark, data_dir), 1)


def snapshot_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard metrics over the latest 200 ticks of each symbol."""
    return Dashboard.per_symbol(datasets.ticks(spark, data_dir)).figures()


def watchlist_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a price tile for each symbol on each user's watchlist."""
    return prices.build_watchlist_tiles(
        datasets.watchlists(spark, data_dir), datasets.ticks(spark, data_dir)
    )


def price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot forward-filled prices into one row per minute and one column per tracked coin."""
    return prices.pivot_prices_by_minute(datasets.ticks(spark, data_dir))


def chart_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the price and moving average history to at most four points per 15 minutes."""
    return indicators.downsample_for_chart(datasets.ticks(spark, data_dir))


def volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's end-of-hour volume and hourly change over the full history."""
    return bars.compute_hourly_volumes(datasets.ticks(spark, data_dir))


def dashboard_as_of_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latest 200 ticks as of each question's timestamp."""
    return get_snapshots_as_of_questions(
        datasets.questions(spark, data_dir), datasets.ticks(spark, data_dir)
    )
