"""Price, average and indicator queries over the full tick history."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import bars, indicators, prices, smoothing
from tickloom.operators.series import Series
from tickloom.operators.ticks import normalize_ticks, symbol_series
from tickloom.sources import datasets


def _price_series(spark: SparkSession, data_dir: str) -> Series:
    ticks = normalize_ticks(datasets.ticks(spark, data_dir))
    return symbol_series(ticks.select("seq", "symbol", "ts", "price"))


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-tick simple moving average at each tick."""
    return indicators.with_moving_average(_price_series(spark, data_dir)).to_frame()


def price_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's return, with and without forward-filling missing prices."""
    return (
        indicators.with_returns(_price_series(spark, data_dir))
        .to_frame()
        .select(
            "seq",
            "symbol",
            "ts",
            "price",
            "filled_price",
            "price_return",
            "strict_return",
        )
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation of the last five returns at each tick."""
    indicators_df = indicators.with_indicators(
        _price_series(spark, data_dir)
    ).to_frame()
    return indicators_df.select("seq", "symbol", "ts", "volatility")


def exponential_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving average with a span of five at each tick."""
    return smoothing.compute_ema(datasets.ticks(spark, data_dir))


def trailing_time_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, min and max price over a trailing five-minute window at each tick."""
    return smoothing.compute_trailing_time_average(datasets.ticks(spark, data_dir))


def time_weighted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly time-weighted average price (TWAP)."""
    return smoothing.compute_hourly_twap(datasets.ticks(spark, data_dir))


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks where the price crosses its five-tick moving average."""
    return indicators.find_crossovers(datasets.ticks(spark, data_dir))


def window_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-second average price per symbol, including late-arriving ticks."""
    return bars.compute_window_averages(datasets.ticks(spark, data_dir))


def window_average_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up mean, min and max price to five-minute, hourly and daily chart zoom levels."""
    return bars.build_price_rollup(datasets.ticks(spark, data_dir))


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-minute open, high, low and close (OHLC) bars."""
    return bars.build_candles(datasets.ticks(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and top five losers for each hour."""
    return bars.rank_hourly_movers(datasets.ticks(spark, data_dir))


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's last known price and its lag behind the table's latest tick."""
    return prices.last_prices_with_lag(datasets.ticks(spark, data_dir))


def mean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean, min and max price over the full history."""
    return prices.summarize_prices(datasets.ticks(spark, data_dir))


def price_in_bitcoin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert other coins' prices to BITCOIN, using its price as of each tick."""
    return prices.compute_relative_prices(datasets.ticks(spark, data_dir))
