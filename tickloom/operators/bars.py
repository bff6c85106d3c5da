"""Tick aggregations per symbol and time period.

Each job starts with an aggregate that supports partial aggregation before the shuffle. Subsequent
window functions then see one row per symbol and period, regardless of the symbol's tick count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.defaults import WINDOW_SECONDS
from tickloom.functions.clock import DAY, HOUR, MINUTE, floor_time, shift_time
from tickloom.functions.numbers import finite, relative_change
from tickloom.operators.ticks import (
    first_non_null,
    is_valid_volume,
    last_non_null,
    filter_keyed_ticks,
    filter_priced_ticks,
    filter_tradable_ticks,
)

# A one-minute return whose absolute value exceeds this is treated as a bad tick.
MAX_MINUTE_RETURN = 0.5
# Maximum bars per symbol that are sorted or packed together: one week of minute bars.
PERIODS_PER_CHUNK = 10_080


def compute_window_totals(ticks: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Count ticks, and count and sum finite prices, per tumbling window and symbol (even null)."""
    price = finite(F.col("price"))
    return (
        ticks.filter(F.col("ts").isNotNull())
        .groupBy(floor_time("ts", seconds).alias("window_start"), "symbol")
        .agg(
            F.count("*").alias("ticks"),
            F.count(price).alias("priced_ticks"),
            F.coalesce(F.sum(price), F.lit(0.0)).alias("price_sum"),
        )
    )


def average_price() -> Column:
    """Return the mean price of a ``compute_window_totals`` row, or null if it has no prices."""
    return F.try_divide("price_sum", "priced_ticks")


def compute_window_averages(
    ticks: DataFrame, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute the unweighted mean price per tumbling window and symbol."""
    return compute_window_totals(ticks, seconds).select(
        "window_start",
        shift_time("window_start", seconds).alias("window_end"),
        "symbol",
        "ticks",
        average_price().alias("avg_price"),
    )


def build_price_rollup(
    ticks: DataFrame, resolutions: Sequence[int] = (5 * MINUTE, HOUR, DAY)
) -> DataFrame:
    """Compute the mean, min and max price at several resolutions (in seconds) in one scan."""
    base_aggregates = (
        filter_priced_ticks(ticks)
        .groupBy("symbol", floor_time("ts", math.gcd(*resolutions)).alias("start"))
        .agg(
            F.count("*").alias("ticks"),
            F.sum("price").alias("price_sum"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )
    windows = [
        F.struct(
            F.lit(size).alias("window_seconds"),
            floor_time("start", size).alias("window_start"),
        )
        for size in sorted(set(resolutions))
    ]
    return (
        base_aggregates.select("*", F.inline(F.array(*windows)))
        .groupBy("window_seconds", "window_start", "symbol")
        .agg(
            F.sum("ticks").alias("ticks"),
            (F.sum("price_sum") / F.sum("ticks")).alias("avg_price"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        )
    )


def build_candles(ticks: DataFrame, seconds: int = 5 * MINUTE) -> DataFrame:
    """Build OHLC bars. Volume is a trailing 24-hour total, so each bar keeps the last value."""
    return (
        filter_tradable_ticks(ticks)
        .groupBy("symbol", floor_time("ts", seconds).alias("bar_start"))
        .agg(
            F.count("*").alias("ticks"),
            first_non_null(F.col("price")).alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            last_non_null(F.col("price")).alias("close_price"),
            last_non_null(finite(F.col("volume"))).alias("volume"),
        )
    )


def with_lagged_values(
    bars: DataFrame,
    value_col: str,
    start_col: str,
    seconds: int,
    lag_cols: Sequence[str],
    key: str = "symbol",
) -> DataFrame:
    """Add ``lag_cols``, holding ``value_col`` lagged by one period, two, and so on, per ``key``.

    A lagged value is null if any intervening period is missing. Each key's bars are sorted in
    chunks of bounded size, each overlapping the last few bars of the previous chunk.
    """
    period = F.floor(F.unix_seconds(start_col) / seconds)
    chunk, overlap_chunk = (
        F.floor((period + offset) / PERIODS_PER_CHUNK) for offset in (0, len(lag_cols))
    )
    window = Window.partitionBy(key, "_stretch").orderBy(start_col)

    def lag_value(periods: int) -> Column:
        is_contiguous = F.lag(start_col, periods).over(window) == shift_time(
            start_col, -periods * seconds
        )
        return F.when(is_contiguous, F.lag(value_col, periods).over(window))

    return (
        bars.withColumn("_stretch", F.explode(F.sequence(chunk, overlap_chunk)))
        .withColumns(
            {name: lag_value(periods) for periods, name in enumerate(lag_cols, 1)}
        )
        .filter(F.col("_stretch") == chunk)
        .drop("_stretch")
    )


def compute_hourly_volumes(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's end-of-hour trailing 24-hour volume and its hourly change."""
    hourly_volumes = (
        filter_keyed_ticks(ticks)
        .filter(is_valid_volume(F.col("volume")))
        .groupBy("symbol", floor_time("ts", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("ticks"),
            last_non_null(F.col("volume")).alias("volume"),
            F.max("volume").alias("max_volume"),
        )
    )
    return (
        with_lagged_values(hourly_volumes, "volume", "hour_start", HOUR, ["before"])
        .withColumn("volume_change", relative_change(F.col("volume"), F.col("before")))
        .drop("before")
    )


def rank_hourly_movers(ticks: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` gainers and ``top_n`` losers for each hour."""
    change = F.col("price_change")
    rank_window = Window.partitionBy("hour_start", "side").orderBy(
        F.abs(change).desc(), "symbol"
    )
    return (
        build_candles(ticks, HOUR)
        .withColumnRenamed("bar_start", "hour_start")
        .withColumn(
            "price_change", relative_change(F.col("close_price"), F.col("open_price"))
        )
        .filter(change != 0)
        .withColumn("side", F.when(change > 0, "gain").otherwise("loss"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "hour_start", "side", "place", "symbol", "open_price", "close_price", change
        )
    )


def minute_returns(ticks: DataFrame) -> DataFrame:
    """Compute one-minute close-to-close returns as ``(symbol, minute_start, minute_return)``.

    This aligns all symbols to a common time grid so that they can be compared.
    """
    change = relative_change(F.col("close_price"), F.col("before"))
    return (
        with_lagged_values(
            build_candles(ticks, MINUTE), "close_price", "bar_start", MINUTE, ["before"]
        )
        .select(
            "symbol",
            F.col("bar_start").alias("minute_start"),
            change.alias("minute_return"),
        )
        .filter(F.abs("minute_return") <= MAX_MINUTE_RETURN)
    )
