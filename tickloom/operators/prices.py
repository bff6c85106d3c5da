"""Latest, average, per-minute and relative coin prices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.defaults import BASE_SYMBOL, TRACKED_COINS
from tickloom.functions.clock import MINUTE, floor_time, seconds_between, shift_time
from tickloom.functions.numbers import format_dollars, is_finite
from tickloom.operators.joins import lookup, with_last_quote
from tickloom.operators.series import Series, running_max
from tickloom.operators.ticks import (
    TICK_ORDER,
    normalize_ticks,
    last_non_null,
    filter_keyed_ticks,
    filter_tradable_ticks,
)
from tickloom.workspace import materialize


def last_prices(ticks: DataFrame) -> DataFrame:
    """Return the latest finite price per symbol, even if a newer tick has no price."""
    priced_tick = F.when(is_finite(F.col("price")), F.struct(*TICK_ORDER, "price"))
    return (
        filter_keyed_ticks(ticks)
        .groupBy("symbol")
        .agg(F.max(priced_tick).alias("tick"), F.max("ts").alias("last_tick_ts"))
        .select(
            "symbol",
            "tick.price",
            F.col("tick.ts").alias("price_ts"),
            F.col("tick.seq").alias("price_seq"),
            "last_tick_ts",
        )
    )


def last_prices_with_lag(ticks: DataFrame) -> DataFrame:
    """Return ``last_prices`` with each price's lag in seconds behind the table's latest tick."""
    latest_ts = ticks.agg(F.max("ts")).scalar()
    lag_seconds = seconds_between("price_ts", latest_ts).alias("seconds_behind")
    return last_prices(ticks).select(
        "symbol", "price", "price_ts", "price_seq", lag_seconds, "last_tick_ts"
    )


def summarize_prices(ticks: DataFrame) -> DataFrame:
    """Return the tick counts, mean price, price range and time range per symbol."""
    return (
        normalize_ticks(ticks)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("ticks"),
            F.count("price").alias("priced_ticks"),
            F.avg("price").alias("mean_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def deduplicate_watchlist_entries(watchlists: DataFrame) -> DataFrame:
    """Return one row per watchlist and non-null symbol, keeping the lowest ``slot``."""
    return (
        watchlists.filter(F.col("symbol").isNotNull())
        .groupBy("watchlist_id", "symbol")
        .agg(F.min("slot").alias("slot"))
    )


def watched_symbols(watchlists: DataFrame) -> DataFrame:
    """Count the watchlists that contain each symbol, as ``watchers``."""
    return (
        deduplicate_watchlist_entries(watchlists)
        .groupBy("symbol")
        .agg(F.count("*").alias("watchers"))
    )


def build_watchlist_tiles(watchlists: DataFrame, ticks: DataFrame) -> DataFrame:
    """Build a price tile for every watchlist entry. Missing prices default to 0."""
    price = F.coalesce("price", F.lit(0.0))
    return lookup(
        deduplicate_watchlist_entries(watchlists), last_prices(ticks), ["symbol"]
    ).select(
        "watchlist_id",
        "symbol",
        "slot",
        price.alias("price"),
        "price_ts",
        F.col("price_ts").isNotNull().alias("found"),
        format_dollars(price).alias("price_text"),
    )


def pivot_prices_by_minute(
    ticks: DataFrame, symbols: Sequence[str] = tuple(TRACKED_COINS)
) -> DataFrame:
    """Pivot closing prices to one column per symbol, for every minute that has a tick.

    Prices are forward-filled, and default to 0 before a symbol's first price.
    """
    price = F.col("price")
    close_prices = [
        last_non_null(F.when((F.col("symbol") == symbol) & is_finite(price), price))
        for symbol in symbols
    ]
    minute_closes = materialize(
        ticks.filter(F.col("ts").isNotNull())
        .groupBy(floor_time("ts", MINUTE).alias("minute_start"))
        .agg(F.array(*close_prices).alias("closes")),
        "minute-closes",
    )
    forward_fill_aggs, price_columns = {}, []
    for index, symbol in enumerate(symbols):
        close = F.col("closes")[index]
        timestamped_close = F.when(
            close.isNotNull(), F.struct("minute_start", close.alias("price"))
        )
        forward_fill_aggs[f"coin_{index}"] = running_max(timestamped_close)
        price_columns.append(
            F.coalesce(f"coin_{index}.price", F.lit(0.0)).alias(symbol.lower())
        )
    filled_closes = (
        Series.single(minute_closes, ["minute_start"])
        .split()
        .running(**forward_fill_aggs)
    )
    return filled_closes.to_frame().select("minute_start", *price_columns)


def compute_relative_prices(
    ticks: DataFrame, base: str = BASE_SYMBOL, max_age_seconds: int = MINUTE
) -> DataFrame:
    """Convert other coins' prices to units of ``base``; null if the base price is missing or stale."""
    tradable_ticks = filter_tradable_ticks(ticks).select("seq", "symbol", "ts", "price")
    is_fresh = F.col("quote_ts") >= shift_time("ts", -max_age_seconds)
    base_price = F.when(is_fresh, F.col("quote_price"))
    return with_last_quote(
        tradable_ticks.withColumn("is_probe", F.col("symbol") != base)
    ).select(
        *tradable_ticks.columns,
        F.when(is_fresh, F.col("quote_ts")).alias("base_ts"),
        base_price.alias("base_price"),
        (F.col("price") / base_price).alias("relative_price"),
    )
