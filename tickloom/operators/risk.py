"""Per-coin risk metrics: volatility, maximum drawdown and beta against the base coin."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.defaults import BASE_SYMBOL, INDICATOR_LENGTH
from tickloom.functions.clock import utc_date
from tickloom.operators.bars import minute_returns
from tickloom.operators.correlations import MIN_SHARED_MINUTES
from tickloom.operators.indicators import with_indicators
from tickloom.operators.joins import lookup
from tickloom.operators.series import Series, running_count, running_max, running_min
from tickloom.operators.ticks import (
    TICK_ORDER,
    normalize_ticks,
    symbol_series,
    filter_tradable_ticks,
)
from tickloom.workspace import materialize


def rank_by_volatility(ticks: DataFrame, length: int = INDICATOR_LENGTH) -> DataFrame:
    """Rank symbols within each day by mean rolling volatility, highest first."""
    daily_volatility = (
        with_indicators(symbol_series(normalize_ticks(ticks)), length)
        .to_frame()
        .filter(F.col("volatility").isNotNull())
        .groupBy(utc_date("ts").alias("tick_day"), "symbol")
        .agg(
            F.count("*").alias("readings"),
            F.avg("volatility").alias("mean_volatility"),
            F.max("volatility").alias("max_volatility"),
        )
    )
    rank_input = materialize(daily_volatility, "daily-volatility").withColumn(
        "calm", -F.col("mean_volatility")
    )
    return (
        Series(rank_input, ["tick_day"], ["calm", "symbol"])
        .split()
        .running(risk_rank=running_count())
        .to_frame()
        .select(*daily_volatility.columns, F.col("risk_rank").cast("int"))
    )


def compute_max_drawdowns(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown and the time the price recovered to its peak.

    Each tick at the running peak starts a drawdown period, which ends at the next such tick.
    Grouping by period keeps a trough with its recovery, avoiding a second pass over the ticks.
    """
    price = F.col("price")
    peak_price = F.col("opened.price")
    drawdown = 1 - price / peak_price
    # The minimum of this struct is the deepest drawdown, with ties broken by the earliest tick.
    trough = F.struct((-drawdown).alias("depth"), *TICK_ORDER, price)
    segments = symbol_series(filter_tradable_ticks(ticks)).split()
    drawdown_periods = (
        # Repartition before building the two structs, which halves the shuffle size.
        segments.transform(lambda df: df.repartition(*segments.segment_keys))
        .running(
            before=True,
            opened=running_max(F.struct(price, *TICK_ORDER)),
            first_peak=running_min(F.struct((-price).alias("height"), "ts")),
        )
        .to_frame()
        .groupBy("symbol", "opened")
        .agg(
            F.min(F.when(price < peak_price, trough)).alias("trough"),
            F.min("first_peak.ts").alias("peak_ts"),
            F.min(F.when(price >= peak_price, F.col("ts"))).alias("recovered_ts"),
        )
    )
    period = F.struct(
        "trough", "peak_ts", peak_price.alias("peak_price"), "recovered_ts"
    )
    return (
        drawdown_periods.groupBy("symbol")
        .agg(F.min_by(period, "trough").alias("worst"))
        .select(
            "symbol",
            F.coalesce(-F.col("worst.trough.depth"), F.lit(0.0)).alias("max_drawdown"),
            "worst.peak_ts",
            "worst.peak_price",
            F.col("worst.trough.ts").alias("trough_ts"),
            F.col("worst.trough.price").alias("trough_price"),
            "worst.recovered_ts",
        )
    )


def _is_non_constant(column: str) -> Column:
    """Check whether a group's values differ. Variance can be nonzero from rounding error alone."""
    return F.min(column) < F.max(column)


def compute_betas(
    ticks: DataFrame,
    base_symbol: str = BASE_SYMBOL,
    min_minutes: int = MIN_SHARED_MINUTES,
) -> DataFrame:
    """Compute beta and correlation of each coin's one-minute returns against ``base_symbol``."""
    is_base = F.col("symbol") == base_symbol
    base_returns = minute_returns(ticks.filter(is_base)).select(
        "minute_start", F.col("minute_return").alias("base_return")
    )
    covariance = F.when(
        _is_non_constant("minute_return"), F.covar_pop("minute_return", "base_return")
    )
    base_variance = F.when(_is_non_constant("base_return"), F.var_pop("base_return"))
    stddev_product = F.stddev_pop("minute_return") * F.sqrt(base_variance)
    return (
        lookup(
            minute_returns(ticks.filter(~is_base)),
            base_returns,
            ["minute_start"],
            "inner",
        )
        .groupBy("symbol")
        .agg(
            F.count("*").alias("shared_minutes"),
            F.try_divide(F.zeroifnull(covariance), base_variance).alias("beta"),
            F.try_divide(covariance, stddev_product).alias("correlation"),
        )
        .filter(F.col("shared_minutes") >= min_minutes)
    )
