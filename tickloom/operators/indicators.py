"""Moving average, returns and volatility indicators, and the signals derived from them.

Windows are row-based, not time-based: a series does not reset at gaps or day boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.defaults import INDICATOR_LENGTH
from tickloom.functions.clock import MINUTE, clock_label, floor_time
from tickloom.functions.numbers import relative_change
from tickloom.operators.series import Segments, Series
from tickloom.operators.ticks import (
    TICK_ORDER,
    normalize_ticks,
    get_latest_ticks_per_group,
    symbol_series,
)

# Relative tolerance within which a price is treated as equal to its moving average.
_CROSSOVER_TOLERANCE = 1e-9


def sma_name(length: int) -> str:
    """Return the moving average column name, such as ``sma_5``."""
    return f"sma_{length}"


def indicator_schema(length: int = INDICATOR_LENGTH) -> str:
    """Return the DDL schema of the indicators table."""
    return f"{schemas.PRICES}, {sma_name(length)} double, volatility double"


def _aggregate_full_frame(
    aggregate: Column, column: str, window: WindowSpec, length: int
) -> Column:
    if length < 1:
        raise ValueError(f"An indicator needs a length of at least 1, got {length}")
    frame = window.rowsBetween(1 - length, 0)
    return F.when(F.count(column).over(frame) == length, aggregate.over(frame))


def _add_moving_average(df: DataFrame, window: WindowSpec, length: int) -> DataFrame:
    average = _aggregate_full_frame(F.avg("price"), "price", window, length)
    return df.withColumn(sma_name(length), average)


def _add_returns(df: DataFrame, window: WindowSpec) -> DataFrame:
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    filled_price = F.coalesce("price", "_previous")
    return (
        df.withColumn(
            "_previous", F.last("price", ignorenulls=True).over(preceding_frame)
        )
        .withColumns(
            {
                "filled_price": filled_price,
                "price_return": relative_change(filled_price, F.col("_previous")),
            }
        )
        .drop("_previous")
    )


def with_moving_average(series: Series, length: int = INDICATOR_LENGTH) -> Segments:
    """Add the ``length``-tick moving average; null if the window is incomplete or has a null price."""
    return series.trailing(
        length - 1, lambda df, window: _add_moving_average(df, window, length)
    )


def with_returns(series: Series) -> Segments:
    """Add tick-to-tick returns as fractions; null where the divisor is null or zero.

    ``price_return`` is computed from ``filled_price``, the forward-filled price.
    ``strict_return`` requires a non-null price on both ticks.
    """

    def add_return_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        strict_return = relative_change(F.col("price"), F.lag("price").over(window))
        return _add_returns(df.withColumn("strict_return", strict_return), window)

    return series.trailing(1, add_return_columns, anchor=F.col("price").isNotNull())


def with_indicators(series: Series, length: int = INDICATOR_LENGTH) -> Segments:
    """Add the moving average, ``price_return`` and ``volatility`` using a single sort.

    Volatility is the sample standard deviation of the last ``length`` returns, not annualised.
    It is null unless the window contains ``length`` non-null returns.
    """

    def add_indicator_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        volatility = _aggregate_full_frame(
            F.stddev_samp("price_return"), "price_return", window, length
        )
        sma_df = _add_moving_average(df, window, length)
        return _add_returns(sma_df, window).withColumn("volatility", volatility)

    return series.trailing(
        length, add_indicator_columns, anchor=F.col("price").isNotNull()
    )


def get_lookback_ticks(
    ticks: DataFrame, length: int = INDICATOR_LENGTH, per: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Return the lookback rows needed to compute indicators for each group's later ticks.

    These are the latest ``length`` ticks with a price and the latest ``length`` with a null price.
    """
    flagged_ticks = ticks.withColumn("_has_price", F.col("price").isNotNull())
    return get_latest_ticks_per_group(flagged_ticks, [*per, "_has_price"], length).drop(
        "_has_price"
    )


def find_crossovers(ticks: DataFrame, length: int = INDICATOR_LENGTH) -> DataFrame:
    """Return the ticks where the price crosses its moving average."""
    average = F.col(sma_name(length))
    direction = F.col("direction")
    deviation = F.col("price") - average
    segments = with_moving_average(symbol_series(normalize_ticks(ticks)), length)

    def find_direction_changes(df: DataFrame) -> DataFrame:
        return (
            df.filter(F.abs(deviation) > _CROSSOVER_TOLERANCE * F.abs(average))
            .withColumn("direction", F.when(deviation > 0, "up").otherwise("down"))
            .withColumn(
                "stays", direction.eqNullSafe(F.lag(direction).over(segments.window))
            )
            .filter(~F.col("stays"))
        )

    def drop_false_boundary_crossovers(
        df: DataFrame, window: WindowSpec, is_first: Column
    ) -> DataFrame:
        is_crossover = ~is_first | (direction != F.lag(direction).over(window))
        return df.withColumn("crosses", is_crossover).filter("crosses")

    return (
        segments.transform(find_direction_changes)
        .stitched(drop_false_boundary_crossovers)
        .select("seq", "symbol", "ts", "price", average, direction)
    )


def downsample_for_chart(
    ticks: DataFrame, bucket_seconds: int = 15 * MINUTE, length: int = INDICATOR_LENGTH
) -> DataFrame:
    """Downsample to the first, last, lowest and highest tick per symbol and time bucket.

    At one bucket per pixel column, the resulting line chart matches that of the full series
    (M4 aggregation; Jugel et al., VLDB 2014). The moving average is computed before downsampling.
    """
    tick = F.struct(*TICK_ORDER, "price", sma_name(length))
    m4_points = F.array(
        F.min(tick),
        F.max(tick),
        F.min_by(tick, F.struct("price", *TICK_ORDER)),
        F.min_by(tick, F.struct(-F.col("price"), *TICK_ORDER)),
    )
    return (
        with_moving_average(symbol_series(normalize_ticks(ticks)), length)
        .to_frame()
        .filter(F.col("price").isNotNull())
        .groupBy("symbol", floor_time("ts", bucket_seconds).alias("bucket_start"))
        .agg(m4_points.alias("corners"))
        .select("symbol", "bucket_start", F.inline(F.array_distinct("corners")))
        .withColumn("time_label", clock_label("ts"))
        .select(
            "seq",
            "symbol",
            "bucket_start",
            "ts",
            "time_label",
            "price",
            sma_name(length),
        )
    )
