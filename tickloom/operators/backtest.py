"""Backtest of a trend-following strategy based on the chart's simple moving average (SMA)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.clock import MINUTE, shift_time
from tickloom.functions.numbers import relative_change
from tickloom.operators.bars import MAX_MINUTE_RETURN, build_candles
from tickloom.operators.series import Series
from tickloom.workspace import materialize

SMA_LENGTHS = (5, 20, 60)
# A close must exceed its SMA by more than floating-point error to trigger a signal.
_SIGNAL_MARGIN = 1.000000001


def compute_trend_rule_returns(
    ticks: DataFrame, lengths: Sequence[int] = SMA_LENGTHS
) -> DataFrame:
    """Compute the growth from holding each symbol only while above its SMA, per SMA length.

    The position is held for a minute if the previous close is above the mean of the ``length``
    closes ending at that close. ``trades`` counts runs of consecutive held minutes, and
    ``hold_growth`` is the buy-and-hold growth over all minutes. Fees are ignored. All lengths share
    one sort of the minute bars.
    """
    minute_return = F.col("move")

    def add_positions(bars: DataFrame, window: WindowSpec) -> DataFrame:
        prev_close = F.lag("close_price").over(window)
        change = relative_change(F.col("close_price"), prev_close)
        is_consecutive = F.lag("bar_start").over(window) == shift_time(
            "bar_start", -MINUTE
        )

        def is_held(length: int) -> Column:
            sma = F.avg("close_price").over(window.rowsBetween(-length, -1))
            has_full_window = F.lag("close_price", length).over(window).isNotNull()
            return (
                minute_return.isNotNull()
                & has_full_window
                & (prev_close > _SIGNAL_MARGIN * sma)
            )

        return (
            bars.withColumn(
                "move",
                F.when(is_consecutive & (F.abs(change) <= MAX_MINUTE_RETURN), change),
            )
            .withColumn("held", F.array(*map(is_held, lengths)))
            .withColumn("held_before", F.lag("held").over(window))
        )

    closes = build_candles(ticks, MINUTE).select("symbol", "bar_start", "close_price")
    series = Series(materialize(closes, "minute-closes"), ["symbol"], ["bar_start"])
    in_position = F.col("holds")
    return (
        series.trailing(max(lengths) + 1, add_positions)
        .to_frame()
        .filter(minute_return.isNotNull())
        .select("*", F.posexplode("held").alias("rule", "holds"))
        .groupBy("symbol", F.get(F.lit(list(lengths)), "rule").alias("sma_length"))
        .agg(
            F.count("*").alias("minutes"),
            F.count_if(in_position).alias("held_minutes"),
            F.count_if(in_position & ~F.get("held_before", "rule")).alias("trades"),
            F.product(F.when(in_position, 1 + minute_return).otherwise(1.0)).alias(
                "rule_growth"
            ),
            F.product(1 + minute_return).alias("hold_growth"),
        )
    )
