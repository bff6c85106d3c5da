"""Approximate aggregations in bounded memory. Sketches are mergeable, so groups need no sort."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    micros_between,
    shift_time,
    utc_date,
)
from tickloom.operators.bars import minute_returns
from tickloom.operators.messages import decode, extract_string_field
from tickloom.operators.ticks import filter_keyed_ticks, filter_tradable_ticks
from tickloom.workspace import materialize

# 2^14 entries give a standard error of about 0.8%.
_DISTINCT_PRECISION = 14
MAX_SKETCHES_PER_GROUP = 10_000


def for_sketching(rows: DataFrame) -> DataFrame:
    """Coalesce ``rows`` to a bounded number of partitions, without a shuffle.

    Every task builds a partial sketch for a hot key, and a single task has to merge them all.
    """
    return rows.coalesce(MAX_SKETCHES_PER_GROUP)


def _approx_quantiles(
    column: Column | str, rank_error: float, **probabilities: float
) -> list[Column]:
    """Build named quantile aggregates from one sketch, so that the estimates are monotonic.

    The sketch is more accurate than ``rank_error`` requires, since merging loses some accuracy.
    """
    estimates = F.percentile_approx(
        column, list(probabilities.values()), math.ceil(10 / rank_error)
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]


def estimate_daily_price_bands(ticks: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Estimate each symbol's daily 5th, 50th and 95th price percentiles."""
    return (
        for_sketching(filter_tradable_ticks(ticks))
        .groupBy("symbol", utc_date("ts").alias("tick_day"))
        .agg(
            F.count("*").alias("ticks"),
            *_approx_quantiles("price", rank_error, p05=0.05, p50=0.5, p95=0.95),
        )
    )


def estimate_value_at_risk(
    ticks: DataFrame, min_minutes: int = 20, rank_error: float = 0.002
) -> DataFrame:
    """Return the minimum and approximate 1st and 5th percentile one-minute returns per coin."""
    return (
        minute_returns(ticks)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("minutes"),
            F.min("minute_return").alias("worst_return"),
            *_approx_quantiles("minute_return", rank_error, p01=0.01, p05=0.05),
        )
        .filter(F.col("minutes") >= min_minutes)
    )


def estimate_arrival_lags(messages: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the lag from event time to topic arrival for each source, in microseconds."""
    lag = micros_between("ts", "logged_at")
    return (
        decode(messages, ("event_time", "source"), keep=["logged_at"])
        .filter(F.col("ts").isNotNull())
        .transform(for_sketching)
        .groupBy("source")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(lag > MINUTE * MICROS_PER_SECOND).alias("over_one_minute"),
            F.max(lag).alias("max_lag_us"),
            *_approx_quantiles(lag, rank_error, p50_us=0.5, p95_us=0.95, p99_us=0.99),
        )
    )


def estimate_active_symbols(ticks: DataFrame) -> DataFrame:
    """Estimate the distinct symbol count for each hour and for the 24 hours ending with it.

    Ticks are scanned once into hourly theta sketches, which are merged for the 24-hour count.
    Unlike Spark's mergeable HyperLogLog, a theta sketch's estimate does not depend on row order.
    """
    # Hash first because the sketch skips empty strings, which are valid symbols here.
    sketch = F.theta_sketch_agg(F.xxhash64("symbol"), _DISTINCT_PRECISION)
    day_sketch = F.theta_union_agg("sketch", _DISTINCT_PRECISION)
    current_hour_stats = F.when(
        F.col("hours_later") == 0, F.struct("ticks", "hour_symbols")
    )
    return (
        filter_keyed_ticks(ticks)
        .groupBy(floor_time("ts", HOUR).alias("hour"))
        .agg(F.count("*").alias("ticks"), sketch.alias("sketch"))
        .withColumn("hour_symbols", F.theta_sketch_estimate("sketch"))
        .withColumn(
            "hours_later", F.explode(F.sequence(F.lit(0), F.lit(DAY // HOUR - 1)))
        )
        .groupBy(shift_time("hour", F.col("hours_later") * HOUR).alias("hour_start"))
        .agg(
            F.max(current_hour_stats).alias("own"),
            F.theta_sketch_estimate(day_sketch).alias("day_symbols"),
        )
        .filter(F.col("own").isNotNull())
        .select("hour_start", "own.*", "day_symbols")
    )


def find_hot_symbols(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the symbols that account for at least ``min_share`` of the messages.

    A frequent-items sketch yields at most ``2 / min_share`` candidates with no false negatives. A
    second pass counts only those, so counts are exact and memory does not grow with cardinality.
    """
    symbols = materialize(extract_string_field(messages, "symbol"), "message-symbols")
    candidates = symbols.stat.freqItems(["symbol"], min_share / 2).first()[0]
    counts = symbols.groupBy(
        F.when(F.col("symbol").isin(candidates), F.col("symbol")).alias("symbol")
    ).agg(F.count("*").alias("messages"))
    return (
        counts.agg(
            F.collect_list(F.struct("symbol", "messages")).alias("counts"),
            F.sum("messages").alias("total_messages"),
        )
        .select(F.inline("counts"), "total_messages")
        .filter(F.col("symbol").isNotNull())
        .filter(F.col("messages") / F.col("total_messages") >= min_share)
    )
