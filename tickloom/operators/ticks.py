"""Filtering and ordering helpers for ticks.

Ticks are ordered by ``ts``, with ``seq`` breaking ties. Symbols are compared exactly and duplicate
ticks are retained; see ``quality.with_verdict`` for normalization and deduplication.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.defaults import RECENT_TICKS
from tickloom.functions.numbers import finite, is_finite
from tickloom.operators.series import Series, running_count

TICK_ORDER = ("ts", "seq")


def filter_keyed_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a non-null symbol and timestamp."""
    return ticks.filter(F.col("symbol").isNotNull() & F.col("ts").isNotNull())


def normalize_ticks(ticks: DataFrame) -> DataFrame:
    """Keep keyed ticks and replace NaN and infinite prices with null."""
    return filter_keyed_ticks(ticks).withColumn("price", finite(F.col("price")))


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Keep keyed ticks with a finite price, including zero and negative prices."""
    return filter_keyed_ticks(ticks).filter(is_finite(F.col("price")))


def is_tradable(price: Column) -> Column:
    """Check whether a price is finite and positive."""
    return (price > 0) & (price < math.inf)


def filter_tradable_ticks(ticks: DataFrame) -> DataFrame:
    """Keep keyed ticks with a finite, positive price."""
    return filter_keyed_ticks(ticks).filter(is_tradable(F.col("price")))


def is_valid_volume(volume: Column) -> Column:
    """Check whether a volume is finite and non-negative."""
    return (volume >= 0) & (volume < math.inf)


def symbol_series(ticks: DataFrame, is_short: bool = False) -> Series:
    """Build one series per symbol. Set ``is_short`` if each symbol is limited to a few ticks."""
    return Series(ticks, ["symbol"], TICK_ORDER, is_short)


def first_non_null(value: Column) -> Column:
    """Aggregate a group to its first non-null ``value`` in tick order."""
    return F.min_by(value, F.when(value.isNotNull(), F.struct(*TICK_ORDER)))


def last_non_null(value: Column) -> Column:
    """Aggregate a group to its last non-null ``value`` in tick order."""
    return F.max_by(value, F.when(value.isNotNull(), F.struct(*TICK_ORDER)))


def get_latest_ticks(
    ticks: DataFrame, limit: int = RECENT_TICKS, order: Sequence[str] = TICK_ORDER
) -> DataFrame:
    """Return the latest ``limit`` ticks with a timestamp across all symbols, newest first.

    The cutoff is computed from the ``ts`` column alone. Filtering on it lets the scan of the
    remaining columns skip nearly all of the table.
    """
    cutoff_ts = (
        ticks.select("ts").orderBy(F.desc("ts")).limit(limit).agg(F.min("ts")).scalar()
    )
    return (
        ticks.filter(F.col("ts") >= cutoff_ts).orderBy(*map(F.desc, order)).limit(limit)
    )


def get_latest_ticks_per_group(
    ticks: DataFrame, keys: Sequence[str], limit: int = RECENT_TICKS
) -> DataFrame:
    """Return the latest ``limit`` ticks for each group.

    Up to a threshold, Spark applies the window group limit before the shuffle, so a hot key
    shuffles at most ``limit`` rows per task. Larger limits use a segmented running count instead.
    """
    threshold = ticks.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if limit <= int(threshold):
        desc_window = Window.partitionBy(*keys).orderBy(*map(F.desc, TICK_ORDER))
        ranked = ticks.withColumn("_age", F.row_number().over(desc_window))
    else:
        desc_segments = Series(ticks, keys, TICK_ORDER).split().reversed()
        ranked = desc_segments.running(_age=running_count()).to_frame()
    return ranked.filter(F.col("_age") <= limit).select(*ticks.columns)
