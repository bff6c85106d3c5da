"""Dashboard chart and tile data, computed from the latest ticks.

The limit is applied first, across all symbols. Indicators use only the ticks within the limit, so
their warm-up restarts at the start of that slice, and a low-activity symbol may not appear at all.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.defaults import INDICATOR_LENGTH, RECENT_TICKS, TRACKED_COINS
from tickloom.functions.clock import clock_label
from tickloom.functions.numbers import format_dollars, finite
from tickloom.operators.indicators import sma_name, with_indicators
from tickloom.operators.ticks import (
    TICK_ORDER,
    normalize_ticks,
    last_non_null,
    get_latest_ticks,
    get_latest_ticks_per_group,
    symbol_series,
)
from tickloom.sources import tick_tables
from tickloom.sources.tables import Table
from tickloom.workspace import materialize


@dataclass(frozen=True)
class Dashboard:
    """Dashboard views over one slice of recent ticks."""

    recent: DataFrame
    length: int = INDICATOR_LENGTH

    @classmethod
    def of(
        cls, ticks: DataFrame, limit: int = RECENT_TICKS, length: int = INDICATOR_LENGTH
    ) -> "Dashboard":
        """Build from the latest ``limit`` ticks, which are recomputed each time a view is read."""
        return cls(get_latest_ticks(ticks, limit), length)

    @classmethod
    def per_symbol(
        cls, ticks: DataFrame, limit: int = RECENT_TICKS, length: int = INDICATOR_LENGTH
    ) -> "Dashboard":
        """Build from the latest ``limit`` ticks per symbol, so low-activity symbols are included."""
        return cls(
            get_latest_ticks_per_group(normalize_ticks(ticks), ["symbol"], limit),
            length,
        )

    @classmethod
    def refresh(
        cls,
        spark: SparkSession,
        table: Table,
        limit: int = RECENT_TICKS,
        length: int = INDICATOR_LENGTH,
    ) -> "Dashboard":
        """Materialize the latest ticks so that all views stay consistent during ingestion.

        Reads only as much recent data as is needed to reach ``limit``. External tables are read in
        place. Their ticks have no ``seq``, so ticks with the same timestamp are ordered by symbol
        and then price, and are numbered in that order.
        """
        order = ("ts", "seq", "symbol", "price")
        for ticks in tick_tables.iter_expanding_lookbacks(spark, table):
            latest_ticks = get_latest_ticks(
                ticks.withColumn("price", finite(F.col("price"))), limit, order
            )
            fallback_seq = F.row_number().over(Window.partitionBy("ts").orderBy(*order))
            recent = materialize(
                latest_ticks.withColumn("seq", F.coalesce("seq", fallback_seq)),
                "recent",
            )
            if recent.count() == limit:
                break
        return cls(recent, length)

    def snapshot(self) -> DataFrame:
        """Return every tick that has a symbol, with its indicators."""
        series = symbol_series(normalize_ticks(self.recent), is_short=True)
        enriched_ticks = with_indicators(series, self.length).to_frame()
        return enriched_ticks.select(
            "seq",
            "symbol",
            "ts",
            clock_label("ts").alias("time_label"),
            "price",
            "volume",
            sma_name(self.length),
            "price_return",
            "volatility",
        )

    def price_chart(self) -> DataFrame:
        """Return the price chart data: prices and their moving averages."""
        return self._chart("price", sma_name(self.length))

    def volume_chart(self) -> DataFrame:
        """Return the volume chart data: one trailing volume per tick, never summed."""
        return self._chart("volume")

    def volatility_chart(self) -> DataFrame:
        """Return the volatility chart data."""
        return self._chart("volatility")

    def tiles(self, coins: Mapping[str, str] = TRACKED_COINS) -> DataFrame:
        """Return one tile per coin with its latest price, or 0 if it has none.

        ``coins`` maps symbols to labels. The result is empty if there are no ticks.
        """
        tiles = [
            F.struct(
                F.lit(symbol).alias("symbol"),
                F.lit(label).alias("label"),
                last_price_or_zero(symbol).alias("price"),
            )
            for symbol, label in coins.items()
        ]
        return (
            self.recent.agg(F.array(*tiles).alias("tiles"), F.max("ts").alias("as_of"))
            .filter(F.col("as_of").isNotNull())
            .select(F.inline("tiles"), "as_of")
            .withColumn("price_text", format_dollars(F.col("price")))
            .select("symbol", "label", "price", "price_text", "as_of")
        )

    def figures(self) -> DataFrame:
        """Return one row per symbol with its latest and mean price and last tick's indicators."""
        indicators = F.max_by(
            F.struct(sma_name(self.length), "volatility"), F.struct(*TICK_ORDER)
        )
        return (
            self.snapshot()
            .groupBy("symbol")
            .agg(
                F.count("*").alias("ticks"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                last_non_null(F.col("price")).alias("latest_price"),
                F.avg("price").alias("mean_price"),
                indicators.alias("indicators"),
            )
            .select("*", "indicators.*")
            .drop("indicators")
        )

    def figures_beside(self, ticks: DataFrame) -> DataFrame:
        """Left-join ``figures`` to the ``stored_ticks`` and ``last_ts`` of each symbol in ``ticks``."""
        metrics = (
            self.figures()
            .drop("first_ts", "last_ts")
            .withColumnRenamed("ticks", "slice_ticks")
        )
        return (
            ticks.filter(F.col("symbol").isNotNull())
            .groupBy("symbol")
            .agg(F.count("*").alias("stored_ticks"), F.max("ts").alias("last_ts"))
            .join(metrics, "symbol", "left")
            .fillna({"slice_ticks": 0})
        )

    def _chart(self, *measures: str) -> DataFrame:
        return self.snapshot().select("seq", "symbol", "ts", "time_label", *measures)


def last_price_or_zero(symbol: str) -> Column:
    """Return an aggregate expression for the last finite price of ``symbol``, defaulting to 0."""
    symbol_price = F.when(F.col("symbol") == symbol, finite(F.col("price")))
    return F.coalesce(last_non_null(symbol_price), F.lit(0.0))


def compute_dashboard_metrics(spark: SparkSession, table: Table) -> DataFrame:
    """Compute per-symbol tick counts and dashboard metrics, reading any tick table in place."""
    return Dashboard.refresh(spark, table).figures_beside(
        tick_tables.read(spark, table)
    )
