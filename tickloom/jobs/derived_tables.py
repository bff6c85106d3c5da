"""Incrementally maintained tables derived from the ticks.

Both tables are partitioned by day, and an update reads and rewrites only the affected partitions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.defaults import INDICATOR_LENGTH, WINDOW_SECONDS
from tickloom.functions.clock import floor_time, timestamp_literal, utc_date
from tickloom.operators.bars import average_price, compute_window_totals
from tickloom.operators.indicators import (
    get_lookback_ticks,
    indicator_schema,
    sma_name,
    with_indicators,
)
from tickloom.operators.joins import lookup
from tickloom.operators.messages import find_uningested_messages
from tickloom.operators.ticks import normalize_ticks, symbol_series
from tickloom.sources.tables import Table, require_non_overlapping_tables
from tickloom.workspace import materialize

_DAY_COLUMN = "tick_day"
_PRICE_COLUMNS = ("seq", "symbol", "ts", "price")
_TOTAL_COLUMNS = ("ticks", "priced_ticks", "price_sum")
_TOTALS_TYPE = "struct<ticks: bigint, priced_ticks: bigint, price_sum: double>"
_WINDOWS_SCHEMA = (
    f"window_start timestamp, symbol string, built {_TOTALS_TYPE}, added {_TOTALS_TYPE}"
)


def _read_day_partitions(spark: SparkSession, table: Table, schema: str) -> DataFrame:
    return table.read(spark, f"{schema}, {_DAY_COLUMN} date", _DAY_COLUMN)


def _overwrite_day_partitions(df: DataFrame, table: Table) -> None:
    table.replace_partitions(df.hint("rebalance", _DAY_COLUMN), _DAY_COLUMN)


def _build_partition_filter(df: DataFrame) -> Column:
    """Build a filter on the days present in ``df`` to enable partition pruning."""
    return F.col(_DAY_COLUMN).isin(
        [day for (day,) in df.select(_DAY_COLUMN).distinct().collect()]
    )


def _select_prices_with_day(ticks: DataFrame) -> DataFrame:
    return normalize_ticks(ticks).select(
        *_PRICE_COLUMNS, utc_date("ts").alias(_DAY_COLUMN)
    )


def _union_new_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    return existing.unionByName(
        incoming.join(existing, "seq", "left_anti"), allowMissingColumns=True
    )


@dataclass(frozen=True)
class IndicatorTable:
    """Table of the moving average and volatility for every tick.

    ``day_ends`` holds each symbol's last few ticks of each day. It supplies the lookback rows for
    days that new ticks cannot affect, so an update does not need to read those partitions.
    """

    table: Table
    day_ends: Table
    length: int = INDICATOR_LENGTH

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the indicator table."""
        return self.table.read(spark, indicator_schema(self.length))

    def build(self, ticks: DataFrame) -> None:
        """Compute the table from the full history."""
        require_non_overlapping_tables(ticks.sparkSession, self.table, self.day_ends)
        prices = _select_prices_with_day(ticks)
        _overwrite_day_partitions(self._computed(prices), self.table)
        _overwrite_day_partitions(self._last_of_days(prices), self.day_ends)

    def add(self, ticks: DataFrame) -> None:
        """Insert new ticks and recompute the rows that follow late-arriving ones.

        Only rows whose indicators change are upserted. Retry an interrupted call to complete it.
        """
        incoming = materialize(_select_prices_with_day(ticks), "offered-ticks")
        changed = (
            self._computed(materialize(self._stretches(incoming), "stretches"))
            .filter(
                F.col("is_open") & ~self._figures().eqNullSafe(F.col("stored_figures"))
            )
            .drop("is_open", "stored_figures")
        )
        self.table.upsert(
            materialize(changed, "changed-indicators"), ["seq"], _DAY_COLUMN
        )
        self.day_ends.merge(
            incoming,
            _DAY_COLUMN,
            lambda stored, fresh: self._last_of_days(_union_new_rows(stored, fresh)),
        )

    def _stretches(self, incoming: DataFrame) -> DataFrame:
        """Return all ticks for each symbol's affected days, plus lookback ticks for its other days."""
        spark = incoming.sparkSession
        join_keys = ["symbol", _DAY_COLUMN]
        day_ends = _read_day_partitions(spark, self.day_ends, schemas.PRICES)
        affected_days = materialize(self._open_days(incoming, day_ends), "open-days")
        existing = (
            _read_day_partitions(spark, self.table, indicator_schema(self.length))
            .filter(_build_partition_filter(affected_days))
            .transform(lookup, affected_days, join_keys, "left_semi")
            .select(*incoming.columns, self._figures().alias("stored_figures"))
        )
        lookback_ticks = day_ends.join(affected_days, "symbol", "left_semi").join(
            affected_days, join_keys, "left_anti"
        )
        affected_ticks = _union_new_rows(existing, incoming).withColumn(
            "is_open", F.lit(True)
        )
        return affected_ticks.unionByName(lookback_ticks, allowMissingColumns=True)

    def _open_days(self, incoming: DataFrame, day_ends: DataFrame) -> DataFrame:
        """Return each symbol's days containing an incoming tick or one of the next ``length`` prices."""
        day_window = Window.partitionBy("symbol").orderBy(_DAY_COLUMN)
        count_at_last_incoming = F.max(
            F.when(F.col("is_offered"), F.col("prices_so_far"))
        ).over(day_window)
        prices_between = (
            F.col("prices_so_far") - F.col("prices") - count_at_last_incoming
        )
        return (
            incoming.select("symbol", _DAY_COLUMN, F.lit(True).alias("is_offered"))
            .unionByName(day_ends, allowMissingColumns=True)
            .groupBy("symbol", _DAY_COLUMN)
            .agg(
                F.bool_or("is_offered").alias("is_offered"),
                F.count("price").alias("prices"),
            )
            .withColumn("prices_so_far", F.sum("prices").over(day_window))
            .withColumn("is_open", prices_between < self.length)
            .filter("is_open")
            .select("symbol", _DAY_COLUMN)
        )

    def _figures(self) -> Column:
        return F.struct(sma_name(self.length), "volatility")

    def _computed(self, ticks: DataFrame) -> DataFrame:
        indicators = with_indicators(symbol_series(ticks), self.length).to_frame()
        return indicators.select(*ticks.columns, sma_name(self.length), "volatility")

    def _last_of_days(self, ticks: DataFrame) -> DataFrame:
        return get_lookback_ticks(ticks, self.length, per=["symbol", _DAY_COLUMN])


@dataclass(frozen=True)
class WindowTable:
    """Table of the average price per tumbling window and symbol. Accepts arbitrarily late ticks.

    Each row stores its initial totals separately from the totals of added ticks. Added ticks are
    first written to ``ledger`` exactly once, and their totals are always recomputed from it. This
    makes adding idempotent: replaying ticks or retrying after a crash never double-counts.
    """

    table: Table
    ledger: Table
    seconds: int = WINDOW_SECONDS

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all windows. ``change`` marks those updated or inserted by added ticks, else null."""
        built, added = F.col("built"), F.col("added")
        change_type = F.when(built.isNull(), "insert").when(added.isNotNull(), "update")
        totals = {
            name: F.coalesce(f"built.{name}", F.lit(0))
            + F.coalesce(f"added.{name}", F.lit(0))
            for name in _TOTAL_COLUMNS
        }
        return (
            _read_day_partitions(spark, self.table, _WINDOWS_SCHEMA)
            .withColumns(totals)
            .select(
                "window_start",
                "symbol",
                change_type.alias("change"),
                F.coalesce("added.ticks", F.lit(0)).alias("new_ticks"),
                "ticks",
                average_price().alias("avg_price"),
            )
        )

    def build(self, ticks: DataFrame) -> None:
        """Compute the table from the stored ticks. The ledger must start out empty."""
        require_non_overlapping_tables(ticks.sparkSession, self.table, self.ledger)
        _overwrite_day_partitions(self._totals(ticks, "built"), self.table)

    def add(self, ticks: DataFrame) -> None:
        """Merge in ticks that were not part of the initial build."""
        spark = ticks.sparkSession
        timestamped = ticks.filter(F.col("ts").isNotNull()).select(*_PRICE_COLUMNS)
        incoming = materialize(timestamped, "offered-ticks")
        self.ledger.append(
            find_uningested_messages(incoming, self.ledger.read(spark, schemas.PRICES))
        )
        start_micros = incoming.agg(
            F.unix_micros(floor_time(F.min("ts"), self.seconds))
        ).first()[0]
        ledger_ticks = self.ledger.read(spark, schemas.PRICES).filter(
            F.col("ts") >= timestamp_literal(start_micros)
        )
        affected_days = incoming.select(
            utc_date(floor_time("ts", self.seconds)).alias(_DAY_COLUMN)
        )
        totals = self._totals(ledger_ticks, "added").filter(
            _build_partition_filter(affected_days)
        )
        self.table.merge(
            materialize(totals, "added-totals"), _DAY_COLUMN, _merge_totals
        )

    def _totals(self, ticks: DataFrame, target_column: str) -> DataFrame:
        totals = F.struct(*_TOTAL_COLUMNS).cast(_TOTALS_TYPE)
        return compute_window_totals(ticks, self.seconds).select(
            "window_start",
            "symbol",
            *[
                F.when(F.lit(column == target_column), totals).alias(column)
                for column in ("built", "added")
            ],
            utc_date("window_start").alias(_DAY_COLUMN),
        )


def _merge_totals(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    # The ledger is append-only, so tick counts never decrease and max() picks the latest totals.
    return (
        stored.unionByName(fresh)
        .groupBy("window_start", "symbol", _DAY_COLUMN)
        .agg(F.max("built").alias("built"), F.max("added").alias("added"))
    )
