"""Streaming jobs that maintain per-symbol prices and indicators from the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.defaults import INDICATOR_LENGTH
from tickloom.operators.indicators import get_lookback_ticks, sma_name, with_indicators
from tickloom.operators.joins import lookup
from tickloom.operators.messages import decode_prices
from tickloom.operators.ticks import (
    TICK_ORDER,
    normalize_ticks,
    filter_keyed_ticks,
    symbol_series,
)
from tickloom.sources.tables import FolderTable, Table
from tickloom.sources.topics import Topic
from tickloom.streaming.keyed import KeyedTable
from tickloom.streaming.run import Commit, StreamRun
from tickloom.workspace import cached

CURRENT_PRICE_SCHEMA = "symbol string, seq bigint, ts timestamp, price double"
# One hour of batches at the usual trigger interval.
COMPACT_EVERY = 60


def get_price_table(table: Table, compact_every: int = COMPACT_EVERY) -> KeyedTable:
    """Wrap ``table`` as a ``KeyedTable`` holding the latest priced tick per symbol."""
    return KeyedTable(
        table, CURRENT_PRICE_SCHEMA, ["symbol"], TICK_ORDER, compact_every
    )


def start_current_prices(
    spark: SparkSession,
    topic: Topic,
    table: Table,
    run: StreamRun,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Upsert the latest priced tick per symbol into ``table``. Read it with ``get_price_table``.

    The table is the only state, and each batch writes only the symbols it contains.
    """
    prices = get_price_table(table, compact_every)
    ticks = filter_keyed_ticks(decode_prices(run.follow(spark, topic))).filter(
        F.col("price").isNotNull()
    )
    return run.to_batches(
        ticks, lambda batch, commit: prices.upsert(prices.current(batch), commit)
    )


def start_indicators(
    spark: SparkSession,
    topic: Topic,
    table: Table,
    run: StreamRun,
    length: int = INDICATOR_LENGTH,
) -> StreamingQuery:
    """Append each tick with its moving average and volatility.

    Ticks that are out of order relative to an earlier batch are dropped, since written rows are final.

    State is limited to ``2 * length`` ticks per symbol. It is stored in a table under the checkpoint
    directory because a per-key stateful operator would send all of a hot symbol's ticks to one task.
    Batches alternate between two state partitions, so a retried batch reads the same input state.
    """
    state = FolderTable(f"{run.checkpoint}/recent-ticks")

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        write_slot, read_slot = (
            ("odd", "even") if commit.batch_id % 2 else ("even", "odd")
        )
        history = state.read_partition(
            batch.sparkSession, schemas.PRICES, "turn", read_slot
        )
        sort_key = F.struct(*TICK_ORDER)
        high_water_mark = F.col("frontier")
        high_water_marks = history.groupBy("symbol").agg(
            F.max(sort_key).alias("frontier")
        )
        is_in_order = high_water_mark.isNull() | (sort_key > high_water_mark)
        new_ticks = lookup(batch, high_water_marks, ["symbol"]).filter(is_in_order)
        combined = history.withColumn("is_new", F.lit(False)).unionByName(
            new_ticks.drop("frontier").withColumn("is_new", F.lit(True))
        )
        with cached(combined) as ticks:
            indicators = (
                with_indicators(symbol_series(ticks), length)
                .to_frame()
                .filter("is_new")
            )
            commit.append(
                indicators.select(*batch.columns, sma_name(length), "volatility"), table
            )
            state.write_partition(
                get_lookback_ticks(ticks.drop("is_new"), length), "turn", write_slot
            )

    return run.to_batches(
        normalize_ticks(decode_prices(run.follow(spark, topic))), process_batch
    )
