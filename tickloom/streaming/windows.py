"""Streaming aggregations over event-time windows.

The watermark is the maximum event time of earlier batches, across all symbols, minus a delay. A
window that ends at or before it is closed: its state is evicted and its late ticks are dropped.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.defaults import WATERMARK_SECONDS, WINDOW_SECONDS
from tickloom.functions.clock import DAY, MINUTE, timestamp_literal, shift_time
from tickloom.functions.numbers import relative_change
from tickloom.operators.messages import decode_prices
from tickloom.operators.prices import watched_symbols
from tickloom.operators.ticks import filter_keyed_ticks
from tickloom.sources.tables import COMMIT_COLUMN, Table
from tickloom.sources.topics import Topic
from tickloom.streaming.keyed import KeyedTable
from tickloom.streaming.run import Commit, StreamRun
from tickloom.workspace import cached, materialize

AVERAGE_SCHEMA = "window_start timestamp, window_end timestamp, symbol string, ticks bigint, avg_price double"
REVISION_SCHEMA = f"{AVERAGE_SCHEMA}, revised_at timestamp, {COMMIT_COLUMN} string"
SESSION_SCHEMA = "symbol string, first_ts timestamp, last_ts timestamp, ticks bigint, avg_price double"
ALERT_SCHEMA = (
    "symbol string, minute_start timestamp, low_price double, high_price double, swing double, "
    "watchers bigint"
)

# Spark's initial watermark is the Unix epoch, which would mark every pre-1970 tick as late. To avoid
# this, event time is shifted forward by more than the span from year 0 to 1970.
_EVENT_TIME_OFFSET = 2000 * 365 * DAY


def _with_event_time_watermark(
    ticks_df: DataFrame, delay: int, offset: int = _EVENT_TIME_OFFSET
) -> DataFrame:
    shifted_df = ticks_df.withColumn("clock", shift_time("ts", offset))
    return shifted_df.withWatermark("clock", f"{delay} seconds")


@dataclass(frozen=True)
class Windowing:
    """Epoch-aligned window settings, in seconds. Omit ``slide`` for tumbling windows."""

    length: int = WINDOW_SECONDS
    slide: int | None = None
    delay: int = WATERMARK_SECONDS

    def aggregate(self, ticks_df: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Compute ``agg_exprs`` per window and symbol, excluding ticks with a null timestamp."""
        slide = self.slide or self.length
        offset = _EVENT_TIME_OFFSET + -_EVENT_TIME_OFFSET % slide
        window_bounds = [
            shift_time(f"window.{bound}", -offset).alias(f"window_{bound}")
            for bound in ("start", "end")
        ]
        return (
            _with_event_time_watermark(ticks_df, self.delay, offset)
            .groupBy(
                F.window("clock", f"{self.length} seconds", f"{slide} seconds"),
                "symbol",
            )
            .agg(*agg_exprs)
            .select(*window_bounds, "*")
            .drop("window")
        )


def _build_count_and_average_aggs() -> list[Column]:
    return [F.count("*").alias("ticks"), F.avg("price").alias("avg_price")]


def start_live_averages(
    spark: SparkSession,
    topic: Topic,
    revisions: Table | None,
    run: StreamRun,
    windowing: Windowing = Windowing(),
) -> StreamingQuery:
    """Write each micro-batch's updated averages to ``revisions``, or to the console if it is None.

    ``revised_at`` is the arrival time of the latest message included in a revision.
    """
    ticks_df = decode_prices(run.follow(spark, topic), keep=["logged_at"])
    averages_df = windowing.aggregate(
        ticks_df,
        *_build_count_and_average_aggs(),
        F.max("logged_at").alias("revised_at"),
    )
    if revisions is None:
        return run.to_console(averages_df, "update")
    return run.to_batches(
        averages_df,
        lambda batch_df, commit: commit.append(batch_df, revisions),
        "update",
    )


def read_current_averages(
    spark: SparkSession, revisions: Table, since: int | None = None
) -> DataFrame:
    """Return the latest revision for each window and symbol.

    If ``since`` (epoch microseconds) is given, only windows starting at or after it are read, so
    file statistics can be used to skip older commits.
    """
    revisions_df = revisions.read(spark, REVISION_SCHEMA, COMMIT_COLUMN)
    if since is not None:
        revisions_df = revisions_df.filter(
            F.col("window_start") >= timestamp_literal(since)
        )
    latest_value_aggs = [
        F.max_by(name, COMMIT_COLUMN).alias(name) for name in ("ticks", "avg_price")
    ]
    return revisions_df.groupBy("window_start", "window_end", "symbol").agg(
        *latest_value_aggs
    )


def start_final_averages(
    spark: SparkSession,
    topic: Topic,
    table: Table,
    run: StreamRun,
    windowing: Windowing = Windowing(),
) -> StreamingQuery:
    """Append the average of the positive prices in each window, once, when the window closes."""
    ticks_df = filter_keyed_ticks(decode_prices(run.follow(spark, topic))).filter(
        F.col("price") > 0
    )
    return run.to_table(
        windowing.aggregate(ticks_df, *_build_count_and_average_aggs()), table
    )


def start_feed_sessions(
    spark: SparkSession,
    topic: Topic,
    table: Table,
    run: StreamRun,
    gap_seconds: int = MINUTE,
    delay_seconds: int = WATERMARK_SECONDS,
) -> StreamingQuery:
    """Group each symbol's ticks into session windows and append each session once it closes."""
    sessions_df = (
        _with_event_time_watermark(
            filter_keyed_ticks(decode_prices(run.follow(spark, topic))), delay_seconds
        )
        .groupBy(F.session_window("clock", f"{gap_seconds} seconds"), "symbol")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            *_build_count_and_average_aggs(),
        )
        .drop("session_window")
    )
    return run.to_table(sessions_df, table)


def get_alert_table(table: Table) -> KeyedTable:
    """Return a keyed table that keeps the alert with the largest swing per symbol and minute."""
    return KeyedTable(
        table, ALERT_SCHEMA, keys=["symbol", "minute_start"], version=["swing"]
    )


def start_price_alerts(
    spark: SparkSession,
    topic: Topic,
    watchlists: DataFrame,
    table: Table,
    run: StreamRun,
    min_swing: float = 0.005,
    delay_seconds: int = WATERMARK_SECONDS,
) -> StreamingQuery:
    """Upsert an alert for each minute in which a watched symbol's price swing reaches ``min_swing``.

    An alert is written as soon as the threshold is reached and updated as the swing grows. A swing
    never decreases, so alerts never need to be retracted. Watchlists are read when the stream
    starts and joined to the much smaller set of swings rather than to the raw ticks. Read the
    alerts with ``get_alert_table``.
    """
    watched_df = materialize(watched_symbols(watchlists), "watched-symbols")
    ticks_df = filter_keyed_ticks(decode_prices(run.follow(spark, topic))).filter(
        F.col("price") > 0
    )
    swings_df = (
        Windowing(MINUTE, delay=delay_seconds)
        .aggregate(
            ticks_df,
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
        .select(
            "symbol",
            F.col("window_start").alias("minute_start"),
            "low_price",
            "high_price",
        )
        .withColumn("swing", relative_change(F.col("high_price"), F.col("low_price")))
        .filter(F.col("swing") >= min_swing)
    )

    def upsert_alerts(batch_df: DataFrame, commit: Commit) -> None:
        with cached(batch_df) as updates_df:
            # Force full evaluation: state is committed only for partitions that are read, and a
            # join may skip some.
            updates_df.count()
            # There is one row per symbol and minute regardless of tick volume, so the join has no skew.
            get_alert_table(table).upsert(updates_df.join(watched_df, "symbol"), commit)

    return run.to_batches(swings_df, upsert_alerts, "update")
