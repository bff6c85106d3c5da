"""Queries that run the streaming jobs over the topic.

Most start with all messages already available, so no data is late. Queries that exercise
late-data handling replay the topic in 12-hour batches.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import HOUR, floor_time
from tickloom.operators.indicators import indicator_schema
from tickloom.plans.outputs import QueryOutputs
from tickloom.sources import datasets
from tickloom.streaming import late, prices, windows
from tickloom.streaming.replay import Replay

DELIVERY_SECONDS = 12 * HOUR


def _run_streaming_averages(
    spark: SparkSession, data_dir: str, windowing: windows.Windowing
) -> DataFrame:
    outputs = QueryOutputs(spark, "live-averages")
    topic = datasets.topic(data_dir)
    revisions = outputs.table("revisions")
    windows.start_live_averages(
        spark, topic, revisions, outputs.run, windowing
    ).awaitTermination()
    return windows.read_current_averages(spark, revisions)


def stream_window_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest streaming average price per symbol and 30-second tumbling window."""
    return _run_streaming_averages(spark, data_dir, windows.Windowing()).drop("ticks")


def stream_sliding_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the streaming average price over 30-second windows with a 10-second slide."""
    return _run_streaming_averages(spark, data_dir, windows.Windowing(slide=10))


def stream_window_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision of the streaming 30-second average, with late ticks dropped."""
    outputs = QueryOutputs(spark, "changelog")
    revisions = outputs.table("revisions")
    Replay(datasets.messages(spark, data_dir), outputs.topic).by_period(
        DELIVERY_SECONDS,
        lambda: windows.start_live_averages(
            spark, outputs.topic, revisions, outputs.run
        ),
    )
    delivery_start = floor_time("revised_at", DELIVERY_SECONDS).alias("delivery_start")
    return revisions.read(spark, windows.REVISION_SCHEMA).select(
        delivery_start, "window_start", "symbol", "ticks", "avg_price"
    )


def stream_late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks the streaming average drops because the watermark has passed their window."""
    outputs = QueryOutputs(spark, "late-ticks")
    late_table = outputs.table("late")
    report_table = outputs.table("report")
    Replay(datasets.messages(spark, data_dir), outputs.topic).by_period(
        DELIVERY_SECONDS,
        lambda: late.start_late_ticks(
            spark, outputs.topic, late_table, report_table, outputs.run
        ),
    )
    delivery_start = floor_time("logged_at", DELIVERY_SECONDS)
    late_ticks = late_table.read(spark, late.LATE_TICK_SCHEMA)
    return late_ticks.withColumn("delivery_start", delivery_start).drop("logged_at")


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-second averages of the cleaned stream, writing each window once it is final."""
    outputs = QueryOutputs(spark, "final-averages")
    topic = datasets.topic(data_dir)
    table = outputs.table("averages")
    windows.start_final_averages(spark, topic, table, outputs.run).awaitTermination()
    return table.read(spark, windows.AVERAGE_SCHEMA)


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each symbol's ticks into session windows and return the closed sessions."""
    outputs = QueryOutputs(spark, "sessions")
    topic = datasets.topic(data_dir)
    table = outputs.table("sessions")
    windows.start_feed_sessions(spark, topic, table, outputs.run).awaitTermination()
    return table.read(spark, windows.SESSION_SCHEMA)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-minute windows in which a watchlisted coin's price range is at least 0.5%."""
    outputs = QueryOutputs(spark, "alerts")
    topic = datasets.topic(data_dir)
    table = outputs.table("alerts")
    watchlists = datasets.watchlists(spark, data_dir)
    windows.start_price_alerts(
        spark, topic, watchlists, table, outputs.run
    ).awaitTermination()
    return windows.get_alert_table(table).read(spark)


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest price per symbol from the topic."""
    outputs = QueryOutputs(spark, "current-prices")
    topic = datasets.topic(data_dir)
    table = outputs.table("prices")
    prices.start_current_prices(spark, topic, table, outputs.run).awaitTermination()
    return prices.get_price_table(table).read(spark)


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average and volatility incrementally as ticks arrive."""
    outputs = QueryOutputs(spark, "live-indicators")
    table = outputs.table("indicators")
    Replay(datasets.messages(spark, data_dir), outputs.topic).by_period(
        DELIVERY_SECONDS,
        lambda: prices.start_indicators(spark, outputs.topic, table, outputs.run),
    )
    return table.read(spark, indicator_schema())
