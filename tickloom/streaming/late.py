"""Capture late ticks dropped by the streaming average. Spark reports their count but not the rows."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.defaults import WATERMARK_SECONDS, WINDOW_SECONDS
from tickloom.functions.clock import floor_time, timestamp_literal, shift_time
from tickloom.operators.messages import decode_prices
from tickloom.sources.tables import COMMIT_COLUMN, Table, require_non_overlapping_tables
from tickloom.sources.topics import Topic
from tickloom.streaming.run import Commit, StreamRun
from tickloom.workspace import cached

LATE_TICK_SCHEMA = (
    "seq bigint, symbol string, price double, ts timestamp, window_end timestamp, "
    "logged_at timestamp"
)
LATENESS_REPORT_SCHEMA = (
    "arrived_by timestamp, messages bigint, late_ticks bigint, newest_ts timestamp, "
    f"{COMMIT_COLUMN} string"
)

log = logging.getLogger(__name__)


class _LateTickDetector:
    """Tracks the watermark across batches and recovers it from the report table on restart."""

    def __init__(self, late_table: Table, report: Table, delay_seconds: int) -> None:
        self.late = late_table
        self.report = report
        self.delay_seconds = delay_seconds
        self.newest_micros: int | None = None

    def __call__(self, batch: DataFrame, commit: Commit) -> None:
        spark = batch.sparkSession
        if self.newest_micros is None and commit.batch_id > 0:
            self.newest_micros = self._recover(spark, commit)
        max_event_time = timestamp_literal(self.newest_micros)
        is_late = F.col("window_end") <= shift_time(max_event_time, -self.delay_seconds)
        with cached(batch) as ticks:
            metrics = ticks.agg(
                F.max("logged_at").alias("arrived_by"),
                F.count("*").alias("messages"),
                F.count_if(is_late).alias("late_ticks"),
                F.greatest(F.max("ts"), max_event_time).alias("newest_ts"),
            ).toArrow()
            late_count = metrics["late_ticks"][0].as_py()
            if late_count:
                commit.append(ticks.filter(is_late), self.late)
        commit.append(spark.createDataFrame(metrics), self.report)
        log.info("Batch %d had %d late ticks", commit.batch_id, late_count)
        self.newest_micros = metrics["newest_ts"][0].value

    def _recover(self, spark: SparkSession, commit: Commit) -> int | None:
        commit_label = F.col(COMMIT_COLUMN)
        previous_metrics = self.report.read(
            spark, LATENESS_REPORT_SCHEMA, COMMIT_COLUMN
        ).filter(
            commit_label.startswith(commit.stream_id) & (commit_label < commit.label)
        )
        return previous_metrics.agg(F.unix_micros(F.max("newest_ts"))).first()[0]


def start_late_ticks(
    spark: SparkSession,
    topic: Topic,
    late_table: Table,
    report: Table,
    run: StreamRun,
    window_seconds: int = WINDOW_SECONDS,
    delay_seconds: int = WATERMARK_SECONDS,
) -> StreamingQuery:
    """Append ticks for closed windows to ``late_table``, and per-batch metrics to ``report``."""
    require_non_overlapping_tables(spark, late_table, report)
    window_end = shift_time(floor_time("ts", window_seconds), window_seconds)
    ticks = decode_prices(run.follow(spark, topic), keep=["seq", "logged_at"])
    detector = _LateTickDetector(late_table, report, delay_seconds)
    return run.to_batches(ticks.withColumn("window_end", window_end), detector)
