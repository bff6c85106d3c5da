"""Queries that stream the topic into new tables."""

from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.clock import HOUR, MICROS_PER_SECOND
from tickloom.operators.lake import compute_row_counts
from tickloom.plans.outputs import QueryOutputs
from tickloom.sources import datasets
from tickloom.sources.topics import LATEST
from tickloom.streaming import ingest
from tickloom.streaming.replay import Replay


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole topic into a new tick table, one row per message."""
    outputs = QueryOutputs(spark, "ingest")
    table = outputs.table("ticks")
    ingest.start_ingest(
        spark, datasets.topic(data_dir), table, outputs.run
    ).awaitTermination()
    return table.read(spark, schemas.TICKS)


def stream_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate ingest restarts and report the table's row counts after each of three runs.

    The first run ingests messages from before the last day, the second has no new messages, and
    the third ingests the last day's messages.
    """
    outputs = QueryOutputs(spark, "restart")
    table = outputs.table("ticks")
    replay = Replay(datasets.messages(spark, data_dir), outputs.topic)
    midnight = replay.last_day_start()
    time_range_by_run = {1: (None, midnight), 3: (midnight, None)}
    reports, rows_before = [], 0
    for run_no in (1, 2, 3):
        if run_no in time_range_by_run:
            replay.deliver(*time_range_by_run[run_no])
        ingest.start_ingest(spark, replay.topic, table, outputs.run).awaitTermination()
        counts = compute_row_counts(table.read(spark, schemas.TICKS)).first().asDict()
        rows_added = counts["table_rows"] - rows_before
        reports.append({"run_no": run_no, "rows_added": rows_added, **counts})
        rows_before += rows_added
    report_df = spark.createDataFrame(pa.Table.from_pylist(reports))
    return report_df.withColumn("run_no", F.col("run_no").cast("int"))


def stream_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an ingest that starts at the latest offsets, stops and resumes from its checkpoint.

    The query starts at midnight of the last day, runs until noon, and restarts after the remaining
    messages have arrived. The resulting table contains exactly that day's messages.
    """
    outputs = QueryOutputs(spark, "from-latest")
    table = outputs.table("ticks")
    replay = Replay(datasets.messages(spark, data_dir), outputs.topic)
    midnight = replay.last_day_start()
    noon = midnight + 12 * HOUR * MICROS_PER_SECOND
    config = replace(outputs.run, start=LATEST)

    replay.deliver(until=midnight)
    query = ingest.start_ingest(
        spark, replay.topic, table, replace(config, trigger="0 seconds")
    )
    try:
        replay.deliver(since=midnight, until=noon)
        query.processAllAvailable()
    finally:
        query.stop()
    replay.deliver(since=noon)
    ingest.start_ingest(spark, replay.topic, table, config).awaitTermination()
    return table.read(spark, schemas.TICKS).select("seq", "symbol", "price", "ts")


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic with validation and return quarantined messages with rejection reasons."""
    outputs = QueryOutputs(spark, "screened-ingest")
    quarantine = outputs.table("quarantine")
    ingest.start_validated_ingest(
        spark, datasets.topic(data_dir), outputs.table("ticks"), quarantine, outputs.run
    ).awaitTermination()
    return quarantine.read(spark, ingest.QUARANTINE_SCHEMA).select(
        "seq",
        "topic_partition",
        "logged_at",
        F.length("payload").alias("payload_bytes"),
        "reason",
    )


def stream_dedupe_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic with deduplication so each tick is stored only once."""
    outputs = QueryOutputs(spark, "distinct-ingest")
    topic = datasets.topic(data_dir)
    table = outputs.table("ticks")
    ingest.start_deduplicated_ingest(
        spark, topic, table, outputs.run
    ).awaitTermination()
    return table.read(spark, ingest.DISTINCT_TICK_SCHEMA)
