"""Streaming ingestion from a topic into tables, with optional validation or deduplication."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.operators.messages import (
    FIELDS,
    decode,
    inspect,
    validate_messages,
    find_uningested_messages,
)
from tickloom.operators.quality import TICK_DEDUP_KEYS, deduplicate_ticks, unseen_ticks
from tickloom.operators.ticks import filter_keyed_ticks
from tickloom.sources import tick_tables
from tickloom.sources.tables import (
    COMMIT_COLUMN,
    CatalogTable,
    Table,
    require_non_overlapping_tables,
)
from tickloom.sources.topics import Topic
from tickloom.streaming.run import Commit, StreamRun, ensure_sink_table
from tickloom.workspace import cached, materialize, scratch_scope

QUARANTINE_SCHEMA = (
    "seq bigint, topic_partition int, logged_at timestamp, key string, payload binary, "
    "reason string"
)
DISTINCT_TICK_SCHEMA = (
    "symbol string, ts timestamp, price double, volume double, source string"
)
INSPECTED_MESSAGE_SCHEMA = "seq bigint, payload_bytes int, json_kind string, member_names string, rendered string"


def _create_tick_writer(
    stream: DataFrame, table: Table, by_day: bool
) -> Callable[[DataFrame, Commit], None]:
    """Create the table if needed and return a function that appends each batch exactly once."""
    spark = stream.sparkSession
    partition_by = tick_tables.resolve_partition_columns(spark, table, by_day)
    ensure_sink_table(
        tick_tables.with_partition_columns(stream, partition_by), table, partition_by
    )
    existing_partition_columns = table.partition_columns(spark)

    def append_as_commit(ticks: DataFrame, commit: Commit) -> None:
        commit.append(
            tick_tables.with_partition_columns(ticks, partition_by), table, partition_by
        )

    def append_uningested(ticks: DataFrame, commit: Commit) -> None:
        with cached(
            tick_tables.with_partition_columns(ticks, partition_by)
        ) as incoming:
            table.append(
                find_uningested_messages(
                    incoming, table.read(incoming.sparkSession, schemas.TICKS)
                )
            )

    # A table created without commit partitions has no partition for a retried batch to overwrite.
    has_fixed_layout = (
        isinstance(table, CatalogTable)
        or tick_tables.DAY_COLUMN in existing_partition_columns
    )
    return (
        append_uningested
        if has_fixed_layout and COMMIT_COLUMN not in existing_partition_columns
        else append_as_commit
    )


def start_ingest(
    spark: SparkSession,
    topic: Topic,
    table: Table,
    run: StreamRun,
    by_day: bool = False,
    keep: Sequence[str] = ("seq",),
) -> StreamingQuery:
    """Append one tick per message to ``table``, including late, duplicate and malformed messages.

    With ``by_day``, a new table is partitioned by tick date, so readers of recent ticks avoid
    listing older files. ``keep`` lists the message columns to store alongside the tick fields.
    """
    ticks = decode(run.follow(spark, topic), keep=keep)
    if not table.has_transactions:
        return run.to_batches(ticks, _create_tick_writer(ticks, table, by_day))
    partition_by = tick_tables.resolve_partition_columns(spark, table, by_day)
    return run.to_table(
        tick_tables.with_partition_columns(ticks, partition_by), table, partition_by
    )


def start_validated_ingest(
    spark: SparkSession,
    topic: Topic,
    table: Table,
    quarantine: Table,
    run: StreamRun,
    by_day: bool = False,
) -> StreamingQuery:
    """Append valid messages to ``table`` as ticks, and invalid ones unchanged to ``quarantine``."""
    require_non_overlapping_tables(spark, table, quarantine)
    messages = validate_messages(run.follow(spark, topic))
    columns = ("seq", *FIELDS, "ts")
    is_invalid = F.col("reason").isNotNull()
    write_ticks = _create_tick_writer(messages.select(*columns), table, by_day)

    def route_batch(batch: DataFrame, commit: Commit) -> None:
        with cached(
            batch.withColumn("payload", F.when(is_invalid, F.col("payload")))
        ) as validated:
            write_ticks(validated.filter(~is_invalid).select(*columns), commit)
            commit.append(validated.filter(is_invalid).drop(*FIELDS, "ts"), quarantine)

    return run.to_batches(messages, route_batch)


def start_deduplicated_ingest(
    spark: SparkSession,
    topic: Topic,
    table: Table,
    run: StreamRun,
    watermark_delay: str = "2 days",
    by_day: bool = False,
) -> StreamingQuery:
    """Append each distinct tick once, keeping the lowest ``seq`` from the first batch containing it.

    Streaming state holds the ticks within ``watermark_delay`` of the latest event time. The watermark
    only bounds state size: older ticks are checked against the target table, so none are lost.

    ``dropDuplicates`` would shuffle all duplicates of a tick to one task. An aggregation combines
    them before the shuffle, and a tick is new if its earliest batch is also its latest.
    """
    ticks = filter_keyed_ticks(decode(run.follow(spark, topic)))
    write_ticks = _create_tick_writer(ticks, table, by_day)
    dedup_state = (
        ticks.withColumn("batch_at", F.current_timestamp())
        .withWatermark("ts", watermark_delay)
        .groupBy(*TICK_DEDUP_KEYS)
        .agg((F.min("batch_at") == F.max("batch_at")).alias("is_new"))
    )

    def write_new_ticks(batch: DataFrame, commit: Commit) -> None:
        session = batch.sparkSession
        is_new = F.col("is_new")
        deduplicated = deduplicate_ticks(batch, F.max(is_new).alias("is_new"))
        with cached(deduplicated), scratch_scope(session):
            new_ticks, late_ticks = deduplicated.filter(is_new), deduplicated.filter(
                is_new.isNull()
            )
            # count() evaluates every partition, which is required for the state store to commit.
            if late_ticks.count():
                unseen = unseen_ticks(
                    late_ticks, table.read(session, schemas.TICKS), keep_own=True
                )
                new_ticks = new_ticks.unionByName(materialize(unseen, "unseen-ticks"))
            write_ticks(new_ticks.select(*ticks.columns), commit)

    return run.to_batches(
        ticks.unionByName(dedup_state, allowMissingColumns=True),
        write_new_ticks,
        "update",
    )


def start_inspection(
    spark: SparkSession, topic: Topic, table: Table | None, run: StreamRun
) -> StreamingQuery:
    """Inspect each message without assuming a schema, writing to ``table`` or else the console."""
    inspected = inspect(run.follow(spark, topic))
    return run.to_table(inspected, table) if table else run.to_console(inspected)
