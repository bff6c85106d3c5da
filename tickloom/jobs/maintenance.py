"""Tick table maintenance: cleaning, backfill, compaction and migration. Every job is safe to rerun."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.clock import parse_iso, utc_date
from tickloom.operators.messages import PAYLOAD_SCHEMA, decode, find_uningested_messages
from tickloom.operators.quality import deduplicate_ticks, unseen_ticks, with_verdict
from tickloom.operators.ticks import filter_keyed_ticks
from tickloom.session import configured, get_parallelism
from tickloom.sources import tick_tables
from tickloom.sources.lakehouse import Lakehouse
from tickloom.sources.tables import (
    CatalogTable,
    FolderTable,
    Table,
    create_empty_df,
    require_non_overlapping_tables,
)
from tickloom.sources.topics import read_parquet_stream
from tickloom.streaming.run import StreamRun, ensure_sink_table
from tickloom.workspace import cached, materialize

REJECTED_TICKS_SCHEMA = f"{schemas.TICKS}, verdict string"
MERGED_TICKS_SCHEMA = f"{schemas.TICKS}, inserted boolean"
DAILY_TICKS_SCHEMA = f"{schemas.TICKS}, tick_day date"

# About 128 MB of Parquet.
ROWS_PER_FILE = 5_000_000
# Range partition boundaries are estimated. Aim below the row limit to avoid small overflow files.
_FILE_FILL_RATIO = 0.8


def clean_table(
    spark: SparkSession, source: Table, target: Table, quarantine: Table
) -> None:
    """Write valid ticks to ``target`` and invalid ticks to ``quarantine``, overwriting both."""
    require_non_overlapping_tables(spark, source, target, quarantine)
    is_valid = F.col("verdict") == "ok"
    with cached(with_verdict(source.read(spark, schemas.TICKS))) as validated:
        target.replace(validated.filter(is_valid).drop("verdict"))
        quarantine.replace(validated.filter(~is_valid))


def merge_messages(messages: DataFrame, table: Table, distinct: bool = False) -> None:
    """Backfill messages whose ``seq`` is missing from the table, e.g. after a lost checkpoint.

    Existing rows are never modified, so a rerun completes an interrupted run. New rows have
    ``inserted`` set, which is ignored by tables without that column. Set ``distinct`` if the
    table is written by a deduplicating ingest, to drop the same rows that ingest would drop.
    """
    spark = messages.sparkSession
    partition_columns = tick_tables.resolve_partition_columns(spark, table)
    existing = table.read(spark, schemas.TICKS)
    missing = decode(find_uningested_messages(messages, existing))
    if distinct:
        missing = unseen_ticks(
            materialize(
                deduplicate_ticks(filter_keyed_ticks(missing)), "missing-ticks"
            ),
            existing,
        )
    table.append(
        tick_tables.with_partition_columns(missing, partition_columns).withColumn(
            "inserted", F.lit(True)
        )
    )


def migrate_table(spark: SparkSession, source: Table, target: Table) -> None:
    """Migrate a table that has only the five message fields to the tick schema.

    ``seq`` is assigned in file order. The values are negative, so they never collide with those
    of messages that are ingested later.
    """
    require_non_overlapping_tables(spark, source, target)
    seq = F.monotonically_increasing_id() - (1 << 62)
    ts = parse_iso(F.col("event_time"))
    target.replace(
        source.read(spark, PAYLOAD_SCHEMA).select(seq.alias("seq"), "*", ts.alias("ts"))
    )


def compact_by_day(
    spark: SparkSession,
    source: Table,
    target: Table,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Compact the ticks into a few large files, partitioned by day and sorted by time.

    Rows are range-partitioned by timestamp rather than by day, so a skewed day is written by many
    tasks. Raises ``RuntimeError`` if the source and target row counts differ after the write.
    """
    require_non_overlapping_tables(spark, source, target)
    ticks = source.read(spark, schemas.TICKS)
    source_count = ticks.count()
    num_partitions = max(
        math.ceil(source_count / (rows_per_file * _FILE_FILL_RATIO)),
        get_parallelism(spark),
    )
    sorted_ticks = (
        ticks.repartitionByRange(num_partitions, "ts", "seq")
        .withColumn("tick_day", utc_date("ts"))
        .sortWithinPartitions("tick_day", "ts", "seq")
    )
    with configured(spark, {"spark.sql.files.maxRecordsPerFile": rows_per_file}):
        target.replace_partitions(sorted_ticks, "tick_day")
    target_count = target.read(spark, schemas.TICKS).count()
    if target_count != source_count:
        raise RuntimeError(
            f"{target} holds {target_count} rows, but {source} holds {source_count}"
        )


def load_into_lakehouse(
    spark: SparkSession,
    source: FolderTable,
    lakehouse: Lakehouse,
    table_name: str = "price_ticks",
) -> CatalogTable:
    """Copy ticks from a directory into the lakehouse table ``table_name``, creating it if needed.

    The checkpoint is also stored in the warehouse, so a rerun copies only new files.
    """
    table = lakehouse.table(table_name)
    ensure_sink_table(create_empty_df(spark, schemas.TICKS), table)
    if source.exists(spark):
        run = StreamRun.catch_up(lakehouse.checkpoint(f"load-{table_name}"))
        run.to_table(
            read_parquet_stream(spark, source.path, schemas.TICKS), table
        ).awaitTermination()
    return table


def build_partition_report(spark: SparkSession, table: Table) -> DataFrame:
    """Return tick statistics and the file count for each day partition of a compacted table."""
    ticks = table.read(spark, DAILY_TICKS_SCHEMA, "tick_day")
    # Multiple distinct counts in one aggregation would expand every row once per count.
    file_stats = ticks.groupBy(
        "tick_day", "symbol", F.input_file_name().alias("file")
    ).agg(
        F.count("*").alias("ticks"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    seq_counts = ticks.groupBy("tick_day").agg(
        F.count_distinct("seq").alias("distinct_seq")
    )
    return (
        file_stats.unionByName(seq_counts, allowMissingColumns=True)
        .groupBy("tick_day")
        .agg(
            F.sum("ticks").alias("ticks"),
            F.max("distinct_seq").alias("distinct_seq"),
            F.count_distinct("symbol").alias("symbols"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.count_distinct("file").alias("data_files"),
        )
    )
