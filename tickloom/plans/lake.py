"""Queries that inspect or maintain the stored tick table."""

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.defaults import RECENT_TICKS
from tickloom.jobs import maintenance
from tickloom.jobs.derived_tables import IndicatorTable, WindowTable
from tickloom.jobs.retention import TickArchive, summarize_by_hour
from tickloom.operators import lake
from tickloom.operators.messages import decode_prices, find_uningested_messages
from tickloom.plans.outputs import QueryOutputs
from tickloom.sources import datasets
from tickloom.sources.lakehouse import Lakehouse
from tickloom.sources.tables import CatalogTable
from tickloom.workspace import make_unique_path

RETENTION_CUTOFF = datetime(2025, 2, 28, tzinfo=timezone.utc)


def lake_sql_recent_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 200 stored rows, unfiltered, through the SQL entry point."""
    table = datasets.get_tick_table(data_dir)
    return lake.run_sql(
        spark, table, lake.LATEST_TICKS_SQL, {"row_limit": RECENT_TICKS}
    )


def object_store_catalog(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Load the ticks into a lakehouse catalog table and summarize it by day.

    If ``lakehouse`` is omitted, use Parquet tables in the shared directory.
    """
    lakehouse = lakehouse or Lakehouse(
        make_unique_path(spark, "warehouse"), f"lake_{uuid.uuid4().hex[:12]}", "parquet"
    )
    table = maintenance.load_into_lakehouse(
        spark, datasets.get_tick_table(data_dir), lakehouse
    )
    return lake.summarize_ticks(table.read(spark, schemas.TICKS))


def clean_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split stored ticks into clean and quarantine tables and return their validation results."""
    outputs = QueryOutputs(spark, "clean")
    clean_table = outputs.table("clean")
    quarantine = outputs.table("quarantine")
    maintenance.clean_table(
        spark, datasets.get_tick_table(data_dir), clean_table, quarantine
    )
    return (
        clean_table.read(spark, schemas.TICKS)
        .withColumn("verdict", F.lit("ok"))
        .unionByName(quarantine.read(spark, maintenance.REJECTED_TICKS_SCHEMA))
        .select("seq", "symbol", "ts", "price", "volume", "verdict")
    )


def merge_topic_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the tick table by merging in missing topic messages."""
    table = QueryOutputs(spark, "backfill").table("ticks")
    table.append(datasets.ticks(spark, data_dir))
    maintenance.merge_messages(datasets.messages(spark, data_dir), table)
    return table.read(spark, maintenance.MERGED_TICKS_SCHEMA).fillna(
        {"inserted": False}
    )


def compact_lake_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored ticks into a table partitioned by day and return partition statistics."""
    compacted_table = QueryOutputs(spark, "compact").table("ticks")
    maintenance.compact_by_day(
        spark, datasets.get_tick_table(data_dir), compacted_table
    )
    return maintenance.build_partition_report(spark, compacted_table)


def expire_old_ticks(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Archive expired ticks from a copy of the tick table and summarize both tiers by hour."""
    outputs = QueryOutputs(spark, "retention")
    table = CatalogTable(
        f"ticks_{uuid.uuid4().hex[:12]}", location=outputs.table("ticks").path
    )
    table.append(datasets.ticks(spark, data_dir))
    archive = TickArchive(outputs.table("archive"))
    archive.expire(spark, table, cutoff)
    archived_df = archive.read(spark).select(F.lit("archived").alias("tier"), "*")
    retained_df = summarize_by_hour(table.read(spark, schemas.TICKS))
    return archived_df.unionByName(retained_df.withColumn("tier", F.lit("kept")))


def _load_new_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    stored_ticks = datasets.ticks(spark, data_dir)
    return decode_prices(
        find_uningested_messages(datasets.messages(spark, data_dir), stored_ticks)
    )


def refresh_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an indicator table from stored ticks, then update it with new ticks from the topic."""
    outputs = QueryOutputs(spark, "indicators")
    indicator_table = IndicatorTable(
        outputs.table("indicators"), outputs.table("day-ends")
    )
    indicator_table.build(datasets.ticks(spark, data_dir))
    indicator_table.add(_load_new_ticks(spark, data_dir))
    return indicator_table.read(spark)


def upsert_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 30-second average table, upsert windows with new ticks and return changed rows."""
    outputs = QueryOutputs(spark, "window-table")
    window_table = WindowTable(outputs.table("averages"), outputs.table("ledger"))
    window_table.build(datasets.ticks(spark, data_dir))
    window_table.add(_load_new_ticks(spark, data_dir))
    return window_table.read(spark).filter(F.col("new_ticks") > 0)
