"""Helpers for unpartitioned, day-partitioned and externally written tick tables."""

import time
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    timestamp_literal,
    utc_date,
)
from tickloom.sources.tables import COMMIT_COLUMN, Table

DAY_COLUMN = "tick_day"


class TickTableSchemaError(ValueError):
    """Raised when a tick table is missing a required column."""


def read(spark: SparkSession, table: Table) -> DataFrame:
    """Read a tick table in place, returning an empty DataFrame if it is missing or empty.

    External tables may use ``timestamp`` instead of ``ts`` and omit ``seq``, which is then null.
    """
    columns = table.columns(spark)
    if not columns or "ts" in columns:
        return table.read(spark, schemas.TICKS)
    if "timestamp" not in columns:
        raise TickTableSchemaError(
            f"{table} has no time column; `adopt` can derive one from event_time"
        )
    ticks = table.read(spark, schemas.EXTERNAL_TICKS).withColumnRenamed(
        "timestamp", "ts"
    )
    return ticks.select(F.lit(None).cast("bigint").alias("seq"), "*")


def require_seq_column(spark: SparkSession, table: Table) -> None:
    """Raise if a table's existing schema lacks ``seq`` or ``ts``, needed to write or order ticks."""
    columns = table.columns(spark)
    if columns and not {"seq", "ts"} <= set(columns):
        raise TickTableSchemaError(
            f"{table} has no seq or no ts; make a tick table of it with `adopt`"
        )


def resolve_partition_columns(
    spark: SparkSession, table: Table, by_day: bool = False
) -> list[str]:
    """Return the partition columns for appending ticks, raising if the table is incompatible.

    Ticks are partitioned by day if the table already is, or if it is new and ``by_day`` is set.
    """
    existing_partition_columns = table.partition_columns(spark)
    if COMMIT_COLUMN not in existing_partition_columns:
        require_seq_column(spark, table)
    if DAY_COLUMN in existing_partition_columns:
        return [DAY_COLUMN]
    if by_day and table.columns(spark):
        raise TickTableSchemaError(
            f"{table} is not partitioned by day; `compact` it into one that is"
        )
    return [DAY_COLUMN] if by_day else []


def with_partition_columns(ticks: DataFrame, partition_by: list[str]) -> DataFrame:
    """Add the partition columns returned by ``resolve_partition_columns``."""
    return ticks.withColumn(DAY_COLUMN, utc_date("ts")) if partition_by else ticks


def iter_expanding_lookbacks(spark: SparkSession, table: Table) -> Iterator[DataFrame]:
    """Yield ticks over expanding lookback windows, ending with the full table.

    For day-partitioned tables, files in older partitions are not listed until needed.
    Otherwise, the first window is the last hour, so file statistics can be used to skip older data.
    """
    days = [
        day for day in table.partition_values(spark, DAY_COLUMN) if day[:1].isdigit()
    ]
    num_days = 1
    while num_days < len(days):
        partitions = (
            table.read_partition(spark, schemas.TICKS, DAY_COLUMN, day)
            for day in days[-num_days:]
        )
        yield reduce(lambda acc, df: acc.union(df), partitions)
        num_days *= 2
    ticks = read(spark, table)
    if not days:
        yield ticks.filter(
            F.col("ts")
            >= timestamp_literal(int(time.time() - HOUR) * MICROS_PER_SECOND)
        )
    yield ticks
