"""Ad hoc SQL queries and summary statistics for the stored tick table."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.clock import utc_date
from tickloom.sources import tick_tables
from tickloom.sources.tables import FolderTable, Table

LATEST_TICKS_SQL = """
SELECT seq,
       row_number() OVER (ORDER BY ts DESC NULLS LAST, seq DESC) AS recency,
       event_time, symbol, price, volume, source, ts
FROM (SELECT * FROM ticks ORDER BY ts DESC NULLS LAST, seq DESC LIMIT :row_limit)
"""


def run_sql(
    spark: SparkSession,
    table: Table,
    statement: str,
    parameters: Mapping[str, Any] | Sequence[Any] | None = None,
    view: str = "ticks",
) -> DataFrame:
    """Register the tick table as the temporary view ``view`` and run a Spark SQL statement.

    ``parameters`` are bound to ``:name`` or ``?`` markers. A missing table is treated as empty;
    other errors, such as invalid SQL, propagate. The view stays registered for later statements.
    """
    tick_tables.read(spark, table).createOrReplaceTempView(view)
    return spark.sql(statement, parameters)


def compute_row_counts(ticks: DataFrame) -> DataFrame:
    """Return one row of counts for detecting messages lost or duplicated during ingestion."""
    return ticks.agg(
        F.count("*").alias("table_rows"),
        F.count_distinct("seq").alias("distinct_seq"),
        F.count("price").alias("priced_rows"),
        F.count("ts").alias("timed_rows"),
    )


def summarize_ticks(ticks: DataFrame) -> DataFrame:
    """Return tick and symbol counts, the ``seq`` range and the latest ``ts`` per day and source."""
    return ticks.groupBy(utc_date("ts").alias("tick_day"), "source").agg(
        F.count("*").alias("ticks"),
        F.count_distinct("symbol").alias("symbols"),
        F.min("seq").alias("min_seq"),
        F.max("seq").alias("max_seq"),
        F.max("ts").alias("last_ts"),
    )


def summarize_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize all Parquet files under ``folder``, reading recursively without a catalog."""
    return summarize_ticks(FolderTable(folder).read(spark, schemas.TICKS))
