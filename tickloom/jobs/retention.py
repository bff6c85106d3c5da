"""Retention: remove expired ticks from the tick table and archive them as hourly summaries.

No file is modified or deleted. For each partition with expired ticks, the retained ticks are
written to a new directory and the partition location is updated in the catalog. The update is
atomic, so readers never see a partial partition. Partitions without expired ticks are not
rewritten. Obsolete directories are returned for their owner to delete once no query reads them.

Every summary records its source directory. If a job is interrupted before a location is updated,
the next run summarizes that directory again, and only its latest summary is used.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import HOUR, floor_time, timestamp_literal
from tickloom.functions.numbers import finite
from tickloom.operators.joins import lookup
from tickloom.session import writing
from tickloom.sources import files
from tickloom.sources.tables import (
    CatalogTable,
    Table,
    new_writer_id,
    require_non_overlapping_tables,
)

_SUMMARIES_SCHEMA = (
    "folder string, symbol string, hour_start timestamp, ticks bigint, priced_ticks bigint, "
    "avg_price double, min_price double, max_price double, run string, cutoff bigint"
)
# Retained ticks are written to directories alongside the table's original location.
_RETAINED_DIR = ".kept/"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def summarize_by_hour(ticks: DataFrame, *group_columns: str) -> DataFrame:
    """Compute the tick count and the count, mean, min and max of finite prices per symbol and UTC hour.

    A null symbol or timestamp forms its own group, and ticks are not deduplicated.
    """
    price = finite(F.col("price"))
    return ticks.groupBy(
        *group_columns, "symbol", floor_time("ts", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("ticks"),
        F.count(price).alias("priced_ticks"),
        F.avg(price).alias("avg_price"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )


@dataclass(frozen=True)
class TickArchive:
    """Hourly summaries of the ticks expired from one table. ``summaries`` is append-only."""

    summaries: Table

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the ``summarize_by_hour`` result for all expired ticks, combined across runs."""
        summaries = self.summaries.read(spark, _SUMMARIES_SCHEMA)
        priced_ticks = F.col("priced_ticks")
        latest_runs = summaries.groupBy("folder").agg(F.max("run").alias("run"))
        return (
            lookup(summaries, latest_runs, ["folder", "run"], "left_semi")
            .groupBy("symbol", "hour_start")
            .agg(
                F.sum("ticks").alias("ticks"),
                F.sum(priced_ticks).alias("priced_ticks"),
                F.try_divide(
                    F.sum(F.col("avg_price") * priced_ticks), F.sum(priced_ticks)
                ).alias("avg_price"),
                F.min("min_price").alias("min_price"),
                F.max("max_price").alias("max_price"),
            )
        )

    def expire(self, spark: SparkSession, table: Table, cutoff: datetime) -> list[str]:
        """Archive the ticks before ``cutoff`` and delete them from a catalog table of plain files.

        Ticks without a time stay, and a cutoff without a zone is UTC. Nothing else may write to
        the table meanwhile. A run that was stopped is finished with its own cutoff, if that is the
        later one. Returns the folders that the table no longer uses.
        """
        if not isinstance(table, CatalogTable) or table.has_transactions:
            raise ValueError(
                f"Ticks expire only from a catalog table of plain files, not {table}"
            )
        require_non_overlapping_tables(spark, table, self.summaries)
        spark.catalog.refreshTable(table.name)
        source_dir = F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
        ticks = spark.table(table.name).withColumn("folder", source_dir)
        cutoff_micros = self._limit(ticks, cutoff)
        is_expired = F.col("ts") < timestamp_literal(cutoff_micros)
        partitions = _list_partitions(
            ticks.filter(is_expired), table.partition_columns(spark)
        )
        if not partitions:
            return []

        run_id = new_writer_id()
        obsolete_dirs = [partition.folder for partition in partitions]
        summaries = summarize_by_hour(ticks.filter(is_expired), "folder")
        run_metadata = {
            "run": F.lit(run_id),
            "cutoff": F.lit(cutoff_micros).cast("bigint"),
        }
        self.summaries.append(summaries.withColumns(run_metadata))
        is_retained = ~is_expired | F.col("ts").isNull()
        _replace_partitions(
            table,
            ticks.filter(F.col("folder").isin(obsolete_dirs) & is_retained),
            partitions,
            run_id,
        )
        return sorted(obsolete_dirs)

    def _limit(self, ticks: DataFrame, cutoff: datetime) -> int:
        """Return the cutoff in epoch microseconds, or a later one archived for a directory still in use."""
        aware_cutoff = cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=timezone.utc)
        cutoff_micros = (aware_cutoff - _EPOCH) // timedelta(microseconds=1)
        later_summaries = self.summaries.read(
            ticks.sparkSession, _SUMMARIES_SCHEMA
        ).filter(F.col("cutoff") > cutoff_micros)
        if later_summaries.isEmpty():
            return cutoff_micros
        interrupted = lookup(
            later_summaries, ticks.select("folder").distinct(), ["folder"], "left_semi"
        )
        return interrupted.agg(
            F.coalesce(F.max("cutoff"), F.lit(cutoff_micros))
        ).first()[0]


def _replacement_folder_name() -> Column:
    """Derive the replacement directory name by hashing a tick's current directory."""
    return F.md5("folder").alias("part")


def _list_partitions(ticks: DataFrame, partition_keys: list[str]) -> list[Row]:
    """Return ``(folder, part, *partition_keys)`` for each catalog partition containing the ticks."""
    values = [
        F.coalesce(F.col(key).cast("string"), F.lit(_NULL_PARTITION))
        for key in partition_keys
    ]
    return (
        ticks.select("folder", *partition_keys)
        .distinct()
        .select("folder", _replacement_folder_name(), *values)
        .collect()
    )


def _replace_partitions(
    table: CatalogTable, retained: DataFrame, partitions: list[Row], run_id: str
) -> None:
    """Replace the partitions' data with ``retained``. An unpartitioned table counts as one partition."""
    spark = retained.sparkSession
    partition_keys = table.partition_columns(spark)
    root = f"{table.folder(spark).rsplit(_RETAINED_DIR, 1)[0]}{_RETAINED_DIR}{run_id}"
    with writing(
        retained.select("*", _replacement_folder_name()).drop("folder", *partition_keys)
    ) as writer:
        writer.save(root, table.format, partitionBy="part")
    partition_spec = (
        f"PARTITION ({', '.join(f'`{key}` = ?' for key in partition_keys)})"
        if partition_keys
        else ""
    )
    for _, dir_name, *values in partitions:
        # Keep empty partitions registered. Otherwise a late tick would restore the old location.
        location = f"{root}/part={dir_name}"
        files.make_folder(spark, location)
        statement = f"ALTER TABLE IDENTIFIER(?) {partition_spec} SET LOCATION ?"
        spark.sql(statement, [table.name, *values, location])
