"""Table abstractions for job input and output: Parquet directories and catalog tables."""

import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickloom.session import configured, writing
from tickloom.sources import files

Schema = StructType | str

# Partition column identifying the micro-batch or job that wrote a row.
COMMIT_COLUMN = "commit"
# Spark's built-in file formats, which do not support transactions.
_FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv")


def new_writer_id() -> str:
    """Generate a unique, time-sortable ID for a stream or job that writes commits."""
    return f"s{time.time_ns() // 1_000_000}{uuid.uuid4().hex[:8]}"


def _to_struct_type(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the columns of ``schema``."""
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in _to_struct_type(schema)
    ]
    return spark.range(1).select(*columns).limit(0)


class Table(ABC):
    """A reference to a table. The caller supplies the schema and partitioning."""

    @property
    def has_transactions(self) -> bool:
        """Whether the format natively supports transactions and row updates, as Iceberg does."""
        return False

    @abstractmethod
    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def folder(self, spark: SparkSession) -> str:
        """Return the storage location of the existing table."""

    @abstractmethod
    def columns(self, spark: SparkSession) -> list[str]:
        """Return the column names, or an empty list if the schema is not yet known."""

    @abstractmethod
    def partition_columns(self, spark: SparkSession) -> list[str]:
        """Return the partition column names, outermost first."""

    @abstractmethod
    def create(self, spark: SparkSession, schema: Schema, *partition_by: str) -> None:
        """Create the table if it does not exist."""

    @abstractmethod
    def replace(self, rows: DataFrame) -> None:
        """Overwrite the data written by the previous call with ``rows``."""

    @abstractmethod
    def replace_partitions(self, rows: DataFrame, *partition_by: str) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""

    @abstractmethod
    def _scan(
        self, spark: SparkSession, schema: Schema, partition_by: str | None
    ) -> DataFrame:
        """Read the table, which must already exist."""

    @abstractmethod
    def _append(self, rows: DataFrame, partition_by: Sequence[str]) -> None:
        """Append rows to the existing table, which is partitioned by ``partition_by``."""

    def partition_values(self, spark: SparkSession, column: str) -> list[str]:
        """Return sorted values of ``column``, or ``[]`` unless it partitions all data at the root."""
        if not self.exists(spark):
            return []
        folder, prefix = self.folder(spark), f"{column}="
        if not files.get_last_matching_name(spark, folder, f"{prefix}*"):
            return []
        names = files.names(spark, folder, "[!_.]*")
        is_fully_partitioned = all(name.startswith(prefix) for name in names)
        return (
            [name.removeprefix(prefix) for name in names]
            if is_fully_partitioned
            else []
        )

    def read(
        self, spark: SparkSession, schema: Schema, partition_by: str | None = None
    ) -> DataFrame:
        """Read the table, or return an empty DataFrame if it is missing. Other errors propagate.

        Pass ``partition_by`` to read the partition column and enable partition pruning.
        """
        if not self.exists(spark):
            return create_empty_df(spark, schema)
        return self._scan(spark, schema, partition_by)

    def read_partition(
        self, spark: SparkSession, schema: Schema, partition_by: str, value: str
    ) -> DataFrame:
        """Read one partition of a table partitioned by a string column."""
        full_schema = StructType(
            [*_to_struct_type(schema), StructField(partition_by, StringType())]
        )
        rows = self.read(spark, full_schema, partition_by)
        return rows.filter(F.col(partition_by) == value).drop(partition_by)

    def write_partition(self, rows: DataFrame, partition_by: str, value: str) -> None:
        """Overwrite one partition of a table partitioned by a string column."""
        self.replace_partitions(
            rows.withColumn(partition_by, F.lit(value)), partition_by
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows, creating the table if needed. Commit-partitioned tables get a new commit."""
        spark = rows.sparkSession
        self.create(spark, rows.schema)
        if files.exists(spark, f"{self.folder(spark)}/_spark_metadata"):
            raise ValueError(
                f"{self} is read through a streaming file sink's log, which would hide rows "
                "appended by a batch job; compact it into another table first"
            )
        partition_by = self.partition_columns(spark)
        if COMMIT_COLUMN in partition_by:
            rows = rows.withColumn(COMMIT_COLUMN, F.lit(new_writer_id()))
        self._append(rows, partition_by)

    def merge(
        self,
        rows: DataFrame,
        partition_by: str,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions present in ``rows`` with ``combine(existing, rows)``.

        Only affected partitions are read. ``rows`` is evaluated more than once, so it should be
        cheap to recompute.
        """
        spark = rows.sparkSession
        affected_partitions = [
            row[0] for row in rows.select(partition_by).distinct().collect()
        ]
        if None in affected_partitions:
            raise ValueError(f"Cannot merge rows whose {partition_by} is null")
        if affected_partitions:
            existing = self.read(spark, rows.schema.toNullable(), partition_by)
            merged = combine(
                existing.filter(F.col(partition_by).isin(affected_partitions)), rows
            )
            self.replace_partitions(
                merged.hint("rebalance", partition_by), partition_by
            )

    def upsert(self, rows: DataFrame, keys: Sequence[str], partition_by: str) -> None:
        """Insert ``rows``, replacing existing rows that match on ``keys``.

        Keys must be non-null and unique in ``rows``, and each must always map to the same partition.
        """

        def merge_by_key(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            return incoming.unionByName(
                existing.join(incoming, list(keys), "left_anti")
            )

        self.merge(rows, partition_by, merge_by_key)


@dataclass(frozen=True)
class FolderTable(Table):
    """A table backed by the Parquet files under ``path``, at any depth. Other files are ignored."""

    path: str

    def exists(self, spark: SparkSession) -> bool:
        return files.exists(spark, self.path)

    def folder(self, spark: SparkSession) -> str:
        return files.get_qualified_path(spark, self.path)

    def columns(self, spark: SparkSession) -> list[str]:
        sample_file = self.exists(spark) and next(
            files.list_parquet_files(spark, self.path), None
        )
        return spark.read.parquet(sample_file.path).columns if sample_file else []

    def partition_columns(self, spark: SparkSession) -> list[str]:
        columns, folder = [], self.path
        while name := files.get_last_matching_name(spark, folder, "[!_.]*=*"):
            columns.append(name.partition("=")[0])
            folder = f"{folder}/{name}"
        return columns

    def create(self, spark: SparkSession, schema: Schema, *partition_by: str) -> None:
        files.make_folder(spark, self.path)

    def read_partition(
        self, spark: SparkSession, schema: Schema, partition_by: str, value: str
    ) -> DataFrame:
        # Read the partition directory directly to avoid listing the other partitions.
        return FolderTable(f"{self.path}/{partition_by}={value}").read(spark, schema)

    def write_partition(self, rows: DataFrame, partition_by: str, value: str) -> None:
        with writing(rows) as writer:
            writer.mode("overwrite").parquet(f"{self.path}/{partition_by}={value}")

    def replace(self, rows: DataFrame) -> None:
        # Overwrite only a library-managed subdirectory, so a mistyped path cannot delete other files.
        self.write_partition(rows, "edition", "current")

    def replace_partitions(self, rows: DataFrame, *partition_by: str) -> None:
        with writing(rows) as writer:
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.path, mode="overwrite", partitionBy=list(partition_by)
            )

    def _scan(
        self, spark: SparkSession, schema: Schema, partition_by: str | None
    ) -> DataFrame:
        return spark.read.schema(schema).parquet(
            self.path,
            pathGlobFilter="*.parquet",
            recursiveFileLookup=partition_by is None,
        )

    def _append(self, rows: DataFrame, partition_by: Sequence[str]) -> None:
        available_partition_columns = list(
            takewhile(rows.columns.__contains__, partition_by)
        )
        with writing(rows) as writer:
            writer.mode("append").parquet(
                self.path, partitionBy=available_partition_columns
            )


@dataclass(frozen=True)
class CatalogTable(Table):
    """A catalog table in any format the session has a connector for, such as ``iceberg``."""

    name: str
    format: str = "parquet"
    location: str | None = None

    @property
    def has_transactions(self) -> bool:
        return self.format.lower() not in _FILE_FORMATS

    def exists(self, spark: SparkSession) -> bool:
        return spark.catalog.tableExists(self.name)

    def folder(self, spark: SparkSession) -> str:
        details = spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": self.name}
        )
        return details.filter(F.col("col_name") == "Location").first()["data_type"]

    def columns(self, spark: SparkSession) -> list[str]:
        return spark.table(self.name).columns if self.exists(spark) else []

    def partition_columns(self, spark: SparkSession) -> list[str]:
        columns = spark.catalog.listColumns(self.name) if self.exists(spark) else []
        return [column.name for column in columns if column.isPartition]

    def partition_values(self, spark: SparkSession, column: str) -> list[str]:
        # Query the catalog, which also tracks partitions stored outside the table location.
        if self.has_transactions or self.partition_columns(spark)[:1] != [column]:
            return []
        partitions = spark.sql("SHOW PARTITIONS IDENTIFIER(:name)", {"name": self.name})
        values = partitions.select(
            F.regexp_extract("partition", "=([^/]*)", 1)
        ).distinct()
        return sorted(value for (value,) in values.collect())

    def create(self, spark: SparkSession, schema: Schema, *partition_by: str) -> None:
        if self.exists(spark):
            return
        writer = create_empty_df(spark, schema).write.format(self.format).mode("ignore")
        if self.location:
            writer = writer.option("path", self.location)
        writer.saveAsTable(self.name, partitionBy=list(partition_by) or None)

    def replace(self, rows: DataFrame) -> None:
        self.create(rows.sparkSession, rows.schema)
        self._insert(rows, overwrite=True)

    def replace_partitions(self, rows: DataFrame, *partition_by: str) -> None:
        spark = rows.sparkSession
        self.create(spark, rows.schema, *partition_by)
        if self.partition_columns(spark) != list(partition_by):
            raise ValueError(
                f"{self.name} is not partitioned by {', '.join(partition_by)}"
            )
        with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
            self._insert(rows, overwrite=True)

    def _scan(
        self, spark: SparkSession, schema: Schema, partition_by: str | None
    ) -> DataFrame:
        # Streams write through separate sessions, so this session's file listing cache may be stale.
        spark.catalog.refreshTable(self.name)
        return spark.table(self.name).to(_to_struct_type(schema))

    def _append(self, rows: DataFrame, partition_by: Sequence[str]) -> None:
        self._insert(rows, overwrite=False)

    def _insert(self, rows: DataFrame, overwrite: bool) -> None:
        aligned_rows = rows.select(*rows.sparkSession.table(self.name).columns)
        with writing(aligned_rows) as writer:
            writer.insertInto(self.name, overwrite)


def open_table(target: str, table_format: str = "parquet") -> Table:
    """The table at a path, which has a slash in it, or else the catalog table of that name."""
    if "/" not in target:
        return CatalogTable(target, table_format)
    if table_format != "parquet":
        raise ValueError(
            f"A folder holds Parquet; give a table name for {table_format}"
        )
    return FolderTable(target)


def require_non_overlapping_tables(spark: SparkSession, *tables: Table) -> None:
    """Raise if any table locations are equal or nested, since a job would read its own output."""
    locations = sorted(
        (
            f"{table.folder(spark)}/"
            if isinstance(table, FolderTable) or table.exists(spark)
            else repr(table)
        )
        for table in tables
    )
    for outer, inner in pairwise(locations):
        if inner.startswith(outer):
            raise ValueError(f"A job's tables must not overlap: {outer} and {inner}")
