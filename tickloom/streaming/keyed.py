"""Keyed tables for streaming upserts, with write cost proportional to each batch's changes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.sources.tables import Table
from tickloom.streaming.run import Commit

_PART_COLUMN = "part"


@dataclass(frozen=True)
class KeyedTable:
    """A table that exposes the row with the highest ``version`` for each value of ``keys``.

    Late rows and retried batches cannot revert a key to an older version. Transactional formats
    apply each batch with ``MERGE``. Plain files cannot be updated in place, so they use
    merge-on-read: each batch writes only its own rows, and ``read`` selects the latest per key.
    With ``compact_every``, batches rotate through that many partitions, which are compacted into a
    base partition before reuse, so the table does not grow with the number of batches.
    """

    table: Table
    schema: str
    keys: Sequence[str]
    version: Sequence[str]
    compact_every: int | None = None

    def current(self, rows: DataFrame) -> DataFrame:
        """Return the row with the highest version for each key."""
        value_columns = [
            name for name in rows.columns if name not in (*self.keys, *self.version)
        ]
        latest = rows.groupBy(*self.keys).agg(
            F.max(F.struct(*self.version, *value_columns)).alias("row")
        )
        return latest.select(*self.keys, "row.*").select(*rows.columns)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the latest row for each key."""
        rows = self.table.read(spark, self.schema)
        return rows if self.table.has_transactions else self.current(rows)

    def upsert(self, rows: DataFrame, commit: Commit) -> None:
        """Upsert a batch of ``rows``, which must be unique by key."""
        if self.table.has_transactions:
            self._merge(rows)
        elif self.compact_every is None:
            commit.append(rows, self.table)
        else:
            cycle, slot = divmod(commit.batch_id, self.compact_every)
            # A new checkpoint starts at batch 0, so compaction preserves a previous stream's changes.
            if slot == 0 and self.table.exists(rows.sparkSession):
                base = self.read(rows.sparkSession).withColumn(
                    _PART_COLUMN, F.lit(f"base-{cycle % 2}")
                )
                self.table.replace_partitions(base, _PART_COLUMN)
            self.table.write_partition(rows, _PART_COLUMN, f"changes-{slot}")

    def _merge(self, rows: DataFrame) -> None:
        table_name = self.table.name
        self.table.create(rows.sparkSession, self.schema)

        def build_struct_sql(qualifier: str, columns: Sequence[str]) -> str:
            return f"struct({', '.join(f'{qualifier}.{column}' for column in columns)})"

        merge_condition = " AND ".join(
            f"incoming.{key} = {table_name}.{key}" for key in self.keys
        )
        is_newer = f"{build_struct_sql('incoming', self.version)} > {build_struct_sql(table_name, self.version)}"
        writer = rows.alias("incoming").mergeInto(table_name, F.expr(merge_condition))
        writer.whenMatched(
            F.expr(is_newer)
        ).updateAll().whenNotMatched().insertAll().merge()
