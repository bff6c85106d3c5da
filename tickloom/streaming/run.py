"""Streaming query configuration (checkpoint, trigger, starting position) and output sinks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.console import print_rows
from tickloom.defaults import COMMIT_INTERVAL
from tickloom.session import JOB_CONFIG, with_default_config, is_local, get_parallelism
from tickloom.sources import files
from tickloom.sources.tables import COMMIT_COLUMN, Table, new_writer_id
from tickloom.sources.topics import EARLIEST, LATEST, Topic
from tickloom.workspace import cached

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"


@dataclass(frozen=True)
class Commit:
    """Identifies one micro-batch of a stream. A retried batch has the same commit."""

    stream_id: str
    batch_id: int

    @property
    def label(self) -> str:
        """A label that sorts in commit order, even after the stream is recreated."""
        return f"{self.stream_id}-{self.batch_id:012d}"

    def append(
        self, df: DataFrame, table: Table, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows exactly once by writing per-commit partitions that a retry overwrites."""
        if partition_by:
            labelled_df = df.withColumn(COMMIT_COLUMN, F.lit(self.label))
            table.replace_partitions(labelled_df, *partition_by, COMMIT_COLUMN)
        else:
            table.write_partition(df, COMMIT_COLUMN, self.label)

    def read(self, spark: SparkSession, table: Table, schema: str) -> DataFrame:
        """Read the rows that this batch appended to ``table``."""
        return table.read_partition(spark, schema, COMMIT_COLUMN, self.label)


def ensure_sink_table(
    df: DataFrame, table: Table, partition_by: Sequence[str] = ()
) -> None:
    """Create a streaming sink table for the schema of ``df`` if it does not exist."""
    if not table.has_transactions:
        df = df.withColumn(COMMIT_COLUMN, F.lit(""))
        partition_by = [*partition_by, COMMIT_COLUMN]
    table.create(df.sparkSession, df.schema, *partition_by)


@dataclass(frozen=True)
class StreamRun:
    """Configuration for a streaming query.

    ``trigger`` is the micro-batch interval; with None the query processes all available data and
    stops. ``start`` is ``latest`` or ``earliest``, and applies only to a new checkpoint.
    """

    checkpoint: str
    trigger: str | None = COMMIT_INTERVAL
    start: str = LATEST

    def __post_init__(self) -> None:
        if self.start not in (EARLIEST, LATEST):
            raise ValueError(
                f"A stream starts at {EARLIEST} or {LATEST}, not at {self.start}"
            )

    @classmethod
    def catch_up(cls, checkpoint: str) -> "StreamRun":
        """Create a run that processes all data not yet checkpointed, then stops."""
        return cls(checkpoint, trigger=None, start=EARLIEST)

    def follow(self, spark: SparkSession, topic: Topic) -> DataFrame:
        """Read the topic's messages as a streaming DataFrame."""
        return topic.follow(spark, self.start, self.checkpoint)

    def to_table(
        self, df: DataFrame, table: Table, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append finalized rows to a table exactly once, creating the table if needed."""
        ensure_sink_table(df, table, partition_by)
        if table.has_transactions:
            return self._launch(
                df, "append", lambda writer: writer.toTable(table.name, table.format)
            )
        # Spark's built-in file sink ties its output to a single checkpoint. That would prevent
        # backfills and silently skip the first batches of a stream that replaces a lost checkpoint.
        return self.to_batches(
            df, lambda batch_df, commit: commit.append(batch_df, table, partition_by)
        )

    def to_batches(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, Commit], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Pass each micro-batch to ``handler``. A batch may be replayed after a failure."""
        stream_id = files.read_or_create_text(
            df.sparkSession, f"{self.checkpoint}/stream-id", new_writer_id
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(batch_df, Commit(stream_id, batch_id))

        return self._launch(
            df, output_mode, lambda writer: writer.foreachBatch(process_batch).start()
        )

    def to_console(self, df: DataFrame, output_mode: str = "append") -> StreamingQuery:
        """Print each micro-batch's row count and all its rows, without truncating values.

        Spark's built-in console sink would first collect the whole batch on the driver.
        """

        def print_batch(batch_df: DataFrame, commit: Commit) -> None:
            with cached(batch_df) as cached_df:
                print(f"Batch {commit.batch_id}: {cached_df.count()} rows")
                print_rows(cached_df)

        return self.to_batches(df, print_batch, output_mode)

    def _launch(
        self,
        df: DataFrame,
        output_mode: str,
        start_query: Callable[[DataStreamWriter], StreamingQuery],
    ) -> StreamingQuery:
        trigger_options = (
            {"processingTime": self.trigger} if self.trigger else {"availableNow": True}
        )
        writer = df.writeStream.outputMode(output_mode).trigger(**trigger_options)
        # A streaming query copies the session config when it starts.
        with with_default_config(df.sparkSession, _get_stream_config(df.sparkSession)):
            return start_query(
                writer.option("checkpointLocation", f"{self.checkpoint}/query")
            )


def _get_stream_config(spark: SparkSession) -> dict[str, object]:
    config: dict[str, object] = {
        **JOB_CONFIG,
        # Merge session windows locally so that a hot symbol shuffles sessions instead of ticks.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }
    if is_local(spark):
        config |= {
            "spark.sql.shuffle.partitions": get_parallelism(spark),
            # On a local disk the default manager spawns a process for every file rename.
            "spark.sql.streaming.checkpointFileManagerClass": (
                f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
        }
    else:
        config |= {
            # Use RocksDB because the state for many symbols does not fit in the JVM heap.
            "spark.sql.streaming.stateStore.providerClass": (
                f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
            ),
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        }
    return config
