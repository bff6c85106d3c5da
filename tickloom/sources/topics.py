"""Message topics backed by Kafka or by a Parquet directory.

Both expose messages as ``(seq, topic_partition, logged_at, key, payload)``, where ``seq`` is unique
across partitions.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import islice
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.clock import timestamp_literal
from tickloom.session import with_default_config, get_parallelism
from tickloom.sources import files
from tickloom.sources.tables import FolderTable

EARLIEST = "earliest"
LATEST = "latest"

_PARQUET_READ_OPTIONS = {"pathGlobFilter": "*.parquet", "recursiveFileLookup": True}
# A Kafka message's seq packs the offset in the high bits and the partition number in the low bits.
_PARTITION_BITS = 16
# Payloads are highly compressible, so even a file too small for Spark to split is slow to parse.
_SMALL_BYTES_PER_CORE = 8 << 20
# For the same reason, avoid coalescing small shuffle partitions into one task when publishing.
_PUBLISH_CONFIG = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"}
_SEGMENT_PREFIX = "from-"


class Topic(ABC):
    """An append-only log of messages."""

    def create(self, spark: SparkSession) -> None:
        """Create the topic if it does not exist. A no-op when the broker manages topic creation."""

    def publish(self, messages: DataFrame) -> None:
        """Append ``(key, payload)`` rows. The topic assigns sequence numbers and timestamps."""
        with with_default_config(messages.sparkSession, _PUBLISH_CONFIG):
            self._append(messages)

    @abstractmethod
    def _append(self, messages: DataFrame) -> None:
        """Write the messages to the topic's backend."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all available messages as a batch. Raise if the topic does not exist."""

    @abstractmethod
    def follow(self, spark: SparkSession, start: str, checkpoint: str) -> DataFrame:
        """Read the messages as a stream. ``start`` only applies when ``checkpoint`` is new."""


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Read a single Parquet file or a directory of incoming Parquet files as a stream."""
    if files.is_file(spark, path):
        # The streaming file source accepts a directory or a glob, but not a plain file path.
        folder, name = files.get_qualified_path(spark, path).rsplit("/", 1)
        path = f"{folder}/{{{name}}}"
    reader = spark.readStream.schema(schema).options(**options)
    return reader.parquet(path, **_PARQUET_READ_OPTIONS)


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic backed by Parquet files, for archives, replays and runs without a broker.

    Concurrent publishers are not supported. ``options`` are passed to Spark's file source, e.g. to
    limit the batch size.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def create(self, spark: SparkSession) -> None:
        """Create the topic directory if needed, so consumers can start before any publisher."""
        files.make_folder(spark, self.path)

    def _append(self, messages: DataFrame) -> None:
        """Append the messages, assigning increasing ``seq`` values in DataFrame order.

        Each call writes a segment named after its starting ``seq``, so the next call only needs to
        scan the latest segment to find the next sequence number.
        """
        spark = messages.sparkSession
        last_segment = files.get_last_matching_name(
            spark, self.path, f"{_SEGMENT_PREFIX}*"
        )
        tail = FolderTopic(f"{self.path}/{last_segment}") if last_segment else self
        first_seq = (
            int(last_segment.removeprefix(_SEGMENT_PREFIX)) if last_segment else 0
        )
        if files.exists(spark, tail.path):
            next_seq = F.coalesce(F.max("seq") + 1, F.lit(first_seq))
            first_seq = max(tail._scan(spark).agg(next_seq).first()[0], 0)
        FolderTopic(f"{self.path}/{_SEGMENT_PREFIX}{first_seq:019d}").restore(
            messages.withColumns(
                {
                    "seq": F.monotonically_increasing_id() + first_seq,
                    "topic_partition": F.spark_partition_id(),
                    "logged_at": F.current_timestamp(),
                }
            )
        )

    def restore(self, messages: DataFrame) -> None:
        """Load messages into a topic never published to, preserving ``seq`` and ``logged_at``."""
        records = messages.select(
            "seq", "topic_partition", "logged_at", "key", "payload"
        )
        FolderTable(self.path).append(records)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._spread(
            spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(
                self.path, **_PARQUET_READ_OPTIONS
            )
        )

    def follow(self, spark: SparkSession, start: str, checkpoint: str) -> DataFrame:
        def resolve_start_position() -> str:
            return json.dumps(self._end(spark) if start == LATEST else None)

        messages = read_parquet_stream(
            spark, self.path, schemas.MESSAGE_SCHEMA, **self.options
        )
        position = json.loads(
            files.read_or_create_text(
                spark, f"{checkpoint}/start-position", resolve_start_position
            )
        )
        if position is not None:
            logged_at = F.col("logged_at")
            last_ts = timestamp_literal(position[0])
            last_seq = position[1]
            is_after_start = (logged_at > last_ts) | (
                (logged_at == last_ts) & (F.col("seq") > last_seq)
            )
            messages = messages.filter(is_after_start)
        return self._spread(messages)

    def _scan(self, spark: SparkSession) -> DataFrame:
        return FolderTable(self.path).read(spark, schemas.MESSAGE_SCHEMA)

    def _spread(self, messages: DataFrame) -> DataFrame:
        """Repartition a topic of a few small files across all cores. Large topics are not shuffled."""
        spark = messages.sparkSession
        num_cores = get_parallelism(spark)
        file_sizes = [
            file.size
            for file in islice(files.list_parquet_files(spark, self.path), num_cores)
        ]
        if (
            0 < len(file_sizes) < num_cores
            and sum(file_sizes) < num_cores * _SMALL_BYTES_PER_CORE
        ):
            return messages.repartition(num_cores, "seq")
        return messages

    def _end(self, spark: SparkSession) -> tuple[int, int] | None:
        position = F.struct(F.unix_micros("logged_at"), "seq")
        return self._scan(spark).agg(F.max(position)).first()[0]


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the message schema."""
    return records.select(
        (F.col("offset") * (1 << _PARTITION_BITS) + F.col("partition")).alias("seq"),
        F.col("partition").alias("topic_partition"),
        F.col("timestamp").alias("logged_at"),
        F.col("key").cast("string"),
        F.col("value").alias("payload"),
    )


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A topic on a Kafka broker. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed through to the connector, e.g. for security settings or batch size.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(self, start: str, min_partitions: int) -> dict[str, str]:
        """Return the connector options for reading from ``start``.

        Offsets are split into ``min_partitions`` ranges, so a hot partition is read by several tasks.
        """
        source_options = {
            "subscribe": self.name,
            "startingOffsets": start,
            "minPartitions": str(min_partitions),
        }
        return {**source_options, **self._connection()}

    def write_options(self) -> dict[str, str]:
        """Return the connector options for publishing."""
        return {**self._connection(), "topic": self.name}

    def _append(self, messages: DataFrame) -> None:
        records = messages.select("key", F.col("payload").alias("value"))
        records.write.format("kafka").options(**self.write_options()).save()

    def read(self, spark: SparkSession) -> DataFrame:
        options = self.read_options(EARLIEST, get_parallelism(spark))
        return from_kafka_records(spark.read.load(format="kafka", **options))

    def follow(self, spark: SparkSession, start: str, checkpoint: str) -> DataFrame:
        options = self.read_options(start, get_parallelism(spark))
        return from_kafka_records(spark.readStream.load(format="kafka", **options))

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def open_topic(address: str) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port,host:port/name``, otherwise a ``FolderTopic``.

    Connector options can be passed as a query string, e.g. ``?maxOffsetsPerTrigger=1000000``.
    """
    location, _, query = address.partition("?")
    options = dict(parse_qsl(query))
    if not location.startswith("kafka://"):
        return FolderTopic(location, options)
    servers, _, name = location.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"Expected kafka://servers/topic, got {location}")
    return KafkaTopic(servers, name, options)
