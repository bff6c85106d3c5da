"""Queries that decode, replay and audit topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.producer import republish_ticks
from tickloom.operators import messages, topic_audit
from tickloom.plans.outputs import QueryOutputs
from tickloom.sources import datasets
from tickloom.streaming import ingest


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic's current messages into typed ticks without persisting them."""
    return messages.decode(datasets.messages(spark, data_dir))


def inspect_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic without a schema; return each message's JSON type, field names and text."""
    outputs = QueryOutputs(spark, "inspect")
    table = outputs.table("messages")
    ingest.start_inspection(
        spark, datasets.topic(data_dir), table, outputs.run
    ).awaitTermination()
    return table.read(spark, ingest.INSPECTED_MESSAGE_SCHEMA)


def replay_ticks_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the stored ticks to a new topic and return the records a consumer would read."""
    topic = QueryOutputs(spark, "republish").topic
    republish_ticks(datasets.ticks(spark, data_dir), topic)
    published_df = topic.read(spark).withColumns(
        {"seq": F.col("key").cast("bigint"), "message": messages.payload_text()}
    )
    return messages.decode(published_df, keep=["seq", "message"]).drop("ts")


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the topic's fields and JSON types, with message counts and first-seen times."""
    return topic_audit.profile_fields(datasets.messages(spark, data_dir))


def reconcile_topic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by ingest status (stored, skipped or pending) per partition and hour."""
    return topic_audit.reconcile(
        datasets.messages(spark, data_dir), datasets.ticks(spark, data_dir)
    )
