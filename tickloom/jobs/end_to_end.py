"""End-to-end pipeline job: feed responses -> topic -> tick table -> dashboard metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.defaults import FEED_LABEL, INDICATOR_LENGTH, RECENT_TICKS
from tickloom.jobs.producer import parse_message_key, build_quote_messages
from tickloom.operators.dashboard import Dashboard
from tickloom.sources import files
from tickloom.sources.tables import Table
from tickloom.sources.topics import Topic
from tickloom.streaming.ingest import start_ingest
from tickloom.streaming.run import StreamRun


def run_pipeline(
    responses: DataFrame,
    topic: Topic,
    table: Table,
    checkpoint: str,
    source: str = FEED_LABEL,
    limit: int = RECENT_TICKS,
    length: int = INDICATOR_LENGTH,
) -> DataFrame:
    """Publish the responses, ingest the topic, and return metrics for each stored symbol.

    Each tick is stored with its message key. The key breaks timestamp ties by poll and position
    within the poll, regardless of topic partition. It also lets a rerun on the same checkpoint
    publish only the quotes that have not been ingested yet.
    """
    spark = responses.sparkSession

    def ingest_and_read() -> DataFrame:
        run = StreamRun.catch_up(checkpoint)
        start_ingest(spark, topic, table, run, keep=("seq", "key")).awaitTermination()
        return table.read(spark, f"{schemas.TICKS}, key string")

    topic.create(spark)
    messages = build_quote_messages(responses, source)
    if files.exists(spark, checkpoint):
        messages = messages.join(ingest_and_read(), "key", "left_anti")
    files.make_folder(spark, checkpoint)
    topic.publish(messages)
    ticks = ingest_and_read().withColumn("seq", F.struct(*parse_message_key(), "seq"))
    return Dashboard.of(ticks, limit, length).figures_beside(ticks).drop("last_ts")
