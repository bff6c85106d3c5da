"""Streaming producer that polls the price feed and publishes tick messages."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.defaults import CURRENCY, FEED_LABEL
from tickloom.jobs.producer import (
    RESPONSE_LOG_SCHEMA,
    build_response_log,
    publish_responses,
)
from tickloom.sources.feed import PriceFeed
from tickloom.sources.tables import Table
from tickloom.sources.topics import Topic
from tickloom.streaming.run import Commit, StreamRun

log = logging.getLogger(__name__)


def create_polling_stream(spark: SparkSession, coin_ids: Sequence[str]) -> DataFrame:
    """Create a stream of one request for ``coin_ids`` per trigger, which sets the polling rate."""
    rate_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return rate_stream.select(
        F.col("value").alias("poll_id"),
        F.lit(list(coin_ids)).alias("ids"),
        F.lit(CURRENCY).alias("currency"),
    )


def start_producer(
    requests: DataFrame,
    feed: PriceFeed,
    responses: Table,
    topic: Topic,
    run: StreamRun,
    source: str = FEED_LABEL,
) -> StreamingQuery:
    """Send a stream of requests to the feed, store the responses and publish their quotes.

    A retried batch reuses its stored responses instead of polling again. Publishing is
    at-least-once: a retry may emit exact duplicates, which deduplicated ingestion removes.
    """

    def poll_and_publish(batch: DataFrame, commit: Commit) -> None:
        spark = batch.sparkSession
        if commit.read(spark, responses, RESPONSE_LOG_SCHEMA).isEmpty():
            commit.append(build_response_log(feed.send(batch)), responses)
        stored_responses = commit.read(spark, responses, RESPONSE_LOG_SCHEMA)
        _warn_of_failures(stored_responses)
        publish_responses(stored_responses, topic, source)

    return run.to_batches(requests, poll_and_publish)


def _warn_of_failures(responses: DataFrame) -> None:
    status = F.concat(F.lit("status "), F.col("http_status").cast("string"))
    cause = F.coalesce("error", status, "outcome")
    failed_responses = responses.filter(F.col("outcome") != "ok")
    failure_count, sample_cause = failed_responses.agg(
        F.count("*"), F.min(cause)
    ).first()
    if failure_count:
        log.warning("Failed polls in this batch: %d (%s)", failure_count, sample_cause)
