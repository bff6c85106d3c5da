"""Queries over price feed requests and responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs import producer
from tickloom.jobs.end_to_end import run_pipeline
from tickloom.operators import feed_health, pacing
from tickloom.plans.offline import offline_limits
from tickloom.plans.outputs import QueryOutputs
from tickloom.sources import datasets
from tickloom.sources.feed import PriceFeed, replay_recording, with_recorded_responses
from tickloom.streaming.producer import start_producer


def fetch_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each request to a replay of the recorded feed and log its outcome."""
    response_log = QueryOutputs(spark, "fetch").table("responses")
    requests = with_recorded_responses(
        datasets.requests(spark, data_dir), datasets.responses(spark, data_dir)
    )
    feed = PriceFeed(replay_recording, **offline_limits(spark))
    producer.fetch_responses(requests, feed, response_log)
    return response_log.read(spark, producer.RESPONSE_LOG_SCHEMA).drop("error")


def publish_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed's quotes as tick messages and read them back from the topic."""
    topic = QueryOutputs(spark, "publish").topic
    producer.publish_responses(datasets.responses(spark, data_dir), topic)
    return producer.parse_published_quotes(topic.read(spark))


def stream_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming producer end to end against a replay of the recorded feed."""
    outputs = QueryOutputs(spark, "producer")
    requests = with_recorded_responses(
        datasets.read_request_stream(spark, data_dir),
        datasets.responses(spark, data_dir),
    )
    feed = PriceFeed(replay_recording, **offline_limits(spark))
    response_log = outputs.table("responses")
    outputs.topic.create(spark)
    start_producer(
        requests, feed, response_log, outputs.topic, outputs.run
    ).awaitTermination()
    return producer.parse_published_quotes(outputs.topic.read(spark))


def validate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each quote independently, storing valid quotes and quarantining invalid ones."""
    outputs = QueryOutputs(spark, "validate")
    valid_table = outputs.table("ticks")
    quarantine = outputs.table("quarantine")
    producer.split_and_write_quotes(
        datasets.responses(spark, data_dir), valid_table, quarantine
    )
    return (
        valid_table.read(spark, producer.VALID_QUOTES_SCHEMA)
        .withColumn("verdict", F.lit("ok"))
        .unionByName(
            quarantine.read(spark, producer.INVALID_QUOTES_SCHEMA),
            allowMissingColumns=True,
        )
        .select(
            "poll_id", "coin_no", "symbol", "verdict", "price", "volume", "after_bad"
        )
    )


def quotes_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and ingest the feed responses, then compute dashboard metrics per symbol."""
    outputs = QueryOutputs(spark, "end-to-end")
    responses = datasets.responses(spark, data_dir)
    return run_pipeline(
        responses, outputs.topic, outputs.table("ticks"), outputs.run.checkpoint
    )


def pace_quote_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rate-limited send times, with each producer waiting 15 seconds after a poll."""
    return pacing.build_request_schedule(
        datasets.requests(spark, data_dir), datasets.responses(spark, data_dir)
    )


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly failures, latency and poll interval violations per producer."""
    return feed_health.compute_hourly_poll_health(
        datasets.requests(spark, data_dir), datasets.responses(spark, data_dir)
    )


def missing_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested coin IDs that the feed silently omits from its responses."""
    return feed_health.find_missing_coins(
        datasets.requests(spark, data_dir), datasets.responses(spark, data_dir)
    )


def quote_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each coin's quote staleness at fetch time, using the feed's update timestamp."""
    return feed_health.compute_quote_ages(datasets.responses(spark, data_dir))
