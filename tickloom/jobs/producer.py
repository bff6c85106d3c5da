"""Producer jobs: poll the price feed and publish ticks to the topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.defaults import FEED_LABEL
from tickloom.operators.messages import FIELDS, decode, encode
from tickloom.operators.pacing import POLL_ORDER
from tickloom.operators.quotes import (
    FIRST_ERROR_STATUS,
    parse_and_validate_quotes,
    quotes_to_ticks,
)
from tickloom.operators.series import Series, running_count
from tickloom.sources.feed import PriceFeed
from tickloom.sources.tables import Table, require_non_overlapping_tables
from tickloom.sources.topics import Topic
from tickloom.workspace import cached, materialize, portions

RESPONSE_LOG_SCHEMA = (
    "poll_id bigint, ids_param string, currency string, outcome string, fetched_at timestamp, "
    "http_status int, body string, error string"
)
VALID_QUOTES_SCHEMA = (
    "poll_id bigint, coin_no int, event_time string, symbol string, price double, volume double, "
    "source string, ts timestamp, after_bad boolean"
)
INVALID_QUOTES_SCHEMA = (
    "poll_id bigint, coin_no int, symbol string, verdict string, after_bad boolean"
)


def build_response_log(responses: DataFrame) -> DataFrame:
    """Classify each feed response by ``outcome``, keeping the body only on success."""
    status = F.col("http_status")
    outcome = (
        F.when(F.col("fetched_at").isNull(), "unanswered")
        .when(F.col("error").isNotNull() | status.isNull(), "failed")
        .when(status >= FIRST_ERROR_STATUS, "http_error")
        .otherwise("ok")
    )
    return responses.select(
        "poll_id",
        "ids_param",
        "currency",
        outcome.alias("outcome"),
        "fetched_at",
        status,
        F.when(outcome == "ok", F.col("body")).alias("body"),
        "error",
    )


def fetch_responses(
    requests: DataFrame, feed: PriceFeed, log_table: Table, pause: float = 0
) -> None:
    """Send the requests that are not yet in ``log_table`` and append a row for each.

    Rows are committed in batches, so an interrupted run loses only its last few calls. The other
    jobs in this module can read the log as a table of responses. If ``pause`` is set, each producer
    sends its requests in order, waiting at least that many seconds after the previous one ends.
    """
    logged = log_table.read(requests.sparkSession, RESPONSE_LOG_SCHEMA)
    pending = requests.join(logged, "poll_id", "left_anti")
    batch_key = F.xxhash64("poll_id")
    if pause:
        numbered_requests = (
            Series.single(pending, POLL_ORDER).split().running(place=running_count())
        )
        pending = materialize(numbered_requests.to_frame(), "pending-requests")
        batch_key = F.floor((F.col("place") - 1) / feed.calls_per_commit)
    for batch in portions(pending, batch_key, feed.calls_per_commit):
        log_table.append(build_response_log(feed.send(batch, pause)))


def build_quote_messages(responses: DataFrame, source: str = FEED_LABEL) -> DataFrame:
    """Build one message per valid quote, skipping failed and unparseable polls.

    The message key is ``poll_id:coin_no``. It traces the message to its response and spreads
    a hot symbol across all topic partitions.
    """
    ticks = quotes_to_ticks(parse_and_validate_quotes(responses), source)
    return encode(ticks, F.concat_ws(":", "poll_id", "coin_no"))


def publish_responses(
    responses: DataFrame, topic: Topic, source: str = FEED_LABEL
) -> None:
    """Convert the responses with ``build_quote_messages`` and publish them to the topic."""
    topic.publish(build_quote_messages(responses, source))


def parse_message_key() -> list[Column]:
    """Parse ``poll_id`` and ``coin_no`` from the message key; null for other key formats."""
    poll_id, coin_no = (F.get(F.split("key", ":"), index) for index in (0, 1))
    return [
        poll_id.try_cast("bigint").alias("poll_id"),
        coin_no.try_cast("int").alias("coin_no"),
    ]


def parse_published_quotes(messages: DataFrame) -> DataFrame:
    """Decode messages from ``publish_responses`` into ticks with their position in the response."""
    return decode(messages, keep=["key"]).select(*parse_message_key(), *FIELDS)


def split_and_write_quotes(
    responses: DataFrame, target: Table, quarantine: Table, source: str = FEED_LABEL
) -> None:
    """Write all valid quotes as ticks, even those after an invalid one, and quarantine the rest."""
    require_non_overlapping_tables(responses.sparkSession, target, quarantine)
    with cached(parse_and_validate_quotes(responses)) as validated:
        target.replace(quotes_to_ticks(validated, source, keep_after_bad=True))
        invalid = validated.filter(F.col("verdict") != "ok")
        quarantine.replace(
            invalid.select("poll_id", "coin_no", "symbol", "verdict", "after_bad")
        )


def republish_ticks(ticks: DataFrame, topic: Topic) -> None:
    """Republish every stored tick for a new consumer, with its ``seq`` as the key."""
    topic.publish(encode(ticks, F.col("seq")))
