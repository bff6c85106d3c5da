"""Input table schemas, as Spark DDL strings."""

TICKS = (
    "seq bigint, event_time string, symbol string, price double, volume double, "
    "source string, ts timestamp"
)
# Tick schema used by external writers: no sequence number, and ts is named timestamp.
EXTERNAL_TICKS = (
    "event_time string, symbol string, price double, volume double, source string, "
    "timestamp timestamp"
)
PRICES = "seq bigint, symbol string, ts timestamp, price double"
MESSAGE_SCHEMA = (
    "seq bigint, topic_partition int, logged_at timestamp, key string, payload binary"
)
REQUEST_SCHEMA = "poll_id bigint, producer_id bigint, requested_at timestamp, ids array<string>, currency string"
RESPONSE_SCHEMA = (
    "poll_id bigint, fetched_at timestamp, http_status int, body string, error string"
)
WATCHLIST_SCHEMA = "watchlist_id bigint, slot int, symbol string"
QUESTION_SCHEMA = (
    "question_id bigint, asked_at timestamp, watchlist_id bigint, demo_mode boolean, "
    "has_key boolean, question string"
)
