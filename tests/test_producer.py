"""Tests for polling the price feed and publishing its quotes. All responses are synthetic."""

import io
import json
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import replace
from datetime import datetime, timezone
from itertools import pairwise

import pytest
from pyspark import TaskContext

from tests.support import at, collect_column, delete_last_commit, make_df, collect_rows
from tickloom import schemas
from tickloom.jobs import producer
from tickloom.jobs.end_to_end import run_pipeline
from tickloom.operators.quotes import parse_and_validate_quotes, quotes_to_ticks
from tickloom.sources.feed import HttpTransport, PriceFeed, QuoteRequest, Reply
from tickloom.sources.tables import FolderTable
from tickloom.streaming.producer import create_polling_stream, start_producer

RESPONSE_BODIES = [
    '{"bitcoin": {"usd": 42000.5, "usd_24h_vol": 1.5e10}, "ethereum": {"usd": 2250}}',
    '{"bitcoin": {"usd": 1}, "ethereum": {}, "solana": {"usd": 3}}',
    '{"bitcoin": {"usd": 1, "usd_24h_vol": null}, "solana": {"usd": 3}}',
    '{"straße": {"usd": "3.5"}}',
    "{}",
    "<html>",
]


def make_responses_df(spark, bodies):
    rows = [(poll_id, at(5), 200, body, None) for poll_id, body in enumerate(bodies, 1)]
    return make_df(spark, rows * 2, schemas.RESPONSE_SCHEMA)


def make_requests_df(spark, poll_ids):
    rows = [(poll_id, 1, at(0), ["a", None, "b"], None) for poll_id in poll_ids]
    return make_df(spark, rows, schemas.REQUEST_SCHEMA)


@pytest.fixture
def feed(calls):
    """Fake feed that quotes its partition ID. Poll 2 times out and poll 3 returns HTTP 429."""

    def fake_transport(request, timeout):
        calls.add(1)
        if request.poll_id == 2:
            raise TimeoutError(f"after {timeout} seconds")
        body = json.dumps({"coin": {"usd": TaskContext.get().partitionId()}})
        return Reply(
            datetime.now(timezone.utc), 429 if request.poll_id == 3 else 200, body
        )

    return PriceFeed(fake_transport, max_in_flight=2)


def test_response_is_truncated_at_first_invalid_quote(spark):
    ticks = quotes_to_ticks(
        parse_and_validate_quotes(make_responses_df(spark, RESPONSE_BODIES))
    )
    assert collect_rows(ticks, "poll_id", "coin_no", "symbol", "price", "volume") == [
        (1, 1, "BITCOIN", 42000.5, 1.5e10),
        (1, 2, "ETHEREUM", 2250.0, 0.0),
        (2, 1, "BITCOIN", 1.0, 0.0),
        (4, 1, "STRASSE", 3.5, 0.0),
    ]


def test_split_keeps_quotes_after_invalid_quote_and_overwrites_outputs(
    spark, table, side_table
):
    for _ in range(2):
        producer.split_and_write_quotes(
            make_responses_df(spark, RESPONSE_BODIES), table, side_table
        )
    recovered_df = table.read(spark, producer.VALID_QUOTES_SCHEMA).filter("after_bad")
    assert collect_rows(recovered_df, "poll_id", "symbol") == [
        (2, "SOLANA"),
        (3, "SOLANA"),
    ]
    invalid_df = side_table.read(spark, producer.INVALID_QUOTES_SCHEMA)
    assert collect_rows(invalid_df, "poll_id", "verdict") == [
        (2, "bad_price"),
        (3, "bad_volume"),
    ]


def test_published_message_is_json_object_with_expected_fields(spark, topic):
    producer.publish_responses(
        make_responses_df(spark, RESPONSE_BODIES[3:]), topic, source="mirror"
    )
    [(payload,)] = collect_rows(topic.read(spark), "payload")
    assert json.loads(payload) == {
        "event_time": "2024-01-01T00:00:05.000000",
        "symbol": "STRASSE",
        "price": 3.5,
        "volume": 0,
        "source": "mirror",
    }


def test_pipeline_preserves_poll_order_for_equal_timestamps(spark, topic, table, run):
    bodies = [
        json.dumps({"a": {"usd": poll}, "A": {"usd": poll + 0.5}})
        for poll in range(300)
    ]
    metrics = run_pipeline(
        make_responses_df(spark, bodies), topic, table, run.checkpoint
    )
    columns = ("stored_ticks", "slice_ticks", "latest_price", "mean_price", "sma_5")
    assert collect_rows(metrics, *columns) == [(600, 200, 299.5, 249.75, 298.5)]


def test_pipeline_rerun_publishes_only_new_ticks(spark, topic, any_table, run):
    for bodies, bitcoin_tick_count in [
        (RESPONSE_BODIES[:1], 1),
        (RESPONSE_BODIES[:1], 1),
        (RESPONSE_BODIES[:2], 2),
    ]:
        responses = make_responses_df(spark, bodies)
        metrics = run_pipeline(responses, topic, any_table, run.checkpoint)
        assert collect_column(metrics, "stored_ticks", by="symbol") == [
            bitcoin_tick_count,
            1,
        ]


def test_throttled_fetch_preserves_order_and_delay_per_producer(spark, feed, table):
    rows = [(poll_id, poll_id % 2, at(-poll_id), ["a"], None) for poll_id in range(6)]
    requests = make_df(spark, rows, schemas.REQUEST_SCHEMA)
    feed = replace(feed, calls_per_commit=4)
    producer.fetch_responses(requests, feed, table, pause=0.7)
    fetch_times = collect_column(
        table.read(spark, producer.RESPONSE_LOG_SCHEMA), "fetched_at", by="poll_id"
    )
    assert len(fetch_times) == 6
    for later, earlier in [*pairwise(fetch_times[::2]), *pairwise(fetch_times[1::2])]:
        assert (later - earlier).total_seconds() >= 0.7


def test_fetch_sends_each_request_once_and_logs_failures(spark, feed, calls, table):
    producer.fetch_responses(make_requests_df(spark, [1, 2, 3]), feed, table)
    producer.fetch_responses(make_requests_df(spark, [1, 2, 3, 4]), feed, table)
    assert calls.value == 4
    response_log = table.read(spark, producer.RESPONSE_LOG_SCHEMA)
    assert collect_rows(
        response_log, "poll_id", "ids_param", "currency", "outcome", "error"
    ) == [
        (1, "a,b", "usd", "ok", None),
        (2, "a,b", "usd", "failed", "TimeoutError: after 10 seconds"),
        (3, "a,b", "usd", "http_error", None),
        (4, "a,b", "usd", "ok", None),
    ]


def test_interrupted_fetch_keeps_committed_batches(spark, feed, calls, table):
    class FailAfterFirstBatchTable(FolderTable):
        def append(self, df):
            if self.exists(spark):
                raise OSError("lost the cluster")
            super().append(df)

    requests = make_requests_df(spark, range(30))
    feed = replace(feed, calls_per_commit=10)
    with pytest.raises(OSError, match="lost the cluster"):
        producer.fetch_responses(requests, feed, FailAfterFirstBatchTable(table.path))
    assert 0 < calls.value < 30
    producer.fetch_responses(requests, feed, table)
    assert calls.value == 30
    response_log = table.read(spark, producer.RESPONSE_LOG_SCHEMA)
    assert collect_rows(response_log, "poll_id") == collect_rows(requests, "poll_id")


def test_polling_task_count_is_limited_by_max_in_flight(spark, feed):
    responses = feed.send(make_requests_df(spark, range(10, 90)).repartition(8))
    assert (
        len(set(collect_column(responses, "body", by="poll_id"))) == feed.max_in_flight
    )


def test_replayed_batch_does_not_resend_requests(spark, feed, calls, table, topic, run):
    def run_producer():
        requests = create_polling_stream(spark, ["coin"])
        start_producer(requests, feed, table, topic, run).awaitTermination()

    run_producer()
    delete_last_commit(run)
    run_producer()
    assert calls.value == table.read(spark, producer.RESPONSE_LOG_SCHEMA).count()
    first_poll_df = topic.read(spark).filter("key = '0:1'")
    assert len(set(collect_column(first_poll_df, "payload"))) == 1


def test_http_transport_requests_all_fields_and_returns_error_response(monkeypatch):
    captured_params = {}

    def fake_urlopen(url, timeout):
        captured_params.update(
            urllib.parse.parse_qsl(urllib.parse.urlsplit(url).query), timeout=timeout
        )
        raise urllib.error.HTTPError(url, 429, "slow down", {}, io.BytesIO(b"later"))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    response = HttpTransport("https://feed.invalid/price?plan=free")(
        QuoteRequest(1, "a,b", "eur"), 3
    )
    assert (response.http_status, response.body, response.error) == (429, "later", None)
    assert captured_params == {
        "plan": "free",
        "ids": "a,b",
        "vs_currencies": "eur",
        "include_last_updated_at": "true",
        "include_24hr_vol": "true",
        "timeout": 3,
    }
