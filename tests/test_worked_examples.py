"""Boundary-case tests that compare query output on small inputs with hand-calculated results.

All test data is synthetic, including the payloads, responses and questions.
"""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest
from pytest import approx

from tests.support import make_arrow_table, at, payload, collect_rows, tick
from tickloom import schemas
from tickloom.plans.catalog import all_queries

HOUR = 3600
DAY = 86400
MICRO = 1e-6
NAN = math.nan


@pytest.fixture
def result(spark, tmp_path):
    """Return a query runner. Ticks are ``(symbol, seconds, price[, volume])``; ``seq`` starts at 1."""

    def run_query(
        name,
        ticks=(),
        messages=(),
        requests=(),
        responses=(),
        watchlists=(),
        questions=(),
    ):
        tables = {
            "price_ticks": (
                [tick(seq, *row) for seq, row in enumerate(ticks, 1)],
                schemas.TICKS,
            ),
            "tick_messages": (messages, schemas.MESSAGE_SCHEMA),
            "quote_requests": (requests, schemas.REQUEST_SCHEMA),
            "quote_responses": (responses, schemas.RESPONSE_SCHEMA),
            "watchlists": (watchlists, schemas.WATCHLIST_SCHEMA),
            "analyst_questions": (questions, schemas.QUESTION_SCHEMA),
        }
        for table, (rows, schema) in tables.items():
            pq.write_table(
                make_arrow_table(rows, schema), tmp_path / f"{table}.parquet"
            )
        return collect_rows(all_queries()[name](spark, str(tmp_path)))

    return run_query


def make_price_series(symbol, prices, step=1, start=0):
    return [(symbol, start + step * i, price) for i, price in enumerate(prices)]


def message(seq, body, seconds=0, partition=0):
    return (seq, partition, at(seconds), None, body)


def make_request(poll_id, seconds, producer_id=1, ids=("a",)):
    return (poll_id, producer_id, at(seconds), ids, "usd")


def make_response(poll_id, seconds, body="{}", status=200, error=None):
    return (poll_id, at(seconds), status, body, error)


def question(question_id, seconds, text=None, watchlist_id=None):
    return (question_id, at(seconds), watchlist_id, None, None, text)


def test_latest_prices(result):
    ticks = [
        ("A", 5, 1.0),
        ("A", 5, -2.0),
        ("A", 4, 9.0),
        ("A", 6, NAN),
        ("A", None, 7.0),
    ]
    ticks += [("B", 1, None), (None, 8.5, 1.0)]
    assert result("latest_prices", ticks) == [
        ("A", -2.0, at(5), 2, 3.5, at(6)),
        ("B", None, None, None, None, at(1)),
    ]


def test_mean_prices(result):
    ticks = [
        *make_price_series("A", [math.inf, 5.0, 5.0, 0.0, -2.0, None]),
        ("a", 1, NAN),
        ("A", None, 9.0),
    ]
    assert result("mean_prices", ticks) == [
        ("A", 6, 4, 2.0, -2.0, 5.0, at(0), at(5)),
        ("a", 1, 0, None, None, None, at(1), at(1)),
    ]


def test_watchlist_prices(result):
    ticks = [
        ("A", 1, 1.0),
        ("A", 1, 1234.125),
        ("A", 2, None),
        ("B", 1, NAN),
        ("C", 1, 0.0),
    ]
    watchlists = [
        (1, 3, "A"),
        (1, None, "A"),
        (1, 2, "A"),
        (1, 1, None),
        (2, None, "B"),
        (2, 1, "C"),
    ]
    assert result("watchlist_prices", ticks, watchlists=[*watchlists, (3, 1, "a")]) == [
        (1, "A", 2, 1234.125, at(1), True, "$1,234.12"),
        (2, "C", 1, 0.0, at(1), True, "$0.00"),
        (2, "B", None, 0.0, None, False, "$0.00"),
        (3, "a", 1, 0.0, None, False, "$0.00"),
    ]


def test_price_board(result):
    ticks = [("BITCOIN", 60 - MICRO, 1.0), ("BITCOIN", 60, 2.0), ("BITCOIN", 61, NAN)]
    ticks += [("SOLANA", 60, 5.0), ("SOLANA", 60, -1.0), (None, DAY, None)]
    expected = [(at(0), 1, 0, 0), (at(60), 2, 0, -1), (at(DAY), 2, 0, -1)]
    assert result("price_board", ticks) == expected


def test_price_in_bitcoin(result):
    ticks = [
        ("A", 10 - MICRO, 1.0),
        ("A", 10, 1.0),
        ("A", 70, 2.0),
        ("A", 70 + MICRO, 2.0),
    ]
    ticks += [("BITCOIN", 10, 8.0), ("BITCOIN", 10, 4.0), ("BITCOIN", 20, 0.0)]
    assert [row[4:] for row in result("price_in_bitcoin", ticks)] == [
        (None, None, None),
        (at(10), 4.0, 0.25),
        (at(10), 4.0, 0.5),
        (None, None, None),
    ]


def test_price_candles(result):
    ticks = [
        ("A", 0, 3.0, 7.0),
        ("A", 0, 5.0, 8.0),
        ("A", 300 - MICRO, 2.0, NAN),
        ("A", 9, 0.0),
    ]
    assert result("price_candles", [*ticks, ("A", 300, 4.0, None)]) == [
        ("A", at(0), 3, 3.0, 5.0, 2.0, 2.0, 8.0),
        ("A", at(300), 1, 4.0, 4.0, 4.0, 4.0, None),
    ]


def test_top_movers(result):
    ticks = [
        row for symbol in "aFEDCB" for row in make_price_series(symbol, [1.0, 2.0])
    ]
    ticks += (
        make_price_series("X", [4.0, 1.0])
        + make_price_series("Y", [4.0, 9.0, 4.0])
        + make_price_series("Z", [1.0, 9.0], HOUR)
    )
    assert [row[1:] for row in result("top_movers", ticks)] == [
        *[
            ("gain", rank, symbol, 1.0, 2.0, 1.0)
            for rank, symbol in enumerate("BCDEF", 1)
        ],
        ("loss", 1, "X", 4.0, 1.0, -0.75),
    ]


def test_volume_series(result):
    volumes = [
        (0, 9.0),
        (HOUR - MICRO, 4.0),
        (HOUR, 0.0),
        (HOUR, -1.0),
        (2 * HOUR, 5.0),
    ]
    ticks = [
        ("A", seconds, None, volume) for seconds, volume in [*volumes, (4 * HOUR, 6.0)]
    ]
    assert sorted(row[1:] for row in result("volume_series", ticks)) == [
        (at(0), 2, 4.0, 9.0, None),
        (at(HOUR), 1, 0.0, 0.0, -1.0),
        (at(2 * HOUR), 1, 5.0, 5.0, None),
        (at(4 * HOUR), 1, 6.0, 6.0, None),
    ]


def test_window_average_rollup(result):
    ticks = [("A", 0, -1.0), ("A", 300 - MICRO, 1.0), ("A", 300, 3.0), ("A", HOUR, 9.0)]
    assert result("window_average_rollup", [*ticks, ("A", 1, NAN)]) == [
        (300, at(0), "A", 2, 0.0, -1.0, 1.0),
        (300, at(300), "A", 1, 3.0, 3.0, 3.0),
        (300, at(HOUR), "A", 1, 9.0, 9.0, 9.0),
        (HOUR, at(0), "A", 3, 1.0, -1.0, 3.0),
        (HOUR, at(HOUR), "A", 1, 9.0, 9.0, 9.0),
        (DAY, at(0), "A", 4, 3.0, -1.0, 9.0),
    ]


def test_chart_price_series(result):
    ticks = [
        *make_price_series("A", [3.0, 1.0, 1.0, 2.0, 8.0, 8.0, 6.0, None]),
        ("A", 900, 5.0),
    ]
    assert [(row[0], *row[4:]) for row in result("chart_price_series", ticks)] == [
        (1, "00:00:00", 3.0, None),
        (2, "00:00:01", 1.0, None),
        (5, "00:00:04", 8.0, 3.0),
        (7, "00:00:06", 6.0, 5.0),
        (9, "00:15:00", 5.0, None),
    ]


def test_snapshot_per_symbol(result):
    ticks = make_price_series("A", [999.0, *[1.0] * 199, 6.0]) + make_price_series(
        "B", [2.0, None]
    )
    assert result("snapshot_per_symbol", ticks) == [
        ("A", 200, at(1), at(200), 6.0, 205 / 200, 2.0, approx(math.sqrt(5))),
        ("B", 2, at(0), at(1), 2.0, 2.0, None, None),
    ]


def test_dashboard_as_of_question(result):
    ticks = [
        ("BITCOIN", 0, 7.0),
        *make_price_series("SOLANA", [2.0] * 199, start=1),
        (None, 200, None),
    ]
    questions = [question(1, -MICRO), question(2, 200 - MICRO), question(3, 200)]
    assert result("dashboard_as_of_question", ticks, questions=questions) == [
        (1, 0, 0, None, None, 0, 0, 0, None),
        (2, 200, 2, at(0), at(199), 7, 0, 2, 7),
        (3, 200, 1, at(1), at(200), 0, 0, 2, None),
    ]


def test_feed_gaps(result):
    ticks = [
        ("A", seconds, None) for seconds in (0, 0, 75, 150 - MICRO, 240 - 2 * MICRO)
    ]
    assert result("feed_gaps", ticks) == [
        ("A", at(0), at(75), 75.0, 4),
        ("A", at(150 - MICRO), at(240 - 2 * MICRO), 89.999999, 4),
    ]


def test_price_spikes(result):
    baseline = [100.0, 100.0, 100.0, 900.0, 1.0]
    ticks = [
        *make_price_series("A", baseline),
        ("A", 300, 106.25),
        *make_price_series("B", baseline),
        ("B", 300 + MICRO, 200.0),
    ]
    ticks += make_price_series("C", [*baseline, 104.9]) + make_price_series(
        "D", [*baseline[1:], 200.0]
    )
    assert result("price_spikes", ticks) == [(6, "A", at(300), 106.25, 100.0, 0.0625)]


def test_daily_volatility_ranking(result):
    jump_prices = [1.0] * 5 + [6.0]
    ticks = (
        make_price_series("b", jump_prices)
        + make_price_series("B", jump_prices)
        + make_price_series("A", [1.0] * 7, start=DAY - 6)
    )
    expected_stddev = approx(math.sqrt(5))
    assert result(
        "daily_volatility_ranking", ticks + make_price_series("C", jump_prices[1:])
    ) == [
        (date(2024, 1, 1), "A", 1, 0.0, 0.0, 3),
        (date(2024, 1, 1), "B", 1, expected_stddev, expected_stddev, 1),
        (date(2024, 1, 1), "b", 1, expected_stddev, expected_stddev, 2),
        (date(2024, 1, 2), "A", 1, 0.0, 0.0, 1),
    ]


def make_alternating_closes(symbol, return_rate, num_closes=11):
    """Build minute closes whose returns alternate between ``return_rate`` and ``-return_rate``."""
    prices = [
        (1 + return_rate) ** ((n + 1) // 2) * (1 - return_rate) ** (n // 2)
        for n in range(num_closes)
    ]
    return make_price_series(symbol, prices, step=60)


def test_bitcoin_beta(result):
    ticks = (
        make_alternating_closes("BITCOIN", 0.125)
        + make_alternating_closes("A", -0.5)
        + make_alternating_closes("B", 0)
        + make_alternating_closes("C", 0.25, 10)
    )
    assert result("bitcoin_beta", ticks) == [
        ("A", 10, approx(-4), approx(-1)),
        ("B", 10, 0, None),
    ]


def test_watchlist_correlations(result):
    ticks = (
        make_alternating_closes("a", 0.125)
        + make_alternating_closes("B", -0.5)
        + make_alternating_closes("C", 0)
        + make_alternating_closes("D", 0.25, 10)
    )
    watchlists = [(1, 1, symbol) for symbol in "aaBD"] + [
        (2, 1, symbol) for symbol in "aBC"
    ]
    assert result(
        "watchlist_correlations",
        ticks + make_alternating_closes("E", 0.25),
        watchlists=watchlists,
    ) == [
        ("B", "a", 2, 10, approx(-1)),
        ("B", "C", 1, 10, None),
        ("C", "a", 1, 10, None),
    ]


def test_backtest_trend_rule(result):
    ticks = make_price_series(
        "A", [4.0, 4.0, 4.0, 4.0, 5.0, 6.0, 3.0, 4.5, 6.0, 7.5], step=60
    )
    ticks += make_price_series("A", [8.0, 10.0], step=60, start=HOUR)
    assert result("backtest_trend_rule", ticks) == [
        ("A", 5, 10, 4, 3, approx(1.2 * 0.5 * 1.25 * 1.25), approx(7.5 / 4 * 1.25)),
        *[("A", length, 10, 0, 0, 1.0, approx(7.5 / 4 * 1.25)) for length in (20, 60)],
    ]


def test_max_drawdown(result):
    ticks = make_price_series(
        "A", [8.0, 8.0, 2.0, 2.0, 7.9, 8.0, 16.0, 4.0]
    ) + make_price_series("B", [1.0, 1.0, 0.0])
    assert result("max_drawdown", ticks) == [
        ("A", 0.75, at(0), 8.0, at(2), 2.0, at(5)),
        ("B", 0.0, *[None] * 5),
    ]


def test_trailing_time_average(result):
    ticks = [("A", 7, 1.0), ("A", 307, 2.0), ("A", 307, 6.0), ("A", 307 + MICRO, 4.0)]
    assert [row[4:] for row in result("trailing_time_average", ticks)] == [
        (1, 1.0, 1.0, 1.0),
        (3, 3.0, 1.0, 6.0),
        (3, 3.0, 1.0, 6.0),
        (3, 4.0, 2.0, 6.0),
    ]


def test_time_weighted_average(result):
    ticks = [
        ("A", 0, 99.0),
        ("A", 0, 1.0),
        ("A", HOUR - 20, 5.0),
        ("B", HOUR - 60, 2.0),
    ]
    assert result("time_weighted_average", ticks) == [
        ("A", at(0), 80.0, 2.0),
        ("A", at(HOUR), 40.0, 5.0),
        ("B", at(0), 60.0, 2.0),
    ]


def test_sma_crossovers(result):
    # The price starts above its SMA, equals it, drops below it, then crosses back above.
    ticks = make_price_series("A", [1.0, 1.0, 1.0, 1.0, 5.0, 2.0, 1.0, 6.0])
    assert result("sma_crossovers", ticks) == [
        (7, "A", at(6), 1.0, 2.0, "down"),
        (8, "A", at(7), 6.0, 3.0, "up"),
    ]


def test_unchanged_quote_runs(result):
    quotes = (
        [(1.0, NAN)] * 3
        + [(0.0, 1.0)]
        + [(1.0, NAN)] * 2
        + [(1.0, None)] * 4
        + [(1.0, NAN)]
    )
    ticks = [("A", i * DAY, *quote) for i, quote in enumerate(quotes)]
    assert result("unchanged_quote_runs", ticks) == [
        ("A", 1, at(0), at(5 * DAY), 5, 1.0)
    ]


def test_poll_health(result):
    request_times = [0, 15, 30 - MICRO, 30 - MICRO, 100, HOUR - 1, HOUR]
    responses = [
        make_response(0, 1),
        make_response(0, 1),
        make_response(1, 17, "[]"),
        make_response(9, 0),
    ]
    responses += [
        make_response(2, 33 - MICRO, status=429),
        make_response(3, 34 - MICRO, status=400),
    ]
    responses += [make_response(4, 105, error="lost")]
    requests = [
        make_request(poll_id, seconds) for poll_id, seconds in enumerate(request_times)
    ]
    assert result("poll_health", requests=requests, responses=responses) == [
        (1, at(0), 6, 1, 1, 1, 1, 1, 1, 2, 3.0),
        (1, at(HOUR), 1, 1, 0, 0, 0, 0, 0, 1, None),
    ]


def test_pace_quote_requests(result):
    requests = [
        make_request(2, 0),
        make_request(1, 0),
        make_request(3, 42),
        make_request(4, 50),
        make_request(5, 500),
    ]
    responses = [
        make_response(1, 2),
        make_response(1, 2),
        make_response(2, 99),
        make_response(3, 41),
        make_response(9, 0),
    ]
    requests.append(make_request(6, 1, producer_id=2))
    assert result("pace_quote_requests", requests=requests, responses=responses) == [
        (1, 1, at(0), at(2), 0),
        (2, 1, at(17), at(27), 17_000_000),
        (3, 1, at(42), at(42), 0),
        (4, 1, at(57), at(67), 7_000_000),
        (5, 1, at(500), at(510), 0),
        (6, 2, at(1), at(11), 0),
    ]


def test_missing_coins(result):
    requests = [
        make_request(1, 1, 1, ["a", "b", "b", None]),
        make_request(2, 2, 2, ["a", "b"]),
    ]
    responses = [
        make_response(1, 1, '{"\\u0061": null}'),
        make_response(2, 2, '{"A": 1}'),
    ]
    requests = [*requests, make_request(3, 3)]
    responses = [*responses, make_response(3, 3, "[]")]
    assert result("missing_coins", requests=requests, responses=responses * 2) == [
        ("a", 2, 1, 1, at(2), at(2)),
        ("b", 2, 2, 2, at(1), at(2)),
    ]


def test_quote_age(result):
    timestamped_body = (
        '{"a": {"last_updated_at": 1704067210}, "b": {"last_updated_at": "1"}}'
    )
    responses = [
        make_response(1, 14.5, timestamped_body),
        make_response(2, 8.5, timestamped_body),
        make_response(3, 0, '{"A": 7}'),
    ]
    assert result("quote_age", responses=responses * 2) == [
        ("A", 3, 2, 1, 1.5, 4.5),
        ("B", 2, 0, 0, None, None),
    ]


def test_message_field_census(result):
    bodies = [b'{"price": "1", "price": 1}', b'{"pric\\u0065": 2, "x": {"symbol": 1}}']
    bodies += [b'{"price": "1", "symbol": null}', b'[{"price": 1}]']
    messages = [message(seq, body, seconds=seq) for seq, body in enumerate(bodies)]
    assert result("message_field_census", messages=messages) == [
        ("price", "number", 2, at(0), at(1), True),
        ("price", "string", 1, at(2), at(2), False),
        ("symbol", "null", 1, at(2), at(2), True),
        ("x", "object", 1, at(1), at(1), False),
    ]


def test_reconcile_topic_table(result):
    messages = [message(1, b"", 10), message(7, b"", 10 - MICRO), message(5, b"", 10)]
    messages += [message(8, b"", 0, partition=1)]
    assert result(
        "reconcile_topic_table", make_price_series("A", [1.0, 1.0]), messages
    ) == [
        (0, at(0), 3, 1, 1, 1, 7),
        (1, at(0), 1, 0, 0, 1, None),
    ]


def test_watchlist_prompts(result):
    ticks = make_price_series("b", [9.0, *[0.000001, 0.000002] * 100]) + [
        ("C", 0, 1234.5),
        ("D", 0, NAN),
    ]
    watchlists = [(1, 1, symbol) for symbol in "bbCD"] + [(2, 1, "E")]
    questions = [question(1, 0, " {x}? ", watchlist_id=1), question(2, 0)]
    context = "C 1234.500000\nb 0.000002"
    ticks.append(("E", 0, 1.0))
    assert result(
        "watchlist_prompts", ticks, watchlists=watchlists, questions=questions
    ) == [
        (1, 2, context, f"Analyze these prices: {context}. User Question:  {{x}}? "),
        (2, 0, "", "Analyze these prices: . User Question: "),
    ]


def test_question_symbol_prices(result):
    ticks = [
        ("A", 0, 2.0),
        ("A", MICRO, 7.0),
        ("A", HOUR, 3.0),
        ("A", HOUR + MICRO, 9.0),
    ]
    ticks += [("B-2", None, 1.0), ("C", 0, 1.0)]
    questions = [question(1, HOUR, "a, $A or b-2, not c-3?"), question(2, HOUR)]
    assert result("question_symbol_prices", ticks, questions=questions) == [
        (1, "A", 3.0, at(HOUR), 2.0, 0.5),
        (1, "B-2", None, None, None, None),
    ]


def test_stream_sliding_average(result):
    bodies = [payload("A", 10 - MICRO, 1), payload("A", 10, 3), payload("A", 10, None)]
    messages = [message(seq, body) for seq, body in enumerate(bodies)]
    assert result("stream_sliding_average", messages=messages) == [
        (at(-20), at(10), "A", 1, 1.0),
        (at(-10), at(20), "A", 3, 2.0),
        (at(0), at(30), "A", 3, 2.0),
        (at(10), at(40), "A", 2, 3.0),
    ]
