"""A small dataset covering the edge cases that the table schemas allow.

All data is synthetic, including the malformed payloads and the user questions.
"""

import json
import math
import random

import pyarrow.parquet as pq

from tests.support import make_arrow_table, at, payload, tick
from tickloom import schemas

DAY = 86400
BUSY = ["BITCOIN", "ETHEREUM", "SOLANA", "CAFÉ-星"]
RARE_SYMBOLS = ["bitcoin", " BITCOIN", "", "ÄHRE-2", "Ａ", "😀", None]
EDGE_CASE_PRICES = [None, None, None, 0.0, -1.0, math.nan, math.inf, -math.inf]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b"null",
    b"17",
    b'"ping"',
    b"true",
    b'[{"symbol": "BITCOIN", "price": 1}]',
    b"\xff\xfe",
    b'{"symbol": "\xff"}',
    b'{"symbol": "BITCOIN", "price": 2',
    b'{"symbol": "BITCOIN"} trailing',
    b"{'symbol': 'BITCOIN'}",
    b'{"event_time": "2024-02-30T00:00:00", "symbol": "BITCOIN", "price": 1}',
    b'{"event_time": "2024", "symbol": "BITCOIN", "price": 1}',
    b'{"event_time": "", "Price": 1, "meta": {"price": [1, {"symbol": "X"}]}}',
    b'{\n "event_time": "2024-01-01T05:30:07+05:30",\r\n "symbol": "\\u0053OLANA", "price": 3}',
    b'{"event_time": "2024-01-01T00:00:07Z", "symbol": "SOLANA", "price": "3", "volume": 1}',
    b'{"event_time": "2024-01-01T00:00:07Z", "symbol": "SOLANA", "price": 3, "volume": [1]}',
]


def _ticks(rng):
    rows = []
    # Time ranges that cross hour and day boundaries, separated by long gaps.
    for start in (3000, DAY - 400, 2 * DAY + 17):
        base_price = 100.0
        for seconds in range(start, start + 900, 20):
            base_price *= 1 + rng.gauss(0, 0.01)
            rows += [
                (symbol, seconds, round(base_price + rng.gauss(0, 0.2), 3))
                for symbol in BUSY
            ]
            rows.append(
                (
                    "BITCOIN",
                    seconds + rng.choice([0, 0.000001, 7.5]),
                    round(base_price, 1),
                )
            )
            rows.append(("PEGGED", seconds, 1.0, rng.choice([5.0] * 9 + [None])))
            rows.append(
                (rng.choice(BUSY + RARE_SYMBOLS), seconds, rng.choice(EDGE_CASE_PRICES))
            )
            rows.append(
                (
                    rng.choice(RARE_SYMBOLS),
                    seconds + 1,
                    rng.choice([1.0, 2.0, 2.5, 20.0]),
                )
            )
    rows += [("BITCOIN", 3300, 101.5, math.nan)] * 250
    rows += [("ETHEREUM", 3400.5, None, -1.0)] * 40
    rows += [("NEVER-PRICED", seconds, None, 0.0) for seconds in range(0, 3000, 75)]
    rows += [("LATE-START", step * 300, None) for step in range(15)]
    rows += [("LATE-START", step * 300, 5.0 + step % 4) for step in range(15, 40)]
    rows += [("RISING", step * 60, 1.0 + step, math.inf) for step in range(20)]
    rows += [
        ("BITCOIN", None, 5.0),
        ("TIMELESS", None, 5.0),
        (None, None, None, None, None),
    ]
    rng.shuffle(rows)
    return [tick(3 * index - 500, *row) for index, row in enumerate(rows)]


def _generate_messages(rng):
    arrivals = [(10, body) for body in MALFORMED_PAYLOADS]
    for start in (3000, DAY - 100):
        for seconds in range(start, start + 300, 10):
            for symbol in (
                "BITCOIN",
                "BITCOIN",
                rng.choice(BUSY),
                rng.choice(RARE_SYMBOLS),
            ):
                price = rng.choice([None, 0, -1, *[round(rng.gauss(100, 0.4), 2)] * 17])
                body = payload(
                    symbol, seconds, price, volume=rng.choice([1, None]), source="feed"
                )
                delay = rng.choice([0, 0, 0, 0, 5, 70, 130, DAY])
                arrivals += [(seconds + delay, body)] * rng.choice([1, 1, 1, 3])
    rng.shuffle(arrivals)
    return [
        (seq, seq % 4, at(seconds), None, body)
        for seq, (seconds, body) in enumerate(arrivals, 3600)
    ]


def _generate_polls(rng):
    edge_case_quotes = [
        {},
        None,
        7,
        '{"usd": 1}',
        {"usd": None},
        {"usd": "n/a"},
        {"usd": "3.5", "usd_24h_vol": "1e3"},
        {"usd": 0, "last_updated_at": "1704067200"},
        {"usd": 1, "usd_24h_vol": None},
        {"usd": 2, "last_updated_at": 1704067200.5},
    ]
    coins = ["bitcoin", "ethereum", "café-星", " padded", 'quo"ted', "a.b"]
    requests, responses = [], []
    for index in range(150):
        poll_id = (index - 75) * 2**56
        seconds = 3400 + rng.randrange(0, 400, 5)
        requested = rng.sample(coins, rng.randrange(1, 6))
        coin_ids = rng.choice(
            [requested] * 6
            + [None, [], [None], [*requested, None, "BITCOIN", *requested]]
        )
        producer_id = rng.choice([1, 1, 2])
        currency = rng.choice(["usd", None])
        requests.append((poll_id, producer_id, at(seconds), coin_ids, currency))
        body = json.dumps(
            {
                coin: (
                    rng.choice(edge_case_quotes)
                    if rng.random() < 0.15
                    else {
                        "usd": rng.randrange(90, 110),
                        "last_updated_at": 1704070600 + index // 4,
                    }
                )
                for coin in requested[rng.choice([0, 0, 1]) :]
            }
        )
        response = rng.choice(
            [(200, body, None)] * 25
            + [
                (429, body, None),
                (503, body, None),
                (200, body, "lost"),
                (None, body, None),
            ]
            + [(200, body[:-1], None), (200, "[]", None), (200, None, None)]
        )
        responses += [(poll_id, at(seconds + 0.25), *response)] * rng.choice(
            [0, 1, 1, 1, 1, 1, 4]
        )
    return requests, [*responses, (1, at(0), 200, '{"stray": {"usd": 1}}', None)]


def write_edge_case_data(data_dir):
    """Write the six tables to ``data_dir`` as Parquet files and return its path."""
    rng = random.Random(7)
    requests, responses = _generate_polls(rng)
    symbols = [
        *BUSY,
        *BUSY,
        *RARE_SYMBOLS,
        "PEGGED",
        "RISING",
        "NEVER-PRICED",
        "UNKNOWN",
    ]
    slots = [1, 2, 3, None]
    watchlist_rows = [
        (rng.randrange(8), rng.choice(slots), rng.choice(symbols)) for _ in range(70)
    ]
    question_texts = [
        None,
        "",
        "Is Bitcoin calmer than $solana, or bitcoin-cash?",
        "café-星 vs.\nÄhre-2 {coin} 100%s",
        "timeless or never-priced?",
        "😀" * 4000,
        "x" * 4001,
    ]
    time_offsets = [
        -5,
        0,
        3000,
        3300,
        3300,
        3400.5,
        3899,
        7000,
        DAY,
        2 * DAY + 17,
        3 * DAY,
    ]
    demo_flags = [True, False, False, None]
    questions = [
        (
            question_id,
            at(rng.choice(time_offsets)),
            rng.choice([0, 0, 1, 2, 99, None]),
            rng.choice(demo_flags),
            rng.choice([True, True, True, False, None]),
            rng.choice(question_texts),
        )
        for question_id in range(90)
    ]
    tables = {
        "price_ticks": (_ticks(rng), schemas.TICKS),
        "tick_messages": (_generate_messages(rng), schemas.MESSAGE_SCHEMA),
        "quote_requests": (requests, schemas.REQUEST_SCHEMA),
        "quote_responses": (responses, schemas.RESPONSE_SCHEMA),
        "watchlists": (watchlist_rows, schemas.WATCHLIST_SCHEMA),
        "analyst_questions": (questions, schemas.QUESTION_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(make_arrow_table(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)
