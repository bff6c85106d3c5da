"""Tests for tick message encoding and decoding. The malformed payloads are synthetic."""

import json
import math

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import (
    at,
    collect_column,
    make_messages_df,
    get_physical_plan,
    collect_records,
    collect_rows,
)
from tickloom.operators import messages
from tickloom.operators.ticks import filter_tradable_ticks
from tickloom.plans.topic import replay_ticks_to_topic
from tickloom.sources import datasets


def test_decode_nulls_only_invalid_fields(spark):
    payloads = [
        b'{"event_time": "2024-01-01T00:00:05.25", "symbol": "A", "price": 7, "x": 1}',
        b'{"event_time": "soon", "symbol": "A", "price": 1.5, "source": "s"}',
        b'{"price": "1.5", "volume": 2.0, "symbol": "A"}',
        b'{"price": {"price": 3}, "volume": "NaN", "Symbol": "B", "source": "s"}',
        b'{"price": 1, "price": 2}',
        b'{"price": 1, "volume": "x", "pric\\u0065": "x", "volume": 3}',
        b'{"price": 1, "volume": 2, "price": null, "volume": [3]}',
    ]
    assert collect_rows(messages.decode(make_messages_df(spark, payloads))) == [
        (1, "2024-01-01T00:00:05.25", "A", 7.0, None, None, at(5.25)),
        (2, "soon", "A", 1.5, None, "s", None),
        (3, None, "A", None, 2.0, None, None),
        (4, None, None, None, None, "s", None),
        (5, None, None, 2.0, None, None, None),
        (6, None, None, None, 3.0, None, None),
        (7, *[None] * 6),
    ]


def test_decode_returns_null_fields_unless_payload_is_single_json_object(spark):
    payloads = [None, b"", b"no", b'[{"price": 1}]', b'{"price": 1} x']
    payloads.append(b'{"price": 1, "not UTF-8": "\xff"}')
    decoded_rows = collect_rows(messages.decode(make_messages_df(spark, payloads)))
    assert decoded_rows == [(seq, *[None] * 6) for seq in range(1, 7)]


def test_validation_reports_first_error(spark):
    reason_by_payload = {
        b"[]": "not_object",
        b'{"price": "1", "volume": "1", "event_time": ""}': "bad_price",
        b'{"price": 1, "volume": false, "event_time": ""}': "bad_volume",
        b'{"price": 1, "volume": 1, "event_time": 17}': "bad_time",
        b'{"price": null, "unknown": "x"}': None,
        b"": None,
        None: None,
    }
    validated_df = messages.validate_messages(
        make_messages_df(spark, reason_by_payload)
    )
    assert collect_column(validated_df, "reason") == list(reason_by_payload.values())


def test_inspect_preserves_full_json_value(spark):
    value = {"z": "line\nbreak " * 20_000, "é": None, "A": [1, {"b": 2}]}
    inspected_df = messages.inspect(
        make_messages_df(spark, [json.dumps(value, indent=1).encode()])
    )
    [row] = collect_records(inspected_df)
    assert (row["json_kind"], row["member_names"]) == ("object", "A,z,é")
    assert json.loads(row["rendered"]) == value


def test_filters_do_not_duplicate_json_parsing(spark, odd_dir):
    ticks = messages.decode(datasets.messages(spark, odd_dir))
    filtered_df = filter_tradable_ticks(ticks).filter(F.col("source") == "feed")
    assert get_physical_plan(filtered_df).count("from_json") == get_physical_plan(
        ticks
    ).count("from_json")


def test_replayed_ticks_round_trip_without_precision_loss(spark, folder):
    def nullify_non_finite(value):
        return None if isinstance(value, float) and not math.isfinite(value) else value

    stored_ticks = (
        pq.read_table(f"{folder}/price_ticks.parquet").sort_by("seq").to_pylist()
    )
    for tick, row in zip(
        stored_ticks, collect_records(replay_ticks_to_topic(spark, folder)), strict=True
    ):
        expected = {name: nullify_non_finite(tick[name]) for name in messages.FIELDS}
        assert json.loads(row.pop("message")) == expected
        assert row == {"seq": tick["seq"], **expected}
