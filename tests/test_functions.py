"""Tests comparing column expressions with Python's JSON, date and number handling."""

import json
import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import collect_column, make_df
from tickloom.functions import clock, json_text, numbers
from tickloom.operators.messages import PAYLOAD_SCHEMA

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
INVALID = object()


def evaluate(spark, values, data_type, expression):
    df = make_df(spark, list(enumerate(values)), f"seq int, value {data_type}")
    return collect_column(df.withColumn("result", expression(F.col("value"))), "result")


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return INVALID


@pytest.fixture(scope="module")
def texts():
    """Return synthetic JSON documents: valid, malformed and randomly mutated."""
    valid_docs = [
        '{"event_time": "t", "symbol": "A", "price": 1.5, "volume": -2e3, "source": "s"}',
        '{"a": [1, {"b": "}"}], "a": "1", "c\\u00e9": null, "d\\"": true, "": {}}',
        ' {"price": "7", "symbol": ["x", "]"]}\n',
        '[{"price": 1}]',
        '"text"',
        "-0.5",
        "null",
        "{}",
    ]
    malformed_docs = [
        "",
        "NaN",
        '{"price": NaN}',
        "{'a': 1}",
        "{} {}",
        "{},{}",
        "1],[2",
        "{}]",
        '{"a":1,}',
    ]
    rng = random.Random(3)
    mutated_docs = []
    for _ in range(3000):
        text = rng.choice(valid_docs[:4])
        offset = rng.randrange(len(text) + 1)
        insertion = rng.choice(["", "", *'{}[]",:\\ 0e-x\t'])
        mutated_docs.append(
            text[:offset] + insertion + text[offset + rng.choice([0, 1, 1, 99]) :]
        )
    return [*valid_docs, *malformed_docs, *mutated_docs]


def test_document_kind_matches_strict_parser(spark, texts):
    expected = [JSON_TYPES.get(type(parse_strict_json(text))) for text in texts]
    assert evaluate(spark, texts, "string", json_text.document_kind) == expected


def test_is_object_matches_strict_parser(spark, texts):
    def is_object(text):
        fields = json_text.parse_fields(text, PAYLOAD_SCHEMA)
        return json_text.is_object(text, fields).eqNullSafe(True)

    actual = dict(zip(texts, evaluate(spark, texts, "string", is_object)))
    assert actual == {text: isinstance(parse_strict_json(text), dict) for text in texts}


def test_member_names_and_types_match_strict_parser(spark, texts):
    def get_member_types(text):
        return F.transform(
            F.map_entries(json_text.parse_quoted_members(text)),
            lambda entry: F.array(
                json_text.unquote_key(entry["key"]),
                json_text.get_json_type(entry["value"]),
            ),
        )

    member_names = evaluate(spark, texts, "string", json_text.member_names)
    member_types = evaluate(spark, texts, "string", get_member_types)
    for text, actual_names, actual_types in zip(texts, member_names, member_types):
        parsed = parse_strict_json(text)
        if isinstance(parsed, dict):
            assert actual_names == list(parsed), text
            assert actual_types == [
                [name, JSON_TYPES[type(value)]] for name, value in parsed.items()
            ], text
        else:
            assert (actual_names, actual_types) == (None, None), text


def test_as_number_accepts_only_numbers_and_numeric_strings(spark):
    expected = {
        "1": 1.0,
        "-2.5e-3": -0.0025,
        "12345678901.234567": 12345678901.234567,
        '"3.5"': 3.5,
        '" 1e3 "': 1000.0,
        **dict.fromkeys(['"n/a"', '""', '"NaN"', '"1d"', "true", "null", "[1]", "{}"]),
    }
    actual = evaluate(
        spark, expected, "string", lambda text: json_text.as_number(F.parse_json(text))
    )
    assert actual == list(expected.values())


def test_parse_iso_applies_offsets_and_returns_null_for_malformed_input(spark):
    malformed = [
        "2024",
        "10:00:00",
        "2024-01-01",
        "2024-02-30T00:00:00",
        "2024-01-01T25:00:00",
    ]
    expected = {
        "2024-01-01T00:00:05": datetime(2024, 1, 1, 0, 0, 5),
        "2024-01-01T00:00:05.25Z": datetime(2024, 1, 1, 0, 0, 5, 250000),
        "2024-01-01T05:30:05+05:30": datetime(2024, 1, 1, 0, 0, 5),
        "2024-01-01T08:15": datetime(2024, 1, 1, 8, 15),
        "2024-01-01T08:15Z": datetime(2024, 1, 1, 8, 15),
        "2024-01-01T08:15-01:30": datetime(2024, 1, 1, 9, 45),
        "1969-12-31T23:59:59.000001": datetime(1969, 12, 31, 23, 59, 59, 1),
        **dict.fromkeys(
            [*malformed, "2024-01-01T08", "2024-01-01T08:15:", "soon", "", None]
        ),
    }
    assert evaluate(spark, expected, "string", clock.parse_iso) == list(
        expected.values()
    )


def test_timestamps_are_floored_and_formatted_in_utc_including_pre_epoch(spark):
    timestamps = [
        datetime(2024, 1, 1, 23, 59, 30),
        datetime(1969, 12, 31, 23, 59, 29, 999999),
    ]

    def apply_expr(expression):
        return evaluate(spark, timestamps, "timestamp", expression)

    assert apply_expr(lambda ts: clock.floor_time(ts, 30)) == [
        timestamps[0],
        datetime(1969, 12, 31, 23, 59),
    ]
    assert apply_expr(clock.utc_date) == [date(2024, 1, 1), date(1969, 12, 31)]
    assert apply_expr(clock.clock_label) == ["23:59:30", "23:59:29"]
    assert apply_expr(clock.iso_text) == [
        ts.isoformat(timespec="microseconds") for ts in timestamps
    ]


@pytest.mark.parametrize("decimals", [0, 2])
def test_format_dollars_matches_python_rounding(spark, decimals):
    prices = [
        1234567.891,
        2.675,
        0.125,
        42000.5,
        42001.5,
        -1.0,
        0.0,
        0.000004,
        0.005,
        0.5,
    ]
    prices += [2.0**53, 2.0**60, -(2.0**62)]
    actual = evaluate(
        spark, prices, "double", lambda price: numbers.format_dollars(price, decimals)
    )
    assert actual == [f"${price:,.{decimals}f}" for price in prices]


def test_finite_keeps_zero_and_negative_prices(spark):
    prices = [0.0, -1.0, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, prices, "double", numbers.finite) == [
        0.0,
        -1.0,
        None,
        None,
        None,
        None,
    ]


def test_exact_mean_rounds_decimal_value_half_up(spark):
    arrays = [
        [0.000001, 0.000002],
        [1.0000005],
        [-1.0000005],
        [1e30, 3.0, -1e30],
        [1e-300],
        [],
    ]
    actual = evaluate(spark, arrays, "array<double>", numbers.exact_mean_text)
    assert actual == ["0.000002", "1.000001", "-1.000001", "1.000000", "0.000000", None]
