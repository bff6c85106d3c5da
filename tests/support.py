"""Helpers that build small inputs and compare results."""

import io
import json
import math
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom import schemas

TABLES = (
    "price_ticks",
    "tick_messages",
    "quote_requests",
    "quote_responses",
    "watchlists",
    "analyst_questions",
)
START = datetime(2024, 1, 1)


def at(seconds):
    """Return the UTC timestamp ``seconds`` after ``START``, or None if ``seconds`` is None."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples and a Spark DDL schema. Naive timestamps are UTC."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema):
    """Build a DataFrame from tuples and a DDL schema."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def tick(seq, symbol, seconds, price, volume=1.0, source="feed"):
    """Build a row for the tick table."""
    event_time = None if seconds is None else at(seconds).isoformat()
    return (seq, event_time, symbol, price, volume, source, at(seconds))


def make_ticks_df(spark, rows):
    """Build a ticks DataFrame from ``(symbol, seconds, price[, volume])`` tuples, numbered from 1."""
    return make_df(
        spark, [tick(seq, *row) for seq, row in enumerate(rows, 1)], schemas.TICKS
    )


def payload(symbol, seconds, price, **extra_fields):
    """Serialize a tick to JSON bytes for use as a message payload."""
    fields = {
        "event_time": at(seconds).isoformat(),
        "symbol": symbol,
        "price": price,
        **extra_fields,
    }
    return json.dumps(fields).encode()


def make_messages_df(spark, payloads, first_seq=1):
    """Build a messages DataFrame from payloads, each timestamped ``seq`` seconds after ``START``."""
    rows = [
        (seq, 0, at(seq), None, body) for seq, body in enumerate(payloads, first_seq)
    ]
    return make_df(spark, rows, schemas.MESSAGE_SCHEMA)


def delete_last_commit(run):
    """Delete the latest checkpoint commit to simulate a crash after the batch wrote its output."""
    commits_dir = Path(run.checkpoint, "query", "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def run_duckdb_query(data_dir, statement):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _as_arrow(result):
    return result.toArrow() if isinstance(result, DataFrame) else result


def _row_sort_key(row):
    exact_keys = [
        (value is None, value) for value in row if not isinstance(value, float | None)
    ]
    floats = [value for value in row if isinstance(value, float)]
    float_keys = [math.inf if math.isnan(value) else value for value in floats]
    return [value is None for value in row], exact_keys, float_keys


def collect_rows(result, *columns):
    """Collect rows as tuples, sorted by the first column with nulls last."""
    table = _as_arrow(result)
    values = [
        map(_normalize_value, table[name].to_pylist())
        for name in columns or table.column_names
    ]
    return sorted(
        zip(*values), key=lambda row: (row[0] is None, row[0], _row_sort_key(row))
    )


def collect_column(result, column, by="seq"):
    """Collect the values of ``column``, sorted by the ``by`` column."""
    return [value for _, value in collect_rows(result, by, column)]


def collect_records(result):
    """Collect rows as dictionaries."""
    table = _as_arrow(result)
    return [dict(zip(table.column_names, row)) for row in collect_rows(table)]


def _values_equal(first, second):
    if isinstance(first, float) and isinstance(second, float):
        both_nan = math.isnan(first) and math.isnan(second)
        return both_nan or math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-13)
    return first == second


def _get_column_types(table):
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def assert_same_rows(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    pairs = zip(
        sorted(collect_rows(actual), key=_row_sort_key),
        sorted(collect_rows(expected), key=_row_sort_key),
    )
    for actual_row, expected_row in pairs:
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
