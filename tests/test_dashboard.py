"""Tests for the dashboard's window of latest ticks and ad hoc SQL on the tick table."""

import math
from datetime import datetime, timezone
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from tests.support import (
    START,
    assert_same_rows,
    at,
    collect_column,
    run_duckdb_query,
    collect_rows,
    make_ticks_df,
)
from tickloom import schemas
from tickloom.jobs.maintenance import compact_by_day
from tickloom.operators.dashboard import Dashboard, compute_dashboard_metrics
from tickloom.operators.lake import run_sql
from tickloom.plans.dashboard import (
    dashboard_as_of_question,
    dashboard_tiles,
    market_snapshot,
)
from tickloom.plans.dashboard_sql import DASHBOARD_AS_OF_QUESTION
from tickloom.session import configured
from tickloom.sources.tick_tables import TickTableSchemaError
from tickloom.streaming.ingest import start_ingest


def test_indicator_warm_up_restarts_within_dashboard_window(spark):
    prices = [100, 102, 101, 105, 107, 104, 110]
    ticks_df = make_ticks_df(
        spark, [("A", step, price) for step, price in enumerate(prices)]
    )
    snapshot = Dashboard.of(ticks_df, limit=5).snapshot().toArrow()
    assert collect_column(snapshot, "sma_5") == [None, None, None, None, 105.4]
    assert collect_column(snapshot, "volatility") == [None] * 5


def test_tiles_show_latest_finite_price_within_dashboard_window(spark):
    ticks = [("SOLANA", 0, 9.0), ("BITCOIN", 1, 1.0), ("BITCOIN", 1, 1234.5)]
    ticks += [("BITCOIN", 2, math.nan), ("ETHEREUM", 2, -1.0), (None, 3, 7.0)]
    assert collect_rows(Dashboard.of(make_ticks_df(spark, ticks), limit=5).tiles()) == [
        ("BITCOIN", "Bitcoin", 1234.5, "$1,234.50", at(3)),
        ("ETHEREUM", "Ethereum", -1.0, "$-1.00", at(3)),
        ("SOLANA", "Solana", 0.0, "$0.00", at(3)),
    ]


@pytest.mark.parametrize("query", [market_snapshot, dashboard_tiles])
def test_missing_table_returns_no_rows(spark, odd_dir, tmp_path, query):
    assert_same_rows(query(spark, str(tmp_path)), query(spark, odd_dir).limit(0))


def test_unreadable_table_raises_error(spark, tmp_path):
    # Simulate a corrupt Parquet file.
    (tmp_path / "price_ticks.parquet").write_text("not a Parquet file")
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        market_snapshot(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    ("limit", "prices"), [(2, [3.0, 4.0]), (4, [1.0, 2.0, 3.0, 4.0])]
)
def test_refreshed_dashboard_ignores_later_appends(spark, table, limit, prices):
    now = (datetime.now(timezone.utc).replace(tzinfo=None) - START).total_seconds()
    table.append(
        make_ticks_df(
            spark, [("A", 0, 1), ("A", now - 2, 2), ("A", now, 3), ("A", now, 4)]
        )
    )
    dashboard = Dashboard.refresh(spark, table, limit)
    table.append(make_ticks_df(spark, [("A", now + 1, 5.0)]))
    assert collect_column(dashboard.price_chart(), "price") == prices


def test_refresh_prunes_older_date_partitions(spark, any_table, side_table):
    ticks = [
        ("A", 86400 * day + step, 1.0 + step) for day in range(5) for step in range(150)
    ]
    side_table.append(make_ticks_df(spark, [*ticks, ("A", None, 1.0)]))
    compact_by_day(spark, side_table, any_table)
    # Corrupt the three oldest date partitions so that reading them would fail.
    table_dir = Path(any_table.folder(spark).removeprefix("file:"))
    corrupted = [
        file.write_text("damaged") for file in table_dir.glob("*-0[123]/*.parquet")
    ]
    assert len(corrupted) >= 3
    expected_df = Dashboard.of(side_table.read(spark, schemas.TICKS)).snapshot()
    assert_same_rows(Dashboard.refresh(spark, any_table).snapshot(), expected_df)


def test_externally_written_table_is_read_in_place(spark, any_table, topic, run):
    ticks = [("B", 9, price) for price in (3.0, math.nan, 1.0)] + [("A", 9, 7.0)] * 197
    ticks += [("A", 9, 2.0), (None, 9, 5.0), ("C", None, 1.0)]
    any_table.append(
        make_ticks_df(spark, ticks).drop("seq").withColumnRenamed("ts", "timestamp")
    )
    assert collect_rows(
        compute_dashboard_metrics(spark, any_table).drop("volatility")
    ) == [
        ("A", 198, at(9), 197, 7.0, 7.0, 7.0),
        ("B", 3, at(9), 3, 3.0, 2.0, None),
        ("C", 1, None, 0, None, None, None),
    ]
    assert collect_rows(run_sql(spark, any_table, "SELECT max(ts) FROM ticks")) == [
        (at(9),)
    ]
    with pytest.raises(TickTableSchemaError, match="adopt"):
        start_ingest(spark, topic, any_table, run)


def test_table_without_timestamp_column_is_rejected(spark, any_table):
    assert compute_dashboard_metrics(spark, any_table).isEmpty()
    any_table.append(make_ticks_df(spark, [("A", 0, 1.0)]).drop("ts"))
    with pytest.raises(TickTableSchemaError, match="adopt"):
        Dashboard.refresh(spark, any_table)


def test_as_of_dashboard_preserves_window_across_arrow_batches(spark, odd_dir):
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        result_df = dashboard_as_of_question(spark, odd_dir)
        assert_same_rows(result_df, run_duckdb_query(odd_dir, DASHBOARD_AS_OF_QUESTION))


def test_run_sql_binds_parameters_and_propagates_errors(spark, table):
    statement = "SELECT seq FROM ticks WHERE symbol = :symbol"
    assert run_sql(spark, table, statement, {"symbol": "B"}).isEmpty()
    table.append(make_ticks_df(spark, [("A", 0, 1.0), ("B", 0, 2.0)]))
    assert collect_rows(run_sql(spark, table, statement, {"symbol": "B"})) == [(2,)]
    with pytest.raises(AnalysisException):
        run_sql(spark, table, "SELECT cost FROM ticks")
