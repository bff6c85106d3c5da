"""Check that approximate queries match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.support import run_duckdb_query, collect_records, collect_rows
from tickloom.operators.sketches import estimate_active_symbols, find_hot_symbols
from tickloom.plans import sketches, sketches_sql


def groups(estimates, exact, *keys):
    """Pair each group's row of estimates with its exact sorted values."""
    values_by_key = {
        tuple(map(row.get, keys)): row["sorted"] for row in exact.to_pylist()
    }
    rows = collect_records(estimates)
    assert len(rows) == len(values_by_key) > 0
    return [(row, values_by_key[tuple(map(row.get, keys))]) for row in rows]


def assert_quantiles(row, values, rank_error, **quantiles):
    for name, quantile in quantiles.items():
        lower_rank = bisect_left(values, row[name])
        upper_rank = bisect_right(values, row[name])
        assert lower_rank < upper_rank
        assert lower_rank <= (quantile + rank_error) * len(values)
        assert upper_rank >= (quantile - rank_error) * len(values)
    estimates = [row[name] for name in quantiles]
    assert estimates == sorted(estimates)


def test_price_quantiles(spark, folder):
    estimates = sketches.approx_price_quantiles(spark, folder)
    exact = run_duckdb_query(folder, sketches_sql.SORTED_DAILY_PRICES)
    for row, prices in groups(estimates, exact, "symbol", "tick_day"):
        assert row["ticks"] == len(prices)
        assert_quantiles(row, prices, 0.01, p05=0.05, p50=0.5, p95=0.95)


def test_tail_risk(spark, folder):
    exact = run_duckdb_query(folder, sketches_sql.SORTED_MINUTE_RETURNS)
    for row, returns in groups(
        sketches.approx_tail_risk(spark, folder), exact, "symbol"
    ):
        assert (row["minutes"], row["worst_return"]) == (len(returns), returns[0])
        assert_quantiles(row, returns, 0.002, p01=0.01, p05=0.05)


def test_arrival_lag(spark, folder):
    exact = run_duckdb_query(folder, sketches_sql.SORTED_ARRIVAL_LAGS)
    for row, lags in groups(
        sketches.approx_arrival_lag(spark, folder), exact, "source"
    ):
        assert (row["messages"], row["max_lag_us"]) == (len(lags), lags[-1])
        assert row["over_one_minute"] == sum(lag > 60_000_000 for lag in lags)
        assert_quantiles(row, lags, 0.001, p50_us=0.5, p95_us=0.95, p99_us=0.99)


def test_active_symbols(spark, folder):
    actual = collect_records(sketches.approx_active_symbols(spark, folder))
    expected = collect_records(
        run_duckdb_query(folder, sketches_sql.EXACT_ACTIVE_SYMBOLS)
    )
    for row, exact in zip(actual, expected, strict=True):
        assert (row["hour_start"], row["ticks"]) == (
            exact["hour_start"],
            exact["ticks"],
        )
        for name in ("hour_symbols", "day_symbols"):
            assert row[name] == pytest.approx(exact[name], rel=0.05, abs=2)


def test_duplicate_ticks_do_not_change_high_cardinality_estimate(spark):
    row_id = F.col("id")
    ticks = spark.range(200_000).select(
        row_id.cast("string").alias("symbol"),
        F.timestamp_seconds(row_id % 2 * 3600).alias("ts"),
    )
    baseline, with_duplicates = (
        collect_rows(estimate_active_symbols(df), "day_symbols", "hour_symbols")
        for df in (ticks.coalesce(1), ticks.union(ticks).repartition(7))
    )
    assert baseline == with_duplicates
    assert baseline[-1] == pytest.approx((200_000, 100_000), rel=0.05)


def test_finds_hot_symbols_among_many_rare_symbols(spark):
    row_id = F.col("id")
    symbol = (
        F.when(row_id % 100 == 0, "SPREAD")
        .when(row_id >= 98_900, "LATE")
        .when(row_id < 700, "ALMOST")
        .otherwise(row_id.cast("string"))
    )
    payload = F.to_json(F.struct(symbol.alias("symbol"))).cast("binary")
    hot_symbols = find_hot_symbols(
        spark.range(100_000).select(payload.alias("payload"))
    )
    assert collect_rows(hot_symbols) == [
        ("LATE", 1089, 100_000),
        ("SPREAD", 1000, 100_000),
    ]
