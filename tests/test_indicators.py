"""Tests comparing indicators with worked examples and pandas."""

import numpy as np
import pandas as pd
import pytest

from tests.support import collect_column, run_duckdb_query, make_ticks_df
from tickloom.operators.cuts import SEGMENT_ROWS_SETTING
from tickloom.operators.indicators import with_indicators
from tickloom.operators.ticks import normalize_ticks, symbol_series
from tickloom.plans.history import exponential_moving_average
from tickloom.plans.shared_sql import NORMALIZED_TICKS
from tickloom.session import configured
from tickloom.sources import datasets


def load_ordered_ticks(data_dir):
    return (
        run_duckdb_query(data_dir, f"SELECT * FROM {NORMALIZED_TICKS} ORDER BY ts, seq")
        .to_pandas()
        .set_index("seq")
    )


def assert_same_series(df, column, expected):
    actual = df.select("seq", column).toArrow().to_pandas().set_index("seq")[column]
    pd.testing.assert_series_equal(
        actual.sort_index(),
        expected.sort_index(),
        check_names=False,
        rtol=1e-9,
        atol=1e-12,
    )


@pytest.mark.parametrize(
    ("prices", "averages", "volatilities"),
    [
        (
            [100, 102, 101, 105, 107, 104, 110],
            [103.0, 103.8, 105.4],
            [0.026835, 0.035033],
        ),
        ([10, 11, None, 12, 13, 14, 15, 16], [14.0], [0.040195, 0.036792, 0.009589]),
        ([5, 0, 5, 5, 5, 5, 5, 5], [4.0, 4.0, 5.0, 5.0], [0.0]),
    ],
    ids=["plain", "missing price", "zero price"],
)
def test_indicators_are_null_until_window_is_full(
    spark, prices, averages, volatilities
):
    ticks_df = make_ticks_df(
        spark, [("A", step, price) for step, price in enumerate(prices)]
    )
    result = with_indicators(symbol_series(ticks_df)).to_frame().toArrow()
    for column, expected_tail in (("sma_5", averages), ("volatility", volatilities)):
        warm_up = [None] * (len(prices) - len(expected_tail))
        assert collect_column(result, column) == pytest.approx(
            warm_up + expected_tail, abs=1e-6
        )


@pytest.mark.parametrize("length", [2, 9])
def test_custom_window_lengths_match_pandas(spark, odd_dir, tiny_segments, length):
    def compute_volatility(prices):
        returns = prices.ffill().pct_change(fill_method=None)
        return returns.rolling(length).apply(
            lambda window: np.std(window, ddof=1), raw=True
        )

    series = symbol_series(normalize_ticks(datasets.ticks(spark, odd_dir)))
    result_df = with_indicators(series, length).to_frame()
    prices = load_ordered_ticks(odd_dir).groupby("symbol")["price"]
    assert_same_series(
        result_df, f"sma_{length}", prices.rolling(length).mean().droplevel("symbol")
    )
    assert_same_series(result_df, "volatility", prices.transform(compute_volatility))


def test_window_length_below_one_is_rejected(spark):
    with pytest.raises(ValueError, match="at least 1"):
        with_indicators(symbol_series(make_ticks_df(spark, [])), 0)


@pytest.mark.parametrize(
    ("data", "segment_rows"), [("odd_dir", 3), ("odd_dir", 10**6), ("data_dir", 200)]
)
def test_exponential_moving_average_matches_pandas(spark, request, data, segment_rows):
    input_dir = request.getfixturevalue(data)
    prices = load_ordered_ticks(input_dir).groupby("symbol")["price"]
    expected = prices.transform(
        lambda group: group.ewm(span=5, adjust=False, ignore_na=True).mean()
    )
    small_batch_config = {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}
    with configured(spark, {SEGMENT_ROWS_SETTING: segment_rows, **small_batch_config}):
        assert_same_series(
            exponential_moving_average(spark, input_dir), "ema_5", expected
        )
