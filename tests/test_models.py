"""Validate models using brute-force search, dense linear algebra or holdout accuracy."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    assert_same_rows,
    at,
    run_duckdb_query,
    make_df,
    collect_records,
    collect_rows,
    make_ticks_df,
)
from tickloom.models import anomalies, clusters, factor, forecast, trend
from tickloom.operators.bars import minute_returns
from tickloom.plans import models, models_sql, quality
from tickloom.plans.shared_sql import NORMALIZED_TICKS, MINUTE_RETURNS

DAY = 86400
LAG_COLUMNS = ["lag_1", "lag_2", "lag_3"]


def assert_leading_loadings(loadings_df, folder):
    returns = run_duckdb_query(folder, f"FROM {MINUTE_RETURNS}").to_pandas()
    matrix = returns.pivot(
        index="symbol", columns="minute_start", values="minute_return"
    )
    actual = loadings_df.toArrow().to_pandas().set_index("symbol").sort_index()
    assert actual["minutes"].to_dict() == matrix.count(axis=1).to_dict()
    loadings = actual["loading"]
    matrix = matrix.fillna(0)
    assert loadings @ loadings == pytest.approx(1, abs=1e-6)
    assert loadings.sum() >= 0
    assert ((loadings @ matrix) ** 2).sum() >= 0.999 * np.linalg.norm(matrix, 2) ** 2


def test_market_factor_is_leading_singular_vector(spark, folder):
    assert_leading_loadings(models.market_factor(spark, folder), folder)


@pytest.mark.parametrize(
    "rivals", [[204], range(1000, 101_000)], ids=["one", "very many"]
)
def test_factor_converges_with_small_spectral_gap(spark, rivals):
    rows = [(f"S{n}", at(60 * n), 0.102 if n == 323 else 0.1) for n in (323, *rivals)]
    returns = make_df(
        spark, rows, "symbol string, minute_start timestamp, minute_return double"
    )
    dominant_df = factor.compute_factor_loadings(returns).where("symbol = 'S323'")
    assert abs(dominant_df.first().loading) == pytest.approx(1)


def test_factor_loading_is_null_for_constant_prices(spark):
    returns = minute_returns(
        make_ticks_df(spark, [("A", 60 * step, 1.0) for step in range(3)])
    )
    assert collect_rows(factor.compute_factor_loadings(returns)) == [("A", 2, None)]


def least_absolute_error(x, y):
    """Find the minimum MAE of a linear fit by ternary search, since MAE is convex in the slope."""

    def compute_mae(slope):
        residuals = y - slope * x
        return np.abs(residuals - np.median(residuals)).mean()

    max_slope = np.ptp(y) / np.diff(np.unique(x)).min()
    low, high = -max_slope, max_slope
    for _ in range(150):
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (
            (low, right) if compute_mae(left) < compute_mae(right) else (left, high)
        )
    return compute_mae(low)


def assert_best_fit_lines(trends_df, folder):
    daily_points = collect_records(run_duckdb_query(folder, models_sql.DAILY_POINTS))
    for line, day in zip(collect_records(trends_df), daily_points, strict=True):
        prices = np.array(day.pop("prices"))
        micros = np.array(day.pop("micros"))
        assert day | {"ticks": len(prices)} == {
            name: line[name] for name in [*day, "ticks"]
        }
        hours = (micros - micros.min()) / 3.6e9
        mae = np.abs(
            prices - line["start_price"] - line["slope_per_hour"] * hours
        ).mean()
        assert line["mean_abs_error"] == pytest.approx(mae, abs=1e-9 * prices.mean())
        assert mae <= 1.01 * least_absolute_error(hours, prices) + 1e-6 * prices.mean()


def test_trend_lines_minimize_absolute_error(spark, folder):
    assert_best_fit_lines(models.robust_price_trend(spark, folder), folder)


def test_trend_fit_stays_accurate_with_many_ticks_per_day(spark):
    rng = np.random.default_rng(5)
    hours = np.arange(80_000) / 3600
    prices = np.abs(
        100 + 2 * hours + np.sin(hours) + rng.standard_cauchy(len(hours)) / 10
    )
    ticks = make_ticks_df(
        spark, [("A", seconds, price) for seconds, price in enumerate(prices)]
    )
    [(mae,)] = collect_rows(trend.fit_daily_trends(ticks), "mean_abs_error")
    assert 1 - 1e-9 <= mae / least_absolute_error(hours, prices) <= 1.01


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(1, 9)), max_size=10))
def test_fit_line_matches_brute_force_over_point_pairs(points):
    x, y = np.array([(0, 3), (6, 3), *points], dtype=float).T
    min_mae = min(
        np.abs(y - y[i] - (y[j] - y[i]) / (x[j] - x[i]) * (x - x[i])).mean()
        for i, j in itertools.combinations(range(len(x)), 2)
        if x[i] != x[j]
    )
    _, _, mae, lower_bound = trend.fit_line(x, y, np.ones(len(x)))
    assert lower_bound - 1e-9 <= min_mae
    assert mae == pytest.approx(min_mae, rel=1e-3, abs=1e-9)


def held_out(predictions_df, folder):
    """Return the training set, and the test set joined with its predictions."""
    examples = run_duckdb_query(folder, models_sql.FORECAST_EXAMPLES).to_pandas()
    predictions = predictions_df.toArrow().to_pandas()
    predictions["minute_start"] = predictions["minute_start"].dt.tz_convert(None)
    test = examples[examples["is_test"]].merge(predictions, validate="one_to_one")
    assert len(test) == len(predictions) == examples["is_test"].sum() > 0
    return examples[~examples["is_test"]], test


def with_intercept(features):
    return np.column_stack([np.ones(len(features)), features])


def compute_roc_auc(scores, labels):
    """Return the probability that a positive example outscores a negative; ties count as half."""
    positives = np.asarray(scores)[labels]
    negatives = np.sort(np.asarray(scores)[~labels])
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def test_direction_forecast_matches_logistic_regression_baseline(spark, folder):
    train, test = held_out(models.next_move_classifier(spark, folder), folder)
    x = with_intercept(train[LAG_COLUMNS])
    weights = np.zeros(4)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ ((train["minute_return"] > 0) - probabilities)
        weights += np.linalg.lstsq(
            (x.T * probabilities * (1 - probabilities)) @ x, gradient
        )[0]

    def log_loss(p_up):
        return -np.log(np.where(test["went_up"], p_up, 1 - p_up)).mean()

    assert test["went_up"].equals(test["minute_return"] > 0)
    assert test["p_up"].between(0, 1, inclusive="neither").all()
    baseline = 1 / (1 + np.exp(-with_intercept(test[LAG_COLUMNS]) @ weights))
    assert log_loss(test["p_up"]) <= 1.01 * log_loss(baseline)
    assert compute_roc_auc(test["p_up"], test["went_up"]) >= 0.97 * compute_roc_auc(
        baseline, test["went_up"]
    )


def test_volatility_forecast_matches_least_squares_baseline(spark, folder):
    train, test = held_out(models.volatility_forecast(spark, folder), folder)
    features = with_intercept(train[LAG_COLUMNS].abs())
    weights = np.linalg.lstsq(features, train["minute_return"].abs())[0]
    baseline = with_intercept(test[LAG_COLUMNS].abs()) @ weights
    actual_moves = test["minute_return"].abs()
    assert test["actual_move"].equals(actual_moves)
    assert (test["predicted_move"] >= 0).all()
    mse = ((test["predicted_move"] - actual_moves) ** 2).mean()
    assert mse <= 1.02 * ((baseline - actual_moves) ** 2).mean()
    assert (
        actual_moves.corr(test["predicted_move"])
        >= 0.9 * np.corrcoef(baseline, actual_moves)[0, 1]
    )


@pytest.mark.parametrize("closes", [3, 4, 12])
def test_forecast_handles_small_training_sets(spark, closes):
    def make_alternating_ticks(start, count):
        return [
            ("A", start + 60 * step, 100.0 + step % 2 * 25) for step in range(count)
        ]

    splits = forecast.build_train_test_split(
        make_ticks_df(
            spark,
            make_alternating_ticks(0, closes) + make_alternating_ticks(5 * DAY, 6),
        ),
        1,
    )
    direction_rows = collect_rows(
        forecast.forecast_direction(*splits).predictions, "went_up", "p_up"
    )
    size_forecast = forecast.forecast_move_size(*splits)
    has_both_classes = closes > 3
    assert all(
        (p_up > 0.5) == (went_up and has_both_classes)
        for went_up, p_up in direction_rows
    )
    assert (size_forecast.test_loss < 1e-12) == has_both_classes
    assert (
        size_forecast.predictions.schema["predicted_move"].metadata["test_loss"]
        == size_forecast.test_loss
    )


def test_forecast_does_not_leak_test_data(spark):
    alternating_rows = [
        ("A", 60 * step, 100 + step % 2 + step % 7 / 100) for step in range(200)
    ]
    rising_rows = [("A", 5 * DAY + 60 * step, 100.0 + step) for step in range(50)]
    result = forecast.forecast_direction(
        *forecast.build_train_test_split(
            make_ticks_df(spark, alternating_rows + rising_rows), lags=1
        )
    )
    probabilities = np.array(collect_rows(result.predictions, "p_up"))
    assert probabilities.max() < 0.1
    assert result.test_loss == pytest.approx(-np.log(probabilities).mean())


def compute_inertia(points, labels):
    cluster_points = (points[labels == cluster] for cluster in set(labels))
    return sum(len(members) * members.var(axis=0).sum() for members in cluster_points)


def standardize(features):
    points = features[list(clusters.FEATURES)].to_numpy()
    return (points - points.mean(axis=0)) / points.std(axis=0)


def test_risk_clusters_have_exact_features_and_converge(spark, folder, tiny_segments):
    actual = models.symbol_risk_clusters(spark, folder).toArrow()
    assert_same_rows(
        actual.drop_columns("cluster"),
        run_duckdb_query(folder, models_sql.RISK_FEATURES),
    )
    points = standardize(actual.to_pandas())
    labels = actual["cluster"].to_numpy()
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).all()


@pytest.mark.parametrize("scatter", [5, 1e-4], ids=["scattered", "two tight groups"])
def test_risk_clusters_minimize_inertia(spark, scatter):
    rng = random.Random(2)
    coins = [
        (f"C{i}", rng.gauss(i % 2, scatter), rng.gauss(i % 2, scatter))
        for i in range(8)
    ]
    features = make_df(
        spark, coins, "symbol string, typical_move double, log_volume double"
    )
    actual = clusters.assign_risk_clusters(features).toArrow().to_pandas()
    points = standardize(actual)
    assignments = (
        np.array([0, *rest]) for rest in itertools.product(range(4), repeat=7)
    )
    min_inertia = min(compute_inertia(points, labels) for labels in assignments)
    assert compute_inertia(points, actual["cluster"].to_numpy()) == pytest.approx(
        min_inertia
    )


def test_flags_only_injected_anomalies(spark):
    rng = random.Random(4)
    rows = [
        ["CALM", step, rng.gauss(100, 0.05), rng.gauss(1e6, 1e4)] for step in range(300)
    ]
    rows += [["WILD", step, rng.gauss(100, 5), rng.gauss(10, 1)] for step in range(300)]
    # Inject a price jump that would be normal for the volatile symbol, and a 100x volume spike.
    rows[100][2] *= 1.05
    rows[200][3] *= 100
    flagged_df = anomalies.compute_anomaly_scores(make_ticks_df(spark, rows)).where(
        "is_anomaly"
    )
    cause_by_seq = dict(collect_rows(flagged_df, "seq", "cause"))
    assert list(cause_by_seq) == [*range(101, 107), 201]
    assert cause_by_seq[201] == "log_volume"


def test_every_normalized_tick_has_finite_anomaly_score(spark, odd_dir, tiny_segments):
    scored_ticks = quality.tick_anomaly_scores(spark, odd_dir).toArrow()
    assert collect_rows(scored_ticks, "seq") == collect_rows(
        run_duckdb_query(odd_dir, f"FROM {NORMALIZED_TICKS}"), "seq"
    )
    scores = scored_ticks["anomaly_score"].to_numpy()
    assert np.isfinite(scores).all() and (scores >= 0).all()
