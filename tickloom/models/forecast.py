"""Next-minute forecasts from a symbol's lagged returns, trained only on earlier days."""

from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import MINUTE, utc_date
from tickloom.operators.bars import minute_returns, with_lagged_values
from tickloom.workspace import materialize

LAGS = 3
TEST_DAYS = 2

_MIN_PROBABILITY = 1e-9


@dataclass(frozen=True)
class Forecast:
    """Test set predictions and their mean loss, which is None if there are no predictions.

    The loss is also stored in the prediction column's metadata, which is preserved on write.
    """

    predictions: DataFrame
    test_loss: float | None
    summary: str


def build_train_test_split(
    ticks: DataFrame, lags: int = LAGS, test_days: int = TEST_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Build training and test sets of minute returns with lag features (``lag_1``, ...).

    The test set covers the last ``test_days`` dates in ``ticks``.
    """
    lag_names = [f"lag_{lag}" for lag in range(1, lags + 1)]
    lagged = with_lagged_values(
        minute_returns(ticks), "minute_return", "minute_start", MINUTE, lag_names
    )
    examples = materialize(lagged.dropna(), "examples")
    first_test_day = ticks.agg(
        F.date_sub(utc_date(F.max("ts")), test_days - 1)
    ).first()[0]
    is_test = utc_date("minute_start") >= F.lit(first_test_day)
    return examples.filter(~is_test), examples.filter(is_test)


def _lag_columns(examples: DataFrame) -> list[Column]:
    return [F.col(name) for name in examples.columns if name.startswith("lag_")]


def _fit_linear(
    estimator: Estimator, training: DataFrame, features: list[Column], label: Column
) -> Column:
    """Fit a linear model and return its linear predictor as a standalone column expression."""
    feature_names = [f"x{index}" for index in range(len(features))]
    labeled = training.select(*features, label).toDF(*feature_names, "label")
    model = estimator.fit(
        VectorAssembler(inputCols=feature_names, outputCol="features").transform(
            labeled
        )
    )
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))


def _evaluate_forecast(
    predictions: DataFrame, loss: Column, loss_name: str
) -> Forecast:
    mean_loss, count = predictions.agg(F.avg(loss), F.count("*")).first()
    metrics = {"loss": loss_name, "test_loss": mean_loss, "test_examples": count}
    metadata = {key: value for key, value in metrics.items() if value is not None}
    annotated = predictions.withMetadata(predictions.columns[-1], metadata)
    return Forecast(
        annotated, mean_loss, f"Test {loss_name} over {count} examples: {mean_loss}"
    )


def forecast_direction(training: DataFrame, test: DataFrame) -> Forecast:
    """Predict the probability of a positive return by logistic regression, and report log loss.

    Fitting requires both classes in the training set; otherwise the prediction is a constant.
    """
    went_up = F.col("minute_return") > 0
    n_examples, n_positive = training.agg(F.count("*"), F.count_if(went_up)).first()
    if 0 < n_positive < n_examples:
        log_odds = _fit_linear(
            LogisticRegression(),
            training,
            _lag_columns(training),
            went_up.cast("double"),
        )
        probability = 1 / (1 + F.exp(-log_odds))
    else:
        probability = F.lit((n_positive + 1) / (n_examples + 2))
    p_up = F.least(
        F.greatest(probability, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    predictions = test.select(
        "symbol", "minute_start", went_up.alias("went_up"), p_up.alias("p_up")
    )
    p_outcome = F.when(F.col("went_up"), F.col("p_up")).otherwise(1 - F.col("p_up"))
    return _evaluate_forecast(predictions, -F.log(p_outcome), "log loss")


def forecast_move_size(training: DataFrame, test: DataFrame) -> Forecast:
    """Predict the absolute return by least squares on its lags, and report mean squared error.

    If all training labels are equal, the prediction is that value; with no training data it is 0.
    """
    abs_return = F.abs("minute_return")
    min_label, max_label = training.agg(F.min(abs_return), F.max(abs_return)).first()
    if min_label != max_label:
        abs_lags = [F.abs(lag) for lag in _lag_columns(training)]
        prediction = _fit_linear(
            LinearRegression(solver="normal"), training, abs_lags, abs_return
        )
    else:
        prediction = F.lit(min_label or 0.0)
    predictions = test.select(
        "symbol",
        "minute_start",
        abs_return.alias("actual_move"),
        F.greatest(prediction, F.lit(0.0)).alias("predicted_move"),
    )
    error = F.col("predicted_move") - F.col("actual_move")
    return _evaluate_forecast(predictions, error * error, "mean squared error")
