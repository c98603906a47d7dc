"""Serialize fitted models as table rows, and forecast from those rows later without retraining.

Each row holds a model's parameters and the ``recent`` observations that seed its next forecast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.forecasting.arima import SERIES_AT_ONCE, search_each
from gridpulse.forecasting.arma import Estimate, Likelihood, Order, extrapolate
from gridpulse.forecasting.fitting import FitSpec, BatchTrainer, fit_tasks
from gridpulse.forecasting.mlp import NETWORKS_AT_ONCE, restore_network, train_networks
from gridpulse.operators.features import LAGS, scale_array, unscale_array

MODEL_KEY = ("square_id", "model_name", "n_train", "last_hour", "lo", "hi")


def _columns_by_name(*names: str) -> dict:
    return {name: F.col(name) for name in names}


def store_arima(series: DataFrame, order: Order) -> DataFrame:
    """Fit an ARIMA model per square and return its parameters, last training values and last one-step residuals."""

    def report(model, task):
        recent = task.train[len(task.train) - order.p - order.d :]
        shocks = model.residuals[len(model.residuals) - order.q :]
        return {
            "ar": model.ar,
            "ma": model.ma,
            "constant": model.constant,
            "recent": recent,
            "shocks": shocks,
        }

    outputs = "ar array<double>, ma array<double>, constant double, recent array<double>, shocks array<double>"
    trainer = BatchTrainer(
        lambda tasks: search_each([Likelihood(task.train, order) for task in tasks]),
        SERIES_AT_ONCE,
    )
    spec = FitSpec(_columns_by_name("train"), trainer, report, outputs)
    return fit_tasks(series, spec, MODEL_KEY).withColumn("d", F.lit(order.d))


def continue_arima(models: DataFrame, horizon: int) -> DataFrame:
    """Forecast the next ``horizon`` points from the model rows returned by ``store_arima``."""

    def restore_model(task):
        return Estimate(
            Order(len(task.ar), task.d, len(task.ma)),
            None,
            task.ar,
            task.ma,
            task.constant,
            task.shocks,
        )

    def report(model, task):
        return {"predictions": extrapolate(model, task.recent, horizon)}

    inputs = _columns_by_name("ar", "d", "ma", "constant", "recent", "shocks")
    return fit_tasks(
        models,
        FitSpec(inputs, restore_model, report, "predictions array<double>"),
        MODEL_KEY,
        waves=1,
    )


def store_mlp(series: DataFrame, hidden: str, l2_penalty: float) -> DataFrame:
    """Train an MLP on each square's scaled training points and return its weights and the last lag window."""

    def train_batch(tasks):
        return train_networks([(task.train, hidden, l2_penalty) for task in tasks])

    spec = FitSpec(
        inputs={"train": scale_array("train")},
        train=BatchTrainer(train_batch, NETWORKS_AT_ONCE),
        report=lambda weights, task: {"weights": weights, "recent": task.train[-LAGS:]},
        outputs="weights array<float>, recent array<double>",
    )
    return fit_tasks(series, spec, MODEL_KEY).withColumn("hidden", F.lit(hidden))


def continue_mlp(models: DataFrame, horizon: int) -> DataFrame:
    """Recursively forecast the next ``horizon`` points from the model rows returned by ``store_mlp``."""

    def restore_model(task):
        return restore_network(task.hidden, task.weights)

    def report(network, task):
        return {"predictions": network.roll(task.recent, horizon)}

    spec = FitSpec(
        _columns_by_name("hidden", "weights", "recent"),
        restore_model,
        report,
        "predictions array<double>",
    )
    return fit_tasks(models, spec, MODEL_KEY, waves=1).withColumn(
        "predictions", unscale_array("predictions")
    )


def store_last_day(series: DataFrame, period: int = 24) -> DataFrame:
    """Return seasonal naive model rows, which need only each square's last ``period`` points."""
    return series.select(*MODEL_KEY, F.slice("train", -period, period).alias("recent"))


def continue_last_day(models: DataFrame, horizon: int) -> DataFrame:
    """Forecast the next ``horizon`` points by repeating the ``recent`` values."""
    predictions = F.expr(
        f"transform(sequence(0, {horizon - 1}), step -> recent[step % size(recent)])"
    )
    return models.select(*MODEL_KEY, predictions.alias("predictions"))
