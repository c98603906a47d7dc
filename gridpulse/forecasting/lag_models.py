"""Inference with stored linear lag models. No fitting is needed, so everything runs as native Spark expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.statistics import minmax_inverse
from gridpulse.functions.values import is_finite
from gridpulse.operators.features import LAGS, scale_array


def filter_valid_models(lag_models: DataFrame) -> DataFrame:
    """Keep models with a finite intercept and exactly one finite weight per lag."""
    has_valid_weights = (F.array_size("lag_weights") == LAGS) & F.forall(
        "lag_weights", is_finite
    )
    return lag_models.filter(is_finite("intercept") & has_valid_weights)


def recursive_forecast(series: DataFrame, lag_models: DataFrame) -> DataFrame:
    """Forecast each square's test period recursively, feeding predictions back in as lag inputs."""
    path_sql = f"aggregate(sequence(0, int(n_test) - 1), tail, (history, place) -> array_append(history, {_prediction_sql()}))"
    with_path = _join_models(series, lag_models).withColumn("path", F.expr(path_sql))
    return _explode_steps(with_path, F.expr(f"path[place + {LAGS}]")).drop("actual")


def one_step_forecast(series: DataFrame, lag_models: DataFrame) -> DataFrame:
    """Predict each test point from the preceding actual values."""
    with_history = _join_models(series, lag_models).withColumn(
        "history", F.concat("tail", scale_array("test"))
    )
    return _explode_steps(with_history, F.expr(_prediction_sql()))


def _join_models(series: DataFrame, lag_models: DataFrame) -> DataFrame:
    """Join each square to its model and add ``tail``, its last scaled training values, left-padded with zeros."""
    last_values = F.slice("train", -F.least(F.size("train"), F.lit(LAGS)), LAGS)
    tail = F.slice(
        F.concat(F.array_repeat(F.lit(0.0), LAGS), scale_array(last_values)),
        -LAGS,
        LAGS,
    )
    joined = series.filter("n_train > 0 AND n_test > 0").join(
        filter_valid_models(lag_models), "square_id"
    )
    return joined.withColumn("tail", tail)


def _prediction_sql() -> str:
    """Build the SQL for the prediction at test index ``place``, given a ``history`` that starts with ``tail``."""
    terms = " + ".join(
        f"lag_weights[{lag}] * history[place + {LAGS - 1 - lag}]" for lag in range(LAGS)
    )
    return f"intercept + ({terms})"


def _explode_steps(squares: DataFrame, scaled_prediction: Column) -> DataFrame:
    return squares.selectExpr("*", "posexplode(test_hours) AS (place, hour_ts)").select(
        "square_id",
        "hour_ts",
        F.expr("place + 1").alias("step"),
        F.expr("test[place]").alias("actual"),
        minmax_inverse(scaled_prediction, F.col("lo"), F.col("hi")).alias("prediction"),
    )
