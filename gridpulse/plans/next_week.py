"""Production forecast: select each square's best model, refit it on all data, persist it and forecast future hours."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.forecasting import stored
from gridpulse.forecasting.arima import STANDARD_ORDER
from gridpulse.forecasting.baselines import naive_forecasts
from gridpulse.forecasting.mlp import DEEP, L2_PENALTY, SHALLOW
from gridpulse.operators.evaluation import score
from gridpulse.operators.resample import hourly_means
from gridpulse.operators.splits import (
    MLP,
    OPEN_ENDED_SPLIT,
    TrainTestSplit,
    split_series,
    training_status,
)
from gridpulse.plans.studies import FORECAST_KEY, MLP_STUDY
from gridpulse.session import materialize, run_concurrently
from gridpulse.sources.csv_export import write_csv
from gridpulse.sources.fact_table import write_parquet

HORIZON = 168

# Model name -> (function that fits the model for storage, function that forecasts from the stored model).
CANDIDATE_MODELS = {
    "arima": (partial(stored.store_arima, order=STANDARD_ORDER), stored.continue_arima),
    "mlp_deep": (
        partial(stored.store_mlp, hidden=DEEP, l2_penalty=L2_PENALTY),
        stored.continue_mlp,
    ),
    "mlp_shallow": (
        partial(stored.store_mlp, hidden=SHALLOW, l2_penalty=L2_PENALTY),
        stored.continue_mlp,
    ),
    "last_day": (stored.store_last_day, stored.continue_last_day),
}


def forecast_next_week(
    readings: DataFrame,
    output_dir: str,
    split: TrainTestSplit = OPEN_ENDED_SPLIT,
    horizon: int = HORIZON,
) -> DataFrame:
    """Return one row per square with test points: its best model and ``predictions`` for the next ``horizon`` hours.

    The main study's models and the ``last_day`` baseline are scored on the open-ended test period. The model with the
    lowest MAE is selected, with ties broken by name. Writes ``scores``, ``winners``, ``models`` and ``forecasts`` as
    Parquet, and the CSV report ``without_forecast``, to ``output_dir``. A square that cannot be fitted is reported
    through its status and never fails the run.
    """
    series = split_series(hourly_means(readings), split).filter("n_test > 0")
    series = materialize(
        series.withColumns(
            {
                "status": training_status(MLP.min_train),
                "last_hour": F.array_max("test_hours"),
            }
        )
    )
    trainable = series.filter("status = 'ok'")
    test_forecasts = [
        model(trainable).withColumn("model_name", F.lit(name))
        for name, model in MLP_STUDY.models.items()
    ]
    test_forecasts.append(naive_forecasts(trainable).filter("model_name = 'last_day'"))
    scores = write_parquet(
        score(_union_by_name(test_forecasts), by=FORECAST_KEY), f"{output_dir}/scores"
    )
    best_name = F.min_by("model_name", F.struct("mae", "model_name")).alias(
        "model_name"
    )
    best_models = (
        scores.filter("mae IS NOT NULL")
        .groupBy("square_id")
        .agg(best_name, F.min("mae").alias("test_mae"))
    )
    best_models = write_parquet(best_models, f"{output_dir}/winners")

    full_series = trainable.join(best_models, "square_id").selectExpr(
        "square_id",
        "model_name",
        "last_hour",
        "concat(train, test) AS train",
        "n_train + n_test AS n_train",
    )
    full_series = materialize(
        full_series.withColumns(
            {"lo": F.array_min("train"), "hi": F.array_max("train")}
        )
    )
    refitted = (
        fit(full_series.filter(F.col("model_name") == name))
        for name, (fit, _) in CANDIDATE_MODELS.items()
    )
    forecasts = materialize(
        forecast_from_stored_models(
            write_parquet(_union_by_name(refitted), f"{output_dir}/models"), horizon
        )
    )

    results = series.join(
        best_models.join(forecasts.drop("n_train", "last_hour"), FORECAST_KEY),
        "square_id",
        "left",
    )
    results = results.selectExpr(
        "square_id",
        "n_train + n_test AS n_points",
        "last_hour",
        "if(failure IS NULL, status, 'failed') AS status",
        *[
            f"if(failure IS NULL, {name}, NULL) AS {name}"
            for name in ("model_name", "test_mae", "predictions")
        ],
        "failure",
    )
    hourly_forecasts = forecasts.selectExpr(
        "*", "posexplode(predictions) AS (place, prediction)"
    ).selectExpr(
        *FORECAST_KEY,
        "last_hour + (place + 1) * INTERVAL 1 HOUR AS hour_ts",
        "prediction",
    )
    without_forecast = results.filter("status != 'ok'").select(
        "square_id", "n_points", "status", "failure"
    )
    run_concurrently(
        readings.sparkSession,
        lambda: write_parquet(hourly_forecasts, f"{output_dir}/forecasts"),
        lambda: write_csv(without_forecast, f"{output_dir}/without_forecast"),
    )
    return results.drop("failure")


def forecast_from_stored_models(models: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Return ``predictions`` or a ``failure`` for every row of a stored ``models`` table, without retraining."""
    fitted = models.filter("failure IS NULL")
    failed = models.filter("failure IS NOT NULL")
    forecasts = [
        predict(fitted.filter(F.col("model_name") == name), horizon)
        for name, (_, predict) in CANDIDATE_MODELS.items()
    ]
    return _union_by_name([*forecasts, failed]).select(
        *stored.MODEL_KEY, "predictions", "failure"
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
