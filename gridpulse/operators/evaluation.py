"""Evaluation of forecasts against actuals.

A forecast is a ``predictions`` array whose i-th element corresponds to the square's i-th test point. The ``forecasts``
arguments below must also carry those points, in the ``test`` and ``test_hours`` arrays. Forecasts are joined as whole
arrays and exploded afterwards, so individual predictions are aggregated within their partition and never shuffled.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions.formatting import fixed, percent
from gridpulse.functions.statistics import (
    error_metrics,
    fence_columns,
    fence_side,
    quartiles,
)
from gridpulse.functions.values import finite_or_null
from gridpulse.operators.joins import salted_join
from gridpulse.operators.ranking import exact_quantiles
from gridpulse.operators.resample import hourly_means
from gridpulse.operators.splits import OPEN_ENDED_SPLIT, TrainTestSplit, split_series
from gridpulse.session import materialize

MULTI_STEP, ONE_STEP = "multi_step", "one_step"

# Default hour for failure analysis: a city-wide traffic surge.
SURGE_HOUR = datetime(2013, 12, 16, 15)

# Errors within this tolerance of a square's lowest error count as tied for the win.
TIE_TOLERANCE = 1e-6

# A square with more runs than this is salted across several tasks.
RUNS_PER_LANE = 2_000

RUN_COLUMNS = (
    "run_id",
    "square_id",
    "model_name",
    "protocol",
    "train_seconds",
    "infer_seconds",
)


def hourly_since(
    readings: DataFrame, split: TrainTestSplit = OPEN_ENDED_SPLIT
) -> DataFrame:
    """Compute hourly means from the start of the test period onwards. The filter is pushed down to the scan."""
    return hourly_means(readings.filter(~split.is_train("ts")))


def collect_actuals(
    hourly: DataFrame, split: TrainTestSplit = OPEN_ENDED_SPLIT
) -> DataFrame:
    """Collect each square's test points into arrays, with IQR fences computed over all of its input points."""
    series = split_series(
        hourly, split, quartiles=quartiles("mean_traffic")
    ).withColumns(fence_columns("quartiles"))
    return series.select(
        "square_id", "test", "test_hours", "lower_fence", "upper_fence"
    )


def join_runs_with_actuals(runs: DataFrame, square_actuals: DataFrame) -> DataFrame:
    """Left join runs to their square's actuals, salting squares with many runs to avoid skew."""
    run_counts = runs.groupBy("square_id").agg(F.count("*").alias("n_rows"))
    return salted_join(
        runs,
        square_actuals,
        run_counts,
        spread_by="run_id",
        rows_per_lane=RUNS_PER_LANE,
        how="left",
    )


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the run with the highest ``run_id`` per square, protocol and model. Tasks shuffle only their own latest."""
    latest_run_window = Window.partitionBy(
        "square_id", "protocol", "model_name"
    ).orderBy(F.desc("run_id"))
    return (
        runs.withColumn("age", F.row_number().over(latest_run_window))
        .filter("age = 1")
        .drop("age")
    )


def explode_steps(forecasts: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode to one row per test point: 1-based ``step``, ``hour_ts``, ``actual`` and ``prediction`` (finite or null).

    With ``keep_empty``, a forecast without test points yields one row of nulls.
    """
    explode_fn = F.posexplode_outer if keep_empty else F.posexplode
    index = F.col("place")
    return forecasts.select(
        "*", explode_fn("test").alias("place", "actual")
    ).withColumns(
        {
            "step": index + 1,
            "hour_ts": F.get("test_hours", index),
            "prediction": finite_or_null(F.get("predictions", index)),
        }
    )


def _scored_steps(forecasts: DataFrame) -> DataFrame:
    return explode_steps(forecasts).filter(F.col("prediction").isNotNull())


def align_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the steps present in both the forecast and the actuals. A null prediction still occupies its step."""
    steps = explode_steps(forecasts).filter(
        F.col("step") <= F.array_size("predictions")
    )
    return steps.select(
        "run_id", "step", "square_id", "model_name", "hour_ts", "actual", "prediction"
    )


def score(forecasts: DataFrame, by: Sequence[str] = RUN_COLUMNS) -> DataFrame:
    """Compute ``n_pairs``, ``mae``, ``rmse`` and ``mape`` per forecast. Errors are null, not zero, without pairs."""
    return (
        explode_steps(forecasts, keep_empty=True)
        .groupBy(*by)
        .agg(F.count("prediction").alias("n_pairs"), *error_metrics())
    )


def compare_models(scores: DataFrame) -> DataFrame:
    """Rank the scored runs by ``mae`` within each square and protocol."""
    rank_window = Window.partitionBy("square_id", "protocol").orderBy(
        F.round("mae", 6), "model_name"
    )
    return scores.filter("n_pairs > 0").select(
        "square_id",
        "protocol",
        "model_name",
        "run_id",
        "n_pairs",
        "mae",
        "rmse",
        "train_seconds",
        "infer_seconds",
        F.row_number().over(rank_window).alias("mae_rank"),
    )


def leaderboard(scores: DataFrame) -> DataFrame:
    """Aggregate coverage, wins (including ties), mean and median MAE, and training time per protocol and model."""
    model_key = ["protocol", "model_name"]
    best_mae = F.min("mae").over(Window.partitionBy("square_id", "protocol"))
    scores_with_wins = materialize(
        scores.filter("n_pairs > 0").withColumn(
            "wins", F.col("mae") <= best_mae + TIE_TOLERANCE
        )
    )
    summary = scores_with_wins.groupBy(*model_key).agg(
        F.count("*").alias("n_squares"),
        F.count_if("wins").alias("n_wins"),
        F.avg("mae").alias("mean_mae"),
        F.coalesce(F.sum("train_seconds"), F.lit(0.0)).alias("train_seconds"),
    )
    medians = exact_quantiles(
        scores_with_wins, "mae", {"median_mae": 0.5}, by=model_key
    )
    return summary.join(medians, model_key).select(
        *model_key, "n_squares", "n_wins", "mean_mae", "median_mae", "train_seconds"
    )


def error_at_hour(
    forecasts: DataFrame, hour: Column, id_columns: Sequence[str]
) -> DataFrame:
    """Compute each forecast's error at ``hour``, if it has a test point then. ``id_columns`` identify the forecast."""
    index = F.col("step") - 1
    actual = F.col("actual")
    abs_error = F.abs(F.col("actual") - F.col("prediction"))
    return (
        forecasts.withColumn("step", F.array_position("test_hours", hour).cast("int"))
        .filter("step > 0")
        .withColumns(
            {
                "actual": F.get("test", index),
                "prediction": finite_or_null(F.get("predictions", index)),
            }
        )
        .select(*id_columns, "step", "actual", "prediction")
        .withColumns(
            {
                "abs_error": abs_error,
                "pct_error": F.when(actual > 0, 100 * abs_error / actual),
            }
        )
    )


def error_at_peak_anomaly(forecasts: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Apply ``error_at_hour`` at each square's ``peak_ts``: the earliest hour of its highest anomalous test value."""
    peak = F.array_max(F.filter("test", lambda value: fence_side(value).isNotNull()))
    peak_ts = F.get("test_hours", F.array_position("test", peak).cast("int") - 1)
    return error_at_hour(
        forecasts.withColumn("peak_ts", peak_ts),
        F.col("peak_ts"),
        [*id_columns, "peak_ts"],
    )


def error_on_anomalies(forecasts: DataFrame) -> DataFrame:
    """Compute each model's MAE and bias separately for anomalous and normal hours."""
    signed_error = F.col("prediction") - F.col("actual")
    return (
        _scored_steps(forecasts)
        .groupBy(
            "model_name",
            "protocol",
            fence_side("actual").isNotNull().alias("is_anomaly"),
        )
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_distinct("square_id").alias("n_squares"),
            F.avg(F.abs(signed_error)).alias("mae"),
            F.avg(signed_error).alias("bias"),
        )
    )


def error_by_horizon(forecasts: DataFrame, steps_per_day: int = 24) -> DataFrame:
    """Compute the error of multi-step models by forecast horizon, in buckets of ``steps_per_day`` steps."""
    return (
        _scored_steps(forecasts.filter(F.col("protocol") == MULTI_STEP))
        .groupBy(
            "model_name",
            F.expr(f"int(place div {steps_per_day}) + 1").alias("horizon_day"),
        )
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_distinct("run_id").alias("n_runs"),
            *error_metrics(),
        )
        .drop("mape")
    )


def daily_error_sums(forecasts: DataFrame) -> DataFrame:
    """Compute ``n_pairs`` and the ``absolute`` and ``squared`` error sums per square, model, protocol and target date."""
    abs_error = F.abs(F.col("actual") - F.col("prediction"))
    return (
        _scored_steps(forecasts)
        .groupBy(
            "square_id",
            "model_name",
            "protocol",
            F.col("hour_ts").cast("date").alias("reading_date"),
        )
        .agg(
            F.count("*").alias("n_pairs"),
            F.sum(abs_error).alias("absolute"),
            F.sum(abs_error * abs_error).alias("squared"),
        )
    )


def performance_report(
    scores: DataFrame, watchlist: DataFrame | None = None
) -> DataFrame:
    """Add ``square_name`` (from the watchlist, defaulting to "Square <id>") and formatted metric columns to scores."""
    name = F.concat(F.lit("Square "), F.col("square_id").cast("string"))
    if watchlist is not None:
        names = watchlist.groupBy("square_id").agg(
            F.min("square_name").alias("square_name")
        )
        scores = scores.join(names, "square_id", "left")
        name = F.coalesce("square_name", name)
    return scores.withColumns(
        {
            "square_name": name,
            "mae_text": fixed("mae", 2),
            "rmse_text": fixed("rmse", 2),
            "mape_text": percent("mape"),
            "train_text": fixed("train_seconds", 2),
            "infer_text": fixed("infer_seconds", 2),
        }
    )
