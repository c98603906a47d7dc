"""Per-square forecasts, hyperparameter searches and end-to-end studies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.forecasting import (
    arima,
    baselines,
    holt_winters,
    lag_models,
    mlp,
    recurrent,
    trees,
)
from gridpulse.forecasting.fitting import explode_forecasts
from gridpulse.operators.splits import ONE_WEEK_SPLIT
from gridpulse.plans import next_week, studies
from gridpulse.queries import inputs
from gridpulse.queries.inputs import HOURLY_CTE, POINTS_CTE
from gridpulse.session import materialize, make_scratch_path
from gridpulse.sources.csv_export import write_csv
from gridpulse.sources.fact_table import write_parquet
from gridpulse.sources.tables import read_table


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics for three naive baseline forecasts."""
    return baselines.baseline_scores(inputs.load_series(spark, data_dir))


BASELINE_SCORES_SQL = f"""
WITH {HOURLY_CTE}, {POINTS_CTE},
tested AS (SELECT * FROM points WHERE NOT is_train AND n_train >= 24),
means AS (SELECT square_id, avg(mean_traffic) AS level FROM points WHERE is_train GROUP BY square_id),
errors AS (
    SELECT square_id, 'training_mean' AS model_name, mean_traffic AS actual, mean_traffic - level AS e
    FROM tested JOIN means USING (square_id)
    UNION ALL
    SELECT t.square_id, 'last_day', t.mean_traffic, t.mean_traffic - p.mean_traffic
    FROM tested t JOIN points p ON p.square_id = t.square_id AND p.step = (t.step - 1) % 24 - 23
    UNION ALL
    SELECT t.square_id, 'previous_value', t.mean_traffic, t.mean_traffic - p.mean_traffic
    FROM tested t JOIN points p ON p.square_id = t.square_id AND p.step = t.step - 1)
SELECT square_id, model_name, if(model_name = 'previous_value', 'one_step', 'multi_step') AS protocol,
       count(*) AS n_test, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, 100 * avg(abs(e / (actual + 1e-6))) AS mape
FROM errors GROUP BY ALL"""


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the test period with each square's stored lag model, feeding its predictions back as inputs."""
    return lag_models.recursive_forecast(
        inputs.load_series(spark, data_dir), read_table(spark, data_dir, "lag_models")
    )


_MODELLED_CTE = f"""
{HOURLY_CTE}, {POINTS_CTE},
models AS (
    SELECT * FROM lag_models
    WHERE isfinite(intercept) AND len(lag_weights) = 24 AND len(list_filter(lag_weights, lambda w: isfinite(w))) = 24),
modelled AS (
    SELECT *, list_resize(list_reverse(list(scaled) OVER before), 24, 0.0::DOUBLE) AS lags
    FROM points JOIN models USING (square_id)
    WINDOW before AS (PARTITION BY square_id ORDER BY hour_ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
    QUALIFY n_train > 0 AND NOT is_train)"""

RECURSIVE_FORECAST_SQL = f"""
WITH RECURSIVE {_MODELLED_CTE},
rolled(square_id, step, history) AS (
    SELECT square_id, 0::BIGINT, lags FROM modelled WHERE step = 1
    UNION ALL
    SELECT m.square_id, m.step, [intercept + list_dot_product(lag_weights, history)] || history[:23]
    FROM rolled r JOIN modelled m ON m.square_id = r.square_id AND m.step = r.step + 1)
SELECT square_id, hour_ts, step::INT AS step, history[1] * span + lo AS prediction
FROM rolled JOIN modelled USING (square_id, step)"""


def one_step_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one step ahead from observed values with each square's stored lag model."""
    return lag_models.one_step_forecast(
        inputs.load_series(spark, data_dir), read_table(spark, data_dir, "lag_models")
    )


ONE_STEP_FORECAST_SQL = f"""
WITH {_MODELLED_CTE}
SELECT square_id, hour_ts, step::INT AS step, mean_traffic AS actual,
       (intercept + list_dot_product(lag_weights, lags)) * span + lo AS prediction
FROM modelled"""


def holt_winters_given_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the test week with fixed Holt-Winters smoothing parameters: cheap and reproducible, with no fitting."""
    return holt_winters.forecast_with_weights(
        inputs.load_series(spark, data_dir, ONE_WEEK_SPLIT)
    )


HOLT_WINTERS_GIVEN_WEIGHTS_SQL = f"""
WITH RECURSIVE {HOURLY_CTE}, {POINTS_CTE},
training AS MATERIALIZED (
    SELECT square_id, list(mean_traffic ORDER BY hour_ts) AS y, list_avg(y[:24]) AS first_day
    FROM points WHERE is_train AND n_train >= 48 GROUP BY square_id),
smoothed(square_id, seen, level, trend, season) AS (
    SELECT square_id, 0, first_day, (list_avg(y[25:48]) - first_day) / 24,
           list_transform(y[:24], lambda v: v - first_day)
    FROM training
    UNION ALL
    SELECT square_id, seen + 1, new_level, 0.01 * (new_level - level) + 0.99 * trend,
           season[:seen % 24] || [0.1 * (value - level - trend) + 0.9 * term] || season[seen % 24 + 2:]
    FROM (SELECT smoothed.*, y[seen + 1] AS value, season[seen % 24 + 1] AS term,
                 0.2 * (value - term) + 0.8 * (level + trend) AS new_level
          FROM smoothed JOIN training USING (square_id) WHERE seen < len(y)))
SELECT square_id, hour_ts, step::INT AS step, level + step * trend + season[(point_no - 1) % 24 + 1] AS prediction
FROM points JOIN smoothed USING (square_id)
WHERE seen = n_train AND NOT is_train AND hour_ts <= TIMESTAMP '2013-12-22'"""


def forecast_holt_winters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the test week with Holt-Winters, fitting the smoothing parameters per square."""
    fits = holt_winters.forecast_holt_winters(
        inputs.load_series(spark, data_dir, ONE_WEEK_SPLIT)
    )
    return explode_forecasts(fits, "alpha", "beta", "gamma", "train_rmse")


def forecast_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the full test period from one ARIMA(5,1,3) fit per square."""
    return explode_forecasts(
        arima.forecast_arima(inputs.load_series(spark, data_dir)),
        "ar",
        "ma",
        "train_rmse",
    )


def backtest_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest ARIMA(5,0,5) walk-forward, refitting for each test point on the preceding ``n_history`` points."""
    forecasts = explode_forecasts(
        arima.backtest_arima(inputs.load_series(spark, data_dir)), "n_train"
    )
    return forecasts.withColumn("n_history", F.expr("n_train + step - 1")).drop(
        "n_train"
    )


def search_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank 18 ARIMA orders per square by AIC, and log the trials with their fit times."""
    trials = arima.search_arima(inputs.load_training_series(spark, data_dir))
    return write_parquet(trials, make_scratch_path(spark, "arima-trials")).drop(
        "train_seconds"
    )


def forecast_tuned_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the full test period with a per-square ARIMA order, selected by a unit-root test and AIC."""
    series = materialize(inputs.load_series(spark, data_dir).filter("n_test > 0"))
    orders = write_parquet(
        arima.choose_orders(series), make_scratch_path(spark, "arima-orders")
    )
    return explode_forecasts(
        arima.forecast_tuned_arima(series, orders), "p", "d", "q", "train_rmse"
    )


def forecast_mlp_shallow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the full test period with a one-layer MLP per square."""
    return explode_forecasts(
        mlp.forecast_mlp(inputs.load_series(spark, data_dir), mlp.SHALLOW), "one_step"
    )


def forecast_mlp_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the full test period with a three-layer MLP per square."""
    return explode_forecasts(
        mlp.forecast_mlp(inputs.load_series(spark, data_dir), mlp.DEEP), "one_step"
    )


def search_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ten MLP configurations per square on a holdout set, and log the trials with their fit times."""
    trials = mlp.search_mlp(inputs.load_training_series(spark, data_dir))
    return write_parquet(trials, make_scratch_path(spark, "mlp-trials")).drop(
        "train_seconds", "infer_seconds", "failure"
    )


def experiment_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ARIMA and MLP search trials for every square to one CSV log, and read it back."""
    series = materialize(inputs.load_training_series(spark, data_dir))
    trials = studies.experiment_log(arima.search_arima(series), mlp.search_mlp(series))
    return write_csv(trials, make_scratch_path(spark, "experiment-log")).drop(
        "train_seconds"
    )


def forecast_tuned_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one step ahead with each square's best MLP, and write all trials and the best configurations."""
    output_dir = make_scratch_path(spark, "tuned-mlp")
    series = materialize(inputs.load_series(spark, data_dir).filter("n_test > 0"))
    trials = write_parquet(mlp.search_mlp(series), f"{output_dir}/trials")
    best_configs = write_parquet(mlp.best_candidates(trials), f"{output_dir}/winners")
    fits = mlp.forecast_tuned_mlp(series, best_configs).withColumn(
        "predictions", F.col("one_step")
    )
    return explode_forecasts(fits, "hidden", "l2_penalty")


def forecast_lstm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one step ahead with a two-layer LSTM per square."""
    return explode_forecasts(
        recurrent.forecast_recurrent(inputs.load_series(spark, data_dir), "lstm")
    )


def forecast_gru(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one step ahead with a two-layer GRU per square."""
    return explode_forecasts(
        recurrent.forecast_recurrent(inputs.load_series(spark, data_dir), "gru")
    )


def forecast_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the test week with one boosted-tree model per square."""
    return explode_forecasts(
        trees.forecast_boosted_trees(
            inputs.load_series(spark, data_dir, ONE_WEEK_SPLIT)
        )
    )


def forecast_pooled_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the test week with a single boosted-tree model pooled across all squares."""
    fits = trees.forecast_pooled_trees(
        inputs.load_series(spark, data_dir, ONE_WEEK_SPLIT),
        make_scratch_path(spark, "pooled-trees"),
    )
    return explode_forecasts(fits, "one_step")


def forecast_study_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main study: log a hyperparameter search, then compare ARIMA with two feed-forward networks."""
    return studies.run_study(
        inputs.load_readings(spark, data_dir),
        make_scratch_path(spark, "study"),
        studies.MLP_STUDY,
    )


def forecast_study_recurrent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the one-step-ahead study, comparing walk-forward ARIMA with LSTM and GRU."""
    return studies.run_study(
        inputs.load_readings(spark, data_dir),
        make_scratch_path(spark, "study"),
        studies.RECURRENT_STUDY,
    )


def forecast_study_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the week-ahead study, comparing ARIMA and Holt-Winters with boosted trees."""
    return studies.run_study(
        inputs.load_readings(spark, data_dir),
        make_scratch_path(spark, "study"),
        studies.TREES_STUDY,
    )


def forecast_next_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each square's best model on all its data, persist it and forecast the week after the data ends."""
    return next_week.forecast_next_week(
        inputs.load_readings(spark, data_dir), make_scratch_path(spark, "next-week")
    )
