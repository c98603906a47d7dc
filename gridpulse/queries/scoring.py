"""Accuracy metrics and error analysis for forecasts submitted by external systems."""

from pyspark.sql import DataFrame, SparkSession

from gridpulse.functions.times import timestamp_ntz_literal
from gridpulse.operators import evaluation
from gridpulse.queries import inputs
from gridpulse.queries.inputs import FLAGGED_CTE, HOURLY_CTE
from gridpulse.session import make_scratch_path
from gridpulse.sources.csv_export import write_csv
from gridpulse.sources.tables import read_table


def _load_aligned_forecasts(
    spark: SparkSession, data_dir: str, latest_only: bool = False
) -> DataFrame:
    runs = read_table(spark, data_dir, "forecast_runs")
    actuals = evaluation.collect_actuals(
        evaluation.hourly_since(inputs.load_readings(spark, data_dir))
    )
    return evaluation.join_runs_with_actuals(
        evaluation.get_latest_runs(runs) if latest_only else runs, actuals
    )


def _load_aligned_forecasts_with_fences(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Join runs with actuals. Outlier fences are computed on the full series, so the training period is read too."""
    actuals = evaluation.collect_actuals(inputs.load_hourly_means(spark, data_dir))
    return evaluation.join_runs_with_actuals(
        read_table(spark, data_dir, "forecast_runs"), actuals
    )


STEPS_CTE = f"""
{HOURLY_CTE},
actuals AS (
    SELECT square_id, hour_ts, mean_traffic AS actual,
           (row_number() OVER (PARTITION BY square_id ORDER BY hour_ts))::INT AS step
    FROM hourly WHERE hour_ts >= TIMESTAMP '2013-12-16'),
runs AS (
    SELECT *, run_id = max(run_id) OVER (PARTITION BY square_id, protocol, model_name) AS is_latest FROM forecast_runs),
steps AS (
    SELECT * EXCLUDE (predictions), len(predictions) AS n_predicted,
           CASE WHEN isfinite(predictions[step]) THEN predictions[step] END AS prediction, actual - prediction AS e
    FROM runs LEFT JOIN actuals USING (square_id)),
scores AS (
    SELECT run_id, square_id, model_name, protocol, train_seconds, infer_seconds, is_latest, count(e) AS n_pairs,
           avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, 100 * avg(abs(e / (actual + 1e-6))) AS mape
    FROM steps GROUP BY ALL)"""


def align_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each prediction with its target hour and actual value."""
    return evaluation.align_forecasts(_load_aligned_forecasts(spark, data_dir))


ALIGN_FORECASTS_SQL = f"""
WITH {STEPS_CTE}
SELECT run_id, step, square_id, model_name, hour_ts, actual, prediction FROM steps WHERE step <= n_predicted"""


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and MAPE for each run."""
    return evaluation.score(
        _load_aligned_forecasts(spark, data_dir),
        by=["run_id", "square_id", "model_name", "protocol"],
    )


FORECAST_METRICS_SQL = f"""
WITH {STEPS_CTE}
SELECT run_id, square_id, model_name, protocol, n_pairs, mae, rmse, mape FROM scores"""


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest runs by MAE per square and protocol, with their training and inference times."""
    return evaluation.compare_models(
        evaluation.score(_load_aligned_forecasts(spark, data_dir, latest_only=True))
    )


MODEL_COMPARISON_SQL = f"""
WITH {STEPS_CTE}
SELECT square_id, protocol, model_name, run_id, n_pairs, mae, rmse, train_seconds, infer_seconds,
       (row_number() OVER (PARTITION BY square_id, protocol ORDER BY round(mae, 6), model_name))::INT AS mae_rank
FROM scores WHERE is_latest AND n_pairs > 0"""


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model's performance across all squares."""
    return evaluation.leaderboard(
        evaluation.score(_load_aligned_forecasts(spark, data_dir, latest_only=True))
    )


MODEL_LEADERBOARD_SQL = f"""
WITH {STEPS_CTE},
judged AS (
    SELECT *, min(mae) OVER (PARTITION BY square_id, protocol) AS best FROM scores WHERE is_latest AND n_pairs > 0)
SELECT protocol, model_name, count(*) AS n_squares, count(*) FILTER (mae - best <= 1e-6) AS n_wins,
       avg(mae) AS mean_mae, median(mae) AS median_mae, coalesce(sum(train_seconds), 0) AS train_seconds
FROM judged GROUP BY ALL"""


def error_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's forecast error at the hour of the city-wide traffic surge."""
    surge_hour = timestamp_ntz_literal(evaluation.SURGE_HOUR)
    return evaluation.error_at_hour(
        _load_aligned_forecasts(spark, data_dir),
        surge_hour,
        ["run_id", "square_id", "model_name"],
    )


ERROR_AT_TIME_SQL = f"""
WITH {STEPS_CTE}
SELECT run_id, square_id, model_name, step, actual, prediction, abs(e) AS abs_error,
       CASE WHEN actual > 0 THEN 100 * abs(e) / actual END AS pct_error
FROM steps WHERE hour_ts = TIMESTAMP '2013-12-16 15:00:00'"""


def error_at_peak_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's forecast error at its square's largest anomaly in the test period."""
    return evaluation.error_at_peak_anomaly(
        _load_aligned_forecasts_with_fences(spark, data_dir),
        ["run_id", "square_id", "model_name"],
    )


ERROR_AT_PEAK_ANOMALY_SQL = f"""
WITH {STEPS_CTE}, {FLAGGED_CTE}
SELECT run_id, square_id, model_name, hour_ts AS peak_ts, step, actual, prediction, abs(e) AS abs_error,
       CASE WHEN actual > 0 THEN 100 * abs(e) / actual END AS pct_error
FROM steps JOIN flagged USING (square_id, hour_ts) WHERE side IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY actual DESC, hour_ts) = 1"""


def error_on_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's forecast error in anomalous and normal hours."""
    return evaluation.error_on_anomalies(
        _load_aligned_forecasts_with_fences(spark, data_dir)
    )


ERROR_ON_ANOMALIES_SQL = f"""
WITH {STEPS_CTE}, {FLAGGED_CTE}
SELECT model_name, protocol, side IS NOT NULL AS is_anomaly, count(*) AS n_pairs,
       count(DISTINCT square_id) AS n_squares, avg(abs(e)) AS mae, avg(-e) AS bias
FROM steps JOIN flagged USING (square_id, hour_ts) WHERE e IS NOT NULL GROUP BY ALL"""


def error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each multi-step model's error by forecast horizon, in days."""
    return evaluation.error_by_horizon(_load_aligned_forecasts(spark, data_dir))


ERROR_BY_HORIZON_SQL = f"""
WITH {STEPS_CTE}
SELECT model_name, (step + 23) // 24 AS horizon_day, count(*) AS n_pairs, count(DISTINCT run_id) AS n_runs,
       avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM steps WHERE protocol = 'multi_step' AND e IS NOT NULL GROUP BY ALL"""


def export_performance_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the scores of all runs as CSV, with square names and fixed-precision metrics, and read them back."""
    scores = evaluation.score(_load_aligned_forecasts(spark, data_dir)).filter(
        "n_pairs > 0"
    )
    report = evaluation.performance_report(
        scores, inputs.load_watch_squares(spark, data_dir)
    )
    id_cols = ["run_id", "square_id", "square_name", "model_name"]
    metric_cols = ["mae", "rmse", "mape"]
    formatted_cols = ["mae_text", "rmse_text", "mape_text", "train_text"]
    return write_csv(
        report.select(*id_cols, *metric_cols, *formatted_cols),
        make_scratch_path(spark, "performance"),
    )


EXPORT_PERFORMANCE_CSV_SQL = f"""
WITH {STEPS_CTE},
names AS (SELECT square_id, min(square_name) AS name FROM watch_squares GROUP BY square_id)
SELECT run_id, square_id, coalesce(name, 'Square ' || square_id) AS square_name, model_name, mae, rmse, mape,
       printf('%.2f', mae) AS mae_text, printf('%.2f', rmse) AS rmse_text, printf('%.1f%%', mape) AS mape_text,
       CASE WHEN isfinite(train_seconds) THEN printf('%.2f', train_seconds) END AS train_text
FROM scores LEFT JOIN names USING (square_id) WHERE n_pairs > 0"""
