"""Per-square time series diagnostics: stationarity, seasonality, autocorrelation and anomalies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.operators import (
    anomalies,
    correlation,
    decomposition,
    drift,
    incidents,
    stationarity,
)
from gridpulse.operators.resample import hourly_means
from gridpulse.operators.totals import busiest_square, square_totals
from gridpulse.queries import inputs
from gridpulse.queries.inputs import FLAGGED_CTE, HOURLY_CTE, TOTALS_CTE


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 24-point rolling mean and standard deviation for a visual stationarity check."""
    return stationarity.rolling_stats(inputs.load_hourly_means(spark, data_dir))


ROLLING_STATS_SQL = f"""
WITH {HOURLY_CTE}
SELECT square_id, hour_ts, mean_traffic,
       CASE WHEN count(*) OVER recent = 24 THEN avg(mean_traffic) OVER recent END AS rolling_mean,
       CASE WHEN count(*) OVER recent = 24 THEN stddev_samp(mean_traffic) OVER recent END AS rolling_std
FROM hourly WINDOW recent AS (PARTITION BY square_id ORDER BY hour_ts ROWS 23 PRECEDING)"""


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller test to check whether each series needs differencing."""
    return stationarity.adf_test(inputs.load_hourly_means(spark, data_dir))


def seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the 10-minute series into trend, daily seasonal and residual components."""
    return decomposition.seasonal_decompose(
        decomposition.ten_minute_series(inputs.load_readings(spark, data_dir))
    )


def _build_trend_cte(source: str, time_column: str, period: int) -> str:
    half_period = period // 2
    return f"""
trended AS (
    SELECT *, (row_number() OVER run - 1) % {period} AS phase, count(*) OVER (PARTITION BY square_id) AS n,
           (sum(observed) OVER (run ROWS BETWEEN {half_period} PRECEDING AND {half_period} FOLLOWING)
            - (lag(observed, {half_period}) OVER run + lead(observed, {half_period}) OVER run) / 2) / {period} AS centred
    FROM {source} WINDOW run AS (PARTITION BY square_id ORDER BY {time_column}))"""


SEASONAL_DECOMPOSE_SQL = f"""
WITH slots AS (
    SELECT square_id, time_bucket(INTERVAL 10 MINUTE, ts) AS slot_ts, avg(traffic::DOUBLE) AS observed
    FROM readings WHERE ts IS NOT NULL AND isfinite(traffic) GROUP BY ALL),
{_build_trend_cte("slots", "slot_ts", 144)},
phases AS (SELECT square_id, phase, avg(observed - centred) AS swing FROM trended WHERE n >= 288 GROUP BY ALL),
season AS (SELECT square_id, phase, swing - avg(swing) OVER (PARTITION BY square_id) AS seasonal FROM phases)
SELECT square_id, slot_ts, observed, CASE WHEN n >= 288 THEN centred END AS trend, seasonal,
       observed - centred - seasonal AS residual, if(n >= 288, 'ok', 'too_short') AS status
FROM trended LEFT JOIN season USING (square_id, phase)"""


def seasonal_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the strength of each square's 24-hour seasonality, to decide whether a seasonal model is worthwhile."""
    return decomposition.seasonal_strength(inputs.load_hourly_means(spark, data_dir))


SEASONAL_STRENGTH_SQL = f"""
WITH {HOURLY_CTE},
{_build_trend_cte("(SELECT square_id, hour_ts, mean_traffic AS observed FROM hourly)", "hour_ts", 24)},
swings AS (
    SELECT *, observed - centred AS d, avg(observed - centred) OVER (PARTITION BY square_id, phase) AS s FROM trended)
SELECT square_id, n AS n_hours, max(s) - min(s) AS amplitude,
       CASE WHEN var_pop(d) >= 1e-12 THEN 1 - var_pop(d - s) / var_pop(d) END AS strength
FROM swings WHERE n >= 48 GROUP BY ALL"""


def acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation up to lag 72."""
    return correlation.acf(inputs.load_hourly_means(spark, data_dir))


ACF_SQL = f"""
WITH {HOURLY_CTE},
centred AS (
    SELECT square_id, row_number() OVER (square ORDER BY hour_ts) AS t, count(*) OVER square AS n,
           mean_traffic - avg(mean_traffic) OVER square AS z
    FROM hourly WINDOW square AS (PARTITION BY square_id)
    QUALIFY min(mean_traffic) OVER square < max(mean_traffic) OVER square),
lagged AS (SELECT *, unnest(range(73))::INT AS lag_no FROM centred),
products AS (
    SELECT a.square_id, a.n, lag_no, sum(a.z * b.z) AS product
    FROM lagged a JOIN centred b ON b.square_id = a.square_id AND b.t = a.t - lag_no GROUP BY ALL),
ratios AS (SELECT *, product / first(product) OVER (PARTITION BY square_id ORDER BY lag_no) AS acf FROM products)
SELECT square_id, lag_no, acf,
       if(lag_no = 0, 0,
          1.959964 * sqrt((1 + 2 * coalesce(sum(acf * acf) FILTER (lag_no > 0) OVER earlier, 0)) / n)) AS band
FROM ratios
WINDOW earlier AS (PARTITION BY square_id ORDER BY lag_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial autocorrelation up to lag 72, to help choose an autoregressive order."""
    return correlation.pacf(inputs.load_hourly_means(spark, data_dir))


def iqr_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a square's traffic falls outside its IQR fences."""
    return anomalies.iqr_anomalies(inputs.load_hourly_means(spark, data_dir))


IQR_ANOMALIES_SQL = f"""
WITH {HOURLY_CTE}, {FLAGGED_CTE}
SELECT square_id, hour_ts, mean_traffic, lower_fence, upper_fence, side FROM flagged WHERE side IS NOT NULL"""


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each square's IQR fences, anomaly count and largest anomaly."""
    return anomalies.anomaly_summary(inputs.load_hourly_means(spark, data_dir))


ANOMALY_SUMMARY_SQL = f"""
WITH {HOURLY_CTE}, {FLAGGED_CTE}
SELECT square_id, count(*) AS n_hours, q1, q3, lower_fence, upper_fence, count(side) AS n_anomalies,
       max(mean_traffic) FILTER (side IS NOT NULL) AS peak_value,
       first(hour_ts ORDER BY mean_traffic DESC, hour_ts) FILTER (side IS NOT NULL) AS peak_ts
FROM flagged GROUP BY ALL"""


def busiest_square_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest square's hourly series with anomalous hours flagged."""
    readings = inputs.load_readings(spark, data_dir)
    busiest_readings = readings.filter(
        F.col("square_id") == busiest_square(square_totals(readings))
    )
    return anomalies.flag_anomalies(hourly_means(busiest_readings)).select(
        "square_id",
        "hour_ts",
        "mean_traffic",
        "lower_fence",
        "upper_fence",
        "is_anomaly",
    )


BUSIEST_SQUARE_ANOMALIES_SQL = f"""
WITH {TOTALS_CTE}, {HOURLY_CTE}, {FLAGGED_CTE}
SELECT square_id, hour_ts, mean_traffic, lower_fence, upper_fence, side IS NOT NULL AS is_anomaly
FROM flagged JOIN ranking USING (square_id) WHERE total_rank = 1"""


def citywide_anomaly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of anomalous squares per hour, to distinguish city-wide events from local ones."""
    return anomalies.citywide_anomaly_hours(inputs.load_hourly_means(spark, data_dir))


CITYWIDE_ANOMALY_HOURS_SQL = f"""
WITH {HOURLY_CTE}, {FLAGGED_CTE}
SELECT hour_ts, count(*) AS n_squares, count(*) FILTER (side = 'high') AS n_high,
       count(*) FILTER (side = 'low') AS n_low, count(side) / count(*) AS anomaly_share,
       first(square_id ORDER BY mean_traffic DESC, square_id) FILTER (side = 'high') AS top_square
FROM flagged GROUP BY hour_ts"""


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a low-cost outlier check on the raw readings using approximate quartiles."""
    return anomalies.approx_outlier_screen(inputs.load_readings(spark, data_dir))


def anomaly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group anomalies that are adjacent in time or on the grid into incidents, with their duration and extent."""
    return incidents.anomaly_incidents(
        anomalies.iqr_anomalies(inputs.load_hourly_means(spark, data_dir))
    )


def traffic_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between each square's training and test periods, to show where to retrain."""
    return drift.traffic_drift(inputs.load_hourly_means(spark, data_dir))


TRAFFIC_DRIFT_SQL = f"""
WITH {HOURLY_CTE},
parts AS (
    SELECT square_id, list(mean_traffic) FILTER (hour_ts < TIMESTAMP '2013-12-16') AS train,
           list(mean_traffic) FILTER (hour_ts >= TIMESTAMP '2013-12-16') AS test
    FROM hourly GROUP BY square_id HAVING train IS NOT NULL AND test IS NOT NULL),
sides AS (
    SELECT square_id, len(train) AS n_train, len(test) AS n_test, list_avg(train) AS train_mean,
           list_avg(test) AS test_mean, list_min(train) AS lo, list_max(train) AS hi, test
    FROM parts),
gaps AS (
    SELECT square_id, x, avg((mean_traffic <= x)::INT) FILTER (hour_ts < TIMESTAMP '2013-12-16')
                         - avg((mean_traffic <= x)::INT) FILTER (hour_ts >= TIMESTAMP '2013-12-16') AS gap
    FROM hourly JOIN (SELECT DISTINCT square_id, mean_traffic AS x FROM hourly) USING (square_id) GROUP BY ALL)
SELECT square_id, n_train, n_test, train_mean, test_mean, ks_distance,
       ks_distance > 1.358 * sqrt(1 / n_train + 1 / n_test) AS is_drifted,
       len(list_filter(test, lambda value: value < lo OR value > hi)) / n_test AS outside_share
FROM sides JOIN (SELECT square_id, max(abs(gap)) AS ks_distance FROM gaps GROUP BY square_id) USING (square_id)"""
