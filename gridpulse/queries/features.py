"""Train/test splits, scaling and feature tables for the forecasting models."""

from pyspark.sql import DataFrame, SparkSession

from gridpulse.operators import features, splits
from gridpulse.queries import inputs
from gridpulse.queries.inputs import HOURLY_CTE, POINTS_CTE


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each square's training set, test set and test week."""
    return splits.split_summary(inputs.load_hourly_means(spark, data_dir))


SPLIT_SUMMARY_SQL = f"""
WITH {HOURLY_CTE},
named AS (
    SELECT *, if(hour_ts < TIMESTAMP '2013-12-16', 'train', 'test') AS split_name FROM hourly
    UNION ALL
    SELECT *, 'test_week' FROM hourly WHERE hour_ts BETWEEN TIMESTAMP '2013-12-16' AND TIMESTAMP '2013-12-22')
SELECT square_id, split_name, count(*) AS n_hours, min(hour_ts) AS first_ts, max(hour_ts) AS last_ts,
       max(mean_traffic) AS peak
FROM named GROUP BY ALL"""


def fit_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which squares each model family can forecast, and why the others are excluded."""
    return splits.fit_status(inputs.load_readings(spark, data_dir))


FIT_STATUS_SQL = f"""
WITH {HOURLY_CTE},
needs AS (
    SELECT square_id, unnest(['arima', 'holt_winters', 'mlp', 'boosted_trees', 'recurrent']) AS model_family,
           unnest([48, 48, 48, 25, 146]) AS min_train, unnest([false, true, false, true, false]) AS one_week
    FROM (SELECT DISTINCT square_id FROM readings)),
sized AS (
    SELECT square_id, model_family, min_train, count(hour_ts) AS n,
           count(*) FILTER (hour_ts < TIMESTAMP '2013-12-16') AS n_train,
           count(DISTINCT mean_traffic) FILTER (hour_ts < TIMESTAMP '2013-12-16') AS n_different,
           count(*) FILTER (hour_ts >= TIMESTAMP '2013-12-16'
                            AND (NOT one_week OR hour_ts <= TIMESTAMP '2013-12-22')) AS n_test
    FROM needs LEFT JOIN hourly USING (square_id) GROUP BY ALL)
SELECT square_id, model_family, n_train, n_test,
       CASE WHEN n = 0 THEN 'no_values' WHEN n_test = 0 THEN 'no_test' WHEN n_train < min_train THEN 'too_short'
            WHEN n_different = 1 THEN 'constant' ELSE 'ok' END AS status
FROM sized"""


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each series using the range of its own training set."""
    return features.minmax_scale(inputs.load_hourly_means(spark, data_dir))


MINMAX_SCALE_SQL = f"""
WITH {HOURLY_CTE}, {POINTS_CTE}
SELECT square_id, hour_ts, if(is_train, 'train', 'test') AS split_name, mean_traffic, lo, hi, scaled FROM points"""


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lag and calendar features used to train the tree models."""
    return features.lag_features(inputs.load_training_series(spark, data_dir))


def _build_windows_cte(width: int) -> str:
    return f"""
{HOURLY_CTE}, {POINTS_CTE},
windows AS (
    SELECT *, list(scaled) OVER (PARTITION BY square_id ORDER BY hour_ts
                                 ROWS BETWEEN {width} PRECEDING AND 1 PRECEDING) AS history
    FROM points QUALIFY point_no > {width})"""


LAG_FEATURES_SQL = f"""
WITH {_build_windows_cte(24)}
SELECT square_id, hour_ts,
       list_reverse(history)
       || [hour(hour_ts), isodow(hour_ts) - 1, day(hour_ts), month(hour_ts)]::DOUBLE[] AS features,
       scaled AS target
FROM windows WHERE is_train"""


def sliding_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sliding training windows for the feed-forward networks, with a chronological validation split."""
    return features.sliding_sequences(inputs.load_training_series(spark, data_dir))


SLIDING_SEQUENCES_SQL = f"""
WITH {_build_windows_cte(24)}
SELECT square_id, hour_ts, (point_no - 24)::INT AS window_no, history AS features, scaled AS target,
       if(window_no <= 4 * (n_train - 24) // 5, 'fit', 'validation') AS subset_name
FROM windows WHERE is_train"""


def bridged_test_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build test windows for the recurrent networks. The earliest windows include the end of the training set."""
    return features.recurrent_test_sequences(inputs.load_series(spark, data_dir))


BRIDGED_TEST_SEQUENCES_SQL = f"""
WITH {_build_windows_cte(144)}
SELECT square_id, hour_ts, step::INT AS step, history AS features, scaled AS target,
       greatest(n_train - (point_no - 145), 0)::INT AS n_from_train
FROM windows WHERE NOT is_train AND n_train >= 144"""
