"""Inputs shared by most queries, as DataFrames and as SQL common table expressions."""

from pyspark.sql import DataFrame, SparkSession

from gridpulse.operators.feeds import all_deliveries
from gridpulse.operators.resample import hourly_means
from gridpulse.operators.splits import OPEN_ENDED_SPLIT, TrainTestSplit, split_series
from gridpulse.operators.totals import square_totals
from gridpulse.sources.tables import read_table


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def load_watch_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watch_squares")


def totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return square_totals(load_readings(spark, data_dir))


def load_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_means(load_readings(spark, data_dir))


def load_series(
    spark: SparkSession, data_dir: str, split: TrainTestSplit = OPEN_ENDED_SPLIT
) -> DataFrame:
    return split_series(load_hourly_means(spark, data_dir), split)


def load_training_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the training period of each series, filtering early so that the test period is not scanned."""
    return split_series(
        hourly_means(
            load_readings(spark, data_dir).filter(OPEN_ENDED_SPLIT.is_train("ts"))
        )
    )


def load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_deliveries(
        read_table(spark, data_dir, "text_feed"),
        read_table(spark, data_dir, "epoch_feed"),
    )


FACTS_CTE = """
facts AS (SELECT square_id, ts, CASE WHEN isfinite(traffic) THEN traffic END AS traffic FROM readings)"""

TOTALS_CTE = """
totals AS (
    SELECT square_id, coalesce(fsum(traffic::DOUBLE ORDER BY traffic) FILTER (isfinite(traffic)), 0) AS total
    FROM readings GROUP BY square_id),
ranking AS (SELECT *, row_number() OVER (ORDER BY total DESC, square_id) AS total_rank FROM totals)"""

HOURLY_CTE = """
hourly AS (
    SELECT square_id, date_trunc('hour', ts) AS hour_ts, avg(traffic::DOUBLE) AS mean_traffic, count(*) AS n_values
    FROM readings WHERE ts IS NOT NULL AND isfinite(traffic) GROUP BY ALL)"""

FLAGGED_CTE = """
spread AS (
    SELECT square_id, quantile_cont(mean_traffic, 0.25) AS q1, quantile_cont(mean_traffic, 0.75) AS q3
    FROM hourly GROUP BY square_id),
fences AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM spread),
flagged AS (
    SELECT *, CASE WHEN mean_traffic < lower_fence THEN 'low' WHEN mean_traffic > upper_fence THEN 'high' END AS side
    FROM hourly JOIN fences USING (square_id))"""

POINTS_CTE = """
marked AS (SELECT *, hour_ts < TIMESTAMP '2013-12-16' AS is_train FROM hourly),
ranged AS (
    SELECT *,
           row_number() OVER (PARTITION BY square_id ORDER BY hour_ts) AS point_no,
           count(*) FILTER (is_train) OVER square AS n_train,
           min(mean_traffic) FILTER (is_train) OVER square AS lo,
           max(mean_traffic) FILTER (is_train) OVER square AS hi
    FROM marked WINDOW square AS (PARTITION BY square_id)),
points AS (
    SELECT *, point_no - n_train AS step, CASE WHEN hi = lo THEN 1 ELSE hi - lo END AS span,
           (mean_traffic - lo) / span AS scaled
    FROM ranged)"""


def parse_text_time_sql(text_expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text_expr}, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                      AND {text_expr} NOT LIKE '0000%' THEN try_strptime({text_expr}, '%Y-%m-%d %H:%M:%S') END"""


def parse_epoch_time_sql(millis_expr: str) -> str:
    return f"make_timestamp(CASE WHEN {millis_expr} BETWEEN -62135596800000 AND 253402300799999 THEN {millis_expr} END * 1000)"


DELIVERED_CTE = f"""
delivered AS (
    SELECT 'text' AS feed, row_id, batch_date, cell_id AS square_id, {parse_text_time_sql("time_text")} AS ts,
           (CASE WHEN isfinite(internet) THEN internet ELSE 0 END)::FLOAT AS traffic,
           coalesce(countrycode = 0, false) AS in_scope
    FROM text_feed
    UNION ALL
    SELECT 'epoch', row_id, batch_date, square_id, {parse_epoch_time_sql("epoch_ms")},
           (CASE WHEN isfinite(internet_traffic) THEN internet_traffic END)::FLOAT, true
    FROM epoch_feed),
usable AS (
    SELECT *, row_number() OVER (PARTITION BY square_id, ts ORDER BY feed DESC, row_id) AS copy_no
    FROM delivered WHERE in_scope AND square_id IS NOT NULL AND ts IS NOT NULL)"""
