"""City-wide queries: daily profiles, traffic distribution, spatial analysis and the full exploration job."""

from pyspark.sql import DataFrame, SparkSession

from gridpulse.operators import distribution, profiles, spatial
from gridpulse.plans.explore import explore
from gridpulse.queries import inputs
from gridpulse.queries.inputs import FACTS_CTE, FLAGGED_CTE, HOURLY_CTE, TOTALS_CTE
from gridpulse.session import make_scratch_path
from gridpulse.sources.fact_table import write_parquet


def hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean traffic for each hour of the day."""
    return profiles.city_profile(inputs.load_readings(spark, data_dir)).select(
        "hour_of_day", "mean_traffic", "n_values"
    )


HOUR_PROFILE_SQL = f"""
WITH {FACTS_CTE}
SELECT hour(ts)::INT AS hour_of_day, avg(traffic) AS mean_traffic, count(traffic) AS n_values
FROM facts WHERE ts IS NOT NULL GROUP BY ALL"""


def weekend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean weekday and weekend traffic for each hour of the day."""
    return profiles.city_profile(inputs.load_readings(spark, data_dir)).drop(
        "mean_traffic", "n_values"
    )


WEEKEND_PROFILE_SQL = f"""
WITH {FACTS_CTE}
SELECT hour(ts)::INT AS hour_of_day,
       avg(traffic) FILTER (isodow(ts) <= 5) AS weekday_mean, avg(traffic) FILTER (isodow(ts) > 5) AS weekend_mean,
       count(traffic) FILTER (isodow(ts) <= 5) AS n_weekday, count(traffic) FILTER (isodow(ts) > 5) AS n_weekend
FROM facts WHERE ts IS NOT NULL GROUP BY ALL"""


def cluster_daily_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign squares to four clusters by daily profile, and write each cluster's mean profile and size."""
    assignments, clusters = profiles.cluster_profiles(
        profiles.daily_profiles(inputs.load_readings(spark, data_dir))
    )
    write_parquet(clusters, make_scratch_path(spark, "profile-clusters"))
    return assignments


def density_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 50-bin density histogram of total traffic per square."""
    return distribution.density_histogram(inputs.totals(spark, data_dir))


def log_density_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the density histogram of totals on a log scale, so that low-traffic squares are visible too."""
    return distribution.log_density_histogram(inputs.totals(spark, data_dir))


def _build_histogram_sql(values_sql: str) -> str:
    return f"""
WITH {TOTALS_CTE},
measured AS ({values_sql}),
extent AS (
    SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi,
           (hi - lo) / 50 AS width, count(*) AS n
    FROM measured),
numbered AS (SELECT *, unnest(range(1, 51))::INT AS bin_no FROM extent WHERE n > 0),
bins AS (
    SELECT *, lo + (bin_no - 1) * width AS bin_lo, if(bin_no = 50, hi, lo + bin_no * width) AS bin_hi FROM numbered)
SELECT bin_no, bin_lo, bin_hi, count(x) AS n_squares, count(x) / any_value(n * width) AS density
FROM bins LEFT JOIN measured ON x >= bin_lo AND (x < bin_hi OR bin_no = 50)
GROUP BY ALL"""


DENSITY_HISTOGRAM_SQL = _build_histogram_sql("SELECT total AS x FROM totals")
LOG_DENSITY_HISTOGRAM_SQL = _build_histogram_sql(
    "SELECT ln(1 + total) AS x FROM totals WHERE total > -1"
)


def total_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skewness and summary statistics of total traffic per square."""
    return distribution.total_skewness(inputs.totals(spark, data_dir))


TOTAL_SKEWNESS_SQL = f"""
WITH {TOTALS_CTE},
centred AS (SELECT total, total - avg(total) OVER () AS z FROM totals)
SELECT count(*) AS n_squares, avg(total) AS mean_total, min(total) AS min_total, max(total) AS max_total,
       CASE WHEN min(total) < max(total) THEN avg(z * z * z) / pow(avg(z * z), 1.5) END AS skew
FROM centred"""


def spatial_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 by 100 raster of traffic totals."""
    return spatial.spatial_grid(inputs.totals(spark, data_dir))


SPATIAL_GRID_SQL = f"""
WITH {TOTALS_CTE}
SELECT (square_id // 100)::INT AS grid_row, (square_id % 100)::INT AS grid_col,
       coalesce(totals.total, 0) AS total, totals.total IS NOT NULL AS has_data
FROM range(10000) cells(square_id) LEFT JOIN totals USING (square_id)"""


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected regions of squares whose totals exceed the upper IQR fence."""
    return spatial.hotspot_regions(inputs.totals(spark, data_dir))


HOTSPOT_REGIONS_SQL = f"""
WITH RECURSIVE {TOTALS_CTE},
spread AS (SELECT quantile_cont(total, 0.25) AS q1, quantile_cont(total, 0.75) AS q3 FROM totals),
hot AS (SELECT * FROM totals WHERE square_id >= 0 AND total > (SELECT q3 + 1.5 * (q3 - q1) FROM spread)),
reach(square_id, other) AS (
    SELECT square_id, square_id FROM hot
    UNION
    SELECT reach.square_id, hot.square_id FROM reach JOIN hot
    ON abs(hot.square_id // 100 - other // 100) + abs(hot.square_id % 100 - other % 100) = 1)
SELECT own.square_id, own.total, min(other) AS region_id, count(*) AS region_squares, sum(near.total) AS region_total
FROM reach JOIN hot own USING (square_id) JOIN hot near ON near.square_id = other
GROUP BY ALL"""


def explore_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full exploration job and return its summary metrics."""
    return explore(
        inputs.load_readings(spark, data_dir),
        make_scratch_path(spark, "explore"),
        inputs.load_watch_squares(spark, data_dir),
    )


EXPLORE_TRAFFIC_SQL = f"""
WITH {TOTALS_CTE}, {HOURLY_CTE}, {FLAGGED_CTE},
leader AS (SELECT * FROM ranking WHERE total_rank = 1),
busiest AS (SELECT * FROM flagged SEMI JOIN leader USING (square_id)),
peak AS (SELECT * FROM busiest WHERE side IS NOT NULL ORDER BY mean_traffic DESC, hour_ts LIMIT 1)
SELECT count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
       (SELECT square_id FROM leader) AS busiest_square, (SELECT total FROM leader) AS busiest_total,
       (SELECT count(*) FROM busiest) AS n_hours, (SELECT count(side) FROM busiest) AS n_anomalies,
       (SELECT mean_traffic FROM peak) AS peak_value, (SELECT hour_ts FROM peak) AS peak_ts,
       (SELECT hour_of_day FROM ({HOUR_PROFILE_SQL}) WHERE n_values > 0
        ORDER BY mean_traffic DESC, hour_of_day LIMIT 1) AS busiest_hour
FROM readings"""
