"""Data quality, ranking, extract and resampling queries on the fact table."""

from pyspark.sql import DataFrame, SparkSession

from gridpulse.operators import extracts, gaps, quality, resample, totals
from gridpulse.queries import inputs
from gridpulse.queries.inputs import FACTS_CTE, HOURLY_CTE, TOTALS_CTE


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, square and missing-value counts and the time range, as a sanity check for a new table."""
    return quality.quality_report(inputs.totals(spark, data_dir))


QUALITY_REPORT_SQL = f"""
WITH {FACTS_CTE}
SELECT count(*) AS n_rows, count(DISTINCT square_id) AS n_squares, min(ts) AS first_ts, max(ts) AS last_ts,
       (epoch_us(max(ts)) - epoch_us(min(ts))) // 86400000000 + 1 AS n_days,
       count(*) - count(square_id) AS missing_square, count(*) - count(ts) AS missing_ts,
       count(*) - count(traffic) AS missing_traffic
FROM facts"""


def approx_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active squares, missing values and traffic quantiles per day, using approximate aggregates."""
    return quality.approx_daily_quality(inputs.load_readings(spark, data_dir))


def square_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data coverage of each square for every day on which it has readings."""
    return quality.day_coverage(inputs.load_readings(spark, data_dir))


SQUARE_DAY_COVERAGE_SQL = f"""
WITH {FACTS_CTE},
days AS (
    SELECT square_id, ts::DATE AS reading_date, count(*) AS n_rows, count(*) - count(traffic) AS n_missing,
           (count(DISTINCT hour(ts) * 6 + minute(ts) // 10) FILTER (traffic IS NOT NULL))::INT AS n_slots
    FROM facts WHERE ts IS NOT NULL GROUP BY ALL)
SELECT square_id, reading_date, (row_number() OVER (PARTITION BY square_id ORDER BY reading_date))::INT AS day_no,
       n_rows, n_missing, n_slots, n_slots / 144 AS coverage
FROM days"""


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the hourly series. They matter because lags, windows and seasonal periods are row-based."""
    return quality.series_gaps(inputs.load_readings(spark, data_dir))


SERIES_GAPS_SQL = f"""
WITH {HOURLY_CTE},
gaps AS (
    SELECT square_id, lag(hour_ts) OVER (PARTITION BY square_id ORDER BY hour_ts) + INTERVAL 1 HOUR AS gap_start,
           hour_ts - INTERVAL 1 HOUR AS gap_end
    FROM hourly QUALIFY gap_start <= gap_end)
SELECT g.square_id, gap_start, gap_end, date_diff('hour', gap_start, gap_end) + 1 AS n_hours, count(ts) AS n_blank_rows
FROM gaps g LEFT JOIN readings r ON r.square_id = g.square_id AND ts >= gap_start AND ts < gap_end + INTERVAL 1 HOUR
GROUP BY ALL"""


def top_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest squares and their share of total traffic."""
    return totals.top_squares(inputs.totals(spark, data_dir))


TOP_SQUARES_SQL = f"""
WITH {TOTALS_CTE}
SELECT square_id, total_rank::INT AS total_rank, total, total / nullif(sum(total) OVER (), 0) AS traffic_share
FROM ranking QUALIFY total_rank <= 10"""


def top_squares_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic totals for the five busiest squares."""
    return totals.top_squares_daily(
        inputs.load_readings(spark, data_dir), inputs.totals(spark, data_dir)
    )


def required_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each watched square is present in the fact table."""
    watched = inputs.load_watch_squares(spark, data_dir)
    return totals.check_watched_squares(
        totals.totals_for_squares(inputs.load_readings(spark, data_dir), watched),
        watched,
    )


REQUIRED_SQUARES_SQL = f"""
WITH {FACTS_CTE},
found AS (SELECT square_id, count(*) AS n, coalesce(sum(traffic), 0) AS total FROM facts GROUP BY square_id)
SELECT DISTINCT square_id, n IS NOT NULL AS is_present, coalesce(n, 0) AS n_rows, total
FROM watch_squares LEFT JOIN found USING (square_id)"""


def watched_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw readings of the busiest square and the watched squares."""
    readings = inputs.load_readings(spark, data_dir)
    watched = inputs.load_watch_squares(spark, data_dir)
    return extracts.watched_series(readings, totals.square_totals(readings), watched)


WATCHED_SERIES_SQL = f"""
WITH {FACTS_CTE}, {TOTALS_CTE}
SELECT * FROM (
    SELECT square_id, ts, traffic, total_rank = 1 AS is_busiest,
           square_id IN (SELECT square_id FROM watch_squares) AS is_watched
    FROM facts JOIN ranking USING (square_id) WHERE ts IS NOT NULL)
WHERE is_busiest OR is_watched"""


def head_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest readings of each square as a preview."""
    return extracts.head_per_series(inputs.load_readings(spark, data_dir))


HEAD_PER_SERIES_SQL = f"""
WITH {FACTS_CTE}
SELECT square_id, (row_number() OVER (PARTITION BY square_id ORDER BY ts))::INT AS row_no, ts, traffic
FROM facts WHERE ts IS NOT NULL QUALIFY row_no <= 10"""


def first_n_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings from each square's first 14 days with data."""
    return extracts.first_n_days(inputs.load_readings(spark, data_dir))


FIRST_N_DAYS_SQL = f"""
WITH {FACTS_CTE},
opening AS (
    SELECT *, (dense_rank() OVER (PARTITION BY square_id ORDER BY ts::DATE))::INT AS day_no
    FROM facts WHERE ts IS NOT NULL QUALIFY day_no <= 14)
SELECT *, count(*) OVER square AS slice_rows, max(traffic) OVER square AS slice_peak
FROM opening WINDOW square AS (PARTITION BY square_id)"""


def resample_hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each square's readings to hourly means."""
    return inputs.load_hourly_means(spark, data_dir)


RESAMPLE_HOURLY_MEAN_SQL = f"WITH {HOURLY_CTE} SELECT * FROM hourly"


def resample_daily_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each square's readings to daily totals, filling empty days with zero."""
    return resample.daily_sums(inputs.load_readings(spark, data_dir))


RESAMPLE_DAILY_SUM_SQL = f"""
WITH {FACTS_CTE},
calendar AS (
    SELECT square_id, unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS reading_date
    FROM facts GROUP BY square_id)
SELECT c.square_id, reading_date, coalesce(sum(traffic), 0) AS daily_total, count(traffic) AS n_values
FROM calendar c LEFT JOIN facts f ON f.square_id = c.square_id AND ts::DATE = reading_date
GROUP BY ALL"""

TOP_SQUARES_DAILY_SQL = f"""
WITH {TOTALS_CTE}
SELECT square_id, reading_date, total_rank::INT AS total_rank, daily_total
FROM ({RESAMPLE_DAILY_SUM_SQL}) JOIN ranking USING (square_id) WHERE total_rank <= 5"""


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a continuous hourly series per square, interpolating gaps using its daily seasonal profile."""
    return gaps.fill_gaps(inputs.load_hourly_means(spark, data_dir))


FILL_SERIES_GAPS_SQL = f"""
WITH {HOURLY_CTE},
clock AS (
    SELECT square_id, unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts
    FROM hourly GROUP BY square_id),
spine AS (
    SELECT *, coalesce(avg(mean_traffic) OVER (PARTITION BY square_id, hour(hour_ts)),
                       avg(mean_traffic) OVER (PARTITION BY square_id)) AS usual,
           CASE WHEN mean_traffic IS NOT NULL THEN {{'ts': hour_ts, 'shift': mean_traffic - usual}} END AS point
    FROM clock LEFT JOIN hourly USING (square_id, hour_ts)),
flanked AS (
    SELECT *, last(point IGNORE NULLS) OVER (PARTITION BY square_id ORDER BY hour_ts) AS a,
           last(point IGNORE NULLS) OVER (PARTITION BY square_id ORDER BY hour_ts DESC) AS b
    FROM spine)
SELECT square_id, hour_ts,
       coalesce(mean_traffic,
                greatest(usual + a.shift + (b.shift - a.shift) * epoch(hour_ts - a.ts) / epoch(b.ts - a.ts), 0)
                ) AS traffic,
       greatest(date_diff('hour', a.ts, b.ts) - 1, 0) AS gap_hours
FROM flanked"""
