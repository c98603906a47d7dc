"""Standard exploratory analysis of a fact table: the source tables for ten figures, and a summary of key findings."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.operators import (
    anomalies,
    correlation,
    distribution,
    extracts,
    stationarity,
)
from gridpulse.operators.decomposition import seasonal_decompose
from gridpulse.operators.profiles import city_profile
from gridpulse.operators.quality import SLOTS_PER_DAY, quality_report
from gridpulse.operators.resample import hourly_means
from gridpulse.operators.spatial import spatial_grid
from gridpulse.operators.totals import square_totals, top_squares, top_squares_daily
from gridpulse.session import materialize, run_concurrently
from gridpulse.sources.fact_table import write_parquet

log = logging.getLogger(__name__)

N_DECOMPOSITION_READINGS = 3 * SLOTS_PER_DAY


def explore(readings: DataFrame, output_dir: str, watched: DataFrame) -> DataFrame:
    """Write one Parquet table per analysis under ``output_dir`` and return the one-row ``findings`` summary."""
    spark = readings.sparkSession
    totals = materialize(square_totals(readings))
    top_square = top_squares(totals, 1).first()
    busiest_readings = readings.filter(
        F.col("square_id") == (top_square.square_id if top_square else None)
    )
    hourly = materialize(hourly_means(busiest_readings))
    first_readings = extracts.head_per_series(
        busiest_readings, N_DECOMPOSITION_READINGS
    ).withColumn("observed", F.expr("double(traffic)"))

    analyses = {
        "first_two_weeks": lambda: extracts.first_n_days(
            extracts.watched_series(readings, totals, watched)
        ),
        "top_squares_daily": lambda: top_squares_daily(readings, totals),
        "hour_profile": lambda: city_profile(readings),
        "total_density": lambda: distribution.density_histogram(totals),
        "log_total_density": lambda: distribution.log_density_histogram(totals),
        "total_skewness": lambda: distribution.total_skewness(totals),
        "grid": lambda: spatial_grid(totals),
        "hotspots": lambda: top_squares(totals),
        "rolling_stats": lambda: stationarity.rolling_stats(hourly),
        "stationarity": lambda: stationarity.adf_test(hourly),
        "decomposition": lambda: seasonal_decompose(
            first_readings, "ts", SLOTS_PER_DAY
        ),
        "acf": lambda: correlation.acf(hourly),
        "pacf": lambda: correlation.pacf(hourly),
        "anomalies": lambda: anomalies.iqr_anomalies(hourly),
        "anomaly_summary": lambda: anomalies.anomaly_summary(hourly),
    }

    def write_analysis(name: str) -> DataFrame:
        return write_parquet(analyses[name](), f"{output_dir}/{name}")

    results = dict(
        zip(
            analyses,
            run_concurrently(
                spark, *[partial(write_analysis, name) for name in analyses]
            ),
        )
    )
    status_row = results["decomposition"].select("status").first()
    if status_row is None or status_row.status != "ok":
        log.warning(
            "Decomposition skipped: %s",
            status_row.status if status_row else "no readings",
        )
    return write_parquet(_build_findings(totals, results), f"{output_dir}/findings")


def _build_findings(totals: DataFrame, results: dict[str, DataFrame]) -> DataFrame:
    top_square = (
        results["hotspots"]
        .filter("total_rank = 1")
        .select(F.struct("square_id", "total"))
    )
    summary = results["anomaly_summary"].select(
        F.struct("n_hours", "n_anomalies", "peak_value", "peak_ts")
    )
    peak_hour = (
        results["hour_profile"]
        .filter("n_values > 0")
        .orderBy(F.desc("mean_traffic"), "hour_of_day")
        .limit(1)
    )
    subqueries = {
        "leader": top_square,
        "summary": summary,
        "busiest_hour": peak_hour.select("hour_of_day"),
    }
    return (
        quality_report(totals)
        .withColumns({name: df.scalar() for name, df in subqueries.items()})
        .selectExpr(
            "n_rows",
            "first_ts",
            "last_ts",
            "leader.square_id AS busiest_square",
            "leader.total AS busiest_total",
            "coalesce(summary.n_hours, 0) AS n_hours",
            "coalesce(summary.n_anomalies, 0) AS n_anomalies",
            "summary.peak_value",
            "summary.peak_ts",
            "busiest_hour",
        )
    )
