"""Anomaly detection by the interquartile range (IQR) rule: values more than 1.5 IQRs outside a square's quartiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions.statistics import fence_columns, fence_side, quartiles
from gridpulse.functions.values import is_finite
from gridpulse.operators.joins import join_summary
from gridpulse.operators.quality import QUANTILE_ACCURACY

FENCE_COLUMNS = ("q1", "q3", "lower_fence", "upper_fence")
ALERT_COLUMNS = (
    "square_id",
    "hour_ts",
    "mean_traffic",
    "lower_fence",
    "upper_fence",
    "side",
)


def iqr_fences(hourly: DataFrame) -> DataFrame:
    """Compute the exact quartiles and IQR fences of each square."""
    square_quartiles = hourly.groupBy("square_id").agg(
        quartiles("mean_traffic").alias("quartiles")
    )
    return square_quartiles.withColumns(fence_columns("quartiles")).drop("quartiles")


def flag_anomalies(hourly: DataFrame) -> DataFrame:
    """Add to each row its square's quartiles and fences, ``side`` (low, high or null) and ``is_anomaly``."""
    return (
        hourly.withColumn(
            "quartiles", quartiles("mean_traffic").over(Window.partitionBy("square_id"))
        )
        .withColumns(fence_columns("quartiles"))
        .withColumn("side", fence_side("mean_traffic"))
        .withColumn("is_anomaly", F.col("side").isNotNull())
        .drop("quartiles")
    )


def iqr_anomalies(hourly: DataFrame) -> DataFrame:
    """Return only the anomalous rows."""
    return flag_anomalies(hourly).filter("is_anomaly").select(*ALERT_COLUMNS)


def anomaly_summary(hourly: DataFrame) -> DataFrame:
    """Return each square's fences, anomaly count, and largest anomaly with the earliest hour it occurred."""
    anomaly_value = F.when(F.col("is_anomaly"), F.col("mean_traffic"))
    largest_then_earliest = F.when(
        F.col("is_anomaly"), F.struct(-F.col("mean_traffic"), "hour_ts")
    )
    return (
        flag_anomalies(hourly)
        .groupBy("square_id")
        .agg(
            F.count("*").alias("n_hours"),
            *[F.first(fence).alias(fence) for fence in FENCE_COLUMNS],
            F.count(anomaly_value).alias("n_anomalies"),
            F.max(anomaly_value).alias("peak_value"),
            F.min_by("hour_ts", largest_then_earliest).alias("peak_ts"),
        )
    )


def citywide_anomaly_hours(hourly: DataFrame) -> DataFrame:
    """Count the anomalously high and low squares per hour, and find the high square with the most traffic."""
    is_high = F.col("side") == "high"
    is_low = F.col("side") == "low"
    largest_then_lowest_id = F.when(
        is_high, F.struct(-F.col("mean_traffic"), "square_id")
    )
    return (
        flag_anomalies(hourly)
        .groupBy("hour_ts")
        .agg(
            F.count("*").alias("n_squares"),
            F.count_if(is_high).alias("n_high"),
            F.count_if(is_low).alias("n_low"),
            (F.count("side") / F.count("*")).alias("anomaly_share"),
            F.min_by("square_id", largest_then_lowest_id).alias("top_square"),
        )
    )


def approx_outlier_screen(readings: DataFrame) -> DataFrame:
    """Estimate each square's fences from raw values with a mergeable quantile sketch, then count outliers exactly."""
    finite_readings = readings.filter(is_finite("traffic")).withColumn(
        "traffic", F.col("traffic").cast("double")
    )
    approx_quartiles = finite_readings.groupBy("square_id").agg(
        F.count("*").alias("n_rows"),
        F.percentile_approx("traffic", [0.25, 0.75], QUANTILE_ACCURACY).alias(
            "quartiles"
        ),
    )
    fences = approx_quartiles.withColumns(fence_columns("quartiles")).drop("quartiles")
    return (
        join_summary(finite_readings, fences)
        .groupBy("square_id")
        .agg(
            F.count("*").alias("n_values"),
            *[F.first(fence).alias(fence) for fence in FENCE_COLUMNS],
            F.count(fence_side("traffic")).alias("n_outliers"),
        )
    )
