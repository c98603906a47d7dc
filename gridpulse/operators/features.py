"""Feature engineering. Values are min-max scaled by each square's training range to avoid test data leakage.

Sliding windows are sliced from each square's array after the last shuffle, so only the series are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions.statistics import minmax_transform, minmax_inverse
from gridpulse.functions.times import calendar_features
from gridpulse.operators.splits import OPEN_ENDED_SPLIT, TrainTestSplit

# Lookback lengths in points: LAGS for feed-forward and tree models, RECURRENT_WINDOW for recurrent models.
LAGS = 24
RECURRENT_WINDOW = 144


def scale_array(values: Column | str) -> Column:
    """Min-max scale an array of traffic values by the row's ``lo`` and ``hi``, without clipping."""
    return F.transform(
        values, lambda value: minmax_transform(value, F.col("lo"), F.col("hi"))
    )


def unscale_array(values: Column | str) -> Column:
    """Convert an array of scaled values back to traffic units."""
    return F.transform(
        values, lambda value: minmax_inverse(value, F.col("lo"), F.col("hi"))
    )


def n_fit_windows(width: int) -> Column:
    """Return the number of a row's training windows used for fitting. The latest 20% are held out for validation."""
    return F.expr(f"4 * (n_train - {width}) div 5")


def minmax_scale(
    hourly: DataFrame, split: TrainTestSplit = OPEN_ENDED_SPLIT
) -> DataFrame:
    """Add the square's training range and the scaled value to each point; null for squares without training data."""
    square_window = Window.partitionBy("square_id")
    is_train = split.is_train()
    value = F.col("mean_traffic")
    with_train_range = hourly.select(
        "square_id",
        "hour_ts",
        F.when(is_train, "train").otherwise("test").alias("split_name"),
        "mean_traffic",
        F.min(F.when(is_train, value)).over(square_window).alias("lo"),
        F.max(F.when(is_train, value)).over(square_window).alias("hi"),
    )
    return with_train_range.withColumn(
        "scaled", minmax_transform(value, F.col("lo"), F.col("hi"))
    )


def _sliding_windows(
    series: DataFrame, values: Column, target_hours: Column, width: int
) -> DataFrame:
    """Build one row per target hour, with ``width`` consecutive scaled ``values`` as features and the next as target."""
    return (
        series.select(
            "square_id",
            "n_train",
            scale_array(values).alias("history"),
            target_hours.alias("target_hours"),
        )
        .select(
            "square_id",
            "n_train",
            "history",
            F.posexplode("target_hours").alias("place", "hour_ts"),
        )
        .selectExpr(
            "square_id",
            "n_train",
            "hour_ts",
            "place + 1 AS window_no",
            f"slice(history, place + 1, {width}) AS features",
            f"history[place + {width}] AS target",
        )
    )


def _training_windows(series: DataFrame, width: int) -> DataFrame:
    return _sliding_windows(
        series,
        F.col("train"),
        F.slice("train_hours", width + 1, F.size("train_hours")),
        width,
    )


def lag_features(series: DataFrame, lags: int = LAGS) -> DataFrame:
    """Build training rows for tree models: scaled lags (newest first), then hour, weekday, day and month."""
    features = F.concat(F.reverse("features"), calendar_features("hour_ts"))
    return _training_windows(series, lags).select(
        "square_id", "hour_ts", features.alias("features"), "target"
    )


def sliding_sequences(series: DataFrame, width: int = LAGS) -> DataFrame:
    """Build training windows for feed-forward networks, oldest value first, labelled ``fit`` or ``validation``."""
    subset = F.when(F.col("window_no") <= n_fit_windows(width), "fit").otherwise(
        "validation"
    )
    return (
        _training_windows(series, width)
        .withColumn("subset_name", subset)
        .drop("n_train")
    )


def recurrent_test_sequences(
    series: DataFrame, width: int = RECURRENT_WINDOW
) -> DataFrame:
    """Build test windows for recurrent networks, starting from the last training points and sliding over actuals."""
    history = F.concat(F.slice("train", -width, width), "test")
    return _sliding_windows(
        series.filter(F.col("n_train") >= width), history, F.col("test_hours"), width
    ).selectExpr(
        "square_id",
        "hour_ts",
        "window_no AS step",
        "features",
        "target",
        f"greatest({width} + 1 - window_no, 0) AS n_from_train",
    )
