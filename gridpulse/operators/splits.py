"""Train/test splits, and checks for whether a square has enough data to forecast."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.times import timestamp_ntz_literal
from gridpulse.operators.resample import hourly_buckets, collect_square_arrays


@dataclass(frozen=True)
class TrainTestSplit:
    """A time-based split: train before ``test_start``, then test up to and including ``test_end`` if it is set."""

    test_start: datetime
    test_end: datetime | None = None

    def is_train(self, time_column: str = "hour_ts") -> Column:
        return F.col(time_column) < timestamp_ntz_literal(self.test_start)

    def is_test(self, time_column: str = "hour_ts") -> Column:
        has_started = F.col(time_column) >= timestamp_ntz_literal(self.test_start)
        return (
            has_started
            if self.test_end is None
            else has_started
            & (F.col(time_column) <= timestamp_ntz_literal(self.test_end))
        )


# The two standard splits. The one-week test set ends at the first hour of its last day, so it has at most 145 points.
OPEN_ENDED_SPLIT = TrainTestSplit(datetime(2013, 12, 16))
ONE_WEEK_SPLIT = TrainTestSplit(datetime(2013, 12, 16), datetime(2013, 12, 22))


@dataclass(frozen=True)
class ModelFamily:
    """A model type with its minimum number of training points and its default evaluation split."""

    name: str
    min_train: int
    split: TrainTestSplit


ARIMA = ModelFamily("arima", 48, OPEN_ENDED_SPLIT)
HOLT_WINTERS = ModelFamily("holt_winters", 48, ONE_WEEK_SPLIT)
MLP = ModelFamily("mlp", 48, OPEN_ENDED_SPLIT)
BOOSTED_TREES = ModelFamily("boosted_trees", 25, ONE_WEEK_SPLIT)
RECURRENT = ModelFamily("recurrent", 146, OPEN_ENDED_SPLIT)
MODEL_FAMILIES = (ARIMA, HOLT_WINTERS, MLP, BOOSTED_TREES, RECURRENT)


def split_series(
    hourly: DataFrame, split: TrainTestSplit = OPEN_ENDED_SPLIT, **aggregates: Column
) -> DataFrame:
    """Split each square's series into train and test arrays for feature builders and forecasters.

    Returns one row per square, including any extra ``aggregates``. ``train`` and ``test`` hold the values in time
    order, ``train_hours`` and ``test_hours`` their timestamps, and ``n_train`` and ``n_test`` their lengths.
    ``lo`` and ``hi`` are the minimum and maximum of the training values only.
    """
    # With count_if, the optimizer would lift the array sort out of the aggregate and repeat it in every later filter.
    sizes = {
        "n_train": F.count(F.when(split.is_train(), 1)),
        "n_test": F.count(F.when(split.is_test(), 1)),
    }
    split_arrays = collect_square_arrays(hourly, **sizes, **aggregates).selectExpr(
        "square_id",
        "slice(values, 1, int(n_train)) AS train",
        "slice(times, 1, int(n_train)) AS train_hours",
        "slice(values, int(n_train) + 1, int(n_test)) AS test",
        "slice(times, int(n_train) + 1, int(n_test)) AS test_hours",
        *sizes,
        *aggregates,
    )
    return split_arrays.withColumns(
        {"lo": F.array_min("train"), "hi": F.array_max("train")}
    )


def training_status(min_train: Column | int) -> Column:
    """Classify a training set as ``too_short``, ``constant`` or ``ok`` from its ``n_train``, ``lo`` and ``hi``."""
    is_too_short = F.col("n_train") < min_train
    is_constant = F.col("lo") == F.col("hi")
    return (
        F.when(is_too_short, "too_short").when(is_constant, "constant").otherwise("ok")
    )


def split_summary(
    hourly: DataFrame, split: TrainTestSplit = ONE_WEEK_SPLIT
) -> DataFrame:
    """Report size, time range and peak of each square's ``train``, open-ended ``test`` and bounded ``test_week``."""
    split_names = (
        F.when(split.is_train(), F.lit(["train"]))
        .when(split.is_test(), F.lit(["test", "test_week"]))
        .otherwise(F.lit(["test"]))
    )
    return (
        hourly.withColumn("split_name", F.explode(split_names))
        .groupBy("square_id", "split_name")
        .agg(
            F.count("*").alias("n_hours"),
            F.min("hour_ts").alias("first_ts"),
            F.max("hour_ts").alias("last_ts"),
            F.max("mean_traffic").alias("peak"),
        )
    )


def fit_status(
    readings: DataFrame, families: Sequence[ModelFamily] = MODEL_FAMILIES
) -> DataFrame:
    """Check, before fitting, whether each model family can forecast each square, and report the reason if not."""
    mean_traffic = F.col("mean_traffic")

    def build_split_stats(family: ModelFamily) -> Column:
        train_value = F.when(family.split.is_train(), mean_traffic)
        return F.struct(
            F.lit(family.name).alias("model_family"),
            F.lit(family.min_train).alias("min_train"),
            F.count(train_value).alias("n_train"),
            F.count(F.when(family.split.is_test(), mean_traffic)).alias("n_test"),
            F.min(train_value).alias("lo"),
            F.max(train_value).alias("hi"),
        )

    status = (
        F.when(F.col("n_points") == 0, "no_values")
        .when(F.col("n_test") == 0, "no_test")
        .otherwise(training_status(F.col("min_train")))
    )
    return (
        hourly_buckets(readings)
        .groupBy("square_id")
        .agg(
            F.count(mean_traffic).alias("n_points"),
            F.array(*map(build_split_stats, families)).alias("verdicts"),
        )
        .select("square_id", "n_points", F.inline("verdicts"))
        .select(
            "square_id", "model_family", "n_train", "n_test", status.alias("status")
        )
    )
