"""Data drift detection between each square's training and test periods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.operators.splits import OPEN_ENDED_SPLIT, TrainTestSplit

# Critical value coefficient of the two-sample Kolmogorov-Smirnov test at the 5% significance level.
KS_COEFFICIENT = 1.358


def traffic_drift(
    hourly: DataFrame, split: TrainTestSplit = OPEN_ENDED_SPLIT
) -> DataFrame:
    """Compare the training and test distributions of each square that has data in both periods.

    ``ks_distance`` is the maximum distance between the empirical CDFs, ``is_drifted`` flags whether it is
    significant, and ``outside_share`` is the fraction of test points outside the training range.
    """
    square_window = Window.partitionBy("square_id")
    # The default RANGE frame includes all rows equal to the current value, so ties are counted together.
    cumulative_window = square_window.orderBy("mean_traffic")
    is_train = split.is_train()
    value = F.col("mean_traffic")
    train = F.when(is_train, value)
    test = F.when(~is_train, value)
    ecdfs = [
        F.try_divide(
            F.count(sample).over(cumulative_window), F.count(sample).over(square_window)
        )
        for sample in (train, test)
    ]
    is_outside = ~test.between(
        F.min(train).over(square_window), F.max(train).over(square_window)
    )
    return (
        hourly.filter(is_train | split.is_test())
        .withColumns({"gap": F.abs(ecdfs[0] - ecdfs[1]), "is_outside": is_outside})
        .groupBy("square_id")
        .agg(
            F.count(train).alias("n_train"),
            F.count(test).alias("n_test"),
            F.avg(train).alias("train_mean"),
            F.avg(test).alias("test_mean"),
            F.max("gap").alias("ks_distance"),
            F.count_if("is_outside").alias("n_outside"),
        )
        .filter("n_train > 0 AND n_test > 0")
        .withColumn(
            "is_drifted",
            F.expr(f"ks_distance > {KS_COEFFICIENT}D * sqrt(1 / n_train + 1 / n_test)"),
        )
        .withColumn("outside_share", F.expr("n_outside / n_test"))
        .drop("n_outside")
    )
