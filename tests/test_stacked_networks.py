"""Tests for batched training: networks share NumPy calls but have independent weights and early stopping."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from gridpulse.forecasting.fitting import FitSpec, BatchTrainer, fit_tasks
from tests.made_up import make_daily_cycle


def test_series_are_batched_by_length(spark):
    spec = FitSpec(
        inputs={"n_train": F.col("n_train")},
        train=BatchTrainer(
            lambda tasks: [([task.n_train for task in tasks], 0.0)] * len(tasks), 1000
        ),
        report=lambda lengths, task: {"lengths": lengths},
        outputs="lengths array<bigint>",
    )
    tasks_df = spark.range(2000).selectExpr("id AS square_id", "id % 500 AS n_train")
    batches = [
        row.lengths
        for row in fit_tasks(tasks_df, spec, ("square_id",), waves=1).collect()
    ]
    assert len(batches) == 2000 and all(
        lengths == sorted(lengths, reverse=True) for lengths in batches
    )


def test_batch_prediction_time_counts_as_inference_time(spark):
    spec = FitSpec(
        {"n": F.col("n_train")},
        lambda task: task.n,
        lambda n, task: {"n": n, "infer_seconds": 60.0},
        "n long",
    )
    [row] = fit_tasks(spark.range(1).toDF("n_train"), spec, ("n_train",)).collect()
    assert row.train_seconds < 60 < row.infer_seconds
