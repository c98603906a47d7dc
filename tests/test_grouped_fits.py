"""Tests for batched model fitting: fits in a batch share computation, but their results and failures stay isolated."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from gridpulse.forecasting.fitting import FitSpec, BatchTrainer, fit_tasks
from tests.compare import collect_sorted_rows
from tests.made_up import make_daily_cycle


@pytest.fixture
def counting_solves(monkeypatch):
    """Return a helper that runs a function and returns its result and its ``np.linalg.solve`` call count.

    Every descent step calls the solver, so the count is a proxy for the number of steps.
    """
    original_solve, calls = np.linalg.solve, []
    monkeypatch.setattr(
        np.linalg, "solve", lambda *arrays: calls.append(1) or original_solve(*arrays)
    )

    def run_and_count(func):
        calls.clear()
        return func(), len(calls)

    return run_and_count


def test_batch_size_is_bounded_and_task_failures_are_isolated(spark):
    spec = FitSpec(
        inputs={"number": F.col("n_train")},
        train=BatchTrainer(
            lambda tasks: [
                ((1 / (task.number - 7), len(tasks)), 0.5) for task in tasks
            ],
            size=4,
        ),
        report=lambda model, task: dict(zip(("inverse", "group_size"), model)),
        outputs="inverse double, group_size int",
    )
    fits_df = fit_tasks(spark.range(2000).toDF("n_train"), spec, ("n_train",), waves=1)
    _, inverses, batch_sizes, failures = zip(
        *collect_sorted_rows(fits_df, "n_train", "inverse", "group_size", "failure")
    )
    assert list(inverses) == [
        None if number == 7 else 1 / (number - 7) for number in range(2000)
    ]
    assert [number for number, failure in enumerate(failures) if failure] == [
        7
    ] and max(filter(None, batch_sizes)) == 4
