"""Distribute many small, independent model fits across the cluster."""

import time
from collections.abc import Callable, Iterator, Mapping
from types import SimpleNamespace
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from gridpulse.operators.evaluation import explode_steps
from gridpulse.operators.splits import ModelFamily, training_status
from gridpulse.session import get_task_count

SEED = 42
FIT_COLUMNS = ("square_id", "n_train", "n_test", "lo", "hi", "test", "test_hours")


class BatchTrainer(NamedTuple):
    """Trainer that takes up to ``size`` tasks per call and returns each task's model and amortized time in seconds.

    A model must not depend on the other tasks in its batch.
    """

    train: Callable[[list[SimpleNamespace]], list[tuple[Any, float]]]
    size: int


class FitSpec(NamedTuple):
    """Specification of the model fit to run for each row of a task table.

    ``inputs`` are evaluated by Spark and passed to ``train(task)`` as attributes, with arrays converted to NumPy.
    ``report(model, task)`` then returns a dict with the columns declared in ``outputs``. It may also include
    ``infer_seconds``, the task's share of any time already spent on batched inference.
    """

    inputs: Mapping[str, Column]
    train: Callable[[SimpleNamespace], Any] | BatchTrainer
    report: Callable[[Any, SimpleNamespace], dict]
    outputs: str


def fit_tasks(
    tasks: DataFrame, spec: FitSpec, keep_cols: tuple[str, ...], waves: int = 3
) -> DataFrame:
    """Run ``spec`` on every row and return ``keep_cols``, the declared outputs, both timings and ``failure``.

    If a fit raises or produces a non-finite value, ``failure`` holds the error message and its other results are null.
    Rows are range-partitioned into ``waves`` Spark tasks per slot, longest series first, so that short ones fill the
    tail of the stage. Each partition is sorted the same way, so that series of equal length are batched together.
    """
    result_schema = StructType.fromDDL(
        f"{spec.outputs}, train_seconds double, infer_seconds double, failure string"
    )
    arrow_schema = to_arrow_schema(result_schema)
    train, batch_size = (
        spec.train
        if isinstance(spec.train, BatchTrainer)
        else _as_batch_trainer(spec.train)
    )
    report = spec.report

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raise_malloc_threshold()
        for batch in batches:
            result_rows = []
            for start in range(0, len(batch), batch_size):
                result_rows += _fit_with_bisection(
                    train,
                    report,
                    [
                        _to_task(inputs)
                        for inputs in batch["inputs"].slice(start, batch_size)
                    ],
                )
            results = pa.RecordBatch.from_pylist(result_rows, arrow_schema)
            yield pa.record_batch(
                [*batch.columns[:-1], *results.columns],
                names=[*keep_cols, *arrow_schema.names],
            )

    inputs = F.struct(
        *[column.alias(name) for name, column in spec.inputs.items()]
    ).alias("inputs")
    # Partition on integer columns only, so placement is deterministic if a stage is recomputed after executor loss.
    key_cols = [
        name
        for name in keep_cols
        if isinstance(tasks.schema[name].dataType, IntegralType)
    ]
    partitioned = tasks.repartitionByRange(
        get_task_count(tasks.sparkSession, waves), F.desc("n_train"), *key_cols
    )
    prepared = partitioned.sortWithinPartitions(F.desc("n_train"), *key_cols).select(
        *keep_cols, inputs
    )
    return prepared.mapInArrow(
        fit_partition, StructType([*prepared.schema.fields[:-1], *result_schema.fields])
    )


def raise_malloc_threshold() -> None:
    """Allocate and free a large block, so glibc reuses smaller ones instead of faulting in new pages for each batch."""
    np.empty(31 << 20, np.uint8)


def _as_batch_trainer(train: Callable) -> BatchTrainer:
    def train_with_timing(tasks):
        start_time = time.perf_counter()
        return [(train(tasks[0]), time.perf_counter() - start_time)]

    return BatchTrainer(train_with_timing, 1)


def _fit_with_bisection(
    train: Callable, report: Callable, tasks: list[SimpleNamespace]
) -> list[dict]:
    """Fit a batch of tasks. If training fails, retry each half so that only the offending task is marked as failed."""
    with np.errstate(all="ignore"):
        try:
            trained = train(tasks)
        except (ArithmeticError, ValueError) as error:
            if mid := len(tasks) // 2:
                return _fit_with_bisection(
                    train, report, tasks[:mid]
                ) + _fit_with_bisection(train, report, tasks[mid:])
            return [_build_failure_result(error)]
        return [
            _build_fit_result(report, task, model, seconds)
            for task, (model, seconds) in zip(tasks, trained)
        ]


def _build_fit_result(
    report: Callable, task: SimpleNamespace, model: Any, train_seconds: float
) -> dict:
    start_time = time.perf_counter()
    try:
        outputs = report(model, task)
        for name, value in outputs.items():
            if isinstance(value, (np.ndarray, float)) and not np.isfinite(value).all():
                raise FloatingPointError(f"{name} is not finite")
    except (ArithmeticError, ValueError) as error:
        return _build_failure_result(error)
    infer_seconds = outputs.get("infer_seconds", 0.0) + time.perf_counter() - start_time
    return outputs | {"train_seconds": train_seconds, "infer_seconds": infer_seconds}


def _build_failure_result(error: Exception) -> dict:
    return {"failure": f"{type(error).__name__}: {error}"}


def _to_task(inputs: pa.StructScalar) -> SimpleNamespace:
    return SimpleNamespace(**{name: _to_numpy(value) for name, value in inputs.items()})


def _to_numpy(value: pa.Scalar):
    return (
        value.values.to_numpy(zero_copy_only=False)
        if isinstance(value, pa.ListScalar)
        else value.as_py()
    )


def split_by_eligibility(
    series: DataFrame, family: ModelFamily
) -> tuple[DataFrame, DataFrame]:
    """Split the squares that have test points into those eligible for fitting and the rest, with their ``status``."""
    with_status = series.where("n_test > 0").withColumn(
        "status", training_status(family.min_train)
    )
    return with_status.where("status = 'ok'"), with_status.where(
        "status != 'ok'"
    ).select(*FIT_COLUMNS, "status")


def union_with_skipped(fitted: DataFrame, skipped: DataFrame) -> DataFrame:
    """Mark fits ``ok`` or ``failed`` and union them with the skipped squares, which get null results."""
    with_status = fitted.withColumn(
        "status", F.expr("if(failure IS NULL, 'ok', 'failed')")
    )
    return with_status.unionByName(skipped, allowMissingColumns=True)


def forecast_per_square(
    series: DataFrame,
    family: ModelFamily,
    spec: FitSpec,
    keep_cols: tuple[str, ...] = (),
    waves: int = 3,
) -> DataFrame:
    """Fit one model per square. A square that cannot be fitted is reported in ``status`` without failing the job."""
    eligible, skipped = split_by_eligibility(series, family)
    return union_with_skipped(
        fit_tasks(eligible, spec, (*FIT_COLUMNS, *keep_cols), waves), skipped
    )


def explode_forecasts(fits: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode fits into one row per test point with the actual and predicted values, followed by ``extra_cols``."""
    steps = explode_steps(fits)
    if "one_step" in extra_cols:
        steps = steps.withColumn("one_step", F.get("one_step", F.col("place")))
    return steps.select(
        "square_id", "hour_ts", "step", "actual", "status", "prediction", *extra_cols
    )
