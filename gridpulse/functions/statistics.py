"""Aggregates and formulas used by several operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridpulse.functions.values import as_column

# Distance from the quartiles to the outlier fences, in interquartile ranges.
IQR_MULTIPLIER = 1.5

# Added to the actual value in the MAPE denominator to avoid division by zero.
MAPE_EPSILON = 1e-6


def whole_and_fractional_sums(value: Column | str) -> tuple[Column, Column]:
    """Sum the integer and fractional parts of 32-bit measurements separately.

    Each sum has enough precision to be exact for any realistic series, so neither depends on row order.
    """
    value = as_column(value).cast("double")
    integer_part = F.rint(value)
    return F.sum(integer_part), F.sum(value - integer_part)


def stable_sum(value: Column | str) -> Column:
    """Return an order-independent sum, or 0 if there are no values.

    Grid squares with identical readings get equal totals regardless of how their rows are partitioned.
    """
    integer_sum, fractional_sum = whole_and_fractional_sums(value)
    return F.coalesce(integer_sum + fractional_sum, F.lit(0.0))


def quartiles(value: Column | str) -> Column:
    """Return exact, linearly interpolated ``[q1, q3]``. Each group is buffered, so its size must be bounded."""
    return F.percentile(value, [0.25, 0.75])


def fence_columns(quartile_pair: Column | str) -> dict[str, Column]:
    """Return ``q1``, ``q3`` and Tukey's fences from a ``[q1, q3]`` array."""
    quartile_pair = as_column(quartile_pair)
    q1, q3 = quartile_pair[0], quartile_pair[1]
    margin = IQR_MULTIPLIER * (q3 - q1)
    return {"q1": q1, "q3": q3, "lower_fence": q1 - margin, "upper_fence": q3 + margin}


def fence_side(value: Column | str) -> Column:
    """Return ``low`` or ``high`` for a value strictly outside the row's fences, otherwise null."""
    value = as_column(value)
    return F.when(value < F.col("lower_fence"), "low").when(
        value > F.col("upper_fence"), "high"
    )


def scale_range(lo: Column, hi: Column) -> Column:
    """Return the min-max scaling denominator. A zero range is replaced by 1, so a constant series scales to 0."""
    return F.when(hi == lo, 1.0).otherwise(hi - lo)


def minmax_transform(value: Column, lo: Column, hi: Column) -> Column:
    return (value - lo) / scale_range(lo, hi)


def minmax_inverse(scaled: Column, lo: Column, hi: Column) -> Column:
    return scaled * scale_range(lo, hi) + lo


def error_metrics() -> list[Column]:
    """Return ``mae``, ``rmse`` and ``mape`` over rows with both ``actual`` and ``prediction``; null if there are none.

    Zero actuals are included, guarded only by a small epsilon, so ``mape`` can be very large.
    """
    actual = F.col("actual")
    error = actual - F.col("prediction")
    return [
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        (100 * F.avg(F.abs(F.try_divide(error, actual + MAPE_EPSILON)))).alias("mape"),
    ]
