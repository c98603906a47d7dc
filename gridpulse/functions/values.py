"""Missing-value handling. Null, NaN and positive or negative infinity are all treated as missing."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    value = as_column(value)
    return F.when(is_finite(value), value)


def to_stored_traffic(value: Column | str) -> Column:
    """Cast a measurement to the fact table's 32-bit float type. Non-finite and overflowing values become null."""
    return finite_or_null(as_column(value).cast("float"))
