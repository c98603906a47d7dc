"""Timezone-naive timestamp expressions.

``date_trunc``, ``timestamp_millis`` and ``timestampdiff`` all convert through the session time zone, which shifts
readings that fall into a daylight-saving gap. The expressions here use ``timestamp_ntz`` throughout.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridpulse.functions.values import as_column

EPOCH = datetime(1970, 1, 1)

# Supported range in epoch milliseconds: years 1 to 9999, inclusive.
FIRST_EPOCH_MS = -62_135_596_800_000
LAST_EPOCH_MS = 253_402_300_799_999


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{dt.isoformat(sep=' ')}'")


def interval_start(ts: Column | str, duration: str) -> Column:
    """Return the start of the tumbling window (``"1 hour"``, ``"10 minutes"``) containing ``ts``.

    Selecting or grouping by this expression drops rows whose ``ts`` is null.
    """
    return F.window(ts, duration)["start"]


def calendar_date(ts: Column | str) -> Column:
    return as_column(ts).cast("date")


def from_epoch_ms(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a ``timestamp_ntz`` in UTC, or null outside the years 1 to 9999."""
    epoch_ms = as_column(epoch_ms)
    ts = timestamp_ntz_literal(EPOCH) + F.expr("INTERVAL '0.001' SECOND") * epoch_ms
    return F.when(epoch_ms.between(FIRST_EPOCH_MS, LAST_EPOCH_MS), ts)


def whole_days_between(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods from ``start`` to ``end``, rather than calendar day boundaries."""
    return F.extract(F.lit("DAY"), end - start).cast("bigint")


def is_weekend(ts: Column | str) -> Column:
    return F.weekday(ts) >= 5


def calendar_features(ts: Column | str) -> Column:
    """Return hour of day, weekday (Monday is 0), day of month and month as an array of doubles."""
    return F.array(F.hour(ts), F.weekday(ts), F.dayofmonth(ts), F.month(ts)).cast(
        "array<double>"
    )
