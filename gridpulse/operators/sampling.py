"""Deterministic sampling with an exact sample size."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.operators.ranking import global_rank


def exact_sample(
    readings: DataFrame, fraction: Fraction = Fraction(1, 100), seed: int = 42
) -> DataFrame:
    """Sample exactly ``fraction`` of the rows (rounded half to even), uniformly and without replacement.

    Selects the rows with the lowest seeded hash of their content, so the result is independent of row order and
    partitioning. Only rows whose normalized hash is under a threshold slightly above ``fraction`` are sorted; in
    the unlikely case that too few qualify, the threshold is doubled.
    """
    n_rows = readings.count()
    sample_size = round(n_rows * fraction)
    if sample_size == 0:
        return readings.limit(0)
    hashed = readings.withColumn(
        "lot", F.xxhash64(F.lit(seed), *readings.columns) / 2.0**64 + 0.5
    )
    threshold = (sample_size + 6 * math.sqrt(sample_size)) / n_rows
    while True:
        ranked = global_rank(
            hashed.filter(F.col("lot") <= threshold),
            ["lot", *readings.columns],
            "draw_no",
        )
        if ranked.count() >= sample_size:
            return ranked.filter(F.col("draw_no") <= sample_size).select(
                *readings.columns
            )
        threshold *= 2
