"""Autocorrelation and partial autocorrelation of each square's hourly series. Lags count points, not hours."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.operators.resample import collect_square_arrays

# Standard normal quantile for a two-sided 95% confidence interval.
Z_95 = 1.959964

# Durbin-Levinson recursion (Durbin 1960) over the autocorrelations r. The state holds the current autoregressive
# coefficients, the error variance, and the last coefficient of each order (the partial autocorrelations).
DURBIN_LEVINSON_SQL = """
aggregate(
  slice(sequence(0, size(r) - 1), 2, size(r) - 1),
  named_struct('ar', array_repeat(0D, 0), 'variance', 1D, 'partial', array(1D)),
  (state, k) -> aggregate(
    transform(state.ar, (weight, j) -> weight * r[k - 1 - j]),
    try_divide(r[k], state.variance),
    (rest, explained) -> rest - try_divide(explained, state.variance),
    last -> named_struct(
      'ar', array_append(zip_with(state.ar, reverse(state.ar), (near, far) -> near - last * far), last),
      'variance', state.variance * (1 - last * last),
      'partial', array_append(state.partial, last))),
  state -> state.partial)
"""


def _autocorrelations(hourly: DataFrame, max_lag: int) -> DataFrame:
    """Compute ``square_id, n, lag_no, acf`` for squares with at least two distinct values.

    Lagged products are generated from each square's array and summed in the same stage, so they are never shuffled.
    """
    series = collect_square_arrays(hourly, mean=F.avg("mean_traffic")).filter(
        "array_min(values) < array_max(values)"
    )
    covariances = (
        series.selectExpr(
            "square_id",
            "size(values) AS n",
            "transform(values, value -> value - mean) AS z",
        )
        .withColumn("lag_no", F.expr(f"explode(sequence(0, least({max_lag}, n - 1)))"))
        .withColumn("t", F.expr("explode(sequence(lag_no, n - 1))"))
        .groupBy("square_id", "n", "lag_no")
        .agg(F.expr("sum(z[t] * z[t - lag_no])").alias("covariance"))
    )
    lag_window = Window.partitionBy("square_id").orderBy("lag_no")
    return covariances.withColumn(
        "acf", F.try_divide("covariance", F.first("covariance").over(lag_window))
    )


def acf(hourly: DataFrame, max_lag: int = 72) -> DataFrame:
    """Compute the autocorrelation per square and lag, with the half-width of Bartlett's 95% confidence band."""
    prior_lags_window = (
        Window.partitionBy("square_id")
        .orderBy("lag_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # The sum includes lag 0, whose squared ACF is 1, so Bartlett's 1 + 2 * sum becomes 2 * sum - 1.
    variance_factor = 2 * F.sum(F.col("acf") * F.col("acf")).over(prior_lags_window) - 1
    band = F.coalesce(Z_95 * F.sqrt(variance_factor / F.col("n")), F.lit(0.0))
    return _autocorrelations(hourly, max_lag).select(
        "square_id", "lag_no", "acf", band.alias("band")
    )


def pacf(hourly: DataFrame, max_lag: int = 72) -> DataFrame:
    """Compute the Yule-Walker PACF for lags below half the series length, with the half-width of its 95% band."""
    correlations = (
        _autocorrelations(hourly, max_lag)
        .groupBy("square_id", "n")
        .agg(
            F.expr(
                "sort_array(collect_list(if(2 * lag_no < n, struct(lag_no, acf), NULL))).acf"
            ).alias("r")
        )
    )
    band = F.when(F.col("lag_no") > 0, Z_95 / F.sqrt("n")).otherwise(0.0)
    return correlations.select(
        "square_id",
        "n",
        F.posexplode(F.expr(DURBIN_LEVINSON_SQL)).alias("lag_no", "pacf"),
    ).select("square_id", "lag_no", "pacf", band.alias("band"))
