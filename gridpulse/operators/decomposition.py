"""Classical additive decomposition into trend, seasonal and residual components, using Spark array functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.operators.resample import interval_means, collect_square_arrays

# Seasonal strength is undefined when the detrended variance is below this threshold.
VARIANCE_EPSILON = 1e-12


def ten_minute_series(readings: DataFrame) -> DataFrame:
    """Resample to 10-minute means as ``square_id, slot_ts, observed``, capping each square at 144 points a day."""
    resampled = interval_means(readings, "10 minutes", "slot_ts")
    return resampled.select(
        "square_id", "slot_ts", F.col("mean_traffic").alias("observed")
    )


def seasonal_decompose(
    points: DataFrame, time_column: str = "slot_ts", period: int = 144
) -> DataFrame:
    """Decompose each square's ``observed`` values into ``trend``, ``seasonal`` and ``residual``.

    ``status`` is ``too_short`` for fewer than two periods and ``missing_values`` if any value is null. The components
    are null in both cases.
    """
    status_sql = f"""
        CASE WHEN size(values) < {2 * period} THEN 'too_short'
             WHEN exists(values, value -> value IS NULL) THEN 'missing_values'
             ELSE 'ok' END"""
    series = collect_square_arrays(points, time_column, "observed").withColumn(
        "status", F.expr(status_sql)
    )
    components = _with_trend_and_season(series, period).selectExpr(
        "square_id",
        "status",
        f"aggregate(season, 0D, (total, term) -> total + term) / {period} AS level",
        f"times AS {time_column}",
        "values AS observed",
        "if(status = 'ok', trend, array()) AS trend",
        f"if(status = 'ok', {_tile_season_sql(period)}, array()) AS term",
    )
    zipped = F.arrays_zip(time_column, "observed", "trend", "term")
    return components.select(
        "square_id", "status", "level", F.inline(zipped)
    ).selectExpr(
        "square_id",
        time_column,
        "observed",
        "trend",
        "term - level AS seasonal",
        "observed - trend - (term - level) AS residual",
        "status",
    )


def seasonal_strength(hourly: DataFrame, period: int = 24) -> DataFrame:
    """Compute the seasonal amplitude and share of detrended variance explained, for squares with two or more periods."""
    series = collect_square_arrays(hourly).filter(F.size("values") >= 2 * period)
    components = _with_trend_and_season(series, period).withColumn(
        "term", F.expr(_tile_season_sql(period))
    )
    variance = F.var_pop("swing")
    explained_ratio = F.greatest(
        1 - F.try_divide(F.var_pop(F.col("swing") - F.col("term")), variance),
        F.lit(0.0),
    )
    return (
        components.select("square_id", F.inline(F.arrays_zip("swing", "term")))
        .groupBy("square_id")
        .agg(
            F.count("*").alias("n_hours"),
            (F.max("term") - F.min("term")).alias("amplitude"),
            F.when(variance >= VARIANCE_EPSILON, explained_ratio).alias("strength"),
        )
    )


def _with_trend_and_season(series: DataFrame, period: int) -> DataFrame:
    """Add the arrays ``trend`` (centred moving average over one period), ``swing`` (detrended values) and ``season``.

    ``season`` is the mean detrended value at each position in the period. An even period has no midpoint, so the two
    windows nearest the centre are averaged; for an odd period the two windows are identical.
    """
    centred_mean_sql = f"zip_with(sums, slice(sums, {2 - period % 2}, size(sums)), (a, b) -> (a + b) / {2 * period})"
    trend_sql = f"slice(concat(array_repeat(double(NULL), {period // 2}), {centred_mean_sql}), 1, size(values))"
    # Excluding the null edges, each position has one detrended value per full period, plus one if it is in the remainder.
    n_detrended_sql = f"(size(swing) - {period // 2 * 2})"
    season_sql = f"""
        aggregate(
          sequence(1, size(swing), {period}),
          array_repeat(0D, {period}),
          (totals, start) -> zip_with(totals, slice(swing, start, {period}), (a, b) -> a + coalesce(b, 0D)),
          totals -> transform(totals, (total, place) -> try_divide(
            total, {n_detrended_sql} div {period} + int(pmod(place - {period // 2}, {period}) < {n_detrended_sql} % {period}))))"""
    return (
        series.withColumn("sums", _moving_sums(period))
        .withColumn("trend", F.expr(trend_sql))
        .withColumn(
            "swing", F.expr("zip_with(values, trend, (value, level) -> value - level)")
        )
        .withColumn("season", F.expr(season_sql))
    )


def _tile_season_sql(period: int) -> str:
    return f"slice(flatten(array_repeat(season, int(size(values) div {period}) + 1)), 1, size(values))"


def _moving_sums(width: int) -> Column:
    """Return the sum of ``width`` consecutive ``values`` starting at each position, or null for incomplete windows.

    The window grows by doubling, following the bits of ``width``. This takes 8 additions per point for a width of 144
    and avoids the catastrophic cancellation that differencing a cumulative sum suffers after a very large value.
    """
    steps, window_size = [], 1
    for bit in f"{width:b}"[1:]:
        for is_doubling in (True, False) if bit == "1" else (True,):
            steps.append(
                f"named_struct('covered', {window_size}, 'doubles', {is_doubling})"
            )
            window_size += window_size if is_doubling else 1
    return F.expr(
        f"""
        aggregate(array({", ".join(steps)}), values, (sums, step) ->
          zip_with(sums, slice(if(step.doubles, sums, values), step.covered + 1, size(values)), (a, b) -> a + b))"""
    )
