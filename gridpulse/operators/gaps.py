"""Imputation of missing hours, so that lags and seasonal periods align with clock time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.operators.resample import collect_square_arrays


def fill_gaps(hourly: DataFrame) -> DataFrame:
    """Return every hour from a square's first point to its last, with ``traffic`` and the gap length ``gap_hours``.

    A missing hour is imputed as a baseline (the square's mean for that hour of day, falling back to its overall mean)
    plus the linearly interpolated residuals of the points on either side. Imputed values are clipped at zero.
    """
    hourly_means_sql = ", ".join(
        f"avg(if(hour(hour_ts) = {hour}, mean_traffic, NULL))" for hour in range(24)
    )
    series = collect_square_arrays(
        hourly,
        by_hour=F.expr(f"array({hourly_means_sql})"),
        overall=F.avg("mean_traffic"),
    )

    def baseline_sql(ts: str) -> str:
        return f"coalesce(by_hour[hour({ts})], overall)"

    def residual_sql(index: str) -> str:
        return f"(values[{index}] - {baseline_sql(f'times[{index}]')})"

    imputed_sql = f"{baseline_sql('hour_ts')} + {residual_sql('place')} + ({residual_sql('place + 1')} - {residual_sql('place')}) * ahead / reach"
    # Explode each point over the missing hours up to the next one, which avoids a join to a calendar table.
    return (
        series.selectExpr("*", "posexplode(times) AS (place, point_ts)")
        .withColumn(
            "reach",
            F.expr(
                "coalesce((get(times, place + 1) - point_ts) div INTERVAL 1 HOUR, 1)"
            ),
        )
        .withColumn("ahead", F.expr("explode(sequence(0L, reach - 1))"))
        .withColumn("hour_ts", F.expr("point_ts + ahead * INTERVAL 1 HOUR"))
        .selectExpr(
            "square_id",
            "hour_ts",
            f"if(ahead = 0, values[place], greatest({imputed_sql}, 0D)) AS traffic",
            "if(ahead = 0, 0, reach - 1) AS gap_hours",
        )
    )
