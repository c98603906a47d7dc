"""Grouping of anomalous hours into incidents, so that each outage or surge is reported once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.operators.components import connected_components
from gridpulse.operators.resample import time_ordered_window
from gridpulse.operators.spatial import GRID_WIDTH
from gridpulse.session import materialize


def anomaly_incidents(anomalies: DataFrame, width: int = GRID_WIDTH) -> DataFrame:
    """Return one row per connected component of ``iqr_anomalies`` with the same ``side``.

    Anomalies are connected across consecutive hours in a square, and across edge-adjacent squares in the same hour.
    An incident is identified by its first hour and the lowest square ID in that hour. ``excess`` is the total distance
    beyond the IQR fences. Each square's consecutive hours are sessionized first, so the graph only needs edges between
    squares.
    """
    previous = F.lag(F.struct("hour_ts", "side")).over(time_ordered_window())
    is_continuation = (previous["side"] == F.col("side")) & (
        previous["hour_ts"] == F.expr("hour_ts - INTERVAL 1 HOUR")
    )
    with_onset = anomalies.withColumn(
        "onset", F.when(~is_continuation.eqNullSafe(True), F.col("hour_ts"))
    )
    session_key = F.struct(
        F.max("onset").over(time_ordered_window()).alias("first_hour"),
        F.col("square_id").alias("first_square"),
    )
    excess = F.expr(
        "if(side = 'high', mean_traffic - upper_fence, lower_fence - mean_traffic)"
    )
    points = materialize(
        with_onset.select(
            "square_id",
            "hour_ts",
            "side",
            excess.alias("excess"),
            session_key.alias("node"),
        )
    )

    left_id_sql = f"if(square_id % {width} > 0, square_id - 1, NULL)"
    above_id_sql = f"if(square_id >= {width}, square_id - {width}, NULL)"
    neighbours = points.selectExpr(
        f"explode(array({left_id_sql}, {above_id_sql})) AS square_id",
        "hour_ts",
        "side",
        "node AS other",
    )
    components = connected_components(
        points.join(neighbours.hint("merge"), ["square_id", "hour_ts", "side"])
    )
    return (
        points.join(components.hint("merge"), "node", "left")
        .groupBy(F.coalesce("root", "node").alias("first"), "side")
        .agg(
            F.max("hour_ts").alias("last_hour"),
            F.count("*").alias("n_points"),
            F.count_distinct("square_id").alias("n_squares"),
            F.sum("excess").alias("excess"),
        )
        .select("first.*", "side", "last_hour", "n_points", "n_squares", "excess")
    )
