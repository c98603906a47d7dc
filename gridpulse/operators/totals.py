"""Total traffic per square, and the rankings derived from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.statistics import stable_sum
from gridpulse.functions.values import finite_or_null
from gridpulse.operators.joins import is_broadcastable
from gridpulse.operators.ranking import global_rank
from gridpulse.operators.resample import daily_sums


def square_totals(readings: DataFrame) -> DataFrame:
    """Aggregate to one row per square: the ``total`` of its finite traffic (0 if none), row counts and time range.

    Rows with a null timestamp are included. Spark prunes any aggregates and scanned columns the caller does not use.
    """
    traffic = finite_or_null("traffic")
    n_rows = F.count("*")
    return readings.groupBy("square_id").agg(
        stable_sum(traffic).alias("total"),
        n_rows.alias("n_rows"),
        (n_rows - F.count(traffic)).alias("n_missing"),
        (n_rows - F.count("ts")).alias("n_untimed"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def totals_for_squares(readings: DataFrame, squares: DataFrame) -> DataFrame:
    """Compute ``square_totals`` for the listed squares. The result may include other squares too.

    A small list is applied as a broadcast semi join. For a large one, aggregating every square is cheaper than
    shuffling the readings for a join.
    """
    if is_broadcastable(squares):
        readings = readings.join(
            F.broadcast(squares.select("square_id")), "square_id", "left_semi"
        )
    return square_totals(readings)


def _order_by_total_desc() -> list[Column]:
    return [F.desc("total"), F.asc("square_id")]


def rank_squares(totals: DataFrame) -> DataFrame:
    """Sort squares by descending total and add a 1-based ``total_rank``. Ties are broken by ascending id."""
    return global_rank(totals, _order_by_total_desc(), "total_rank")


def _top_k_by_total(totals: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` rows with the largest totals. Each task emits only its local top ``k``."""
    return totals.orderBy(*_order_by_total_desc()).limit(k)


def busiest_square(totals: DataFrame) -> Column:
    """Return the busiest square's id as a scalar subquery that Spark can push down into a scan."""
    return _top_k_by_total(totals, 1).select("square_id").scalar()


def top_squares(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` busiest squares with their rank and share of all traffic."""
    top_k = _top_k_by_total(totals, k)
    collected = top_k.agg(
        F.sort_array(
            F.collect_list(F.struct(-F.col("total"), "square_id", "total"))
        ).alias("podium")
    )
    city_total = totals.agg(F.sum("total")).scalar()
    return collected.select(F.posexplode("podium").alias("place", "square")).select(
        "square.square_id",
        (F.col("place") + 1).alias("total_rank"),
        "square.total",
        F.try_divide("square.total", city_total).alias("traffic_share"),
    )


def top_squares_daily(readings: DataFrame, totals: DataFrame, k: int = 5) -> DataFrame:
    """Compute daily totals for the ``k`` busiest squares. Their ids are broadcast to filter the readings."""
    top_k = F.broadcast(top_squares(totals, k).select("square_id", "total_rank"))
    daily = daily_sums(readings.join(top_k, "square_id", "left_semi"))
    return daily.join(top_k, "square_id").select(
        "square_id", "reading_date", "total_rank", "daily_total"
    )


def check_watched_squares(totals: DataFrame, watched: DataFrame) -> DataFrame:
    """Report whether each watched square has any readings, with its row count and total (null if it is absent)."""
    return (
        watched.select("square_id")
        .distinct()
        .join(totals, "square_id", "left")
        .select(
            "square_id",
            F.col("n_rows").isNotNull().alias("is_present"),
            F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
            "total",
        )
    )
