"""Completeness checks for the fact table: overall, per day and per square."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions.times import calendar_date, whole_days_between
from gridpulse.functions.values import finite_or_null
from gridpulse.operators.resample import hourly_buckets, time_ordered_window

SLOTS_PER_DAY = 144

# Quantile sketches have a relative rank error of at most 1/1000; distinct counts have a standard error of 0.8%.
QUANTILE_ACCURACY = 1000
DISTINCT_SKETCH_BITS = 14


def quality_report(totals: DataFrame) -> DataFrame:
    """Summarize the output of ``square_totals`` in one row: table size, time range and missing value counts."""

    def sum_or_zero(column):
        return F.coalesce(F.sum(column), F.lit(0))

    first_ts = F.min("first_ts")
    last_ts = F.max("last_ts")
    return totals.agg(
        sum_or_zero("n_rows").alias("n_rows"),
        F.count("square_id").alias("n_squares"),
        first_ts.alias("first_ts"),
        last_ts.alias("last_ts"),
        (whole_days_between(first_ts, last_ts) + 1).alias("n_days"),
        sum_or_zero(F.when(F.col("square_id").isNull(), F.col("n_rows"))).alias(
            "missing_square"
        ),
        sum_or_zero("n_untimed").alias("missing_ts"),
        sum_or_zero("n_missing").alias("missing_traffic"),
    )


def day_coverage(readings: DataFrame) -> DataFrame:
    """Count the 10-minute slots that have a value, for each square and date present in the readings.

    Filled slots are ORed into three 48-bit masks, one per third of the day. Unlike a distinct count, this
    lets partial aggregation reduce each square and date to one row before the shuffle.
    """
    traffic = finite_or_null("traffic")
    slot = F.when(traffic.isNotNull(), F.expr("hour(ts) * 6 + int(minute(ts) / 10)"))
    slot_count_sql = " + ".join(
        f"bit_count(bit_or(if(slot div 48 = {mask_idx}, shiftleft(1L, slot % 48), 0L)))"
        for mask_idx in range(3)
    )
    daily_counts = (
        readings.filter(F.col("ts").isNotNull())
        .select(
            "square_id", calendar_date("ts").alias("reading_date"), slot.alias("slot")
        )
        .groupBy("square_id", "reading_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("slot").alias("n_values"),
            F.expr(slot_count_sql).alias("n_slots"),
        )
    )
    return daily_counts.select(
        "square_id",
        "reading_date",
        F.row_number().over(time_ordered_window("reading_date")).alias("day_no"),
        "n_rows",
        (F.col("n_rows") - F.col("n_values")).alias("n_missing"),
        "n_slots",
        (F.col("n_slots") / SLOTS_PER_DAY).alias("coverage"),
    )


def series_gaps(readings: DataFrame) -> DataFrame:
    """Find runs of empty hours within each square's series, and count the rows with missing traffic in each gap."""
    window = time_ordered_window()
    is_missing = F.col("mean_traffic").isNull()
    cumulative_missing = F.sum(F.when(is_missing, F.col("n_rows")).otherwise(0)).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    buckets = hourly_buckets(readings.filter(F.col("ts").isNotNull()))
    observed_hours = buckets.withColumn("blank_so_far", cumulative_missing).filter(
        ~is_missing
    )
    one_hour = F.expr("INTERVAL '1' HOUR")
    candidate_gaps = observed_hours.select(
        "square_id",
        (F.lag("hour_ts").over(window) + one_hour).alias("gap_start"),
        (F.col("hour_ts") - one_hour).alias("gap_end"),
        (F.col("blank_so_far") - F.lag("blank_so_far").over(window)).alias(
            "n_blank_rows"
        ),
    )
    n_hours = (F.col("gap_end") - F.col("gap_start")).cast("interval hour").cast(
        "bigint"
    ) + 1
    return candidate_gaps.filter("gap_start <= gap_end").select(
        "square_id", "gap_start", "gap_end", n_hours.alias("n_hours"), "n_blank_rows"
    )


def daily_audit(readings: DataFrame) -> DataFrame:
    """Compute exact daily control totals to reconcile two copies of the table. Null timestamps get a null date."""
    traffic = finite_or_null("traffic")
    return readings.groupBy(calendar_date("ts").alias("reading_date")).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("square_id").alias("n_squares"),
        F.count_if(traffic.isNull()).alias("n_missing"),
        F.coalesce(F.sum(traffic), F.lit(0.0)).alias("total"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def approx_daily_quality(readings: DataFrame) -> DataFrame:
    """Compute approximate quality metrics per date in a single pass. Only fixed-size sketches are shuffled."""
    traffic = finite_or_null("traffic").cast("double")
    daily_metrics = (
        readings.filter(F.col("ts").isNotNull())
        .groupBy(calendar_date("ts").alias("reading_date"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(traffic.isNull()).alias("n_missing"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg("square_id", DISTINCT_SKETCH_BITS)
            ).alias("approx_squares"),
            F.percentile_approx(traffic, [0.05, 0.5, 0.95], QUANTILE_ACCURACY).alias(
                "levels"
            ),
        )
    )
    quantiles = F.col("levels")
    return daily_metrics.withColumns(
        {"p05": quantiles[0], "p50": quantiles[1], "p95": quantiles[2]}
    ).drop("levels")
