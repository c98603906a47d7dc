"""Distribution of total traffic across squares."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def density_histogram(totals: DataFrame, bins: int = 50) -> DataFrame:
    """Bin totals into equal-width bins from minimum to maximum, including empty bins. The last bin is right-closed."""
    lo, hi = F.min("total"), F.max("total")
    margin = F.when(lo == hi, 0.5).otherwise(0.0)
    extent = totals.agg(
        F.struct(
            (lo - margin).alias("lo"),
            (hi + margin).alias("hi"),
            ((hi - lo + 2 * margin) / bins).alias("width"),
            F.count("*").alias("n"),
        ).alias("extent")
    )
    start = F.col("extent.lo")
    width = F.col("extent.width")
    total = F.col("total")

    def upper_edge(bin_no: Column) -> Column:
        return start + bin_no * width

    # Floating-point division can put a total in the adjacent bin, so correct the estimate against the reported edges.
    approx_bin = F.floor((total - start) / width) + 1
    exact_bin = (
        approx_bin
        + (total >= upper_edge(approx_bin)).cast("int")
        - (total < upper_edge(approx_bin - 1)).cast("int")
    )
    counts = (
        totals.withColumn("extent", extent.scalar())
        .groupBy(F.least(exact_bin, F.lit(bins)).cast("int").alias("bin_no"))
        .agg(F.count("*").alias("n_squares"))
    )
    all_bins = extent.filter("extent.n > 0").withColumn(
        "bin_no", F.explode(F.sequence(F.lit(1), F.lit(bins)))
    )
    bin_no = F.col("bin_no")
    n_squares = F.coalesce("n_squares", F.lit(0))
    # Safe to broadcast: at most one row per bin.
    return all_bins.join(F.broadcast(counts), "bin_no", "left").select(
        "bin_no",
        upper_edge(bin_no - 1).alias("bin_lo"),
        F.when(bin_no == bins, F.col("extent.hi"))
        .otherwise(upper_edge(bin_no))
        .alias("bin_hi"),
        n_squares.alias("n_squares"),
        (n_squares / (F.col("extent.n") * width)).alias("density"),
    )


def log_density_histogram(totals: DataFrame, bins: int = 50) -> DataFrame:
    """Compute the histogram of ln(1 + total), excluding squares for which it is undefined."""
    return density_histogram(
        totals.filter(F.col("total") > -1).select(F.log1p("total").alias("total")), bins
    )


def total_skewness(totals: DataFrame) -> DataFrame:
    """Return one row of summary statistics, including population skewness (null without two distinct totals)."""
    lo, hi = F.min("total"), F.max("total")
    return totals.agg(
        F.count("*").alias("n_squares"),
        F.avg("total").alias("mean_total"),
        lo.alias("min_total"),
        hi.alias("max_total"),
        F.when(lo < hi, F.skewness("total")).alias("skew"),
    )
