"""Spatial analysis of traffic totals. A square's row is ``square_id div width`` and its column is the remainder."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.statistics import fence_columns
from gridpulse.operators.ranking import exact_quantiles
from gridpulse.session import materialize

GRID_WIDTH = 100


def spatial_grid(
    totals: DataFrame, width: int = GRID_WIDTH, first_id: int = 0
) -> DataFrame:
    """Build the dense ``width`` by ``width`` raster for the heat map; ``first_id`` is the id of its first cell."""
    last_id = first_id + width * width - 1
    cells = totals.sparkSession.range(first_id, last_id + 1).toDF("square_id")
    grid_totals = totals.where(F.col("square_id").between(first_id, last_id)).select(
        "square_id", "total"
    )
    # Safe to broadcast: at most one row per cell.
    return cells.join(F.broadcast(grid_totals), "square_id", "left").select(
        F.expr(f"int((square_id - {first_id}) div {width})").alias("grid_row"),
        F.expr(f"int((square_id - {first_id}) % {width})").alias("grid_col"),
        F.coalesce("total", F.lit(0.0)).alias("total"),
        F.col("total").isNotNull().alias("has_data"),
    )


def hotspot_regions(totals: DataFrame, width: int = GRID_WIDTH) -> DataFrame:
    """Find squares whose total exceeds the upper IQR fence of all totals, and group adjacent ones into regions."""
    totals = materialize(totals.select("square_id", "total"))
    quartiles = exact_quantiles(totals, "total", {"q1": 0.25, "q3": 0.75})
    threshold = quartiles.select(
        fence_columns(F.array("q1", "q3"))["upper_fence"]
    ).scalar()
    hotspots = materialize(
        totals.where((F.col("square_id") >= 0) & (F.col("total") > threshold))
    )
    labelled = label_regions(hotspots, width)
    # Materializing both sides lets AQE split the skewed join when one region contains most of the squares.
    regions = materialize(
        labelled.groupBy("region_id").agg(
            F.count("*").alias("region_squares"), F.sum("total").alias("region_total")
        )
    )
    return labelled.join(regions, "region_id").select(
        "square_id", "total", "region_id", "region_squares", "region_total"
    )


def label_regions(
    squares: DataFrame, width: int = GRID_WIDTH, fan_in: int = 2048
) -> DataFrame:
    """Add ``region_id``, the lowest square id in each connected component of squares that share a side.

    The grid is partitioned into bands of ``fan_in`` rows, and one task runs union-find on the links within each
    band. Each later pass merges ``fan_in`` bands at a time using the links across their boundaries. No task handles
    more than ``2 * width * fan_in`` links, and regions of any size or shape are labelled in a few passes.
    """
    right_id = F.when(
        F.col("square_id") % width < width - 1, F.try_add("square_id", F.lit(1))
    )
    below_id = F.try_add("square_id", F.lit(width))
    links = (
        squares.select(
            F.col("square_id").alias("a"),
            F.explode(F.array_compact(F.array(right_id, below_id))).alias("b"),
        )
        .join(squares.select(F.col("square_id").alias("b")), "b", "left_semi")
        .selectExpr("a", "b", f"a div {width} AS band_a", f"b div {width} AS band_b")
    )
    labelled = squares.withColumn("region_id", F.col("square_id"))
    while True:
        links = materialize(
            links.withColumns(
                {band: F.expr(f"{band} div {fan_in}") for band in ("band_a", "band_b")}
            )
        )
        intra_band_links = links.where("band_a = band_b")
        cross_band_links = links.where("band_a != band_b")
        label_mapping = intra_band_links.groupBy("band_a").applyInPandas(
            _union_find_labels, "old bigint, new bigint"
        )
        labelled = materialize(_relabel(labelled, "region_id", label_mapping))
        if cross_band_links.isEmpty():
            return labelled
        links = _relabel(
            _relabel(cross_band_links, "a", label_mapping), "b", label_mapping
        )


def _relabel(df: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    joined = df.join(label_mapping.withColumnRenamed("old", column), column, "left")
    return joined.withColumn(column, F.coalesce("new", column)).select(*df.columns)


def _union_find_labels(links: pd.DataFrame) -> pd.DataFrame:
    """Run union-find on one band's links and map each changed label to the lowest label in its component."""
    parent: dict[int, int] = {}

    def find_root(label: int) -> int:
        while label in parent:
            parent[label] = parent.get(parent[label], parent[label])
            label = parent[label]
        return label

    for a, b in zip(links["a"].tolist(), links["b"].tolist()):
        low, high = sorted((find_root(a), find_root(b)))
        if low != high:
            parent[high] = low
    return pd.DataFrame(
        {"old": list(parent), "new": [find_root(label) for label in parent]},
        dtype="int64",
    )
