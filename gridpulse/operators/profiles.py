"""The shape of the day: for the whole city, and for groups of similar squares."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.times import is_weekend
from gridpulse.functions.values import finite_or_null, is_finite
from gridpulse.session import materialize, run_concurrently

HOURS_PER_DAY = 24

# An iteration of k-means over fewer profiles than this takes less time than launching its task.
PROFILES_PER_TASK = 50_000


def city_profile(readings: DataFrame) -> DataFrame:
    """Mean raw reading per hour of the day: overall, Monday to Friday, and at weekends."""
    traffic = F.col("traffic")
    weekend = F.col("weekend")
    on_weekdays = F.when(~weekend, traffic)
    at_weekends = F.when(weekend, traffic)
    return (
        readings.filter(F.col("ts").isNotNull())
        .withColumns(
            {"traffic": finite_or_null("traffic"), "weekend": is_weekend("ts")}
        )
        .groupBy(F.hour("ts").alias("hour_of_day"))
        .agg(
            F.avg(traffic).alias("mean_traffic"),
            F.count(traffic).alias("n_values"),
            F.avg(on_weekdays).alias("weekday_mean"),
            F.avg(at_weekends).alias("weekend_mean"),
            F.count(on_weekdays).alias("n_weekday"),
            F.count(at_weekends).alias("n_weekend"),
        )
    )


def daily_profiles(readings: DataFrame) -> DataFrame:
    """Each square's 24 hourly means divided by their average, for squares with all 24 and a positive sum."""
    by_hour = (
        readings.filter(F.col("ts").isNotNull() & is_finite("traffic"))
        .groupBy("square_id", F.hour("ts").alias("hour_of_day"))
        .agg(F.avg("traffic").alias("mean"))
    )
    days = by_hour.groupBy("square_id").agg(
        F.sort_array(F.collect_list(F.struct("hour_of_day", "mean")))["mean"].alias(
            "means"
        ),
        F.avg("mean").alias("level"),
    )
    return days.filter(
        (F.size("means") == HOURS_PER_DAY) & (F.col("level") > 0)
    ).select(
        "square_id",
        F.transform("means", lambda mean: mean / F.col("level")).alias("profile"),
    )


def cluster_profiles(
    profiles: DataFrame, k: int = 4, restarts: int = 8, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Group daily profiles by k-means; return the squares with their cluster, and the clusters themselves.

    A cluster is named after its lowest square. Seeding samples rows by position, so they are first laid out in a way
    that depends on the data alone, not on the input's order or the size of the cluster.
    """
    profiles = materialize(profiles)
    n_tasks = 1 + profiles.count() // PROFILES_PER_TASK
    laid_out = profiles.repartition(n_tasks, "square_id").sortWithinPartitions(
        "square_id"
    )
    points = materialize(
        laid_out.withColumn("features", array_to_vector(F.col("profile")))
    )
    # MLlib needs at least two clusters, and at least as many different points as clusters.
    k = points.select("profile").distinct().limit(k).count()
    if k < 2:
        assigned = points.withColumn("prediction", F.lit(0))
    else:
        assigned = _fit_best_kmeans(points, k, range(seed, seed + restarts)).transform(
            points
        )
    mean_profile = ", ".join(f"avg(profile[{hour}])" for hour in range(HOURS_PER_DAY))
    clusters = materialize(
        assigned.groupBy("prediction").agg(
            F.min("square_id").alias("cluster_id"),
            F.count("*").alias("n_squares"),
            F.expr(f"array({mean_profile})").alias("mean_profile"),
        )
    )
    distance = F.expr(
        "sqrt(aggregate(zip_with(profile, mean_profile, (a, b) -> a - b), 0D, (s, d) -> s + d * d))"
    )
    # At most k rows are broadcast.
    members = assigned.join(F.broadcast(clusters), "prediction").select(
        "square_id", "profile", "cluster_id", distance.alias("distance")
    )
    return members, clusters.drop("prediction")


def _fit_best_kmeans(points: DataFrame, k: int, seeds: range) -> KMeansModel:
    """Run k-means to convergence from each seed; prefer no empty cluster, then the least squared distance."""

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, initSteps=k, maxIter=300, tol=1e-6).fit(points)

    def merit(model: KMeansModel) -> tuple[int, float]:
        # Costs are summed in no fixed order, so their last digits must not decide.
        return model.summary.clusterSizes.count(0), float(
            f"{model.summary.trainingCost:.9e}"
        )

    return min(
        run_concurrently(points.sparkSession, *[partial(fit, seed) for seed in seeds]),
        key=merit,
    )
