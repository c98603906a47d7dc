import numpy as np
import pytest
from pytest import approx

from gridpulse.operators.profiles import cluster_profiles, daily_profiles
from gridpulse.queries import city
from tests.brute_force import load_finite_readings
from tests.compare import collect_sorted_rows
from tests.made_up import SPLIT_TIME, make_series_rows


def peak_at(hour, volume=1.0):
    return volume * (1 + 8 * (np.arange(24) == hour))


def make_daily_profile_rows(profiles):
    return [
        row
        for square_id, profile in enumerate(profiles)
        for row in make_series_rows(square_id, SPLIT_TIME, profile)
    ]


def test_each_square_is_assigned_to_nearest_centroid(spark, data_dir):
    actual = (
        city.cluster_daily_profiles(spark, data_dir)
        .toPandas()
        .set_index("square_id")
        .sort_index()
    )
    readings = load_finite_readings(data_dir)
    hourly_means = (
        readings.groupby(["square_id", readings.ts.dt.hour])
        .traffic.mean()
        .unstack()
        .dropna()
    )
    hourly_means = hourly_means[hourly_means.sum(axis=1) > 0]
    profiles = hourly_means.div(hourly_means.mean(axis=1), axis=0)
    assert list(actual.index) == list(profiles.index)
    assert np.stack(actual.profile) == approx(profiles.to_numpy())

    centroids = profiles.groupby(actual.cluster_id).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert len(centroids) == 4
    assert list(actual.distance) == approx(list(distances.min(axis=1)), abs=1e-9)
    assert all(
        cluster_id == members.index.min()
        for cluster_id, members in actual.groupby("cluster_id")
    )


def test_clustering_is_invariant_to_volume_and_partitioning(table):
    rng = np.random.default_rng(0)
    profiles = [
        peak_at(5 * (square_id % 4), 1 + square_id) * rng.uniform(0.9, 1.1, 24)
        for square_id in range(40)
    ]
    readings = table("readings", make_daily_profile_rows(profiles))
    for df in (readings, readings.repartition(5)):
        assignments, clusters = cluster_profiles(daily_profiles(df))
        assert collect_sorted_rows(assignments, "square_id", "cluster_id") == [
            (square_id, square_id % 4) for square_id in range(40)
        ]
        assert [
            (c, n, np.argmax(centroid))
            for c, n, centroid in collect_sorted_rows(clusters)
        ] == [(c, 10, 5 * c) for c in range(4)]


@pytest.mark.parametrize(
    "peaks", [[], [3], [3, 3, 3], [3, 7, 3, 7, 7], [1] * 300 + [2, 3, 4]]
)
def test_few_distinct_profiles_each_get_a_cluster(table, peaks):
    readings = table("readings", make_daily_profile_rows(map(peak_at, peaks)))
    assignments, _ = cluster_profiles(daily_profiles(readings))
    assert collect_sorted_rows(assignments, "square_id", "cluster_id") == list(
        enumerate(map(peaks.index, peaks))
    )
