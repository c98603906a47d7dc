import numpy as np
from pytest import approx
from gridpulse.queries import diagnostics
from tests import brute_force
from tests.compare import collect_sorted_rows
from tests.made_up import SPLIT_TIME, make_series_rows


def test_pacf_matches_yule_walker_solution(spark, data_dir):
    actual = dict(
        list(
            diagnostics.pacf(spark, data_dir)
            .toPandas()
            .sort_values("lag_no")
            .groupby("square_id")
        )
    )
    non_constant = {
        square_id: series
        for square_id, series in brute_force.load_hourly_series(data_dir).items()
        if series.nunique() > 1
    }
    assert actual.keys() == non_constant.keys()
    for square_id, series in non_constant.items():
        expected = brute_force.partial_autocorrelations(series.to_numpy())
        assert list(actual[square_id].pacf) == approx(expected, abs=1e-8)
        assert list(actual[square_id].band) == approx(
            [0] + [1.959964 / len(series) ** 0.5] * (len(expected) - 1)
        )


def test_adf_matches_brute_force_per_lag_regression(spark, data_dir):
    actual = {
        row[0]: row[1:]
        for row in collect_sorted_rows(diagnostics.adf_test(spark, data_dir))
    }
    hourly = brute_force.load_hourly_series(data_dir)
    eligible = {
        square_id: series
        for square_id, series in hourly.items()
        if len(series) >= 48 and series.nunique() > 1
    }
    assert actual.keys() == eligible.keys()
    for square_id, series in eligible.items():
        expected = brute_force.dickey_fuller(series.to_numpy())
        if expected is None:
            assert set(actual[square_id]) == {None}
        else:
            n = expected[1]
            critical_values = (
                -3.43035 - 6.5393 / n - 16.786 / n**2 - 79.433 / n**3,
                -2.86154 - 2.8903 / n - 4.234 / n**2 - 40.04 / n**3,
                -2.56677 - 1.5384 / n - 2.809 / n**2,
            )
            assert actual[square_id] == approx(expected + critical_values, abs=1e-8)
