"""Tests for the exploration job, the studies and the staged pipeline, including their outputs."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from gridpulse.plans import stages
from gridpulse.plans.explore import explore
from gridpulse.plans.ingest import NoUsableFilesError, read_deliveries
from tests import made_up

MIN_TRAIN_POINTS = {"lstm": 146, "gru": 146, "boosted_trees": 25}


def test_explore_output_tables_match_summary(awkward, tmp_path):
    summary = explore(
        awkward("readings"), str(tmp_path), awkward("watch_squares")
    ).first()
    outputs = {folder.name: pd.read_parquet(folder) for folder in tmp_path.iterdir()}
    assert set(outputs["first_two_weeks"].square_id) == {
        summary.busiest_square,
        199,
        4159,
    }
    assert len(outputs["rolling_stats"]) == summary.n_hours
    assert len(outputs["anomalies"]) == summary.n_anomalies
    assert outputs["anomalies"].mean_traffic.max() == summary.peak_value
    expected_counts = {
        "total_density": 50,
        "log_total_density": 50,
        "grid": 10_000,
        "hotspots": 10,
        "hour_profile": 24,
    }
    assert {name: len(outputs[name]) for name in expected_counts} == expected_counts
    assert outputs["top_squares_daily"].square_id.nunique() == 5


@pytest.mark.parametrize(
    "n, hole, status",
    [(900, 500, "ok"), (900, 431, "missing_values"), (287, 5, "too_short")],
)
def test_explore_decomposes_first_three_days_or_logs_skip_reason(
    table, tmp_path, caplog, n, hole, status
):
    values = made_up.make_daily_cycle(n, seed=0, period=144)
    values[hole] = np.nan
    readings_df = table(
        "readings",
        made_up.make_series_rows(1, made_up.SPLIT_TIME, values, made_up.SLOT),
    )
    explore(readings_df, str(tmp_path), table("watch_squares", []))
    components = pd.read_parquet(tmp_path / "decomposition")
    assert (
        len(components),
        set(components.status),
        components.seasonal.notna().any(),
    ) == (min(n, 432), {status}, status == "ok")
    assert (f"Decomposition skipped: {status}" in caplog.text) == (status != "ok")
    if status == "ok":
        assert [
            len(pd.read_parquet(tmp_path / name))
            for name in ("stationarity", "acf", "pacf")
        ] == [1, 73, 73]


def test_run_without_usable_files_completes_no_stages(spark, table, tmp_path):
    landing_dir = made_up.write_landing_folder(tmp_path / "landing", {})
    with pytest.raises(NoUsableFilesError):
        stages.run_stages(
            spark,
            lambda: read_deliveries(spark, landing_dir),
            f"{tmp_path}/out",
            table("watch_squares", []),
        )
    assert not (tmp_path / "out").exists()
