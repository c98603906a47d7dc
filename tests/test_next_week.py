import numpy as np
import pandas as pd
from pytest import approx
from gridpulse.plans.next_week import forecast_next_week, forecast_from_stored_models
from gridpulse.queries import forecasts
from gridpulse.sources.fact_table import write_parquet
from tests import brute_force
from tests.compare import read_csv_rows, collect_sorted_rows
from tests.made_up import HOUR, make_train_test_rows, make_daily_cycle


def test_forecast_uses_lowest_mae_model_per_square(
    spark, awkward, awkward_dir, tmp_path
):
    results = forecast_next_week(awkward("readings"), str(tmp_path)).collect()
    study_scores = forecasts.forecast_study_mlp(spark, awkward_dir).toPandas()
    baseline_df = forecasts.baseline_scores(spark, awkward_dir).where(
        "model_name = 'last_day'"
    )
    scores = pd.concat([study_scores, baseline_df.toPandas()])
    hourly = brute_force.load_hourly_series(awkward_dir)
    saved_forecasts = pd.read_parquet(tmp_path / "forecasts")
    assert sorted((row.square_id, row.status) for row in results) == sorted(
        set(zip(study_scores.square_id, study_scores.status))
    )
    reloaded_predictions = dict(
        collect_sorted_rows(
            forecast_from_stored_models(spark.read.parquet(f"{tmp_path}/models"), 5),
            "square_id",
            "predictions",
        )
    )
    for row in results:
        assert (row.n_points, row.last_hour) == (
            len(hourly[row.square_id]),
            hourly[row.square_id].index[-1],
        )
        if row.status != "ok":
            assert row[4:] == (None, None, None)
            continue
        best = (
            scores[scores.square_id == row.square_id]
            .sort_values(["mae", "model_name"])
            .iloc[0]
        )
        assert (row.model_name, row.test_mae) == (best.model_name, approx(best.mae))
        square_forecast = saved_forecasts[
            saved_forecasts.square_id == row.square_id
        ].sort_values("hour_ts")
        assert list(square_forecast.hour_ts) == [
            row.last_hour + step * HOUR for step in range(1, 169)
        ]
        assert (
            list(square_forecast.prediction) == row.predictions
            and reloaded_predictions[row.square_id] == row.predictions[:5]
        )
    skipped_squares = {
        (int(record["square_id"]), record["status"])
        for record in read_csv_rows(tmp_path / "without_forecast")
    }
    assert skipped_squares == {
        (row.square_id, row.status) for row in results if row.status != "ok"
    }
