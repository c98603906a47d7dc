"""Tests that streaming results match batch results despite late-arriving rows and mid-batch failures."""

import gzip
import os
from dataclasses import replace
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pytest import approx
from gridpulse.operators.resample import hourly_means
from gridpulse.operators.totals import rank_squares, square_totals
from gridpulse.streaming.deliveries import LandingIngest, BundleIngest
from gridpulse.streaming.job import read_table_stream
from gridpulse.streaming.monitoring import AnomalyAlerts, ForecastErrors
from gridpulse.streaming.traffic import HourlyMeans, RollingWindows, SquareTotals
from tests import made_up
from tests.brute_force import load_hourly_series
from tests.compare import assert_same_table, collect_sorted_rows
from tests.made_up import EPOCH_HEADER, HOUR, SLOT, SPLIT_TIME


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes each list of rows to an input file and runs the job on one file per micro-batch."""
    input_dir = tmp_path / "inbox"
    file_counter = count()
    input_dir.mkdir()

    def run(job, *batches, table="readings"):
        for batch in batches:
            pq.write_table(
                made_up.make_arrow_table(table, batch),
                input_dir / f"{next(file_counter)}.parquet",
            )
        job.catch_up(read_table_stream(spark, str(input_dir), table, files_per_batch=1))
        return job.read()

    return run


@pytest.fixture
def interrupted(spark, deliver, stopped_before_commit, tmp_path):
    """Return a function that streams rows in three micro-batches; the second fails before commit and is replayed."""

    def run(job_type, stop_at, rows, table="readings"):
        job_dir = str(tmp_path / "job")
        deliver(job_type(spark, job_dir), rows[2::3], table=table)
        with stopped_before_commit(stop_at):
            deliver(job_type(spark, job_dir), rows[1::3], table=table)
        job = job_type(spark, job_dir)
        deliver(job, rows[::3], table=table)
        return job

    return run


def test_hourly_means(interrupted, awkward):
    job = interrupted(HourlyMeans, "hours", made_up.make_edge_case_readings())
    assert_same_table(job.read().toArrow(), hourly_means(awkward("readings")).toArrow())


def test_square_totals(interrupted, awkward):
    streaming_df = interrupted(
        SquareTotals, "totals", made_up.make_edge_case_readings()
    ).read()
    batch_df = rank_squares(square_totals(awkward("readings")))
    assert_same_table(
        streaming_df.toArrow(), batch_df.select(*streaming_df.columns).toArrow()
    )


def test_rolling_windows(interrupted, awkward_dir):
    job = interrupted(RollingWindows, "windows", made_up.make_edge_case_readings())
    actual = {row.square_id: row for row in job.read().collect()}
    expected = {
        square_id: series.tail(24)
        for square_id, series in load_hourly_series(awkward_dir).items()
    }
    assert actual.keys() == expected.keys()
    for square_id, window in expected.items():
        row = actual[square_id]
        assert (row.last_hour, row.recent) == (window.index[-1], approx(list(window)))
        expected_stats = (
            approx((window.mean(), window.std()), abs=1e-9)
            if len(window) == 24
            else (None, None)
        )
        assert (row.rolling_mean, row.rolling_std) == expected_stats


def test_changed_since_returns_only_updated_windows(spark, deliver, tmp_path):
    job = RollingWindows(spark, str(tmp_path / "job"), width=2)
    deliver(
        job,
        [(1, SPLIT_TIME, 1.0), (1, SPLIT_TIME + 2 * HOUR, 3.0), (2, SPLIT_TIME, 9.0)],
    )
    assert collect_sorted_rows(
        deliver(job, [(1, SPLIT_TIME + HOUR, 2.0)]), "square_id", "recent"
    ) == [(1, [2, 3]), (2, [9])]
    assert collect_sorted_rows(
        job.read(changed_since=1), "square_id", "rolling_mean"
    ) == [(1, 2.5)]


def test_late_rows_retract_alert_and_fences_stay_fixed(
    spark, table, deliver, stopped_before_commit, tmp_path
):
    def make_job(history):
        return AnomalyAlerts(
            spark,
            str(tmp_path / "job"),
            table("readings", made_up.make_train_test_rows(1, history, [1000])),
        )

    first_batch = [
        (1, SPLIT_TIME, 9.0),
        (1, SPLIT_TIME + 30 * HOUR, -2.0),
        (1, SPLIT_TIME - HOUR, 500.0),
        (2, SPLIT_TIME, 500.0),
    ]
    alerts_df = deliver(make_job([1, 2, 3, 4, 5]), first_batch)
    assert collect_sorted_rows(alerts_df) == [
        (1, SPLIT_TIME, 9.0, -1.0, 7.0, "high"),
        (1, SPLIT_TIME + 30 * HOUR, -2.0, -1.0, 7.0, "low"),
    ]
    with stopped_before_commit("alerts"):
        deliver(
            make_job([0]),
            [(1, SPLIT_TIME + SLOT, 5.0), (1, SPLIT_TIME + 30 * HOUR + SLOT, -4.0)],
        )
    assert collect_sorted_rows(deliver(make_job([0]))) == [
        (1, SPLIT_TIME + 30 * HOUR, -3.0, -1.0, 7.0, "low")
    ]


@pytest.mark.parametrize("stop_at", ["bucket_errors", "scores"])
def test_late_hour_realigns_subsequent_actuals_and_predictions(
    spark, table, deliver, stopped_before_commit, tmp_path, stop_at
):
    forecasts = [(50, 1, [0.0, 0.0]), (51, 1, [10.0, 20.0]), (52, 2, [7.0])]
    runs_df = table(
        "forecast_runs",
        [
            (run_id, square_id, "m", "p", values, None, None)
            for run_id, square_id, values in forecasts
        ],
    )
    job = ForecastErrors(spark, str(tmp_path / "job"), runs_df)
    day = 24 * HOUR

    def collect_daily_metrics(scores_df):
        return [
            (date.day, *metrics)
            for date, *metrics in collect_sorted_rows(
                scores_df, "reading_date", "n_pairs", "mae", "rmse"
            )
        ]

    first_batch = [
        (1, SPLIT_TIME + day, 21.0),
        (1, SPLIT_TIME + 2 * day, 25.0),
        (2, SPLIT_TIME, 0.0),
    ]
    assert collect_daily_metrics(deliver(job, first_batch)) == [
        (16, 1, 7, 7),
        (17, 1, 11, 11),
        (18, 1, 5, 5),
    ]
    with stopped_before_commit(stop_at):
        deliver(
            job,
            [
                (1, SPLIT_TIME, 11.0),
                (1, SPLIT_TIME + day + SLOT, 23.0),
                (1, SPLIT_TIME - HOUR, 99.0),
            ],
        )
    assert collect_daily_metrics(deliver(job)) == [(16, 2, 4, 5), (17, 1, 2, 2)]


@pytest.mark.parametrize("job_type", [ForecastErrors, SquareTotals, RollingWindows])
def test_single_square_batch_does_not_read_or_write_other_buckets(
    spark, table, deliver, tmp_path, job_type
):
    if job_type is ForecastErrors:
        runs_df = table(
            "forecast_runs", [(n, n, "m", "p", [0.0], None, None) for n in range(40)]
        )
        job_type = partial(job_type, runs=runs_df)
    job = job_type(spark, str(tmp_path / "job"), n_buckets=8)
    deliver(job, [(square_id, SPLIT_TIME, 1.0) for square_id in range(40)])
    target_bucket = spark.sql(
        "SELECT concat('bucket_of_8=', pmod(xxhash64(7L), 8))"
    ).first()[0]
    part_files = tmp_path.glob("job/*/data/*/bucket*/*.parquet")
    other_bucket_files = {
        path: path.read_bytes()
        for path in part_files
        if path.parent.name != target_bucket
    }
    for path in other_bucket_files:
        # Corrupt the other buckets so that any attempt to read them fails.
        path.write_bytes(b"not parquet")
    made_up.write_tables(
        tmp_path / "inbox", {"readings": [(7, SPLIT_TIME + SLOT, 81.0)]}
    )
    job.catch_up(read_table_stream(spark, str(tmp_path / "inbox"), "readings"))
    for path, content in other_bucket_files.items():
        path.write_bytes(content)
    assert len(other_bucket_files) >= 7
    assert {
        path.parent.name
        for path in tmp_path.glob("job/*/data/*/bucket*/*.parquet")
        if path not in other_bucket_files
    } == {target_bucket}
    assert (
        collect_sorted_rows(job.read(), "mae") == [(2.0,)]
        if isinstance(job, ForecastErrors)
        else job.read().count() == 40
    )
    with pytest.raises(ValueError, match="buckets"):
        job_type(spark, str(tmp_path / "job"), n_buckets=9)


def test_deduplication_breaks_landing_time_ties_by_lowest_line_id(spark, tmp_path):
    job = BundleIngest(spark, str(tmp_path / "job"), str(tmp_path / "inbox"))
    for file_id, lines in enumerate([{1: "5,0,10", 3: "6,0,30"}, {2: "6,0,20"}]):
        bundle_dir = tmp_path / f"inbox/parcel {file_id}"
        bundle_dir.mkdir(parents=True)
        files = [
            (file_id, f"activity-2013-12-0{file_id}.csv", EPOCH_HEADER, SPLIT_TIME)
        ]
        made_up.write_tables(
            bundle_dir,
            {
                "landing_files": files,
                "landing_lines": [
                    (line_id, file_id, lines[line_id]) for line_id in lines
                ],
            },
        )
        job.catch_up(job.arrivals())
    assert collect_sorted_rows(job.read(), "square_id", "traffic") == [
        (5, 10.0),
        (6, 20.0),
    ]


def test_deduplication_prefers_earliest_landed_file_regardless_of_processing_order(
    spark, stopped_before_commit, tmp_path
):
    input_dir = tmp_path / "inbox"
    job = LandingIngest(spark, str(tmp_path / "job"), str(input_dir))

    def write_landing_file(name, mtime_days, *lines):
        made_up.write_landing_folder(input_dir, {name: lines})
        os.utime(input_dir / name, (0, mtime_days * 86_400))

    write_landing_file(
        "activity-2013-12-01 (1).csv",
        400,
        EPOCH_HEADER,
        "1,0,1",
        "2,0,2",
        "2,0,3",
        "3,,4",
    )
    write_landing_file("notes.txt", 401, EPOCH_HEADER, "9,0,9")
    job.catch_up(job.arrivals())
    # Deliberately malformed: one invalid ID causes the whole file to be rejected.
    write_landing_file("activity-2013-12-02.csv", 402, EPOCH_HEADER, "8,0,8", "x,0,8")
    write_landing_file("activity-2013-12-03.csv", 5, EPOCH_HEADER, "1,0,5", "3,,6")
    with stopped_before_commit("facts"):
        job.catch_up(job.arrivals())
    write_landing_file("activity-2013-12-04.csv", 403, None)
    job.catch_up(job.arrivals())

    assert collect_sorted_rows(job.read(), "square_id", "traffic", "file_name") == [
        (1, 5.0, "activity-2013-12-03.csv"),
        (2, 2.0, "activity-2013-12-01 (1).csv"),
        (3, 6.0, "activity-2013-12-03.csv"),
    ]
    assert collect_sorted_rows(job.rejected.read()) == [
        ("activity-2013-12-02.csv", "bad_lines", 1, 3),
        ("activity-2013-12-04.csv", "no_header", None, None),
    ]
