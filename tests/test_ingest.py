"""Tests for ingesting CSV files from disk."""

import gzip
from dataclasses import replace

import pytest
from gridpulse.plans.ingest import NoUsableFilesError, ingest_folder
from tests.compare import read_csv_rows, collect_sorted_rows
from tests.made_up import EPOCH_HEADER, TEXT_HEADER, write_landing_folder


def test_ingest_writes_reports(spark, table, tmp_path, caplog):
    files = {
        "activity-2013-11-01.csv": [
            TEXT_HEADER,
            "2013-11-01 00:00:00,1,0,10.5",
            "2013-11-01 00:00:00,1,39,99.0",
            "2013-11-01 00:10:00,1,0,",
            "2013-11-01 00:10:00,1,0,7.0",
        ],
        "activity-2013-12-01.csv": [
            EPOCH_HEADER,
            "7,1385852400000,",
            *[f"4159,{1385852400000 + i},1" for i in range(197)],
        ],
        # Deliberately malformed: one invalid number causes the whole file to be rejected.
        "activity-2013-12-02.csv": [EPOCH_HEADER, "9,0,1", "", "9,1,ERR"],
        "activity-2013-12-03.csv": [None],
    }
    output_dir = tmp_path / "out"
    watched_df = table("watch_squares", [(4159, None), (4556, None)])
    facts_df = ingest_folder(
        spark,
        write_landing_folder(tmp_path / "landing", files),
        str(output_dir),
        watched_df,
    )

    assert collect_sorted_rows(
        facts_df.filter("square_id < 100"), "square_id", "traffic"
    ) == [(1, 0.0), (1, 10.5), (7, None)]
    assert (
        "Rejected activity-2013-12-02.csv: bad_lines (first at line 4)" in caplog.text
    )
    assert sorted(
        (row["file_name"][-6:], row["verdict"])
        for row in read_csv_rows(output_dir / "rejected_files")
    ) == [
        ("02.csv", "bad_lines"),
        ("03.csv", "no_header"),
    ]
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine")
    assert collect_sorted_rows(quarantine_df, "line_id", "problem", "line_text") == [
        (4, "bad_traffic", "9,1,ERR")
    ]
    (quality,) = read_csv_rows(output_dir / "quality_report")
    assert [
        quality[name] for name in ("n_rows", "n_squares", "n_days", "missing_traffic")
    ] == ["200", "3", "30", "1"]
    assert int(quality["stored_bytes"]) > 0
    assert [
        (row["square_id"], row["total"]) for row in read_csv_rows(output_dir / "totals")
    ] == [
        ("4159", "197.0"),
        ("1", "10.5"),
        ("7", "0.0"),
    ]
    assert spark.read.parquet(f"{output_dir}/sample").count() == 2
    assert {
        row["square_id"]: row["is_present"]
        for row in read_csv_rows(output_dir / "watched_squares")
    } == {
        "4159": "true",
        "4556": "false",
    }
    assert [
        row["square_id"] for row in read_csv_rows(output_dir / "busiest_preview")
    ] == ["4159"] * 10


@pytest.mark.parametrize(
    "files",
    [{}, {"notes.txt": ["remark"], "activity-2013-11-01.csv": ["wrong,header", "1,2"]}],
)
def test_ingest_without_usable_files_raises_and_writes_nothing(
    spark, table, tmp_path, files
):
    landing_dir = write_landing_folder(tmp_path / "landing", files)
    with pytest.raises(NoUsableFilesError):
        ingest_folder(spark, landing_dir, f"{tmp_path}/out", table("watch_squares", []))
    assert not (tmp_path / "out").exists()
