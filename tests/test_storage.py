"""Tests for the fact table, CSV exports and versioned tables."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from gridpulse.sources.fact_table import (
    clean_facts,
    read_facts,
    write_facts,
    write_parquet,
)
from gridpulse.sources.files import publish_line
from gridpulse.sources.tables import SCHEMAS
from gridpulse.sources.versioned import VersionedTable
from tests.compare import collect_sorted_rows

MONDAY = datetime(2013, 12, 16)
TUESDAY = datetime(2013, 12, 17)


def test_write_facts_overwrites_all_partitions_with_sorted_daily_files(
    spark, awkward, table, settings, tmp_path
):
    settings("spark.sql.sources.partitionOverwriteMode", "dynamic")
    write_facts(table("readings", [(1, datetime(2000, 1, 1), 1.0)]), str(tmp_path))
    n_bytes = write_facts(awkward("readings"), str(tmp_path))
    assert collect_sorted_rows(read_facts(spark, str(tmp_path))) == collect_sorted_rows(
        clean_facts(awkward("readings"))
    )

    part_files = list(tmp_path.glob("*/*.parquet"))
    assert n_bytes == sum(path.stat().st_size for path in part_files)
    for parquet_file in map(pq.ParquetFile, part_files):
        assert parquet_file.schema_arrow.types == [
            pa.int64(),
            pa.timestamp("us"),
            pa.float32(),
        ]
        assert parquet_file.metadata.row_group(0).column(0).compression == "SNAPPY"
        timestamps = parquet_file.read()["ts"].drop_null().to_pylist()
        assert (
            timestamps == sorted(timestamps)
            and len({ts.date() for ts in timestamps}) <= 1
        )


def test_read_facts_prunes_date_partitions(spark, table, tmp_path):
    write_facts(table("readings", [(1, MONDAY, 1.0), (1, TUESDAY, 2.0)]), str(tmp_path))
    for path in tmp_path.glob("*2013-12-17/*.parquet"):
        # Corrupt this partition so that any attempt to read it fails.
        path.write_bytes(b"not parquet")
    assert collect_sorted_rows(
        read_facts(spark, str(tmp_path), [date(2013, 12, 16)])
    ) == [(1, MONDAY, 1.0)]
    noon = MONDAY.replace(hour=12)
    assert collect_sorted_rows(
        read_facts(spark, str(tmp_path), since=MONDAY, before=noon)
    ) == [(1, MONDAY, 1.0)]
    assert (
        collect_sorted_rows(
            read_facts(
                spark, str(tmp_path), since=MONDAY.replace(second=1), before=noon
            )
        )
        == []
    )


@pytest.mark.parametrize("write", [write_facts, write_parquet])
def test_write_refuses_to_overwrite_unrelated_files(table, tmp_path, write):
    (tmp_path / "thesis.txt").write_text("the only copy")
    for path in (tmp_path, tmp_path / "thesis.txt"):
        with pytest.raises(FileExistsError, match="thesis.txt"):
            write(table("readings", []), str(path))
    assert (tmp_path / "thesis.txt").read_text() == "the only copy"


def test_publish_line_does_not_overwrite_existing_file(spark, tmp_path):
    publish_line(spark, f"{tmp_path}/marker", "first")
    with pytest.raises(FileExistsError):
        publish_line(spark, f"{tmp_path}/marker", "second")
    assert (tmp_path / "marker").read_text() == "first\n"


@pytest.fixture
def stored(spark, table, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), SCHEMAS["readings"], "ts")
    assert not versioned_table.exists() and versioned_table.read().isEmpty()
    versioned_table.replace(
        table("readings", [(1, None, 0.0), (1, MONDAY, 1.0), (1, TUESDAY, 2.0)])
    )
    return versioned_table


def test_merge_rewrites_only_affected_partitions(stored, table):
    snapshot_df = stored.read()
    stored.merge(
        table("readings", [(2, TUESDAY, 3.0), (2, None, 4.0)]),
        lambda old, new: old.unionByName(new),
    )
    assert [
        traffic for (traffic,) in collect_sorted_rows(stored.read(), "traffic")
    ] == [0, 1, 2, 3, 4]
    (unchanged_file,) = set(snapshot_df.inputFiles()) & set(stored.read().inputFiles())
    assert "2013-12-16" in unchanged_file
    assert snapshot_df.count() == 3


def test_keep_first_rewrites_partition_only_when_existing_row_is_superseded(
    stored, table
):
    files_before = set(stored.read().inputFiles())
    stored.keep_first(
        table("readings", [(1, None, 0.0), (1, MONDAY, 5.0), (2, MONDAY, 6.0)]),
        ["traffic"],
    )
    assert files_before < set(stored.read().inputFiles())
    stored.keep_first(
        table("readings", [(1, None, -1.0), (3, TUESDAY, 7.0)]), ["traffic"]
    )
    assert len(files_before - set(stored.read().inputFiles())) == 1
    assert [
        traffic for (traffic,) in collect_sorted_rows(stored.read(), "traffic")
    ] == [-1, 1, 2, 6, 7]


def test_repeated_appends_are_compacted(stored, table, monkeypatch):
    monkeypatch.setattr("gridpulse.sources.versioned.FOLDERS_PER_DAY", 3)
    for square_id in range(2, 6):
        stored.append(table("readings", [(square_id, MONDAY, 1.0)]))
    monday_df = stored.read(["2013-12-16"])
    assert (
        collect_sorted_rows(monday_df)
        == [(square_id, MONDAY, 1.0) for square_id in range(1, 6)]
        and len(monday_df.inputFiles()) == 2
    )


def test_replace_with_empty_dataframe_clears_partition(stored, table):
    stored.replace(table("readings", []), ["2013-12-16"])
    assert collect_sorted_rows(stored.read()) == [(1, None, 0.0), (1, TUESDAY, 2.0)]


def test_append_is_idempotent_for_replayed_batches(stored, table):
    for batch_id in (0, 0, 1, 1, 0):
        stored.append(table("readings", [(9, MONDAY, float(batch_id))]), batch_id)
    assert collect_sorted_rows(stored.read().filter("square_id = 9"), "traffic") == [
        (0.0,),
        (1.0,),
    ]


def test_failed_write_leaves_table_unchanged(stored):
    rows_before = collect_sorted_rows(stored.read())
    with pytest.raises(Exception, match="made-up failure"):
        stored.replace(
            stored.read().withColumn(
                "traffic", F.raise_error("made-up failure").cast("float")
            )
        )
    assert collect_sorted_rows(stored.read()) == rows_before


def test_only_superseded_folders_are_stale(stored, table):
    (first_file, *_), monday_df = stored.read().inputFiles(), table(
        "readings", [(2, MONDAY, 5.0)]
    )
    stored.replace(monday_df, ["2013-12-16"])
    assert stored.stale_folders() == []
    stored.replace(monday_df)
    stale_folders = stored.stale_folders()
    assert len(stale_folders) == 2 and any(
        folder in first_file for folder in stale_folders
    )
    assert not any(
        folder in path
        for folder in stale_folders
        for path in stored.read().inputFiles()
    )


def test_writer_deletes_only_its_own_superseded_folders(
    spark, stored, table, monkeypatch
):
    monkeypatch.setattr("gridpulse.sources.versioned.READABLE_COMMITS", 1)
    initial_df = stored.read()
    writer = VersionedTable(spark, stored.path, SCHEMAS["readings"], "ts")
    for value in range(5):
        previous_df = stored.read()
        writer.replace(table("readings", [(1, MONDAY, float(value))]))
    assert len(writer.stale_folders()) == 2
    assert (
        initial_df.count(),
        collect_sorted_rows(previous_df, "traffic"),
        collect_sorted_rows(stored.read(), "traffic"),
    ) == (3, [(3,)], [(4,)])
