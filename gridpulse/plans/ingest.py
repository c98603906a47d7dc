"""From a landing area of daily CSV files to a deduplicated fact table and its reports."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.operators import daily_files
from gridpulse.operators.dedup import deduplicate_readings
from gridpulse.operators.extracts import head_per_series
from gridpulse.operators.quality import quality_report
from gridpulse.operators.sampling import exact_sample
from gridpulse.operators.totals import (
    busiest_square,
    rank_squares,
    check_watched_squares,
    square_totals,
)
from gridpulse.session import materialize, run_concurrently, staged
from gridpulse.sources.csv_export import write_csv
from gridpulse.sources.fact_table import read_facts, write_facts, write_parquet
from gridpulse.sources.files import stored_bytes
from gridpulse.sources.landing import LAYOUTS, Landing, Layout, read_landing_folder

log = logging.getLogger(__name__)

# The log names this many rejected files. The report has them all.
MAX_LOGGED_REJECTIONS = 100


class NoUsableFilesError(RuntimeError):
    """No file in the landing area was accepted, so nothing was written."""


def facts_path(output: str) -> str:
    return f"{output}/facts"


def read_deliveries(
    spark: SparkSession, folder: str, layouts: Sequence[Layout] = LAYOUTS
) -> Landing:
    """The files of a folder that a layout claims. Others are never opened."""
    return read_landing_folder(
        spark,
        folder,
        lambda entry: any(layout.claims(entry.name) for layout in layouts),
    )


def ingest_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    watched: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """``ingest`` a folder of CSV files."""
    return ingest(read_deliveries(spark, folder, layouts), output, watched, layouts)


def ingest(
    landing: Landing,
    output: str,
    watched: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Validate each file, keep the first reading per square and time, and return the fact table as written.

    A file with any bad line is rejected whole and the job goes on. Among repeats, the first by file name and then
    by line wins. Besides ``facts``, the output folder gets ``rejected_files``, ``quarantine``, ``quality_report``,
    ``totals``, ``sample``, ``watched_squares`` and ``busiest_preview``.
    """
    spark = landing.files.sparkSession
    with staged(daily_files.parse_lines(landing, layouts), "parsed-lines") as parsed:
        verdicts = materialize(
            daily_files.file_verdicts(landing.files, parsed, layouts)
        )
        _check_rejected_files(verdicts)
        accepted = daily_files.accepted_readings(parsed, verdicts)
        readings = deduplicate_readings(
            accepted, ["file_name", "line_id"], keep=["traffic"]
        )
        run_concurrently(
            spark,
            lambda: write_facts(readings, facts_path(output)),
            lambda: write_csv(
                verdicts.filter("verdict != 'accepted'").drop("file_id"),
                f"{output}/rejected_files",
            ),
            lambda: write_parquet(
                daily_files.bad_lines(parsed), f"{output}/quarantine"
            ),
        )

    facts = read_facts(spark, facts_path(output))
    totals = materialize(square_totals(facts))
    quality = quality_report(totals).withColumn(
        "stored_bytes", F.lit(stored_bytes(spark, facts_path(output)))
    )
    busiest = facts.filter(F.col("square_id") == busiest_square(totals))
    run_concurrently(
        spark,
        lambda: write_csv(quality, f"{output}/quality_report"),
        lambda: write_csv(
            rank_squares(totals.select("square_id", "total")), f"{output}/totals"
        ),
        lambda: write_parquet(exact_sample(facts), f"{output}/sample"),
        lambda: write_csv(
            check_watched_squares(totals, watched), f"{output}/watched_squares"
        ),
        lambda: write_csv(head_per_series(busiest), f"{output}/busiest_preview"),
    )
    return facts


def storage_footprint(
    landing: Landing, output: str, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """One row comparing the daily files with the fact table that ingest made of them.

    ``size_reduction`` is the share of bytes saved, by compression and by the rows and columns that were left out.
    """
    spark = landing.files.sparkSession
    path = facts_path(output)
    n_stored = F.lit(stored_bytes(spark, path)).cast("bigint")
    return (
        daily_files.file_manifest(landing, layouts)
        .filter("layout != 'ignored'")
        .agg(
            F.count("*").alias("n_files"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_bytes").alias("raw_bytes"),
        )
        .withColumn("n_rows", read_facts(spark, path).agg(F.count("*")).scalar())
        .withColumns(
            {
                "stored_bytes": n_stored,
                "size_reduction": 1 - n_stored / F.col("raw_bytes"),
            }
        )
    )


def _check_rejected_files(verdicts: DataFrame) -> None:
    """Log the first rejected files, and stop if none was accepted."""
    for file in (
        verdicts.filter("verdict != 'accepted'")
        .orderBy("file_name")
        .take(MAX_LOGGED_REJECTIONS)
    ):
        where = f" (first at line {file.first_bad_line})" if file.n_bad else ""
        log.warning("Rejected %s: %s%s", file.file_name, file.verdict, where)
    if verdicts.filter("verdict = 'accepted'").isEmpty():
        raise NoUsableFilesError("The landing area holds no usable file.")
