"""Resumable pipeline that runs the ingest, exploration and forecasting stages."""

import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.operators.splits import ModelFamily, fit_status
from gridpulse.operators.totals import square_totals
from gridpulse.plans.explore import explore
from gridpulse.plans.ingest import facts_path, ingest
from gridpulse.plans.studies import MLP_STUDY, Study, run_study, study_folder
from gridpulse.sources.fact_table import read_facts
from gridpulse.sources.files import exists, publish_line
from gridpulse.sources.landing import LAYOUTS, Landing, Layout

log = logging.getLogger(__name__)

STAGES = ("ingest", "explore", "forecast")


def run_stages(
    spark: SparkSession,
    read_landing: Callable[[], Landing],
    output_dir: str,
    watch_squares: DataFrame,
    until: str = STAGES[-1],
    layouts: Sequence[Layout] = LAYOUTS,
    study: Study = MLP_STUDY,
) -> list[str]:
    """Run the stages up to and including ``until`` that are not yet complete in ``output_dir``; return their names.

    A stage is complete only once its completion marker exists, and the marker is written after all its outputs.
    Partial output from an interrupted stage is overwritten by the next run. Downstream stages read the persisted fact
    table, and each study has its own marker, so another study can be added to a completed run.
    """
    jobs = {
        "ingest": lambda stage_dir: ingest(
            read_landing(), stage_dir, watch_squares, layouts
        ),
        "explore": lambda stage_dir: explore(
            _read_ingested_facts(spark, output_dir), stage_dir, watch_squares
        ),
        "forecast": lambda stage_dir: run_study(
            _read_ingested_facts(spark, output_dir), stage_dir, study, watch_squares
        ),
    }
    executed_stages = []
    for stage in STAGES[: STAGES.index(until) + 1]:
        marker_path = f"{output_dir}/finished/{stage}" + (
            f"-{study.name}" if stage == "forecast" else ""
        )
        if exists(spark, marker_path):
            log.info("Skipping %s: already finished", stage)
            continue
        jobs[stage](f"{output_dir}/{stage}")
        publish_line(spark, marker_path, datetime.now(UTC).isoformat())
        executed_stages.append(stage)
    return executed_stages


def summarize_run(
    spark: SparkSession, output_dir: str, study: Study = MLP_STUDY
) -> DataFrame:
    """Summarize a completed run per square: row count, total traffic, train and test sizes, and best model if any."""
    facts = _read_ingested_facts(spark, output_dir)
    split_sizes = fit_status(facts, [ModelFamily("any", 0, study.split)]).select(
        "square_id", "n_train", "n_test"
    )
    scores = spark.read.parquet(
        f"{study_folder(f'{output_dir}/forecast', study)}/scores"
    )
    best_models = (
        scores.filter("mae IS NOT NULL")
        .groupBy("square_id")
        .agg(
            F.min_by("model_name", F.struct("mae", "model_name")).alias("best_model"),
            F.min("mae").alias("best_mae"),
        )
    )
    totals = square_totals(facts).select("square_id", "n_rows", "total")
    return totals.join(split_sizes, "square_id").join(best_models, "square_id", "left")


def _read_ingested_facts(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_facts(spark, facts_path(f"{output_dir}/ingest"))
