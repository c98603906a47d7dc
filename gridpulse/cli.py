"""Command-line entry points for the jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import gridpulse
from gridpulse.functions.times import timestamp_ntz_literal
from gridpulse.operators.daily_files import file_manifest, schema_census
from gridpulse.operators.splits import OPEN_ENDED_SPLIT, TrainTestSplit
from gridpulse.plans.explore import explore
from gridpulse.plans.ingest import NoUsableFilesError, ingest_folder, read_deliveries
from gridpulse.plans.next_week import HORIZON, forecast_next_week
from gridpulse.plans.stages import STAGES, run_stages, summarize_run
from gridpulse.plans.studies import STUDIES, Study, run_study
from gridpulse.queries.catalog import discover_queries
from gridpulse.session import build_session
from gridpulse.sources.csv_export import write_csv
from gridpulse.sources.fact_table import read_facts, write_parquet
from gridpulse.sources.landing import (
    EPOCH_TIME,
    MISSING_MARKERS,
    TEXT_TIME,
    Layout,
    read_landing_folder,
)
from gridpulse.sources.tables import SCHEMAS
from gridpulse.sources.versioned import VersionedTable
from gridpulse.streaming.deliveries import (
    FeedDeduplication,
    LandingIngest,
    BundleIngest,
)
from gridpulse.streaming.job import N_BUCKETS, read_table_stream
from gridpulse.streaming.monitoring import AnomalyAlerts, ForecastErrors
from gridpulse.streaming.traffic import HourlyMeans, RollingWindows, SquareTotals

log = logging.getLogger(__name__)

# Squares that reports cover by default.
DEFAULT_WATCH_LIST = [4159, 4556]

FILE_STREAMS = {"landing": LandingIngest, "parcels": BundleIngest}
PER_SQUARE_STREAMS = {"square-totals": SquareTotals, "rolling-stats": RollingWindows}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("gridpulse").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        args.run(
            spark
            or build_session(
                args.master, dict(setting.split("=", 1) for setting in args.conf)
            ),
            args,
        )
    except NoUsableFilesError as error:
        log.error("%s", error)
        return 1
    return 0


def _run_file_inventory(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the layout, size, columns and first row of every file in a landing folder."""
    landing = read_landing_folder(spark, args.landing)
    write_csv(
        file_manifest(landing, _build_layouts(args)), f"{args.output}/manifest"
    ).show(truncate=False)
    write_csv(schema_census(landing), f"{args.output}/census")


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest a folder of daily CSV files into a fact table and write its reports."""
    ingest_folder(
        spark,
        args.landing,
        args.output,
        _load_watch_list(spark, args),
        _build_layouts(args),
    )
    for report in ("quality_report", "watched_squares", "busiest_preview"):
        spark.read.csv(f"{args.output}/{report}", header=True).show(truncate=False)


def _run_explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the standard analyses of a fact table and show the findings."""
    explore(_load_facts(spark, args), args.output, _load_watch_list(spark, args)).show(
        vertical=True, truncate=False
    )


def _run_study(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit, score and compare a set of forecasting models."""
    facts = _load_facts(spark, args)
    if args.squares:
        facts = facts.filter(F.col("square_id").isin(args.squares))
    run_study(
        facts, args.output, _build_study(args), _load_watch_list(spark, args)
    ).drop("predictions").show()


def _run_next_week(spark: SparkSession, args: argparse.Namespace) -> None:
    """Select each square's best model, refit and store it, and forecast the hours after the data ends."""
    forecast_next_week(
        _load_facts(spark, args),
        args.output,
        TrainTestSplit(args.test_start),
        args.hours,
    ).drop("predictions").show()


def _run_all(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run ingest, exploration and a study in order, skipping completed stages."""
    layouts = _build_layouts(args)
    study = _build_study(args)
    read_landing = partial(read_deliveries, spark, args.landing, layouts)
    run_stages(
        spark,
        read_landing,
        args.output,
        _load_watch_list(spark, args),
        args.until,
        layouts,
        study,
    )
    if args.until == STAGES[-1]:
        summarize_run(spark, args.output, study).show()


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a stored table from the files that arrive in an inbox folder."""
    if args.job in FILE_STREAMS:
        job = FILE_STREAMS[args.job](
            spark, args.output, args.inbox, _build_layouts(args)
        )
        stream = job.arrivals(args.files_per_batch)
    elif args.job == "dedup-feed":
        job = FeedDeduplication(spark, args.output)
        stream = read_table_stream(
            spark, args.inbox, "epoch_feed", args.files_per_batch
        )
    else:
        stream = read_table_stream(spark, args.inbox, "readings", args.files_per_batch)
        if args.job == "anomaly-alerts":
            job = AnomalyAlerts(spark, args.output, _load_facts(spark, args))
        elif args.job == "forecast-errors":
            runs = spark.read.schema(SCHEMAS["forecast_runs"]).parquet(args.runs)
            job = ForecastErrors(spark, args.output, runs, n_buckets=args.buckets)
        elif args.job == "hourly-means":
            job = HourlyMeans(spark, args.output)
        else:
            job = PER_SQUARE_STREAMS[args.job](
                spark, args.output, n_buckets=args.buckets
            )
    job.start(stream, args.every).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a folder of input tables; show the result or write it as Parquet."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        write_parquet(result, args.output)
    else:
        result.show()


def _load_facts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    versioned_table = VersionedTable(spark, args.facts, SCHEMAS["readings"], "ts")
    if not versioned_table.exists():
        return read_facts(spark, args.facts, since=args.since, before=args.before)
    facts = versioned_table.read()
    if args.since:
        facts = facts.filter(F.col("ts") >= timestamp_ntz_literal(args.since))
    return (
        facts.filter(F.col("ts") < timestamp_ntz_literal(args.before))
        if args.before
        else facts
    )


def _load_watch_list(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.watch_table:
        return spark.read.schema(SCHEMAS["watch_squares"]).parquet(args.watch_table)
    watch_list = pa.table(
        {"square_id": args.watch, "square_name": pa.nulls(len(args.watch), pa.string())}
    )
    return spark.createDataFrame(watch_list, SCHEMAS["watch_squares"])


def _build_layouts(args: argparse.Namespace) -> tuple[Layout, ...]:
    markers = () if args.missing is None else tuple(args.missing) or MISSING_MARKERS
    text, epoch = (
        replace(layout, quoted=args.quoted, missing_markers=markers)
        for layout in (TEXT_TIME, EPOCH_TIME)
    )
    return (
        replace(
            text,
            file_pattern=args.text_files,
            kept_country=args.country,
            source_zone=args.text_zone,
        ),
        replace(epoch, file_pattern=args.epoch_files),
    )


def _build_study(args: argparse.Namespace) -> Study:
    def get_overrides(*names: str) -> dict:
        return {
            name: getattr(args, name)
            for name in names
            if getattr(args, name) is not None
        }

    study = STUDIES[args.study]
    split = replace(study.split, **get_overrides("test_start", "test_end"))
    return replace(study, split=split, **get_overrides("tuning_square", "focus_hour"))


def _build_parser() -> argparse.ArgumentParser:
    landing, layouts, facts, output, watch, study, inbox = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    landing.add_argument("--landing", required=True, help="folder of daily CSV files")
    layouts.add_argument(
        "--text-files",
        default=TEXT_TIME.file_pattern,
        help="names of text-time files (%(default)s)",
    )
    layouts.add_argument(
        "--epoch-files",
        default=EPOCH_TIME.file_pattern,
        help="names of epoch files (%(default)s)",
    )
    layouts.add_argument(
        "--country",
        type=int,
        default=TEXT_TIME.kept_country,
        help="country to keep (%(default)s)",
    )
    layouts.add_argument(
        "--text-zone",
        help="convert text times from this zone to UTC; else they stay as written",
    )
    layouts.add_argument(
        "--quoted", action="store_true", help="fields may stand in double quotes"
    )
    layouts.add_argument(
        "--missing",
        nargs="*",
        metavar="TEXT",
        help="texts that mean empty; alone: NA, NaN and such",
    )
    facts.add_argument("--facts", required=True, help="fact table")
    facts.add_argument(
        "--since", type=datetime.fromisoformat, help="read only from this time on"
    )
    facts.add_argument(
        "--before", type=datetime.fromisoformat, help="read only up to this time"
    )
    output.add_argument("--output", required=True, help="folder to write to")
    watch.add_argument(
        "--watch",
        type=int,
        nargs="+",
        default=DEFAULT_WATCH_LIST,
        help="watched squares (%(default)s)",
    )
    watch.add_argument(
        "--watch-table",
        help="Parquet table of watched squares and their names, instead of --watch",
    )
    study.add_argument(
        "--study", choices=STUDIES, default="mlp", help="set of models (%(default)s)"
    )
    study.add_argument(
        "--test-start",
        type=datetime.fromisoformat,
        help="first hour of the test period",
    )
    study.add_argument(
        "--test-end", type=datetime.fromisoformat, help="last hour of the test period"
    )
    study.add_argument(
        "--focus-hour", type=datetime.fromisoformat, help="hour of the failure analysis"
    )
    study.add_argument(
        "--tuning-square",
        type=int,
        help="square on which parameter searches are logged",
    )
    inbox.add_argument("--inbox", required=True, help="folder in which files arrive")
    inbox.add_argument(
        "--every",
        help='keep running at this interval, such as "1 minute"; else stop once caught up',
    )
    inbox.add_argument(
        "--files-per-batch",
        type=int,
        default=100,
        help="most files in one micro-batch (%(default)s)",
    )

    parser = argparse.ArgumentParser(prog="gridpulse", description=gridpulse.__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--conf", action="append", default=[], metavar="KEY=VALUE", help="Spark setting"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("census", _run_file_inventory, landing, output, layouts)
    add_command("ingest", _run_ingest, landing, output, layouts, watch)
    add_command("explore", _run_explore, facts, output, watch)
    study_parser = add_command("study", _run_study, facts, output, study, watch)
    study_parser.add_argument(
        "--squares", type=int, nargs="+", help="only these squares instead of all"
    )
    next_week_parser = add_command("next-week", _run_next_week, facts, output)
    next_week_parser.add_argument(
        "--test-start",
        type=datetime.fromisoformat,
        default=OPEN_ENDED_SPLIT.test_start,
        help="(%(default)s)",
    )
    next_week_parser.add_argument(
        "--hours", type=int, default=HORIZON, help="hours to forecast (%(default)s)"
    )
    run_all_parser = add_command(
        "run-all", _run_all, landing, output, layouts, study, watch
    )
    run_all_parser.add_argument(
        "--until", choices=STAGES, default=STAGES[-1], help="last stage to run"
    )

    jobs = add_command("stream", _run_stream).add_subparsers(dest="job", required=True)
    buckets = argparse.ArgumentParser(add_help=False)
    buckets.add_argument(
        "--buckets",
        type=int,
        default=N_BUCKETS,
        help="parts of the stored state (%(default)s)",
    )
    for name in FILE_STREAMS:
        jobs.add_parser(name, parents=[inbox, output, layouts])
    for name in ("dedup-feed", "hourly-means"):
        jobs.add_parser(name, parents=[inbox, output])
    for name in PER_SQUARE_STREAMS:
        jobs.add_parser(name, parents=[inbox, output, buckets])
    jobs.add_parser("anomaly-alerts", parents=[inbox, output, facts])
    errors_parser = jobs.add_parser("forecast-errors", parents=[inbox, output, buckets])
    errors_parser.add_argument(
        "--runs", required=True, help="Parquet table of forecast runs"
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )
    query_parser.add_argument("--data", required=True, help="folder of input tables")
    query_parser.add_argument(
        "--output", help="write the result here instead of showing it"
    )
    commands.add_parser("list", help="List the ready-made queries.")
    return parser
