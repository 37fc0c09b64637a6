"""Command-line interface. Each command runs one job and exits with a non-zero status on failure."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from isotherm.config import JobConfig
from isotherm.plans import backfill, combine, lake, publish, refresh
from isotherm.plans.ingest import Ingest, run_summary
from isotherm.queries.catalog import all_queries
from isotherm.sources.csv_export import CsvExport
from isotherm.sources.inputs import INPUT_SCHEMAS, read_input
from isotherm.sources.landing import LandingZone, observations_in
from isotherm.sources.tables import overwrite_table
from isotherm.streaming.feeds import FeedWarehouse
from isotherm.streaming.landing import LandingLoad
from isotherm.streaming.readings import (
    CurrentConditions,
    DailySummary,
    DistinctReadings,
    MonthlyPeaks,
)
from isotherm.streaming.service_health import FailureRate, LookupOutcomes
from isotherm.streaming.weather_events import FrostEpisodes, HeatAlerts

# Maps each streaming job name to its class and its input types, in --input order.
STREAM_JOBS = {
    "landing-files": (LandingLoad, ["landing files"]),
    "feeds": (FeedWarehouse, ["feed_events"]),
    "distinct-readings": (DistinctReadings, ["observations"]),
    "daily-summary": (DailySummary, ["observations"]),
    "current-conditions": (CurrentConditions, ["observations"]),
    "monthly-peaks": (MonthlyPeaks, ["observations"]),
    "frost-episodes": (FrostEpisodes, ["observations"]),
    "heat-alerts": (HeatAlerts, ["observations"]),
    "failure-rate": (FailureRate, ["api_responses"]),
    "lookup-outcomes": (LookupOutcomes, ["lookup_requests", "api_responses"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``. The master, resources and shared directory come from the Spark configuration."""
    options = _parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("isotherm").setLevel(logging.INFO)
    options.run(
        SparkSession.builder.appName(f"isotherm {options.command}").getOrCreate(),
        options,
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="isotherm", description="Weather ingest and analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Show the ready-made queries.")

    def add_command(
        name: str, handler, needs_config: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if needs_config:
            subparser.add_argument(
                "--config", required=True, type=Path, help="the job's INI file"
            )
        return subparser

    add_command("refresh", _run_refresh, needs_config=True).add_argument(
        "--lookups", help="Parquet lookups to fetch first"
    )
    add_command("ingest", _run_ingest, needs_config=True).add_argument(
        "--lookups", required=True, help="Parquet lookups"
    )
    add_command("resend", _run_resend, needs_config=True)
    add_command("combine", _run_combine, needs_config=True)
    add_command("load-sources", _run_load_sources, needs_config=True)
    add_command("load-report", _run_load_report, needs_config=True)
    add_command("compact", _run_compact, needs_config=True).add_argument(
        "--output", required=True, help="the lake table"
    )

    export_parser = add_command("export", _run_export, needs_config=True)
    export_parser.add_argument(
        "--output", required=True, help="the table or CSV folder"
    )
    export_parser.add_argument(
        "--format", choices=("parquet", "csv"), default="parquet"
    )

    backfill_parser = add_command("backfill", _run_backfill)
    backfill_parser.add_argument(
        "--observations", required=True, help="Parquet observations"
    )
    backfill_parser.add_argument(
        "--output", required=True, help="the table of daily results"
    )
    backfill_parser.add_argument(
        "--first", type=datetime.date.fromisoformat, help="the first run date"
    )
    backfill_parser.add_argument(
        "--last", type=datetime.date.fromisoformat, help="the last run date"
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see the command 'list'"
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder of input tables"
    )
    query_parser.add_argument(
        "--output",
        help="a table to store the result in; without it, the first rows are shown",
    )
    query_parser.add_argument(
        "--keep",
        help="where a query that stores tables or a model of its own keeps them",
    )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("name", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--input", required=True, nargs="+", help="the watched folders"
    )
    stream_parser.add_argument(
        "--output", required=True, help="the folder for the job's results and progress"
    )
    mode_group = stream_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--finish",
        action="store_true",
        help="the input is complete: also write what is still open",
    )
    mode_group.add_argument(
        "--interval",
        help="such as '1 minute'; without it, the job ends when it has caught up",
    )
    return parser


def _config(options: argparse.Namespace) -> JobConfig:
    return JobConfig.from_ini(options.config.read_text(encoding="utf-8"))


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch lookups, scan the landing zone and overwrite the report table."""
    lookups = (
        read_input(spark, "lookup_requests", options.lookups)
        if options.lookups
        else None
    )
    refresh.full_refresh(spark, _config(options), lookups)


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch pending lookups, write their records to the landing zone and show a summary of recent runs."""
    ingest = refresh.configured_ingest(spark, _config(options))
    _report_outcomes(
        ingest, ingest.run(read_input(spark, "lookup_requests", options.lookups))
    )


def _run_resend(spark: SparkSession, options: argparse.Namespace) -> None:
    """Retry lookups that failed because of an outage or a rejected access key."""
    ingest = refresh.configured_ingest(spark, _config(options))
    _report_outcomes(ingest, ingest.resend_lost())


def _report_outcomes(ingest: Ingest, outcomes: DataFrame) -> None:
    run_summary(outcomes).orderBy("started_at", ascending=False).show()
    if failed_count := ingest.lost().count():
        raise SystemExit(
            f"{failed_count} lookups are lost to an outage or a refused access key; 'resend' sends them again"
        )


def _run_combine(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite the database table of monthly peaks across all configured sources."""
    combine.refresh_combined_peaks(spark, _config(options))


def _run_load_sources(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite each source's database table with its landing records."""
    publish.load_source_tables(spark, _config(options))


def _run_load_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite the database tables of distinct readings, monthly peaks and the daily summary."""
    publish.load_report_tables(spark, _config(options))


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the landing zone into a deduplicated table partitioned by month."""
    lake.compact_to_lake(_config(options).landing_zone(spark).lines(), options.output)


def _run_export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the landing zone as an observations table for the queries, or as CSV by source."""
    observations = observations_in(_config(options).landing_zone(spark).lines())
    if options.format == "csv":
        CsvExport(spark, options.output).replace(observations)
    else:
        overwrite_table(observations, options.output)


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill the summary that each daily run in a date range would have published."""
    observations = read_input(spark, "observations", options.observations)
    backfill.backfill(observations, options.output, options.first, options.last)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query."""
    query = all_queries()[options.name]
    if options.keep and "output_dir" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{options.name} stores nothing of its own, so --keep does not apply"
        )
    result = (
        query(spark, options.data, output_dir=options.keep)
        if options.keep
        else query(spark, options.data)
    )
    if options.output:
        overwrite_table(result, options.output)
    else:
        result.show(truncate=40)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job that processes files as they arrive."""
    job_class, input_types = STREAM_JOBS[options.name]
    if len(options.input) != len(input_types):
        raise SystemExit(
            f"{options.name} needs one --input folder for each of: {', '.join(input_types)}"
        )

    def read_stream(input_type: str, path: str) -> DataFrame:
        if input_type in INPUT_SCHEMAS:
            return spark.readStream.schema(INPUT_SCHEMAS[input_type]).parquet(path)
        return LandingZone(spark, path).line_stream()

    job = job_class(spark, options.output, options.interval)
    streams = map(read_stream, input_types, options.input)
    if options.finish:
        job.finish(*streams)
    else:
        job.run(*streams)
