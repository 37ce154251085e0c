"""Subcommands that load sensor ticks into the data lake and aggregate them."""

from argparse import ArgumentParser, Namespace
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from waferlytics.cli.options import (
    add_command,
    add_output_option,
    add_schedule_options,
    write_or_show_tables,
    read_schedule,
)
from waferlytics.functions.hours import ONE_HOUR, HourRange, time_literal
from waferlytics.operators.run_statistics import run_step_statistics
from waferlytics.operators.sensors import PROCESS_SENSORS, SENSOR_SETS
from waferlytics.plans.conform import (
    ConformJob,
    reconcile_chamber_hours,
    conform_ingested,
    ingest_and_conform,
)
from waferlytics.plans.ingest import Fab, IngestJob
from waferlytics.plans.recovery import recover_unrouted
from waferlytics.plans.trace_scoring import (
    DEFAULT_TARGET_SENSOR,
    score_trace_parameters,
)
from waferlytics.plans.wafer_table import build_wafer_table, score_wafer_table
from waferlytics.sources.archives import read_archive_folder
from waferlytics.sources.files import Location
from waferlytics.sources.hourly import HOURS_PER_BATCH, NoDataError, list_stored_hours
from waferlytics.sources.lake import DataLake
from waferlytics.sources.run_csv import read_run_csv
from waferlytics.sources.scratch import materialize
from waferlytics.sources.tables import SCHEMAS, read_table
from waferlytics.sources.wide_ticks import read_wide_ticks
from waferlytics.streaming.archives import ingest_stream
from waferlytics.streaming.runner import SnapshotStore, read_inbox
from waferlytics.streaming.runs import get_run_list_store, track_hourly_runs
from waferlytics.streaming.ticks import conform_stream, track_live_sensors


def add_commands(subparsers) -> None:
    """Register this module's subcommands."""
    for handler in (ingest, ingest_conform):
        parser = _add_lake_command(subparsers, handler)
        _add_hour_range_options(parser)
        parser.add_argument(
            "--zip-folder", help="ZIP files to read in place of trace_archives"
        )
        parser.add_argument(
            "--runs-csv", help="a run list to read in place of process_runs"
        )
        parser.add_argument(
            "--landed-since",
            type=datetime.fromisoformat,
            help="don't read older archives at all",
        )
        if handler is ingest:
            _add_sensor_set_option(parser)
    for handler in (conform, backfill, recover):
        parser = _add_lake_command(subparsers, handler)
        parser.add_argument(
            "--tick-files", help="hourly wide files in place of landed_ticks"
        )
        parser.add_argument(
            "--attributes",
            nargs="+",
            metavar="TITLE=COLUMN",
            help="the wide files' columns that aren't sensors, such as Step=step_no",
        )
        if handler is conform:
            parser.add_argument("--hour", type=datetime.fromisoformat, required=True)
        else:
            _add_hour_range_options(parser)
        if handler is backfill:
            add_output_option(parser)
    parser = _add_lake_command(subparsers, conform_lake)
    _add_hour_range_options(parser)
    add_output_option(parser)
    for handler in (run_statistics, score_traces, wafer_table):
        parser = add_command(subparsers, handler)
        _add_data_option(parser)
        if handler is wafer_table:
            parser.add_argument(
                "--out", required=True, help="folder for the tables as Parquet"
            )
        else:
            add_output_option(parser)
        if handler is not run_statistics:
            parser.add_argument("--target-sensor", default=DEFAULT_TARGET_SENSOR)

    add_schedule_options(_add_lake_command(subparsers, stream_conform))
    parser = _add_lake_command(subparsers, stream_ingest)
    add_schedule_options(parser)
    _add_sensor_set_option(parser)
    for handler in (stream_runs, stream_sensors):
        parser = add_command(subparsers, handler)
        add_schedule_options(parser)
        parser.add_argument(
            "--out", required=True, help="folder in which the result is kept"
        )
        if handler is stream_runs:
            _add_data_option(parser)


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Parse trace archives into raw ticks, overwriting existing output for the selected hours."""
    sensor_set = SENSOR_SETS[options.sensor_set]
    job = IngestJob(
        _load_fab(spark, options), DataLake(spark, options.lake), sensor_set
    )
    job.run(_archives(spark, options, sensor_set.name), _hours(options))


def ingest_conform(spark: SparkSession, options: Namespace) -> None:
    """Ingest the process archives, then conform the resulting ticks."""
    archives = _archives(spark, options, PROCESS_SENSORS.name)
    labels = read_table(spark, options.data, "catalog_labels")
    lake = DataLake(spark, options.lake)
    ingest_and_conform(
        _load_fab(spark, options), archives, labels, lake, _hours(options)
    )


def conform(spark: SparkSession, options: Namespace) -> None:
    """Merge one hour of landed ticks into the catalog and write them by equipment type."""
    ticks = _read_landed_ticks(spark, options, HourRange.of(options.hour))
    _load_conform_job(spark, options).run_hour(ticks, options.hour)


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Conform every incomplete hour and output a reconciliation report for all hours."""
    job = _load_conform_job(spark, options)
    reports = []
    for hours in _get_hour_batches(spark, options):
        ticks = _read_landed_ticks(spark, options, hours)
        job.run(ticks, hours)
        reports.append(materialize(job.report(ticks, hours)))
    write_or_show_tables(
        options, hours=reduce(DataFrame.union, reports).orderBy("hour_start")
    )


def conform_lake(spark: SparkSession, options: Namespace) -> None:
    """Conform the raw ticks already in the lake and reconcile them per chamber and hour."""
    lake = DataLake(spark, options.lake)
    conform_ingested(
        lake, read_table(spark, options.data, "catalog_labels"), _hours(options)
    )
    write_or_show_tables(options, chambers=reconcile_chamber_hours(lake))


def recover(spark: SparkSession, options: Namespace) -> None:
    """Reprocess previously unrouted ticks whose equipment type is now known."""
    for hours in _get_hour_batches(spark, options):
        recover_unrouted(
            DataLake(spark, options.lake), _read_landed_ticks(spark, options, hours)
        )


def wafer_table(spark: SparkSession, options: Namespace) -> None:
    """Write the wide table of step statistics per run, and the scores of its columns."""
    ticks = read_table(spark, options.data, "landed_ticks")
    write_or_show_tables(
        options, wafers=build_wafer_table(ticks, options.target_sensor)
    )
    write_or_show_tables(
        options, scores=score_wafer_table(spark.read.parquet(f"{options.out}/wafers"))
    )


def run_statistics(spark: SparkSession, options: Namespace) -> None:
    """Aggregate landed ticks by run, step and sensor."""
    ticks = read_table(spark, options.data, "landed_ticks")
    write_or_show_tables(options, statistics=run_step_statistics(ticks))


def score_traces(spark: SparkSession, options: Namespace) -> None:
    """Score each recipe's step averages against the peak of the target sensor."""
    ticks = read_table(spark, options.data, "landed_ticks")
    scores = score_trace_parameters(ticks, options.target_sensor)
    write_or_show_tables(options, scores=scores.orderBy("score", ascending=False))


def stream_ingest(spark: SparkSession, options: Namespace) -> None:
    """Ingest trace archives as they land."""
    fab = Fab.read(spark, options.data)
    lake = DataLake(spark, options.lake)
    job = IngestJob(fab, lake, SENSOR_SETS[options.sensor_set])
    archives = read_inbox(spark, options.inbox, SCHEMAS["trace_archives"])
    ingest_stream(archives, job, read_schedule(options)).awaitTermination()


def stream_conform(spark: SparkSession, options: Namespace) -> None:
    """Conform hourly batches of ticks as they land."""
    ticks = read_inbox(spark, options.inbox, SCHEMAS["landed_ticks"])
    conform_stream(
        ticks, _load_conform_job(spark, options), read_schedule(options)
    ).awaitTermination()


def stream_runs(spark: SparkSession, options: Namespace) -> None:
    """Keep each chamber's hourly run list up to date."""
    runs = read_inbox(spark, options.inbox, SCHEMAS["process_runs"])
    nodes = read_table(spark, options.data, "equipment_nodes")
    store = get_run_list_store(Location(spark, options.out))
    track_hourly_runs(runs, nodes, store, read_schedule(options)).awaitTermination()


def stream_sensors(spark: SparkSession, options: Namespace) -> None:
    """Track which sensors report data in each chamber."""
    ticks = read_inbox(spark, options.inbox, SCHEMAS["landed_ticks"])
    store = SnapshotStore(Location(spark, options.out))
    track_live_sensors(ticks, store, read_schedule(options)).awaitTermination()


def _add_lake_command(subparsers, handler) -> ArgumentParser:
    parser = add_command(subparsers, handler)
    _add_data_option(parser)
    parser.add_argument("--lake", required=True, help="root folder of the results")
    return parser


def _add_data_option(parser: ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help="folder with the input tables")


def _add_sensor_set_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--sensor-set", choices=SENSOR_SETS, default=PROCESS_SENSORS.name
    )


def _add_hour_range_options(parser: ArgumentParser) -> None:
    parse_datetime = datetime.fromisoformat
    parser.add_argument(
        "--hour",
        type=parse_datetime,
        help="such as 2025-03-31T14; by default all hours",
    )
    parser.add_argument(
        "--to",
        type=parse_datetime,
        help="the last hour of a range that begins at --hour",
    )


def _hours(options: Namespace) -> HourRange | None:
    if options.to and not options.hour:
        raise ValueError("--to needs --hour")
    return options.hour and HourRange.of(options.hour, options.to)


def _load_fab(spark: SparkSession, options: Namespace) -> Fab:
    runs = read_run_csv(spark, options.runs_csv) if options.runs_csv else None
    return Fab.read(spark, options.data, runs)


def _archives(spark: SparkSession, options: Namespace, sensor_set: str) -> DataFrame:
    if options.zip_folder:
        archives = read_archive_folder(spark, options.zip_folder, sensor_set)
    else:
        archives = read_table(spark, options.data, "trace_archives")
    if options.landed_since:
        return archives.filter(
            archives["landed_at"] >= time_literal(options.landed_since)
        )
    return archives


def _get_hour_batches(
    spark: SparkSession, options: Namespace
) -> list[HourRange | None]:
    """Return the requested hours, batched for wide files to limit the paths held in memory."""
    hours = _hours(options)
    if not options.tick_files:
        return [hours]
    stored_hours = list_stored_hours(
        Location(spark, options.tick_files), hours and hours.starts()
    )
    if not stored_hours:
        raise NoDataError(
            f"there are no tick files for these hours in {options.tick_files}"
        )
    hours = hours or HourRange(stored_hours[0], stored_hours[-1])
    boundaries = [
        hours.first,
        *stored_hours[HOURS_PER_BATCH::HOURS_PER_BATCH],
        hours.end,
    ]
    return [HourRange(start, end - ONE_HOUR) for start, end in pairwise(boundaries)]


def _read_landed_ticks(
    spark: SparkSession, options: Namespace, hours: HourRange | None
) -> DataFrame:
    if options.tick_files:
        root = Location(spark, options.tick_files)
        attributes = options.attributes and dict(
            pair.rsplit("=", 1) for pair in options.attributes
        )
        return read_wide_ticks(
            root, list_stored_hours(root, hours.starts()), attributes
        )
    ticks = read_table(spark, options.data, "landed_ticks")
    return hours.rows_of(ticks, "batch_hour") if hours else ticks


def _load_conform_job(spark: SparkSession, options: Namespace) -> ConformJob:
    return ConformJob.read(DataLake(spark, options.lake), options.data)
