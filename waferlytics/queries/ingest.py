"""Queries for equipment, sensors, run lists and trace archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from waferlytics.functions.hours import HOUR_PARTITIONS
from waferlytics.functions.names import parse_trace_name
from waferlytics.operators import equipment, sensors, ticks, traces
from waferlytics.operators.partitioning import collect_distinct_values, spread
from waferlytics.operators.sensors import (
    OES_SENSORS,
    PROCESS_SENSORS,
    SENSOR_SETS,
    SensorSet,
)
from waferlytics.plans.ingest import (
    Fab,
    IngestJob,
    report_malformed_responses,
    get_or_create_sensor_catalog,
)
from waferlytics.sources import archives
from waferlytics.sources.hourly import repartition_by_hour
from waferlytics.sources.lake import DataLake
from waferlytics.sources.scratch import materialize, create_scratch_folder
from waferlytics.sources.tables import read_table

RAW_TICK_COLUMNS = (
    *(
        "jid",
        "tool_chamber",
        "node_id",
        "file_name",
        "wafer_id",
        "system_recipe",
        "process_recipe",
    ),
    *(*ticks.TICK_POSITION_COLUMNS, "sensors", "readings", *HOUR_PARTITIONS),
)


def create_empty_lake(spark: SparkSession) -> DataLake:
    """Create an empty data lake in the shared scratch folder."""
    return DataLake(spark, create_scratch_folder(spark, "lake"))


def list_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tools in the equipment tree."""
    return equipment.list_tools(read_table(spark, data_dir, "equipment_nodes"))


def resolve_chambers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chamber of the equipment tree under its ``tool/chamber`` name."""
    return equipment.resolve_chambers(read_table(spark, data_dir, "equipment_nodes"))


def flatten_sensor_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored responses to one row per sensor group and report malformed responses."""
    responses = read_table(spark, data_dir, "sensor_responses")
    report_malformed_responses(responses, create_empty_lake(spark).unreadable_answers)
    return sensors.parse_sensor_groups(responses)


def materialize_sensor_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the catalog that maps each chamber to its tool's sensor groups."""
    return get_or_create_sensor_catalog(
        Fab.read(spark, data_dir), create_empty_lake(spark)
    )


def select_process_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chamber's standard process sensors, numbered in catalog order."""
    return _numbered_sensors(Fab.read(spark, data_dir), PROCESS_SENSORS)


def select_oes_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chamber's optical emission sensors, numbered in catalog order."""
    return _numbered_sensors(Fab.read(spark, data_dir), OES_SENSORS)


def hourly_run_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs on known chambers with their extraction hour and trace file name."""
    columns = (
        "jid",
        "tool_chamber",
        "node_id",
        "start_time",
        "file_name",
        *HOUR_PARTITIONS,
    )
    return _read_hourly_runs(spark, data_dir).select(*columns)


def extraction_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the hourly export manifest of runs and process sensors per chamber."""
    selection = _select_sensors(Fab.read(spark, data_dir), PROCESS_SENSORS)
    manifest = materialize(
        sensors.extraction_manifest(_read_hourly_runs(spark, data_dir), selection)
    )
    store = create_empty_lake(spark).manifests(PROCESS_SENSORS.name)
    store.replace(
        repartition_by_hour(manifest), collect_distinct_values(manifest, "hour_start")
    )
    return store.read().drop(*HOUR_PARTITIONS)


def scan_trace_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lines of each trace's latest copy. Corrupt archives are logged and skipped."""
    return traces.parse_trace_lines(_read_latest_blocks(_archives(spark, data_dir)))


def audit_trace_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archive is corrupt, along with the ingestion status of its traces."""
    inventory = materialize(archives.list_members(_archives(spark, data_dir)))
    return traces.audit_archives(inventory, _read_hourly_runs(spark, data_dir))


def parse_trace_names(
    spark: SparkSession, data_dir: str, wafer_prefix: str = "WF "
) -> DataFrame:
    """Parse the start time, process job, wafer, port and slot from each archive member's name."""
    members = traces.explode_members(archives.list_members(_archives(spark, data_dir)))
    fields = parse_trace_name(col("file_name"), wafer_prefix)
    return members.select("file_name").distinct().withColumns(fields)


def clean_run_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run attributes found in trace preambles and their normalized column names."""
    return traces.summarize_run_headers(
        archives.read_preambles(_archives(spark, data_dir))
    )


def ingest_process_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all hours and return the stored raw process ticks."""
    return _ingest_raw_ticks(spark, data_dir, PROCESS_SENSORS)


def ingest_oes_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all hours and return the stored raw optical emission ticks."""
    return _ingest_raw_ticks(spark, data_dir, OES_SENSORS)


def union_tick_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the ticks from the process archives, the optical archives and ``landed_ticks``."""
    fab = Fab.read(spark, data_dir)
    selections = {
        name: _select_sensors(fab, sensor_set)
        for name, sensor_set in SENSOR_SETS.items()
    }
    runs = materialize(_read_hourly_runs(spark, data_dir))
    blocks = _read_latest_blocks(_archives(spark, data_dir))
    ingested = {}
    for name, selection in selections.items():
        matched = traces.match_runs(
            blocks.filter(col("sensor_set") == name), runs, selection
        )
        ingested[name] = traces.raw_ticks(matched)
    return ticks.stack_tick_sources(
        read_table(spark, data_dir, "landed_ticks"), ingested
    )


def run_trace_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the runs with and without a trace from either extractor, per hour and chamber."""
    process_archives = _archives(spark, data_dir).filter(
        col("sensor_set") == PROCESS_SENSORS.name
    )
    return traces.trace_coverage(
        _read_hourly_runs(spark, data_dir),
        archives.list_members(process_archives),
        read_table(spark, data_dir, "landed_ticks"),
    )


def _archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "trace_archives"))


def _read_latest_blocks(trace_archives: DataFrame) -> DataFrame:
    blocks = materialize(archives.read_trace_blocks(trace_archives))
    return traces.repartition_long_traces(traces.keep_latest_copies(blocks))


def _read_hourly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    fab = Fab.read(spark, data_dir)
    return equipment.hourly_runs(fab.runs, fab.nodes)


def _select_sensors(fab: Fab, sensor_set: SensorSet) -> DataFrame:
    return sensors.selected_sensors(
        sensors.sensor_catalog(fab.nodes, fab.responses), sensor_set
    )


def _numbered_sensors(fab: Fab, sensor_set: SensorSet) -> DataFrame:
    exploded_sensors = posexplode("sensors").alias("sensor_no", "sensor")
    sensors_df = _select_sensors(fab, sensor_set).select(
        "tool_chamber", exploded_sensors
    )
    return sensors_df.select("tool_chamber", "sensor", "sensor_no")


def _ingest_raw_ticks(
    spark: SparkSession, data_dir: str, sensor_set: SensorSet
) -> DataFrame:
    job = IngestJob(Fab.read(spark, data_dir), create_empty_lake(spark), sensor_set)
    job.run(read_table(spark, data_dir, "trace_archives"))
    return job.ticks.read().select(*RAW_TICK_COLUMNS)
