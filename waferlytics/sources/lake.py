"""The folder layout of the data lake that the tick jobs write to."""

from pyspark.sql import SparkSession

from waferlytics.sources.archive_index import ArchiveIndex
from waferlytics.sources.catalog_store import CatalogStore
from waferlytics.sources.cleaned_store import CleanedStore
from waferlytics.sources.files import Location
from waferlytics.sources.hourly import HourlyStore
from waferlytics.sources.tables import SCHEMAS

_RAW_TICKS_SCHEMA = f"""
    {SCHEMAS["process_runs"]}, node_id string, file_name string, hour_start timestamp_ntz,
    export_id bigint, tick_time timestamp_ntz, step_no int, seq_no int, sensors array<string>,
    readings array<double>"""
_MANIFESTS_SCHEMA = """
    hour_start timestamp_ntz, tool_chamber string, jids array<string>, sensors array<string>,
    sensor_list array<string>"""
_EXPORTS_SCHEMA = "hour_start timestamp_ntz, file_name string, export_id bigint"


class DataLake:
    """The datasets under one root folder::

    sensor_catalog/                  the sensor groups of every chamber
    unreadable_answers/              chambers whose sensor responses couldn't be parsed
    raw/<sensor set>/index/          the hours covered by each archive's traces
    raw/<sensor set>/ticks/          ingested ticks, by hour
    raw/<sensor set>/manifests/      each chamber's runs and sensor list, by hour
    raw/<sensor set>/exports/        the source export of each stored trace, by hour
    raw/<sensor set>/skipped/        a log of corrupt archives
    catalog/                         the equipment catalog
    cleaned/type=<type name>/        cleaned ticks, by hour
    recoveries/                      a record of late ticks backfilled into the cleaned datasets
    late_runs/                       runs that arrived after their hour was conformed
    """

    def __init__(self, spark: SparkSession, root: str | Location):
        self.root = Location(spark, str(root))
        self.sensor_catalog = self.root / "sensor_catalog"
        self.unreadable_answers = self.root / "unreadable_answers"
        self.late_runs = self.root / "late_runs"
        self.recoveries = self.root / "recoveries"
        self.catalog = CatalogStore(self.root / "catalog")
        self.cleaned = CleanedStore(self.root / "cleaned")

    def raw_ticks(self, sensor_set: str) -> HourlyStore:
        """Return the store of a sensor set's ticks, denormalized with all run attributes."""
        return HourlyStore(self.root / "raw" / sensor_set / "ticks", _RAW_TICKS_SCHEMA)

    def archive_index(self, sensor_set: str) -> ArchiveIndex:
        """Return the index that maps a sensor set's archives to the hours their traces cover."""
        return ArchiveIndex(self.root / "raw" / sensor_set / "index")

    def manifests(self, sensor_set: str) -> HourlyStore:
        """Return the store of requested runs and sensors, per hour and chamber."""
        return HourlyStore(
            self.root / "raw" / sensor_set / "manifests", _MANIFESTS_SCHEMA
        )

    def exports(self, sensor_set: str) -> HourlyStore:
        """Return the store of each ingested trace's ``export_id``, including traces with no ticks."""
        return HourlyStore(self.root / "raw" / sensor_set / "exports", _EXPORTS_SCHEMA)

    def skipped_archives(self, sensor_set: str) -> Location:
        """Return the path of the Parquet table where each ingest logs corrupt archives."""
        return self.root / "raw" / sensor_set / "skipped"
