"""Cleaned ticks: one hourly Parquet dataset per equipment type, with one column per sensor."""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, get, transform
from pyspark.sql.types import DoubleType, StructField, StructType

from waferlytics.functions.hours import HOUR_PARTITIONS, hour_partitions
from waferlytics.functions.values import column, quote_identifier, string_array_literal
from waferlytics.operators.joins import join_lookup
from waferlytics.operators.partitioning import collect_metadata
from waferlytics.session import run_concurrently
from waferlytics.sources.files import Location, TemporaryFolder
from waferlytics.sources.hourly import (
    HourlyStore,
    get_hour_partition_path,
    create_empty_df,
    list_stored_hours,
)

_METADATA_TYPES = {
    "jid": "string",
    "wafer_id": "string",
    "equipment_name": "string",
    "chamber_name": "string",
    "system_recipe": "string",
    "process_recipe": "string",
    "type_name": "string",
    "tick_time": "timestamp_ntz",
    "step_no": "int",
    "seq_no": "int",
    "batch_hour": "timestamp_ntz",
}
METADATA_COLUMNS = tuple(_METADATA_TYPES)
_METADATA_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in _METADATA_TYPES.items()
)

# Sensor column names never end in two underscores, so this name can't collide with one.
_TYPE_NO_COLUMN = "type_no__"

_MARKER_TIME_FORMAT = "%Y-%m-%dT%H"
_MAX_FOLDER_NAME_LENGTH = 200


def get_sensor_column_name(sensor: str) -> str:
    """Return a sensor's column name: its cleaned name, suffixed with ``_`` if reserved or empty.

    A cleaned name never ends in an underscore, so the suffix can't cause a collision.
    """
    return (
        sensor + "_" if sensor in ("", *METADATA_COLUMNS, *HOUR_PARTITIONS) else sensor
    )


class CleanedStore:
    """The append-only datasets under ``root``. Existing files are never overwritten.

    Methods that take ``layouts_df`` expect the catalog's ``layouts`` with ``type_sensors`` added.
    """

    def __init__(self, root: Location):
        self.root = root

    def dataset(self, type_name: str) -> Location:
        """Return a type's dataset folder. Sensor columns evolve, so read it with ``mergeSchema``."""
        name = quote(type_name, safe="")
        if len(name) > _MAX_FOLDER_NAME_LENGTH:
            name = hashlib.sha256(type_name.encode()).hexdigest()
        return self.root / f"type={name}"

    def add(self, ticks_df: DataFrame, layouts_df: DataFrame) -> None:
        """Write the ticks that ``route_and_align`` returns for these layouts.

        Each write has a single schema, so types with the same sensors are written together. With
        several schemas, the ticks are first staged partitioned by type, so that each write scans
        only its own rows.
        """
        sensors_by_type = self._sensors_by_type(layouts_df)
        types_by_schema = defaultdict(dict)
        for type_index, (type_name, sensors) in enumerate(
            sensors_by_type.items(), start=1
        ):
            types_by_schema[tuple(sensors)][
                f"{_TYPE_NO_COLUMN}={type_index}"
            ] = type_name
        spark = self.root.spark
        type_no = array_position(
            string_array_literal(sensors_by_type), col("type_name")
        ).alias(_TYPE_NO_COLUMN)
        indexed_df = ticks_df.select(*METADATA_COLUMNS, "readings", type_no)
        with TemporaryFolder(self.root / "_staging", "ticks") as staging_dir:
            partitioned_dir = staging_dir / "sorted"
            if len(types_by_schema) > 1:
                indexed_df.write.partitionBy(_TYPE_NO_COLUMN).parquet(
                    str(partitioned_dir)
                )

            def write_schema_group(sensors: tuple[str, ...]) -> None:
                df = indexed_df
                type_by_partition = types_by_schema[sensors]
                if len(types_by_schema) > 1:
                    reader = spark.read.schema(indexed_df.schema).option(
                        "basePath", str(partitioned_dir)
                    )
                    df = reader.parquet(
                        *[
                            str(partitioned_dir / partition)
                            for partition in type_by_partition
                        ]
                    )
                sensor_exprs = [
                    f"readings[{position}] AS {quote_identifier(get_sensor_column_name(sensor))}"
                    for position, sensor in enumerate(sensors)
                ]
                output_dir = staging_dir / str(list(types_by_schema).index(sensors))
                (
                    df.selectExpr(*METADATA_COLUMNS, *sensor_exprs, _TYPE_NO_COLUMN)
                    .withColumns(hour_partitions(col("batch_hour")))
                    .write.partitionBy(_TYPE_NO_COLUMN, *HOUR_PARTITIONS)
                    .parquet(str(output_dir))
                )
                for partition, type_name in type_by_partition.items():
                    self.publish(output_dir / partition, type_name)

            run_concurrently(spark, write_schema_group, types_by_schema)

    def publish(self, staging_dir: Location, type_name: str) -> None:
        """Atomically move each staged hour partition into the type's dataset, skipping existing ones."""
        for hour in list_stored_hours(staging_dir):
            target = get_hour_partition_path(self.dataset(type_name), hour)
            if not target.exists():
                get_hour_partition_path(staging_dir, hour).move_to(target)

    def absorb(self, other: "CleanedStore") -> None:
        """Move all data files of another store into this store's matching type and hour partitions."""
        for file in other.root.glob("type=*/year=*/month=*/day=*/hour=*/*.parquet"):
            (other.root / file).move_to(self.root / file)

    def read(
        self, layouts_df: DataFrame, hours: Sequence[datetime] | None = None
    ) -> DataFrame:
        """Read the ticks of all types, with ``sensors`` and ``readings`` aligned to their layout.

        Ticks are joined to layouts on all metadata columns present in ``layouts_df``.
        """
        partitions_ddl = ", ".join(f"{name} string" for name in HOUR_PARTITIONS)
        schema = StructType.fromDDL(
            f"{_METADATA_DDL}, {partitions_ddl}, stored array<double>"
        )
        sensors_by_type = self._sensors_by_type(layouts_df)
        type_dfs = [
            self._read_type(name, sensors, hours)
            for name, sensors in sensors_by_type.items()
        ]
        ticks_df = reduce(
            DataFrame.unionByName, type_dfs, create_empty_df(self.root.spark, schema)
        )

        positions = transform(
            "sensor_list",
            lambda sensor: array_position("type_sensors", sensor).cast("int") - 1,
        )
        join_keys = [name for name in METADATA_COLUMNS if name in layouts_df.columns]
        lookup_df = layouts_df.select(
            *join_keys, "sensor_list", positions.alias("positions")
        )
        return join_lookup(ticks_df, lookup_df, join_keys).select(
            *METADATA_COLUMNS,
            *HOUR_PARTITIONS,
            col("sensor_list").alias("sensors"),
            transform("positions", lambda position: get("stored", position)).alias(
                "readings"
            ),
        )

    def finished_hours(self) -> set[datetime]:
        """Return the clock hours whose ticks have been fully written."""
        markers = (self.root / "_finished").glob("[0-9]*")
        return {datetime.strptime(marker, _MARKER_TIME_FORMAT) for marker in markers}

    def mark_finished(self, hours: Iterable[datetime]) -> None:
        """Write a completion marker for each clock hour."""
        for hour in hours:
            (self.root / "_finished" / hour.strftime(_MARKER_TIME_FORMAT)).create()

    def _read_type(
        self, type_name: str, sensors: Sequence[str], hours: Sequence[datetime] | None
    ) -> DataFrame:
        sensor_columns = [get_sensor_column_name(sensor) for sensor in sensors]
        fields = [StructField(name, DoubleType()) for name in sensor_columns]
        schema = StructType([*StructType.fromDDL(_METADATA_DDL), *fields])
        readings = array(*map(column, sensor_columns)).cast("array<double>")
        dataset = HourlyStore(self.dataset(type_name), schema, time="batch_hour")
        return dataset.read(hours).select(
            *METADATA_COLUMNS, *HOUR_PARTITIONS, readings.alias("stored")
        )

    @staticmethod
    def _sensors_by_type(layouts_df: DataFrame) -> dict[str, list[str]]:
        types_df = layouts_df.select("type_name", "type_sensors").distinct()
        return dict(sorted(collect_metadata(types_df, "equipment types")))
