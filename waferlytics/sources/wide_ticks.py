"""Reader for hour-partitioned wide tick files (one column per sensor) with schema drift.

Spark's Parquet reader needs one schema for all files in a scan. It fails when a sensor is an
integer in one file and a float in another or when column names differ only in case, and it would
pad every tick with nulls for the sensors of all other chambers. Instead, tasks read each row group
with its file's own schema and return ticks that list only that file's sensors.
"""

from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_timestamp_ntz, regexp_extract
from pyspark.sql.types import StructType

from waferlytics.functions.hours import HOUR_PARTITIONS, floor_hour
from waferlytics.operators.partitioning import choose_partition_count
from waferlytics.session import register_pickle_by_value
from waferlytics.sources.files import Location
from waferlytics.sources.hourly import NoDataError, get_hour_partition_path
from waferlytics.sources.scratch import materialize
from waferlytics.sources.tables import SCHEMAS

register_pickle_by_value(__name__)

# Maps the alternative column names used by the extractors to the columns of landed_ticks.
EXTRACTOR_COLUMN_MAPPING = {
    "Time": "tick_time",
    "Step": "step_no",
    "Sequence": "seq_no",
    "Tool/Chamber": "tool_chamber",
    "tool/chamber": "tool_chamber",
    "Start Time": "start_time",
    "End Time": "end_time",
    "System Recipe": "system_recipe",
    "Process Recipe": "process_recipe",
    "Lot ID": "lotid",
    "Carrier ID": "carrier_id",
    "Wafer ID": "wafer_id",
    "Wafer Type": "wafer_type",
    "Recipe Type": "recipe_type",
    "Recipe Status": "recipe_status",
}

_CELLS_PER_TASK_BOUNDS = (500_000, 20_000_000)
_CELLS_PER_BATCH = 250_000
_NUMERIC_TYPE_CHECKS = (
    pa.types.is_integer,
    pa.types.is_floating,
    pa.types.is_decimal,
    pa.types.is_null,
)


def read_wide_ticks(
    root: Location,
    hours: Iterable[datetime],
    attributes: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the Parquet files for ``hours`` as ``landed_ticks``. Raise if an hour has no files.

    ``attributes`` maps exact source column names to ``landed_ticks`` columns; it defaults to the
    identity mapping plus ``EXTRACTOR_COLUMN_MAPPING``. Every other numeric column is treated as a
    sensor, regardless of its name. Missing and unparseable attributes are null, except for
    ``batch_hour``, which falls back to the hour of the file's partition.
    """
    landed_schema = StructType.fromDDL(SCHEMAS["landed_ticks"])
    attribute_fields = [field for field in landed_schema if field.name != "readings"]
    names = [field.name for field in attribute_fields]
    if attributes is None:
        attributes = dict(zip(names, names)) | EXTRACTOR_COLUMN_MAPPING
    if unknown_columns := set(attributes.values()) - set(names):
        raise ValueError(f"ticks have no attribute {unknown_columns.pop()!r}")

    attributes_ddl = "".join(f"{name} string, " for name in names)
    readings_type = landed_schema["readings"].dataType.simpleString()
    schema = f"{attributes_ddl}folder_hour timestamp_ntz, readings {readings_type}"
    ticks_df = _partition_row_groups(root, hours).mapInArrow(
        partial(_read_tick_batches, attributes, names), schema
    )
    typed_df = ticks_df.withColumns(
        {f.name: col(f.name).try_cast(f.dataType) for f in attribute_fields}
    )
    with_hour_df = typed_df.withColumn(
        "batch_hour", coalesce("batch_hour", "folder_hour")
    )
    return with_hour_df.drop("folder_hour")


def _partition_row_groups(root: Location, hours: Iterable[datetime]) -> DataFrame:
    """List the row groups of the hours' files, with a partition count based on total cell count."""
    folders = [
        get_hour_partition_path(root, hour)
        for hour in sorted(set(map(floor_hour, hours)))
    ]
    if not folders:
        raise NoDataError("no hour was asked for")
    if missing_folders := [folder for folder in folders if not folder.has("*.parquet")]:
        raise NoDataError(f"there are no tick files in {missing_folders[0]}")
    files_df = root.spark.read.load(
        [str(folder) for folder in folders],
        format="binaryFile",
        pathGlobFilter="*.parquet",
    )
    row_groups_df = materialize(
        files_df.select(col("_metadata.file_path").alias("path")).mapInArrow(
            _read_footer_batches, "path string, row_group long, cells long"
        )
    )
    total_cells = row_groups_df.agg(F.sum("cells")).first()[0] or 0
    partition_values = [
        regexp_extract("path", f".*/{name}=([0-9]+)/", 1) for name in HOUR_PARTITIONS
    ]
    with_hour_df = row_groups_df.withColumn(
        "folder_hour", make_timestamp_ntz(*partition_values, lit(0), lit(0))
    )
    return with_hour_df.repartition(
        choose_partition_count(root.spark, total_cells, *_CELLS_PER_TASK_BOUNDS)
    )


def _open(uri: str) -> pq.ParquetFile:
    # Arrow and Hadoop use different URI schemes for S3.
    file_system, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return pq.ParquetFile(path, filesystem=file_system)


def _read_footer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with _open(path) as file:
            row_groups = map(file.metadata.row_group, range(file.num_row_groups))
            rows = [
                {
                    "path": path,
                    "row_group": index,
                    "cells": group.num_rows * group.num_columns,
                }
                for index, group in enumerate(row_groups)
            ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _read_tick_batches(
    attributes: Mapping[str, str], names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for group in (group for batch in batches for group in batch.to_pylist()):
        with _open(group["path"]) as file:
            batch_size = _CELLS_PER_BATCH // (len(file.schema) + 1) + 1
            for wide_batch in file.iter_batches(
                batch_size, [group["row_group"]], use_threads=False
            ):
                tick_columns, sensor_columns = (
                    dict.fromkeys(names, pa.nulls(len(wide_batch), pa.string())),
                    [],
                )
                for column_name, values in zip(
                    wide_batch.column_names, wide_batch.columns
                ):
                    if column_name in attributes:
                        tick_columns[attributes[column_name]] = values.cast(pa.string())
                    elif any(
                        type_check(values.type) for type_check in _NUMERIC_TYPE_CHECKS
                    ):
                        sensor_columns.append(
                            (column_name, values.cast(pa.float64(), safe=False))
                        )
                tick_columns["folder_hour"] = pa.repeat(
                    group["folder_hour"], len(wide_batch)
                )
                yield pa.record_batch(
                    tick_columns
                    | {
                        "readings": _pack_sensor_readings(
                            sensor_columns, len(wide_batch)
                        )
                    }
                )


def _pack_sensor_readings(
    sensor_columns: list[tuple[str, pa.Array]], num_rows: int
) -> pa.ListArray:
    """Pack named sensor columns into one list of (sensor, reading) structs per row."""
    row_indices, column_indices = np.indices((num_rows, len(sensor_columns))).reshape(
        2, -1
    )
    sensor_names = pa.array([name for name, _ in sensor_columns], pa.string())
    values = pa.chunked_array(
        [array for _, array in sensor_columns], pa.float64()
    ).combine_chunks()
    field_arrays = [
        sensor_names.take(column_indices),
        values.take(column_indices * num_rows + row_indices),
    ]
    entries = pa.StructArray.from_arrays(field_arrays, ["sensor", "reading"])
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * len(sensor_columns), entries
    )
