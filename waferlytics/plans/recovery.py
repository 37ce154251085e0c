"""Backfill ticks that had no equipment type when processed, once users have added the labels.

A recovery has three durable checkpoints: routes written, ticks staged, and staged files moved into
the cleaned store. An interrupted recovery resumes from the last completed checkpoint.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from waferlytics.functions.hours import HourRange, hour_start
from waferlytics.functions.readings import sorted_union
from waferlytics.operators.catalog import (
    RECIPE_KEYS,
    STRUCTURE_KEYS,
    type_lookup,
    with_chamber_names,
)
from waferlytics.operators.partitioning import collect_distinct_values
from waferlytics.operators.routing import (
    ROUTE_KEYS,
    TYPE_HOUR_KEYS,
    distinct_tick_metadata,
    route_and_align,
    with_type_sensors,
)
from waferlytics.sources.cleaned_store import CleanedStore
from waferlytics.sources.lake import DataLake
from waferlytics.sources.scratch import materialize_and_count, materialize


def recover_unrouted(lake: DataLake, ticks: DataFrame) -> None:
    """Backfill unrouted ticks from completed hours that now have a type in the catalog.

    Ticks are written under their original hour, using their type's current sensor list. Existing
    data is never modified, and no tick is recovered twice.
    """
    recovery_dir = lake.recoveries / f"{len(lake.recoveries.glob('*/finished')):06d}"
    if not (recovery_dir / "routes").exists():
        routes, route_count = materialize_and_count(_find_new_routes(lake, ticks))
        if not route_count:
            return
        (recovery_dir / "routes").write_once(routes)
    staging_store = CleanedStore(recovery_dir / "ticks")
    if not (recovery_dir / "staged").exists():
        routes = lake.root.spark.read.parquet(str(recovery_dir / "routes"))
        hours = collect_distinct_values(routes, "batch_hour")
        ticks = HourRange.of(hours[0], hours[-1]).rows_of(ticks, "batch_hour")
        sensor_lists = routes.select(*TYPE_HOUR_KEYS, "sensor_list").distinct()
        layouts = materialize(with_type_sensors(sensor_lists))
        aligned = route_and_align(
            ticks, distinct_tick_metadata(ticks), routes.drop("sensor_list"), layouts
        )
        staging_store.add(aligned, layouts)
        (recovery_dir / "staged").create()
    lake.cleaned.absorb(staging_store)
    (recovery_dir / "finished").create()


def read_recovered_routes(lake: DataLake) -> DataFrame | None:
    """Read the type and ``sensor_list`` of each recovered hour, chamber and recipe, if any."""
    markers = (
        lake.recoveries / marker for marker in lake.recoveries.glob("*/finished")
    )
    route_paths = [str(marker.parent / "routes") for marker in markers]
    return lake.root.spark.read.parquet(*route_paths) if route_paths else None


def read_recovered_ticks(lake: DataLake) -> DataFrame:
    """Read the cleaned ticks that were added by recoveries."""
    routes = read_recovered_routes(lake)
    if routes is None:
        routes = lake.catalog.read("layouts", hours=[])
    return lake.cleaned.read(materialize(with_type_sensors(routes)))


def _find_new_routes(lake: DataLake, ticks: DataFrame) -> DataFrame:
    finished_df = lake.root.spark.createDataFrame(
        [(hour,) for hour in lake.cleaned.finished_hours()], "hour_start timestamp_ntz"
    )
    unrouted_df = (
        with_chamber_names(
            ticks.select("batch_hour", "tool_chamber", *RECIPE_KEYS).distinct()
        )
        .join(
            finished_df,
            hour_start(col("batch_hour")) == finished_df["hour_start"],
            "left_semi",
        )
        .select(*ROUTE_KEYS)
        .subtract(lake.catalog.read("routes").select(*ROUTE_KEYS))
    )
    if (recovered_df := read_recovered_routes(lake)) is not None:
        unrouted_df = unrouted_df.subtract(recovered_df.select(*ROUTE_KEYS))
    types = type_lookup(
        *map(lake.catalog.read, ("equipment_structure", "type_structure"))
    )
    sensors = types.groupBy("type_name").agg(
        sorted_union("sensor_list").alias("sensor_list")
    )
    return unrouted_df.join(types.drop("sensor_list"), list(STRUCTURE_KEYS)).join(
        sensors, "type_name"
    )
