"""Routing ticks to their equipment type and aligning their readings with its sensor list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count_distinct, transform, when

from waferlytics.functions.readings import (
    apply_alignment_plan,
    build_alignment_plan,
    sorted_union,
)
from waferlytics.operators.catalog import (
    RECIPE_KEYS,
    STRUCTURE_KEYS,
    with_chamber_names,
)
from waferlytics.operators.joins import join_lookup, memoize
from waferlytics.operators.ticks import sensor_names, value_at, drop_sensor_names

ROUTE_KEYS = ("batch_hour", *STRUCTURE_KEYS)
TYPE_HOUR_KEYS = ("batch_hour", "type_name")


def count_routed_ticks(ticks: DataFrame, routes: DataFrame) -> DataFrame:
    """Count ticks and runs per hour, chamber and recipe; ``type_name`` is null if unrouted."""
    run_counts = ticks.groupBy(
        "batch_hour", "tool_chamber", *RECIPE_KEYS, "jid"
    ).count()
    return (
        with_chamber_names(run_counts)
        .groupBy(*ROUTE_KEYS)
        .agg(F.sum("count").alias("ticks"), count_distinct("jid").alias("runs"))
        .join(routes, list(ROUTE_KEYS), "left")
        .select(*ROUTE_KEYS, "type_name", "ticks", "runs")
    )


def distinct_tick_metadata(ticks: DataFrame) -> DataFrame:
    """Return the distinct run headers, steps and sensor ``names`` for the catalog and routing."""
    with_names = ticks.withColumn("names", sensor_names())
    return with_names.drop("tick_time", "seq_no", "readings").distinct()


def with_type_sensors(layouts: DataFrame) -> DataFrame:
    """Add ``type_sensors``: the sorted union of the type's sensors across all hours."""
    sensors_by_type = layouts.groupBy("type_name").agg(
        sorted_union("sensor_list").alias("type_sensors")
    )
    return layouts.join(sensors_by_type, "type_name")


def route_and_align(
    ticks: DataFrame, tick_metadata: DataFrame, routes: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Return the routed ticks, with ``readings`` aligned to their type's ``type_sensors``.

    ``tick_metadata`` comes from ``distinct_tick_metadata`` and ``layouts`` from
    ``with_type_sensors``. A reading is null if the tick has no finite value for the sensor, or if
    the type doesn't list the sensor in the tick's hour. The output is partitioned by type and hour,
    with skewed partitions split.
    """
    listed_sensors = transform(
        "type_sensors",
        lambda sensor: when(array_contains("sensor_list", sensor), sensor),
    )
    targets = layouts.select(*TYPE_HOUR_KEYS, listed_sensors.alias("targets"))

    def add_alignment_plan(df: DataFrame) -> DataFrame:
        plan = build_alignment_plan(col("names"), col("targets"))
        return (
            join_lookup(df, targets, TYPE_HOUR_KEYS)
            .withColumn("plan", plan)
            .drop("targets")
        )

    with_names = with_chamber_names(ticks).withColumn("names", sensor_names())
    routed = join_lookup(with_names, routes, ROUTE_KEYS)
    routed_metadata = with_chamber_names(tick_metadata).join(routes, list(ROUTE_KEYS))
    with_plan = memoize(
        routed, [*TYPE_HOUR_KEYS, "names"], add_alignment_plan, routed_metadata
    )
    rebalanced = drop_sensor_names(with_plan).hint("rebalance", *TYPE_HOUR_KEYS)
    aligned = rebalanced.withColumn(
        "readings", apply_alignment_plan(col("plan"), value_at)
    )
    return aligned.drop("values", "plan")
