"""Clean and validate landed ticks, whose ``readings`` pair raw sensor names with values."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    explode_outer,
    get,
    inline,
    isnotnull,
    lit,
    row_number,
    sort_array,
    transform,
    when,
)

from waferlytics.functions.names import clean_sensor_list, clean_sensor_name
from waferlytics.functions.readings import holds_data, named_readings, build_naming_plan
from waferlytics.functions.values import evaluate_once, finite, is_finite
from waferlytics.operators.joins import join_lookup, memoize

CHAMBER_HOUR_KEYS = ("batch_hour", "tool_chamber")
TICK_POSITION_COLUMNS = ("tick_time", "step_no", "seq_no")
NUM_PROBE_RUNS = 2


def sensor_names() -> Column:
    """Return the raw sensor names in a tick's readings, or an empty array if there are none."""
    return coalesce(col("readings.sensor"), array())


def drop_sensor_names(ticks: DataFrame) -> DataFrame:
    """Replace ``readings`` with a plain ``values`` array. Call after building the naming plan."""
    return ticks.withColumn("values", col("readings.reading")).drop("readings", "names")


def value_at(position: Column) -> Column:
    """Return the element at ``position`` in the ``values`` array from ``drop_sensor_names``."""
    return get("values", position)


def with_clean_readings(ticks: DataFrame) -> DataFrame:
    """Split ``readings`` into sorted, cleaned ``sensors`` that have data and their ``readings``."""
    return apply_naming_plan(with_naming_plan(ticks))


def with_naming_plan(ticks: DataFrame) -> DataFrame:
    """Add the naming ``plan``. This first stage of ``with_clean_readings`` is cheap per tick."""
    plan = build_naming_plan(col("names"))
    ticks_with_names = ticks.withColumn("names", sensor_names())
    return drop_sensor_names(
        memoize(ticks_with_names, ["names"], lambda df: df.withColumn("plan", plan))
    )


def apply_naming_plan(ticks_with_plan: DataFrame) -> DataFrame:
    """Apply the naming ``plan`` to ``values``, as the second stage of ``with_clean_readings``."""
    entries = evaluate_once(named_readings(col("plan"), value_at))
    cleaned = ticks_with_plan.withColumn("entries", entries).select("*", "entries.*")
    return cleaned.drop("entries", "plan", "values")


def to_landed_schema(raw_ticks: DataFrame) -> DataFrame:
    """Convert ingested ticks to the landed schema, using the run's start hour as ``batch_hour``."""
    entries = arrays_zip(
        col("sensors").alias("sensor"), col("readings").alias("reading")
    )
    landed = raw_ticks.withColumns(
        {"batch_hour": col("hour_start"), "readings": entries}
    )
    return landed.drop("sensors")


def stack_tick_sources(
    landed: DataFrame, ingested: Mapping[str, DataFrame]
) -> DataFrame:
    """Union landed and ingested ticks with cleaned sensor names, tagged by ``origin``."""
    sources = {
        origin: raw_ticks.withColumnRenamed("hour_start", "batch_hour")
        for origin, raw_ticks in ingested.items()
    }
    sources["landed"] = with_clean_readings(landed).withColumn("file_name", lit(None))
    columns = ["jid", "tool_chamber", "file_name", "batch_hour", *TICK_POSITION_COLUMNS]
    tagged = [
        ticks.select(lit(origin).alias("origin"), *columns, "sensors", "readings")
        for origin, ticks in sources.items()
    ]
    return reduce(DataFrame.unionByName, tagged)


def sensor_name_report(ticks: DataFrame) -> DataFrame:
    """Report each raw sensor name's cleaned name and entry count, and flag name collisions."""
    return (
        ticks.groupBy(sensor_names().alias("names"))
        .count()
        .select(explode("names").alias("sensor"), "count")
        .dropna(subset="sensor")
        .groupBy("sensor")
        .agg(F.sum("count").alias("entries"))
        .select(
            "sensor", clean_sensor_name(col("sensor")).alias("clean_name"), "entries"
        )
        .withColumn("collides", count("*").over(Window.partitionBy("clean_name")) > 1)
    )


def probe_active_sensors(ticks: DataFrame, num_runs: int = NUM_PROBE_RUNS) -> DataFrame:
    """Return the sensors that have data in the first ``num_runs`` runs of each chamber-hour."""
    start_window = Window.partitionBy(*CHAMBER_HOUR_KEYS).orderBy("started", "jid")
    unbounded_window = start_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    probe_runs = (
        ticks.groupBy(*CHAMBER_HOUR_KEYS, "jid")
        .agg(F.min("start_time").alias("started"))
        .withColumn("place", row_number().over(start_window))
        .filter(col("place") <= num_runs)
        .select(
            *CHAMBER_HOUR_KEYS,
            "jid",
            collect_list("jid").over(unbounded_window).alias("probed_jids"),
        )
    )
    active_sensors = F.filter("readings", holds_data)["sensor"]
    return (
        join_lookup(ticks, probe_runs, [*CHAMBER_HOUR_KEYS, "jid"])
        .select(
            *CHAMBER_HOUR_KEYS,
            "probed_jids",
            explode_outer(active_sensors).alias("sensor"),
        )
        .distinct()
        .groupBy(*CHAMBER_HOUR_KEYS, "probed_jids")
        .agg(sort_array(collect_list("sensor")).alias("live_sensors"))
    )


def drop_empty_ticks(ticks: DataFrame) -> DataFrame:
    """Keep only the ticks in which at least one named sensor has a finite reading."""
    return ticks.filter(exists("readings", holds_data))


def drop_empty_sensors(ticks: DataFrame) -> DataFrame:
    """Remove the entries of sensors that have no data for an entire chamber-hour.

    Unnamed entries are also removed, and non-finite readings are set to null.
    """
    # Few sensors are inactive, so listing those instead of the active ones keeps each lookup cheap.
    inactive_sensors = (
        ticks.select(*CHAMBER_HOUR_KEYS, inline("readings"))
        .groupBy(*CHAMBER_HOUR_KEYS, "sensor")
        .agg(count_if(is_finite(col("reading"))).alias("filled"))
        .filter(col("filled") == 0)
        .groupBy(*CHAMBER_HOUR_KEYS)
        .agg(collect_list("sensor").alias("dead"))
    )
    active_entries = F.filter(
        "readings",
        lambda entry: ~array_contains(coalesce("dead", array()), entry["sensor"]),
    )
    entries = transform(
        active_entries,
        lambda entry: entry.withField("reading", finite(entry["reading"])),
    )
    joined = join_lookup(ticks, inactive_sensors, CHAMBER_HOUR_KEYS, "left")
    return joined.withColumn("readings", evaluate_once(entries)).select(*ticks.columns)


def sensor_coverage(ticks: DataFrame, manifests: DataFrame) -> DataFrame:
    """Report the present, missing and unexpected sensors for each chamber-hour with ticks."""
    manifest_sensors = manifests.select(
        "batch_hour",
        col("chamber_id").alias("tool_chamber"),
        col("sensor_list").alias("names"),
    )
    expected = _aggregate_cleaned_names(manifest_sensors, "expected")
    delivered = _aggregate_cleaned_names(
        ticks.withColumn("names", sensor_names()), "delivered"
    )
    expected_names = coalesce("expected", array())
    return delivered.join(expected, list(CHAMBER_HOUR_KEYS), "left").select(
        *CHAMBER_HOUR_KEYS,
        isnotnull("expected").alias("has_manifest"),
        array_intersect(expected_names, "delivered").alias("present"),
        array_except(expected_names, "delivered").alias("missing"),
        array_except("delivered", expected_names).alias("unexpected"),
    )


def _aggregate_cleaned_names(sensor_lists: DataFrame, output_col: str) -> DataFrame:
    """Return the sorted union of the cleaned ``names`` for each chamber-hour."""
    cleaned_name = explode_outer(clean_sensor_list(col("names")))
    return (
        sensor_lists.select(*CHAMBER_HOUR_KEYS, "names")
        .distinct()
        .select(*CHAMBER_HOUR_KEYS, cleaned_name.alias("sensor"))
        .groupBy(*CHAMBER_HOUR_KEYS)
        .agg(sort_array(collect_set("sensor")).alias(output_col))
    )


def count_sensor_entries(ticks: DataFrame) -> DataFrame:
    """Count entries and finite readings per chamber and raw sensor name. Supports streaming."""
    active_hour = when(is_finite(col("reading")), col("batch_hour"))
    return (
        ticks.select(*CHAMBER_HOUR_KEYS, inline("readings"))
        .dropna(subset="sensor")
        .groupBy("tool_chamber", "sensor")
        .agg(
            count("*").alias("entries"),
            count(active_hour).alias("filled"),
            F.min(active_hour).alias("first_live_hour"),
            F.max(active_hour).alias("last_live_hour"),
        )
    )


def sensor_liveness(counts: DataFrame) -> DataFrame:
    """Aggregate ``count_sensor_entries`` output by cleaned name and flag the active sensors."""
    return counts.groupBy(
        "tool_chamber", clean_sensor_name(col("sensor")).alias("sensor")
    ).agg(
        F.sum("entries").alias("entries"),
        F.sum("filled").alias("filled"),
        (F.sum("filled") > 0).alias("is_live"),
        F.min("first_live_hour").alias("first_live_hour"),
        F.max("last_live_hour").alias("last_live_hour"),
    )
