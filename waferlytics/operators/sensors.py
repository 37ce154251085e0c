"""Build the per-chamber sensor catalog and select the sensors to export."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    forall,
    from_json,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from waferlytics.functions.names import clean_sensor_list, extract_tool_name
from waferlytics.functions.values import evaluate_once
from waferlytics.operators.equipment import resolve_chambers, runs_per_chamber_hour

_RESPONSE_SCHEMA = """
    groups array<struct<
        label: string, isHSM: boolean, member: array<struct<text: string, isHSM: boolean>>>>,
    _corrupt_record string"""
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}


@dataclass(frozen=True)
class SensorSet:
    """Filter rules for the sensors a loader exports. High-speed sensors are always excluded.

    ``name`` is the ``sensor_set`` of the loader's archives and the directory of its raw ticks.
    Groups are filtered by label; a sensor is skipped if its name contains any of ``skip_names``.
    """

    name: str
    skip_names: tuple[str, ...]
    only_labels: tuple[str, ...] = ()
    skip_labels: tuple[str, ...] = ()

    def takes(self, label: Column, sensor: Column) -> Column:
        """Return whether a sensor belongs to this set, given its group label and name."""
        condition = sensor.isNotNull() & ~label.isin(list(self.skip_labels))
        if self.only_labels:
            condition &= label.isin(list(self.only_labels))
        for substring in self.skip_names:
            condition &= ~sensor.contains(substring)
        return condition


# The labels identify optical emission groups; the substrings match fast, setpoint and step signals.
PROCESS_SENSORS = SensorSet(
    "process",
    skip_labels=("OES", "OES_n"),
    skip_names=("10ms", "@", "setting data", "STEP", "LF2 Pulse Frequency"),
)
OES_SENSORS = SensorSet(
    "oes", only_labels=("OES",), skip_names=("10ms", "@", "setting data")
)
SENSOR_SETS = {
    sensor_set.name: sensor_set for sensor_set in (PROCESS_SENSORS, OES_SENSORS)
}


def _parse_responses(responses: DataFrame) -> DataFrame:
    """Parse responses into ``node_id`` and ``groups`` (null unless a JSON array of groups)."""
    # Without the wrapper, from_json would accept a single object as an array and ignore trailing text.
    wrapped_json = concat(lit('{"groups":'), "response_json", lit("}"))
    parsed = from_json(wrapped_json, _RESPONSE_SCHEMA, _STRICT_JSON_OPTIONS)
    groups = col("answer.groups")
    is_well_formed = (
        col("response_json").rlike(r"\]\s*\z")
        & col("answer._corrupt_record").isNull()
        & forall(
            groups,
            lambda group: group.isNotNull() & forall(_group_members(group), isnotnull),
        )
    )
    return responses.withColumn("answer", evaluate_once(parsed)).select(
        "node_id", when(is_well_formed, groups).alias("groups")
    )


def _group_members(group: Column) -> Column:
    return coalesce(group["member"], array())


def unreadable_answers(responses: DataFrame) -> DataFrame:
    """Return the ``node_id`` of each chamber whose response cannot be parsed."""
    return _parse_responses(responses).filter(col("groups").isNull()).select("node_id")


def parse_sensor_groups(responses: DataFrame) -> DataFrame:
    """Explode well-formed equipment service responses into one row per sensor group."""
    group = col("group")
    return (
        _parse_responses(responses)
        .select("node_id", posexplode("groups").alias("group_no", "group"))
        .select(
            "node_id",
            "group_no",
            coalesce(group["label"], lit("")).alias("label"),
            group["isHSM"].alias("group_is_hsm"),
            _group_members(group)["text"].alias("sensors"),
            _group_members(group)["isHSM"].alias("sensor_is_hsm"),
        )
    )


def sensor_catalog(nodes: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the sensor groups of each chamber.

    A tool's chambers share the same design, so all use the groups of the one with the lowest ID.
    If that source chamber has no groups, each chamber keeps one row with null group columns.
    """
    tool_window = Window.partitionBy(extract_tool_name(col("tool_chamber")))
    groups = parse_sensor_groups(responses).withColumnRenamed(
        "node_id", "source_node_id"
    )
    return (
        resolve_chambers(nodes)
        .dropna(subset="tool_chamber")
        .withColumn("source_node_id", F.min("node_id").over(tool_window))
        .join(groups, "source_node_id", "left")
        .select(
            *["node_id", "tool_chamber", "source_node_id"],
            *["group_no", "label", "sensors", "sensor_is_hsm"],
        )
    )


def selected_sensors(catalog: DataFrame, sensor_set: SensorSet) -> DataFrame:
    """Return the set's distinct raw ``sensors`` per ``tool_chamber``, in catalog order.

    Chambers with no matching sensors are omitted.
    """
    members = arrays_zip(
        col("sensors").alias("name"), col("sensor_is_hsm").alias("is_hsm")
    )
    sorted_members = sort_array(
        collect_list(struct("group_no", "member_no", "member.name"))
    )
    return (
        catalog.select("*", posexplode(members).alias("member_no", "member"))
        .filter(
            ~col("member.is_hsm") & sensor_set.takes(col("label"), col("member.name"))
        )
        .groupBy("tool_chamber")
        .agg(array_distinct(sorted_members["name"]).alias("sensors"))
    )


def extraction_manifest(runs: DataFrame, selected_sensors: DataFrame) -> DataFrame:
    """List the ``jids``, raw ``sensors`` and cleaned ``sensor_list`` to export per chamber-hour."""
    sensor_lists = selected_sensors.withColumn(
        "sensor_list", clean_sensor_list(col("sensors"))
    )
    return (
        runs_per_chamber_hour(runs)
        .join(sensor_lists, "tool_chamber")
        .select("hour_start", "tool_chamber", "jids", "sensors", "sensor_list")
    )
