"""The equipment catalog, and the logic that merges a batch of tick deliveries into it.

The catalog has hourly semantics: each hour sees the labels, sensor lists and runs known by then.
A batch can span any number of hours. Instead of looping over them, labels and sensor lists are
modeled as validity periods, and types are recomputed only at period boundaries. A single plan thus
matches processing the hours sequentially, and its cost scales with changes rather than hours.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_size,
    array_sort,
    asc,
    asc_nulls_last,
    col,
    collect_set,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    struct,
    xxhash64,
)

from waferlytics.functions.hours import time_literal
from waferlytics.functions.names import clean_sensor_list, split_tool_chamber
from waferlytics.functions.readings import sorted_union
from waferlytics.operators.joins import join_lookup
from waferlytics.operators.partitioning import first_per_key
from waferlytics.sources.scratch import materialize

EQUIPMENT_KEYS = ("equipment_name",)
CHAMBER_KEYS = ("equipment_name", "chamber_name")
RECIPE_KEYS = ("system_recipe", "process_recipe")
STRUCTURE_KEYS = (*CHAMBER_KEYS, *RECIPE_KEYS)
TYPE_KEYS = ("equipment_type", "chamber_type", "recipe_alias")

# Run attributes stored in the operation log, in the tie-break order used when ticks conflict.
RUN_ATTRIBUTES = (
    *STRUCTURE_KEYS,
    *(
        "cjid",
        "pjid",
        "carrier_id",
        "wafer_id",
        "wafer_type",
        "recipe_type",
        "recipe_status",
    ),
    *("data_type", "start_time", "end_time"),
)

# Table name (also the ``kind`` of its label edits) -> (key columns, label column).
LABELLED_TABLES = {
    "equipment": (EQUIPMENT_KEYS, "equipment_type"),
    "chamber": (CHAMBER_KEYS, "chamber_type"),
    "recipe": (RECIPE_KEYS, "recipe_alias"),
}


def with_chamber_names(ticks: DataFrame) -> DataFrame:
    """Add ``equipment_name`` and ``chamber_name`` by splitting ``tool_chamber``."""
    return ticks.withColumns(split_tool_chamber(col("tool_chamber")))


def type_name() -> Column:
    """Concatenate the three type labels with '-'. The result is null if any label is null."""
    equipment_type, chamber_type, recipe_alias = TYPE_KEYS
    return concat(equipment_type, lit("-"), chamber_type, lit("-"), recipe_alias)


def recipe_step_lists(ticks: DataFrame) -> DataFrame:
    """Collect the distinct steps per hour, chamber and recipe, sorted ascending with null last."""
    steps = ticks.select(
        "batch_hour", "tool_chamber", *RECIPE_KEYS, "step_no"
    ).distinct()
    # Wrap the step in a struct so that collect_set does not drop nulls.
    step_list = array_sort(collect_set(struct("step_no"))["step_no"])
    grouped = with_chamber_names(steps).groupBy("batch_hour", *STRUCTURE_KEYS)
    return grouped.agg(step_list.alias("step_list"))


def first_run_deliveries(ticks: DataFrame) -> DataFrame:
    """Return one operation log row per run that has a recipe, taken from its earliest hour."""
    headers = (
        with_chamber_names(ticks.dropna(subset=list(RECIPE_KEYS)))
        .withColumnsRenamed({"contents": "data_type", "batch_hour": "created_at"})
        .select("jid", *RUN_ATTRIBUTES, "created_at")
        .distinct()
    )
    sort_order = [asc_nulls_last(name) for name in ("created_at", *RUN_ATTRIBUTES)]
    return first_per_key(headers, ["jid"], sort_order).select(
        "jid", *map(_catalog_id, LABELLED_TABLES), *RUN_ATTRIBUTES, "created_at"
    )


def type_lookup(equipment_structure: DataFrame, type_structure: DataFrame) -> DataFrame:
    """Map each fully labelled chamber and recipe to its current type and that type's sensors."""
    joined = equipment_structure.join(type_structure, list(TYPE_KEYS))
    return joined.select(*STRUCTURE_KEYS, "type_name", "sensor_list")


class CatalogMerge:
    """Merge a batch of ticks into the catalog, exposing each table as an attribute of that name.

    ``read_table`` returns a table's state before the batch, and ``hours`` are the batch's
    ``batch_hour`` values. ``operation_log``, ``deliveries``, ``routes`` and ``layouts`` are
    append-only, so their attributes contain only the new rows. Each table is computed lazily, on
    first access.
    """

    def __init__(
        self,
        read_table: Callable[[str], DataFrame],
        ticks: DataFrame,
        manifests: DataFrame,
        labels: DataFrame,
        hours: Sequence[datetime],
    ):
        self._stored = cache(read_table)
        self._ticks = ticks
        self._manifests = manifests
        self._labels = labels
        self._hours = array(*map(time_literal, hours)).cast("array<timestamp_ntz>")

    @cached_property
    def equipment(self) -> DataFrame:
        """All tools, with their id and type."""
        return self._relabelled(
            "equipment", self._with_unseen("equipment", self._seen(EQUIPMENT_KEYS))
        )

    @cached_property
    def chamber(self) -> DataFrame:
        """All chambers, with their id, type and latest sensor list."""
        latest_lists = self._sensor_periods.filter(isnull("valid_to")).select(
            *CHAMBER_KEYS, "sensor_list", col("valid_from").alias("listed_at")
        )
        chambers = self._with_unseen("chamber", self._seen(CHAMBER_KEYS))
        joined = chambers.drop("sensor_list", "listed_at").join(
            latest_lists, list(CHAMBER_KEYS), "left"
        )
        return self._relabelled("chamber", joined)

    @cached_property
    def recipe(self) -> DataFrame:
        """All recipes, with their id, alias and the longest step list from their first hour."""
        return self._relabelled("recipe", self._recipes)

    @cached_property
    def operation_log(self) -> DataFrame:
        """Runs in the batch that are not yet in the operation log."""
        runs = materialize(first_run_deliveries(self._ticks))
        log = self._stored("operation_log")
        if log.isEmpty():
            return runs
        # The log is much larger than a batch and sorted by id, so read only the batch's id range.
        log_in_range = log.filter(
            col("jid").between(*runs.agg(F.min("jid"), F.max("jid")).first())
        )
        existing_ids = join_lookup(
            log_in_range.select("jid"), runs.select("jid"), ["jid"], "left_semi"
        )
        return materialize(runs.join(existing_ids, "jid", "left_anti"))

    @cached_property
    def equipment_structure(self) -> DataFrame:
        """All chamber and recipe combinations that have run, with their current types and alias."""
        structure = self._structures
        for table, (keys, label) in LABELLED_TABLES.items():
            labels = getattr(self, table).select(*keys, f"{table}_id", label)
            structure = structure.join(labels, list(keys))
        return structure

    @cached_property
    def type_structure(self) -> DataFrame:
        """All types ever seen, with their sensors and steps as of the last hour they existed."""
        valid_to = col("valid_to")
        hours_before_end = F.filter(
            self._hours, lambda hour: valid_to.isNull() | (hour < valid_to)
        )
        updates = self._type_periods.withColumns(
            {"updated_at": array_max(hours_before_end), "type_id": xxhash64(*TYPE_KEYS)}
        ).drop("valid_from", "valid_to")
        versions = self._stored("type_structure").unionByName(updates)
        return first_per_key(versions, TYPE_KEYS, [desc("updated_at")])

    @cached_property
    def routes(self) -> DataFrame:
        """The ``type_name`` for each hour, chamber and recipe in the batch that has a type."""
        typed_usage = _join_validity_periods(
            self._usage, "batch_hour", self._memberships, STRUCTURE_KEYS
        )
        return typed_usage.select("batch_hour", *STRUCTURE_KEYS, "type_name")

    @cached_property
    def layouts(self) -> DataFrame:
        """The ``sensor_list`` of each type for each hour in which it receives ticks."""
        keys = ["batch_hour", "type_name"]
        active_types = self.routes.select(*keys).distinct()
        joined = _join_validity_periods(
            active_types, "batch_hour", self._type_periods, ["type_name"]
        )
        return joined.groupBy(*keys).agg(
            sorted_union("sensor_list").alias("sensor_list")
        )

    @cached_property
    def deliveries(self) -> DataFrame:
        """The distinct runs delivered in each hour of the batch."""
        return self._ticks.select("batch_hour", "jid").distinct()

    @cached_property
    def _usage(self) -> DataFrame:
        return materialize(recipe_step_lists(self._ticks))

    def _seen(self, keys: Sequence[str]) -> DataFrame:
        return self._usage.select(*keys).distinct()

    def _with_unseen(self, table: str, incoming: DataFrame) -> DataFrame:
        """Return the existing rows unchanged, plus the incoming rows whose key is new."""
        existing, (keys, _) = self._stored(table), LABELLED_TABLES[table]
        new_rows = incoming.join(existing, list(keys), "left_anti").select(
            "*", _catalog_id(table)
        )
        return existing.unionByName(new_rows, allowMissingColumns=True)

    @cached_property
    def _recipes(self) -> DataFrame:
        sort_order = [
            asc("batch_hour"),
            array_size("step_list").desc(),
            asc("step_list"),
        ]
        candidates = first_per_key(
            self._usage.dropna(subset=list(RECIPE_KEYS)), RECIPE_KEYS, sort_order
        )
        return self._with_unseen("recipe", candidates.select(*RECIPE_KEYS, "step_list"))

    def _label_periods(self, table: str) -> DataFrame:
        """Convert label edits to validity periods, each ending when a higher-id edit is set."""
        keys, label = LABELLED_TABLES[table]
        later_edits_window = (
            Window.partitionBy(*keys)
            .orderBy(desc("edit_id"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        key_renames = dict(zip(("name_1", "name_2"), keys))
        return (
            self._labels.filter(col("kind") == table)
            .withColumnsRenamed(
                {**key_renames, "label_text": label, "set_at": "valid_from"}
            )
            .withColumn("valid_to", F.min("valid_from").over(later_edits_window))
        )

    def _relabelled(self, table: str, df: DataFrame) -> DataFrame:
        """Update labels as of the batch's last hour. A late-arriving batch never reverts them."""
        keys, label = LABELLED_TABLES[table]
        as_of = greatest("labelled_at", array_max(self._hours))
        timestamped = df.withColumn("labelled_at", as_of)
        return _lookup_as_of(
            timestamped, "labelled_at", self._label_periods(table), keys, label
        )

    @cached_property
    def _sensor_periods(self) -> DataFrame:
        """Sensor list validity periods. Each hour with both ticks and a manifest starts one."""
        active_chambers = self._seen(["batch_hour", *CHAMBER_KEYS])
        in_batch = col("batch_hour").between(
            array_min(self._hours), array_max(self._hours)
        )
        updates = (
            active_chambers.withColumn("chamber_id", concat_ws("/", *CHAMBER_KEYS))
            .join(self._manifests.filter(in_batch), ["batch_hour", "chamber_id"])
            .groupBy(*CHAMBER_KEYS, col("batch_hour").alias("valid_from"))
            .agg(F.max(clean_sensor_list(col("sensor_list"))).alias("sensor_list"))
        )
        chambers = self._stored("chamber").dropna(subset="listed_at")
        existing = chambers.select(
            *CHAMBER_KEYS, col("listed_at").alias("valid_from"), "sensor_list"
        )
        return materialize(_with_valid_to(existing.unionByName(updates), CHAMBER_KEYS))

    @cached_property
    def _structures(self) -> DataFrame:
        """All chamber and recipe combinations in the full log, with their ``first_seen`` hour."""
        new_runs = self.operation_log.select(
            *STRUCTURE_KEYS, col("created_at").alias("first_seen")
        )
        return materialize(
            self._stored("equipment_structure")
            .select(*new_runs.columns)
            .unionByName(new_runs)
            .groupBy(*STRUCTURE_KEYS)
            .agg(F.min("first_seen").alias("first_seen"))
        )

    @cached_property
    def _changes(self) -> DataFrame:
        """One row per structure and batch hour in which it appears or changes."""
        window = Window.partitionBy(*CHAMBER_KEYS).orderBy("valid_from")
        is_unchanged = lag(struct("sensor_list")).over(window) == struct("sensor_list")
        sensor_changes = self._sensor_periods.withColumn("same", is_unchanged).filter(
            "same IS NOT TRUE"
        )
        label_changes = [
            (self._label_periods(table), keys)
            for table, (keys, _) in LABELLED_TABLES.items()
        ]
        events = self._structures.withColumn("valid_from", col("first_seen"))
        for changes, keys in (*label_changes, (sensor_changes, CHAMBER_KEYS)):
            affected = self._structures.join(
                changes.select(*keys, "valid_from"), list(keys)
            )
            events = events.unionByName(affected)
        effective_from = greatest("valid_from", "first_seen")
        next_hour = array_min(
            F.filter(self._hours, lambda hour: hour >= effective_from)
        )
        return (
            events.select(*STRUCTURE_KEYS, next_hour.alias("valid_from"))
            .dropna()
            .distinct()
        )

    @cached_property
    def _memberships(self) -> DataFrame:
        """Validity periods in the batch over which a structure's type and sensors are constant."""
        df = self._changes
        for table, (keys, label) in LABELLED_TABLES.items():
            df = df.join(self._stored(table).select(*keys, label), list(keys), "left")
            df = _lookup_as_of(
                df, "valid_from", self._label_periods(table), keys, label
            )
        existing_lists = self._stored("chamber").select(*CHAMBER_KEYS, "sensor_list")
        df = df.join(existing_lists, list(CHAMBER_KEYS), "left")
        df = _lookup_as_of(
            df, "valid_from", self._sensor_periods, CHAMBER_KEYS, "sensor_list"
        )
        periods = _with_valid_to(df, STRUCTURE_KEYS).withColumn(
            "type_name", type_name()
        )
        return materialize(periods.dropna(subset="type_name"))

    @cached_property
    def _type_periods(self) -> DataFrame:
        """Sensors and steps per type, recomputed only when a member joins, leaves or changes."""
        boundaries = explode(array_compact(array("valid_from", "valid_to"))).alias(
            "valid_from"
        )
        periods = _with_valid_to(
            self._memberships.select(*TYPE_KEYS, boundaries).distinct(), TYPE_KEYS
        )
        members = _join_validity_periods(
            periods, "valid_from", self._memberships, TYPE_KEYS
        )
        return materialize(
            members.join(
                self._recipes.select(*RECIPE_KEYS, "step_list"), list(RECIPE_KEYS)
            )
            .groupBy(*TYPE_KEYS, "type_name", "valid_from", "valid_to")
            .agg(
                *[
                    sorted_union(name).alias(name)
                    for name in ("sensor_list", "step_list")
                ]
            )
        )


def _with_valid_to(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``valid_to``: the next ``valid_from`` for the key, or null for its latest row."""
    window = Window.partitionBy(*keys).orderBy("valid_from")
    return changes.withColumn("valid_to", lead("valid_from").over(window))


def _join_validity_periods(
    df: DataFrame, time_col: str, periods: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Range-join each row to the validity periods for its key that contain ``time_col``."""
    renamed = periods.withColumnsRenamed({"valid_from": "_from", "valid_to": "_to"})
    in_period = f"_from <= {time_col} AND (_to IS NULL OR {time_col} < _to)"
    return df.join(renamed, list(keys)).filter(in_period).drop("_from", "_to")


def _catalog_id(table: str) -> Column:
    """Hash the natural key into a surrogate id that needs no sequence and is stable across merges."""
    keys, _ = LABELLED_TABLES[table]
    return xxhash64(*keys).alias(f"{table}_id")


def _lookup_as_of(
    df: DataFrame,
    time_col: str,
    periods: DataFrame,
    keys: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Overwrite ``value_col`` with its value as of ``time_col``, if a validity period matches."""
    period_structs = periods.select(
        struct(*keys, value_col, "valid_from", "valid_to").alias("period")
    )
    conditions = [
        *[f"period.{key} = {key}" for key in keys],
        f"period.valid_from <= {time_col}",
        f"period.valid_to IS NULL OR {time_col} < period.valid_to",
    ]
    return (
        df.join(period_structs, [expr(condition) for condition in conditions], "left")
        .withColumn(
            value_col, expr(f"if(period IS NULL, {value_col}, period.{value_col})")
        )
        .drop("period")
    )
