"""Column expressions over the readings of a single tick.

Chambers have different sensors, so a tick stores its readings in an array rather than in columns.
The expensive step, cleaning and matching sensor names, depends only on the names, which are the
same for all ticks in a file. It is therefore precomputed as a *plan* that can be built once and
applied to many ticks.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    array_size,
    array_sort,
    collect_set,
    flatten,
    get,
    greatest,
    isnotnull,
    lit,
    nvl,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from waferlytics.functions.names import clean_sensor_name
from waferlytics.functions.values import finite, is_finite


def holds_data(entry: Column) -> Column:
    """Check whether a ``readings`` entry has a non-null sensor name and a finite reading."""
    return entry["sensor"].isNotNull() & is_finite(entry["reading"])


def sorted_union(arrays: Column | str) -> Column:
    """Aggregate arrays into a sorted array of their distinct non-null elements; never null."""
    return array_sort(array_distinct(array_compact(flatten(collect_set(arrays)))))


def build_naming_plan(
    names: Column, predicate: Callable[[Column], Column] = isnotnull
) -> Column:
    """Build a struct of sorted, cleaned ``sensors`` and their ``positions`` in the raw names.

    Only names that satisfy ``predicate`` are included. For each sensor, ``twins`` counts the
    preceding entries with the same cleaned name; the field is null if there are no duplicates.
    """

    def build_plan(entries: Column) -> Column:
        sensors = entries["sensor"]
        duplicate_ranks = transform(
            sensors, lambda sensor, i: i + 1 - array_position(sensors, sensor)
        )
        has_duplicates = array_size(array_distinct(sensors)) < array_size(sensors)
        return struct(
            sensors.alias("sensors"),
            entries["position"].alias("positions"),
            when(has_duplicates, duplicate_ranks.cast("array<int>")).alias("twins"),
        )

    return _bind_once(_clean_and_sort_names(names, predicate), build_plan)


def named_readings(plan: Column, value_at: Callable[[Column], Column]) -> Column:
    """Apply a naming plan, returning the ``sensors`` with data and their first finite ``readings``."""

    def deduplicate(values: Column) -> Column:
        def null_if_duplicate(value: Column, i: Column) -> Column:
            rank = get(plan["twins"], i)
            earlier_readings = F.filter(F.slice(values, i - rank + 1, rank), is_finite)
            return when((rank == 0) | (array_size(earlier_readings) == 0), value)

        return when(plan["twins"].isNull(), values).otherwise(
            transform(values, null_if_duplicate)
        )

    def filter_finite(values: Column) -> Column:
        return struct(
            F.filter(plan["sensors"], lambda _, i: is_finite(get(values, i))).alias(
                "sensors"
            ),
            F.filter(values, is_finite).alias("readings"),
        )

    return _bind_once(
        _bind_once(transform(plan["positions"], value_at), deduplicate), filter_finite
    )


def build_alignment_plan(names: Column, sensors: Column) -> Column:
    """Map each of the cleaned ``sensors`` to its positions in the raw names.

    The plan's first array holds each sensor's first position, or null. Additional arrays exist
    only if names collide after cleaning, and hold the second position, the third and so on.
    """

    def find_positions(entries: Column) -> Column:
        return transform(
            sensors,
            lambda sensor: F.filter(entries, lambda e: e["sensor"] == sensor)[
                "position"
            ],
        )

    def transpose(arrays: Column) -> Column:
        max_matches = greatest(lit(1), array_max(transform(arrays, array_size)))
        return transform(
            sequence(lit(0), max_matches - 1),
            lambda i: transform(arrays, lambda arr: get(arr, i)),
        )

    return _bind_once(
        _bind_once(_clean_and_sort_names(names, isnotnull), find_positions), transpose
    )


def apply_alignment_plan(plan: Column, value_at: Callable[[Column], Column]) -> Column:
    """Apply an alignment plan, returning each sensor's first finite reading, or null."""

    def gather(positions: Column) -> Column:
        return transform(transform(positions, value_at), finite)

    return aggregate(
        F.slice(plan, 2, array_size(plan)),
        gather(plan[0]),
        lambda acc, positions: zip_with(acc, gather(positions), nvl),
    )


def _clean_and_sort_names(
    names: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Return sorted (cleaned ``sensor``, ``position``) structs for names matching ``predicate``."""

    def build_entry(name: Column, position: Column) -> Column:
        cleaned = clean_sensor_name(name).alias("sensor")
        return when(predicate(name), struct(cleaned, position.alias("position")))

    return sort_array(array_compact(transform(names, build_entry)))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return transform(array(value), func)[0]
