"""Naming rules for sensors, run attributes, chambers and trace files."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    forall,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    split_part,
    substring_index,
    transform,
    translate,
    when,
)

from waferlytics.functions.hours import HourRange, format_compact_timestamp

TRACE_PREFIX = "tickdata_"
TRACE_SUFFIX = ".csv"

# A trace file name starts with the prefix, followed by the hour in which its run started.
TRACE_HOUR_FORMAT = f"{TRACE_PREFIX}%Y%m%d%H"

# Regex for trace file names, and the field extracted by each capture group.
_TRACE_NAME_PATTERN = r"\Atickdata_([0-9]{14})_([A-Za-z0-9.\s]+?)(?:_([0-9]+))?_%s([^_]+)_([^_]+)_([^_]+)\.csv\z"
_TRACE_NAME_FIELDS = (
    "start_text",
    "pjid",
    "pjid_suffix",
    "wafer_id",
    "load_port",
    "slot",
)


def clean_sensor_name(name: Column) -> Column:
    """A raw sensor name as a column name: ``gasFlow1Ar (sccm)`` gives ``gas_flow1_ar_sccm``.

    ``@`` marks a setpoint and becomes ``_set``. Cleaning a cleaned name changes nothing.
    """
    lowercased = lower(regexp_replace(name, "([a-z0-9])(?=[A-Z])", "$1_"))
    expanded = replace(lowercased, lit("@"), lit("_set"))
    return rtrim(regexp_replace(expanded, r"[ \-.()\[\]_]+", "_"), lit("_"))


def clean_sensor_list(names: Column) -> Column:
    """Clean every sensor name in an array, preserving order, duplicates and nulls."""
    return transform(names, clean_sensor_name)


def clean_run_header(header: Column) -> Column:
    """Convert a run attribute header to a column name: ``Carrier ID`` -> ``carrier_id``."""
    return lower(translate(regexp_replace(header, r"[^A-Za-z0-9\s/]", ""), " ", "_"))


def extract_tool_name(tool_chamber: Column) -> Column:
    """Return the text before the first ``/``, or the whole string if there is none."""
    return substring_index(tool_chamber, "/", 1)


def split_tool_chamber(tool_chamber: Column) -> dict[str, Column]:
    """``equipment_name`` and ``chamber_name`` from ``tool/chamber``; an absent piece is ''."""
    return {
        "equipment_name": extract_tool_name(tool_chamber),
        "chamber_name": split_part(tool_chamber, lit("/"), lit(2)),
    }


def is_trace_name(name: Column) -> Column:
    """Check whether an archive member is a trace file."""
    return name.startswith(TRACE_PREFIX) & name.endswith(TRACE_SUFFIX)


def get_trace_name_range(hours: HourRange) -> tuple[str, str]:
    """Return the half-open range of trace file names for runs that start in the given hours."""
    return hours.first.strftime(TRACE_HOUR_FORMAT), hours.end.strftime(
        TRACE_HOUR_FORMAT
    )


def trace_hour(name: Column) -> Column:
    """Extract the start hour from a trace file name; null for any other name."""
    digits = regexp_extract(name, rf"\A{TRACE_PREFIX}([0-9]{{10}})", 1)
    timestamp_str = regexp_replace(digits, "(.{4})(..)(..)(..)", "$1-$2-$3 $4:00:00")
    return timestamp_str.try_cast("timestamp_ntz")


def build_trace_name(
    start_time: Column, pjid: Column, wafer_id: Column, load_port: Column, slot: Column
) -> Column:
    """Build the file name of a run's exported trace; null if any part is null."""
    parts = array(
        format_compact_timestamp(start_time),
        translate(pjid, "/", "_"),
        wafer_id,
        load_port,
        slot.cast("string"),
    )
    name = concat(lit(TRACE_PREFIX), array_join(parts, "_"), lit(TRACE_SUFFIX))
    return when(forall(parts, lambda part: part.isNotNull()), name)


def parse_trace_name(name: Column, wafer_prefix: str) -> dict[str, Column]:
    """Parse a trace file name into string fields; all are null if the name doesn't match."""
    pattern = _TRACE_NAME_PATTERN % re.escape(wafer_prefix)
    return {
        field: nullif(regexp_extract(name, pattern, group), lit(""))
        for group, field in enumerate(_TRACE_NAME_FIELDS, start=1)
    }
