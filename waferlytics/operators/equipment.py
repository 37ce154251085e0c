"""Queries on the equipment tree and the runs on its chambers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, concat, count, lit, sort_array

from waferlytics.functions.hours import HourRange, hour_partitions, hour_start
from waferlytics.functions.names import build_trace_name
from waferlytics.operators.joins import join_lookup

TOOL_TYPES = ("tool", "importedtool")
CHAMBER_TYPE = "chamber"


def list_tools(nodes: DataFrame) -> DataFrame:
    """Return the ``node_id`` and name (``tool``) of every tool in the tree."""
    tools = nodes.filter(col("node_type").isin(*TOOL_TYPES))
    return tools.select("node_id", col("node_text").alias("tool"))


def resolve_chambers(nodes: DataFrame) -> DataFrame:
    """``node_id`` and ``tool/chamber`` name of every chamber; null if it has no named tool."""
    tools = list_tools(nodes).withColumnRenamed("node_id", "parent_id")
    return (
        nodes.filter(col("node_type") == CHAMBER_TYPE)
        .join(tools, "parent_id", "left")
        .select("node_id", concat("tool", lit("/"), "node_text").alias("tool_chamber"))
    )


def hourly_runs(
    runs: DataFrame, nodes: DataFrame, hours: HourRange | None = None
) -> DataFrame:
    """Deduplicate the runs on known chambers and assign each to the hour in which it starts.

    Adds the chamber's ``node_id``, the ``file_name`` of the run's trace, ``hour_start`` and the
    hour's partition columns.
    """
    start_time = col("start_time")
    if hours:
        runs = hours.rows_of(runs, "start_time")
    by_name = resolve_chambers(nodes).groupBy("tool_chamber")
    chambers = by_name.agg(F.min("node_id").alias("node_id"))
    file_name = build_trace_name(
        start_time, *map(col, ("pjid", "wafer_id", "load_port", "slot"))
    )
    return (
        join_lookup(runs, chambers, ["tool_chamber"])
        .distinct()
        .withColumns(
            {
                "file_name": file_name,
                "hour_start": hour_start(start_time),
                **hour_partitions(start_time),
            }
        )
    )


def runs_per_chamber_hour(runs: DataFrame) -> DataFrame:
    """Aggregate ``hourly_runs`` per chamber and hour: run count, ``jids`` and latest end time."""
    return runs.groupBy("hour_start", "tool_chamber").agg(
        count("*").alias("runs"),
        sort_array(collect_list("jid")).alias("jids"),
        F.max("end_time").alias("last_end"),
    )
