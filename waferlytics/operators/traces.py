"""Parse extracted trace files into tick rows and audit the downloaded archives."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    isnull,
    lit,
    posexplode,
    rank,
    split,
    struct,
    substring_index,
    transform,
    zeroifnull,
)

from waferlytics.functions.hours import ONE_HOUR
from waferlytics.functions.names import clean_run_header, is_trace_name
from waferlytics.functions.readings import named_readings, build_naming_plan
from waferlytics.functions.values import (
    evaluate_once,
    finite,
    parse_decimal,
    parse_integer,
    parse_time,
)
from waferlytics.operators.joins import join_lookup

# Maps each tick position column to its trace header; all other trace columns are sensors.
TICK_HEADERS = {"tick_time": "Time", "step_no": "Step", "seq_no": "Sequence"}

LINES_PER_CHUNK = 50_000


def keep_latest_copies(df: DataFrame) -> DataFrame:
    """Deduplicate traces, keeping the latest export and, within an archive, the last copy.

    Only the key columns are shuffled, so a long trace never ends up in a single task. The input is
    read twice and should be materialized or cached.
    """
    trace_keys = ["file_name", "sensor_set"]
    version_keys = ["export_id", "archive_path", "member_no"]
    latest_first = Window.partitionBy(*trace_keys).orderBy(*map(desc, version_keys))
    traces = df.dropna(subset="file_name")
    ranked = (
        traces.select(*trace_keys, *version_keys)
        .distinct()
        .withColumn("age", rank().over(latest_first))
    )
    return join_lookup(
        traces, ranked.filter("age > 1"), [*trace_keys, *version_keys], "left_anti"
    )


def repartition_long_traces(blocks: DataFrame) -> DataFrame:
    """Rebalance the blocks after each trace's first chunk, without shuffling the other blocks."""
    after_first_chunk = zeroifnull("first_line") >= LINES_PER_CHUNK
    return blocks.filter(~after_first_chunk).union(
        blocks.filter(after_first_chunk).hint("rebalance")
    )


def parse_trace_lines(blocks: DataFrame) -> DataFrame:
    """Parse blocks into one row per line, with all raw ``sensors`` and nullable ``readings``."""
    columns = transform(
        "header", lambda name, i: struct(name.alias("name"), i.alias("at"))
    )
    sensor_columns = F.filter(columns, lambda column: ~_is_tick_header(column["name"]))
    readings = transform(
        "sensor_columns", lambda column: _parse_decimal_at(column["at"])
    )
    return _split_lines(blocks.withColumn("sensor_columns", sensor_columns)).select(
        *["sensor_set", "file_name", "line_no", "export_id", *TICK_HEADERS],
        col("sensor_columns.name").alias("sensors"),
        transform(readings, finite).alias("readings"),
    )


def match_runs(
    blocks: DataFrame, runs: DataFrame, selected_sensors: DataFrame
) -> DataFrame:
    """Join each block to its run and add the naming ``plan`` for its chamber's selected sensors.

    Joining before the lines are split keeps the join to one row per block, not one per tick.
    ``stretch`` is the chunk index, which lets a very long trace be parsed in separate tasks.
    """
    plan = build_naming_plan(
        col("header"),
        lambda name: array_contains("sensors", name) & ~_is_tick_header(name),
    )
    matched_blocks = join_lookup(
        join_lookup(blocks, runs, ["file_name"]), selected_sensors, ["tool_chamber"]
    )
    chunk_index = floor(col("first_line") / LINES_PER_CHUNK)
    return matched_blocks.withColumns({"plan": plan, "stretch": chunk_index}).drop(
        "sensors"
    )


def matched_exports(blocks: DataFrame, runs: DataFrame) -> DataFrame:
    """Return ``hour_start``, ``file_name`` and ``export_id`` for each trace that matches a run."""
    return (
        blocks.join(runs, "file_name")
        .select("hour_start", "file_name", "export_id")
        .distinct()
    )


def raw_ticks(matched_blocks: DataFrame) -> DataFrame:
    """Parse ``match_runs`` output into one row per line that has a value for a selected sensor.

    ``sensors`` holds the sorted, cleaned names that have a value; ``readings`` holds the values.
    """
    entries = named_readings(col("plan"), _parse_decimal_at)
    return (
        _split_lines(matched_blocks)
        .withColumn("entries", evaluate_once(entries))
        .select("*", "entries.*")
        .filter(array_size("readings") > 0)
    )


def _is_tick_header(header: Column) -> Column:
    return header.isin(*TICK_HEADERS.values())


def _parse_decimal_at(position: Column) -> Column:
    return parse_decimal(get("cells", position))


def _split_lines(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per line, with ``line_no``, ``cells`` and the tick position."""
    header_indices = {
        name: (array_position("header", header) - 1).cast("int")
        for name, header in TICK_HEADERS.items()
    }
    rows = transform(split("lines", "\n"), lambda line: split(line, ","))
    return (
        blocks.withColumns(header_indices)
        .select("*", posexplode(rows).alias("line_no", "cells"))
        .withColumns(
            {
                "line_no": col("first_line") + col("line_no"),
                "tick_time": parse_time(get("cells", col("tick_time")), fraction=True),
                "step_no": parse_integer(get("cells", col("step_no"))),
                "seq_no": parse_integer(get("cells", col("seq_no"))),
            }
        )
    )


def explode_members(inventory: DataFrame) -> DataFrame:
    """Explode ``list_members`` output into one row per member (``member_no``, ``file_name``)."""
    members = posexplode("members").alias("member_no", "file_name")
    return inventory.select("export_id", "archive_path", "sensor_set", members)


def audit_archives(inventory: DataFrame, runs: DataFrame) -> DataFrame:
    """Report each archive's readability and its superseded, unmatched and matched trace counts."""
    expected_files = runs.select("file_name", lit(True).alias("has_run")).distinct()
    latest_counts = (
        keep_latest_copies(
            explode_members(inventory).filter(is_trace_name(col("file_name")))
        )
        .join(expected_files, "file_name", "left")
        .groupBy("export_id")
        .agg(count("*").alias("current"), count("has_run").alias("matched"))
    )
    members = coalesce("members", array())
    trace_count = array_size(F.filter(members, is_trace_name)).cast("long")
    return (
        inventory.join(latest_counts, "export_id", "left")
        .fillna(0, ["current", "matched"])
        .select(
            "export_id",
            col("damage").isNull().alias("readable"),
            array_size(members).cast("long").alias("members"),
            trace_count.alias("traces"),
            (trace_count - col("current")).alias("superseded"),
            (col("current") - col("matched")).alias("unmatched"),
            "matched",
        )
    )


def summarize_run_headers(preambles: DataFrame) -> DataFrame:
    """List the run headers in trace preambles with their cleaned names and occurrence counts."""
    line = col("line")
    return (
        preambles.select(explode("preamble").alias("line"))
        .filter(line.contains(","))
        .groupBy(substring_index(line, ",", 1).alias("header"))
        .agg(count("*").alias("occurrences"))
        .select(
            "header", clean_run_header(col("header")).alias("clean_name"), "occurrences"
        )
    )


def trace_coverage(
    runs: DataFrame, inventory: DataFrame, landed_ticks: DataFrame
) -> DataFrame:
    """Count the archived, landed, late-arriving and untraced runs for each chamber-hour."""
    archived_files = explode_members(inventory).select(
        "file_name", lit(True).alias("in_archive")
    )
    landed_runs = landed_ticks.groupBy("jid").agg(
        F.min("batch_hour").alias("landed_in")
    )
    return (
        runs.join(landed_runs, "jid", "left")
        # Null file names never match; a per-run placeholder avoids skew on the null join key.
        .withColumn(
            "file_name", coalesce("file_name", concat("jid", lit(" has no trace")))
        )
        .join(
            archived_files.filter(is_trace_name(col("file_name"))).distinct(),
            "file_name",
            "left",
        )
        .groupBy("hour_start", "tool_chamber")
        .agg(
            count("*").alias("runs"),
            count("in_archive").alias("archived"),
            count("landed_in").alias("landed"),
            count_if(col("landed_in") >= col("hour_start") + ONE_HOUR).alias(
                "landed_late"
            ),
            count_if(isnull("in_archive") & isnull("landed_in")).alias("untraced"),
        )
    )
