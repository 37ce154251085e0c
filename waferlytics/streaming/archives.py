"""Streaming ingestion of downloaded trace archives."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from waferlytics.functions.hours import HourRange
from waferlytics.functions.names import trace_hour
from waferlytics.operators import sensors, traces
from waferlytics.operators.equipment import hourly_runs
from waferlytics.operators.joins import join_lookup
from waferlytics.operators.partitioning import collect_distinct_values
from waferlytics.plans.ingest import IngestJob
from waferlytics.sources.hourly import (
    HourlyStore,
    repartition_by_hour,
    list_stored_hours,
)
from waferlytics.sources.scratch import materialize
from waferlytics.streaming.runner import Schedule


def ingest_stream(
    archives_df: DataFrame, job: IngestJob, schedule: Schedule
) -> StreamingQuery:
    """Ingest archives as they land, in any order, keeping the latest export of each trace."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        upsert_archives(job, batch_df)

    return schedule.start(archives_df.writeStream.foreachBatch(process_batch))


def upsert_archives(job: IngestJob, archives_df: DataFrame) -> None:
    """Upsert the ticks of every trace that is new or has a newer export in these archives.

    The sensor manifests for the affected hours are also written, so that the lake can be conformed.
    Export IDs are recorded last, so an interrupted micro-batch is reapplied on retry.
    """
    job.ticks.finish_rewrites()
    with job.latest_traces(archives_df) as blocks_df:
        incoming_df = blocks_df.select("file_name", "export_id").distinct()
        trace_hours_df = incoming_df.select(
            trace_hour(col("file_name")).alias("hour_start")
        ).dropna()
        if not (hours := collect_distinct_values(trace_hours_df, "hour_start")):
            return
        runs_in_range_df = hourly_runs(
            job.fab.runs, job.fab.nodes, HourRange(hours[0], hours[-1])
        )
        candidate_runs_df = materialize(
            runs_in_range_df.join(trace_hours_df.distinct(), "hour_start", "left_semi")
        )
        runs_df = join_lookup(candidate_runs_df, incoming_df, ["file_name"])

        exports_df = job.exports.read(hours)
        latest_exports_df = exports_df.groupBy("file_name").agg(
            F.max("export_id").alias("stored_id")
        )
        joined_df = runs_df.join(latest_exports_df, "file_name", "left")
        changed_runs_df = materialize(
            joined_df.filter("stored_id IS NULL OR export_id > stored_id")
        )
        matched_df = traces.match_runs(
            blocks_df, changed_runs_df.drop("export_id"), job.selection
        )
        ticks_df = traces.raw_ticks(repartition_by_hour(matched_df, "stretch"))
        _replace_traces(job.ticks, hours, changed_runs_df, ticks_df)
        manifests_df = sensors.extraction_manifest(candidate_runs_df, job.selection)
        job.manifests.replace(repartition_by_hour(manifests_df), hours)
        job.exports.append(repartition_by_hour(changed_runs_df))


def _replace_traces(
    store: HourlyStore, hours: list[datetime], runs_df: DataFrame, ticks_df: DataFrame
) -> None:
    """Replace the runs' stored ticks, rewriting only the hour partitions that contain stale ones."""
    file_names_df = runs_df.select("file_name")
    stored_hours = list_stored_hours(store.root, hours)
    stale_hours = stored_hours and collect_distinct_values(
        join_lookup(
            store.read(stored_hours), file_names_df, ["file_name"], "left_semi"
        ),
        "hour_start",
    )
    if stale_hours:
        retained_df = join_lookup(
            store.read(stale_hours), file_names_df, ["file_name"], "left_anti"
        )
        store.rewrite(repartition_by_hour(retained_df), stale_hours)
    store.append(ticks_df)
