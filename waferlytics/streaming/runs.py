"""Streaming aggregation of run records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size
from pyspark.sql.streaming import StreamingQuery

from waferlytics.functions.readings import sorted_union
from waferlytics.operators.equipment import hourly_runs, runs_per_chamber_hour
from waferlytics.operators.partitioning import collect_distinct_values
from waferlytics.sources.files import Location
from waferlytics.sources.hourly import HourlyStore, repartition_by_hour
from waferlytics.sources.scratch import materialize
from waferlytics.streaming.runner import Schedule

_RUN_LISTS_SCHEMA = """
    hour_start timestamp_ntz, tool_chamber string, runs bigint, jids array<string>,
    last_end timestamp_ntz"""


def get_run_list_store(root: Location) -> HourlyStore:
    """Return the store of run lists per hour and chamber."""
    return HourlyStore(root, _RUN_LISTS_SCHEMA)


def track_hourly_runs(
    runs_df: DataFrame, nodes_df: DataFrame, store: HourlyStore, schedule: Schedule
) -> StreamingQuery:
    """Upsert runs of known chambers into the run list store (see ``get_run_list_store``).

    Records may be duplicated or arrive arbitrarily late, so streaming state could never be evicted.
    The stored table serves as the state instead: each micro-batch is merged into only the affected
    hourly partitions, using a set union so that replays are idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        store.finish_rewrites()
        updates_df = materialize(runs_per_chamber_hour(hourly_runs(batch_df, nodes_df)))
        affected_hours = collect_distinct_values(updates_df, "hour_start")
        merged_df = (
            updates_df.unionByName(
                store.read(affected_hours).select(*updates_df.columns)
            )
            .groupBy("hour_start", "tool_chamber")
            .agg(
                sorted_union("jids").alias("jids"), F.max("last_end").alias("last_end")
            )
            .withColumn("runs", array_size("jids").cast("long"))
        )
        store.rewrite(repartition_by_hour(merged_df), affected_hours)

    return schedule.start(runs_df.writeStream.foreachBatch(upsert_batch))
