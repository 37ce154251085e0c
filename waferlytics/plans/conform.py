"""Hourly conform job: merge landed ticks into the catalog, then write them per equipment type.

Each hour has three durable checkpoints: its catalog changes are committed together with its
routes, its cleaned ticks are published per type, and it is marked finished. Every step is
idempotent and skips data that is already stored, so the job can be restarted at any point.
"""

import logging
from collections.abc import Sequence
from datetime import datetime
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    collect_set,
    count_distinct,
    isnull,
    when,
    zeroifnull,
)

from waferlytics.functions.hours import (
    HourRange,
    floor_hour,
    hour_start,
    has_hour_partitions,
    time_literal,
)
from waferlytics.functions.readings import sorted_union
from waferlytics.operators.catalog import CatalogMerge
from waferlytics.operators.partitioning import collect_distinct_values
from waferlytics.operators.routing import (
    TYPE_HOUR_KEYS,
    distinct_tick_metadata,
    route_and_align,
    with_type_sensors,
)
from waferlytics.operators.sensors import PROCESS_SENSORS
from waferlytics.operators.ticks import to_landed_schema
from waferlytics.plans.ingest import Fab, IngestJob
from waferlytics.plans.recovery import read_recovered_routes
from waferlytics.sources.catalog_store import CatalogStore
from waferlytics.sources.hourly import HOURS_PER_BATCH, NoDataError, by_hour
from waferlytics.sources.lake import DataLake
from waferlytics.sources.scratch import materialize_and_count, materialize
from waferlytics.sources.tables import read_table

log = logging.getLogger(__name__)

_DELIVERY_KEYS = ["batch_hour", "jid"]


def _in_batch_hours(hours: Sequence[datetime]) -> Column:
    return col("batch_hour").isin([time_literal(hour) for hour in hours])


def plan_merge(
    store: CatalogStore,
    ticks: DataFrame,
    manifests: DataFrame,
    labels: DataFrame,
    hours: Sequence[datetime],
) -> CatalogMerge:
    """Build the catalog merge for the given ``batch_hour`` values without committing it."""
    return CatalogMerge(
        store.read, ticks.filter(_in_batch_hours(hours)), manifests, labels, hours
    )


def merge_into_catalog(
    store: CatalogStore,
    ticks: DataFrame,
    manifests: DataFrame,
    labels: DataFrame,
    hours: Sequence[datetime],
) -> None:
    """Merge the given ``batch_hour`` values in one commit, skipping those already merged."""
    if unmerged_hours := sorted(set(hours) - set(store.merged_hours())):
        merge = plan_merge(store, ticks, manifests, labels, unmerged_hours)
        store.commit(
            {table: getattr(merge, table) for table in store.tables}, unmerged_hours
        )


def cleaned_ticks(lake: DataLake, hours: HourRange | None = None) -> DataFrame:
    """Read the cleaned ticks of all types for finished hours, with each hour's sensor list."""
    finished_hours = lake.cleaned.finished_hours()
    selected_hours = finished_hours & set(hours.starts()) if hours else finished_hours
    batch_hours = [
        ts for ts in lake.catalog.merged_hours() if floor_hour(ts) in selected_hours
    ]
    layouts = _load_layouts(lake, batch_hours)
    if (recovered_routes := read_recovered_routes(lake)) is not None:
        # Recovered ticks have different sensors from the other ticks of the same type and hour.
        routes = _read_routes(lake, batch_hours).join(
            layouts.drop("type_sensors"), list(TYPE_HOUR_KEYS)
        )
        all_routes = routes.unionByName(
            recovered_routes.filter(_in_batch_hours(batch_hours))
        )
        layouts = materialize(with_type_sensors(all_routes))
    return lake.cleaned.read(layouts, hours and hours.starts())


def _read_routes(lake: DataLake, hours: Sequence[datetime]) -> DataFrame:
    return lake.catalog.read("routes", hours).filter(_in_batch_hours(hours))


def _load_layouts(lake: DataLake, hours: Sequence[datetime]) -> DataFrame:
    layouts = lake.catalog.read("layouts", hours).filter(_in_batch_hours(hours))
    return materialize(with_type_sensors(layouts))


class ConformJob:
    """Conforms landed ticks into a data lake using extractor manifests and user-defined labels."""

    def __init__(self, lake: DataLake, manifests: DataFrame, labels: DataFrame):
        self.lake = lake
        self.manifests = manifests
        self.labels = labels

    @classmethod
    def read(cls, lake: DataLake, data_dir: str) -> "ConformJob":
        """Create a job from the manifest and label Parquet tables in ``data_dir``."""
        table_names = ("sensor_manifests", "catalog_labels")
        return cls(
            lake, *[read_table(lake.root.spark, data_dir, name) for name in table_names]
        )

    def run_hour(self, ticks: DataFrame, hour: datetime) -> None:
        """Conform one extraction hour, raising ``NoDataError`` if it has no ticks."""
        if not self.run(ticks, HourRange.of(hour)):
            raise NoDataError(f"no ticks were delivered for {hour:%Y-%m-%d %H}:00")

    def run(
        self,
        ticks: DataFrame,
        hours: HourRange | None = None,
        hours_per_batch: int = HOURS_PER_BATCH,
    ) -> list[datetime]:
        """Conform the unfinished hours in ``hours`` (default: all hours) in ascending order.

        Returns the clock hours that have ticks. Empty hours are logged and left unfinished, so a
        later job run can process them if their ticks arrive. Process runs that arrive after their
        hour was conformed are recorded in the lake's ``late_runs``.

        Input partitioned by hour is pruned to the requested hours. Other input is scanned once to
        list its runs and, unless a single batch covers all of it, a second time for staging.
        """
        if hours:
            ticks = hours.rows_of(ticks, "batch_hour")
        deliveries = materialize(ticks.select(*_DELIVERY_KEYS).distinct())
        batch_hours = collect_distinct_values(deliveries, "batch_hour")
        self._refuse_split_hours(batch_hours)
        self._report_late_runs(deliveries, batch_hours)
        delivered_hours = sorted({floor_hour(ts) for ts in batch_hours})
        for hour in sorted(
            set(_resolve_hours(delivered_hours, hours)) - set(delivered_hours)
        ):
            log.warning("No ticks were delivered for %s", hour)

        if pending_hours := sorted(
            set(delivered_hours) - self.lake.cleaned.finished_hours()
        ):
            is_single_batch = (
                not hours
                and pending_hours == delivered_hours
                and len(pending_hours) <= hours_per_batch
            )
            pending_ticks = HourRange(pending_hours[0], pending_hours[-1]).rows_of(
                ticks, "batch_hour"
            )
            with by_hour(
                pending_ticks,
                "batch_hour",
                not (is_single_batch or has_hour_partitions(ticks)),
            ) as read_ticks:
                for batch in batched(pending_hours, hours_per_batch):
                    hours_in_batch = [
                        ts for ts in batch_hours if floor_hour(ts) in batch
                    ]
                    self._conform(
                        read_ticks(HourRange(batch[0], batch[-1])), hours_in_batch
                    )
                    self.lake.cleaned.mark_finished(batch)
                    log.info("Conformed %s to %s", batch[0], batch[-1])
        return delivered_hours

    def report(self, ticks: DataFrame, hours: HourRange | None = None) -> DataFrame:
        """Report each hour's status and reconcile the ticks read with those written to the lake."""

        def aggregate_by_hour(
            df: DataFrame, time_col: str, *agg_exprs: Column
        ) -> DataFrame:
            df = df.filter(hours.holds(col(time_col))) if hours else df
            return df.groupBy(hour_start(col(time_col)).alias("hour_start")).agg(
                *agg_exprs
            )

        read_counts = materialize(
            aggregate_by_hour(ticks, "batch_hour", F.count("*").alias("ticks_read"))
        )
        written_counts = aggregate_by_hour(
            cleaned_ticks(self.lake, hours),
            "batch_hour",
            F.count("*").alias("ticks_written"),
            count_distinct("type_name").alias("types_written"),
        )
        operation_log = self.lake.catalog.read("operation_log")
        logged_counts = aggregate_by_hour(
            operation_log, "created_at", F.count("*").alias("runs_logged")
        )

        finished_hours = self.lake.cleaned.finished_hours()
        report_hours = _resolve_hours(
            collect_distinct_values(read_counts, "hour_start"), hours
        )
        summary = ticks.sparkSession.createDataFrame(
            [(hour, hour in finished_hours) for hour in report_hours],
            "hour_start timestamp_ntz, finished boolean",
        )
        status = (
            when(col("finished"), "done")
            .when(isnull("ticks_read"), "no_data")
            .otherwise("pending")
        )
        for counts in (read_counts, written_counts, logged_counts):
            summary = summary.join(counts, "hour_start", "left")
        metric_cols = ["ticks_read", "ticks_written", "types_written", "runs_logged"]
        return summary.select(
            "hour_start", status.alias("status"), *metric_cols
        ).fillna(0, metric_cols)

    def _conform(self, ticks: DataFrame, hours: Sequence[datetime]) -> None:
        ticks = ticks.filter(_in_batch_hours(hours))
        tick_metadata = materialize(distinct_tick_metadata(ticks))
        merge_into_catalog(
            self.lake.catalog, tick_metadata, self.manifests, self.labels, hours
        )
        # Route from the committed catalog so that a retry gives the same result as the first attempt.
        layouts = _load_layouts(self.lake, hours)
        aligned = route_and_align(
            ticks, tick_metadata, _read_routes(self.lake, hours), layouts
        )
        self.lake.cleaned.add(aligned, layouts)

    def _report_late_runs(
        self, deliveries: DataFrame, batch_hours: Sequence[datetime]
    ) -> None:
        """Record each late-arriving run once, since cleaned hours are never rewritten."""
        if not (
            merged_hours := sorted(
                self.lake.catalog.merged_hours().intersection(batch_hours)
            )
        ):
            return
        known_deliveries = self.lake.catalog.read("deliveries", merged_hours)
        path = str(self.lake.late_runs)
        late_runs, count = materialize_and_count(
            deliveries.filter(_in_batch_hours(merged_hours)).subtract(known_deliveries)
        )
        if count:
            log.warning(
                "%d runs came after their hour was conformed; see %s", count, path
            )
            if self.lake.late_runs.exists():
                late_runs = late_runs.subtract(
                    late_runs.sparkSession.read.schema(late_runs.schema).parquet(path)
                )
            if not late_runs.isEmpty():
                late_runs.hint("rebalance").write.parquet(path, mode="append")

    def _refuse_split_hours(self, batch_hours: Sequence[datetime]) -> None:
        """Reject a new delivery in an already merged clock hour, as it would otherwise be lost."""
        merged_hours = self.lake.catalog.merged_hours()
        closed_hours = {floor_hour(ts) for ts in merged_hours}
        if late_hours := [
            ts
            for ts in batch_hours
            if ts not in merged_hours and floor_hour(ts) in closed_hours
        ]:
            raise ValueError(
                f"the clock hour of delivery {late_hours[0]} has been conformed without it"
            )


def _resolve_hours(
    delivered_hours: Sequence[datetime], hours: HourRange | None
) -> list[datetime]:
    """Return the requested hours, defaulting to every hour from the first to the last delivery."""
    if hours:
        return hours.starts()
    return (
        HourRange(delivered_hours[0], delivered_hours[-1]).starts()
        if delivered_hours
        else []
    )


def ingest_and_conform(
    fab: Fab,
    archives: DataFrame,
    labels: DataFrame,
    lake: DataLake,
    hours: HourRange | None = None,
) -> list[datetime]:
    """Ingest the process traces, conform the stored ticks and return the hours that have ticks."""
    IngestJob(fab, lake, PROCESS_SENSORS).run(archives, hours)
    return conform_ingested(lake, labels, hours)


def conform_ingested(
    lake: DataLake, labels: DataFrame, hours: HourRange | None = None
) -> list[datetime]:
    """Conform the lake's raw process ticks using its manifests, however they were ingested."""
    hour_starts = hours and hours.starts()
    sensor_lists = lake.manifests(PROCESS_SENSORS.name).read(hour_starts)
    manifests = sensor_lists.withColumnsRenamed(
        {"tool_chamber": "chamber_id", "hour_start": "batch_hour"}
    )
    ticks = to_landed_schema(lake.raw_ticks(PROCESS_SENSORS.name).read(hour_starts))
    return ConformJob(lake, manifests, labels).run(ticks, hours)


def reconcile_chamber_hours(lake: DataLake) -> DataFrame:
    """Report the sensor list and raw and cleaned counts per chamber-hour with raw process ticks."""
    keys = ["hour_start", "tool_chamber"]
    raw_counts = (
        lake.raw_ticks(PROCESS_SENSORS.name).read().groupBy(*keys, "jid").count()
    )
    # Cleaned ticks store only the components of the chamber name, so join on the run ID instead.
    cleaned_counts = (
        cleaned_ticks(lake)
        .groupBy(col("batch_hour").alias("hour_start"), "jid")
        .agg(
            F.count("*").alias("ticks"),
            F.sum(array_size(array_compact("readings"))).alias("values"),
            collect_set("type_name").alias("types"),
        )
    )
    totals = (
        raw_counts.join(cleaned_counts, ["hour_start", "jid"], "left")
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("raw_ticks"),
            zeroifnull(F.sum("ticks")).alias("cleaned_ticks"),
            zeroifnull(F.sum("values")).alias("cleaned_readings"),
            sorted_union("types").alias("type_names"),
        )
    )
    sensor_lists = (
        lake.manifests(PROCESS_SENSORS.name).read().select(*keys, "sensor_list")
    )
    return sensor_lists.join(totals, keys, "right")
