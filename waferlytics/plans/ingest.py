"""Hourly ingestion of downloaded trace archives into raw ticks partitioned by hour."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, localtimestamp

from waferlytics.functions.hours import HourRange
from waferlytics.functions.names import get_trace_name_range
from waferlytics.operators import sensors, traces
from waferlytics.operators.equipment import hourly_runs
from waferlytics.operators.partitioning import collect_distinct_values, spread
from waferlytics.operators.sensors import PROCESS_SENSORS, SensorSet
from waferlytics.session import run_concurrently
from waferlytics.sources.archives import corrupt_archives, read_trace_blocks
from waferlytics.sources.files import Location
from waferlytics.sources.hourly import HOURS_PER_BATCH, by_hour, repartition_by_hour
from waferlytics.sources.lake import DataLake
from waferlytics.sources.scratch import materialize
from waferlytics.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Fab:
    """Fab metadata: the equipment hierarchy, chamber sensor responses and process runs."""

    nodes: DataFrame
    responses: DataFrame
    runs: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, runs: DataFrame | None = None
    ) -> "Fab":
        """Read the Parquet tables in ``data_dir``; ``runs`` optionally overrides the runs table."""
        return cls(
            read_table(spark, data_dir, "equipment_nodes"),
            read_table(spark, data_dir, "sensor_responses"),
            read_table(spark, data_dir, "process_runs") if runs is None else runs,
        )


def report_malformed_responses(responses: DataFrame, location: Location) -> DataFrame:
    """Write and return the chamber nodes with malformed sensor responses, and log their count."""
    location.write_once(sensors.unreadable_answers(responses))
    nodes = location.spark.read.parquet(str(location))
    if count := nodes.count():
        log.warning(
            "%d sensor answers are unreadable; their nodes are listed in %s",
            count,
            location,
        )
    return nodes


def get_or_create_sensor_catalog(fab: Fab, lake: DataLake) -> DataFrame:
    """Return the lake's sensor catalog, creating it if missing. It is never updated afterwards."""
    if not lake.sensor_catalog.exists():
        report_malformed_responses(fab.responses, lake.unreadable_answers)
        lake.sensor_catalog.write_once(sensors.sensor_catalog(fab.nodes, fab.responses))
    return lake.root.spark.read.parquet(str(lake.sensor_catalog))


class IngestJob:
    """Ingests the archives of one sensor set into its raw ticks table in the lake."""

    def __init__(
        self, fab: Fab, lake: DataLake, sensor_set: SensorSet = PROCESS_SENSORS
    ):
        self.fab = fab
        self.sensor_set = sensor_set
        self.ticks = lake.raw_ticks(sensor_set.name)
        self.manifests = lake.manifests(sensor_set.name)
        self.exports = lake.exports(sensor_set.name)
        self.index = lake.archive_index(sensor_set.name)
        self.skipped = lake.skipped_archives(sensor_set.name)
        catalog = get_or_create_sensor_catalog(fab, lake)
        self.selection = sensors.selected_sensors(catalog, sensor_set)

    def run(
        self,
        archives: DataFrame,
        hours: HourRange | None = None,
        hours_per_batch: int = HOURS_PER_BATCH,
    ) -> list[datetime]:
        """Ingest the given hours, or every hour that has a run, and return their start times.

        Only the partitions for those hours are overwritten. Unless a full load fits in a single
        batch, new archives are indexed first so that each batch reads only the archives it needs.
        """
        runs = materialize(hourly_runs(self.fab.runs, self.fab.nodes, hours))
        hour_starts = (
            hours.starts() if hours else collect_distinct_values(runs, "hour_start")
        )
        if not hours and len(hour_starts) <= hours_per_batch:
            self._store(archives, runs, hour_starts, None)
            return hour_starts

        set_archives = archives.filter(col("sensor_set") == self.sensor_set.name)
        if (corrupt_df := self.index.extend(set_archives)) is not None:
            self._report(corrupt_df)
        batches = list(batched(hour_starts, hours_per_batch))
        with by_hour(runs, "hour_start", worthwhile=len(batches) > 1) as get_runs:
            for batch in batches:
                span = HourRange(batch[0], batch[-1])
                self._store(
                    self.index.of_hours(set_archives, batch),
                    get_runs(span),
                    batch,
                    span,
                )
        return hour_starts

    def _store(
        self,
        archives: DataFrame,
        runs: DataFrame,
        hour_starts: Sequence[datetime],
        hours: HourRange | None,
    ) -> None:
        with self.latest_traces(archives, hours) as blocks:
            matched = traces.match_runs(blocks, runs, self.selection)
            manifests = sensors.extraction_manifest(runs, self.selection)
            outputs = {
                self.ticks: traces.raw_ticks(repartition_by_hour(matched, "stretch")),
                self.exports: repartition_by_hour(traces.matched_exports(blocks, runs)),
                self.manifests: repartition_by_hour(manifests),
            }
            run_concurrently(
                runs.sparkSession,
                lambda store: store.replace(outputs[store], hour_starts),
                outputs,
            )

    @contextmanager
    def latest_traces(
        self, archives: DataFrame, hours: HourRange | None = None
    ) -> Iterator[DataFrame]:
        """Extract the archives once, report corrupt ones, and yield the latest trace blocks.

        Trace names are prefixed with the run's start time, so archives with no trace in ``hours``
        are skipped without being extracted.
        """
        set_archives = archives.filter(col("sensor_set") == self.sensor_set.name)
        blocks = read_trace_blocks(
            spread(set_archives), hours and get_trace_name_range(hours)
        ).persist()
        try:
            self._report(corrupt_archives(blocks))
            yield traces.keep_latest_copies(blocks)
        finally:
            blocks.unpersist()

    def _report(self, corrupt_df: DataFrame) -> None:
        skipped_df = corrupt_df.withColumn("reported_at", localtimestamp())
        skipped_df.hint("rebalance").write.parquet(str(self.skipped), mode="append")
        log.info("Damaged archives, if any, are listed in %s", self.skipped)
