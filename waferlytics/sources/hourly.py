"""Parquet datasets partitioned by year, month, day and hour."""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from waferlytics.functions.hours import HOUR_PARTITIONS, HourRange, hour_partitions
from waferlytics.functions.values import column
from waferlytics.sources.files import Location, ManagedFolder
from waferlytics.sources.scratch import create_scratch_folder

# Number of hours per backfill batch. This bounds both the data processed at once and the work
# lost if the job is interrupted.
HOURS_PER_BATCH = 24

_HOUR_PARTITION_FORMAT = "year=%Y/month=%m/day=%d/hour=%H"


class NoDataError(LookupError):
    """Raised when a requested hour has no data."""


def get_hour_partition_path(root: Location, hour: datetime) -> Location:
    """Return the path of a dataset's partition for the given hour."""
    return root / hour.strftime(_HOUR_PARTITION_FORMAT)


def list_stored_hours(
    root: Location, candidate_hours: Iterable[datetime] | None = None
) -> list[datetime]:
    """List the hours that have a partition folder, checking only ``candidate_hours`` if given."""
    if candidate_hours is not None:
        return [
            hour
            for hour in candidate_hours
            if get_hour_partition_path(root, hour).exists()
        ]
    folders = root.glob("year=*/month=*/day=*/hour=*")
    return [datetime.strptime(folder, _HOUR_PARTITION_FORMAT) for folder in folders]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


class HourlyStore:
    """A dataset partitioned and written by the hour of the timestamp column named by ``time``."""

    def __init__(
        self, root: Location, schema: StructType | str, time: str = "hour_start"
    ):
        self.root = root
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.time = time

    def read(self, hours: Iterable[datetime] | None = None) -> DataFrame:
        """Read all partitions or only ``hours``, with partition columns as zero-padded strings."""
        partition_fields = [StructField(name, StringType()) for name in HOUR_PARTITIONS]
        schema = StructType([*self.schema, *partition_fields])
        if hours is None:
            folders = [self.root] if self.root.exists() else []
        else:
            folders = [
                get_hour_partition_path(self.root, hour)
                for hour in list_stored_hours(self.root, hours)
            ]
        if not folders:
            return create_empty_df(self.root.spark, schema)
        reader = self.root.spark.read.schema(schema).option("basePath", str(self.root))
        return reader.parquet(*map(str, folders))

    def replace(self, rows: DataFrame, hours: Iterable[datetime]) -> None:
        """Overwrite the partitions for ``hours`` with ``rows``, leaving other partitions unchanged.

        Each task writes one file per hour in its data, so apply ``repartition_by_hour`` first.
        """
        folders = [
            get_hour_partition_path(self.root, hour)
            for hour in list_stored_hours(self.root, hours)
        ]
        existing_files = [(folder, folder.glob("*.parquet")) for folder in folders]
        writer = self._writer(rows).option("partitionOverwriteMode", "dynamic")
        writer.parquet(str(self.root), mode="overwrite")
        # Dynamic partition overwrite skips hours that no longer have rows, so clear them explicitly.
        for folder, files in existing_files:
            if files and (folder / files[0]).exists():
                create_empty_df(self.root.spark, self.schema).write.parquet(
                    str(folder), mode="overwrite"
                )

    def rewrite(self, rows: DataFrame, hours: Sequence[datetime]) -> None:
        """Crash-safe ``replace`` for rows derived from the partitions being overwritten.

        The new version is fully staged before anything is overwritten. A job that uses this method
        must call ``finish_rewrites`` before reading.
        """
        version_dir = ManagedFolder(self.root / "_versions", "version")
        rows.select(*map(column, self.schema.names)).write.parquet(
            str(version_dir / "rows")
        )
        (version_dir / "hours.json").create(
            json.dumps([hour.isoformat() for hour in hours])
        )
        self._install(version_dir)
        version_dir.remove()

    def finish_rewrites(self) -> None:
        """Complete any rewrite that an interrupted job staged but did not fully apply."""
        for hours_file in (self.root / "_versions").glob("*/hours.json"):
            version_dir = (self.root / "_versions" / hours_file).parent
            if not (version_dir / "installed").exists():
                self._install(version_dir)

    def _install(self, version_dir: Location) -> None:
        hours = map(
            datetime.fromisoformat, json.loads((version_dir / "hours.json").read_text())
        )
        staged_df = self.root.spark.read.schema(self.schema).parquet(
            str(version_dir / "rows")
        )
        self.replace(staged_df, hours)
        (version_dir / "installed").create()

    def append(self, rows: DataFrame) -> None:
        """Append rows to their hour partitions. Apply ``repartition_by_hour`` first."""
        self._writer(rows).parquet(str(self.root), mode="append")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        output_df = rows.select(*map(column, self.schema.names)).withColumns(
            hour_partitions(col(self.time))
        )
        return output_df.write.partitionBy(*HOUR_PARTITIONS)


def repartition_by_hour(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Rebalance by ``hour_start`` and ``extra_columns`` into even partitions, splitting skewed hours."""
    return rows.hint("rebalance", "hour_start", *extra_columns)


@contextmanager
def by_hour(
    rows: DataFrame, time: str, worthwhile: bool
) -> Iterator[Callable[[HourRange], DataFrame]]:
    """Yield a function that returns the rows in a given hour range.

    If ``worthwhile`` is true, the rows are first staged in a temporary hour-partitioned dataset,
    so that the input is scanned once instead of once per batch.
    """
    if not worthwhile:
        yield lambda hours: hours.rows_of(rows, time)
        return
    with create_scratch_folder(rows.sparkSession, "hours") as scratch_dir:
        staging_store = HourlyStore(
            scratch_dir / "rows", rows.drop(*HOUR_PARTITIONS).schema, time
        )
        staging_store.append(rows.hint("rebalance", time))
        yield lambda hours: staging_store.read(hours.starts())
