"""Index of archives by trace hour, so that each hour reads only the archives it needs."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    explode,
    floor,
    transform,
)
from pyspark.sql.types import StructType

from waferlytics.functions.names import trace_hour
from waferlytics.operators.joins import join_lookup
from waferlytics.sources.archives import corrupt_archives, list_members_unverified
from waferlytics.sources.files import Location
from waferlytics.sources.hourly import HourlyStore, repartition_by_hour, create_empty_df
from waferlytics.sources.scratch import materialize_and_count, materialize

# Approximate limit on the number of export ID range predicates pushed down to the scan.
MAX_ID_RANGES = 32

_SEEN_SCHEMA = "export_id bigint, archive_path string, landed_at timestamp_ntz"


class ArchiveIndex:
    """Stores export IDs by hour in ``hours/`` and tracks indexed archives in ``seen/``."""

    def __init__(self, root: Location):
        self._seen = root / "seen"
        self._hours = HourlyStore(
            root / "hours", "hour_start timestamp_ntz, export_id bigint"
        )

    def extend(self, archives: DataFrame) -> DataFrame | None:
        """Index new archives without reading the contents of those already indexed.

        Returns the new archives that can't be opened, or None if there are no new archives.
        ``seen/`` is written last, so an interrupted run's archives are safely reindexed on retry.
        """
        spark = archives.sparkSession
        schema = StructType.fromDDL(_SEEN_SCHEMA)
        seen = create_empty_df(spark, schema)
        if self._seen.exists():
            seen = spark.read.schema(schema).parquet(str(self._seen))
        new_archives, count = materialize_and_count(
            archives.select(*schema.names).join(seen, schema.names, "left_anti")
        )
        if not count:
            return None
        inventory = materialize(
            list_members_unverified(_filter_by_export_ids(archives, new_archives))
        )
        hours = array_compact(array_distinct(transform("members", trace_hour)))
        entries = inventory.select("export_id", explode(hours).alias("hour_start"))
        self._hours.append(repartition_by_hour(entries))
        new_archives.hint("rebalance").write.parquet(str(self._seen), mode="append")
        return corrupt_archives(inventory)

    def of_hours(self, archives: DataFrame, hours: Sequence[datetime]) -> DataFrame:
        """Return the indexed archives that contain a trace for any of the given hours."""
        return _filter_by_export_ids(archives, self._hours.read(hours))


def _filter_by_export_ids(archives: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Semi join on ``export_id``, pushing down range filters to prune files and row groups."""
    ids = materialize(lookup_df.select("export_id").distinct())
    min_id, max_id = ids.agg(F.min("export_id"), F.max("export_id")).first()
    if min_id is None:
        return archives.limit(0)
    bucket = floor(col("export_id") / ((max_id - min_id) // MAX_ID_RANGES + 1))
    bounds = ids.groupBy(bucket).agg(F.min("export_id"), F.max("export_id")).collect()
    in_ranges = reduce(
        or_, (col("export_id").between(lower, upper) for _, lower, upper in bounds)
    )
    return join_lookup(archives.filter(in_ranges), ids, ["export_id"], "left_semi")
