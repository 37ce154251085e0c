"""Data profiling for incoming wide tick files: which sensors they contain, and their fill rates."""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, posexplode_outer, zeroifnull

from waferlytics.functions.names import clean_sensor_name
from waferlytics.functions.values import finite
from waferlytics.sources.files import Location
from waferlytics.sources.wide_ticks import read_wide_ticks


def profile_tick_files(
    root: Location,
    hours: Iterable[datetime],
    attributes: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return each hour's tick count and the count, min and max of each sensor's finite readings.

    Covers every sensor in any of the hour's files. Columns whose headers normalize to the same
    name are treated as one sensor.
    """
    reading = finite(col("entry.reading"))
    column_stats = (
        read_wide_ticks(root, hours, attributes)
        .select("batch_hour", posexplode_outer("readings").alias("place", "entry"))
        .groupBy("batch_hour", "entry.sensor")
        .agg(
            count_if(zeroifnull("place") == 0).alias("first_entries"),
            count(reading).alias("filled"),
            F.min(reading).alias("least"),
            F.max(reading).alias("greatest"),
        )
    )
    return (
        column_stats.withColumn(
            "ticks", F.sum("first_entries").over(Window.partitionBy("batch_hour"))
        )
        .dropna(subset="sensor")
        .groupBy(
            "batch_hour", clean_sensor_name(col("sensor")).alias("sensor"), "ticks"
        )
        .agg(
            F.sum("filled").alias("filled"),
            F.min("least").alias("min_reading"),
            F.max("greatest").alias("max_reading"),
        )
    )
