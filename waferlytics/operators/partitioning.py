"""Partitioning helpers for small inputs, skewed keys, large ordered groups and bounded collects."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from waferlytics.operators.joins import join_lookup
from waferlytics.sources.scratch import materialize

METADATA_ROWS = 200_000

# The row count above which a key is hot, and the maximum number of hot keys inlined in a plan.
HOT_KEY_ROW_THRESHOLD = 1_000
MAX_LISTED_HOT_KEYS = 1_000

# (min, max) rows per task. A task holds its groups in memory, so exceeding the max adds tasks.
EXPANDED_ROWS_PER_TASK = (80_000, 3_000_000)
SORTED_ROWS_PER_TASK = (80_000, 1_000_000)


def choose_partition_count(
    spark: SparkSession, rows: int, fewest: int, most: int
) -> int:
    """Choose at least two partitions, aiming to use all cores with ``fewest`` to ``most`` rows each."""
    cores = spark.sparkContext.defaultParallelism
    return max(2, min(cores, math.ceil(rows / fewest)), math.ceil(rows / most))


def spread(scan: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer splits than cores, ahead of expensive per-row work.

    A large input already has enough splits and is returned unchanged.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if scan.rdd.getNumPartitions() < cores else scan


def aggregate_by_key(
    rows: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    expansion_factor: int,
    aggregate_non_hot: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply an aggregation whose grouping columns include ``key``, handling skewed keys.

    ``aggregate`` expands each input row into ``expansion_factor`` rows before grouping.
    With few rows per key, map-side aggregation saves nothing, and shuffling the rows before
    they are expanded is far cheaper. That would send a hot key to one task, so the keys are
    counted first and the hot ones are aggregated before their shuffle instead. Either way
    the result is partitioned by the key. If given, ``aggregate_non_hot`` replaces ``aggregate``
    for the keys that aren't hot, so it can safely use a window over the key.
    """
    aggregate_non_hot = aggregate_non_hot or aggregate
    key_hash = xxhash64(key)
    # The rollup adds the total row count under a null digest.
    key_counts = rows.select(key_hash.alias("digest")).rollup("digest").count()
    top_counts = key_counts.filter(
        f"digest IS NULL OR count > {HOT_KEY_ROW_THRESHOLD}"
    ).orderBy(desc("count"))
    count_by_hash = dict(top_counts.take(MAX_LISTED_HOT_KEYS + 2))
    # An explicit partition count stops AQE from coalescing partitions that are small before expansion.
    expanded_row_count = count_by_hash.pop(None, 0) * expansion_factor
    num_partitions = choose_partition_count(
        rows.sparkSession, expanded_row_count, *EXPANDED_ROWS_PER_TASK
    )
    hot_hashes = list(count_by_hash)
    if not hot_hashes:
        return aggregate_non_hot(rows.repartition(num_partitions, key))
    if len(hot_hashes) > MAX_LISTED_HOT_KEYS:
        return aggregate(rows).repartition(num_partitions, key)
    non_hot_df = aggregate_non_hot(
        rows.filter(~key_hash.isin(hot_hashes)).repartition(num_partitions, key)
    )
    return non_hot_df.unionByName(
        aggregate(rows.filter(key_hash.isin(hot_hashes))).repartition(
            num_partitions, key
        )
    )


def collect_metadata(df: DataFrame, description: str) -> list[Row]:
    """Collect rows needed to build a plan, such as column names; raise above ``METADATA_ROWS``."""
    rows = df.take(METADATA_ROWS + 1)
    if len(rows) > METADATA_ROWS:
        raise ValueError(f"more than {METADATA_ROWS} {description}; divide the job")
    return rows


def collect_distinct_values(df: DataFrame, name: str) -> list:
    """Collect the sorted distinct values of a low-cardinality column, such as a batch's hours."""
    rows = collect_metadata(df.select(name).distinct(), f"values of {name}")
    return sorted(row[0] for row in rows)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row per key. Spark applies the limit in each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
    )


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    name: str,
    max_rows: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group of non-null ``keys``, for groups of any size.

    A ``row_number`` window would sort a whole group in one task. Instead, the rows are range
    partitioned, and each partition is offset by the group's row count in earlier partitions. If
    given, ``max_rows`` determines the partition count instead of the session's shuffle partitions.
    """
    partition_args = (
        [choose_partition_count(rows.sparkSession, max_rows, *SORTED_ROWS_PER_TASK)]
        if max_rows
        else []
    )
    # The input partition ID is the last range key, so that ties can be split across partitions.
    range_partitioned = materialize(
        rows.withColumn("_range", spark_partition_id())
        .repartitionByRange(*partition_args, *keys, *order, "_range")
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum("rows").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = (
        range_partitioned.groupBy(*keys, "_range")
        .agg(count("*").alias("rows"), F.max("_id").alias("last_id"))
        .select(*keys, "_range", (cumulative_count - col("last_id")).alias("_offset"))
    )
    with_offsets = join_lookup(range_partitioned, offsets, [*keys, "_range"])
    return with_offsets.withColumn(name, col("_id") + col("_offset")).drop(
        "_range", "_id", "_offset"
    )
