"""DataFrame and column helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    to_json,
    transform,
    xxhash64,
)

from waferlytics.functions.values import column, unique_column_name
from waferlytics.operators.joins import join_lookup
from waferlytics.operators.partitioning import choose_partition_count
from waferlytics.sources.scratch import (
    materialize_and_count,
    materialize,
    create_scratch_folder,
)

_NARROW_ROWS_PER_TASK = (50_000, 5_000_000)


def text_or_empty(name: str) -> Column:
    """Return the named text column with nulls replaced by the empty string."""
    return coalesce(column(name), lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is used inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def materialize_as_parquet(df: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialize_and_count``, but write compressed Parquet so Spark knows the actual size.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates, so after a dozen
    loop iterations Spark would spend its time computing estimates with millions of digits.
    """
    spark = df.sparkSession
    observation = Observation()
    path = str(create_scratch_folder(spark, "table") / "rows")
    df.observe(observation, count("*").alias("rows")).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), observation.get["rows"]


def coalesce_by_row_count(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce to at most the number of partitions needed for about ``row_count`` narrow rows."""
    return df.coalesce(
        choose_partition_count(df.sparkSession, row_count, *_NARROW_ROWS_PER_TASK)
    )


def bounded_sample(
    df: DataFrame, row_count: int, key: Column, sample_size: int
) -> list[Row]:
    """Collect up to ``sample_size`` rows, choosing those with the smallest hashes of ``key``.

    ``row_count`` is the number of rows in ``df``. Rows are filtered before sorting, so the tasks
    send only about twice ``sample_size`` rows in total.
    """
    hash_fraction = pmod(xxhash64(key), lit(1 << 52)) / (1 << 52)
    return (
        df.filter(hash_fraction * row_count < 2 * sample_size)
        .orderBy(hash_fraction)
        .take(sample_size)
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, chosen deterministically. All rows with a null key are kept.

    Only rows with duplicate keys are shuffled.
    """
    counts = df.groupBy(column(key).alias("key")).count()
    duplicate_keys, duplicate_count = materialize_and_count(
        counts.filter("count > 1 AND key IS NOT NULL").select("key").toDF(key)
    )
    if not duplicate_count:
        return df
    rank_col = unique_column_name(df, "place")
    row_hash = xxhash64(to_json(struct(*map(column, df.columns))))
    deduplicated_rows = (
        join_lookup(df, duplicate_keys, [key], "left_semi")
        .withColumn(
            rank_col,
            row_number().over(Window.partitionBy(column(key)).orderBy(row_hash)),
        )
        .filter(column(rank_col) == 1)
        .drop(rank_col)
    )
    unique_rows = join_lookup(df, duplicate_keys, [key], "left_anti")
    return unique_rows.unionByName(deduplicated_rows).select(*map(column, df.columns))


def with_cumulative_offsets(
    df: DataFrame, key: str, order_by: Sequence[Column], size_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of ``size_col`` over preceding rows of each non-null ``key``.

    To support groups of any size, rows are range-partitioned and each partition's running sum is
    offset by the totals of the preceding partitions.
    """
    # The input partition id is the last range key, so even identical rows can be split up.
    partitioned = materialize(
        df.withColumn("_range", spark_partition_id())
        .repartitionByRange(key, *order_by, "_range")
        .sortWithinPartitions(key, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )

    def sum_preceding(window: Window) -> Column:
        return F.sum(size_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(size_col)

    base_offsets = (
        partitioned.groupBy(key, "_range")
        .agg(F.sum(size_col).alias(size_col))
        .select(
            key,
            "_range",
            sum_preceding(Window.partitionBy(key).orderBy("_range")).alias("_base"),
        )
    )
    local_offset = sum_preceding(Window.partitionBy(key, "_range").orderBy("_id"))
    joined = join_lookup(partitioned, base_offsets, [key, "_range"])
    return joined.withColumn(output_col, col("_base") + local_offset).drop(
        "_range", "_id", "_base"
    )
