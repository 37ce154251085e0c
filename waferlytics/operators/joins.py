"""Skew-tolerant joins between a large table and a lookup table of any size."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from waferlytics.functions.values import column, unique_column_name
from waferlytics.sources.scratch import materialize

# A broadcast hash table takes up to four times the lookup's size in every JVM.
BROADCAST_BYTES = 16 << 20
ROWS_PER_SALT = 1_000_000

# Each task of a shuffle join sorts its rows, so add tasks to stay near this many rows per task.
ROWS_PER_JOIN_TASK = 1_000_000


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``df`` (left) to ``lookup`` without sending all rows of a hot key to one task.

    The lookup is materialized and measured first. A small lookup is broadcast to avoid shuffling
    ``df``; a large one is joined with the hot keys salted. ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``.
    """
    lookup, size_bytes = _materialize_with_size(lookup)
    if size_bytes <= BROADCAST_BYTES:
        return df.join(broadcast(lookup), list(keys), how)
    return _salted_join(df, lookup, list(keys), how)


def memoize(
    df: DataFrame,
    input_cols: Sequence[str],
    add_columns: Callable[[DataFrame], DataFrame],
    summary: DataFrame | None = None,
) -> DataFrame:
    """Apply ``add_columns`` for expensive columns that depend only on low-cardinality ``input_cols``.

    The columns are computed once per distinct input, which must not be null, and broadcast. If the
    result is too large to broadcast they are computed per row, so ``df`` is never shuffled.
    Pass a smaller ``summary`` that contains every input in ``df`` to avoid an extra scan of ``df``.
    """
    distinct_inputs = (
        (df if summary is None else summary).select(*input_cols).distinct()
    )
    results, size_bytes = _materialize_with_size(add_columns(distinct_inputs))
    if size_bytes <= BROADCAST_BYTES:
        return df.join(broadcast(results), list(input_cols), "left")
    return add_columns(df)


def _materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and estimate its size in bytes in the same pass."""
    row = struct(*map(column, df.columns))
    observation = Observation()
    total_bytes = zeroifnull(F.sum(_estimate_bytes(row, df.schema)))
    return (
        materialize(df.observe(observation, total_bytes.alias("bytes"))),
        observation.get["bytes"],
    )


def _is_variable_width(kind: DataType) -> bool:
    return isinstance(kind, StringType | BinaryType | ArrayType | StructType)


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate in-memory size: 8 bytes per field or element, plus string and binary lengths."""
    if isinstance(kind, StructType):
        field_sizes = [
            _estimate_bytes(value[f.name], f.dataType)
            for f in kind
            if _is_variable_width(f.dataType)
        ]
        return sum(field_sizes, lit(8 * len(kind)).cast("long"))
    if isinstance(kind, StringType | BinaryType):
        size = octet_length(value)
    elif _is_variable_width(kind.elementType):
        size = aggregate(
            value,
            lit(0).cast("long"),
            lambda acc, x: acc + 8 + _estimate_bytes(x, kind.elementType),
        )
    else:
        size = 8 * array_size(value).cast("long")
    return coalesce(size, lit(0))


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join with hot keys salted, replicating their lookup rows once per salt."""
    key_col, num_salts_col, salt_col = (
        unique_column_name(df, name) for name in ("_key", "_salts", "_salt")
    )
    count_col = unique_column_name(df, "_rows")
    observation = Observation()
    hot_key_counts = (
        df.groupBy(*map(column, keys))
        .agg(count("*").alias(count_col))
        .observe(observation, zeroifnull(F.sum(count_col)).alias("rows"))
        .withColumn(num_salts_col, ceil(col(count_col) / ROWS_PER_SALT).cast("int"))
        .filter(col(num_salts_col) > 1)
    )
    # A struct join key is null-safe, so null keys are salted like any other hot key.
    key_struct = struct(*map(column, keys)).alias(key_col)
    hot_keys, size_bytes = _materialize_with_size(
        hot_key_counts.select(key_struct, num_salts_col)
    )
    num_partitions = math.ceil(observation.get["rows"] / ROWS_PER_JOIN_TASK)
    if not size_bytes:
        return _join_with_min_partitions(df, lookup, keys, how, num_partitions)
    hot_keys = broadcast(hot_keys) if size_bytes <= BROADCAST_BYTES else hot_keys
    num_salts = coalesce(num_salts_col, lit(1))

    def add_salt(side: DataFrame, salt_expr: Column) -> DataFrame:
        joined = side.select("*", key_struct).join(hot_keys, key_col, "left")
        return joined.withColumn(salt_col, salt_expr).drop(key_col, num_salts_col)

    # Salting by input partition also spreads duplicate rows, and is deterministic on task retry.
    left = add_salt(df, spark_partition_id() % num_salts)
    right = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return _join_with_min_partitions(
        left, right, [*keys, salt_col], how, num_partitions
    ).drop(salt_col)


def _join_with_min_partitions(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, min_partitions: int
) -> DataFrame:
    """Join, first repartitioning to ``min_partitions`` if the session has fewer shuffle partitions."""
    if min_partitions > int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        left, right = (
            side.repartition(min_partitions, *map(column, keys))
            for side in (left, right)
        )
    return left.join(right, keys, how)
