"""Reshaping DataFrames from wide to long format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from waferlytics.functions.values import string_array_literal


def unpivot(table: DataFrame, keep: Sequence[str], **arrays: Column) -> DataFrame:
    """Explode equal-length arrays into one row per position, with one column per array.

    Unlike ``DataFrame.unpivot``, this supports multiple value columns, and its generated code stays
    small for thousands of parameters.
    """
    first_name, *other_names = arrays
    return (
        table.select(*keep, *[array.alias(name) for name, array in arrays.items()])
        .select(
            *keep, *other_names, posexplode(first_name).alias("_position", first_name)
        )
        .selectExpr(
            *keep,
            first_name,
            *[f"get({name}, _position) AS {name}" for name in other_names],
        )
    )


def by_factor_level(table: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Unpivot the factor columns into ``factor`` (the name) and ``factor_level`` (a string)."""
    return unpivot(
        table,
        [name for name in table.columns if name not in factors],
        factor=string_array_literal(factors),
        factor_level=F.array(*[col(factor).cast("string") for factor in factors]),
    )


def with_blank_row(table: DataFrame) -> DataFrame:
    """Append an all-null row, so that unpivoting an empty table still yields a row per column."""
    null_row = table.sparkSession.range(1, numPartitions=1).drop("id")
    return table.unionByName(null_row, allowMissingColumns=True)
