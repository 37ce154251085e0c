"""Helpers for renaming and dropping the columns of wide tables."""

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import transform

from waferlytics.functions.values import column, string_array_literal

type NameRule = Callable[[Column], Column]


def clean_column_names(
    spark: SparkSession, raw_names: Sequence[str], rule: NameRule
) -> dict[str, str]:
    """Map raw names to clean names, running the ``functions.names`` rule in Spark to reuse it."""
    clean_names = (
        spark.range(1)
        .select(transform(string_array_literal(raw_names), rule))
        .first()[0]
    )
    return dict(zip(raw_names, clean_names))


def clean_columns(df: DataFrame, rule: NameRule) -> DataFrame:
    """Rename all columns using ``rule``. Raise ``ValueError`` if the new names collide."""
    renames = clean_column_names(df.sparkSession, df.columns, rule)
    name_counts = Counter(renames[name] for name in df.columns)
    if collisions := [name for name in df.columns if name_counts[renames[name]] > 1]:
        raise ValueError(f"these columns would share a name: {collisions}")
    return df.toDF(*renames.values())


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop all-null columns, detecting them in a single pass."""
    counts = df.select(*[F.count(column(name)) for name in df.columns]).first()
    return df.select(
        *[column(name) for name, count in zip(df.columns, counts) if count]
    )
