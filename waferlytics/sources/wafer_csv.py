"""Read and write wide wafer tables as CSV files with a header."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_count
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from waferlytics.sources.files import Location

# Standard CSV quoting. Leading and trailing whitespace is kept because it is significant in lot IDs.
_CSV_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CsvOptions:
    """CSV read options. Each unset option is inferred, at the cost of an extra pass over the data.

    ``schema`` gives the types of all columns. ``multiline`` says whether quoted values contain line
    breaks; multiline files can't be split across tasks.
    """

    schema: StructType | str | None = None
    multiline: bool | None = None


def read_wafer_csv(
    spark: SparkSession,
    path: str,
    id_columns: Collection[str] = (),
    csv: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Read CSV files, treating empty values as null.

    Schema inference leaves ``id_columns`` as strings, so that lots 0815 and 815 stay distinct.
    """
    multiline = (
        _has_unbalanced_quotes(spark, path) if csv.multiline is None else csv.multiline
    )
    options = {**_CSV_DIALECT_OPTIONS, "multiLine": multiline}
    schema = csv.schema
    if schema is None:
        inferred_schema = spark.read.csv(path, inferSchema=True, **options).schema
        schema = StructType(
            [_correct_inferred_type(field, id_columns) for field in inferred_schema]
        )
    return spark.read.csv(path, schema=schema, **options)


def _has_unbalanced_quotes(spark: SparkSession, path: str) -> bool:
    """Return whether any line has an odd number of quotes, which indicates a multiline value."""
    return (
        not spark.read.text(path)
        .filter(regexp_count("value", lit('"')) % 2 == 1)
        .isEmpty()
    )


def _correct_inferred_type(
    field: StructField, id_columns: Collection[str]
) -> StructField:
    if field.name in id_columns:
        return StructField(field.name, StringType())
    if isinstance(field.dataType, TimestampType):
        return StructField(field.name, TimestampNTZType())
    return field


def write_wafer_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of CSV files whose values round-trip through ``read_wafer_csv``."""
    df.write.options(
        **_CSV_DIALECT_OPTIONS,
        emptyValue="",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(path)


def read_wafer_table(
    spark: SparkSession,
    path: str,
    id_columns: Collection[str] = (),
    csv: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Read a path as CSV if it has a CSV extension or contains CSV files, otherwise as Parquet."""
    if path.lower().endswith((".csv", ".csv.gz")) or Location(spark, path).glob(
        "*.csv{,.gz}"
    ):
        return read_wafer_csv(spark, path, id_columns, csv)
    return spark.read.parquet(path)
