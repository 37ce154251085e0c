"""Reader for the CSV run lists exported by the equipment service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from waferlytics.functions.names import clean_run_header
from waferlytics.operators.columns import clean_columns
from waferlytics.sources.tables import SCHEMAS


def read_run_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with headers such as ``Carrier ID`` into the ``process_runs`` schema.

    Missing columns, and values that can't be cast to their column's type, are null.
    """
    export_df = clean_columns(
        spark.read.csv(path, header=True, escape='"'), clean_run_header
    )
    runs_df = export_df.withColumnRenamed("tool/chamber", "tool_chamber")
    return runs_df.select(
        *[
            (col(field.name) if field.name in runs_df.columns else lit(None))
            .try_cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(SCHEMAS["process_runs"])
        ]
    )
