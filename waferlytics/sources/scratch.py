"""Intermediate results, kept in the cluster's shared folder so that they survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from waferlytics.sources.files import Location, TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``, which checkpoints are pointed at too.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark_context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark_context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        local_temp_dir = Location(spark, f"file://{tempfile.gettempdir()}")
        checkpoint_dir = str(TemporaryFolder(local_temp_dir, "waferlytics"))
    if not spark_context.getCheckpointDir():
        spark_context.setCheckpointDir(checkpoint_dir)
    return Location(spark, checkpoint_dir)


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create a temporary folder in the shared folder, deleted at application exit at the latest."""
    return TemporaryFolder(get_shared_folder(spark), label)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    # toDF assigns new attribute IDs, so joining the result to its source is not ambiguous.
    return df.toDF(*df.columns).checkpoint()


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and count its rows in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, count("*").alias("rows")))
    return materialized_df, observation.get["rows"]
