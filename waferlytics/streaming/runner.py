"""Shared streaming utilities: file sources, checkpointing and triggers, and snapshot publishing."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from waferlytics.sources.files import Location
from waferlytics.sources.hourly import NoDataError
from waferlytics.sources.scratch import materialize


def read_inbox(
    spark: SparkSession, input_dir: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories using an explicit schema.

    Write new files to a staging directory and move it in, so that the stream sees them atomically.
    """
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger settings for a streaming query.

    With an ``interval`` such as ``"5 minutes"`` the query keeps running. Without one it processes
    all available data and stops, and the next run resumes from ``checkpoint``.
    """

    checkpoint: str
    interval: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query with the configured checkpoint location and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


class SnapshotStore:
    """Stores a full snapshot of a small result after each micro-batch; readers get the latest."""

    def __init__(self, root: Location):
        self.root = root

    def publish(
        self,
        state_df: DataFrame,
        finalize: Callable[[DataFrame], DataFrame],
        schedule: Schedule,
    ) -> StreamingQuery:
        """Run a bounded-size streaming aggregation and write ``finalize(state_df)`` per micro-batch."""

        def write_snapshot(full_state_df: DataFrame, batch_id: int) -> None:
            # State is only committed when the batch is fully consumed, so materialize even on replay.
            (self.root / f"batch={batch_id:012d}").write_once(
                finalize(materialize(full_state_df))
            )

        return schedule.start(
            state_df.writeStream.outputMode("complete").foreachBatch(write_snapshot)
        )

    def accumulate(
        self,
        stream_df: DataFrame,
        summarize: Callable[[DataFrame], DataFrame],
        finalize: Callable[[DataFrame], DataFrame],
        schedule: Schedule,
    ) -> StreamingQuery:
        """Write each micro-batch's summary once, then publish ``finalize`` applied to all summaries.

        Use this for unbounded key spaces: each summary contains only the keys in its own batch,
        and Spark keeps no streaming state.
        """
        summaries_dir = self.root / "_summaries"

        def write_snapshot(batch_df: DataFrame, batch_id: int) -> None:
            batch_name = f"batch={batch_id:012d}"
            summary_df = summarize(batch_df)
            (summaries_dir / batch_name).write_once(summary_df)
            summary_paths = [
                str(summaries_dir / name) for name in summaries_dir.glob("batch=*")
            ]
            all_summaries_df = batch_df.sparkSession.read.schema(
                summary_df.schema
            ).parquet(*summary_paths)
            (self.root / batch_name).write_once(finalize(all_summaries_df))

        return schedule.start(stream_df.writeStream.foreachBatch(write_snapshot))

    def latest(self) -> DataFrame:
        """Return the latest fully written snapshot."""
        batch_names = self.root.glob("batch=*")
        if not batch_names:
            raise NoDataError(f"nothing has been published in {self.root}")
        return self.root.spark.read.parquet(str(self.root / batch_names[-1]))
