"""Streaming jobs for landed ticks."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from waferlytics.operators.ticks import count_sensor_entries, sensor_liveness
from waferlytics.plans.conform import ConformJob
from waferlytics.streaming.runner import Schedule, SnapshotStore


def conform_stream(
    ticks_df: DataFrame, job: ConformJob, schedule: Schedule
) -> StreamingQuery:
    """Run the conform job on each micro-batch. Hours must arrive complete and in ascending order.

    The job skips data it has already written, so replaying a micro-batch is idempotent.
    """

    def conform_batch(batch_df: DataFrame, _: int) -> None:
        job.run(batch_df)

    return schedule.start(ticks_df.writeStream.foreachBatch(conform_batch))


def track_live_sensors(
    ticks_df: DataFrame, store: SnapshotStore, schedule: Schedule
) -> StreamingQuery:
    """Track whether, and in which hours, each chamber's sensors have reported data.

    The state is one row per chamber and sensor name. It doesn't grow with time, so no watermark
    is needed and late ticks are never dropped.
    """
    return store.publish(count_sensor_entries(ticks_df), sensor_liveness, schedule)
