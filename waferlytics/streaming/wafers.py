"""Streaming jobs for wafer measurements."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from waferlytics.models.yield_model import YieldModel
from waferlytics.operators.levels import fit_cells, aggregate_lot_cells, unpivot_levels
from waferlytics.plans.scoring import ParameterStudy, WaferColumnRoles
from waferlytics.plans.yield_prediction import (
    DEFAULT_MODEL_NAME,
    YieldRoles,
    predict_new_wafers,
)
from waferlytics.streaming.runner import Schedule, SnapshotStore


def track_three_level_fits(
    wafers_df: DataFrame,
    store: SnapshotStore,
    schedule: Schedule,
    roles: WaferColumnRoles = WaferColumnRoles(),
) -> StreamingQuery:
    """Incrementally update the wafer, lot and within-lot fits for each parameter.

    Each micro-batch writes moments only for the lots it contains. Late wafers are merged into their
    lots, so the fits always match a batch computation over all data received so far.
    """
    group_keys = ["parameter"]
    return store.accumulate(
        wafers_df,
        lambda batch_df: aggregate_lot_cells(
            ParameterStudy(batch_df, roles).wafers("lot").long(), group_keys
        ),
        lambda cells_df: unpivot_levels(fit_cells(cells_df, group_keys), *group_keys),
        schedule,
    )


def predict_stream(
    wafers_df: DataFrame,
    model: YieldModel,
    output_path: str,
    schedule: Schedule,
    model_name: str = DEFAULT_MODEL_NAME,
    roles: YieldRoles = YieldRoles(),
) -> StreamingQuery:
    """Append each incoming wafer's prediction, exactly once, to the Parquet table at ``output_path``."""
    predictions_df = predict_new_wafers(model, wafers_df, model_name, roles)
    return schedule.start(
        predictions_df.writeStream.format("parquet").option("path", output_path)
    )
