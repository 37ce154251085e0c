"""Group-wise centering of measurement arrays to remove lot, chamber or period effects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    posexplode_outer,
    sort_array,
    struct,
    zip_with,
)

from waferlytics.operators.joins import join_lookup
from waferlytics.operators.quantiles import group_quantiles


def center(
    table: DataFrame, by: Sequence[str], statistic: str = "mean", into: str = "values"
) -> DataFrame:
    """Subtract the element-wise group statistic from the ``values`` array.

    ``statistic`` is ``median`` or the name of a Spark aggregate such as ``mean`` or ``min``.
    Rows with a null group key are dropped.
    """
    centered = zip_with(
        "values", "centers", lambda value, group_center: value - group_center
    )
    return with_centers(table, by, statistic).withColumn(into, centered).drop("centers")


def with_centers(
    table: DataFrame, by: Sequence[str], statistic: str = "mean"
) -> DataFrame:
    """Add ``centers``, the array of group statistics that ``center`` subtracts.

    Uses an aggregate and a join, because a window would process a whole group in one task.
    """
    element_keys = [*by, "position"]
    # With an inner explode, Spark would recompute the arrays to check that they are non-empty.
    elements = posexplode_outer("values").alias("position", "value")
    exploded = table.select(*by, elements).dropna(subset=element_keys)
    if statistic == "median":
        medians = group_quantiles(exploded, element_keys, [0.5], table.count())
        centers = medians.withColumn("center", col("quantiles")[0])
    else:
        centers = exploded.groupBy(*element_keys).agg(
            call_function(statistic, "value").alias("center")
        )
    sorted_centers = sort_array(collect_list(struct("position", "center")))
    return join_lookup(
        table, centers.groupBy(*by).agg(sorted_centers["center"].alias("centers")), by
    )
