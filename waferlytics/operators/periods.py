"""Equal-frequency binning of wafers into periods along a time axis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from waferlytics.functions.hours import epoch_micros
from waferlytics.functions.values import (
    is_temporal_column,
    to_finite_double,
    coerce_to_timestamp,
)
from waferlytics.operators.quantiles import (
    APPROXIMATE_ACCURACY,
    bin_number,
    element_quantiles,
)


def time_axis(df: DataFrame, col_name: str) -> Column:
    """Convert a column to a numeric axis: timestamps as epoch microseconds, counters as doubles."""
    if is_temporal_column(df, col_name):
        return epoch_micros(coerce_to_timestamp(df, col_name)).cast("double")
    return to_finite_double(df, col_name)


def period_boundary_probabilities(num_periods: int) -> list[float]:
    """Return the quantile probabilities of the boundaries between consecutive periods."""
    if num_periods < 1:
        raise ValueError("there must be at least one period")
    return [k / num_periods for k in range(1, num_periods)]


def quantile_period(df: DataFrame, axis: Column, num_periods: int = 4) -> Column:
    """Return each row's period as a struct of its 0-based ``number`` and edges ``lo`` and ``hi``.

    The edges are exact quantiles of the whole DataFrame. A value on an edge belongs to the lower
    period, so duplicate edges produce empty periods.
    """
    probabilities = [0.0, *period_boundary_probabilities(num_periods), 1.0]
    edges = element_quantiles(df, array(axis), 1, probabilities, df.count())[0] or []
    period_index = bin_number(axis, edges[1:-1])
    edges_array = lit(edges).cast("array<double>")
    return struct(
        period_index.alias("number"),
        get(edges_array, period_index).alias("lo"),
        get(edges_array, period_index + 1).alias("hi"),
    )


def approximate_periods(df: DataFrame, axis: Column, num_periods: int = 4) -> DataFrame:
    """Return one row per period, with edges from a single-pass sketch and the exact wafer count."""
    values = df.select(axis.alias("value")).dropna()
    summary = values.agg(
        count("*").alias("n"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        percentile_approx(
            "value",
            [*period_boundary_probabilities(num_periods), 1.0],
            APPROXIMATE_ACCURACY,
        ).alias("upper_edges"),
    ).first()
    inner_edges = summary.upper_edges[:-1] if summary.n else []
    edges = lit([summary.least, *inner_edges, summary.greatest]).cast("array<double>")
    period_index = bin_number(col("value"), inner_edges)
    counts = array(*[count_if(period_index == index) for index in range(num_periods)])
    return (
        values.agg(count("*").alias("n"), counts.alias("counts"))
        .filter(col("n") > 0)
        .select("n", posexplode("counts").alias("time_cut", "wafers"))
        .select(
            "time_cut",
            "n",
            get(edges, col("time_cut")).alias("lo"),
            get(edges, col("time_cut") + 1).alias("hi"),
            "wafers",
        )
    )
