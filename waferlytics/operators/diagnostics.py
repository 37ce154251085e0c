"""Data for the diagnostic charts of a score: ANOVA, box plots, trends and regression lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    try_divide,
    var_pop,
    when,
)

from waferlytics.functions.statistics import (
    EDGE_TOLERANCE,
    f_test_pvalue,
    iqr_bounds,
    has_variance,
)
from waferlytics.functions.values import string_array_literal
from waferlytics.operators.joins import join_lookup
from waferlytics.operators.levels import LEVELS
from waferlytics.operators.partitioning import with_row_number
from waferlytics.operators.reshaping import unpivot

WHISKER_IQR_MULTIPLIER = 1.5
LINE_POINTS = 50


def anova_oneway(df: DataFrame, keys: Sequence[str], factor_col: str) -> DataFrame:
    """Run a one-way ANOVA of ``value`` across the levels of ``factor_col``, per group of ``keys``.

    Returns the value count ``n``, the level count ``k``, ``f_stat`` and ``pval``. The last two are
    null if the test is undefined. If levels differ but each is constant, F is null and p is 0.
    """
    value = when(col(factor_col).isNotNull(), col("value"))
    level_stats = df.groupBy(*keys, factor_col).agg(
        count(value).alias("size"),
        avg(value).alias("mean"),
        var_pop(value).alias("variance"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
    )
    size = col("size")
    mean = col("mean")
    window = Window.partitionBy(*keys)
    grand_mean = try_divide(F.sum(size * mean).over(window), F.sum(size).over(window))
    sums = (
        level_stats.withColumn("overall", grand_mean)
        .groupBy(*keys)
        .agg(
            F.sum(size).alias("n"),
            count(mean).alias("k"),
            F.sum(size * (mean - col("overall")) ** 2).alias("between"),
            F.sum(size * col("variance")).alias("within"),
            F.sum(size * mean**2).alias("magnitude"),
            (F.min("least") < F.max("greatest")).alias("values_differ"),
        )
    )
    n, k, ss_between, ss_within = (
        col(name) for name in ("n", "k", "between", "within")
    )
    is_testable = (k > 1) & (n > k) & col("values_differ")
    has_f_stat = is_testable & has_variance(ss_within, col("magnitude"))
    pval = f_test_pvalue(try_divide(ss_within, ss_within + ss_between), k - 1, n - k)
    return sums.select(
        *keys,
        n,
        k,
        when(has_f_stat, try_divide(ss_between * (n - k), ss_within * (k - 1))).alias(
            "f_stat"
        ),
        when(has_f_stat, pval).when(is_testable, 0.0).alias("pval"),
    )


def box_stats(df: DataFrame, quartiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's given quartiles (exact or approximate), whiskers and outlier count."""
    inlier_value = when(~_is_outlier(), col("value"))
    return (
        _with_quartiles(df, quartiles, keys)
        .groupBy(*keys, "n", "q1", "median", "q3")
        .agg(
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            count_if(_is_outlier()).alias("outliers"),
        )
    )


def box_outliers(df: DataFrame, quartiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows that fall outside the box plot whiskers."""
    return (
        _with_quartiles(df, quartiles, keys).filter(_is_outlier()).select(*df.columns)
    )


def _with_quartiles(
    df: DataFrame, quartiles: DataFrame, keys: Sequence[str]
) -> DataFrame:
    quartile_cols = [
        col("quantiles")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))
    ]
    return join_lookup(
        df.dropna(subset="value"), quartiles.select(*keys, "n", *quartile_cols), keys
    )


def _is_outlier() -> Column:
    low, high = iqr_bounds(col("q1"), col("q3"), WHISKER_IQR_MULTIPLIER)
    return ~col("value").between(low - EDGE_TOLERANCE, high + EDGE_TOLERANCE)


def trend_series(
    observations: DataFrame, group_col: str, max_rows: int | None = None
) -> DataFrame:
    """Number each parameter's wafers in time order within each group, as ``point_no``.

    ``max_rows`` is an upper bound on the observation count and determines the number of sort tasks.
    """
    point_cols = ["start_time", "wafer_id", "x", "y"]
    points = observations.dropna(subset=[group_col, "start_time"]).select(
        "parameter", group_col, *point_cols
    )
    sort_order = [asc_nulls_last(name) for name in point_cols]
    numbered = with_row_number(
        points, ["parameter", group_col], sort_order, "point_no", max_rows
    )
    return numbered.select("parameter", group_col, "point_no", *point_cols)


def level_ranges(
    observations: DataFrame, keys: Sequence[str] = ("parameter",)
) -> DataFrame:
    """Return the ``least`` and ``greatest`` x per parameter and level, ignoring null x values."""
    lot_stats = (
        observations.dropna(subset=["lot", "x"])
        .groupBy(*keys, "lot")
        .agg(F.min("x").alias("low"), avg("x").alias("mean"), F.max("x").alias("high"))
    )
    low = col("low")
    mean = col("mean")
    high = col("high")
    bounds = unpivot(
        lot_stats,
        keys,
        level=string_array_literal(LEVELS),
        low=array(low, mean, low - mean),
        high=array(high, mean, high - mean),
    )
    return bounds.groupBy(*keys, "level").agg(
        F.min(low).alias("least"), F.max(high).alias("greatest")
    )


def fit_lines(
    fits: DataFrame, ranges: DataFrame, points: int = LINE_POINTS
) -> DataFrame:
    """Evaluate each fit at evenly spaced points (``point_no``, ``x``, ``y``) in its level's range."""
    x_min = col("least")
    x_range = col("greatest") - col("least")
    return (
        fits.join(ranges, ranges.drop("least", "greatest").columns)
        .withColumn("point_no", explode(sequence(lit(0), lit(points - 1))))
        .withColumn("x", x_min + x_range * col("point_no") / (points - 1))
        .withColumn("y", col("intercept") + col("slope") * col("x"))
    )


def lot_mean_points(observations: DataFrame, group_col: str) -> DataFrame:
    """Return each lot's overall mean ``x`` and ``y``, repeated for every group it appears in."""
    partial_sums = (
        observations.dropna(subset="lot")
        .groupBy("parameter", "lot", group_col)
        .agg(
            *[F.sum(axis).alias(f"{axis}_sum") for axis in "xy"],
            *[count(axis).alias(f"{axis}_count") for axis in "xy"],
        )
    )
    lot_window = Window.partitionBy("parameter", "lot")
    means = [
        try_divide(
            F.sum(f"{axis}_sum").over(lot_window),
            F.sum(f"{axis}_count").over(lot_window),
        ).alias(axis)
        for axis in "xy"
    ]
    return partial_sums.select("parameter", "lot", group_col, *means)
