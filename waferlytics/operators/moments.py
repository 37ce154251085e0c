"""Least-squares fits from mergeable moments.

A *moment row* holds the sufficient statistics of a set of (x, y) points:

``n``                        the number of points
``mx``, ``my``               their means
``sxx``, ``syy``, ``sxy``    their centred sums of squares and cross products
``x_size``, ``y_size``       uncentred sums of squares, to distinguish rounding error from variance
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, when

from waferlytics.functions.statistics import clamp, f_test_pvalue, has_variance

MOMENTS = ("n", "mx", "my", "sxx", "syy", "sxy", "x_size", "y_size")
FIT_METRICS = ("n", "r", "pval", "slope", "intercept", "r2")

# Aggregate expressions for the moments of the rows where both x and y are non-null.
PAIR_MOMENT_EXPRS = (
    *("regr_count(y, x) AS n", "regr_avgx(y, x) AS mx", "regr_avgy(y, x) AS my"),
    *("regr_sxx(y, x) AS sxx", "regr_syy(y, x) AS syy", "regr_sxy(y, x) AS sxy"),
)

# A fit is treated as exact if its unexplained fraction of variance is below this tolerance.
_EXACT_FIT_TOLERANCE = 1e-13


def linear_fits(
    points: DataFrame, keys: Sequence[str], min_points: int = 3
) -> DataFrame:
    """Regress ``y`` on ``x`` per group over complete pairs, and report the degrees of freedom."""
    moments = points.groupBy(*keys).agg(*map(expr, PAIR_MOMENT_EXPRS))
    fits = with_line_fit(
        moments.selectExpr("*", "0D AS x_size", "0D AS y_size"), min_points
    )
    metric_cols = [f"fit.{metric}" for metric in FIT_METRICS]
    return fits.selectExpr(
        *keys, *metric_cols, "greatest(n - 2, 0) AS degrees_of_freedom"
    )


def merge_moments(partial_moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial moments into one moment row per group, using map-side aggregation.

    The between-part term needs a weighted covariance, which Spark lacks, and naive sums of squares
    would suffer catastrophic cancellation. With A the weighted mean of a, and S Spark's stable
    unweighted co-moment, the sum of n(a - A)(b - B) equals S(na, b) - A S(n, b).
    """

    def weighted_mean(a: str) -> str:
        return f"try_divide(sum(n * {a}), sum(n))"

    def weighted_comoment(a: str, b: str) -> str:
        s_na_b, s_n_b = (f"regr_sxy(nullif(n, 0) * {factor}, {b})" for factor in (a, 1))
        return f"({s_na_b} - {weighted_mean(a)} * {s_n_b})"

    agg_exprs = (
        "sum(n) AS n",
        f"{weighted_mean('mx')} AS mx",
        f"{weighted_mean('my')} AS my",
        f"sum(sxx) + abs({weighted_comoment('mx', 'mx')}) AS sxx",
        f"sum(syy) + abs({weighted_comoment('my', 'my')}) AS syy",
        f"sum(sxy) + {weighted_comoment('mx', 'my')} AS sxy",
        "sum(x_size) AS x_size",
        "sum(y_size) AS y_size",
    )
    return partial_moments.groupBy(*keys).agg(*map(expr, agg_exprs))


def with_correlation(moments: DataFrame) -> DataFrame:
    """Add ``x_varies``, ``y_varies``, Pearson's ``r`` and its two-sided ``pval``.

    Both are null unless x and y vary; ``pval`` is also null with fewer than three points.
    """
    variance_flags = {
        "x_varies": has_variance(
            expr("if(n > 1, sxx, 0)"), expr("x_size + n * mx * mx")
        ),
        "y_varies": has_variance(
            expr("if(n > 1, syy, 0)"), expr("y_size + n * my * my")
        ),
    }
    r = expr("if(x_varies AND y_varies, try_divide(sxy, sqrt(sxx) * sqrt(syy)), NULL)")
    unexplained_fraction = expr(f"if(1 - r * r < {_EXACT_FIT_TOLERANCE}, 0, 1 - r * r)")
    pval = f_test_pvalue(unexplained_fraction, lit(1), expr("n - 2"))
    return (
        moments.withColumns(
            {name: flag.eqNullSafe(True) for name, flag in variance_flags.items()}
        )
        .withColumn("r", clamp(r, -1.0, 1.0))
        .withColumn("pval", when(expr("r IS NOT NULL AND n > 2"), pval))
    )


def with_line_fit(moments: DataFrame, min_points: int = 3) -> DataFrame:
    """Add a ``fit`` struct containing the ``FIT_METRICS`` and ``x_varies``.

    With fewer than ``min_points`` points, ``pval`` is 1 and the estimates are 0. A constant x or y
    gives a flat line with null ``r`` and ``pval``. Two points, if allowed, give an exact fit with
    ``pval`` 0, or 1 if the line is flat.
    """
    too_few_points = f"n < {min_points}"
    is_degenerate = f"{too_few_points} OR n = 2 AND x_varies AND NOT y_varies"
    slope = "if(r IS NULL, 0, try_divide(sxy, sxx))"
    fit = f"""struct(
        bigint(n) AS n,
        if({is_degenerate}, 0, r) AS r,
        CASE WHEN {is_degenerate} THEN 1 WHEN n = 2 AND r IS NOT NULL THEN 0 ELSE pval END AS pval,
        if({too_few_points}, 0, {slope}) AS slope,
        if({too_few_points}, 0, my - {slope} * mx) AS intercept,
        if({is_degenerate}, 0, coalesce(r * r, double(NOT y_varies))) AS r2,
        x_varies)"""
    return with_correlation(moments).withColumn("fit", expr(fit))
