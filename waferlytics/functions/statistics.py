"""Significance tests and box-plot fences as column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, try_reflect, when

# Centring constant values leaves relative rounding errors near 1e-16, which could produce a
# spurious score. A centred sum of squares below this fraction of the uncentred one is such noise.
RELATIVE_VARIANCE_TOLERANCE = 1e-20

# A value within this tolerance of a fence or limit is treated as lying on it.
EDGE_TOLERANCE = 1e-9


def has_variance(sum_of_squares: Column, uncentred_sum_of_squares: Column) -> Column:
    """Check whether a centred sum of squares exceeds floating-point noise."""
    return sum_of_squares > RELATIVE_VARIANCE_TOLERANCE * uncentred_sum_of_squares


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def f_test_pvalue(
    unexplained_fraction: Column, model_dof: Column, residual_dof: Column
) -> Column:
    """Compute the upper-tail F-test p-value from the fraction of variance left unexplained.

    With one model degree of freedom this is the two-sided t-test of a correlation. Spark SQL has
    no distribution functions, so the incomplete beta function comes from the Commons Math library
    that ships with Spark. Select the result before aggregating over it: Spark doesn't allow a
    reflective call inside an aggregate.
    """
    return try_reflect(
        lit("org.apache.commons.math3.special.Beta"),
        lit("regularizedBeta"),
        unexplained_fraction,
        residual_dof / 2.0,
        model_dof / 2.0,
    ).cast("double")


def iqr_bounds[Value: (Column, float)](
    q1: Value, q3: Value, multiplier: float
) -> tuple[Value, Value]:
    """Return the lower and upper bounds, ``multiplier`` times the IQR beyond the quartiles."""
    return q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1)
