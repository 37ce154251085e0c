"""Column expressions for the yield model's label, holdout split and loss function."""

from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, log, pmod, xxhash64

from waferlytics.functions.values import finite

# Slightly above 100 percent, so that the log transform is defined for a wafer with perfect yield.
YIELD_CEILING = 100.1

_HASH_BUCKETS = 1_000_000


def log_yield(yield_pct: Column) -> Column:
    """Compute the label as the log of the yield loss; null for yields at or above the ceiling."""
    return log(YIELD_CEILING - finite(yield_pct))


def restore_yield(label: Column) -> Column:
    """Convert a label or prediction back to a yield percentage."""
    return YIELD_CEILING - exp(label)


def is_holdout(
    wafer_id: Column, holdout_fraction: float = 0.1, seed: int = 0
) -> Column:
    """Assign wafers to the holdout set with a deterministic, hash-based split.

    The split depends only on the wafer ID and seed, so a retested wafer can't leak between the
    training and holdout sets, and the result is independent of partitioning.
    """
    bucket = pmod(xxhash64(lit(seed), wafer_id), _HASH_BUCKETS)
    return bucket < holdout_fraction * _HASH_BUCKETS


def quartic_loss(error: Column) -> Column:
    """Return the fourth-power loss of an error (prediction minus label)."""
    return error**4


def quartic_gradient(error: Column) -> Column:
    """Return the first derivative of ``quartic_loss``."""
    return 4 * error**3


def quartic_hessian(error: Column) -> Column:
    """Return the second derivative of ``quartic_loss``."""
    return 12 * error**2
