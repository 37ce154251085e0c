"""Detection of indicators that are redundant with a higher-ranked one in the same step.

All three link types are derived from ``pair_correlations``, whose size depends on the number of
indicators and not on the number of wafers.
"""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, row_number, try_divide

from waferlytics.functions.significance import score_sort_order
from waferlytics.functions.statistics import RELATIVE_VARIANCE_TOLERANCE
from waferlytics.operators.grading import INDICATOR_KEYS, is_significant
from waferlytics.session import register_pickle_by_value

register_pickle_by_value(__name__)

# An indicator is a neighbour if its absolute correlation exceeds the threshold or is in the top N.
NEIGHBOR_CORRELATION_THRESHOLD = 0.8
NUM_CLOSEST_NEIGHBORS = 6

DUPLICATE_CORRELATION_THRESHOLD = 0.95

# An indicator is linked to a leader if they share enough wafers and the leader reduces its
# R-squared by more than this fraction.
INFLUENCE_REDUCTION_THRESHOLD = 0.5
INFLUENCE_MIN_WAFERS = 5

# Below this fraction of residual variance, a leader is considered to fully explain the response.
_RESIDUAL_TOLERANCE = 1e-12


def correlated_neighbors(pairs: DataFrame) -> DataFrame:
    """Return each main indicator's highly correlated and top-N neighbours, with their p-values."""
    rank_window = Window.partitionBy("process_step", "main_ind").orderBy(
        *score_sort_order("r_mag", "correlated_ind")
    )
    return (
        pairs.dropna(subset="r")
        .select(
            "process_step",
            col("indicator").alias("main_ind"),
            col("other").alias("correlated_ind"),
            col("r").alias("r_val"),
            F.abs("r").alias("r_mag"),
            col("other_pval").alias("pval"),
        )
        .withColumn("place", row_number().over(rank_window))
        .where(
            (col("r_mag") > NEIGHBOR_CORRELATION_THRESHOLD)
            | (col("place") <= NUM_CLOSEST_NEIGHBORS)
        )
        .drop("place")
    )


def with_first_duplicate(grades: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``nebr``: the indicator's highest-ranked significant near-duplicate, or itself.

    The signed correlation is used, so negatively correlated indicators are not duplicates.
    """
    duplicates = (
        _filter_better_ranked_pairs(pairs, grades.where(is_significant()))
        .where(col("r") > DUPLICATE_CORRELATION_THRESHOLD)
        .groupBy(*INDICATOR_KEYS)
        .agg(min_by("other", "other_rank").alias("nebr"))
    )
    joined = grades.join(duplicates, list(INDICATOR_KEYS), "left")
    return joined.withColumn("nebr", coalesce("nebr", "indicator"))


def with_influence_leader(grades: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``nebr_infl``: the first higher-ranked leader that accounts for this indicator's effect.

    ``nebr_infl_red`` is the fractional reduction in the indicator's R-squared after the response is
    regressed on that leader. An indicator with no such leader is its own leader.
    """
    indicator_r = col("indicator_r")
    other_r = col("other_r")
    pair_r = col("r")
    unexplained_fraction = 1 - other_r**2
    reduction = 1 - try_divide(
        (indicator_r - other_r * pair_r) ** 2, unexplained_fraction * indicator_r**2
    )
    candidates = (
        _filter_better_ranked_pairs(pairs, grades.where(col("grade") > 0))
        .where(col("n") >= INFLUENCE_MIN_WAFERS)
        .where(
            (unexplained_fraction > _RESIDUAL_TOLERANCE)
            & (indicator_r**2 > RELATIVE_VARIANCE_TOLERANCE)
        )
        .where(reduction > INFLUENCE_REDUCTION_THRESHOLD)
        .select(
            *INDICATOR_KEYS,
            col("other").alias("nebr_infl"),
            reduction.alias("nebr_infl_red"),
            "step_rank",
            "other_rank",
        )
    )
    links = candidates.groupBy("process_step").applyInPandas(
        _choose_leaders, candidates.schema
    )
    joined = grades.join(
        links.drop("step_rank", "other_rank"), list(INDICATOR_KEYS), "left"
    )
    return joined.withColumn("nebr_infl", coalesce("nebr_infl", "indicator"))


def _filter_better_ranked_pairs(pairs: DataFrame, grades: DataFrame) -> DataFrame:
    """Keep the pairs where both indicators are in ``grades`` and ``other`` ranks higher."""
    ranks = grades.select(*INDICATOR_KEYS, "step_rank")
    other_ranks = ranks.toDF("process_step", "other", "other_rank")
    return (
        pairs.join(ranks, list(INDICATOR_KEYS))
        .join(other_ranks, ["process_step", "other"])
        .where(col("other_rank") < col("step_rank"))
    )


def _choose_leaders(candidates: pd.DataFrame) -> pd.DataFrame:
    """Greedily keep each indicator's first link to a leader.

    Links are processed in rank order, because a linked indicator can no longer be a leader.
    """
    sorted_pdf = candidates.sort_values(["step_rank", "other_rank"])
    row_index_by_rank: dict[int, int] = {}
    for row_index, (rank, other_rank) in enumerate(
        zip(sorted_pdf.step_rank, sorted_pdf.other_rank)
    ):
        if rank not in row_index_by_rank and other_rank not in row_index_by_rank:
            row_index_by_rank[rank] = row_index
    return sorted_pdf.iloc[list(row_index_by_rank.values())]
