"""Scores in [0, 1] for how reliably the parameters of one process explain a response.

A parameter scores highly when its effect has the same direction between and within lots, persists
after controlling for chamber or period, and is consistent across all chambers and periods.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from waferlytics.functions import significance as rules
from waferlytics.functions.weights import StatisticWeights
from waferlytics.operators.levels import RAW_VIEW, View

CHAMBER = "tool_chamber"
PERIOD = "time_cut"
FACTORS = (CHAMBER, PERIOD)
SCORE_VIEWS = (
    RAW_VIEW,
    *[View(factor, remove=(factor,), group_by=factor) for factor in FACTORS],
)

# Parameter weights by the statistic suffix in the name; any other statistic defaults to 1.
SUFFIX_WEIGHTS = StatisticWeights(
    {"min": 0.9, "max": 0.9, "stddev": 0.5, "area": 0.7, "median": 0.7, "range": 0.8}
)

SCORE_METRICS = tuple(
    metric + suffix
    for suffix in rules.LEVEL_SUFFIXES.values()
    for metric in ("pval", "r2", "slope")
)


def score_views(fits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``score`` and slope vote for each parameter and view from ``fit_levels``.

    The vote, ``weight``, is the fraction of per-group slopes that agree with ``pooled_slope``:
    ``votes`` out of three slopes for each of the ``levels`` groups.
    """
    has_pvalues = "lot.pval IS NOT NULL AND within_lot.pval IS NOT NULL"
    between_lot_score = when(
        col("lot_ratio") > rules.HIGH_SPREAD_RATIO,
        rules.single_level_score(5, "lot.r2", "within_lot.pval"),
    )
    score = when(
        expr(has_pvalues),
        coalesce(rules.agreement_score("lot_ratio"), between_lot_score),
    )
    metric_cols = rules.flatten_level_metrics(has_pvalues, ("pval", "r2", "slope"))
    return (
        fits.withColumns({"score": zeroifnull(score), **metric_cols})
        .withColumn("pooled_slope", rules.get_pooled_value("slope", keys))
        .withColumns(
            {
                "levels": rules.sum_over_groups("1", keys),
                "votes": rules.count_slope_votes(keys),
            }
        )
        .filter("group IS NULL")
        .selectExpr(
            *(
                *keys,
                "view",
                "score",
                *SCORE_METRICS,
                "pooled_slope",
                "levels",
                "votes",
            ),
            f"coalesce(try_divide(votes, 3 * levels), {rules.UNDECIDED_VOTE}) AS weight",
        )
    )


def combine_views(
    view_scores: DataFrame,
    chamber_label: str = CHAMBER,
    weights: StatisticWeights = SUFFIX_WEIGHTS,
) -> DataFrame:
    """Combine the scored ``SCORE_VIEWS`` into one row per ``parameter``.

    ``chamber_label`` is the name used for the chamber factor in the confounding notes.
    """
    score_cols = ("base_score", "chamber_score", "period_score")
    adjusted_score_cols = {chamber_label: "chamber_score", PERIOD: "period_score"}
    unweighted_score = rules.vote_weighted_score(
        "best_score", "chamber_vote", "period_vote"
    )
    return (
        view_scores.groupBy("parameter")
        .agg(
            *[
                rules.select_view_metric(RAW_VIEW.name, metric)
                for metric in SCORE_METRICS
            ],
            *[
                rules.select_view_metric(view.name, "score", name)
                for view, name in zip(SCORE_VIEWS, score_cols)
            ],
            rules.select_view_metric(CHAMBER, "weight", "chamber_vote"),
            rules.select_view_metric(PERIOD, "weight", "period_vote"),
        )
        .withColumns(
            {"adj_score": least(*score_cols), "best_score": greatest(*score_cols)}
        )
        .withColumns(
            {
                **rules.classify_confounding(
                    "base_score", adjusted_score_cols, "%s by %s "
                ),
                "score_unweighted": unweighted_score,
                "score": unweighted_score * weights.of_suffix(col("parameter")),
            }
        )
    )


def with_score_rank(scores: DataFrame) -> DataFrame:
    """Add ``score_rank``, 0 for the best. The unpartitioned window has only one row per parameter."""
    row_number = F.row_number().over(
        Window.orderBy(*rules.score_sort_order("score", "parameter"))
    )
    return scores.withColumn("score_rank", row_number - 1)


def top_parameters(
    scores: DataFrame, threshold: float = rules.STRONG_SCORE
) -> DataFrame:
    """Return the parameters that score above ``threshold``, ranked best first."""
    return with_score_rank(scores.filter(F.round("score", 6) > threshold))


def parameter_at_rank(scores: DataFrame, rank: int) -> DataFrame:
    """Return the parameter at a 0-based rank, or an empty DataFrame if there are too few."""
    sorted_scores = scores.orderBy(*rules.score_sort_order("score", "parameter"))
    return sorted_scores.offset(rank).limit(1).withColumn("score_rank", lit(rank))
