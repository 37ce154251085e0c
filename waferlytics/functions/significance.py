"""Rules shared by parameter scores and indicator grades, as expressions over ``fit_levels`` output."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, concat_ws, expr, format_string, lit, when

# p-value thresholds for two levels that agree, and for a single level on its own.
AGREEMENT_PVALUE = 0.2
SINGLE_LEVEL_PVALUE = 0.1

# A spread ratio outside these bounds means that one level accounts for nearly all the spread.
LOW_SPREAD_RATIO = 0.2
HIGH_SPREAD_RATIO = 0.8

STRONG_SCORE = 0.5

# A group's slope counts as a vote if it has the same sign as the pooled slope and exceeds this
# fraction of its magnitude.
MIN_SLOPE_FRACTION = 0.05

# Fallback value used when a vote can't be computed.
UNDECIDED_VOTE = 0.75

# Output column suffix for each level's metrics.
LEVEL_SUFFIXES = {"wafer": "", "lot": "_l", "within_lot": "_wl"}


def agreement_score(spread_ratio: str) -> Column:
    """Score lot and within-lot fits that are both significant and agree in sign; otherwise null.

    The two p-values are weighted by the spread ratio, with a minimum weight of one third each.
    """
    weight = f"least(2 / 3, greatest(1 / 3, {spread_ratio}))"
    return expr(f"""
        CASE WHEN lot.slope * within_lot.slope > 0
            AND greatest(lot.pval, within_lot.pval) < {AGREEMENT_PVALUE}
        THEN 1 - ((1 - {weight}) * lot.pval + {weight} * within_lot.pval) / {AGREEMENT_PVALUE}
        END""")


def single_level_score(gain: float, r2: str, pval: str) -> Column:
    """Score a single level as R-squared times ``gain``, decaying to 0 as the p-value grows."""
    return expr(
        f"least(1, {gain} * {r2} * (1 - least(1, {pval} / {SINGLE_LEVEL_PVALUE})))"
    )


def flatten_level_metrics(is_valid: str, metrics: Sequence[str]) -> dict[str, Column]:
    """Flatten each level's metrics into columns; unless ``is_valid``, ``pval`` is 1 and others 0."""
    return {
        metric
        + suffix: expr(f"if({is_valid}, {level}.{metric}, {int(metric == 'pval')})")
        for level, suffix in LEVEL_SUFFIXES.items()
        for metric in metrics
    }


def sum_over_groups(count_expr: str, keys: Sequence[str]) -> Column:
    """Sum a count or condition over the group rows in each (``keys``, view) window."""
    return expr(
        f"sum(if(group IS NULL, 0, int({count_expr}))) {_view_window_clause(keys)}"
    )


def get_pooled_value(value: str, keys: Sequence[str]) -> Column:
    """Return the value from the pooled (null group) row of each (``keys``, view) window."""
    return expr(f"max(if(group IS NULL, {value}, NULL)) {_view_window_clause(keys)}")


def count_slope_votes(keys: Sequence[str]) -> Column:
    """Count the slopes in each window, three per group, that agree with ``pooled_slope``."""
    votes = [
        f"int({level}.slope * pooled_slope > 0"
        f" AND abs({level}.slope) > {MIN_SLOPE_FRACTION} * abs(pooled_slope))"
        for level in LEVEL_SUFFIXES
    ]
    return sum_over_groups(" + ".join(votes), keys)


def select_view_metric(view: str, metric: str, alias: str | None = None) -> Column:
    """Return an aggregate that selects a metric from one view's row, with an optional alias."""
    return expr(f"max({metric}) FILTER (WHERE view = '{view}') AS {alias or metric}")


def classify_confounding(
    base_score: str, adjusted_scores: Mapping[str, str], note_template: str
) -> dict[str, Column]:
    """Derive a parameter's ``class`` and ``note`` from its scores after adjusting for each factor.

    The label is ``Confounded`` if adjusting for a factor cuts the score below half, and
    ``Disguised`` if it raises the score above ``2 * (0.1 + base_score)``. ``note_template`` is a
    format string with ``%s`` placeholders for the label and the factor.
    """
    strength = expr(
        f"""
        CASE WHEN {base_score} > {STRONG_SCORE} THEN 'Strong' WHEN {base_score} > 0 THEN 'Marginal' END"""
    )
    labels = {factor: expr(f"""
            CASE WHEN {score} < 0.5 * {base_score} THEN 'Confounded'
                WHEN {score} > 2 * (0.1 + {base_score}) THEN 'Disguised'
            END""") for factor, score in adjusted_scores.items()}
    notes = [
        when(label.isNotNull(), format_string(note_template, label, lit(factor)))
        for factor, label in labels.items()
    ]
    return {
        "class": concat_ws("/", strength, *labels.values()),
        "note": concat_ws("", *notes),
    }


def vote_weighted_score(best_score: str, first_vote: str, second_vote: str) -> Column:
    """Boost a positive score towards 1 and weight it by both slope-consistency votes."""
    return expr(
        f"if({best_score} > 0, pow(0.5 + 0.5 * {best_score}, 2) * {first_vote} * {second_vote}, 0)"
    )


def score_sort_order(score_col: str, name_col: str) -> list[Column]:
    """Return sort keys for descending score, rounded to six decimals, with ties broken by name."""
    return [F.round(score_col, 6).desc(), asc(name_col)]


def _view_window_clause(keys: Sequence[str]) -> str:
    return f"OVER (PARTITION BY {', '.join(keys)}, view)"
