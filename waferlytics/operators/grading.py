"""Significance grading for indicators across multiple process steps.

Grading uses the same statistics as parameter scoring but different rules: lots are also split by
the factor, a fit needs only two points, either level alone can establish significance, and
consistent slopes can raise a grade above 1.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    row_number,
    when,
    zeroifnull,
)

from waferlytics.functions import significance as rules
from waferlytics.functions.weights import StatisticWeights
from waferlytics.operators.levels import (
    LEVELS,
    RAW_VIEW,
    Observations,
    View,
    fit_levels,
)

INDICATOR_KEYS = ("process_step", "indicator")

# An indicator takes the weight of the first of these statistics found in its name (default 1).
STATISTIC_WEIGHTS = StatisticWeights(
    {
        "meant": 1.0,
        "min": 0.9,
        "max": 0.9,
        "stddev": 0.5,
        "area": 0.7,
        "duration": 1.0,
        "median": 0.7,
        "range": 0.8,
    }
)

GRADE_METRICS = tuple(
    metric + suffix
    for suffix in rules.LEVEL_SUFFIXES.values()
    for metric in ("pval", "slope")
)

MODULE_VIEW = View("UniqueModule", remove=("module",), split_lots_by="module")
PERIOD_VIEW = View("TimePeriod", remove=("time_period",), split_lots_by="time_period")
GRADE_VIEWS = (RAW_VIEW, MODULE_VIEW, PERIOD_VIEW)

MODULE_VOTE_VIEW = View(
    "module_vote",
    remove=("module",),
    group_by="module",
    split_lots_by="module",
    keep_unknown_lot=True,
)
PERIOD_VOTE_VIEW = View(
    "period_vote",
    remove=("module", "time_period"),
    group_by="time_period",
    split_lots_by="time_period",
    keep_unknown_lot=True,
)
VOTE_VIEWS = (MODULE_VOTE_VIEW, PERIOD_VOTE_VIEW)


def significance_grades(observations: Observations) -> DataFrame:
    """Return each indicator's grade and fit metrics per ``factor``: none, module and period."""
    grades = _grade_views(observations, GRADE_VIEWS)
    return grades.select(
        *INDICATOR_KEYS, col("view").alias("factor"), "grade", *GRADE_METRICS
    )


def slope_multipliers(observations: Observations) -> DataFrame:
    """Return each indicator's slope consistency votes and multiplier across modules and periods."""
    factor = when(col("view") == MODULE_VOTE_VIEW.name, MODULE_VIEW.name).otherwise(
        PERIOD_VIEW.name
    )
    votes = _grade_views(observations, VOTE_VIEWS)
    return votes.select(
        *INDICATOR_KEYS, factor.alias("factor"), "levels", "votes", "multiplier"
    )


def grade_indicators(
    observations: Observations, weights: StatisticWeights = STATISTIC_WEIGHTS
) -> DataFrame:
    """Return one row per step and indicator with raw fits, class, note, grades and ``step_rank``."""
    grade_cols = ("base_grade", "module_grade", "period_grade")
    adjusted_cols = {MODULE_VIEW.name: "module_grade", PERIOD_VIEW.name: "period_grade"}
    unweighted_grade = rules.vote_weighted_score(
        "best_grade", MODULE_VOTE_VIEW.name, PERIOD_VOTE_VIEW.name
    )
    weight = weights.of_first_found(col("indicator"))
    step_window = Window.partitionBy("process_step").orderBy(
        *rules.score_sort_order("grade", "indicator")
    )
    return (
        _grade_views(observations, GRADE_VIEWS + VOTE_VIEWS)
        .groupBy(*INDICATOR_KEYS)
        .agg(
            *[
                rules.select_view_metric(RAW_VIEW.name, metric)
                for metric in GRADE_METRICS
            ],
            *[
                rules.select_view_metric(view.name, "grade", name)
                for view, name in zip(GRADE_VIEWS, grade_cols)
            ],
            *[
                rules.select_view_metric(view.name, "multiplier", view.name)
                for view in VOTE_VIEWS
            ],
        )
        .withColumns(
            {"adj_grade": least(*grade_cols), "best_grade": greatest(*grade_cols)}
        )
        .withColumns(
            {
                **rules.classify_confounding("base_grade", adjusted_cols, " %s by %s"),
                "grade_unweighted": unweighted_grade,
                "weight": weight,
                "grade": unweighted_grade * weight,
            }
        )
        .withColumn("step_rank", row_number().over(step_window))
    )


def is_significant() -> Column:
    """Check whether a graded indicator has any class, including disguised (masked by a factor)."""
    return col("class") != ""


def summarize_steps(grades: DataFrame) -> DataFrame:
    """Count significant and total indicators per step, adding placeholders for engineers to fill."""
    zero = lit(0).cast("long")
    return grades.groupBy("process_step").agg(
        count_if(is_significant()).alias("significant_parameters"),
        count("*").alias("total_parameters"),
        zero.alias("tagged_parameters"),
        lit("").alias("comments"),
        zero.alias("num_wafers"),
        zero.alias("unique_wafers"),
    )


def _grade_views(observations: Observations, views: tuple[View, ...]) -> DataFrame:
    """Return one row per indicator and view, with its ``grade`` and slope consistency votes."""
    has_valid_fits = " AND ".join(
        f"{level}.x_varies AND {level}.pval IS NOT NULL" for level in LEVELS
    )
    spread_ratio = col("wlot_ratio")
    grade = coalesce(
        rules.agreement_score("wlot_ratio"),
        when(
            spread_ratio < rules.LOW_SPREAD_RATIO,
            rules.single_level_score(2, "lot.r2", "lot.pval"),
        ),
        when(
            spread_ratio > rules.HIGH_SPREAD_RATIO,
            rules.single_level_score(5, "within_lot.r2", "within_lot.pval"),
        ),
    )
    # Each group has three slope votes but is normalized by two, so the multiplier can reach 1.5.
    can_vote = "wafer.x_varies AND groups > 1 AND levels > 0"
    return (
        fit_levels(observations, views, min_points=2)
        .withColumn(
            "pooled_slope", rules.get_pooled_value("wafer.slope", INDICATOR_KEYS)
        )
        .withColumns(
            {
                "groups": rules.sum_over_groups("1", INDICATOR_KEYS),
                "levels": rules.sum_over_groups("wafer.n > 1", INDICATOR_KEYS),
                "votes": rules.count_slope_votes(INDICATOR_KEYS),
            }
        )
        .filter("group IS NULL")
        .withColumns(
            {
                **rules.flatten_level_metrics(has_valid_fits, ("pval", "slope")),
                "grade": zeroifnull(when(expr(has_valid_fits), grade)),
                "multiplier": expr(
                    f"if({can_vote}, votes / (2 * levels), {rules.UNDECIDED_VOTE})"
                ),
                "votes": expr(f"if({can_vote}, votes, 0)"),
            }
        )
    )
