"""Queries for the process-step report on the multi-step wafer table, and intermediate results."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from waferlytics.operators import grading, steps
from waferlytics.operators.grading import INDICATOR_KEYS
from waferlytics.plans.step_report import StepReport, StepColumnRoles
from waferlytics.sources.tables import read_table


def step_correlation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each step's graded indicators, linking redundant ones to higher-ranked ones."""
    return _report(spark, data_dir).correlations()


def correlated_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each significant indicator, return the correlated indicators in the same step."""
    return _report(spark, data_dir).neighbors()


def step_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the significant and total indicators per process step."""
    return _report(spark, data_dir).summary()


def report_chosen_indicators(
    spark: SparkSession, data_dir: str, indicators: Collection[str] | None = None
) -> DataFrame:
    """Compute ranks, grades and links using only the selected indicators.

    The default selection excludes the cleaning step and the etch step's mean pressure and valve.
    """
    table, mapping = _read_inputs(spark, data_dir)
    if indicators is None:
        indicators = {
            column for column in table.columns if not column.startswith("clean_")
        }
        indicators -= {"etch_pressure_meant", "etch_valve_meant"}
    return StepReport(table, mapping, indicators=indicators).overview()


def default_context_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add defaults to the column mapping so that every step has all four context columns."""
    completed_mapping = steps.complete_mapping(*_read_inputs(spark, data_dir))
    mapping_columns = ("column_title", "process_step", "block_id", "column_type")
    return completed_mapping.select(*mapping_columns, "added", "in_table")


def coerce_step_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each string-typed start time and indicator alongside its parsed value."""
    return steps.coerce_text_columns(*_read_inputs(spark, data_dir), keep=["wafer_id"])


def step_time_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the module and time period of each valid wafer, per step."""
    rows = _report(spark, data_dir).rows.withColumnRenamed("lot", "lot_id")
    return rows.select(
        "process_step", "wafer_id", "lot_id", "start_time", "module", "time_period"
    )


def project_process_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide table to one row per step, indicator and wafer."""
    rows = (
        _report(spark, data_dir).observations.long().withColumnRenamed("lot", "lot_id")
    )
    return rows.select(
        *INDICATOR_KEYS, "wafer_id", "lot_id", "module", "time_period", "x", "y"
    )


def significance_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's grade and fits, both raw and adjusted for module or period."""
    return grading.significance_grades(_report(spark, data_dir).observations)


def slope_multiplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each indicator's slope consistency multiplier across modules and periods."""
    return grading.slope_multipliers(_report(spark, data_dir).observations)


def grade_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's class, note and unweighted grade."""
    grade_columns = (
        "base_grade",
        "adj_grade",
        "best_grade",
        "class",
        "note",
        "grade_unweighted",
    )
    return _report(spark, data_dir).grades.select(*INDICATOR_KEYS, *grade_columns)


def rank_within_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's grade, weighted by statistic type, and its rank within its step."""
    return _report(spark, data_dir).grades.select(
        *INDICATOR_KEYS, "weight", "grade", "step_rank"
    )


def step_grades_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grades and ranks with each lot split by experiment arm."""
    grades = _report(spark, data_dir, StepColumnRoles(split="split_group")).grades
    return grades.select(
        *INDICATOR_KEYS, "class", "note", "grade_unweighted", "grade", "step_rank"
    )


def first_duplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each indicator's highest-ranked significant near-duplicate."""
    return _report(spark, data_dir).duplicates().select(*INDICATOR_KEYS, "nebr")


def influence_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first higher-ranked lead indicator that explains most of each indicator's effect."""
    return (
        _report(spark, data_dir)
        .influences()
        .select(*INDICATOR_KEYS, "nebr_infl", "nebr_infl_red")
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name) for name in ("step_wafers", "step_columns")
    ]


def _report(
    spark: SparkSession, data_dir: str, roles: StepColumnRoles = StepColumnRoles()
) -> StepReport:
    return StepReport(*_read_inputs(spark, data_dir), roles)
