"""Process step report: grade each step's indicators and identify redundant ones."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property
from itertools import compress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from waferlytics.functions.values import column
from waferlytics.functions.weights import StatisticWeights
from waferlytics.operators import grading, neighbors, steps
from waferlytics.operators.correlations import PairingSpec, pair_correlations
from waferlytics.operators.levels import Observations
from waferlytics.operators.partitioning import collect_metadata, collect_distinct_values
from waferlytics.sources.scratch import materialize
from waferlytics.sources.wafer_csv import CsvOptions, read_wafer_table

REPORT_COLUMNS = (
    *grading.INDICATOR_KEYS,
    *("grade", "nebr_infl", "nebr_infl_red", "class", "note", "grade_unweighted"),
    *(
        "pval",
        "pval_l",
        "pval_wl",
        "slope",
        "slope_l",
        "slope_wl",
        "nebr",
        "response_name",
    ),
)


@dataclass(frozen=True)
class StepColumnRoles:
    """The column names shared by all steps, and the number of time periods per step.

    ``split`` is the column that identifies the experiment arm. If set, each lot is divided by arm,
    so that differences between arms don't count as within-lot variation.
    """

    response: str = "response"
    lot: str = "lot_id"
    wafer: str = "wafer_id"
    split: str | None = None
    periods: int = 4


def read_step_tables(
    spark: SparkSession,
    table_path: str,
    mapping_path: str,
    roles: StepColumnRoles = StepColumnRoles(),
    csv_options: CsvOptions = CsvOptions(),
) -> tuple[DataFrame, DataFrame]:
    """Read the wafer table and mapping (Parquet or CSV). IDs, tools and chambers stay strings."""
    mapping_cols = ("column_title", "process_step", "block_id", "column_type")
    mapping = read_wafer_table(spark, mapping_path, mapping_cols)
    context_df = mapping.filter(col("column_type").isin(*steps.CONTEXT_TYPES))
    context_cols = collect_distinct_values(
        context_df.dropna(subset="column_title"), "column_title"
    )
    identifiers = {roles.lot, roles.wafer, roles.split, *context_cols}
    return read_wafer_table(spark, table_path, identifiers, csv_options), mapping


class StepReport:
    """Grades all steps of a multi-step wafer table together, using the step as a grouping key.

    The report consists of ``correlations``, ``neighbors`` and ``summary``. The underlying grades
    are computed on first use and cached. If ``indicators`` is given, all other indicators are
    excluded from the analysis; names missing from the mapping are ignored.
    """

    def __init__(
        self,
        table: DataFrame,
        mapping: DataFrame,
        roles: StepColumnRoles = StepColumnRoles(),
        weights: StatisticWeights = grading.STATISTIC_WEIGHTS,
        indicators: Collection[str] | None = None,
    ):
        self.table = table
        self.roles = roles
        self.weights = weights
        self.steps = steps.resolve_steps(table, mapping, indicators)

    @cached_property
    def rows(self) -> DataFrame:
        """One row per step and valid wafer, with its module and time period."""
        return self._step_rows(self._wafers)

    @property
    def observations(self) -> Observations:
        """The observed values for every step, indicator and wafer."""
        return Observations(
            self._wafers,
            expand=lambda wafers: steps.explode_indicator_values(
                self._step_rows(wafers), self.steps
            ),
            keys=grading.INDICATOR_KEYS,
            width=sum(len(step.indicators) for step in self.steps),
        )

    @cached_property
    def grades(self) -> DataFrame:
        """One row per step and indicator, with its class, note, grades and rank."""
        return materialize(grading.grade_indicators(self.observations, self.weights))

    def correlations(self) -> DataFrame:
        """Return the main table: each indicator's grade, fits, duplicate and influence links."""
        return self._with_response_name(self._linked()).select(*REPORT_COLUMNS)

    def overview(self) -> DataFrame:
        """Return each indicator's rank, grade and links, with a sorted array of ``neighbors``."""
        grouped = self.neighbors().groupBy(
            "process_step", col("main_ind").alias("indicator")
        )
        neighbor_lists = grouped.agg(
            sort_array(collect_list("correlated_ind")).alias("neighbors")
        )
        linked = self._linked().join(
            neighbor_lists, list(grading.INDICATOR_KEYS), "left"
        )
        return linked.select(
            *(*grading.INDICATOR_KEYS, "step_rank", "grade", "class", "note"),
            *("nebr", "nebr_infl", "nebr_infl_red"),
            coalesce("neighbors", array()).alias("neighbors"),
        )

    def neighbors(self) -> DataFrame:
        """For each significant indicator, return the correlated indicators in the same step."""
        return self._with_response_name(neighbors.correlated_neighbors(self._raw_pairs))

    def summary(self) -> DataFrame:
        """Count the total and significant indicators per step."""
        return grading.summarize_steps(self.grades)

    def duplicates(self) -> DataFrame:
        """Return the grades with ``nebr``, each indicator's higher-ranked near-duplicate."""
        return neighbors.with_first_duplicate(self.grades, self._raw_pairs)

    def influences(self) -> DataFrame:
        """Return the grades with ``nebr_infl``, the leader explaining each within-module effect."""
        return neighbors.with_influence_leader(
            self.grades, self._pairs.filter("centered")
        )

    def _linked(self) -> DataFrame:
        duplicates = self.duplicates().select(*grading.INDICATOR_KEYS, "nebr")
        return self.influences().join(duplicates, list(grading.INDICATOR_KEYS))

    @cached_property
    def _wafers(self) -> DataFrame:
        roles, lot = self.roles, column(self.roles.lot)
        if roles.split:
            arm = column(roles.split)
            lot = when(arm.isNotNull() & lot.isNotNull(), struct(arm, lot))
        wafer = column(roles.wafer)
        return steps.pack_steps(
            self.table, self.steps, roles.response, wafer_id=wafer, lot=lot
        )

    @cached_property
    def _edges(self) -> list[list[float]]:
        return steps.period_edges(self._wafers, self.steps, self.roles.periods)

    def _step_rows(self, wafers: DataFrame) -> DataFrame:
        return steps.explode_steps(wafers, self.steps, self._edges)

    @cached_property
    def _pairs(self) -> DataFrame:
        """Pairwise correlations per step: raw for significant vs. all, centered among grade > 0."""
        flags_df = self.grades.select(
            *grading.INDICATOR_KEYS, grading.is_significant(), col("grade") > 0
        )
        flags = {row[:2]: row[2:] for row in collect_metadata(flags_df, "indicators")}
        pairings = []
        for step in self.steps:
            step_flags = [
                flags.get((step.name, name), (False, False)) for name in step.indicators
            ]
            all_indices = range(len(step_flags))
            significant, graded = (
                list(compress(all_indices, mask)) for mask in zip(*step_flags)
            )
            if significant:
                pairings.append(
                    PairingSpec(step.name, step.indicators, significant, all_indices)
                )
            if graded:
                pairings.append(
                    PairingSpec(
                        step.name, step.indicators, graded, graded, centered=True
                    )
                )
        return materialize(
            pair_correlations(self.rows, pairings, "module", self.table.count())
        )

    @property
    def _raw_pairs(self) -> DataFrame:
        return self._pairs.filter("NOT centered")

    def _with_response_name(self, df: DataFrame) -> DataFrame:
        return df.withColumn("response_name", lit(self.roles.response))
