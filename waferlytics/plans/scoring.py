"""Score process parameters by how well they explain a response, with supporting diagnostics."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from waferlytics.functions.values import (
    column,
    to_finite_double,
    string_array_literal,
    coerce_to_timestamp,
)
from waferlytics.functions.weights import StatisticWeights
from waferlytics.operators import diagnostics, scoring
from waferlytics.operators.centering import center
from waferlytics.operators.levels import RAW_VIEW, View, fit_levels, unpivot_levels
from waferlytics.operators.moments import linear_fits
from waferlytics.operators.partitioning import spread
from waferlytics.operators.periods import (
    approximate_periods,
    quantile_period,
    time_axis,
)
from waferlytics.operators.quantiles import (
    QUARTILES,
    approximate_group_quantiles,
    group_quantiles,
)
from waferlytics.operators.reshaping import by_factor_level, unpivot, with_blank_row
from waferlytics.operators.scoring import CHAMBER, FACTORS, PERIOD
from waferlytics.operators.wafers import Wafers, screen_parameters
from waferlytics.sources.scratch import materialize
from waferlytics.sources.wafer_csv import CsvOptions, read_wafer_table

SCORE_COLUMNS = (
    *("parameter", "score", *scoring.SCORE_METRICS, "class", "note"),
    *("adj_score", "best_score", "base_score", "score_unweighted"),
)

DRILLDOWN_VIEWS = (
    View("raw"),
    *[View(factor, remove=(factor,)) for factor in FACTORS],
    View("both", remove=FACTORS),
)


@dataclass(frozen=True)
class WaferColumnRoles:
    """Maps analysis roles to the column names of a wide wafer table.

    ``time_axis`` is split into ``periods`` equal-frequency bins. It may be a timestamp, or a
    counter such as the chamber's running hours since maintenance.
    """

    response: str = "response"
    lot: str = "carrier_id"
    wafer: str = "wafer_id"
    chamber: str = "tool_chamber"
    start_time: str = "start_time"
    time_axis: str = "step10_rf_hours_avg"
    parameter_prefix: str = "step"
    periods: int = 4

    @property
    def identifiers(self) -> tuple[str, ...]:
        """The ID columns, which are read as strings even if their values look numeric."""
        return self.lot, self.wafer, self.chamber


class ParameterStudy:
    """Analyzes the parameters of one wafer table against one response.

    Each analysis returns a DataFrame covering all parameters. Regardless of the input column names,
    results use ``lot`` for the lot, ``tool_chamber`` for the chamber and ``time_cut`` for the
    period. A role's column is required only by the analyses that use it.
    """

    def __init__(
        self,
        table: DataFrame,
        roles: WaferColumnRoles = WaferColumnRoles(),
        parameters: Sequence[str] | None = None,
    ):
        self.table = table
        self.roles = roles
        self.parameters = parameters or [
            name for name in table.columns if name.startswith(roles.parameter_prefix)
        ]

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        path: str,
        roles: WaferColumnRoles = WaferColumnRoles(),
        csv_options: CsvOptions = CsvOptions(),
    ) -> "ParameterStudy":
        """Create a study from the table at ``path``, stored as Parquet or as CSV with a header."""
        return cls(read_wafer_table(spark, path, roles.identifiers, csv_options), roles)

    def only(
        self, parameter: str | int, weights: StatisticWeights = scoring.SUFFIX_WEIGHTS
    ) -> "ParameterStudy":
        """Return a study of one parameter, selected by name or zero-based weighted score rank."""
        if isinstance(parameter, int) and 0 <= parameter < len(self.parameters):
            parameter = (
                scoring.parameter_at_rank(self.scores(weights), parameter)
                .first()
                .parameter
            )
        if parameter not in self.parameters:
            raise ValueError(f"there is no parameter {parameter!r}")
        return ParameterStudy(self.table, self.roles, [parameter])

    @cached_property
    def period(self) -> Column:
        """The period of each row of ``table``: a struct of ``number``, ``lo`` and ``hi``."""
        return quantile_period(self.table, self.time_axis, self.roles.periods)

    @property
    def time_axis(self) -> Column:
        """The position of each row of ``table`` on the time axis."""
        return time_axis(self.table, self.roles.time_axis)

    def wafers(self, *context: str) -> Wafers:
        """Return the packed table with any of ``wafer_id``, ``lot``, ``start_time`` and factors."""
        roles = self.roles
        column_builders = {
            "wafer_id": lambda: column(roles.wafer),
            "lot": lambda: column(roles.lot),
            "start_time": lambda: coerce_to_timestamp(self.table, roles.start_time),
            CHAMBER: lambda: column(roles.chamber),
            PERIOD: lambda: self.period["number"],
        }
        response = to_finite_double(self.table, roles.response)
        context_cols = {name: column_builders[name]() for name in context}
        return Wafers.select(self.table, self.parameters, response, **context_cols)

    def fits(self, *views: View) -> DataFrame:
        """Run ``fit_levels`` for every parameter under the given views."""
        factors = [f for f in FACTORS if any(f in view.factors for view in views)]
        return fit_levels(self.wafers("lot", *factors).observations(), views)

    def scores(self, weights: StatisticWeights = scoring.SUFFIX_WEIGHTS) -> DataFrame:
        """Return each parameter's score, raw fit statistics and confounding."""
        return self.score_details(weights).select(*SCORE_COLUMNS)

    def score_details(
        self, weights: StatisticWeights = scoring.SUFFIX_WEIGHTS
    ) -> DataFrame:
        """Return the score table, including the score and slope vote for each factor."""
        return scoring.combine_views(self.view_scores(), self.roles.chamber, weights)

    def view_scores(self) -> DataFrame:
        """Compute each parameter's score and slope vote, raw and with each factor removed."""
        return scoring.score_views(self.fits(*scoring.SCORE_VIEWS), ["parameter"])

    def linear_fits(self) -> DataFrame:
        """Fit a simple linear regression per parameter over all wafers, even those with no lot."""
        return linear_fits(
            self.wafers().transform(with_blank_row).long(), ["parameter"]
        )

    def three_level_fits(self) -> DataFrame:
        """Fit each parameter across wafers, across lot means and within lots."""
        return unpivot_levels(self.fits(RAW_VIEW), "parameter")

    def drilldown(self) -> DataFrame:
        """Compute the three-level fits raw and with chamber, period and both effects removed."""
        return unpivot_levels(self.fits(*DRILLDOWN_VIEWS), "parameter", "view")

    def view_points(self) -> DataFrame:
        """Return the non-null (x, y) pairs used by each fit in ``drilldown``.

        A wafer's ``group_name`` is its period in the view with the period effect removed, and its
        chamber otherwise. Lot-level points have a null ``wafer_id`` and ``group_name``.
        """
        wafers = self._in_drilldown_views
        means = [avg(axis).alias(axis) for axis in "xy"]
        points = _union_levels(
            wafer=wafers.long(),
            lot=wafers.long().groupBy("parameter", "view", "lot").agg(*means),
            within_lot=wafers.centered(["view", "lot"]).long(),
        )
        return points.select(
            "parameter", "view", "level", "lot", "wafer_id", "group_name", "x", "y"
        )

    def view_lines(
        self, fits: DataFrame, points: int = diagnostics.LINE_POINTS
    ) -> DataFrame:
        """Generate points on each line in ``fits`` (from ``drilldown``) over its view's range."""
        ranges = diagnostics.level_ranges(
            self._in_drilldown_views.long(), ["parameter", "view"]
        )
        lines = diagnostics.fit_lines(fits, ranges, points)
        return lines.select("parameter", "view", "level", "point_no", "x", "y")

    def grouped_fits(self) -> DataFrame:
        """Compute the three-level fits per chamber, per period, and pooled (factor ``none``)."""
        fits = self.fits(*[View(factor, group_by=factor) for factor in FACTORS])
        is_grouped = col("group").isNotNull()
        factor_cols = {
            "factor": when(is_grouped, col("view")).otherwise(RAW_VIEW.name),
            "factor_level": coalesce("group", lit("")),
        }
        deduplicated = fits.filter(is_grouped | (col("view") == CHAMBER))
        return unpivot_levels(
            deduplicated.withColumns(factor_cols), "parameter", *factor_cols
        )

    def fit_lines(self, points: int = diagnostics.LINE_POINTS) -> DataFrame:
        """Generate points on the regression line of each fit in ``grouped_fits``."""
        ranges = diagnostics.level_ranges(self.wafers("lot").long())
        lines = diagnostics.fit_lines(self.grouped_fits(), ranges, points)
        return lines.select(
            "parameter", "level", "factor", "factor_level", "point_no", "x", "y"
        )

    def scatter_points(
        self, factor: str = CHAMBER, remove: Sequence[str] = ()
    ) -> DataFrame:
        """Return the data points of the three-level fits, labeled with their factor level.

        ``remove`` lists the factors whose effects are removed first, as in ``drilldown``.
        """
        wafers = self.normalized(remove, *{factor} - set(remove))
        points = _union_levels(
            wafer=wafers.long().dropna(subset="lot"),
            lot=diagnostics.lot_mean_points(wafers.long(), factor),
            within_lot=wafers.centered(["lot"]).long(),
        )
        factor_level = col(factor).cast("string").alias("factor_level")
        return points.select(
            "parameter", "level", factor_level, "lot", "wafer_id", "x", "y"
        )

    def normalized(self, factors: Sequence[str] = FACTORS, *context: str) -> Wafers:
        """Mean-center the wafers by each factor in sequence.

        Wafers with a null lot are dropped before each factor after the first, to match the fits.
        """
        wafers = self.wafers("wafer_id", "lot", *factors, *context)
        for index, factor in enumerate(factors):
            if index:
                wafers = wafers.transform(lambda df: df.dropna(subset="lot"))
            wafers = wafers.centered([factor])
        return wafers

    def normalized_by_each_factor(self) -> DataFrame:
        """Return mean-centered and median-centered values, per chamber and per period."""
        wafers = self.wafers("wafer_id", "lot", *FACTORS).transform(spread)
        wafers = wafers.transform(by_factor_level, FACTORS)
        group_keys = ["factor", "factor_level"]
        centered_df = center(wafers.table, group_keys, "median", into="by_median")
        centered_df = center(centered_df, group_keys, "mean", into="by_mean")
        (y, xs), (y_median, xs_median) = wafers.split("by_mean"), wafers.split(
            "by_median"
        )
        return unpivot(
            centered_df.withColumns({"y_norm": y, "y_norm_median": y_median}),
            [*wafers.context, "y_norm", "y_norm_median"],
            parameter=string_array_literal(wafers.parameters),
            x_norm=xs,
            x_norm_median=xs_median,
        )

    def lot_means(self) -> DataFrame:
        """Compute the ``wafers`` count and the means ``lot_x``, ``lot_y`` per parameter and lot."""
        by_lot = (
            self.wafers("lot").long().dropna(subset="lot").groupBy("parameter", "lot")
        )
        return by_lot.agg(
            count("*").alias("wafers"), avg("x").alias("lot_x"), avg("y").alias("lot_y")
        )

    def within_lot_residuals(self) -> DataFrame:
        """Compute residuals from the lot means, ``wlot_x``, ``wlot_y``, per parameter and wafer."""
        residuals = self.wafers("wafer_id", "lot").centered(["lot"]).long()
        return residuals.withColumnsRenamed({"x": "wlot_x", "y": "wlot_y"})

    def screen(self) -> DataFrame:
        """Flag the parameters that are empty or constant."""
        return screen_parameters(self.wafers())

    def anova(self, factors: Sequence[str] = FACTORS) -> DataFrame:
        """Run a one-way ANOVA per factor for each parameter and the response."""
        values = self._by_level(
            self.wafers(*factors).transform(with_blank_row), factors
        )
        return diagnostics.anova_oneway(values, ["variable", "factor"], "factor_level")

    def boxes(
        self, factors: Sequence[str] = FACTORS, *, approximate: bool = False
    ) -> DataFrame:
        """Compute box plot statistics per factor level for each parameter and the response."""
        return diagnostics.box_stats(*self._quartiled(factors, approximate))

    def box_outliers(
        self, factors: Sequence[str] = FACTORS, *, approximate: bool = False
    ) -> DataFrame:
        """Return the wafers and values that fall outside the whiskers of ``boxes``."""
        return diagnostics.box_outliers(
            *self._quartiled(factors, approximate, "wafer_id")
        )

    def trends(self, factor: str = CHAMBER) -> DataFrame:
        """Return a time series per factor level for each parameter and the response."""
        observations = (
            self.wafers("wafer_id", "start_time", factor).transform(spread).long()
        )
        max_rows = self.table.count() * len(self.parameters)
        return diagnostics.trend_series(observations, factor, max_rows)

    def approximate_periods(self) -> DataFrame:
        """Estimate period boundaries from a single quantile sketch, with exact wafer counts."""
        return approximate_periods(self.table, self.time_axis, self.roles.periods)

    @cached_property
    def _in_drilldown_views(self) -> Wafers:
        """Wafers with a non-null lot, repeated per ``view`` with that view's effects removed."""
        view_dfs = []
        for view in DRILLDOWN_VIEWS:
            group_col = PERIOD if view.name == PERIOD else CHAMBER
            df = self.normalized(view.remove, group_col).table.dropna(subset="lot")
            label_cols = {
                "view": lit(view.name),
                "group_name": col(group_col).cast("string"),
            }
            view_dfs.append(
                df.withColumns(label_cols).select(
                    *label_cols, "wafer_id", "lot", "values"
                )
            )
        return Wafers(
            materialize(reduce(DataFrame.union, view_dfs)), tuple(self.parameters)
        )

    def _by_level(self, wafers: Wafers, factors: Sequence[str]) -> DataFrame:
        by_level = wafers.transform(spread).transform(by_factor_level, factors)
        return by_level.variables(self.roles.response)

    def _quartiled(
        self, factors: Sequence[str], approximate: bool, *context: str
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return the values by factor level, their quartiles, and the join keys."""
        keys = ["variable", "factor", "factor_level"]
        values = self._by_level(self.wafers(*factors, *context), factors)
        values = values.dropna(subset="factor_level")
        if approximate:
            return values, approximate_group_quantiles(values, keys, QUARTILES), keys
        return (
            values,
            group_quantiles(values, keys, QUARTILES, self.table.count()),
            keys,
        )


def _union_levels(**points: DataFrame) -> DataFrame:
    """Union the DataFrames, each labeled with its ``level``, and drop rows with a null x or y."""
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        [df.withColumn("level", lit(level)) for level, df in points.items()],
    )
    return combined_df.dropna(subset=["x", "y"])
