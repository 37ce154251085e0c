"""Regressions of a response on many parameters across wafers, across lots and within lots.

*Observations* are in long format: the key columns that identify a parameter, ``lot``, any factor
columns, and nullable ``x`` and ``y``. They are aggregated into *cells*, one per parameter, lot and
combination of factor levels, so downstream cost does not depend on lot size.
Removing a factor's effect only shifts a cell's means, so every view of the data is derived from
the same cells, in one plan whose shuffles don't depend on the number of parameters or views.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    isnotnull,
    lag,
    row_number,
    struct,
    try_divide,
    when,
)

from waferlytics.functions.statistics import has_variance
from waferlytics.operators.joins import join_lookup
from waferlytics.operators.moments import (
    FIT_METRICS,
    PAIR_MOMENT_EXPRS,
    merge_moments,
    with_line_fit,
)
from waferlytics.operators.partitioning import aggregate_by_key, spread

LEVELS = ("wafer", "lot", "within_lot")


@dataclass(frozen=True)
class View:
    """Configuration for how observations are adjusted and grouped before fitting.

    ``remove``: factors whose level means are subtracted, in order. Rows with a null level are
    excluded. The first factor's means use all its rows, later ones only the rows in the fit.
    ``group_by``: a factor whose levels are also fitted separately.
    ``split_lots_by``: a factor that splits every lot into one sublot per level.
    ``keep_unknown_lot``: treat rows with a null lot as a single lot instead of excluding them.
    """

    name: str
    remove: tuple[str, ...] = ()
    group_by: str | None = None
    split_lots_by: str | None = None
    keep_unknown_lot: bool = False

    @property
    def factors(self) -> set[str]:
        """The factor columns required by this view."""
        return {*self.remove, self.group_by, self.split_lots_by} - {None}

    @property
    def includes(self) -> str:
        """SQL predicate on the factors and ``has_lot`` that selects the rows in this view."""
        not_null_conditions = [f"{factor} IS NOT NULL" for factor in self.remove]
        return " AND ".join(
            ["true" if self.keep_unknown_lot else "has_lot", *not_null_conditions]
        )


RAW_VIEW = View("none")


@dataclass(frozen=True)
class Observations:
    """Observations in wide format; ``expand(rows)`` converts them to long format.

    ``rows`` has a ``lot`` column and stores a wafer's ``width`` values in one row, which makes it
    several times cheaper to shuffle. ``keys`` are the columns that identify a parameter.
    """

    rows: DataFrame
    expand: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    width: int

    def long(self) -> DataFrame:
        """Return the observations in long format, with one row per wafer and parameter."""
        return self.expand(spread(self.rows))


def fit_levels(
    observations: Observations, views: Sequence[View] = (RAW_VIEW,), min_points: int = 3
) -> DataFrame:
    """Fit all levels, returning one row per parameter, ``view`` and ``group``.

    ``wafer``, ``lot`` and ``within_lot`` are fit structs. The row pooled over all groups has a null
    ``group``. On that row, ``sigma_lot`` and ``sigma_wlot`` are the between-lot and within-lot
    standard deviations of x, and ``lot_ratio`` and ``wlot_ratio`` their ratios to the total spread.
    """
    keys = observations.keys
    factors = sorted(set().union(*(view.factors for view in views)))
    cells = aggregate_by_key(
        observations.rows,
        "lot",
        lambda df: aggregate_lot_cells(observations.expand(df), keys, factors),
        # The task that aggregates a cell also sorts one copy of it per view.
        observations.width * len(views),
    )
    if any(view.remove for view in views):
        stratum = struct(*keys, *factors, "has_lot").alias("stratum")
        effects = factor_effects(
            stratum_means(observations.long(), keys, factors), keys, views
        )
        effects = effects.select(stratum, effects.colRegex("`[xy]_effect_.*`"))
        cells = join_lookup(cells.select("*", stratum), effects, ["stratum"])
    return fit_cells(cells, keys, views, min_points)


def aggregate_lot_cells(
    long_df: DataFrame, keys: Sequence[str], factors: Sequence[str] = ()
) -> DataFrame:
    """Aggregate observations into cells. This is a plain aggregation, so it supports streaming.

    Means skip only their own nulls while fits need complete pairs, so each cell stores
    separate statistics for x, for y and for the complete pairs.
    """
    agg_exprs = (
        *(
            "count(x) AS x_count",
            "avg(x) AS x_mean",
            "var_pop(x) * count(x) AS x_squares",
        ),
        *("count(y) AS y_count", "avg(y) AS y_mean"),
        *PAIR_MOMENT_EXPRS,
        "lot IS NOT NULL AS has_lot",
    )
    return long_df.groupBy("lot", *keys, *factors).agg(*map(expr, agg_exprs))


def fit_cells(
    cells: DataFrame,
    keys: Sequence[str],
    views: Sequence[View] = (RAW_VIEW,),
    min_points: int = 3,
) -> DataFrame:
    """Run the fitting stage of ``fit_levels`` on precomputed or incrementally updated cells."""
    partial_moments = _level_partial_moments(
        _with_lot_means(_expand_by_view(cells, keys, views), keys), keys
    )
    fits = with_line_fit(
        merge_moments(partial_moments, [*keys, "view", "group", "level"]), min_points
    )
    # The rows per parameter no longer grow with the wafer count, and need no further shuffle.
    return _pivot_levels(fits.repartition(*keys), keys)


def unpivot_levels(fits: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the output of ``fit_levels`` into ``id_cols``, ``level`` and the fit metrics."""
    unpivoted = fits.unpivot(list(id_cols), list(LEVELS), "level", "fit")
    return unpivoted.select(
        *id_cols, "level", *[f"fit.{metric}" for metric in FIT_METRICS]
    )


def _effect_sql(variable: str, factors: tuple[str, ...]) -> str:
    """Return the SQL expression for the cumulative effect of the factors on x or y."""
    return "_".join([variable, "effect", *factors]) if factors else "0D"


def stratum_means(
    long_df: DataFrame,
    keys: Sequence[str],
    factors: Sequence[str],
    variables: str = "xy",
) -> DataFrame:
    """Compute each variable's count and mean per parameter and combination of factor levels."""
    counts = [count(variable).alias(f"{variable}_count") for variable in variables]
    means = [avg(variable).alias(f"{variable}_mean") for variable in variables]
    return long_df.groupBy(*keys, *factors, isnotnull("lot").alias("has_lot")).agg(
        *counts, *means
    )


def factor_effects(
    strata: DataFrame, keys: Sequence[str], views: Sequence[View], variables: str = "xy"
) -> DataFrame:
    """Add the factor effects that the views remove to the output of ``stratum_means``."""
    strata = strata.repartition(*keys)
    view_by_prefix = {
        view.remove[: n + 1]: view for view in views for n in range(len(view.remove))
    }
    for prefix, view in view_by_prefix.items():
        level_window = f"OVER (PARTITION BY {', '.join([*keys, prefix[-1]])})"
        effects = []
        for variable in variables:
            prior_effect = _effect_sql(variable, prefix[:-1])
            weight = f"if({view.includes if len(prefix) > 1 else 'true'}, {variable}_count, 0)"
            residual_sum = (
                f"sum({weight} * ({variable}_mean - {prior_effect})) {level_window}"
            )
            mean = f"try_divide({residual_sum}, sum({weight}) {level_window})"
            effects.append(
                f"{prior_effect} + {mean} AS {_effect_sql(variable, prefix)}"
            )
        strata = strata.selectExpr("*", *effects)
    return strata


def _expand_by_view(
    cells: DataFrame, keys: Sequence[str], views: Sequence[View]
) -> DataFrame:
    """Replicate each cell per view and subtract the view's factor effects from its means.

    Cells excluded by a view are kept with zero counts, so that no parameter is dropped.
    """
    view_structs = [f"""struct(
            '{view.name}' AS view,
            int({view.includes}) AS weight,
            if({view.includes}, string({view.group_by or "NULL"}), NULL) AS group,
            string({view.split_lots_by or "NULL"}) AS sublot,
            {_effect_sql("x", view.remove)} AS dx,
            {_effect_sql("y", view.remove)} AS dy)""" for view in views]
    sum_cols = ("n", "x_count", "y_count", "x_squares", "sxx", "syy", "sxy")
    return cells.selectExpr(
        "*", f"inline(array({', '.join(view_structs)}))"
    ).selectExpr(
        *(*keys, "lot", "view", "group", "sublot"),
        *[f"{name} * weight AS {name}" for name in sum_cols],
        *(
            "mx - dx AS mx",
            "x_mean - dx AS x_mean",
            "my - dy AS my",
            "y_mean - dy AS y_mean",
        ),
        "x_mean * x_mean + try_divide(x_squares, x_count) AS x_scale",
        "y_mean * y_mean + zeroifnull(try_divide(syy, n)) AS y_scale",
    )


def _with_lot_means(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the lot means, and flag the first cell of each lot and of each group within a lot.

    The window covers a lot's cells (at most one per chamber and period), not its wafers.
    """
    ordered_window = Window.partitionBy("lot", *keys, "view", "sublot").orderBy("group")
    lot_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {
        "opens_lot": row_number().over(ordered_window) == 1,
        "opens_group": ~lag("group").over(ordered_window).eqNullSafe(col("group")),
    }
    for variable in "xy":
        total = expr(f"sum({variable}_count * {variable}_mean)").over(lot_window)
        columns[f"lot_{variable}"] = try_divide(
            total, F.sum(f"{variable}_count").over(lot_window)
        )
        columns[f"{variable}_scale"] = F.max(f"{variable}_scale").over(lot_window)
    return cells.withColumns(columns)


def _level_partial_moments(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each cell's partial moments for the three levels and the two spreads of x."""
    pair_moments = {"n": "n", "sxx": "sxx", "syy": "syy", "sxy": "sxy"}
    wafer = {"level": "'wafer'", "mx": "mx", "my": "my", **pair_moments}
    within_lot = {
        "level": "'within_lot'",
        "mx": "mx - lot_x",
        "my": "my - lot_y",
        **pair_moments,
    }
    lot = {
        "level": "'lot'",
        "mx": "lot_x",
        "my": "lot_y",
        "n": "nvl2(lot_x + lot_y, 1, 0)",
    }
    parts = [
        wafer,
        within_lot,
        lot | {"adds": "opens_lot"},
        wafer | {"adds": "group IS NOT NULL", "group": "group"},
        within_lot | {"adds": "group IS NOT NULL", "group": "group"},
        lot | {"adds": "opens_group", "group": "group"},
        {
            "level": "'lot_spread'",
            "adds": "opens_lot",
            "mx": "lot_x",
            "n": "nvl2(lot_x, 1, 0)",
        },
        {
            "level": "'wlot_spread'",
            "mx": "x_mean - lot_x",
            "n": "x_count",
            "sxx": "x_squares",
        },
    ]
    defaults = {"adds": "true", "group": "NULL"}

    # Selecting each field by part index avoids building a boxed struct for every part.
    def build_case_expr(name: str) -> str:
        values = [part.get(name, defaults.get(name, "0")) for part in parts]
        cases = " ".join(
            f"WHEN {index} THEN {value}" for index, value in enumerate(values)
        )
        return f"CASE part {cases} END AS {name}"

    fields = map(
        build_case_expr,
        ("adds", "level", "group", "n", "mx", "my", "sxx", "syy", "sxy"),
    )
    return (
        cells.selectExpr("*", f"explode(sequence(0, {len(parts) - 1})) AS part")
        .selectExpr(*keys, "view", "x_scale", "y_scale", *fields)
        .filter("adds")
        .selectExpr("*", "n * x_scale AS x_size", "n * y_scale AS y_size")
    )


def _pivot_levels(fits: DataFrame, keys: Sequence[str]) -> DataFrame:
    pivot_exprs = (
        *[
            f"first(fit) FILTER (WHERE level = '{level}') AS {level}"
            for level in LEVELS
        ],
        "first(sqrt(try_divide(sxx, n - 1))) FILTER (WHERE level = 'lot_spread') AS sigma_lot",
        "first(sqrt(try_divide(sxx, n - 1))) FILTER (WHERE level = 'wlot_spread') AS sigma_wlot",
        "first(try_divide(x_size, n)) FILTER (WHERE level = 'wlot_spread') AS x_scale",
    )
    total_spread = expr("sigma_lot + 2 * sigma_wlot")
    return (
        fits.groupBy(*keys, "view", "group")
        .agg(*map(expr, pivot_exprs))
        .withColumn(
            "spread", when(has_variance(total_spread**2, col("x_scale")), total_spread)
        )
        .selectExpr(
            "* EXCEPT (x_scale, spread)",
            "2 * sigma_lot / spread AS lot_ratio",
            "2 * sigma_wlot / spread AS wlot_ratio",
        )
    )
