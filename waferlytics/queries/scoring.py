"""Queries for wafer parameter scores, their intermediate results and their diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from waferlytics.operators import scoring
from waferlytics.operators.levels import RAW_VIEW
from waferlytics.operators.scoring import CHAMBER, PERIOD
from waferlytics.plans.review import ParameterReview
from waferlytics.plans.scoring import ParameterStudy
from waferlytics.sources.scratch import create_scratch_folder
from waferlytics.sources.tables import read_table


def score_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how reliably each parameter explains the response and identify its confounders."""
    return _load_study(spark, data_dir).scores()


def top_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameters that score above 0.5, highest score first."""
    top = scoring.top_parameters(score_parameters(spark, data_dir))
    return top.select("score_rank", "parameter", "score", "class", "note")


def parameter_at_rank(spark: SparkSession, data_dir: str, rank: int = 10) -> DataFrame:
    """Return the parameter at the given score rank, with its note."""
    selected = scoring.parameter_at_rank(score_parameters(spark, data_dir), rank)
    return selected.select("score_rank", "parameter", "score", "note")


def parameter_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parameter's three fits, both raw and adjusted for chamber, period or both."""
    return _load_study(spark, data_dir).drilldown()


def review_top_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the plot points and lines for each top parameter in all four views."""
    review = ParameterReview(create_scratch_folder(spark, "review"))
    review.store(_load_study(spark, data_dir))
    return _named(review.marks())


def screen_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag empty or constant parameters, which have no explanatory power."""
    return _load_study(spark, data_dir).screen()


def lot_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-lot mean of each parameter and of the response."""
    means = _load_study(spark, data_dir).lot_means()
    return _named(means).select("parameter", "carrier_id", "wafers", "lot_x", "lot_y")


def within_lot_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract the lot mean from each value to isolate wafer-to-wafer variation."""
    residuals = _load_study(spark, data_dir).within_lot_residuals()
    return _named(residuals).select(
        "parameter", "wafer_id", "carrier_id", "wlot_x", "wlot_y"
    )


def quantile_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each wafer to one of four equal-frequency bins of chamber running time."""
    study = _load_study(spark, data_dir)
    return study.table.select(
        "wafer_id",
        study.time_axis.alias("rf_hours"),
        study.period["number"].alias(PERIOD),
        *[study.period[edge].alias(edge) for edge in ("lo", "hi")],
    )


def approx_period_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the four periods' edges from a single quantile sketch, with exact wafer counts."""
    return _load_study(spark, data_dir).approximate_periods()


def normalize_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the chamber and period effects separately from each value, by mean and by median."""
    return _named(_load_study(spark, data_dir).normalized_by_each_factor()).select(
        *("parameter", "factor", "factor_level", "wafer_id", "carrier_id"),
        *("x_norm", "y_norm", "x_norm_median", "y_norm_median"),
    )


def normalize_sequential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the chamber effect and then the period effect from each value."""
    return _named(_load_study(spark, data_dir).normalized().long()).select(
        *("parameter", "wafer_id", "carrier_id", CHAMBER, PERIOD),
        col("x").alias("x_norm"),
        col("y").alias("y_norm"),
    )


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the response on each parameter across all wafers, ignoring lots."""
    return _load_study(spark, data_dir).linear_fits()


def three_level_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the response on each parameter across wafers, across lots and within lots."""
    return _load_study(spark, data_dir).three_level_fits()


def variance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each parameter's variation into between-lot and within-lot components."""
    fits = _load_study(spark, data_dir).fits(RAW_VIEW)
    return fits.select(
        "parameter", "sigma_lot", "sigma_wlot", "lot_ratio", "wlot_ratio"
    )


def grouped_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-level fits per chamber and per period."""
    return (
        _load_study(spark, data_dir)
        .grouped_fits()
        .filter(col("factor") != RAW_VIEW.name)
    )


def significance_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parameter's score and fits, both raw and adjusted for each factor."""
    scores = _scores_by_factor(spark, data_dir)
    return scores.select("parameter", "factor", "score", *scoring.SCORE_METRICS)


def split_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of per-chamber and per-period slopes with the pooled slope's sign."""
    votes = _scores_by_factor(spark, data_dir).filter(col("factor") != RAW_VIEW.name)
    return votes.select(
        "parameter", "factor", "pooled_slope", "levels", "votes", "weight"
    )


def classify_confounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each parameter as strong or marginal, and as confounded or masked by a factor."""
    score_columns = (
        "base_score",
        "chamber_score",
        "period_score",
        "adj_score",
        "best_score",
    )
    return (
        _load_study(spark, data_dir)
        .score_details()
        .select("parameter", *score_columns, "class", "note")
    )


def anova_oneway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA on each parameter and the response, by chamber and by period."""
    return _load_study(spark, data_dir).anova()


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per chamber and per period."""
    return _load_study(spark, data_dir).boxes()


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per chamber from approximate quartiles."""
    boxes = _load_study(spark, data_dir).boxes([CHAMBER], approximate=True)
    return boxes.drop("factor").withColumnRenamed("factor_level", CHAMBER)


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wafers with values outside the box plot whiskers of their chamber or period."""
    return _load_study(spark, data_dir).box_outliers()


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parameter and the response as a time series per chamber."""
    return _load_study(spark, data_dir).trends()


def fit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 50 points on each regression line: pooled, per chamber and per period."""
    return _load_study(spark, data_dir).fit_lines()


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wafer, lot and within-lot points used to fit the regression lines, by chamber."""
    return _named(_load_study(spark, data_dir).scatter_points())


def _load_study(spark: SparkSession, data_dir: str) -> ParameterStudy:
    return ParameterStudy(read_table(spark, data_dir, "wafer_params"))


def _scores_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _load_study(spark, data_dir).view_scores().withColumnRenamed("view", "factor")
    )


def _named(df: DataFrame) -> DataFrame:
    """Rename ``lot`` back to ``carrier_id``, its column name in the wafer table."""
    return df.withColumnRenamed("lot", "carrier_id")
