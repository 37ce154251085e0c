"""Subcommands that analyse wafer tables: parameter scores, the step report and yield models."""

from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from waferlytics.cli.options import (
    add_command,
    add_dataclass_options,
    add_output_option,
    add_schedule_options,
    write_or_show_tables,
    read_dataclass_options,
    read_schedule,
)
from waferlytics.functions.significance import score_sort_order
from waferlytics.functions.weights import StatisticWeights
from waferlytics.models.boosting import BoostingSettings
from waferlytics.models.tuning import SearchBudget
from waferlytics.models.yield_model import YieldModel
from waferlytics.operators.grading import STATISTIC_WEIGHTS
from waferlytics.operators.scoring import SUFFIX_WEIGHTS
from waferlytics.plans.review import ParameterReview
from waferlytics.plans.scoring import ParameterStudy, WaferColumnRoles
from waferlytics.plans.step_report import StepReport, StepColumnRoles, read_step_tables
from waferlytics.plans.yield_prediction import (
    DEFAULT_MODEL_NAME,
    LOSSES,
    YieldRoles,
    YieldStudy,
    predict_new_wafers,
)
from waferlytics.sources.files import Location
from waferlytics.sources.scratch import materialize
from waferlytics.sources.wafer_csv import CsvOptions, read_wafer_table
from waferlytics.streaming.runner import SnapshotStore, read_inbox
from waferlytics.streaming.wafers import predict_stream, track_three_level_fits


def add_commands(subparsers) -> None:
    """Register this module's subcommands."""
    parser = _add_table_command(subparsers, score, WaferColumnRoles)
    _add_weight_options(parser, SUFFIX_WEIGHTS)
    add_output_option(parser)

    parser = _add_table_command(subparsers, drilldown, WaferColumnRoles)
    parameter_group = parser.add_mutually_exclusive_group(required=True)
    parameter_group.add_argument("--parameter", help="the parameter's name")
    parameter_group.add_argument(
        "--rank", dest="parameter", type=int, help="its score rank, from 0"
    )
    _add_weight_options(parser, SUFFIX_WEIGHTS)
    add_output_option(parser)

    parser = _add_table_command(subparsers, review, WaferColumnRoles)
    parser.add_argument(
        "--parameters", nargs="+", default=[], help="parameters by name"
    )
    parser.add_argument(
        "--ranks", nargs="+", type=int, default=[], help="and by rank, from 0"
    )
    parser.add_argument("--out", required=True, help="new folder for the tables")
    _add_weight_options(parser, SUFFIX_WEIGHTS)

    parser = _add_table_command(subparsers, step_report, StepColumnRoles)
    parser.add_argument("mapping", help="the column mapping, as Parquet or CSV")
    parser.add_argument(
        "--indicators", nargs="*", help="report on these alone; by default on all"
    )
    _add_weight_options(parser, STATISTIC_WEIGHTS)
    add_output_option(parser)

    parser = _add_table_command(subparsers, train, YieldRoles, BoostingSettings)
    parser.add_argument(
        "--model", required=True, help="new folder for the model and its report"
    )
    parser.add_argument("--loss", choices=LOSSES, default="squared")
    parser.add_argument("--remove-outliers", action="store_true")

    add_output_option(
        _add_table_command(subparsers, tune, YieldRoles, BoostingSettings, SearchBudget)
    )

    parser = _add_table_command(subparsers, predict, YieldRoles)
    _add_model_options(parser)
    add_output_option(parser)

    _add_stream_command(subparsers, stream_fits, WaferColumnRoles)
    _add_model_options(_add_stream_command(subparsers, stream_predict, YieldRoles))


def score(spark: SparkSession, options: Namespace) -> None:
    """Score every parameter by how reliably it explains the response."""
    scores_df = _load_parameter_study(spark, options).scores(_weights(options))
    write_or_show_tables(
        options, scores=scores_df.orderBy(*score_sort_order("score", "parameter"))
    )


def drilldown(spark: SparkSession, options: Namespace) -> None:
    """Explain one parameter's score: its fits, tests and the data for its charts."""
    study = _load_parameter_study(spark, options).only(
        options.parameter, _weights(options)
    )
    fits_df = materialize(study.drilldown())
    write_or_show_tables(
        options,
        fits=fits_df,
        grouped_fits=study.grouped_fits(),
        anova=study.anova(),
        boxes=study.boxes(),
        trends=study.trends(),
        lines=study.fit_lines(),
        points=study.scatter_points(),
        view_lines=study.view_lines(fits_df),
        view_points=study.view_points(),
    )


def review(spark: SparkSession, options: Namespace) -> None:
    """Store the ranked scores, and all chart data of the top or the chosen parameters."""
    study = _load_parameter_study(spark, options)
    selected_parameters = options.parameters + options.ranks
    ParameterReview(Location(spark, options.out)).store(
        study, selected_parameters or None, _weights(options)
    )


def step_report(spark: SparkSession, options: Namespace) -> None:
    """Grade the indicators of every process step and link the redundant ones."""
    roles = read_dataclass_options(options, StepColumnRoles)
    tables = read_step_tables(
        spark, options.table, options.mapping, roles, _get_csv_options(options)
    )
    report = StepReport(*tables, roles, _weights(options), options.indicators)
    sort_order = score_sort_order("grade", "indicator")
    write_or_show_tables(
        options,
        correlations=report.correlations().orderBy("process_step", *sort_order),
        neighbors=report.neighbors(),
        summary=report.summary(),
    )


def train(spark: SparkSession, options: Namespace) -> None:
    """Train the yield model, evaluate it on a holdout and store it."""
    study = _load_yield_study(spark, options)
    if options.remove_outliers:
        study = study.without_outliers()
    study.train_and_store(
        options.model, read_dataclass_options(options, BoostingSettings), options.loss
    )


def tune(spark: SparkSession, options: Namespace) -> None:
    """Tune the yield model's hyperparameters; of the boosting options, only trees and seed apply."""
    study = _load_yield_study(spark, options)
    trials_df = study.tune(
        read_dataclass_options(options, BoostingSettings),
        read_dataclass_options(options, SearchBudget),
    )
    write_or_show_tables(options, trials=trials_df)


def predict(spark: SparkSession, options: Namespace) -> None:
    """Predict the yield of new wafers with a stored model."""
    model = YieldModel.load(spark, options.model)
    roles = read_dataclass_options(options, YieldRoles)
    wafers_df = read_wafer_table(
        spark, options.table, roles.identifiers, _get_csv_options(options)
    )
    predictions_df = predict_new_wafers(model, wafers_df, options.name, roles)
    write_or_show_tables(
        options, predictions=predictions_df, importance=model.importances(spark)
    )


def stream_fits(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update each parameter's wafer, lot and within-lot fits as wafers arrive."""
    store = SnapshotStore(Location(spark, options.out))
    roles = read_dataclass_options(options, WaferColumnRoles)
    wafers_df = _read_input_stream(spark, options, roles.identifiers)
    track_three_level_fits(
        wafers_df, store, read_schedule(options), roles
    ).awaitTermination()


def stream_predict(spark: SparkSession, options: Namespace) -> None:
    """Predict the yield of wafers as their test results arrive."""
    model = YieldModel.load(spark, options.model)
    roles = read_dataclass_options(options, YieldRoles)
    wafers_df = _read_input_stream(spark, options, roles.identifiers)
    query = predict_stream(
        wafers_df, model, options.out, read_schedule(options), options.name, roles
    )
    query.awaitTermination()


def _add_table_command(subparsers, handler, *settings_classes: type) -> ArgumentParser:
    parser = add_command(subparsers, handler)
    parser.add_argument(
        "table", help="the wafer table, as Parquet or as CSV with a header"
    )
    parser.add_argument(
        "--schema", help="a CSV table's columns, as in 'lot string, x double'"
    )
    parser.add_argument(
        "--multiline",
        action=BooleanOptionalAction,
        help="whether CSV cells hold line breaks; by default a pass finds out",
    )
    for settings_cls in settings_classes:
        add_dataclass_options(parser, settings_cls)
    return parser


def _add_stream_command(subparsers, handler, roles_cls: type) -> ArgumentParser:
    parser = add_command(subparsers, handler)
    add_schedule_options(parser)
    parser.add_argument(
        "--like", required=True, help="a table with the arriving files' schema"
    )
    parser.add_argument(
        "--out", required=True, help="folder in which the result is kept"
    )
    add_dataclass_options(parser, roles_cls)
    return parser


def _add_model_options(parser: ArgumentParser) -> None:
    parser.add_argument("--model", required=True, help="folder of a stored model")
    parser.add_argument(
        "--name", default=DEFAULT_MODEL_NAME, help="its name in the predictions"
    )


def _add_weight_options(
    parser: ArgumentParser, default_weights: StatisticWeights
) -> None:
    def weight(text: str) -> tuple[str, float]:
        statistic, _, value = text.rpartition("=")
        return statistic, float(value)

    parser.add_argument(
        "--weights",
        nargs="+",
        type=weight,
        default=list(default_weights.by_statistic.items()),
        metavar="STATISTIC=WEIGHT",
        help="weights by the statistic in a column's name, such as Max=0.9",
    )
    parser.add_argument(
        "--ignore-case", action="store_true", help="match statistics in any case"
    )


def _weights(options: Namespace) -> StatisticWeights:
    return StatisticWeights(dict(options.weights), options.ignore_case)


def _get_csv_options(options: Namespace) -> CsvOptions:
    return CsvOptions(options.schema, options.multiline)


def _load_parameter_study(spark: SparkSession, options: Namespace) -> ParameterStudy:
    roles = read_dataclass_options(options, WaferColumnRoles)
    return ParameterStudy.read(spark, options.table, roles, _get_csv_options(options))


def _load_yield_study(spark: SparkSession, options: Namespace) -> YieldStudy:
    return YieldStudy.read(
        spark,
        options.table,
        read_dataclass_options(options, YieldRoles),
        _get_csv_options(options),
    )


def _read_input_stream(
    spark: SparkSession, options: Namespace, id_columns: Sequence[str]
) -> DataFrame:
    schema = read_wafer_table(spark, options.like, id_columns).schema
    return read_inbox(spark, options.inbox, schema)
