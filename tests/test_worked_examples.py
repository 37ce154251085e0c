"""Tests with hand-computed results for operators that are otherwise only checked against SQL."""

import pytest
from pyspark.sql.functions import col, lit

from tests import builders as make
from tests.builders import NAN, at, make_df
from tests.compare import assert_same_rows
from tests.test_scoring import EXAMPLE_LOTS
from waferlytics.operators import catalog, ticks
from waferlytics.operators.scoring import SUFFIX_WEIGHTS
from waferlytics.plans.review import ParameterReview
from waferlytics.plans.scoring import ParameterStudy, WaferColumnRoles

# The response is 2 * x in chamber A and 20 - x in chamber B.
WAFERS = [
    ("w1", "L1", "A", at(3), 1.0, 2.0),
    ("w2", "L1", "A", at(1), 2.0, 4.0),
    ("w3", "L2", "A", at(5), 6.0, 12.0),
    ("w4", "L2", "B", at(2), 10.0, 10.0),
    ("w5", "L3", "B", at(4), 11.0, 9.0),
    ("w6", "L3", "B", at(6), 15.0, 5.0),
]
WAFERS_SCHEMA = """
    wafer_id string, carrier_id string, tool_chamber string, start_time timestamp_ntz,
    step_x double, response double"""
ROLES = WaferColumnRoles(time_axis="start_time", periods=2)


@pytest.fixture(scope="module")
def study(spark):
    return ParameterStudy(make_df(spark, WAFERS_SCHEMA, WAFERS), ROLES)


@pytest.fixture(scope="module")
def hand_ticks(spark):
    """Build ticks for one run per EXAMPLE_LOTS wafer, with mean Gap x and max Stage Temp y."""
    rows = [
        make.tick(
            f"{lot}{x}",
            0,
            {"Gap": x + offset, "Stage Temp": y - 1.0 + offset},
            carrier_id=lot,
        )
        | {"tick_time": at(1 + offset / 3600)}
        for lot, wafers in EXAMPLE_LOTS.items()
        for x, y in wafers
        for offset in (-1.0, 1.0)
    ]
    return make.table(spark, "landed_ticks", rows)


def test_regression_lines_per_chamber(study):
    chamber_filter = "factor = 'tool_chamber' AND level = 'wafer'"
    fits_df = (
        study.grouped_fits()
        .filter(chamber_filter)
        .select("factor_level", "n", "slope", "intercept")
    )
    assert_same_rows(fits_df, [("A", 3, 2.0, 0.0), ("B", 3, -1.0, 20.0)])
    lines_df = (
        study.fit_lines(points=3)
        .filter(chamber_filter)
        .select("factor_level", "x", "y")
    )
    xs = (1.0, 8.0, 15.0)
    assert_same_rows(
        lines_df, [("A", x, 2 * x) for x in xs] + [("B", x, 20 - x) for x in xs]
    )


def test_simple_linear_regression(study):
    # With means x = 7.5 and y = 7, the centered sums are Sxx = 149.5, Syy = 76 and Sxy = 41.
    fit_df = study.linear_fits().select(
        "slope", "intercept", "r2", "degrees_of_freedom"
    )
    assert_same_rows(
        fit_df, [(41 / 149.5, 7 - 7.5 * 41 / 149.5, 41**2 / 149.5 / 76, 4)]
    )


def test_anova_between_chambers(study):
    # Sums of squares: between groups 6 * 4.5^2 (1 degree of freedom), within groups 14 + 14 (4).
    r = (121.5 / 149.5) ** 0.5
    anova_df = (
        study.anova(["tool_chamber"])
        .filter("variable = 'step_x'")
        .select("f_stat", "pval")
    )
    assert_same_rows(anova_df, [(121.5 / 7, 1 - 1.5 * r + 0.5 * r**3)])


def test_normalizes_by_chamber_then_period(study):
    wafer_ids = [wafer[0] for wafer in WAFERS]
    chamber_normalized_df = study.normalized_by_each_factor().filter(
        "factor = 'tool_chamber'"
    )
    expected = zip(wafer_ids, [-2.0, -1.0, 3.0] * 2, [-1.0, 0.0, 4.0] * 2)
    assert_same_rows(
        chamber_normalized_df.select("wafer_id", "x_norm", "x_norm_median"), expected
    )
    # After centering by chamber, the first period (w1, w2, w4) has mean -5/3 and the second 5/3.
    expected_residuals = [value / 3 for value in (-1, 2, 4, -1, -8, 4)]
    assert_same_rows(
        study.normalized().long().select("wafer_id", "x"),
        zip(wafer_ids, expected_residuals),
    )


def test_trends_and_scatter_points(study):
    expected_order = [("w2", 1), ("w1", 2), ("w3", 3), ("w4", 1), ("w5", 2), ("w6", 3)]
    assert_same_rows(study.trends().select("wafer_id", "point_no"), expected_order)
    multi_chamber_lot_df = study.scatter_points(remove=["tool_chamber"]).filter(
        "lot = 'L2'"
    )
    assert_same_rows(
        multi_chamber_lot_df.select("level", "factor_level", "x", "y"),
        [
            *[("wafer", "A", 3.0, 6.0), ("wafer", "B", -2.0, 2.0)],
            *[("lot", "A", 0.5, 4.0), ("lot", "B", 0.5, 4.0)],
            *[("within_lot", "A", 2.5, 2.0), ("within_lot", "B", -2.5, -2.0)],
        ],
    )


def test_only_values_beyond_the_whiskers_are_outliers(spark):
    # Q1 = 2 and Q3 = 4, so the 1.5 * IQR fences are -1 and 7.
    rows = [(str(x), "L", "A", at(0), x, 0.0) for x in (-1.0, 2.0, 3.0, 4.0, 7.5)]
    outliers_df = ParameterStudy(
        make_df(spark, WAFERS_SCHEMA, rows), ROLES
    ).box_outliers(["tool_chamber"])
    assert_same_rows(
        outliers_df.select("wafer_id", "variable", "value"), [("7.5", "step_x", 7.5)]
    )


def test_review_is_empty_without_top_parameters_and_rejects_unknown_parameters(
    study, folder
):
    constant_response_study = ParameterStudy(
        study.table.withColumn("response", lit(1.0)), ROLES
    )
    review = ParameterReview(folder / "top")
    review.store(constant_response_study)
    assert review.marks().isEmpty() and review.read("scores").count() == 1
    with pytest.raises(ValueError, match="no parameter 1"):
        ParameterReview(folder / "chosen").store(
            constant_response_study, [0, "step_x", 1]
        )


def test_weights_are_case_sensitive_by_default(spark):
    names_df = make_df(
        spark, "name string", [("Gap_Max",), ("gap_max",), ("Gap_Stddev",), ("Max_x",)]
    )
    rules = (SUFFIX_WEIGHTS, SUFFIX_WEIGHTS.ignoring_case())
    weight_columns = [rule.of_suffix(col("name")) for rule in rules]
    assert_same_rows(
        names_df.select(*weight_columns),
        [(1.0, 0.9), (0.9, 0.9), (1.0, 0.5), (1.0, 1.0)],
    )


def test_active_sensor_probe_and_sensor_coverage(spark):
    readings_by_run = {"z": {"A": 1.0, "B": NAN}, "y": {"C": 1.0}, "x": {"D": 1.0}}
    rows = [
        make.tick(run_id, 0, readings, start_time=at(minute / 60))
        for minute, (run_id, readings) in enumerate(readings_by_run.items())
    ]
    ticks_df = make.table(spark, "landed_ticks", rows)
    assert_same_rows(
        ticks.probe_active_sensors(ticks_df),
        [(at(0), "T1/PM1", ["z", "y"], ["A", "C"])],
    )
    manifests_df = make.table(
        spark, "sensor_manifests", [make.manifest("T1/PM1", 0, ["B", "E"])]
    )
    expected = [(at(0), "T1/PM1", True, ["b"], ["e"], ["a", "c", "d"])]
    assert_same_rows(ticks.sensor_coverage(ticks_df, manifests_df), expected)


def test_type_lookup_excludes_structures_with_missing_labels(spark):
    label_schema = "equipment_type string, chamber_type string, recipe_alias string"
    key_schema = ", ".join(f"{name} string" for name in catalog.STRUCTURE_KEYS)
    structure_rows = [
        ("T", "PM1", "S", "P", "e", "c", "r"),
        ("T", "PM2", "S", "P", "e", None, "r"),
    ]
    type_rows = [("e", "c", "r", "e-c-r", ["gap"]), ("e", "old", "r", "e-old-r", [])]
    lookup_df = catalog.type_lookup(
        make_df(spark, f"{key_schema}, {label_schema}", structure_rows),
        make_df(
            spark,
            f"{label_schema}, type_name string, sensor_list array<string>",
            type_rows,
        ),
    )
    assert_same_rows(lookup_df, [("T", "PM1", "S", "P", "e-c-r", ["gap"])])
