"""Tests for column expressions against hand-computed expected values."""

import math
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from tests.brute_force import clean_name, first_finite_values
from tests.builders import INF, NAN, at, make_df
from waferlytics.functions import hours, names, readings, values, yields
from waferlytics.functions.hours import HourRange
from waferlytics.functions.statistics import f_test_pvalue
from waferlytics.operators.columns import clean_columns, drop_empty_columns


def evaluate_column_function(spark, data_type, inputs, function):
    df = make_df(spark, f"n int, input {data_type}", enumerate(inputs))
    return [row[1] for row in sorted(df.select("n", function(col("input"))).collect())]


def assert_function_outputs(spark, data_type, function, expected):
    assert (
        dict(
            zip(
                expected, evaluate_column_function(spark, data_type, expected, function)
            )
        )
        == expected
    )


def test_normalizes_sensor_names_to_column_names(spark):
    expected = {
        "Tool/Chamber": "tool/chamber",
        "Chuck [RF Time]": "chuck_rf_time",
        "gasFlow1Ar (sccm)": "gas_flow1_ar_sccm",
        "Pressure @": "pressure_set",
        "LotID": "lot_id",
        "(A) b.c": "_a_b_c",
        "ÉTAPE %,": "étape_%,",
        "--": "",
        None: None,
    }
    assert_function_outputs(spark, "string", names.clean_sensor_name, expected)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("aZ9 _-.()[]@/%Ü", max_size=12), min_size=50, max_size=50))
def test_clean_sensor_name_matches_brute_force_and_is_idempotent(spark, raw_names):
    cleaned_names = evaluate_column_function(
        spark, "string", raw_names, names.clean_sensor_name
    )
    assert cleaned_names == [clean_name(name) for name in raw_names]
    assert (
        evaluate_column_function(
            spark, "string", cleaned_names, names.clean_sensor_name
        )
        == cleaned_names
    )


def test_clean_run_header_removes_punctuation_without_trimming(spark):
    expected = {
        "LotID": "lotid",
        "A #": "a_",
        "PJ_ID": "pjid",
        "Tool/Chamber": "tool/chamber",
    }
    assert_function_outputs(spark, "string", names.clean_run_header, expected)


def test_trace_name_round_trip(spark):
    def round_trip(pjid):
        name_parts = (lit("W.(1) K7"), lit("LP1"), lit(3))
        name = names.build_trace_name(
            hours.time_literal(at(2.50025)), pjid, *name_parts
        )
        return array(*names.parse_trace_name(name, "W.(1) ").values())

    expected = {
        "PJ 1": ["20250330023000", "PJ 1", None, "K7", "LP1", "3"],
        "PJ1/02": ["20250330023000", "PJ1", "02", "K7", "LP1", "3"],
        "PJ-1": [None] * 6,
        None: [None] * 6,
    }
    assert_function_outputs(spark, "string", round_trip, expected)


def test_parses_only_finite_decimal_numbers(spark):
    invalid_inputs = [
        "",
        ".",
        "32,5",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "1e999",
        "١٢",
        "1\n",
        None,
    ]
    expected = {" 1.5 ": 1.5, "-.5e1": -5.0, "+2.": 2.0} | dict.fromkeys(invalid_inputs)
    assert_function_outputs(
        spark,
        "string",
        lambda text: values.finite(values.parse_decimal(text)),
        expected,
    )


def test_parses_only_valid_timestamps_in_expected_format(spark):
    invalid_inputs = [
        "2025-02-30 00:00:00",
        "2025-03-30",
        "2025-03-30T02:00:00",
        "2025-03-30 24:00:00",
    ]
    invalid_inputs += ["0000-01-01 00:00:00", "2025-03-30 02:30:00.5", "n/a"]
    expected = {" 2025-03-30 02:30:00 ": at(2.5)} | dict.fromkeys(invalid_inputs)
    assert_function_outputs(spark, "string", values.parse_time, expected)


def test_hour_functions_ignore_session_time_zone(spark):
    dst_gap_time = at(2.5)
    assert_function_outputs(
        spark, "timestamp_ntz", hours.hour_start, {dst_gap_time: at(2), at(3): at(3)}
    )
    micros = int((dst_gap_time - datetime(1970, 1, 1)).total_seconds()) * 10**6
    assert_function_outputs(
        spark, "timestamp_ntz", hours.epoch_micros, {dst_gap_time: micros}
    )


def test_hour_range_includes_start_and_excludes_end(spark):
    hour_range = HourRange.of(at(1.5), at(2.5))
    assert hour_range.starts() == [at(1), at(2)]
    expected = {at(0.999): False, at(1): True, at(2.999): True, at(3): False}
    assert_function_outputs(spark, "timestamp_ntz", hour_range.holds, expected)
    with pytest.raises(ValueError):
        HourRange.of(at(2), at(1))


def test_colliding_sensor_names_resolve_to_first_finite_value(spark):
    raw_names = ["b B", None, "A", "b-b", "bB", "a"]
    ticks = [
        [1.0, 2.0, 3.0, 4.0, 5.0, 6.0],
        [NAN, 2.0, None, INF, 5.0, 6.0],
        [None] * 6,
    ]
    plan = readings.build_naming_plan(lit(raw_names))
    actual = evaluate_column_function(
        spark,
        "array<double>",
        ticks,
        lambda arr: readings.named_readings(plan, lambda i: arr[i]),
    )
    assert [tuple(row) for row in actual] == [
        first_finite_values(raw_names, tick) for tick in ticks
    ]


def test_log_yield_is_invertible_and_never_clips(spark):
    inputs = [-5.0, 0.0, 100.0, 100.1, 999.0, NAN, -INF, None]
    labels = evaluate_column_function(spark, "double", inputs, yields.log_yield)
    restored = evaluate_column_function(spark, "double", labels, yields.restore_yield)
    assert restored[:3] == pytest.approx(inputs[:3], abs=1e-9)
    assert restored[3:] == [None] * 5


def test_p_values_match_closed_form_solutions(spark):
    rss_ratios = [0.0, 0.3, 0.999, 1.0]

    def compute_pvalues(model_dof, residual_dof):
        dof = lit(model_dof), lit(residual_dof)
        return evaluate_column_function(
            spark, "double", rss_ratios, lambda ratio: f_test_pvalue(ratio, *dof)
        )

    assert compute_pvalues(1, 1) == pytest.approx(
        [2 / math.pi * math.asin(r**0.5) for r in rss_ratios]
    )
    assert compute_pvalues(1, 2) == pytest.approx(
        [1 - (1 - r) ** 0.5 for r in rss_ratios]
    )
    assert compute_pvalues(2, 4000) == pytest.approx([r**2000 for r in rss_ratios])


def test_cleans_columns_and_rejects_name_collisions(spark):
    wide_df = make_df(
        spark,
        "`RF Vpp` int, `Gap.1` int, `RF-Vpp` int",
        [(1, None, None), (2, None, 3)],
    )
    assert drop_empty_columns(wide_df).columns == ["RF Vpp", "RF-Vpp"]
    assert drop_empty_columns(wide_df.limit(0)).columns == []
    cleaned_df = clean_columns(wide_df.drop("RF-Vpp"), names.clean_sensor_name)
    assert cleaned_df.columns == ["rf_vpp", "gap_1"]
    with pytest.raises(ValueError, match="RF-Vpp"):
        clean_columns(wide_df, names.clean_sensor_name)
