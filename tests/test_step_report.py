"""Tests for the process-step report: column mappings, grades and links between indicators."""

import math

import numpy as np
import pytest

from tests.builders import make_df
from tests.compare import assert_same_rows, executed_rows
from tests.test_scoring import EXAMPLE_LOTS
from waferlytics.operators import neighbors, steps
from waferlytics.operators.correlations import (
    PAIRS_PER_TILE,
    PairingSpec,
    pair_correlations,
)
from waferlytics.operators.grading import STATISTIC_WEIGHTS
from waferlytics.plans.step_report import REPORT_COLUMNS, StepReport, StepColumnRoles
from waferlytics.sources.tables import SCHEMAS

PAIRS_SCHEMA = """
    process_step string, indicator string, other string, n bigint, r double, indicator_r double,
    other_r double, other_pval double"""


def make_mapping_df(spark, *entries):
    """Build a column mapping DataFrame from (title, step, block, type) entries."""
    return make_df(
        spark, SCHEMAS["step_columns"], [(i, *entry) for i, entry in enumerate(entries)]
    )


def make_grades_df(spark, names, insignificant=""):
    rows = [
        ("etch", name, rank, *(("", 0.0) if name in insignificant else ("Strong", 1.0)))
        for rank, name in enumerate(names, start=1)
    ]
    schema = "process_step string, indicator string, step_rank int, class string, grade double"
    return make_df(spark, schema, rows)


@pytest.fixture
def hand_table(spark):
    rows = [
        (f"{lot}{x}", lot, "arm", "2025-01-01 00:00:00", y, x)
        for lot, wafers in EXAMPLE_LOTS.items()
        for x, y in wafers
    ]
    schema = "wafer_id string, lot_id string, arm string, at string, response int, `gap.min` int"
    return make_df(spark, schema, rows)


@pytest.mark.parametrize("split", [None, "arm"])
def test_grade_matches_hand_computed_value_for_single_module_and_period(
    spark, hand_table, split
):
    entries = [("at", "etch", "", "start_time"), ("gap.min", "etch", "", "indicator")]
    mapping_df = make_mapping_df(spark, *entries)
    [grade_row] = StepReport(
        hand_table, mapping_df, StepColumnRoles(split=split)
    ).grades.collect()
    assert grade_row.base_grade == pytest.approx(0.961446, abs=1e-6)
    assert grade_row.grade == pytest.approx(
        (0.5 + 0.5 * grade_row.base_grade) ** 2 * 0.75**2 * 0.9
    )


def test_mapping_without_valid_steps_returns_empty_tables(spark, hand_table):
    report = StepReport(
        hand_table, make_mapping_df(spark, ("gap.min", "etch", None, "indicator"))
    )
    assert tuple(report.correlations().columns) == REPORT_COLUMNS
    assert report.correlations().isEmpty()
    assert report.neighbors().isEmpty()
    assert report.summary().isEmpty()


def test_missing_columns_are_zero_filled_idempotently(spark, hand_table):
    entries = [("arm", "etch", None, "pequipment"), ("at", "etch", "B2", "chamber")]
    mapping_df = make_mapping_df(spark, *entries)
    completed_df = steps.complete_table(hand_table, mapping_df)
    added_columns = ["etch_Chamber", "etch_dxcontextid", "etch_fdccontextid"]
    assert completed_df.columns == hand_table.columns + added_columns
    assert_same_rows(completed_df.select(*added_columns).distinct(), [(0, 0, 0)])

    completed_mapping_df = steps.complete_mapping(hand_table, mapping_df)
    added_df = completed_mapping_df.filter("added").select("column_title", "block_id")
    assert_same_rows(added_df, [(title, None) for title in added_columns])
    assert (
        steps.complete_mapping(completed_df, completed_mapping_df)
        .filter("added OR NOT in_table")
        .isEmpty()
    )

    assert (
        steps.complete_mapping(hand_table, mapping_df, indicator_data=True).count() == 2
    )
    assert (
        steps.complete_table(hand_table, mapping_df, indicator_data=True) is hand_table
    )


def test_correlations_use_pairwise_complete_rows_across_partitions(spark):
    rng = np.random.default_rng(0)
    xs = rng.normal(size=(400, 4)) + rng.normal(size=(400, 1)) + [0, 1e6, -5, 0]
    y = xs[:, 0] + rng.normal(size=400)
    xs[rng.random(xs.shape) < 0.3] = np.nan
    # The last indicator varies overall but is constant wherever the first is non-null.
    xs[~np.isnan(xs[:, 0]), 3] = 0.1
    rows = [
        ("etch", [None if np.isnan(v) else v for v in x], response)
        for x, response in zip(xs.tolist(), y)
    ]
    df = make_df(
        spark, "process_step string, xs array<double>, y double", rows
    ).repartition(7)

    expected = []
    for other in (1, 2, 3):
        non_null = ~np.isnan(xs[:, 0] + xs[:, other])
        r = np.corrcoef(
            [
                xs[non_null, 0],
                y[non_null],
                xs[non_null, other] if other < 3 else y[non_null],
            ]
        )
        other_correlations = (r[0, 2], r[1, 2]) if other < 3 else (None, None)
        expected.append(
            ("abcd"[other], int(non_null.sum()), r[0, 1], *other_correlations)
        )
    pairs_df = pair_correlations(df, [PairingSpec("etch", list("abcd"), [0], range(4))])
    assert_same_rows(
        pairs_df.select("other", "n", "indicator_r", "r", "other_r"), expected
    )


def test_wide_table_correlations_shuffle_tiles_and_emit_each_pair_once(spark):
    rng = np.random.default_rng(1)
    num_indicators = 1_000
    num_partitions = 3
    xs = rng.normal(size=(90, num_indicators)) + rng.normal(size=(90, 1))
    rows = [("etch", x, x[0] + x[1]) for x in xs.tolist()]
    df = make_df(
        spark, "process_step string, xs array<double>, y double", rows
    ).repartition(num_partitions)
    spec = PairingSpec(
        "etch",
        [str(i) for i in range(num_indicators)],
        range(num_indicators),
        range(num_indicators),
    )
    with executed_rows(spark) as plan_nodes:
        pairs_df = pair_correlations(df, [spec]).selectExpr(
            "int(indicator)", "int(other)", "r"
        )
        left, right, r = (column.to_numpy() for column in pairs_df.toArrow().columns)
    assert len(r) == num_indicators * (num_indicators - 1) and np.allclose(
        r, np.corrcoef(xs.T)[left, right]
    )
    output_row_counts = sorted(
        count
        for description, count in plan_nodes
        if description.startswith("MapInArrow")
    )
    assert output_row_counts == [
        num_partitions * math.ceil(num_indicators * num_indicators / PAIRS_PER_TILE),
        len(r),
    ]


def test_report_filters_indicators_and_supports_case_insensitive_weights(
    spark, hand_table
):
    df = hand_table.withColumn("Gap StdDev", hand_table["`gap.min`"])
    entries = [(title, "etch", "", "indicator") for title in ("gap.min", "Gap StdDev")]
    mapping_df = make_mapping_df(spark, ("at", "etch", "", "start_time"), *entries)
    weights = STATISTIC_WEIGHTS.ignoring_case()
    report = StepReport(
        df, mapping_df, weights=weights, indicators=["Gap StdDev", "unknown"]
    )
    assert_same_rows(report.grades.select("indicator", "weight"), [("Gap StdDev", 0.5)])
    overview_df = report.overview().select("step_rank", "nebr", "neighbors")
    assert_same_rows(overview_df, [(1, "Gap StdDev", [])])
    assert StepReport(df, mapping_df, indicators=[]).overview().isEmpty()


def test_neighbors_include_top_six_and_all_strong_correlations(spark):
    strong_pairs = [("etch", "a", f"s{n}", 9, -0.81 - n / 100) for n in range(8)]
    weak_pairs = [
        ("etch", indicator, f"w{n}", 9, 0.5) for indicator in "ab" for n in range(8)
    ]
    pairs_df = make_df(
        spark,
        PAIRS_SCHEMA,
        [*strong_pairs, *weak_pairs, ("etch", "b", "constant", 9, None)],
    )
    assert_same_rows(
        neighbors.correlated_neighbors(pairs_df).select("main_ind", "correlated_ind"),
        [("a", f"s{n}") for n in range(8)] + [("b", f"w{n}") for n in range(6)],
    )


def test_duplicate_links_are_positive_significant_and_non_transitive(spark):
    correlations = {
        "ba": 0.99,
        "cb": 0.96,
        "ca": 0.9,
        "da": -1.0,
        "ea": 1.0,
        "fe": 1.0,
        "ab": 0.99,
    }
    pairs_df = make_df(
        spark, PAIRS_SCHEMA, [("etch", *pair, 9, r) for pair, r in correlations.items()]
    )
    linked_df = neighbors.with_first_duplicate(
        make_grades_df(spark, "abcdef", insignificant="e"), pairs_df
    )
    assert_same_rows(linked_df.select("indicator", "nebr"), zip("abcdef", "aabdef"))


def test_influence_leader_assignments_do_not_chain(spark):
    shared_wafer_counts = {"ba": 9, "cb": 9, "db": 9, "dc": 9, "ea": 4}
    rows = [
        ("etch", *pair, n, 0.9, 0.5, 0.5) for pair, n in shared_wafer_counts.items()
    ]
    perfect_fit_row = ("etch", "f", "a", 9, 0.5, 0.5, 1.0)
    pairs_df = make_df(spark, PAIRS_SCHEMA, [*rows, perfect_fit_row])
    linked_df = neighbors.with_influence_leader(
        make_grades_df(spark, "abcdef"), pairs_df
    )
    reduction = 1 - 0.05**2 / (0.75 * 0.25)
    assert_same_rows(
        linked_df.select("indicator", "nebr_infl", "nebr_infl_red"),
        zip("abcdef", "aaccef", [None, reduction, None, reduction, None, None]),
    )
