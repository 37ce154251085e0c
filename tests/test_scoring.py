"""Tests for parameter scoring against hand-computed results and synthetic data with known effects."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, expr

from tests.builders import INF, NAN, make_df
from tests.compare import assert_same_rows, get_physical_plan
from waferlytics.operators.levels import RAW_VIEW
from waferlytics.operators.scoring import parameter_at_rank, top_parameters
from waferlytics.plans.scoring import ParameterStudy, WaferColumnRoles

IDS = "wafer_id string, carrier_id string, tool_chamber string, age double, response double"
ROLES = WaferColumnRoles(time_axis="age")
EXAMPLE_LOTS = {
    "A": [(1, 2), (2, 3), (3, 7)],
    "B": [(3, 5), (5, 9), (7, 10)],
    "C": [(6, 12), (7, 11), (8, 16)],
    "D": [(9, 13), (10, 17), (14, 21)],
}


def make_parameter_study(spark, parameters, rows):
    """Build a ParameterStudy from (lot, chamber, age, response, *parameters) rows."""
    schema = ", ".join([IDS, *(f"{name} double" for name in parameters)])
    rows_with_ids = [(f"w{i}", *row) for i, row in enumerate(rows)]
    return ParameterStudy(
        make_df(spark, f"{schema}, start_time timestamp_ntz", rows_with_ids), ROLES
    )


@pytest.fixture(scope="module")
def planted(spark):
    rng, rows = random.Random(4), []
    for lot in range(60):
        lot_a, lot_b = rng.gauss(0, 1), rng.gauss(0, 1)
        for _ in range(8):
            chamber = lot % 3 + rng.randrange(2)
            age = rng.random()
            noise = rng.gauss(0, 1)
            a = lot_a + rng.gauss(0, 1)
            b = lot_b + rng.gauss(0, 1)
            response = 2 * a + b + 4 * chamber + rng.gauss(0, 0.3)
            # Duplicate each lot with negated noise so the noise column cannot correlate by chance.
            for sign in (1, -1):
                values = (
                    a,
                    a,
                    chamber,
                    b - 6 * (chamber - lot % 3),
                    sign * noise,
                    0.1,
                    None,
                )
                rows.append(
                    (f"L{lot}/{sign}", f"T1/PM{chamber}", age, response, *values)
                )
    names = "cause_avg cause_stddev proxy_avg masked_avg noise_avg flat_avg empty_avg"
    return make_parameter_study(spark, [f"step_{name}" for name in names.split()], rows)


@pytest.fixture(scope="module")
def planted_scores(spark, planted):
    return spark.createDataFrame(planted.scores().toArrow())


def test_fits_and_score_match_hand_computed_values(spark):
    rows = [
        (lot, "T1/PM1", 1, y, x)
        for lot, wafers in EXAMPLE_LOTS.items()
        for x, y in wafers
    ]
    invalid_rows = [
        (None, "T1/PM1", 1, 99, -99),
        (None, "T1/PM1", 1, 0, 5),
        ("E", "", 1, NAN, INF),
    ]
    study = make_parameter_study(spark, ["step_x"], rows + invalid_rows)

    fits = study.fits(RAW_VIEW).first()
    stats_by_level = {
        level: (
            fits[level].n,
            fits[level].slope,
            fits[level].intercept,
            fits[level].pval,
        )
        for level in ("wafer", "lot", "within_lot")
    }
    assert stats_by_level["wafer"] == pytest.approx(
        (12, 1.487844, 1.200972, 2.822618e-7), rel=1e-6
    )
    assert stats_by_level["lot"] == pytest.approx(
        (4, 1.485380, 1.216374, 0.01390263), rel=1e-6
    )
    assert stats_by_level["within_lot"] == pytest.approx(
        (12, 1.5, 0, 1.092588e-4), rel=1e-6
    )
    assert (fits.sigma_lot, fits.sigma_wlot) == pytest.approx(
        (3.774917, 1.537412), rel=1e-6
    )
    assert study.scores().first().base_score == pytest.approx(0.976465, abs=1e-6)


def test_degenerate_fits(spark):
    parameters = {
        "step_two_pairs": [1, 2, *[None] * 7],
        "step_constant": [0.1] * 9,
        "step_constant_per_lot": [0.1] * 3 + [0.7] * 3 + [0.3] * 3,
        "step_flat_response": [1, None, None, 2, None, None, 3, None, None],
        "step_far_from_zero": [1e7 + y for y in (0, 1, 2) * 3],
    }
    rows = zip("AAABBBCCC", [None] * 9, [None] * 9, (0, 1, 2) * 3, *parameters.values())
    fit_rows = (
        make_parameter_study(spark, parameters, rows).three_level_fits().collect()
    )
    fits = {(row.parameter[5:], row.level): tuple(row)[2:] for row in fit_rows}
    assert fits["two_pairs", "wafer"] == (2, 0, 1, 0, 0, 0)
    assert fits["constant", "wafer"] == (9, None, None, 0, 1, 0)
    assert fits["constant_per_lot", "within_lot"] == (9, None, None, 0, 0, 0)
    assert fits["flat_response", "wafer"] == (3, None, None, 0, 0, 1)
    assert fits["far_from_zero", "wafer"] == pytest.approx((9, 1, 0, 1, -1e7, 1))


def test_scores_distinguish_causal_confounded_and_masked_effects(planted_scores):
    scores = {row.parameter[5:]: row for row in planted_scores.collect()}
    assert (scores["cause_avg"]["class"], scores["cause_avg"].note) == ("Strong", "")
    assert scores["cause_avg"].score == pytest.approx(1, abs=0.01)
    assert scores["cause_stddev"].score == pytest.approx(scores["cause_avg"].score / 2)
    assert scores["proxy_avg"]["class"] == "Strong/Confounded"
    assert scores["proxy_avg"].note == "Confounded by tool_chamber "
    assert scores["masked_avg"].note == "Disguised by tool_chamber "
    assert [scores[name].score for name in ("noise_avg", "flat_avg", "empty_avg")] == [
        0,
        0,
        0,
    ]


def test_ranks_break_ties_by_name(planted, planted_scores):
    assert top_parameters(planted_scores).first()[0] == "step_cause_avg"
    lowest_ranked = [
        parameter_at_rank(planted_scores, rank).first() for rank in (5, 6, 7)
    ]
    assert [row and row.parameter for row in lowest_ranked] == [
        "step_noise_avg",
        "step_proxy_avg",
        None,
    ]
    assert planted.only(0).parameters == ["step_cause_avg"]
    for unknown_parameter in ("age", 7):
        with pytest.raises(ValueError):
            planted.only(unknown_parameter)


def test_scores_are_invariant_to_row_order_partitioning_units_and_column_names(
    planted, planted_scores
):
    aliases = {name: f"Step [1]. `a`/{name}" for name in planted.parameters}
    rescaled_df = planted.table.repartition(5).select(
        col("carrier_id").alias("Carrier ID"),
        col("tool_chamber").alias("Tool's/Chamber"),
        expr("timestamp_micros(bigint(age * 1e12))").alias("Start time"),
        (3 - 0.01 * col("response")).alias("x0"),
        *[(1000 * col(name) + 5).alias(alias) for name, alias in aliases.items()],
    )
    roles = replace(ROLES, response="x0", lot="Carrier ID", chamber="Tool's/Chamber")
    roles = replace(roles, time_axis="Start time", parameter_prefix="Step")
    compared_columns = ("parameter", "score", "class", "note")
    assert_same_rows(
        ParameterStudy(rescaled_df, roles).scores().select(*compared_columns),
        [
            (aliases[name], score, label, note.replace("tool_chamber", roles.chamber))
            for name, score, label, note in planted_scores.select(
                *compared_columns
            ).collect()
        ],
    )


def test_empty_table_scores_every_parameter_as_zero(spark):
    study = make_parameter_study(spark, ["step_a", "step_b"], [])
    zero_scores = [("step_a", 0.0, 1.0, ""), ("step_b", 0.0, 1.0, "")]
    assert_same_rows(
        study.scores().select("parameter", "score", "pval", "class"), zero_scores
    )
    assert_same_rows(study.screen().drop("parameter"), [(0, 0, 0, True, False)] * 2)
    assert_same_rows(study.anova().drop("variable", "factor"), [(0, 0, None, None)] * 6)
    assert study.approximate_periods().isEmpty()
    assert study.trends().isEmpty()


def test_plan_has_constant_shuffle_count_and_no_python_udfs_or_cross_joins(planted):
    single_plan = get_physical_plan(planted.only("step_noise_avg").scores())
    full_plan = get_physical_plan(planted.scores())
    assert (
        single_plan.count("Exchange hashpartitioning")
        == full_plan.count("Exchange hashpartitioning")
        == 3
    )
    assert not any(
        operator in full_plan
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def is_near_quantile(estimate, values, probability):
    count_lt = sum(v < estimate for v in values)
    count_le = sum(v <= estimate for v in values)
    return (
        count_lt <= (probability + 0.001) * len(values) + 1
        and count_le >= (probability - 0.001) * len(values) - 1
    )


def test_approximate_periods_and_box_plots_are_within_error_bound(spark):
    rng = random.Random(1)
    ages = [
        rng.choice([5.0, rng.expovariate(0.2) ** 2, rng.random()])
        for _ in range(40_000)
    ]
    rows = [("L", "T1/PM1", age, age, None) for age in [*ages, None, NAN, INF]]
    study = make_parameter_study(spark, ["step_empty"], rows)

    periods = sorted(study.approximate_periods().collect())
    assert (periods[0].lo, periods[-1].hi) == (min(ages), max(ages))
    for i, period in enumerate(periods):
        lower_bound = periods[i - 1].hi if i else -INF
        assert is_near_quantile(period.hi, ages, (i + 1) / 4)
        assert (period.n, period.wafers) == (
            len(ages),
            sum(lower_bound < a <= period.hi for a in ages),
        )

    [box] = study.boxes(["tool_chamber"], approximate=True).collect()
    for estimate, probability in ((box.q1, 0.25), (box.median, 0.5), (box.q3, 0.75)):
        assert is_near_quantile(estimate, ages, probability)
    fence_offset = 1.5 * (box.q3 - box.q1)
    inliers = [
        age for age in ages if box.q1 - fence_offset <= age <= box.q3 + fence_offset
    ]
    assert tuple(box)[-3:] == (min(inliers), max(inliers), len(ages) - len(inliers))
