"""Tests for code paths specific to large or skewed inputs, triggered by lowering thresholds."""

import random
import re
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, row_number, spark_partition_id

from tests.builders import make_df
from tests.compare import assert_same_rows, get_physical_plan
from tests.messy_fab import MessyFabGenerator
from waferlytics.operators import joins, partitioning, quantiles
from waferlytics.operators.levels import Observations, View, fit_levels
from waferlytics.plans.scoring import ParameterStudy
from waferlytics.queries import catalog, sql, steps
from waferlytics.sources.scratch import create_scratch_folder, get_shared_folder


@pytest.fixture(scope="module")
def messy_dir(spark, tmp_path_factory):
    return MessyFabGenerator(tmp_path_factory.mktemp("messy"), seed=2).write()


@pytest.fixture
def skewed(spark):
    """Return 12,000 rows: a third share one hot key, and a tenth of the rest have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 != 1 THEN id % 500 END AS key"
    return spark.range(0, 12_000, numPartitions=16).selectExpr(
        key_expr, "id % 7 AS payload"
    )


@pytest.fixture
def without_small_data_shortcuts(spark):
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def max_partition_fraction(df):
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_uses_salted_join_when_lookup_is_too_large_to_broadcast(
    spark, skewed, monkeypatch, without_small_data_shortcuts, how
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    lookup_df = spark.range(0, 500, 2).selectExpr(
        "id AS key", "array(string(id)) AS facts"
    )
    joined_df = joins.join_lookup(skewed, lookup_df, ["key"], how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert max_partition_fraction(joined_df) < 0.15


@pytest.mark.parametrize("rows_per_salt", [100, 12_000])
def test_shuffle_join_partitions_scale_with_row_count(
    spark, skewed, monkeypatch, without_small_data_shortcuts, rows_per_salt
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", rows_per_salt)
    monkeypatch.setattr(joins, "ROWS_PER_JOIN_TASK", 300)
    lookup_df = spark.range(0, 500, 2).selectExpr(
        "id AS key", "array(string(id)) AS facts"
    )
    joined_df = joins.join_lookup(skewed, lookup_df, ["key"], "left")
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left"))
    assert joined_df.rdd.getNumPartitions() == 40
    for empty_df in (skewed.limit(0), skewed.filter("payload < 0")):
        assert joins.join_lookup(empty_df, lookup_df, ["key"]).isEmpty()


def test_broadcast_threshold_uses_byte_size_not_row_count(
    spark, skewed, monkeypatch, without_small_data_shortcuts
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)

    def uses_sort_merge_join(length, sql_function="array"):
        lookup_df = spark.range(2).selectExpr(
            "id AS key", f"{sql_function}(repeat('x', {length})) AS a"
        )
        return "SortMergeJoin" in get_physical_plan(
            joins.join_lookup(skewed, lookup_df, ["key"])
        )

    assert not uses_sort_merge_join(10)
    assert uses_sort_merge_join(1_000)
    assert uses_sort_merge_join(1_000, "binary")


def test_empty_lookup_matches_no_rows(skewed):
    assert joins.join_lookup(
        skewed, skewed.filter("key < 0").select("key"), ["key"]
    ).isEmpty()
    assert (
        joins.join_lookup(skewed, skewed.limit(0), ["key"], "left_anti").count()
        == 12_000
    )


@pytest.mark.parametrize("max_group_rows", [30_000, 10**6, 10**10])
def test_quantiles_are_exact_after_any_number_of_refinement_passes(
    spark, max_group_rows
):
    rng = random.Random(0)
    groups = {
        "heavy tails": [rng.gauss(0, 1) ** 7 for _ in range(30_000)],
        "mostly one value": [
            rng.choice([0.0, 0.0, rng.random()]) for _ in range(9_001)
        ],
        "two values": [1.0] * 5_000 + [2.0] * 5_000,
        "constant": [0.1] * 3_000,
        "pair": [3.0, 1.0],
        "single": [7.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    probabilities = [0.0, 0.25, 0.5, 0.9, 1.0]
    values_df = make_df(
        spark, "name string, value double", [*rows, ("empty", None)]
    ).repartition(5)
    assert_same_rows(
        quantiles.group_quantiles(
            values_df, ["name"], probabilities, max_group_rows
        ).filter("n > 0"),
        [
            (name, len(values), list(np.quantile(values, probabilities)))
            for name, values in groups.items()
        ],
    )


def test_with_row_number_matches_window_without_partition_skew(
    skewed, without_small_data_shortcuts
):
    df = skewed.dropna()
    numbered_df = partitioning.with_row_number(df, ["key"], [desc("payload")], "n")
    window = Window.partitionBy("key").orderBy(desc("payload"))
    assert_same_rows(numbered_df, df.withColumn("n", row_number().over(window)))
    assert max_partition_fraction(numbered_df) < 0.15


def test_trend_partitions_scale_with_wafer_and_parameter_count(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "SORTED_ROWS_PER_TASK", (100, 100))

    def count_partitions(num_wafers, num_parameters):
        wafers_df = spark.range(num_wafers).selectExpr(
            *("string(id) AS wafer_id", "'A' AS tool_chamber", "1D AS response"),
            "timestamp_seconds(id) AS start_time",
            *[f"double(id) AS step{n}" for n in range(num_parameters)],
        )
        trends_df = ParameterStudy(wafers_df).trends()
        assert (
            trends_df.filter("point_no = x + 1").count() == num_wafers * num_parameters
        )
        return trends_df.rdd.getNumPartitions()

    assert [
        count_partitions(500, 1),
        count_partitions(1_000, 1),
        count_partitions(500, 3),
    ] == [5, 10, 15]


def test_collect_distinct_values_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "METADATA_ROWS", 3)
    assert partitioning.collect_distinct_values(spark.range(3), "id") == [0, 1, 2]
    with pytest.raises(ValueError, match="values of id"):
        partitioning.collect_distinct_values(spark.range(4), "id")


def test_fit_partitions_scale_with_wafer_and_view_count(spark):
    def count_partitions(num_wafers, num_views):
        df = spark.range(num_wafers).selectExpr(
            "id AS lot", "'p' AS parameter", "1D AS x", "1D AS y"
        )
        observations = Observations(
            df, lambda long_df: long_df, ("parameter",), width=1_000_000
        )
        plan = get_physical_plan(
            fit_levels(observations, [View(f"v{n}") for n in range(num_views)])
        )
        return int(re.search(r"hashpartitioning\(lot#\w+, (\d+)\)", plan)[1])

    assert [
        count_partitions(3_000, 1),
        count_partitions(6_000, 1),
        count_partitions(3_000, 4),
    ] == [1_000, 2_000, 4_000]


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_folder_is_created_under_checkpoint_dir_and_cleaned_up(spark):
    with create_scratch_folder(spark, "test") as scratch_dir:
        assert str(scratch_dir).startswith(spark.conf.get("spark.checkpoint.dir"))
        (scratch_dir / "note").create("é")
        assert (scratch_dir / "note").read_text() == "é"
        with pytest.raises(FileExistsError):
            (scratch_dir / "note").create("again")
    assert not scratch_dir.exists()
