"""Tests for the yield model's default tree count and holdout split."""

import inspect
import json
import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col
from tests.builders import make_df
from waferlytics.functions.yields import is_holdout
from waferlytics.operators import quantiles
from waferlytics.queries import yields

UNLABELED_SCHEMA = "Lot string, Wafer string, `avg - V.th` double, `std - noise` double, `avg - flat` double"
LABELED_SCHEMA = f"{UNLABELED_SCHEMA}, `yield (%)` double"


@pytest.fixture(scope="module")
def model_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("model")


def test_yield_queries_default_to_1500_trees():
    signatures = map(
        inspect.signature, filter(inspect.isfunction, vars(yields).values())
    )
    defaults = [
        sig.parameters["trees"].default
        for sig in signatures
        if "trees" in sig.parameters
    ]
    assert [default for default in defaults if isinstance(default, int)] == [1_500] * 8


def test_holdout_is_ten_percent_and_depends_only_on_id_and_seed(spark):
    ids_df = spark.range(20_000).selectExpr("concat('w', id % 10000) AS wafer")
    split_df = ids_df.select("wafer", is_holdout(col("wafer")).alias("held")).distinct()
    assert split_df.count() == 10_000
    assert abs(split_df.filter("held").count() - 1_000) < 120
    assert split_df.filter(col("held") & is_holdout(col("wafer"), seed=1)).count() < 200


def reference_outlier_filter(values, iqr_multiplier):
    indices = np.arange(len(values))
    for feature in values.T:
        indices = indices[np.isfinite(feature[indices])]
        q1, q3 = np.quantile(feature[indices], [0.25, 0.75])
        indices = indices[
            abs(feature[indices] - (q1 + q3) / 2)
            <= (iqr_multiplier + 0.5) * (q3 - q1) + 1e-9
        ]
    return [(int(index),) for index in indices]
