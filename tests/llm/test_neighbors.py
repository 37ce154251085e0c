"""Test Hilbert keys, and compare nearest-neighbor search with brute force."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from waferlytics.llm import neighbors, queries
from waferlytics.llm.distances import VectorBlock
from waferlytics.llm.hilbert import hilbert_keys
from waferlytics.llm.neighbors import HilbertCurveSearch, SearchSettings

SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(result_df, vectors, query_stride):
    """Validate ranks and distances, then return the mean recall@10."""
    result_pdf = result_df.toPandas().sort_values(["query_id", "rank"])
    recalls = []
    assert list(result_pdf.query_id.unique()) == list(
        range(0, len(vectors), query_stride)
    )
    for query_id, rows in result_pdf.groupby("query_id"):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        assert (
            list(rows["rank"]) == list(range(1, 11))
            and rows.score.is_monotonic_increasing
        )
        assert list(rows.score) == pytest.approx(distances[rows.vec_id], abs=1e-12)
        recalls.append(np.isin(np.argsort(distances)[1:11], rows.vec_id).mean())
    return np.mean(recalls)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert (
        len(set(keys)) == len(cells)
        and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    )


@pytest.mark.parametrize(
    "shape",
    [
        pytest.param(lambda noise: noise.astype(np.float32), id="single precision"),
        pytest.param(np.sign, id="ties"),
        pytest.param(
            lambda noise: 1e9 * np.sign(noise[:, :1]) + 1e-3 * noise, id="far clusters"
        ),
        pytest.param(lambda noise: 1e-162 * noise, id="underflow"),
        pytest.param(lambda noise: 3e153 * noise, id="overflow"),
    ],
)
def test_dot_product_prefilter_preserves_nearest_neighbors(shape):
    rng = np.random.default_rng(0)
    vectors = shape(rng.normal(size=(300, 8)))
    ids = rng.permutation(300)
    windows = [slice(row - row % 90, row + row % 70 + 1) for row in range(300)]
    with np.errstate(all="ignore"):
        actual = list(VectorBlock(vectors, ids).closest(vectors, windows, 11))
        distance_matrix = np.sqrt(
            np.square(vectors.astype(float) - vectors[:, None]).sum(axis=2)
        )
    for (rows, distances), window, exact_distances in zip(
        actual, windows, distance_matrix, strict=True
    ):
        expected = (
            window.start + np.lexsort((ids[window], exact_distances[window]))[:11]
        )
        assert list(rows) == list(expected) and list(distances) == list(
            exact_distances[expected]
        )


def test_low_rank_vectors_reach_high_recall_with_small_window(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 5)) @ rng.normal(size=(5, 32)) + 100
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    search = HilbertCurveSearch(
        vectors_df, col("vec_id") % 20 == 0, SearchSettings(probe_queries=50)
    )
    assert validate_and_compute_recall(search.neighbors(), vectors, 20) >= 0.93
    assert search.window <= 30 and search.measured_recall() >= 0.96


def test_single_query_shuffles_only_nearby_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "BLOCK_ROWS", 64)
    vectors = np.random.default_rng(0).normal(size=(2000, 2))
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    search = HilbertCurveSearch(
        vectors_df, col("vec_id") == 0, SearchSettings(curves=6, window=30)
    )
    assert search._blocks_with_visitors().where("NOT visits").count() <= 6 * 2 * 64
    assert validate_and_compute_recall(search.neighbors(), vectors, len(vectors)) == 1


def test_handles_duplicates_ties_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0],
    ]
    rows = [(100 + i, vector) for i, vector in enumerate(invalid_vectors)] + [
        (None, [1.0, 1.0])
    ]
    rows += [(vec_id, [1.0, 1.0]) for vec_id in range(10, 60)]
    rows += [(1, [5.0, 5.0]), (1, [5.0, 5.0]), (3, [5.0, 6.0]), (2, [6.0, 5.0])]
    vectors_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"score": lit(1), "vector": lit(2)}
    )
    is_query = col("vec_id").isin(1, 11, 59) | (col("vec_id") >= 100)
    actual = (
        HilbertCurveSearch(vectors_df, is_query, SearchSettings(neighbors=3))
        .neighbors()
        .collect()
    )
    assert sorted(actual) == [
        *[(1, 1, 2, 1), (1, 2, 3, 1), (1, 3, 10, 32**0.5)],
        *[(11, 1, 10, 0), (11, 2, 12, 0), (11, 3, 13, 0)],
        *[(59, 1, 10, 0), (59, 2, 11, 0), (59, 3, 12, 0)],
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert (
        HilbertCurveSearch(spark.createDataFrame(rows, SCHEMA), lit(True))
        .neighbors()
        .collect()
        == []
    )


def test_sample_embeddings_meet_recall_target(spark, sample_dir):
    embeddings_pdf = pd.read_parquet(f"{sample_dir}/embeddings.parquet").sort_values(
        "vec_id"
    )
    vectors = np.stack(embeddings_pdf.embedding).astype(float)
    assert (
        validate_and_compute_recall(
            queries.nearest_embeddings(spark, sample_dir), vectors, 100
        )
        >= 0.9
    )
