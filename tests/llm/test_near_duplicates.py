"""Test MinHash duplicate groups against an exact all-pairs comparison of shingle sets."""

import random
import re
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df, random_text, random_words
from waferlytics.llm import minhash, near_duplicates, queries
from waferlytics.llm.components import connected_components
from waferlytics.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from waferlytics.operators import joins

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_shingle_set(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def reference_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def reference_duplicate_groups(texts, settings):
    sets = [reference_shingle_set(text, settings.shingle_words) for text in texts]
    edges = []
    threshold = Fraction(str(settings.threshold))
    for i, j in combinations(range(len(sets)), 2):
        overlap = len(sets[i] & sets[j])
        if overlap and overlap >= threshold * (len(sets[i]) + len(sets[j]) - overlap):
            edges.append((i, j))
    components = reference_components(range(len(sets)), edges)
    return [
        (node, len(sets[node]), label, node == label)
        for node, label in components.items()
    ]


def apply_random_edits(words, num_edits, seed):
    rng, edited = random.Random(seed), list(words)
    for index in rng.sample(range(0, len(words), 24), num_edits):
        edited[index] = "changed"
    return " ".join(edited)


def test_shingle_set_sizes_and_intersections_match_reference(monkeypatch):
    monkeypatch.setattr(minhash, "_COLUMNS_AT_ONCE", 3)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aAbÉé \t\x0b\x1c\xa0 ", k=size)) + "a"
        for size in range(80)
    ]
    reference_sets = [reference_shingle_set(text, 2) for text in texts]
    sets = minhash.shingle_sets(pa.array(texts), 2)
    assert list(map(len, sets)) == list(map(len, reference_sets))
    expected = [
        [len(left & right) for right in reference_sets] for left in reference_sets
    ]
    assert minhash.pairwise_intersection_sizes(sets, list(sets)).tolist() == expected
    assert [
        [minhash.intersection_size(left, right) for right in sets] for left in sets
    ] == expected


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    hashes = np.random.default_rng(size).integers(
        2**64, size=(300, size * 4 // 3), dtype=np.uint64
    )
    left = list(np.sort(hashes[:, :size]))
    right = list(np.sort(hashes[:, -size:]))
    left_sigs = minhash.minhash_signatures(left, 128)
    right_sigs = minhash.minhash_signatures(right, 128)
    assert (left_sigs == right_sigs).mean() == pytest.approx(0.5, abs=0.02)
    assert np.isin(left_sigs[0], left[0]).all()
    assert (minhash.minhash_signatures(left[:1], 128) == left_sigs[0]).all()


def test_connected_components_of_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(500, n) for n in range(100, 300)]
        + [(7, 7), (1, 0)]
    )
    actual = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert sorted(actual) == sorted(reference_components(nodes, edges).items())


@pytest.mark.parametrize("large", [False, True])
def test_finds_duplicate_pairs_not_connected_through_a_hub(spark, monkeypatch, large):
    if large:
        monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 8)
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 2_000)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    # With a few short bands, all variants of a text share a bucket whose hub matches only some of them.
    settings = SimilaritySettings(3, 0.95, bands=4)
    texts = [
        apply_random_edits(random_words(288, seed % 2), 5, seed) for seed in range(100)
    ]
    texts += [texts[5]] * 60
    expected = reference_duplicate_groups(texts, settings)
    assert 10 < sum(row[3] for row in expected) < 60
    assert (
        sorted(near_duplicate_groups(make_docs_df(spark, texts), settings).collect())
        == expected
    )


def test_edge_case_texts_and_threshold_boundary(spark):
    w_words = [f"w{i}" for i in range(22)]
    v_words = [f"v{i}" for i in range(21)]
    boundary_texts = [
        " ".join(words) for words in (w_words, w_words[:19], v_words, v_words[:18])
    ]
    texts = [*boundary_texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "é", "É"]
    settings = SimilaritySettings(3, 0.85)
    actual = sorted(
        near_duplicate_groups(make_docs_df(spark, texts), settings).collect()
    )
    assert actual == reference_duplicate_groups(texts, settings)
    assert [row.kept for row in actual[:4]] == [True, False, True, True]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(200, 1)
    rows = [
        (5, text),
        (3, text + " end"),
        (3, text + " end"),
        (None, text),
        (8, None),
        (9, None),
    ]
    conflicting_cols = {
        name: lit("theirs") for name in ("kept", "place", "count", "key", "shingles")
    }
    docs_df = make_docs_df(spark, rows).withColumns(conflicting_cols)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = sorted(
        (row.doc_id or 0, row.kept, row.place) for row in deduplicated_df.collect()
    )
    assert actual == [(doc_id, "theirs", "theirs") for doc_id in (0, 3, 8, 9)]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_docs_df(spark, [])).collect() == []


def test_sample_corpus_matches_all_pairs_reference(spark, sample_dir):
    texts = (
        pd.read_parquet(f"{sample_dir}/documents.parquet").sort_values("doc_id").text
    )
    actual = sorted(queries.near_duplicate_components(spark, sample_dir).collect())
    assert actual == reference_duplicate_groups(
        list(texts), SimilaritySettings(3, 0.85)
    )
