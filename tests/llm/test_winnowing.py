"""Test winnowing against a reference implementation and verify its match guarantee."""

import random
import re
from functools import reduce

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    get_physical_plan,
    random_text,
)
from waferlytics.llm.winnowing import (
    CHARACTER,
    WinnowingConfig,
    jaccard_similarity,
    with_fingerprint,
)


def reference_winnow(tokens, config):
    """Hash each k-gram from scratch and select the rightmost minimum in each window."""

    def update_hash(acc, token):
        return (acc << 1 | acc >> 63) % 2**64 ^ xxhash.xxh64_intdigest(
            token.encode(), 42
        )

    gram_starts = range(max(len(tokens) - config.gram, 0) + 1) if tokens else ()
    unsigned_hashes = [
        reduce(update_hash, tokens[pos : pos + config.gram], 0) for pos in gram_starts
    ]
    hashes = [(value + 2**63) % 2**64 - 2**63 for value in unsigned_hashes]
    window_starts = gram_starts[: max(len(gram_starts) - config.window, 0) + 1]
    windows = [gram_starts[start : start + config.window] for start in window_starts]
    selected = {min(window, key=lambda pos: (hashes[pos], -pos)) for window in windows}
    return [(hashes[pos], pos) for pos in sorted(selected)]


@pytest.mark.parametrize(
    ("scheme", "unit"),
    [
        (WinnowingConfig(), r"[^\W_]+"),
        (WinnowingConfig(1, 1), r"[^\W_]+"),
        (WinnowingConfig(3, 9, CHARACTER), r"[^\W_]"),
    ],
)
def test_fingerprints_match_reference(spark, scheme, unit):
    texts_with_ties = [
        " ".join(random.Random(size).choices("ab", k=size)) for size in range(0, 60, 3)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *texts_with_ties,
        *(random_text(size, size) for size in range(45)),
        "one",
        "One!",
    ]
    result_df = with_fingerprint(
        make_docs_df(spark, texts).withColumn("fingerprint", lit(0)), scheme
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    rows = result_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = reference_winnow(re.findall(unit, (row.text or "").lower()), scheme)
        assert list(map(tuple, row.fingerprint)) == expected


def test_hash_ties_select_rightmost_position(spark):
    fingerprint = (
        with_fingerprint(make_docs_df(spark, ["a " * 7]), WinnowingConfig(2, 4))
        .first()
        .fingerprint
    )
    assert [entry.position for entry in fingerprint] == [3, 4, 5]


def test_detects_passage_of_guaranteed_length_at_any_offset(spark):
    passage = random_text(10, "passage")
    texts = [
        f"{random_text(offset, offset)} {passage.upper()}, {random_text(20, -offset)}"
        for offset in range(40)
    ]
    aligned_fingerprints = [
        {(entry.hash, entry.position - row.doc_id) for entry in row.fingerprint}
        for row in with_fingerprint(make_docs_df(spark, texts)).collect()
    ]
    assert set.intersection(*aligned_fingerprints)


def test_scripts_without_spaces_are_fingerprinted_by_character(spark):
    text = "".join(map(chr, range(0x4E00, 0x4E40)))
    assert len(with_fingerprint(make_docs_df(spark, [text])).first().fingerprint) >= 10


def test_jaccard_similarity_of_identical_disjoint_and_overlapping_texts(spark):
    text_a = random_text(300, 1)
    text_b = random_text(300, 2)
    pairs = [
        (text_a, text_a),
        (text_a, text_b),
        (text_a, f"{text_a} {text_b}"),
        (None, ""),
        (text_a, None),
    ]
    fingerprint_cols = [WinnowingConfig().fingerprint(col(name)) for name in "ab"]
    rows = (
        spark.createDataFrame(pairs, "a string, b string")
        .select(jaccard_similarity(*fingerprint_cols))
        .collect()
    )
    assert [row[0] for row in rows] == [1, 0, pytest.approx(0.5, abs=0.1), 1, 0]
    assert with_fingerprint(make_docs_df(spark, [])).collect() == []
