"""Tests for source mixing: targets, permutations, shards and output texts."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df
from waferlytics.llm import mixing, queries
from waferlytics.llm.hashing import permute
from waferlytics.llm.mixing import MixSettings, SourceMix, compute_capped_targets
from waferlytics.operators import partitioning

SMALL_MIX_SETTINGS = MixSettings(block_words=8, shard_blocks=16)
WEIGHTS = {"big": 1, "small": 5, None: 2}


def make_unique_word_docs():
    """Build documents in which every word is globally unique and prefixed with its document id."""
    sources = ["big", "big", "big", "small", None, "unweighted"]
    return [
        (
            doc_id,
            " " + "\t ".join(f"{doc_id}/{pos}" for pos in range(doc_id % 37)),
            sources[doc_id % 6],
        )
        for doc_id in range(150)
    ]


def test_redistributes_excess_from_capped_sources():
    assert compute_capped_targets([10, 30, 60], [5, 2, 1], MixSettings()) == [
        20,
        60,
        70,
    ]
    assert compute_capped_targets([100, 100, 0], [1, 1, 9], MixSettings()) == [
        150,
        150,
        0,
    ]
    assert compute_capped_targets([10, 90], [1, 0], MixSettings()) == [20, 0]


@pytest.mark.parametrize("size", [1, 2, 5, 16, 1000])
def test_different_keys_give_different_permutations(size):
    orders = [
        permute(np.arange(size), np.full(size, size), np.full(size, key))
        for key in (1, 2)
    ]
    assert sorted(orders[0]) == sorted(orders[1]) == list(range(size))
    assert size < 16 or list(orders[0]) not in (list(orders[1]), list(range(size)))


def test_shards_are_full_and_shuffled_with_no_duplicate_blocks_per_epoch(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "FAN_OUT", 3)
    slots = (
        SourceMix(
            make_docs_df(spark, make_unique_word_docs()), WEIGHTS, SMALL_MIX_SETTINGS
        )
        .slots()
        .toPandas()
    )
    assert sorted(slots.shard * SMALL_MIX_SETTINGS.shard_blocks + slots.slot) == list(
        range(len(slots))
    )
    assert (
        not slots.duplicated(["source_no", "epoch", "block"]).any()
        and slots.epoch.max() == 1
    )
    assert slots[slots.source_no == 0].groupby("shard").size().nunique() > 3


def test_usage_documents_and_blocks_agree_regardless_of_partitioning(spark):
    rows = make_unique_word_docs()
    mix = SourceMix(make_docs_df(spark, rows), WEIGHTS, SMALL_MIX_SETTINGS)
    usage = (
        SourceMix(
            make_docs_df(spark, rows[::-1]).repartition(5), WEIGHTS, SMALL_MIX_SETTINGS
        )
        .usage()
        .toPandas()
    )
    per_source = usage.groupby("source", dropna=False).agg(
        {"taken": "sum", "target": "max"}
    )
    assert (
        per_source.taken - per_source.target
    ).abs().max() <= SMALL_MIX_SETTINGS.block_words / 2
    assert per_source.taken["unweighted"] == 0

    blocks = mix.blocks().collect()
    documents = mix.documents().collect()
    word_counts = Counter(word for block in blocks for word in block.text.split())
    assert word_counts == Counter(
        word for row in documents for word in row.text.split()
    )
    assert max(word_counts.values()) == 2
    words_per_doc = Counter(int(word.split("/")[0]) for word in word_counts.elements())
    assert words_per_doc == Counter(dict(zip(usage.doc_id, usage.taken)))
    assert (
        sum(
            len(block.text.split()) != SMALL_MIX_SETTINGS.block_words
            for block in blocks
        )
        <= 6
    )
    assert all(
        row.text == rows[row.doc_id][1] for row in documents if row.source == "small"
    )


@pytest.mark.parametrize("listed", [False, True])
def test_mixes_all_sources_when_count_exceeds_metadata_row_limit(
    spark, monkeypatch, listed
):
    monkeypatch.setattr(partitioning, "METADATA_ROWS", 10)
    monkeypatch.setattr(mixing, "FAN_OUT", 6)
    names = [*(f"site{i:02}" for i in range(40)), "\uffee", "😀", None]
    sizes = [i * 7 % 45 for i in range(len(names))]
    docs = make_docs_df(
        spark, [(i, "word " * sizes[i], name) for i, name in enumerate(names)][::-1]
    )
    weights = queries.default_weights
    mix = SourceMix(
        docs,
        (lambda sources: weights(sources)) if listed else weights,
        SMALL_MIX_SETTINGS,
    )
    usage = mix.usage().toPandas().sort_values("doc_id")
    slots = mix.slots().toPandas()
    targets = compute_capped_targets(
        sizes, np.resize([5, 2, 1], len(names)).tolist(), SMALL_MIX_SETTINGS
    )
    assert list(usage.target) == list(map(float, targets))
    assert (
        usage.taken - usage.target
    ).abs().max() <= SMALL_MIX_SETTINGS.block_words / 2
    assert sorted(slots.shard * SMALL_MIX_SETTINGS.shard_blocks + slots.slot) == list(
        range(len(slots))
    )
    assert not slots.duplicated(["source_no", "epoch", "block"]).any()
    epochs = slots.sort_values(["shard", "epoch"]).groupby("source_no").epoch
    assert epochs.is_monotonic_increasing.all()


def test_treats_edge_case_and_duplicate_rows_as_separate_documents(spark):
    rows = [*EDGE_CASE_TEXTS, *[(None, "same words", "a")] * 3]
    conflicting_cols = {
        name: lit("theirs") for name in ("key", "plan", "size", "row", "offset")
    }
    docs = make_docs_df(spark, rows).withColumns(conflicting_cols)
    mix = SourceMix(docs, queries.default_weights, MixSettings(scale=2))
    usage = mix.usage().collect()
    assert sorted(row.size for row in usage) == [0, 0, 0, 1, 1, 1, 2, 2, 2, 5, 60_000]
    assert all(row.taken == 2 * row.size for row in usage)
    non_blank_rows = [row for row in docs.collect() if (row.text or "").strip()]
    assert Counter(mix.documents().collect()) == Counter(non_blank_rows * 2)


def test_empty_input_returns_empty_mix(spark):
    mix = SourceMix(make_docs_df(spark, []), queries.default_weights)
    assert (
        mix.usage().collect()
        == mix.documents().collect()
        == mix.blocks().collect()
        == []
    )


def test_sample_corpus_meets_source_targets(spark, sample_dir):
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet").set_index("doc_id")
    usage = queries.source_mix_usage(spark, sample_dir).toPandas().set_index("doc_id")
    assert (
        usage["size"].to_dict() == docs.text.str.count(r"[^\x20\x09-\x0D]+").to_dict()
    )
    sizes = usage.groupby("source")["size"].sum()
    weights = pd.Series(np.resize([5, 2, 1], len(sizes)), sizes.index)
    capped = sizes < 0
    for _ in sizes:
        remaining_budget = 1.5 * sizes.sum() - 2 * sizes[capped].sum()
        targets = (remaining_budget * weights / weights[~capped].sum()).where(
            ~capped, 2 * sizes
        )
        capped |= targets > 2 * sizes
    assert list(usage.target) == pytest.approx(list(targets[usage.source]))
    assert (usage.groupby("source").taken.sum() - targets).abs().max() <= 64
    assert (usage.taken <= 2 * usage["size"]).all()
