"""Test the toxicity classifier on held-out documents. The insults are synthetic."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df, random_text, random_words
from waferlytics.llm import queries
from waferlytics.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model

LABELS_SCHEMA = "doc_id long, toxic int"
TRAINING_IDS = range(200)


def text_for(seed):
    """Generate a random text that is toxic when ``seed`` is a multiple of four."""
    rng = random.Random(seed)
    words = random_words(60, seed) + rng.choices(
        ["blorft", "snizzle", "grunch"], k=4 * (seed % 4 == 0)
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    labels = [(seed, int(seed % 4 == 0)) for seed in TRAINING_IDS]
    labels += [(0, 0), (1, 0), (2, None), (3, 7), (None, 1), (999, 1)]
    docs_df = make_docs_df(
        spark, [*map(text_for, TRAINING_IDS), (None, "no id")]
    ).withColumn("toxic", lit(1))
    return train_toxicity_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_classifies_unseen_texts_and_spelling_variants(model):
    seeds = range(1000, 1200)
    assert list(model.probabilities(map(text_for, seeds)) >= 0.5) == [
        s % 4 == 0 for s in seeds
    ]
    assert (
        model.probabilities(
            [random_text(40, 1) + " BLORFTY snizzles grunching blorfts"]
        )[0]
        > 0.5
    )


def test_ratios_match_naive_bayes_log_count_ratios(model):
    counts = [Counter(), Counter()]
    for seed in TRAINING_IDS:
        doc_counts = Counter(model.features.settings.buckets(text_for(seed)).tolist())
        counts[seed % 4 == 0].update(
            {bucket: count**0.5 for bucket, count in doc_counts.items()}
        )
    vocab_size = len(counts[0] | counts[1])
    clean_log_probs, toxic_log_probs = (
        np.log(
            [
                (class_counts[bucket] + 1) / (class_counts.total() + vocab_size)
                for bucket in model.features.buckets
            ]
        )
        for class_counts in counts
    )
    assert len(clean_log_probs) > 30 and model.features.ratios == pytest.approx(
        toxic_log_probs - clean_log_probs, abs=1e-4
    )


def test_edge_case_rows_are_scored_untruncated_and_filter_preserves_columns(
    spark, model
):
    text_with_toxic_suffix = random_text(3000, 5) + " blorft snizzle grunch" * 100
    rows = [
        *EDGE_CASE_TEXTS,
        (None, "twice"),
        (None, "twice"),
        (-1, text_with_toxic_suffix),
    ]
    docs_df = make_docs_df(spark, rows).withColumn("score", lit("theirs"))
    scored_rows = score_toxicity(docs_df, model).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert [row.doc_id for row in scored_rows if row.predicted] == [-1]
    assert drop_toxic(docs_df, model).collect() == docs_df.collect()[:-1]
    assert score_toxicity(make_docs_df(spark, []), model).collect() == []


def test_toxic_near_duplicates_do_not_bias_benign_words(spark):
    benign_words = "quixotic zephyr wyvern"
    texts = [
        *map(text_for, TRAINING_IDS),
        *(f"{text_for(0)} {benign_words} {n}" for n in range(100)),
    ]
    labels = [(n, int(n % 4 == 0 or n >= len(TRAINING_IDS))) for n in range(len(texts))]
    model = train_toxicity_model(
        make_docs_df(spark, texts), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert model.probabilities([f"{random_text(60, 7)} {benign_words}"])[0] < 0.1


@pytest.mark.parametrize(
    ("texts", "labels", "share"),
    [
        ([], [], 1 / 3),
        (["a b c"], [(0, 0)], 1 / 5),
        ([None, ""], [(0, 0), (1, 1)], 3 / 7),
    ],
)
def test_predicts_base_rate_without_informative_features(spark, texts, labels, share):
    model = train_toxicity_model(
        make_docs_df(spark, texts), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert model.probabilities(["", "anything"]) == pytest.approx([share, share])


def test_predicts_held_out_labels_of_sample_corpus(spark, corpus_dir):
    scores_pdf = queries.toxicity_scores(spark, corpus_dir).toPandas()
    assert len(scores_pdf) == 10_000 and 0.18 < scores_pdf.held_out.mean() < 0.22
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        pd.read_parquet(f"{corpus_dir}/labels.parquet")
    )
    assert held_out_pdf[held_out_pdf.toxic == 1].predicted.mean() >= 0.88
    assert held_out_pdf[held_out_pdf.toxic == 0].predicted.mean() <= 0.01
