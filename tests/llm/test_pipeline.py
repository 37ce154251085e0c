"""Test each stage of the corpus pipeline. Email addresses are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df, random_text
from waferlytics.llm.personal_data import find_personal_data


def run_pipeline_stages(spark, docs_df, data_dir, output_dir):
    """Run the stages in order and return their output rows, keyed by stage name."""
    outputs, columns = {}, docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, data_dir).write.parquet(str(output_dir / name))
        docs_df = spark.read.parquet(str(output_dir / name))
        outputs[name] = docs_df.collect()
    return outputs


def test_each_stage_processes_previous_stage_output(
    spark, sample_dir, folder, tiktoken_ids
):
    sample_df = spark.read.parquet(f"{sample_dir}/documents.parquet").drop(
        "lang", "n_chars"
    )
    text = random_text(300, 1)
    extra_rows = [
        (2000, "you pathetic worthless idiot, stupid disgusting trash"),
        (2001, text),
    ]
    extra_rows += [
        (2001, text),
        (2002, text + " end"),
        (2003, "ask kalo@example.org"),
        (None, "x"),
    ]
    extra_rows += [(3000 + i, edge_case) for i, edge_case in enumerate(EDGE_CASE_TEXTS)]
    conflicting_cols = (
        "score",
        "spans",
        "sanitized",
        "document",
        "kept",
        "key",
        "plan",
        "ids",
    )
    docs_df = sample_df.unionByName(make_docs_df(spark, extra_rows)).withColumns(
        {
            "n_chars": length("text").cast("long"),
            **dict.fromkeys(conflicting_cols, lit("theirs")),
        }
    )
    outputs = run_pipeline_stages(spark, docs_df, sample_dir, folder)
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()
    }

    assert 2000 not in id_counts["toxicity"] and 850 < len(outputs["toxicity"]) < 950
    assert [
        id_counts["near_dedup"][doc_id] for doc_id in (2001, 2002, None, 3000, 3001)
    ] == [1, 0, 1, 1, 1]
    assert id_counts["pii"] == id_counts["near_dedup"] < id_counts["toxicity"]

    deduplicated_by_id = {row.doc_id: row for row in outputs["near_dedup"]}
    for row in outputs["pii"]:
        assert not find_personal_data(row.text or "")
        original = deduplicated_by_id[row.doc_id]
        assert (row != original) == bool(find_personal_data(original.text or ""))

    words_before, words_after = (
        sum(len((row.text or "").split()) for row in outputs[n])
        for n in ("pii", "mixing")
    )
    assert (
        words_after == pytest.approx(1.5 * words_before, rel=0.005)
        and max(id_counts["mixing"].values()) == 2
    )
    assert all(row.n_chars == len(row.text) for row in outputs["mixing"])
    assert {row[name] for row in outputs["mixing"] for name in conflicting_cols} == {
        "theirs"
    }

    encoded = Counter((row.doc_id, tuple(row.ids)) for row in outputs["byte_bpe"])
    assert encoded == Counter(
        (row.doc_id, tuple(tiktoken_ids(row.text))) for row in outputs["mixing"]
    )


def test_pipeline_handles_empty_corpus(spark, tiny_dir, folder):
    for table in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{tiny_dir}/{table}").limit(0).write.parquet(
            str(folder / table)
        )
    result_df = corpus_pipeline.run(spark, str(folder))
    assert result_df.count() == 0 and "ids" in result_df.columns
