"""Preprocess raw documents into the token ids of a training mix.

    python corpus_pipeline.py <folder with documents.parquet and labels.parquet> <output folder>

Each stage is materialized as Parquet in the cluster's shared folder and read back by the next, so
losing an executor recomputes at most part of one stage. Every stage accepts null, empty and very
long texts, null and duplicate ids, duplicate rows and empty tables; see its operator for how they
are handled. All stages but the last preserve their input columns, regardless of column names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct, when

from waferlytics.functions.values import column
from waferlytics.llm import bpe
from waferlytics.llm.mixing import SourceMix
from waferlytics.llm.near_duplicates import drop_near_duplicates
from waferlytics.llm.queries import (
    load_default_vocabulary,
    default_weights,
    fit_toxicity_model,
)
from waferlytics.llm.sanitizing import Sanitizer
from waferlytics.llm.toxicity import drop_toxic
from waferlytics.operators.partitioning import spread
from waferlytics.session import build_session
from waferlytics.sources.scratch import create_scratch_folder
from waferlytics.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the documents' labels and drop the documents it flags as toxic."""
    docs = spread(docs)
    return drop_toxic(docs, fit_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by 80% five-word shingle overlap and keep the smallest id per cluster."""
    return drop_near_duplicates(spread(docs))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that disclose it. Other texts, including nulls, are unchanged."""
    document_struct = struct(*map(column, docs.columns)).alias("document")
    sanitized_df = Sanitizer(spread(docs).select(document_struct, "text")).sanitized()
    text = when(col("text").isNotNull(), col("sanitized"))
    masked_df = sanitized_df.select(
        col("document").withField("text", text).alias("document")
    )
    return _refresh_char_counts(masked_df.select("document.*"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so that each source meets its target share of words."""
    return _refresh_char_counts(SourceMix(spread(docs), default_weights).documents())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with SHA-256 digests of the ids and of the decoded text."""
    tokens_df = bpe.round_trip(spread(docs), load_default_vocabulary())
    return tokens_df.select(
        "doc_id", "source", "n_tokens", "ids", "ids_sha256", "decoded_sha256"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("pii", hide_personal_data),
    ("mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table and return the final stage's output."""
    folder = create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(str(folder / name))
        docs = spark.read.parquet(str(folder / name))
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", coalesce(length("text").cast("long"), "n_chars"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder that holds the tables documents and labels"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)
