"""Queries that run each corpus operator on a full table, as functions of ``(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    sort_array,
    to_json,
    transform,
)

from waferlytics.llm import bpe
from waferlytics.llm.licenses import scan_licenses
from waferlytics.llm.main_text import extract_main_text, train_block_labeller
from waferlytics.llm.mixing import SourceMix, WeightCycle
from waferlytics.llm.near_duplicates import SimilaritySettings, near_duplicate_groups
from waferlytics.llm.neighbors import HilbertCurveSearch
from waferlytics.llm.packing import PackingFormat, read_packed, write_packed
from waferlytics.llm.personal_data import PII_KINDS
from waferlytics.llm.sanitizing import Sanitizer
from waferlytics.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from waferlytics.operators.partitioning import spread
from waferlytics.sources.scratch import create_scratch_folder
from waferlytics.sources.tables import read_table

default_weights = WeightCycle((5, 2, 1))


def load_default_vocabulary(folder: str | None = None) -> bpe.ByteBpe:
    """Load the 50k byte-level BPE vocabulary from ``folder`` (default: ``$TOKENIZER_DIR``)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return bpe.ByteBpe.from_rank_file(os.path.join(folder, "byte_bpe_50k.tiktoken"))


def is_held_out() -> Column:
    """Return a predicate for the 20% of ``doc_id`` values held out for model evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier, excluding the held-out labels."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return train_toxicity_model(docs, labels.filter(~is_held_out()))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise all documents, pack them into shard files and read the sequences back."""
    vocabulary = load_default_vocabulary()
    output_dir = create_scratch_folder(spark, "packed")
    encoded = bpe.encode(_read_documents(spark, data_dir), vocabulary)
    write_packed(encoded, output_dir, PackingFormat(end_id=vocabulary.size))
    return read_packed(output_dir)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts, PII and risky-term spans, and sanitised text."""
    pii_spans = F.filter("spans", lambda span: span["kind"].isin(*PII_KINDS))

    def count_spans(kind: str) -> Column:
        return array_size(F.filter("spans", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    sanitized = Sanitizer(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).sanitized()
    return sanitized.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        sha2(format_spans(pii_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        "sanitized",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the held-out labels."""
    docs = _read_documents(spark, data_dir)
    scored = score_toxicity(docs, fit_toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of every web page as plain text."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(spread(pages), train_block_labeller(pages))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the licence mentions and notices found in each document."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        array_size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        array_join(sort_array(array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
        to_json("notices").alias("notices"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding, searching the full table."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return HilbertCurveSearch(embeddings, col("vec_id") % 100 == 0).neighbors()


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    round_tripped = bpe.round_trip(
        _read_documents(spark, data_dir), load_default_vocabulary()
    )
    return round_tripped.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs at 85% similarity of three-word shingles."""
    settings = SimilaritySettings(shingle_words=3, threshold=0.85)
    return near_duplicate_groups(_read_documents(spark, data_dir), settings)


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the corpus size."""
    return SourceMix(_read_documents(spark, data_dir), default_weights).usage()


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))
