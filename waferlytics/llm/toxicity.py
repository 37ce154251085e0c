"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

Following Wang and Manning (2012), each n-gram feature is multiplied by its log-count ratio, so
n-grams that naive Bayes finds informative are regularised less. Features are log rates rather than
binary indicators, because a long non-toxic text also contains a few toxic-looking n-grams. Counting
and training are distributed over all labelled documents; only the model is collected to the driver.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    lit,
    log,
    posexplode_outer,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type

from waferlytics.functions.values import column, unique_column_name
from waferlytics.llm.batches import map_batches, objects, with_arrow_columns
from waferlytics.llm.frames import text_or_empty
from waferlytics.llm.minhash import lsh_band_buckets, shingle_sets
from waferlytics.operators.joins import join_lookup
from waferlytics.operators.partitioning import choose_partition_count
from waferlytics.session import register_pickle_by_value
from waferlytics.sources.scratch import materialize_and_count, materialize

register_pickle_by_value(__name__)

_EXAMPLES_PER_TASK = (20_000, 500_000)
_FAMILY_SHINGLE_WORDS = 3
_FAMILY_BANDS = (12, 3)
# N-gram rates are per _RATE_CHARS characters. Text length is padded to smooth short texts' rates.
_RATE_CHARS = 3000
_PADDING_CHARS = 300


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters: n-gram range, hash width, model size and L2 penalty on the summed loss."""

    shortest: int = 3
    longest: int = 6
    hash_bits: int = 22
    smoothing: float = 1.0
    max_features: int = 20_000
    penalty: float = 0.5
    iterations: int = 30

    def buckets(self, text: str) -> np.ndarray:
        """Return the hash bucket of every n-gram in the lower-cased, space-padded text."""
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        code_points = np.maximum(code_points, ord(" "))
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        bucket_arrays = []
        for length in range(1, self.longest + 1):
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[length - 1 :]
            ) * 0x9E3779B1
            if length >= self.shortest:
                bucket_arrays.append(hashes >> (32 - self.hash_bits))
        return np.concatenate(bucket_arrays)


@dataclass(frozen=True, eq=False)
class GramFeatures:
    """The hash buckets selected as features, with their log-count ratios."""

    settings: ToxicitySettings
    buckets: np.ndarray
    ratios: np.ndarray

    @cached_property
    def _feature_of(self) -> np.ndarray:
        lookup = np.full(1 << self.settings.hash_bits, -1, np.int32)
        lookup[self.buckets] = np.arange(len(self.buckets))
        return lookup

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's sparse feature vector as sorted indices and scaled values."""
        ngram_features = self._feature_of.take(self.settings.buckets(text))
        indices, counts = np.unique(
            ngram_features[ngram_features >= 0], return_counts=True
        )
        rates = counts * (_RATE_CHARS / (len(text) + _PADDING_CHARS))
        return indices, np.log1p(rates) * self.ratios[indices]


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A linear model over ratio-scaled features."""

    features: GramFeatures
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: Iterable[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        vectors = map(self.features.of, texts)
        margins = np.array(
            [values @ self.weights[indices] for indices, values in vectors]
        )
        return np.exp(-np.logaddexp(0, -(margins + self.intercept)))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train the model on documents labelled 0 or 1, using only their text for features.

    Null ids, other label values and labels without a matching document are ignored. An id with both
    labels is treated as toxic. Duplicates and near-duplicates are downweighted to total about one
    example. With fewer than two classes or no informative n-grams, the result is an intercept-only
    model that predicts the smoothed fraction of toxic examples.
    """
    texts = docs.select(
        column(doc_id).alias("doc_id"), text_or_empty(text).alias("text")
    )
    doc_labels = labels.select(
        column(doc_id).alias("doc_id"), column(label).cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sample_weights = _weights(texts, doc_labels)
    examples = join_lookup(texts, sample_weights, ["doc_id"]).select(
        "text", "label", "weight"
    )
    class_totals = dict(
        sample_weights.groupBy("label")
        .agg(F.sum(col("weight") * col("rows")))
        .collect()
    )
    clean_total = class_totals.get(0, 0)
    toxic_total = class_totals.get(1, 0)
    selected_buckets = (
        _select_informative_buckets(examples, settings)
        if clean_total and toxic_total
        else []
    )
    features = GramFeatures(
        settings,
        np.array([row.bucket for row in selected_buckets], np.int64),
        np.array([row.ratio for row in selected_buckets], np.float64),
    )
    if not selected_buckets:
        return ToxicityModel(
            features, np.zeros(0), math.log((toxic_total + 0.5) / (clean_total + 1))
        )

    train_df, num_rows = materialize_and_count(
        examples.select("label", "weight", _feature_vector(features).alias("features"))
    )
    num_partitions = choose_partition_count(
        docs.sparkSession, num_rows, *_EXAMPLES_PER_TASK
    )
    lr_model = LogisticRegression(
        weightCol="weight",
        regParam=settings.penalty / (clean_total + toxic_total),
        standardization=False,
        maxIter=settings.iterations,
    ).fit(train_df.coalesce(num_partitions))
    return ToxicityModel(features, lr_model.coefficients.toArray(), lr_model.intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column (0 to 1) and a ``predicted`` column (1 if the score is at least 0.5).

    Texts are never truncated. Null and empty texts are scored as having no features, and identical
    texts get identical scores. Existing columns with either output name are overwritten, and empty
    input produces empty output.
    """
    scored = _with_probability(docs, model, text, "score")
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Keep the rows that score below the threshold, leaving their columns unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        _with_probability(docs, model, text, score_col)
        .where(col(score_col) < threshold)
        .drop(score_col)
    )


def _with_probability(
    docs: DataFrame, model: ToxicityModel, text: str, output_col: str
) -> DataFrame:
    return with_arrow_columns(
        docs,
        [text_or_empty(text)],
        lambda texts: [model.probabilities(objects(texts))],
        f"{output_col} double",
    )


def _weights(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(doc_id, label, weight, rows)``, with each near-duplicate cluster totalling about 1.

    Without this weighting, a heavily duplicated toxic text would make its benign n-grams look toxic.
    Cluster size is estimated from the largest MinHash LSH bucket that contains the text.
    """
    with_buckets = with_arrow_columns(
        join_lookup(texts, labels, ["doc_id"]),
        [col("text")],
        lambda batch: [
            lsh_band_buckets(shingle_sets(batch, _FAMILY_SHINGLE_WORDS), *_FAMILY_BANDS)
        ],
        "buckets array<long>",
    )
    doc_buckets = materialize(with_buckets.drop("text")).select(
        "doc_id", "label", posexplode_outer("buckets").alias("band", "bucket")
    )
    collision_counts = doc_buckets.groupBy("bucket").count().where("count > 1")
    return materialize(
        join_lookup(doc_buckets, collision_counts, ["bucket"], "left")
        .groupBy("doc_id", "label")
        .agg(
            (1 / coalesce(F.max("count"), lit(1))).alias("weight"),
            count_if(zeroifnull("band") == 0).alias("rows"),
        )
    )


def _count_ngrams(
    settings: ToxicitySettings, batches: Iterable[pa.RecordBatch]
) -> Iterator:
    """Yield weighted per-class bucket counts for one partition.

    Each text's counts are square-rooted so that repetitive texts don't dominate.
    """
    counts = np.zeros((2, 1 << settings.hash_bits), np.float32)
    for batch in batches:
        for text, label, weight in zip(*map(objects, batch.columns)):
            buckets, occurrences = np.unique(settings.buckets(text), return_counts=True)
            np.add.at(
                counts[label],
                buckets,
                (weight * np.sqrt(occurrences)).astype(np.float32),
            )
    nonzero_buckets = np.flatnonzero(counts[0] + counts[1])
    yield nonzero_buckets, *counts[:, nonzero_buckets]


def _select_informative_buckets(
    examples: DataFrame, settings: ToxicitySettings
) -> list[Row]:
    """Return ``(bucket, ratio)`` rows for the buckets most strongly associated with the label.

    A bucket's G statistic must exceed 2 ln(num_buckets), the maximum expected by chance among that
    many uninformative buckets. Otherwise the model would overfit to each example's rare n-grams.
    """
    partial_counts = map_batches(
        examples,
        partial(_count_ngrams, settings),
        "bucket int, clean float, toxic float",
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("clean", "toxic")]
    counts, num_buckets = materialize_and_count(
        partial_counts.groupBy("bucket").agg(*sum_exprs)
    )
    if not num_buckets:
        return []
    totals = counts.agg(*sum_exprs).first()

    def log_probability(class_name: str) -> Column:
        smoothed_total = totals[class_name] + settings.smoothing * num_buckets
        return log((col(class_name) + settings.smoothing) / smoothed_total)

    def entropy(count_a: Column, count_b: Column) -> Column:
        xlogx = [
            count * zeroifnull(log(count))
            for count in (count_a + count_b, count_a, count_b)
        ]
        return xlogx[0] - xlogx[1] - xlogx[2]

    clean, toxic = col("clean"), col("toxic")
    g_statistic = 2 * (
        entropy(lit(totals.clean), lit(totals.toxic))
        - entropy(clean, toxic)
        - entropy(totals.clean - clean, totals.toxic - toxic)
    )
    return (
        counts.where(g_statistic > 2 * math.log(num_buckets))
        .orderBy(g_statistic.desc(), "bucket")
        .select(
            "bucket",
            (log_probability("toxic") - log_probability("clean")).alias("ratio"),
        )
        .take(settings.max_features)
    )


def _feature_vector(features: GramFeatures) -> Column:
    """Build a sparse Spark ML feature vector from the ``text`` column."""
    arrow_type = to_arrow_type(VectorUDT())

    @arrow_udf(VectorUDT())
    def vectorize(texts: pa.Array) -> pa.Array:
        num_features = len(features.ratios)
        return pa.array(
            [(0, num_features, *features.of(text)) for text in objects(texts)],
            arrow_type,
        )

    return vectorize("text")
