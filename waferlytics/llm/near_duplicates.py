"""Near-duplicate document detection using MinHash LSH and exact Jaccard verification.

1. Documents with identical shingle sets are deduplicated to their smallest id, so exact duplicates
   add no further work.
2. Each signature band maps to an LSH bucket. Every member is paired only with the bucket's smallest
   id (the hub), so a bucket of n members produces a star graph of n - 1 candidate pairs.
3. Candidates are verified on their full shingle sets, and the edges form connected components.
4. A star graph misses pairs that are similar to each other but not to the hub. If a bucket still
   spans several components, its members are compared pairwise in tiles of bounded size, each of
   which emits only the edges needed to merge components. No bucket is capped or skipped.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from waferlytics.functions.values import column
from waferlytics.llm.batches import map_batches, objects, with_arrow_columns
from waferlytics.llm.components import connected_components, relabel
from waferlytics.llm.frames import (
    coalesce_by_row_count,
    deduplicate_by_key,
    text_or_empty,
)
from waferlytics.llm.minhash import (
    lsh_band_buckets,
    intersection_size,
    pairwise_intersection_sizes,
    shingle_sets,
)
from waferlytics.operators.joins import join_lookup
from waferlytics.session import register_pickle_by_value
from waferlytics.sources.scratch import materialize_and_count, materialize

register_pickle_by_value(__name__)

# Approximate size limits for a block (one side of a tile); whichever is reached first applies.
BLOCK_DOCUMENTS = 1024
SHINGLES_PER_BLOCK = 1 << 20


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    Bands are made as selective as possible while keeping the false negative probability for a pair
    exactly at the threshold within ``miss_rate``. More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    miss_rate: float = 1e-5

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )
        if (1 - self.threshold) ** self.bands > self.miss_rate:
            raise ValueError("this threshold needs more bands to keep the miss rate")

    @cached_property
    def band_rows(self) -> int:
        """The number of signature values in a band."""
        miss_rates = {
            rows: (1 - self.threshold**rows) ** self.bands for rows in range(1, 17)
        }
        return max(rows for rows, rate in miss_rates.items() if rate <= self.miss_rate)

    def links(
        self, intersection_sizes: np.ndarray, summed_sizes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs that meet the Jaccard threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return intersection_sizes * ratio.denominator >= ratio.numerator * (
            summed_sizes - intersection_sizes
        )


def near_duplicate_groups(
    docs: DataFrame,
    rule: SimilaritySettings = SimilaritySettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row. Ids must be integers.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it
    equals ``doc_id``. A pair exactly at the threshold matches. Texts are never truncated; null
    texts and texts without words match nothing. A row with a null id also matches nothing, has a
    null component and is kept. Rows that share an id are treated as one document with the edges of
    all its texts. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        column(doc_id).cast("long").alias("doc_id"), text_or_empty(text).alias("text")
    )
    schema = "n_shingles long, digest binary, buckets array<long>"
    sketches, row_count = materialize_and_count(
        with_arrow_columns(
            texts, [col("text")], partial(_compute_sketches, rule), schema
        ).drop("text")
    )
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    canonical_ids = (
        valid_sketches.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), count("*").alias("rows"))
        .filter("rows > 1")
        .drop("rows")
    )
    with_canonical = join_lookup(
        valid_sketches,
        coalesce_by_row_count(canonical_ids, row_count),
        ["digest"],
        "left",
    )
    duplicate_edges = (
        with_canonical.filter("original < doc_id")
        .select("original", "doc_id")
        .toDF("one", "other")
    )
    deduplicated = with_canonical.filter("original IS NULL OR original = doc_id")

    edges = _find_verified_edges(
        texts, deduplicated.select("doc_id", "buckets"), row_count, rule
    )
    components = connected_components(
        coalesce_by_row_count(edges.unionByName(duplicate_edges), row_count)
    )
    singletons = sketches.select(
        "doc_id", "n_shingles", col("doc_id").alias("component_id")
    )
    grouped = relabel(singletons, "component_id", components)
    return grouped.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilaritySettings = SimilaritySettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with its columns unchanged.

    If several rows share that id, only one is kept. All rows with a null id are kept.
    """
    groups = near_duplicate_groups(docs, rule, doc_id, text)
    duplicate_ids = groups.filter("NOT kept").select(col("doc_id").alias(doc_id))
    retained_docs = join_lookup(docs, duplicate_ids, [doc_id], "left_anti")
    return deduplicate_by_key(retained_docs, doc_id).select(*map(column, docs.columns))


def _find_verified_edges(
    texts: DataFrame, sketches: DataFrame, row_count: int, rule: SimilaritySettings
) -> DataFrame:
    """Return edges that yield the same connected components as all similar pairs in all buckets."""
    doc_buckets = sketches.select("doc_id", explode("buckets").alias("bucket"))
    hubs = (
        doc_buckets.groupBy("bucket")
        .agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"))
        .filter("hub < last")
        .drop("last")
    )
    members, member_count = materialize_and_count(
        join_lookup(doc_buckets, hubs, ["bucket"])
    )
    members = coalesce_by_row_count(members, member_count)

    candidate_ids = coalesce_by_row_count(
        members.select("doc_id").distinct(), row_count
    )
    doc_shingles = materialize(
        with_arrow_columns(
            join_lookup(texts, candidate_ids, ["doc_id"], "left_semi").distinct(),
            [col("text")],
            lambda batch: [
                [
                    shingles.tobytes()
                    for shingles in shingle_sets(batch, rule.shingle_words)
                ]
            ],
            "shingles binary",
        ).drop("text")
    )
    hub_edges, hub_edge_count = materialize_and_count(
        _verify_hub_edges(members, doc_shingles, rule)
    )
    hub_edges = coalesce_by_row_count(hub_edges, hub_edge_count)
    labelled = relabel(
        members.withColumn("component", col("doc_id")),
        "component",
        connected_components(hub_edges),
    )
    return hub_edges.unionByName(
        _find_cross_component_edges(labelled, member_count, doc_shingles, rule)
    )


def _verify_hub_edges(
    members: DataFrame, doc_shingles: DataFrame, rule: SimilaritySettings
) -> DataFrame:
    """Return verified hub-member edges, checking each pair once even if it shares several buckets."""
    pairs = members.filter("hub != doc_id").select("hub", "doc_id").distinct()
    # A member has few hubs, but a hub can have any number of members, so the hub join handles skew.
    hub_shingles = doc_shingles.toDF("hub", "hub_shingles").join(
        pairs.select("hub").distinct(), "hub"
    )
    candidates = join_lookup(pairs.join(doc_shingles, "doc_id"), hub_shingles, ["hub"])

    def verify_pairs(left: pa.Array, right: pa.Array) -> Iterable:
        set_pairs = list(
            zip(_deserialize_shingle_sets(left), _deserialize_shingle_sets(right))
        )
        intersection_sizes = np.array([intersection_size(a, b) for a, b in set_pairs])
        return [
            rule.links(
                intersection_sizes, np.array([len(a) + len(b) for a, b in set_pairs])
            )
        ]

    inputs = [col("hub_shingles"), col("shingles")]
    checked = with_arrow_columns(candidates, inputs, verify_pairs, "linked boolean")
    return checked.filter("linked").select("hub", "doc_id").toDF("one", "other")


def _find_cross_component_edges(
    members: DataFrame,
    member_count: int,
    doc_shingles: DataFrame,
    rule: SimilaritySettings,
) -> DataFrame:
    """Return edges between components that share a bucket but are not connected by hub edges.

    The affected documents are hash-partitioned into blocks, colocating likely matches. A tile
    compares two blocks, and a document is sent to it only if the other block contains a document
    from the same bucket and a different component.
    """
    non_hubs = members.filter("hub != doc_id")
    component_bounds = [
        F.min("component").alias("lowest"),
        F.max("component").alias("highest"),
    ]
    mixed_buckets = (
        non_hubs.groupBy("bucket")
        .agg(*component_bounds)
        .filter("lowest < highest")
        .drop("highest")
    )
    unresolved = join_lookup(
        non_hubs, coalesce_by_row_count(mixed_buckets, member_count), ["bucket"]
    )

    block_fraction = greatest(
        lit(1 / BLOCK_DOCUMENTS), octet_length("shingles") / 8 / SHINGLES_PER_BLOCK
    )
    weighted = join_lookup(
        unresolved,
        doc_shingles.select("doc_id", block_fraction.alias("load")),
        ["doc_id"],
    )
    doc_groups = weighted.groupBy("doc_id").agg(
        F.min("lowest").alias("kin"), F.max("load").alias("load")
    )
    doc_groups = materialize(coalesce_by_row_count(doc_groups, member_count))
    block_counts = coalesce_by_row_count(
        doc_groups.groupBy("kin").agg(ceil(F.sum("load")).alias("parts")), member_count
    )
    block_id = xxhash64("kin", pmod(xxhash64("doc_id"), "parts"))
    doc_blocks = join_lookup(doc_groups, block_counts, ["kin"]).select(
        "doc_id", block_id.alias("block")
    )

    block_members = join_lookup(unresolved.drop("lowest"), doc_blocks, ["doc_id"])
    partner_blocks = block_members.groupBy("bucket", col("block").alias("partner")).agg(
        *component_bounds
    )
    tile_assignments = (
        join_lookup(
            block_members,
            coalesce_by_row_count(partner_blocks, member_count),
            ["bucket"],
        )
        .filter("component != lowest OR component != highest")
        .select(
            least("block", "partner").alias("left"),
            greatest("block", "partner").alias("right"),
            (col("block") <= col("partner")).alias("is_left"),
            "component",
            "doc_id",
        )
        .distinct()
    )
    tiles = tile_assignments.join(doc_shingles, "doc_id").repartition("left", "right")
    sorted_tiles = tiles.sortWithinPartitions("left", "right")
    return map_batches(
        sorted_tiles, partial(_find_edges_in_tiles, rule), "one long, other long"
    )


def _compute_sketches(rule: SimilaritySettings, texts: pa.Array) -> Iterable:
    sets = shingle_sets(texts, rule.shingle_words)
    digests = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
    return (
        [len(shingles) for shingles in sets],
        digests,
        lsh_band_buckets(sets, rule.bands, rule.band_rows),
    )


def _deserialize_shingle_sets(serialized: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(shingles, np.uint64) for shingles in objects(serialized)]


def _find_edges_in_tiles(
    rule: SimilaritySettings, batches: Iterable[pa.RecordBatch]
) -> Iterator:
    def iter_records() -> Iterator[tuple]:
        for batch in batches:
            metadata = (
                objects(batch[name])
                for name in ("left", "right", "is_left", "component")
            )
            yield from zip(*metadata, _deserialize_shingle_sets(batch["shingles"]))

    for _, tile in groupby(iter_records(), key=lambda record: record[:2]):
        sides = {True: ([], []), False: ([], [])}
        for _, _, is_left, component, shingles in tile:
            sides[is_left][0].append(component)
            sides[is_left][1].append(shingles)
        # A tile that compares a block with itself has only a left side.
        (left_components, left_sets), (right_components, right_sets) = (
            sides[True],
            sides[not sides[False][0]],
        )
        summed_sizes = np.add.outer(
            [len(s) for s in left_sets], [len(s) for s in right_sets]
        )
        rows, columns = np.nonzero(
            rule.links(pairwise_intersection_sizes(left_sets, right_sets), summed_sizes)
        )
        src, dst = _spanning_forest_edges(
            np.array(left_components)[rows], np.array(right_components)[columns]
        )
        if len(src):
            yield src, dst


def _spanning_forest_edges(
    one: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges ``(one[i], other[i])`` to a forest with the same connected components."""
    nodes, endpoints = np.unique(
        np.stack((one, other))[:, one != other], return_inverse=True
    )
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = roots != np.arange(len(nodes))
    return nodes[roots[is_child]], nodes[is_child]
