"""Approximate nearest neighbour search by Euclidean distance, using shifted Hilbert curves.

Following Liao, Lopez and Leutenegger (2001), nearby vectors that are far apart on one curve tend to
be close on another. Spark range-partitions each curve's keys into a global sort order. A query is
compared with the vectors in a window around its position on every curve, and the top candidates
from all windows are merged and reranked.

The required window size depends on the data, so it is calibrated: a sample of queries is answered
by brute force, and the smallest window that reaches the target recall on that sample is used.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    expr,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
)

from waferlytics.functions.values import column
from waferlytics.llm.batches import (
    to_binary_array,
    flatten_lists,
    map_batches,
    lists_to_matrix,
)
from waferlytics.llm.distances import VectorBlock
from waferlytics.llm.frames import bounded_sample
from waferlytics.llm.hilbert import ShiftedCurve
from waferlytics.operators.joins import join_lookup
from waferlytics.operators.partitioning import with_row_number
from waferlytics.session import register_pickle_by_value
from waferlytics.sources.scratch import materialize_and_count, materialize

register_pickle_by_value(__name__)

# Number of consecutive positions on one curve that a task holds in memory at a time.
BLOCK_ROWS = 4096

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Index and search parameters for ``HilbertCurveSearch``.

    Each of the ``curves`` curves orders a projection to ``axes`` dimensions on a ``bits``-bit grid.
    The grids are scaled on ``fit_sample`` vectors. Unless ``window`` is set, the number of positions
    searched on each side of a query is calibrated to reach ``recall`` on ``probe_queries`` queries.
    """

    neighbors: int = 10
    curves: int = 24
    axes: int = 16
    bits: int = 12
    recall: float = 0.96
    window: int | None = None
    fit_sample: int = 4096
    probe_queries: int = 200
    seed: int = 0

    def __post_init__(self):
        counts = (
            self.neighbors,
            self.curves,
            self.axes,
            self.fit_sample,
            self.probe_queries,
        )
        if min(counts) < 1 or not 0 < self.bits <= 16 or not 0 < self.recall <= 1:
            raise ValueError(
                "counts must be positive, bits at most 16, and recall at most 1"
            )


class HilbertCurveSearch:
    """Finds the nearest neighbours, among all rows of a table, of the rows matching ``is_query``.

    Rows are excluded if their id is null, or if their vector is null, is all zeros, contains a null
    or non-finite value, or does not have the most common length. Identical vectors are deduplicated
    before indexing and searching. Rows that share an id are treated as one item, scored by their
    minimum distance. Other columns are ignored, and input without queries or candidates returns no
    rows.
    """

    def __init__(
        self,
        vectors: DataFrame,
        is_query: Column,
        settings: SearchSettings = SearchSettings(),
        vec_id: str = "vec_id",
        vector: str = "embedding",
    ):
        self._settings = settings
        is_finite = forall(
            "vector", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
        )
        valid_rows = vectors.select(
            column(vec_id).cast("long").alias("id"),
            column(vector).alias("vector"),
            coalesce(is_query, lit(False)).alias("is_query"),
        ).filter(col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0))
        length_counts = valid_rows.groupBy(array_size("vector").alias("length")).count()
        most_common = length_counts.orderBy(desc("count"), "length").first()
        self._rows = valid_rows.filter(
            array_size("vector") == (most_common.length if most_common else 0)
        )

    def neighbors(self) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for each query's approximate nearest neighbours.

        Self-matches are excluded. ``score`` is the exact distance in double precision, and ties are
        broken by the smaller id.
        """
        if not self._query_count:
            return self._rows.sparkSession.createDataFrame([], _RESULT_SCHEMA)
        k = self._settings.neighbors
        # Keep k + 1 candidates until the final ranking, since each query also matches itself.
        candidates = map_batches(
            self._blocks_with_visitors(),
            partial(_search_blocks, self.window, k + 1),
            "point long, ids array<long>, score double",
        )
        merged = _select_top_k(
            candidates.withColumn("vec_id", explode("ids")), "point", k + 1
        )
        hits_agg = collect_list(struct("vec_id", "score")).alias("hits")
        hits_by_point = merged.groupBy("point").agg(hits_agg)
        hits_by_vector = hits_by_point.join(
            self._points[0].filter("is_query"), "point"
        ).select("vector", "hits")
        hits = join_lookup(
            self._rows.filter("is_query"), hits_by_vector, ["vector"]
        ).select(col("id").alias("query_id"), inline("hits"))
        ranked = _select_top_k(hits.filter("vec_id != query_id"), "query_id", k)
        return ranked.select("query_id", "rank", "vec_id", "score")

    @cached_property
    def window(self) -> int:
        """The number of positions searched on each side of a query on every curve."""
        settings = self._settings
        if settings.window:
            return settings.window
        min_window = (
            np.quantile(self._gaps, settings.recall, method="higher")
            if self._gaps
            else 0
        )
        return max(int(min_window), 2 * settings.neighbors)

    def measured_recall(self) -> float:
        """Return the fraction of the probe queries' true neighbours that fall within a window."""
        return (
            float(np.mean(np.array(self._gaps) <= self.window)) if self._gaps else 1.0
        )

    @cached_property
    def _points(self) -> tuple[DataFrame, int]:
        """The distinct vectors, each with up to ``neighbors + 1`` smallest ids, and their count."""
        items = self._rows.groupBy("vector", "id").agg(
            F.max("is_query").alias("is_query")
        )
        id_rank = row_number().over(
            Window.partitionBy("vector", "is_query").orderBy("id")
        )
        max_ids = self._settings.neighbors + 1
        return materialize_and_count(
            items.withColumn("place", id_rank)
            .filter(col("place") <= max_ids)
            .groupBy("vector")
            .agg(
                F.slice(sort_array(collect_list("id")), 1, max_ids).alias("ids"),
                F.max("is_query").alias("is_query"),
            )
            .withColumn("point", monotonically_increasing_id())
        )

    @cached_property
    def _query_count(self) -> int:
        return self._points[0].filter("is_query").count()

    @cached_property
    def _index(self) -> DataFrame:
        """The points with a ``places`` array holding their position on each curve."""
        (points, count), settings = self._points, self._settings
        sample_rows = bounded_sample(
            points.select("vector"), count, col("vector"), settings.fit_sample
        )
        sample = np.array(
            [row.vector for row in sample_rows or points.take(1)], np.float64
        )
        rng = np.random.default_rng(settings.seed)
        curves = [
            ShiftedCurve.fit(sample, settings.axes, settings.bits, rng)
            for _ in range(settings.curves)
        ]
        keys = map_batches(
            points,
            partial(_compute_curve_keys, curves),
            "curve int, key binary, id long, point long",
        )
        numbered = with_row_number(keys, ["curve"], [col("key"), col("id")], "place")
        positions = sort_array(collect_list(struct("curve", "place")))["place"].alias(
            "places"
        )
        return materialize(
            points.join(numbered.groupBy("point").agg(positions), "point")
        )

    @cached_property
    def _gaps(self) -> list[int]:
        """The minimum window size needed to find each true neighbour of the probe queries."""
        if not self._query_count:
            return []
        settings = self._settings
        queries = self._index.filter("is_query")
        probes = bounded_sample(
            queries, self._query_count, col("vector"), settings.probe_queries
        )
        exact_hits = map_batches(
            self._index,
            partial(
                _brute_force_search,
                [row.asDict() for row in probes],
                settings.neighbors,
            ),
            "probe long, vec_id long, score double, gap long",
        )
        rank = row_number().over(Window.partitionBy("probe").orderBy("score", "vec_id"))
        nearest = exact_hits.withColumn("rank", rank).filter(
            col("rank") <= settings.neighbors
        )
        return [row.gap for row in nearest.select("gap").collect()]

    def _blocks_with_visitors(self) -> DataFrame:
        """Return each block's points in curve order, then the queries whose windows overlap it.

        Query rows are flagged by ``visits``. Blocks that overlap no window are pruned, so a small
        query set shuffles only a few vectors.
        """
        entries = self._index.select("*", posexplode("places").alias("curve", "place"))
        point_block = expr(f"place DIV {BLOCK_ROWS}")
        first_block = expr(f"greatest(place - {self.window}, 1) DIV {BLOCK_ROWS}")
        last_block = expr(
            f"least(place + {self.window}, {self._points[1]}) DIV {BLOCK_ROWS}"
        )
        queries = (
            entries.filter("is_query")
            .withColumn("block", explode(sequence(first_block, last_block)))
            .withColumn("visits", lit(True))
        )
        candidates = join_lookup(
            entries.withColumns({"block": point_block, "visits": lit(False)}),
            queries.select("curve", "block").distinct(),
            ["curve", "block"],
            "left_semi",
        )
        return (
            candidates.unionByName(queries)
            .drop("places", "is_query")
            .repartition("curve", "block")
            .sortWithinPartitions("curve", "block", "visits", "place")
        )


def _select_top_k(hits: DataFrame, query_col: str, count: int) -> DataFrame:
    """Return the ``count`` nearest distinct ``vec_id`` values per query, with their ``rank``."""
    deduplicated = hits.groupBy(query_col, "vec_id").agg(F.min("score").alias("score"))
    rank = row_number().over(Window.partitionBy(query_col).orderBy("score", "vec_id"))
    return deduplicated.withColumn("rank", rank).filter(col("rank") <= count)


def _first_ids(batch: pa.RecordBatch) -> np.ndarray:
    ids, offsets = flatten_lists(batch["ids"])
    return ids[offsets[:-1]]


def _compute_curve_keys(
    curves: list[ShiftedCurve], batches: Iterable[pa.RecordBatch]
) -> Iterator:
    for batch in batches:
        vectors = lists_to_matrix(batch["vector"])
        ids = _first_ids(batch)
        for curve_id, curve in enumerate(curves):
            keys = curve.keys(vectors)
            offsets = np.arange(len(keys) + 1) * keys.shape[1]
            yield np.full(len(keys), curve_id), to_binary_array(
                keys.ravel(), offsets
            ), ids, batch["point"]


def _brute_force_search(
    probes: list[dict], count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator:
    queries = np.array([probe["vector"] for probe in probes])
    for batch in batches:
        block = VectorBlock(lists_to_matrix(batch["vector"]), _first_ids(batch))
        positions, points, results = (
            lists_to_matrix(batch["places"]),
            batch["point"].to_numpy(),
            [],
        )
        nearest = block.closest(
            queries, [slice(0, len(batch))] * len(probes), count + 1
        )
        for probe, (rows, distances) in zip(probes, nearest):
            gaps = np.abs(positions[rows] - probe["places"]).min(axis=1)
            hits = (
                np.full(len(rows), probe["point"]),
                block.ids[rows],
                distances,
                gaps,
            )
            results.append([values[points[rows] != probe["point"]] for values in hits])
        if results:
            yield [np.concatenate(chunks) for chunks in zip(*results)]


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches into runs of consecutive rows with the same ``(curve, block, visits)`` key."""
    for batch in batches:
        key_columns = ("curve", "block", "visits")
        keys = np.stack(
            [batch[name].to_numpy(zero_copy_only=False) for name in key_columns], axis=1
        )
        boundaries = [
            0,
            *np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1,
            len(batch),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            yield tuple(keys[start]), batch.slice(start, end - start)


def _search_blocks(
    window: int, count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator:
    """Buffer one block of candidates at a time and stream its queries against it."""
    for (_, _, is_query), runs in groupby(_runs(batches), key=lambda run: run[0]):
        if not is_query:
            candidates = pa.concat_batches([rows for _, rows in runs])
            continue
        block = VectorBlock(
            lists_to_matrix(candidates["vector"]), _first_ids(candidates)
        )
        for _, queries in runs:
            centers = queries["place"].to_numpy() - candidates["place"][0].as_py()
            windows = [
                slice(max(center - window, 0), center + window + 1)
                for center in centers
            ]
            nearest = list(
                block.closest(lists_to_matrix(queries["vector"]), windows, count)
            )
            points = np.repeat(
                queries["point"].to_numpy(), [len(rows) for rows, _ in nearest]
            )
            rows, distances = map(np.concatenate, zip(*nearest))
            yield points, candidates["ids"].take(rows), distances
