"""Pairwise correlations between a step's indicators, using the wafers that have both values.

Exploding each row into pairs would multiply the data by the square of the indicator count.
Instead, each task accumulates a few matrix products over its rows and emits them as dense tiles.
These partial aggregates are merged across tasks, and only then expanded into named pairs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col, struct

from waferlytics.operators.centering import with_centers
from waferlytics.operators.moments import MOMENTS, with_correlation
from waferlytics.session import register_pickle_by_value

register_pickle_by_value(__name__)

PAIR_KEYS = ("process_step", "indicator", "other")

# The three correlations computed for each indicator pair, as (x, y) variables.
_CORRELATION_PAIRS = (
    ("indicator", "other"),
    ("indicator", "response"),
    ("other", "response"),
)
_VARIABLES = ("indicator", "other", "response")
_CROSS_PRODUCTS = (*((name, name) for name in _VARIABLES), *_CORRELATION_PAIRS)

# Maximum pairs per tile, one per column. A tile's layers are the row count, the variables'
# means, their magnitudes before centering, and the centered cross products.
PAIRS_PER_TILE = 4096
_LAYER_OFFSETS = (1, 1 + len(_VARIABLES), 1 + 2 * len(_VARIABLES))
_TILE_LAYERS = _LAYER_OFFSETS[-1] + len(_CROSS_PRODUCTS)

_TILES_SCHEMA = "pairing long, tile long, layers binary"
_MOMENT_FIELDS = ", ".join(f"{name}: double" for name in MOMENTS)
_PAIRS_SCHEMA = ", ".join(
    [*(f"{name} string" for name in PAIR_KEYS), "centered boolean"]
    + [f"{x}_{y} struct<{_MOMENT_FIELDS}>" for x, y in _CORRELATION_PAIRS]
)

# A centered sum of squares below this fraction of the raw sum is floating-point cancellation error.
_CANCELLATION_TOLERANCE = 1e-12


@dataclass(frozen=True)
class PairingSpec:
    """The two sets of a step's indicators to correlate, given as indices into ``names``."""

    step: str
    names: Sequence[str]
    indicators: Sequence[int]
    others: Sequence[int]
    centered: bool = False


def pair_correlations(
    df: DataFrame,
    pairings: Sequence[PairingSpec],
    center_by: str | None = None,
    wafer_count: int | None = None,
) -> DataFrame:
    """Return one row per pairing, ``indicator`` and ``other``, computed over their ``n`` shared rows.

    ``r`` correlates the two indicators, ``indicator_r`` and ``other_r`` correlate each with the
    response, and ``other_pval`` is the p-value of ``other_r``. A correlation is null if either
    variable is constant. In ``centered`` pairings, each variable is first mean-centered within its
    ``center_by`` group. All pairings share one scan. If ``wafer_count`` is given, partitions are
    coalesced so that each task reads more than it emits, but not below the default parallelism.
    """
    steps = sorted({pairing.step for pairing in pairings})
    df = df.filter(col("process_step").isin(steps)).withColumn(
        "values", array_append("xs", col("y"))
    )
    columns = ["process_step", "values"]
    if any(pairing.centered for pairing in pairings):
        df = with_centers(df, ["process_step", center_by])
        columns = [*columns, "centers"]
    if wafer_count and pairings:
        target_partitions = wafer_count // (
            _TILE_LAYERS * max(len(spec.indicators) for spec in pairings)
        )
        df = df.coalesce(
            max(target_partitions, df.sparkSession.sparkContext.defaultParallelism)
        )
    moments = (
        df.select(*columns)
        .mapInArrow(partial(_compute_partial_tiles, pairings), _TILES_SCHEMA)
        .repartition("pairing", "tile")
        .sortWithinPartitions("pairing", "tile")
        .mapInArrow(partial(_reduce_tiles_to_pairs, pairings), _PAIRS_SCHEMA)
    )
    for x, y in _CORRELATION_PAIRS:
        correlated = with_correlation(moments.select("*", f"{x}_{y}.*"))
        moments = correlated.withColumn(f"{x}_{y}", struct("n", "r", "pval")).select(
            *moments.columns
        )
    return moments.selectExpr(
        *PAIR_KEYS,
        "centered",
        "bigint(indicator_other.n) AS n",
        "indicator_other.r AS r",
        "indicator_response.r AS indicator_r",
        "other_response.r AS other_r",
        "other_response.pval AS other_pval",
    )


def _compute_partial_tiles(
    pairings: Sequence[PairingSpec], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    accumulators = [_PairAccumulator(pairing) for pairing in pairings]
    for batch in batches:
        for pairing, acc in zip(pairings, accumulators):
            if rows := batch.filter(pc.equal(batch["process_step"], pairing.step)):
                raw = _to_matrix(rows["values"])
                acc.add(
                    raw - _to_matrix(rows["centers"]) if pairing.centered else raw, raw
                )
    for pairing_idx, acc in enumerate(accumulators):
        for tile_idx, layers in enumerate(acc.tiles()):
            row = {"pairing": pairing_idx, "tile": tile_idx, "layers": layers.tobytes()}
            yield pa.RecordBatch.from_pylist([row])


def _reduce_tiles_to_pairs(
    pairings: Sequence[PairingSpec], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge a sorted stream of partial tiles and emit the named pairs that have shared rows."""
    records = (record for batch in batches for record in batch.to_pylist())
    for (pairing_idx, tile_idx), group in groupby(
        records, key=itemgetter("pairing", "tile")
    ):
        partial_tiles = (
            np.frombuffer(record["layers"]).reshape(_TILE_LAYERS, -1)
            for record in group
        )
        layers = reduce(_merge_tiles, partial_tiles)
        pairing = pairings[pairing_idx]
        flat_idx = tile_idx * PAIRS_PER_TILE + np.arange(layers.shape[1])
        row_idx, col_idx = np.divmod(flat_idx, len(pairing.others))
        left = np.take(pairing.indicators, row_idx)
        right = np.take(pairing.others, col_idx)
        is_valid = (layers[0] > 0) & (left != right)
        (n,), means, magnitudes, products = np.split(
            layers[:, is_valid], _LAYER_OFFSETS
        )
        product_by_term, names = dict(zip(_CROSS_PRODUCTS, products)), pa.array(
            pairing.names
        )
        pairs = {
            "process_step": pa.repeat(pairing.step, len(n)),
            "indicator": names.take(left[is_valid]),
            "other": names.take(right[is_valid]),
            "centered": pa.repeat(pairing.centered, len(n)),
        }
        for x, y in _CORRELATION_PAIRS:
            var_idx = [_VARIABLES.index(x), _VARIABLES.index(y)]
            cross_products = [
                product_by_term[term] for term in ((x, x), (y, y), (x, y))
            ]
            moments = [n, *means[var_idx], *cross_products, *magnitudes[var_idx]]
            pairs[f"{x}_{y}"] = pa.StructArray.from_arrays(moments, MOMENTS)
        yield pa.record_batch(pairs)


def _merge_tiles(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge two partial tiles, correcting the cross products for the difference in their means."""
    merged = first + second
    (n,), means, _, products = np.split(merged, _LAYER_OFFSETS)
    first_means, second_means = (
        np.split(tile, _LAYER_OFFSETS)[1] for tile in (first, second)
    )
    weight = second[0] / np.maximum(n, 1)
    deltas = second_means - first_means
    means[:] = first_means + weight * deltas
    delta_by_var = dict(zip(_VARIABLES, deltas))
    products += [
        first[0] * weight * delta_by_var[x] * delta_by_var[y]
        for x, y in _CROSS_PRODUCTS
    ]
    return merged


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


class _PairAccumulator:
    """Per-task running sums for all pairs of one step, as ``indicators`` x ``others`` matrices."""

    def __init__(self, pairing: PairingSpec):
        self.names = np.array(pairing.names, dtype=object)
        self.left = np.array(pairing.indicators)
        self.right = np.array(pairing.others)
        self.origin = np.full(len(self.names) + 1, np.nan)
        self.largest = np.zeros(len(self.names) + 1)
        self.sums: dict[tuple[str, ...], np.ndarray] = {}

    def add(self, values: np.ndarray, raw_values: np.ndarray) -> None:
        """Accumulate rows whose last column is the response. NaN marks a missing value."""
        is_present = ~np.isnan(values)
        # Shift by a typical value to keep the sums small and avoid catastrophic cancellation.
        needs_origin = np.isnan(self.origin) & is_present.any(axis=0)
        self.origin[needs_origin] = np.nanmedian(values[:, needs_origin], axis=0)
        self.largest = np.fmax(self.largest, np.fmax.reduce(np.abs(raw_values), axis=0))

        shifted = np.where(is_present, values - self.origin, 0.0)
        weights = is_present.astype(float)
        a = shifted[:, self.left]
        has_a = weights[:, self.left]
        b = shifted[:, self.right]
        has_b = weights[:, self.right]
        y = shifted[:, -1:]
        operands = {
            (): (has_a, has_b),
            ("indicator",): (a, has_b),
            ("other",): (has_a, b),
            ("response",): (has_a * y, has_b),
            ("indicator", "indicator"): (a * a, has_b),
            ("other", "other"): (has_a, b * b),
            ("response", "response"): (has_a * y * y, has_b),
            ("indicator", "other"): (a, b),
            ("indicator", "response"): (a * y, has_b),
            ("other", "response"): (has_a * y, b),
        }
        for term, (left, right) in operands.items():
            self.sums[term] = self.sums.get(term, 0.0) + left.T @ right

    def tiles(self) -> Iterator[np.ndarray]:
        """Yield one tile per chunk of the flattened matrices, or nothing if no rows were added."""
        num_pairs = len(self.left) * len(self.right) if self.sums else 0
        for start in range(0, num_pairs, PAIRS_PER_TILE):
            i, j = np.divmod(
                np.arange(start, min(start + PAIRS_PER_TILE, num_pairs)),
                len(self.right),
            )
            sums = {term: matrix[i, j] for term, matrix in self.sums.items()}
            indices = dict(zip(_VARIABLES, (self.left[i], self.right[j], -1)))
            n, divisor = sums[()], np.maximum(sums[()], 1)
            means = [
                self.origin[idx] + sums[(name,)] / divisor
                for name, idx in indices.items()
            ]
            magnitudes = [n * self.largest[idx] ** 2 for idx in indices.values()]
            raw = np.array([sums[term] for term in _CROSS_PRODUCTS])
            centered = raw - [
                sums[(x,)] * sums[(y,)] / divisor for x, y in _CROSS_PRODUCTS
            ]
            centered[np.abs(centered) <= _CANCELLATION_TOLERANCE * np.abs(raw)] = 0
            yield np.vstack([n, np.where(n > 0, means, 0), magnitudes, centered])
