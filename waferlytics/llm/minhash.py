"""Shingle sets and MinHash signatures, vectorized over Arrow batches.

Signatures use one-permutation hashing (Li, Owen and Zhang, 2012): each shingle is hashed once, the
hash range is split into bins, and each bin keeps its minimum. Empty bins are filled by optimal
densification (Shrivastava, 2017): each follows its own pseudorandom probe sequence, which is the
same for every document, and copies the value of the first non-empty bin.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from waferlytics.llm.batches import objects, lengths_to_offsets
from waferlytics.llm.hashing import splitmix64
from waferlytics.session import register_pickle_by_value

register_pickle_by_value(__name__)

_PROBE_BATCH_SIZE = 1 << 18
_COLUMNS_AT_ONCE = 2048


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    than ``width`` words produces one shingle, and a text with no words produces none.
    """
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = words.flatten().dictionary_encode()
    vocab = objects(encoded.dictionary.cast(pa.large_binary()))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))
    is_word = pc.binary_length(words.flatten()).to_numpy() > 0
    hashes = hashes[encoded.indices.to_numpy()[is_word]]
    text_indices = pc.list_parent_indices(words).to_numpy()[is_word]
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1)).tolist()

    # ngram_hashes[n] holds the hashes of all (n + 1)-grams.
    ngram_hashes = [hashes]
    for n in range(1, width):
        ngram_hashes.append(splitmix64(ngram_hashes[-1][:-1]) + hashes[n:])
    sets = []
    for start, end in zip(offsets, offsets[1:]):
        n = max(min(width, end - start) - 1, 0)
        shingles = np.sort(ngram_hashes[n][start : end - n])
        sets.append(
            np.concatenate((shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]))
        )
    return sets


def minhash_signatures(sets: Sequence[np.ndarray], num_bins: int) -> np.ndarray:
    """Return a signature matrix with one row of ``num_bins`` values per set.

    Requires at least one set, and every set must be sorted and non-empty.
    """
    shingles = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), [len(shingle_set) for shingle_set in sets])
    cells = rows * num_bins + _hash_to_bin(shingles, num_bins)
    min_indices = np.flatnonzero(np.diff(cells, prepend=-1))
    values = np.zeros(len(sets) * num_bins, np.uint64)
    is_filled = np.zeros(len(sets) * num_bins, bool)
    values[cells[min_indices]], is_filled[cells[min_indices]] = (
        shingles[min_indices],
        True,
    )

    empty_cells = np.flatnonzero(~is_filled)
    num_attempts = 0
    while len(empty_cells):
        attempts = np.arange(
            num_attempts,
            num_attempts + min(max(_PROBE_BATCH_SIZE // len(empty_cells), 1), num_bins),
        )
        probe_sequences = _hash_to_bin(
            splitmix64(np.arange(num_bins)[:, None] << 32 | attempts), num_bins
        )
        empty_bins = empty_cells % num_bins
        probes = (empty_cells - empty_bins)[:, None] + probe_sequences[empty_bins]
        source_cells = probes[
            np.arange(len(empty_cells)), is_filled[probes].argmax(axis=1)
        ]
        values[empty_cells] = values[source_cells]
        empty_cells = empty_cells[~is_filled[source_cells]]
        num_attempts = num_attempts + len(attempts)
    return values.reshape(len(sets), num_bins)


def lsh_band_buckets(
    sets: Sequence[np.ndarray], bands: int, rows_per_band: int
) -> pa.Array:
    """Return each set's LSH bucket keys, one per band. Empty sets get an empty list."""
    non_empty = [shingle_set for shingle_set in sets if len(shingle_set)]
    keys = np.tile(np.arange(bands), (len(non_empty), 1))
    for values in (
        np.split(
            minhash_signatures(non_empty, bands * rows_per_band), rows_per_band, axis=1
        )
        if non_empty
        else ()
    ):
        keys = splitmix64(keys) ^ values
    offsets = lengths_to_offsets(
        [bands if len(shingle_set) else 0 for shingle_set in sets]
    ).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, keys.view(np.int64).ravel())


def intersection_size(shingles: np.ndarray, other: np.ndarray) -> int:
    """Return the intersection size of two sorted, non-empty sets."""
    return int(
        np.count_nonzero(
            other.take(np.searchsorted(other, shingles), mode="clip") == shingles
        )
    )


def pairwise_intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the intersection size of every left-right pair by multiplying incidence matrices.

    If ``left`` and ``right`` are the same object, the diagonal excludes shingles unique to one set.
    """
    left_shingles, left_ids = _build_inverted_index(left)
    right_shingles, right_ids = (
        (left_shingles, left_ids) if right is left else _build_inverted_index(right)
    )
    if right is left:
        shared = np.unique(left_shingles[1:][left_shingles[1:] == left_shingles[:-1]])
    else:
        shared = np.unique(
            left_shingles[
                right_shingles.take(
                    np.searchsorted(right_shingles, left_shingles), mode="clip"
                )
                == left_shingles
            ]
        )
    counts = np.zeros((len(left), len(right)))
    for start in range(0, len(shared), _COLUMNS_AT_ONCE):
        columns = shared[start : start + _COLUMNS_AT_ONCE]
        counts += (
            _build_incidence_matrix(left_shingles, left_ids, len(left), columns)
            @ _build_incidence_matrix(right_shingles, right_ids, len(right), columns).T
        )
    return counts.astype(np.int64)


def _hash_to_bin(hashes: np.ndarray, num_bins: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(num_bins) >> 32).astype(np.int64)


def _build_inverted_index(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    return (
        shingles[order],
        np.repeat(np.arange(len(sets)), [len(shingle_set) for shingle_set in sets])[
            order
        ],
    )


def _build_incidence_matrix(
    shingles: np.ndarray, set_ids: np.ndarray, num_rows: int, columns: np.ndarray
):
    in_range = slice(
        shingles.searchsorted(columns[0]), shingles.searchsorted(columns[-1], "right")
    )
    col_indices = np.searchsorted(columns, shingles[in_range])
    is_match = columns[col_indices] == shingles[in_range]
    matrix = np.zeros((num_rows, len(columns)), np.float32)
    matrix[set_ids[in_range][is_match], col_indices[is_match]] = 1
    return matrix
