"""Pack token ids into fixed-length training sequences, stored as NumPy files.

A document is split only if it exceeds the sequence length, and no tokens are dropped. Each task
packs its own input one shard at a time, so there is no shuffle and memory use is bounded.

    <folder>/<name>.ids.npy        token id matrix, one sequence per row, can be memory-mapped
    <folder>/<name>.segments.npz   position ids, cumulative segment lengths, doc ids and offsets
    <folder>/manifest/             Parquet: shard, name, n_sequences, n_tokens

Each task attempt writes to unique file names and Spark commits the manifest, so orphaned files from
a lost executor are never listed in it. Readers must use the manifest to find shards.
"""

import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame

from waferlytics.functions.values import column
from waferlytics.llm.batches import to_binary_array, map_batches, lengths_to_offsets
from waferlytics.llm.best_fit import best_fit_decreasing
from waferlytics.operators.partitioning import choose_partition_count
from waferlytics.session import register_pickle_by_value
from waferlytics.sources.files import Location

register_pickle_by_value(__name__)

_MANIFEST_SCHEMA = "shard string, name string, n_sequences long, n_tokens long"
_SEQUENCES_SCHEMA = """
    shard string, sequence int, n_tokens int, input_ids binary, position_ids binary,
    cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"""
_SHARDS_PER_TASK = (1, 8)


@dataclass(frozen=True)
class PackingFormat:
    """Packing settings. ``end_id`` is the EOS and padding token, and must be the largest id."""

    end_id: int
    length: int = 2048
    shard_tokens: int = 1 << 23

    def __post_init__(self):
        if min(self.length, self.shard_tokens) < 1 or self.end_id < 0:
            raise ValueError(
                "length and shard_tokens must be positive, and end_id not negative"
            )

    @property
    def dtype(self) -> np.dtype:
        """Little-endian uint16 if all token ids and positions fit, otherwise uint32."""
        return np.dtype("<u2" if max(self.end_id, self.length - 1) < 1 << 16 else "<u4")


class _Segment(NamedTuple):
    doc_id: int | None
    offset: int
    ids: np.ndarray


def write_packed(
    docs: DataFrame,
    folder: Location,
    form: PackingFormat,
    doc_id: str = "doc_id",
    ids: str = "ids",
) -> DataFrame:
    """Pack every document's token ids into shards under ``folder`` and return the manifest.

    A null or empty id list produces a segment with only the EOS token, and null ids within a list
    are skipped. A null ``doc_id`` is stored as null. Duplicate rows are each packed, and segments
    of equal length are placed in input order. Other columns are ignored, and empty input produces
    an empty manifest. Raises an error if ``folder`` already contains a manifest.
    """
    tokens = docs.select(
        column(doc_id).cast("long").alias("doc_id"), column(ids).alias("ids")
    )
    manifest = map_batches(
        tokens, partial(_write_shards, _resolve_uri(folder), form), _MANIFEST_SCHEMA
    )
    manifest.write.parquet(str(folder / "manifest"))
    return read_manifest(folder)


def read_manifest(folder: Location) -> DataFrame:
    """Read the manifest, which has one row per shard."""
    return folder.spark.read.schema(_MANIFEST_SCHEMA).parquet(str(folder / "manifest"))


def read_packed(folder: Location) -> DataFrame:
    """Read the packed shards, returning one row per sequence.

    ``input_ids`` and ``position_ids`` are the raw bytes of the sequence's matrix rows. Segment ``i``
    spans ``cu_seqlens[i]`` to ``cu_seqlens[i + 1]`` and holds the tokens of ``doc_ids[i]`` starting
    at ``doc_offsets[i]``. Position ids restart at 0 for each segment and are 0 in the padding.
    """
    manifest = read_manifest(folder)
    shards = manifest.repartition(
        choose_partition_count(folder.spark, manifest.count(), *_SHARDS_PER_TASK)
    )
    return map_batches(
        shards, partial(_read_shards, _resolve_uri(folder)), _SEQUENCES_SCHEMA
    )


def _resolve_uri(folder: Location) -> str:
    """Return an Arrow-compatible URI, qualifying a bare path with the cluster's default scheme."""
    return quote(str((folder / "manifest").parent), safe=":/@").replace(
        "s3a://", "s3://", 1
    )


def _segments(
    batches: Iterable[pa.RecordBatch], form: PackingFormat
) -> Iterator[_Segment]:
    for batch in batches:
        for doc_id, id_list in zip(batch["doc_id"].to_pylist(), batch["ids"]):
            doc_tokens = (
                id_list.values.drop_null().to_numpy()
                if id_list.is_valid
                else np.empty(0, int)
            )
            ids = np.append(doc_tokens, form.end_id)
            if ids.min() < 0 or ids.max() > form.end_id:
                raise ValueError(
                    f"document {doc_id} has ids outside 0 to {form.end_id}"
                )
            for offset in range(0, len(ids), form.length):
                chunk = ids[offset : offset + form.length]
                yield _Segment(doc_id, offset, chunk.astype(form.dtype))


def _group_into_shards(
    segments: Iterable[_Segment], target_tokens: int
) -> Iterator[list[_Segment]]:
    shard, token_count = [], 0
    for segment in segments:
        shard.append(segment)
        token_count += len(segment.ids)
        if token_count >= target_tokens:
            yield shard
            shard, token_count = [], 0
    if shard:
        yield shard


def _pack_shard(
    segments: list[_Segment], form: PackingFormat
) -> tuple[np.ndarray, dict]:
    """Return a shard's token id matrix and its segment metadata arrays, ordered by sequence."""
    sizes = np.array([len(segment.ids) for segment in segments])
    rows, starts = best_fit_decreasing(sizes, form.length)
    ids = np.full((rows.max() + 1, form.length), form.end_id, form.dtype)
    positions = np.zeros_like(ids)
    position_range = np.arange(form.length, dtype=form.dtype)
    for segment, row, start, size in zip(segments, rows, starts, sizes):
        ids[row, start : start + size] = segment.ids
        positions[row, start : start + size] = position_range[:size]
    order = np.lexsort((starts, rows))
    segment_offsets = lengths_to_offsets(np.bincount(rows))
    return ids, {
        "position_ids": positions,
        "first_segments": segment_offsets,
        "cu_seqlens": np.insert(
            (starts + sizes)[order], segment_offsets[:-1], 0
        ).astype(np.int32),
        "doc_ids": np.array([segment.doc_id or 0 for segment in segments], np.int64)[
            order
        ],
        "doc_id_is_null": np.array([segment.doc_id is None for segment in segments])[
            order
        ],
        "doc_offsets": np.array([segment.offset for segment in segments], np.int64)[
            order
        ],
    }


def _write_shards(
    uri: str, form: PackingFormat, batches: Iterable[pa.RecordBatch]
) -> Iterator:
    (fs, folder), task = FileSystem.from_uri(uri), TaskContext.get()
    for shard_index, segments in enumerate(
        _group_into_shards(_segments(batches, form), form.shard_tokens)
    ):
        shard_id = f"{task.partitionId():07d}-{shard_index:04d}"
        name = f"{shard_id}-attempt{task.taskAttemptId()}"
        (ids, metadata), archive = _pack_shard(segments, form), io.BytesIO()
        np.savez_compressed(archive, **metadata)
        with fs.open_output_stream(f"{folder}/{name}.ids.npy") as stream:
            np.save(stream, ids)
        with fs.open_output_stream(f"{folder}/{name}.segments.npz") as stream:
            stream.write(archive.getbuffer())
        yield [shard_id], [name], [len(ids)], [
            sum(len(segment.ids) for segment in segments)
        ]


def _read_shards(uri: str, batches: Iterable[pa.RecordBatch]) -> Iterator:
    fs, folder = FileSystem.from_uri(uri)

    def load(name: str):
        with fs.open_input_stream(f"{folder}/{name}") as stream:
            return np.load(io.BytesIO(stream.read()))

    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        ids = load(f"{entry['name']}.ids.npy")
        metadata = dict(load(f"{entry['name']}.segments.npz"))
        row_offsets = np.arange(len(ids) + 1, dtype=np.int32)
        segment_offsets = metadata["first_segments"].astype(np.int32)
        token_offsets = row_offsets * np.int64(ids.shape[1])
        doc_ids = pa.array(metadata["doc_ids"], mask=metadata["doc_id_is_null"])
        yield (
            [entry["shard"]] * len(ids),
            row_offsets[:-1],
            metadata["cu_seqlens"][(segment_offsets + row_offsets)[1:] - 1],
            to_binary_array(ids.ravel(), token_offsets),
            to_binary_array(metadata["position_ids"].ravel(), token_offsets),
            pa.ListArray.from_arrays(
                segment_offsets + row_offsets, metadata["cu_seqlens"]
            ),
            pa.ListArray.from_arrays(segment_offsets, doc_ids),
            pa.ListArray.from_arrays(segment_offsets, metadata["doc_offsets"]),
        )
