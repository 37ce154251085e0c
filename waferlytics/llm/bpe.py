"""Byte-level BPE backed by a SentencePiece model serialised directly from a rank file.

Each byte is mapped to a Unicode character, each token becomes a piece of those characters scored by
its negative rank, and normalisation is the identity. SentencePiece then merges the lowest-ranked
pair first (leftmost on ties), so a piece's id equals its rank and the ids match tiktoken's.
"""

import base64
import struct
from collections.abc import Sequence
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, array_size, col, sha2

from waferlytics.functions.values import column
from waferlytics.llm.batches import (
    to_binary_array,
    flatten_bytes,
    objects,
    lengths_to_offsets,
    with_arrow_columns,
)
from waferlytics.llm.frames import text_or_empty
from waferlytics.llm.pre_tokens import PreTokenizer
from waferlytics.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Per-task memory budget for the cache of pre-token ids, and the overhead of one cache entry.
CACHE_BYTES = 32 << 20
_CACHE_ENTRY_BYTES = 120

# Byte b maps to code point _BYTE_CODEPOINT_OFFSET + b. The next code point after that range is in
# no piece, so it can separate pre-tokens that are passed to the model in a single string.
_BYTE_CODEPOINT_OFFSET = 0x100
_SEPARATOR_CODEPOINT = _BYTE_CODEPOINT_OFFSET + 256
_PRE_TOKENS_PER_STRING = 16


class ByteBpe:
    """Byte-level BPE tokenizer for Arrow batches. ``model`` holds a valid ``.model`` file."""

    def __init__(self, model: bytes):
        self.model = model
        self._pre_tokenizer = PreTokenizer()
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def __reduce__(self):
        return ByteBpe, (self.model,)

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "ByteBpe":
        """Load ``<base64 token> <rank>`` lines. Ranks must start at 0 and cover every byte."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        tokens = [tokens_by_rank.get(rank) for rank in range(len(tokens_by_rank))]
        if not all(tokens) or sum(len(token) == 1 for token in set(tokens)) < 256:
            raise ValueError(f"{path} has a gap in its ranks or lacks a single byte")
        return cls(serialize_model(tokens))

    @property
    def size(self) -> int:
        """The vocabulary size, which is also the first unused id."""
        return self._processor.unk_id()

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id, recovered by mapping the model's pieces back to bytes."""
        pieces = self._processor.id_to_piece(list(range(self.size)))
        codepoints = np.frombuffer("".join(pieces).encode("utf-16-le"), "<u2")
        offsets = lengths_to_offsets([len(piece) for piece in pieces])
        return to_binary_array(
            (codepoints - _BYTE_CODEPOINT_OFFSET).astype(np.uint8), offsets
        )

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. Only uncached pre-tokens are passed to the model."""
        data, text_offsets = flatten_bytes(texts)
        offsets = self._pre_tokenizer.offsets(data, text_offsets)
        pre_tokens = to_binary_array(data, offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._recall(pre_tokens.dictionary).take(pre_tokens.indices)
        )
        list_offsets = id_offsets[np.searchsorted(offsets, text_offsets)] // 4
        return pa.ListArray.from_arrays(
            pa.array(list_offsets, pa.int32()), ids.view(np.int32)
        )

    def _recall(self, pre_tokens: pa.Array) -> pa.Array:
        """Return each distinct pre-token's ids as packed int32 bytes, encoding cache misses."""
        if not self._known or self._known_bytes > CACHE_BYTES:
            # Seed the cache with the vocabulary: a pre-token that is itself a token is never
            # split, even if no sequence of merges produces it.
            ranks = to_binary_array(
                np.arange(self.size, dtype=np.int32), np.arange(self.size + 1)
            )
            self._known, self._known_bytes = (
                dict(zip(objects(self._tokens), objects(ranks))),
                0,
            )
        cached = pa.array(
            list(map(self._known.get, objects(pre_tokens))), pa.large_binary()
        )
        if not cached.null_count:
            return cached
        misses = pre_tokens.filter(cached.is_null())
        encoded = self._merge(misses)
        self._known.update(zip(objects(misses), objects(encoded)))
        self._known_bytes += (
            _CACHE_ENTRY_BYTES * len(misses) + misses.nbytes + encoded.nbytes
        )
        return pc.replace_with_mask(cached, cached.is_null(), encoded)

    def _merge(self, pre_tokens: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(pre_tokens)
        chars = _bytes_to_chars(
            np.insert(
                data.astype("<u2"),
                offsets[1:],
                _SEPARATOR_CODEPOINT - _BYTE_CODEPOINT_OFFSET,
            )
        )
        chunk_starts = (offsets + np.arange(len(offsets)))[
            :-1:_PRE_TOKENS_PER_STRING
        ].tolist()
        chunks = [
            chars[start:end] for start, end in pairwise([*chunk_starts, len(chars)])
        ]
        encoded = self._processor.encode(chunks, num_threads=1)
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        separators = np.flatnonzero(ids == self.size)
        return to_binary_array(
            np.delete(ids, separators),
            np.append(0, separators - np.arange(len(separators))),
        )

    def decode_batch(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes. Null lists, null ids and unknown ids yield no bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= self.size))
        data, token_offsets = flatten_bytes(self._tokens.take(valid_ids))
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        return to_binary_array(data, token_offsets[lengths_to_offsets(lengths)])


def encode(docs: DataFrame, tokenizer: ByteBpe, text: str = "text") -> DataFrame:
    """Add an ``ids`` column with each text's token ids, without special tokens or a shuffle.

    Null and empty texts yield an empty list, texts are never truncated, and duplicate rows are
    preserved. An existing ``ids`` column is replaced, and empty input produces empty output.
    """
    return with_arrow_columns(
        docs,
        [text_or_empty(text)],
        lambda texts: [tokenizer.encode_batch(texts)],
        "ids array<int>",
    )


def decode(df: DataFrame, tokenizer: ByteBpe, ids: str = "ids") -> DataFrame:
    """Add a binary ``decoded`` column from the token ids; cast it to a string to get the text.

    A null list decodes to empty bytes. Null and out-of-vocabulary ids, such as end-of-text markers
    and padding, are skipped. An existing ``decoded`` column is replaced.
    """
    return with_arrow_columns(
        df,
        [column(ids)],
        lambda id_lists: [tokenizer.decode_batch(id_lists)],
        "decoded binary",
    )


def round_trip(docs: DataFrame, tokenizer: ByteBpe, text: str = "text") -> DataFrame:
    """Run ``encode`` and ``decode`` in one Python worker, adding columns to audit both steps.

    These are ``n_tokens`` and SHA-256 checksums of the space-joined ids and the decoded bytes.
    """

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.encode_batch(texts)
        return [ids, tokenizer.decode_batch(ids)]

    df = with_arrow_columns(
        docs, [text_or_empty(text)], encode_and_decode, "ids array<int>, decoded binary"
    )
    return df.withColumns(
        {
            "n_tokens": array_size("ids").cast("long"),
            "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), " "), 256),
            "decoded_sha256": sha2("decoded", 256),
        }
    )


def serialize_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise rank-ordered tokens as a SentencePiece ``ModelProto``, with ``<unk>`` last."""
    # Field numbers and enum values come from sentencepiece_model.proto.
    texts = (_bytes_to_chars(np.frombuffer(token, np.uint8)) for token in tokens)
    pieces = [
        _encode_protobuf_message({1: text, 2: float(-rank)})
        for rank, text in enumerate(texts)
    ]
    unknown_piece = _encode_protobuf_message({1: "<unk>", 3: 2})
    trainer_spec = _encode_protobuf_message({3: 2, 4: len(tokens) + 1, 40: len(tokens)})
    normalizer_spec = _encode_protobuf_message(
        {1: "identity", 3: False, 4: False, 5: False}
    )
    encoded_pieces = b"".join(
        _encode_protobuf_message({1: piece}) for piece in [*pieces, unknown_piece]
    )
    return encoded_pieces + _encode_protobuf_message(
        {2: trainer_spec, 3: normalizer_spec}
    )


def _bytes_to_chars(byte_values: np.ndarray) -> str:
    return (
        (byte_values.astype("<u2") + _BYTE_CODEPOINT_OFFSET)
        .tobytes()
        .decode("utf-16-le")
    )


def _encode_protobuf_message(fields: dict[int, int | float | str | bytes]) -> bytes:
    """Encode a mapping of field numbers to values in the protobuf wire format."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, int):
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
        elif isinstance(value, float):
            parts += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            payload = value.encode() if isinstance(value, str) else value
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(payload)),
                payload,
            ]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
