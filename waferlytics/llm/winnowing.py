"""Winnowing fingerprints (Schleimer, Wilkerson and Aiken, 2003) as native column expressions.

Each n-gram of ``gram`` words is hashed, and the minimum of every ``window`` consecutive hashes is
selected, with ties going to the rightmost. Two texts that share ``gram + window - 1`` consecutive
words therefore share a selected hash, whose positions locate the overlap. Overlaps shorter than
``gram`` words never match.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    array_union,
    bitwise_not,
    coalesce,
    concat,
    concat_ws,
    element_at,
    flatten,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from waferlytics.llm.frames import bind_once, text_or_empty

# A run of letters and digits, or a single character from an East Asian script that uses no spaces.
WORD = r"[\p{L}\p{N}\p{M}&&[^\x{3040}-\x{9FFF}]]+|[\x{3040}-\x{9FFF}]"
CHARACTER = r"[\p{L}\p{N}]"

# Appending copies the whole array, so the rolling hash is computed in chunks of this many n-grams.
_ROLLING_HASH_GRAMS = 16

# Hashes are ranked by their top 33 bits, leaving the low 31 bits of the key to encode the position.
_POSITION_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters. Tokens are matches of the ``unit`` regex in the lower-cased text."""

    gram: int = 5
    window: int = 6
    unit: str = WORD

    def __post_init__(self):
        if not 0 < self.gram < 64 or self.window < 1:
            raise ValueError("gram must be from 1 to 63, and window at least 1")

    def fingerprint(self, text: Column) -> Column:
        """Return the selected ``(hash, 0-based token position)`` pairs in text order."""
        tokens = regexp_extract_all(lower(text), lit(self.unit), 0)
        hashes = bind_once(
            transform(tokens, lambda token: xxhash64(token)), self._gram_hashes
        )
        return coalesce(bind_once(hashes, self._select), array())

    def _gram_hashes(self, token_hashes: Column) -> Column:
        """Hash each n-gram with a cyclic polynomial rolling hash.

        Each step rotates the previous hash, removes the outgoing token and adds the incoming one.
        """
        num_steps = greatest(array_size(token_hashes) - self.gram, lit(0))
        deltas = zip_with(
            F.slice(token_hashes, 1, num_steps),
            F.slice(token_hashes, self.gram + 1, num_steps),
            lambda outgoing, incoming: _rotate_left(outgoing, self.gram).bitwiseXOR(
                incoming
            ),
        )

        def hash_chunk(deltas: Column, start: Column) -> Column:
            initial_hash = aggregate(
                F.slice(token_hashes, start, self.gram),
                lit(0).cast("long"),
                _rolling_hash_step,
            )
            return aggregate(
                F.slice(deltas, start, _ROLLING_HASH_GRAMS - 1),
                array(initial_hash),
                lambda acc, delta: concat(
                    acc, array(_rolling_hash_step(element_at(acc, -1), delta))
                ),
            )

        chunk_starts = sequence(lit(1), num_steps + 1, lit(_ROLLING_HASH_GRAMS))
        chunks = bind_once(
            deltas,
            lambda deltas: transform(
                chunk_starts, lambda start: hash_chunk(deltas, start)
            ),
        )
        return when(array_size(token_hashes) > 0, flatten(chunks))

    def _select(self, hashes: Column) -> Column:
        # Build keys that sort by hash ascending, then by position descending.
        minima = transform(
            hashes, lambda value, pos: value.bitwiseOR(_POSITION_MASK) - pos
        )
        width = 1
        while width < self.window:
            shift = min(width, self.window - width)
            minima = bind_once(minima, partial(_widen_window_minima, shift))
            width = width + shift
        num_windows = greatest(array_size(hashes) - self.window + 1, lit(1))
        positions = transform(
            array_distinct(F.slice(minima, 1, num_windows)),
            lambda key: bitwise_not(key).bitwiseAND(_POSITION_MASK).cast("int"),
        )
        return transform(
            positions,
            lambda pos: struct(hashes[pos].alias("hash"), pos.alias("position")),
        )


def with_fingerprint(
    docs: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
    text: str = "text",
    name: str = "fingerprint",
) -> DataFrame:
    """Add a fingerprint column without a shuffle. Texts are never truncated.

    A text that is null or has no tokens gets an empty fingerprint. A text shorter than ``gram``
    tokens is treated as one n-gram, and fewer than ``window`` n-grams are treated as one window.
    Identical texts and duplicate rows get identical fingerprints. An existing column called
    ``name`` is overwritten, and empty input produces empty output.
    """
    return docs.withColumn(name, config.fingerprint(text_or_empty(text)))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = array_size(array_intersect(left["hash"], right["hash"]))
    union_size = array_size(array_union(left["hash"], right["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated ``hash:position`` pairs, with hexadecimal hashes."""
    entries = transform(
        fingerprint,
        lambda entry: concat_ws(":", F.hex(entry["hash"]), entry["position"]),
    )
    return array_join(entries, ",")


def _widen_window_minima(shift: int, minima: Column) -> Column:
    """Given sliding-window minima, return the minima for windows ``shift`` elements wider."""
    shifted = F.slice(minima, shift + 1, array_size(minima))
    return zip_with(minima, shifted, lambda left, right: least(left, right))


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))


def _rolling_hash_step(previous: Column, change: Column) -> Column:
    return _rotate_left(previous, 1).bitwiseXOR(change)
