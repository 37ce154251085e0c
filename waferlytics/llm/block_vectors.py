"""Feature extraction for the block labeller: tag path, hashed words and structural features."""

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import batched, chain

import numpy as np

from waferlytics.llm.html_blocks import Page
from waferlytics.session import register_pickle_by_value

register_pickle_by_value(__name__)

WORD_BUCKETS = 128

_NUM_STRUCTURAL_FEATURES = 15
_BLOCK_BATCH_SIZE = 4096


class BlockVectors:
    """Vectorizes blocks as hashed word frequencies, structural features and multi-hot path tokens."""

    def __init__(self, vocabulary: Iterable[str]):
        self._bit_of = {token: 1 << i for i, token in enumerate(vocabulary)}
        self.width = WORD_BUCKETS + _NUM_STRUCTURAL_FEATURES + len(self._bit_of)

    @classmethod
    def fit(cls, pages: Iterable[Page], vocab_size: int) -> "BlockVectors":
        """Learn the top ``vocab_size`` tags and class tokens by page frequency; ignore the rest."""
        page_counts = Counter()
        for page in pages:
            page_counts.update(
                {
                    name
                    for element in page.elements
                    for name in (element.tag, *element.names)
                }
            )
            page_counts.update(
                {f"<{page.elements[block.element].tag}>" for block in page.blocks}
            )
        frequent_tokens = sorted(
            (token for token in page_counts if page_counts[token] > 2),
            key=lambda t: (-page_counts[t], t),
        )
        return cls(frequent_tokens[:vocab_size])

    def of(self, pages: Iterable[Page]) -> Iterator[np.ndarray]:
        """Yield the feature vectors of all blocks in page order, in batches of bounded size."""
        block_features = chain.from_iterable(
            zip(
                (block.text for block in page.blocks),
                _structural_features(page),
                self._paths(page),
            )
            for page in pages
        )
        for batch in batched(block_features, _BLOCK_BATCH_SIZE):
            texts, structural_features, path_masks = zip(*batch)
            packed = np.frombuffer(b"".join(path_masks), np.uint8).reshape(
                len(batch), -1
            )
            path_flags = np.unpackbits(
                packed, axis=1, count=len(self._bit_of), bitorder="little"
            )
            yield np.hstack(
                (_hashed_word_frequencies(texts), structural_features, path_flags),
                dtype=np.float32,
            )

    def _paths(self, page: Page) -> Iterator[bytes]:
        """Yield a bitmask per block of its own tag and its enclosing elements' tags and names."""
        masks = [0] * len(page.elements)
        for i, element in enumerate(page.elements):
            masks[i] = masks[element.parent]
            for token in (element.tag, *element.names):
                masks[i] |= self._bit_of.get(token, 0)
        for block in page.blocks:
            tag_bit = self._bit_of.get(f"<{page.elements[block.element].tag}>", 0)
            yield (masks[block.element] | tag_bit).to_bytes(
                len(self._bit_of) // 8 + 1, "little"
            )


def _hashed_word_frequencies(texts: tuple[str, ...]) -> np.ndarray:
    hashes, lengths = [], []
    for text in texts:
        words = text.encode().lower().split()
        hashes += map(zlib.crc32, words)
        lengths.append(len(words))
    row_indices = np.repeat(np.arange(len(texts)), lengths)
    flat_indices = row_indices * WORD_BUCKETS + np.array(hashes) % WORD_BUCKETS
    counts = np.bincount(flat_indices, minlength=len(texts) * WORD_BUCKETS).reshape(
        len(texts), -1
    )
    return counts / np.array(lengths)[:, None]


def _structural_features(page: Page) -> Iterator[tuple[float, ...]]:
    """Yield the structural features of each block.

    These include length, link density, position, DOM distance from the previous block, and the
    non-link text and ``h1`` headings under the parent element.
    """
    elements, blocks = page.elements, page.blocks
    subtree_chars = [0] * len(elements)
    child_chars = [0] * len(elements)
    has_h1_child = [False] * len(elements)
    for block in blocks:
        element = elements[block.element]
        non_link_chars = len(block.text) - block.link_chars
        subtree_chars[block.element] += non_link_chars
        child_chars[element.parent] += non_link_chars
        has_h1_child[element.parent] |= element.tag == "h1"
    has_h1_descendant = has_h1_child.copy()
    for i in range(len(elements) - 1, 0, -1):
        subtree_chars[elements[i].parent] += subtree_chars[i]
        has_h1_descendant[elements[i].parent] |= has_h1_descendant[i]
    total_chars = subtree_chars[0] or 1
    max_child_chars = max(child_chars) or 1
    for position, block in enumerate(blocks):
        element = elements[block.element]
        prev_depth = elements[blocks[position - 1].element].depth if position else 0
        levels_up = prev_depth - block.shared_depth
        levels_down = element.depth - block.shared_depth
        yield (
            min(math.log(len(block.text)), 7) / 4,
            block.link_chars / len(block.text),
            block.text[-1] in ".!?…。",
            position / len(blocks),
            position == 0,
            position == len(blocks) - 1,
            levels_up > 1,
            levels_down > 1,
            min(levels_up, 4) / 2,
            min(levels_down, 4) / 2,
            subtree_chars[element.parent] / total_chars,
            child_chars[element.parent] / max_child_chars,
            element.parent == 0,
            has_h1_child[element.parent],
            has_h1_descendant[element.parent],
        )
