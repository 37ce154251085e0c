"""Vectorised GPT-2 style pre-tokenisation over batches of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waferlytics.llm.batches import to_binary_array
from waferlytics.session import register_pickle_by_value

register_pickle_by_value(__name__)

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Arrow treats the four ASCII information separators as whitespace; the split pattern doesn't.
_ASCII_SEPARATOR_RANGE = slice(0x1C, 0x20)


class PreTokenizer:
    r"""Vectorised implementation of the GPT-2 split pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
    """

    @cached_property
    def _class_of(self) -> np.ndarray:
        """Lookup table from code point to character class.

        Built from Arrow's tables, which use Unicode 16 like tiktoken's.
        """
        code_points = np.r_[:0xD800, 0xE000:0x110000].astype("<u4")
        data = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        all_chars = to_binary_array(data, _character_offsets(data)).cast(
            pa.large_string()
        )
        classes = np.full(0x110000, _OTHER, np.uint8)
        predicates = {
            _LETTER: pc.utf8_is_alpha,
            _NUMBER: pc.utf8_is_numeric,
            _SPACE: pc.utf8_is_space,
        }
        for char_class, predicate in predicates.items():
            classes[code_points[np.asarray(predicate(all_chars))]] = char_class
        classes[_ASCII_SEPARATOR_RANGE] = _OTHER
        return classes

    def offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of pre-token boundaries in concatenated UTF-8 texts."""
        char_offsets = _character_offsets(data)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        classes = self._class_of[code_points]
        is_text_start = np.zeros(len(char_offsets), bool)
        is_text_start[np.searchsorted(char_offsets, text_offsets)] = True
        is_boundary = is_text_start.copy()
        is_boundary[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before a word; if it is " ", attach it to the word.
        is_space = classes == _SPACE
        is_leading_space = is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1]
        is_boundary[:-2] |= is_leading_space
        is_boundary[1:-1] &= ~(is_leading_space & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(is_boundary[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, char in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(char)]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return char_offsets[is_boundary]


def _character_offsets(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each UTF-8 character, followed by the total length."""
    return np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
