"""Scan documents for licences, at a per-word cost that doesn't grow with the number of templates.

Each text is streamed once through a suffix automaton of all templates, which gives the longest
template match ending at each word. Licence names must match in full. Long matches that occur in the
same order in the text and a template are chained, so a notice is detected even if a copyright
holder was filled in, a word was changed, or comment markers interrupt its lines.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_union, col, sort_array

from waferlytics.llm import license_texts
from waferlytics.llm.batches import objects, with_arrow_columns
from waferlytics.llm.frames import text_or_empty
from waferlytics.llm.suffix_automaton import SuffixAutomaton
from waferlytics.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Lower-cases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

_FINDINGS_SCHEMA = """
    n_words long,
    mentions array<struct<label: string, word: long>>,
    notices array<struct<
        label: string, first_word: long, end_word: long,
        template_first: int, template_end: int, coverage: double>>,
    score double"""


@dataclass(frozen=True)
class ChainRules:
    """Thresholds for chaining matches and accepting a chain as a notice.

    Matches of at least ``min_run`` words are chained across gaps of up to ``max_gap`` words. A
    chain is a notice if it covers at least ``min_coverage`` of its template and ``min_words``
    words. Templates shorter than ``min_words`` must match in full with no gaps.
    """

    min_run: int = 3
    max_gap: int = 30
    min_coverage: float = 0.4
    min_words: int = 20


class _MatchChain(NamedTuple):
    covered: int
    template: int
    first: int
    end: int
    template_first: int
    template_end: int


class LicenseScanner:
    """Match text against ``(label, text)`` templates: exactly for names, fuzzily for notices."""

    def __init__(
        self,
        names: Sequence[tuple[str, str]] = license_texts.LICENSE_NAMES,
        notices: Sequence[tuple[str, str]] = license_texts.NOTICES,
        rules: ChainRules = ChainRules(),
    ):
        templates = [tokenize_words(text.encode()) for _, text in (*names, *notices)]
        self._labels = [label for label, _ in (*names, *notices)]
        self._sizes = [len(words) for words in templates]
        self._name_count, self._rules = len(names), rules
        self._shortest = min([rules.min_run, *self._sizes[: len(names)]])
        self._automaton = SuffixAutomaton(templates)

    def scan(self, text: bytes) -> tuple[int, list[tuple], list[tuple], float]:
        """Return the word count, mentions, notices and score for a UTF-8 text."""
        words = tokenize_words(text)
        mentions = []
        matches = []
        for end, length, state in self._automaton.matching_statistics(
            words, self._shortest
        ):
            for template in self._automaton.suffixes[state]:
                if template < self._name_count and self._sizes[template] <= length:
                    mentions.append(
                        (self._labels[template], end - self._sizes[template])
                    )
            extends_previous = matches and matches[-1][:2] == (end - 1, length - 1)
            if extends_previous and self._same_places(matches[-1], state):
                matches.pop()
            if length >= self._rules.min_run:
                matches.append((end, length, state))
        chains = self._chain(matches)
        notices = [
            (self._labels[chain.template], *chain[2:], self._coverage(chain))
            for chain in self._best_apart(filter(self._is_notice, chains), len(words))
        ]
        score = (
            1.0 if mentions else max((notice[-1] for notice in notices), default=0.0)
        )
        return (
            len(words),
            sorted(mentions, key=lambda mention: mention[1]),
            notices,
            score,
        )

    def _same_places(self, match: tuple[int, int, int], state: int) -> bool:
        """Return whether a match extends in every template containing it, making it redundant."""
        return len(self._automaton.places[match[2]]) == len(
            self._automaton.places[state]
        )

    def _chain(self, matches: Iterable[tuple[int, int, int]]) -> list[_MatchChain]:
        """Return the highest-coverage chain ending at each occurrence of each match in a notice."""
        max_gap = self._rules.max_gap
        chains = []
        active = defaultdict(list)
        for end, length, state in matches:
            for template, template_end in self._automaton.places[state]:
                if template < self._name_count:
                    continue
                start = end - length
                best = _MatchChain(
                    length, template, start, end, template_end - length, template_end
                )
                active[template] = [
                    chain for chain in active[template] if chain.end + max_gap >= start
                ]
                for previous in active[template]:
                    gain = min(
                        length, end - previous.end, template_end - previous.template_end
                    )
                    can_extend = (
                        gain > 0
                        and template_end - length - previous.template_end <= max_gap
                    )
                    if can_extend and previous.covered + gain > best.covered:
                        covered = previous.covered + gain
                        best = previous._replace(
                            covered=covered, end=end, template_end=template_end
                        )
                active[template].append(best)
                chains.append(best)
        return chains

    def _coverage(self, chain: _MatchChain) -> float:
        return chain.covered / self._sizes[chain.template]

    def _is_notice(self, chain: _MatchChain) -> bool:
        if chain.covered < self._rules.min_words:
            return (
                chain.covered == self._sizes[chain.template] == chain.end - chain.first
            )
        return self._coverage(chain) >= self._rules.min_coverage

    def _best_apart(
        self, chains: Iterable[_MatchChain], word_count: int
    ) -> list[_MatchChain]:
        """Greedily select non-overlapping chains by words covered, then by template coverage."""
        occupied, selected = bytearray(word_count), []
        for chain in sorted(
            chains, key=lambda c: (-c.covered, self._sizes[c.template], c)
        ):
            if occupied.find(1, chain.first, chain.end) < 0:
                occupied[chain.first : chain.end] = b"\1" * (chain.end - chain.first)
                selected.append(chain)
        return sorted(selected, key=lambda chain: chain.first)


def tokenize_words(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII alphanumerics and non-ASCII characters, lower-casing A to Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


def scan_licenses(
    docs: DataFrame, scanner: LicenseScanner | None = None, text_col: str = "text"
) -> DataFrame:
    """Add licence findings for each full text, without a shuffle. Word positions are zero-based.

    ``mentions`` lists every occurrence of a licence name, and ``notices`` lists the chained spans
    with their template coverage. ``labels`` is the sorted union of the labels in both. ``score`` is
    the highest coverage, 1 if a name is found and 0 if nothing is. ``n_words`` is the word count.

    Null and empty texts have no words and no findings. Ties between notices go to the template
    listed first. Duplicate rows are preserved, existing columns with the output names are replaced,
    and empty input produces empty output.
    """
    scanner = scanner or LicenseScanner()

    def scan_batch(texts: pa.Array) -> list:
        return list(zip(*map(scanner.scan, objects(texts))))

    scanned = with_arrow_columns(
        docs, [text_or_empty(text_col).cast("binary")], scan_batch, _FINDINGS_SCHEMA
    )
    labels = array_union(col("mentions.label"), col("notices.label"))
    return scanned.withColumn("labels", sort_array(labels))
