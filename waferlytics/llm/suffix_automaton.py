"""A generalised suffix automaton that matches any word-level substring of a set of templates."""

from collections.abc import Hashable, Iterator, Sequence

from waferlytics.session import register_pickle_by_value

register_pickle_by_value(__name__)

_ROOT = 0


class SuffixAutomaton:
    """A suffix automaton over word sequences, with at most two states per template word.

    Each state represents the substrings that share the same end positions. ``places[state]`` lists
    those positions as ``(template index, exclusive end offset)``, and ``suffixes[state]`` lists the
    templates that are suffixes of the state's longest substring.
    """

    def __init__(self, templates: Sequence[Sequence[Hashable]]):
        self._moves: list[dict[Hashable, int]] = [{}]
        self._links, self._longest = [-1], [0]
        prefix_states = []
        for template_index, words in enumerate(templates):
            state = _ROOT
            for end, word in enumerate(words, 1):
                state = self._extend(state, word)
                prefix_states.append((state, (template_index, end)))
        self.places: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state, end_position in prefix_states:
            while state != _ROOT:
                self.places[state].append(end_position)
                state = self._links[state]
        self.suffixes: list[list[int]] = [[] for _ in self._moves]
        for state, (template_index, end) in prefix_states:
            if end == len(templates[template_index]):
                self.suffixes[state].append(template_index)
        for state in sorted(range(1, len(self._moves)), key=self._longest.__getitem__):
            self.suffixes[state] += self.suffixes[self._links[state]]

    def matching_statistics(
        self, words: Sequence[Hashable], min_length: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, length, state)`` for the longest template substring ending at each word.

        ``end`` is exclusive, and matches shorter than ``min_length`` words are skipped. Runs in
        amortised constant time per word.
        """
        transitions = self._moves
        suffix_links = self._links
        max_lengths = self._longest
        vocabulary = transitions[_ROOT]
        state = _ROOT
        length = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state, length = _ROOT, 0
                continue
            while word not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state][word]
            length = length + 1
            if length >= min_length:
                yield end, length, state

    def _extend(self, last_state: int, word: Hashable) -> int:
        if word in self._moves[last_state]:
            return self._exact_successor(last_state, word)
        new_state = self._add_state(self._longest[last_state] + 1, _ROOT, {})
        state = last_state
        while state != -1 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._links[state]
        if state != -1:
            self._links[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: Hashable) -> int:
        """Return the state whose longest substring is that of ``state`` followed by ``word``.

        Clones the transition's target if no such state exists yet.
        """
        target = self._moves[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            self._longest[state] + 1, self._links[target], self._moves[target]
        )
        self._links[target] = clone
        while state != -1 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[Hashable, int]
    ) -> int:
        self._longest.append(max_length)
        self._links.append(suffix_link)
        self._moves.append(dict(transitions))
        return len(self._moves) - 1
