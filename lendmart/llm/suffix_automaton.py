"""A word-level generalised suffix automaton for computing the matching statistics of a text."""

from collections.abc import Hashable, Iterable, Iterator, Sequence

EndPosition = tuple[int, int]


class SuffixAutomaton:
    """Recognises every word-level substring of a set of templates (Blumer et al., 1987).

    Each state represents the substrings that share an endpos set, stored in `places` as pairs of
    template index and exclusive end offset. There are fewer than 2n states for n words in total.
    """

    def __init__(self, templates: Sequence[Sequence[Hashable]]):
        self._moves: list[dict[Hashable, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        prefixes = []
        for template_index, template in enumerate(templates):
            state = 0
            for end, word in enumerate(template, 1):
                state = self._extend(state, word)
                prefixes.append((state, (template_index, end)))
        self.places: list[list[EndPosition]] = [[] for _ in self._moves]
        for state, end_position in prefixes:
            self.places[state].append(end_position)
        for state in sorted(
            range(1, len(self._moves)), key=self._longest.__getitem__, reverse=True
        ):
            self.places[self._link[state]] += self.places[state]

    def matching_statistics(
        self, words: Iterable[Hashable]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, length, state)`` for the longest match ending at each in-vocabulary word."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        vocabulary = transitions[0]
        state = length = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = length = 0
                continue
            while word not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state][word]
            length += 1
            yield end, length, state

    def suffixes(
        self, state: int, length: int, min_length: int
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(length, state)`` for a match and along its suffix links, down to ``min_length``."""
        while state > 0 and length >= min_length:
            yield length, state
            state = self._link[state]
            length = self._longest[state]

    def _extend(self, last: int, word: Hashable) -> int:
        if word in self._moves[last]:
            return self._solid_target(last, word)
        new_state = self._add_state(self._longest[last] + 1, {}, 0)
        while last >= 0 and word not in self._moves[last]:
            self._moves[last][word] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._solid_target(last, word)
        return new_state

    def _solid_target(self, state: int, word: Hashable) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning if needed."""
        target = self._moves[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            self._longest[state] + 1, self._moves[target], self._link[target]
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, max_length: int, transitions: dict[Hashable, int], suffix_link: int
    ) -> int:
        self._moves.append(dict(transitions))
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
