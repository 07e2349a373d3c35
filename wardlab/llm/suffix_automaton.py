"""Generalised suffix automaton (Blumer et al., 1987) that accepts every substring of a set of token sequences."""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Suffix automaton whose states group substrings by their end positions, as `(sequence, exclusive end)` pairs.

    A state represents its longest substring, of length `longest[state]`, and each suffix of it that is longer than
    the substrings of its suffix link, `links[state]`.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.longest = [-1], [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

        self.places: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for sequence_index, sequence in enumerate(sequences):
            for end, (state, _) in enumerate(self.matching_statistics(sequence), 1):
                self.places[state].append((sequence_index, end))
        for state in sorted(
            range(1, len(self.moves)), key=self.longest.__getitem__, reverse=True
        ):
            self.places[self.links[state]] += self.places[state]

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of `state` plus `token`, cloning the target if needed."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.links[target], self.longest[state] + 1
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state][token] == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._exact_successor(state, token)
        new_state = self._add_state({}, ROOT, self.longest[state] + 1)
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_successor(state, token)
        return new_state

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token, across all indexed sequences."""
        state, length = ROOT, 0
        for token in tokens:
            while state != ROOT and token not in self.moves[state]:
                state = self.links[state]
                length = self.longest[state]
            if token in self.moves[state]:
                state = self.moves[state][token]
                length = length + 1
            yield state, length

    def maximal_matches(
        self, tokens: Iterable[int], min_length: int
    ) -> list[tuple[int, int, int, int]]:
        """Return all maximal exact matches as `(sequence index, start in tokens, start in sequence, length)`."""
        match_lengths = {}
        for end, (state, length) in enumerate(self.matching_statistics(tokens), 1):
            seen_positions = set()
            while length >= min_length:
                for sequence_index, sequence_end in (
                    set(self.places[state]) - seen_positions
                ):
                    match_lengths[
                        sequence_index, end - length, sequence_end - length
                    ] = length
                seen_positions.update(self.places[state])
                state = self.links[state]
                length = self.longest[state]
        return [(*match, length) for match, length in match_lengths.items()]
