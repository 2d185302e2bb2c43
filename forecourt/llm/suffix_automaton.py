"""A generalised suffix automaton that accepts every substring of a set of token sequences."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Each state represents substrings with the same end positions; state 0 is the empty string.

    For each state, ``lengths`` holds the length of its longest substring, ``links`` its suffix link
    and ``ends`` its end positions (the endpos set) as ``(sequence index, exclusive end)`` pairs.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        """Build the automaton. Tokens must be non-negative integers."""
        self.arcs: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        last = 0
        for seq_index, sequence in enumerate(sequences):
            for length, token in enumerate(sequence, 1):
                last = self._extend(last, token)
                self.ends[last].add((seq_index, length))
            last = self._extend(last, -1 - seq_index)
        for state in sorted(
            range(1, len(self.arcs)), key=self.lengths.__getitem__, reverse=True
        ):
            self.ends[self.links[state]] |= self.ends[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        arcs, state, length = self.arcs, 0, 0
        for token in tokens:
            while state and token not in arcs[state]:
                state = self.links[state]
                length = self.lengths[state]
            if token in arcs[state]:
                state, length = arcs[state][token], length + 1
            yield state, length

    def places(
        self, state: int, length: int, min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(sequence index, end, length)`` for suffix matches of at least ``min_length``."""
        seen_ends: set[tuple[int, int]] = set()
        while length >= min_length:
            for seq_index, end in self.ends[state] - seen_ends:
                yield seq_index, end, min(length, end)
            seen_ends = self.ends[state]
            state = self.links[state]
            length = self.lengths[state]

    def _extend(self, last: int, token: int) -> int:
        new_state = self._add_state(self.lengths[last] + 1, 0, {})
        state = last
        while state >= 0 and token not in self.arcs[state]:
            self.arcs[state][token] = new_state
            state = self.links[state]
        if state < 0:
            return new_state
        target = self.arcs[state][token]
        if self.lengths[target] == self.lengths[state] + 1:
            self.links[new_state] = target
            return new_state
        clone = self._add_state(
            self.lengths[state] + 1, self.links[target], dict(self.arcs[target])
        )
        while state >= 0 and self.arcs[state][token] == target:
            self.arcs[state][token] = clone
            state = self.links[state]
        self.links[target] = self.links[new_state] = clone
        return new_state

    def _add_state(self, length: int, link: int, arcs: dict[int, int]) -> int:
        self.arcs.append(arcs)
        self.links.append(link)
        self.lengths.append(length)
        self.ends.append(set())
        return len(self.arcs) - 1
