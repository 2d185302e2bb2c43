"""A minimal acyclic finite-state transducer from words to id sequences, stored in four flat arrays.

Each id is emitted on the earliest arc where it is common to all words that use that arc. States
with identical arcs, outputs and targets are then merged, so words share suffixes as well as
prefixes (Mihov and Maurel, 2001).
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np

from forecourt.llm.arrays import lengths_to_offsets, concat_ranges

# An arc label is either a byte value or this end-of-word sentinel.
_END_LABEL = 256
_N_LABELS = 257


@dataclass(frozen=True)
class Transducer:
    """``arcs`` holds sorted ``state * 257 + label`` keys; the last state is the start state."""

    arcs: np.ndarray
    targets: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, lexicon: Mapping[bytes, tuple[int, ...]]) -> "Transducer":
        states: dict[tuple, int] = {(): 0}

        def build_state(words: list[bytes], depth: int, n_emitted: int) -> int:
            arcs = []
            for next_byte, group in groupby(
                words, lambda word: word[depth : depth + 1]
            ):
                group = list(group)
                output_prefix = lexicon[group[0]]
                if len(group) > 1:
                    output_prefix = commonprefix([lexicon[word] for word in group])
                target = (
                    build_state(group, depth + 1, len(output_prefix))
                    if next_byte
                    else 0
                )
                arcs.append(
                    (
                        next_byte[0] if next_byte else _END_LABEL,
                        target,
                        output_prefix[n_emitted:],
                    )
                )
            return states.setdefault(tuple(sorted(arcs)), len(states))

        build_state(sorted(lexicon), 0, 0)
        arcs = [(state_id, *arc) for state, state_id in states.items() for arc in state]
        return cls(
            np.array(
                [state_id * _N_LABELS + label for state_id, label, _, _ in arcs],
                np.int64,
            ),
            np.array([target for _, _, target, _ in arcs], np.int64),
            lengths_to_offsets([len(output) for *_, output in arcs]),
            np.fromiter(chain.from_iterable(output for *_, output in arcs), np.int32),
        )

    @property
    def n_states(self) -> int:
        return int(self.arcs[-1]) // _N_LABELS + 1 if len(self.arcs) else 1

    def look_up(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and offsets for a batch of words. Out-of-vocabulary words get no ids.

        The traversal is vectorized: all words advance by one arc per iteration.
        """
        labels = np.insert(data.astype(np.int16), offsets[1:], _END_LABEL)
        label_offsets = offsets + np.arange(len(offsets))
        matched_arcs = np.full(len(labels), -1)
        positions = label_offsets[:-1] if len(self.arcs) else label_offsets[:0]
        states = np.full(len(positions), self.n_states - 1)
        while len(positions):
            arc_keys = states * _N_LABELS + labels[positions]
            arcs = np.searchsorted(self.arcs[:-1], arc_keys)
            has_arc = self.arcs[arcs] == arc_keys
            matched_arcs[positions[has_arc]] = arcs[has_arc]
            is_active = has_arc & (labels[positions] != _END_LABEL)
            positions = positions[is_active] + 1
            states = self.targets[arcs[is_active]]

        path_lengths = np.diff(label_offsets) * (
            matched_arcs[label_offsets[1:] - 1] >= 0
        )
        arcs = matched_arcs[concat_ranges(label_offsets[:-1], path_lengths)]
        starts = self.output_offsets[arcs]
        lengths = self.output_offsets[arcs + 1] - starts
        return (
            self.outputs[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[lengths_to_offsets(path_lengths)],
        )
