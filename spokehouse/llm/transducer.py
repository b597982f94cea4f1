"""A minimal acyclic transducer from byte strings to ID sequences (Mihov and Maurel, 2001).

Each ID is emitted on the earliest arc that determines it. States with identical arcs, outputs and
targets are then merged, so words with a common suffix and the same trailing IDs share states.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from os.path import commonprefix
from typing import Self

import numpy as np

from spokehouse.llm.arrays import RaggedArray

# End-of-word label for accepting arcs. Labels 0 to 255 are byte values.
_END_LABEL = 256
_N_LABELS = 257


@dataclass(frozen=True)
class Transducer:
    """A transducer stored as flat arrays, so it can be memory-mapped without deserialization.

    Each arc has a key (``state * 257 + label``), a target state and outputs. Keys are sorted in
    ascending order, and the last state is the start state.
    """

    keys: np.ndarray
    targets: np.ndarray
    outputs: RaggedArray

    @classmethod
    def compile(cls, entries: Mapping[bytes, Sequence[int]]) -> Self:
        """Build a transducer from ``entries``. Words may be up to a few hundred bytes long."""
        states: dict[tuple, int] = {(): 0}

        def build_state(
            words: list[tuple[tuple, tuple]], depth: int, n_emitted: int
        ) -> int:
            arcs = []
            for label, group in groupby(words, lambda word: word[0][depth]):
                group = list(group)
                output_prefix = (
                    commonprefix([ids for _, ids in group])
                    if group[1:]
                    else group[0][1]
                )
                target = (
                    0
                    if label == _END_LABEL
                    else build_state(group, depth + 1, len(output_prefix))
                )
                arcs.append((label, target, output_prefix[n_emitted:]))
            return states.setdefault(tuple(arcs), len(states))

        build_state(
            sorted(((*word, _END_LABEL), tuple(ids)) for word, ids in entries.items()),
            0,
            0,
        )
        keys = [
            state * _N_LABELS + label
            for arcs, state in states.items()
            for label, _, _ in arcs
        ]
        targets = [target for _, target, _ in chain.from_iterable(states)]
        outputs = [output for _, _, output in chain.from_iterable(states)]
        ids = np.fromiter(chain.from_iterable(outputs), np.int32)
        lengths = np.fromiter(map(len, outputs), np.int64)
        return cls(
            np.array(keys, int),
            np.array(targets, int),
            RaggedArray.of_lengths(ids, lengths),
        )

    @property
    def start(self) -> int:
        return int(self.keys[-1]) // _N_LABELS if len(self.keys) else 0

    def translate(self, words: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
        """Return a mask of the accepted ``words`` and their IDs. Vectorized across all words."""
        labels = np.insert(words.values.astype(np.int64), words.ends, _END_LABEL)
        paths = RaggedArray.of_lengths(np.full(len(labels), -1), words.lengths + 1)
        pos = paths.starts
        state = np.full(len(words), self.start)
        while (is_active := state > 0).any():
            pos = pos[is_active]
            key = state[is_active] * _N_LABELS + labels[pos]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[arc] == key
            paths.values[pos[found]] = arc[found]
            pos = pos[found] + 1
            state = self.targets[arc[found]]
        is_accepted = paths.values[paths.ends - 1] >= 0
        accepted_paths = paths.take(np.flatnonzero(is_accepted))
        return is_accepted, self.outputs.take(accepted_paths.values).joined(
            accepted_paths.offsets
        )
