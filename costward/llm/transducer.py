"""A minimal acyclic transducer from words to token ids (Mihov and Maurel, 2001), in one flat file.

Each arc emits the token id prefix common to all words that pass through it. The remaining output
then rarely depends on a word's prefix, so words share states for both suffixes and prefixes.
"""

import itertools
import os
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from costward.llm.arrays import (
    TOKEN_ID,
    to_binary_array,
    flatten_bytes,
    concat_ranges,
    lengths_to_offsets,
)

# An arc label is either a byte value or this end-of-word marker.
_END = 256
_LABELS = _END + 1
_CELL = np.dtype("<u4")


def compile_transducer(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile ``entries`` to bytes, merging states with identical arcs, outputs and targets.

    The layout, in 32-bit cells, is: start state, arc count and output count; arc keys (state and
    label, ascending), targets and output indices; output offsets; and output token ids.
    """
    states: dict[tuple, int] = {(): 0}
    outputs: dict[tuple[int, ...], int] = {(): 0}

    def build_state(words: Sequence[bytes], depth: int, n_emitted: int) -> int:
        arcs = []
        for next_byte, group in itertools.groupby(
            words, lambda word: word[depth : depth + 1]
        ):
            group = list(group)
            common_prefix = os.path.commonprefix([entries[word] for word in group])
            output = outputs.setdefault(tuple(common_prefix[n_emitted:]), len(outputs))
            target = (
                build_state(group, depth + 1, len(common_prefix)) if next_byte else 0
            )
            arcs.append((next_byte[0] if next_byte else _END, target, output))
        return states.setdefault(tuple(sorted(arcs)), len(states))

    start = build_state(sorted(entries), 0, 0)
    arcs = [
        (state * _LABELS + label, *rest)
        for state_arcs, state in states.items()
        for label, *rest in state_arcs
    ]
    sections = [
        [start, len(arcs), len(outputs)],
        *zip(*arcs),
        lengths_to_offsets([len(ids) for ids in outputs]),
        list(itertools.chain.from_iterable(outputs)),
    ]
    return b"".join(np.array(section, _CELL).tobytes() for section in sections)


class Transducer:
    """A compiled transducer, memory-mapped so that all workers on a machine share one copy."""

    def __init__(self, path: str):
        cells = np.asarray(np.memmap(path, _CELL, "r"))
        self._start, self.n_arcs, n_outputs = cells[:3].tolist()
        sections = np.split(cells[3:], np.cumsum([self.n_arcs] * 3 + [n_outputs + 1]))
        self._keys, self._targets, self._arc_outputs, offsets, ids = sections
        self._outputs = to_binary_array(ids.view(TOKEN_ID), offsets)

    def lookup(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each word's token ids (empty if unknown) and a mask of the known words.

        Traversal is vectorized across all words, consuming one byte per step.
        """
        data, offsets = flatten_bytes(words)
        labels = np.insert(data.astype(_CELL), offsets[1:], _END)
        bounds = offsets + np.arange(len(offsets))
        output_indices = np.zeros(len(labels), _CELL)
        is_known = np.zeros(len(words), bool)
        active = np.arange(len(words) if self.n_arcs else 0)
        positions = bounds[active]
        states = np.full(len(active), self._start, _CELL)
        while len(active):
            keys = states * _LABELS + labels[positions]
            arcs = np.searchsorted(self._keys, keys).clip(max=self.n_arcs - 1)
            has_arc = self._keys[arcs] == keys
            at_end = labels[positions] == _END
            output_indices[positions] = self._arc_outputs[arcs]
            is_known[active[has_arc & at_end]] = True
            has_next = has_arc & ~at_end
            active = active[has_next]
            positions = positions[has_next] + 1
            states = self._targets[arcs[has_next]]
        output_positions = np.flatnonzero(
            (output_indices != 0) & is_known.repeat(np.diff(bounds))
        )
        ids = concat_ranges(
            self._outputs.take(output_indices[output_positions]),
            np.searchsorted(output_positions, bounds),
        )
        return ids, is_known
