"""Byte-level automata packed into a single transition table for vectorized NumPy traversal.

A state is an offset into the table, and its transition for a byte is stored at ``state + byte``
(row displacement; Tarjan and Yao, 1979). Each entry encodes the target state and the input byte.
State offsets are unique, so the stored byte verifies that an entry belongs to the current state.
"""

from collections.abc import Mapping, Sequence

import numpy as np

DEAD, ROOT = 0, 1
NO_MATCH = -1


def pack_transitions(
    transitions: Sequence[Mapping[int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Pack per-state ``{byte: target}`` maps (root first), returning the table and state offsets."""
    offsets, offset, occupied_mask = [], DEAD, 0
    for state_transitions in transitions:
        required_mask = sum(1 << byte for byte in state_transitions)
        offset = offset + 1
        occupied_mask = occupied_mask >> 1
        while occupied_mask & required_mask:
            offset = offset + 1
            occupied_mask = occupied_mask >> 1
        occupied_mask |= required_mask
        offsets.append(offset)
    table = np.zeros(offset + 256, np.int64)
    for offset, state_transitions in zip(offsets, transitions):
        for byte, target in state_transitions.items():
            table[offset + byte] = offsets[target] << 8 | byte
    return table, np.array(offsets)


def next_states(table: np.ndarray, states: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return the next state for each state and input byte, or ``DEAD`` if it has no transition."""
    entries = table.take(states + data)
    return (entries >> 8) * (entries.astype(np.uint8) == data)


def next_state(table: np.ndarray, state: int, byte: int) -> int:
    """Return the next state for one input byte. Scalar version of ``next_states``."""
    entry = table.item(state + byte)
    return entry >> 8 if entry & 0xFF == byte else DEAD


class Trie:
    """A trie that finds all occurrences of byte patterns. A pattern's ID is its list index."""

    def __init__(self, patterns: Sequence[bytes]):
        transitions, terminal_states = [{}], []
        for pattern in patterns:
            state = 0
            for byte in pattern:
                state = transitions[state].setdefault(byte, len(transitions))
                if state == len(transitions):
                    transitions.append({})
            terminal_states.append(state)
        self._cells, offsets = pack_transitions(transitions)
        self._names = np.full(len(self._cells), NO_MATCH, np.int32)
        self._names[offsets[terminal_states]] = np.arange(len(patterns))

    def matches(self, data: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the start offsets and pattern IDs of matches for each length, starting at 1."""
        results = []
        starts = np.arange(len(data))
        states = np.full(len(data), ROOT)
        while num_in_bounds := np.searchsorted(starts, len(data) - len(results)):
            states = next_states(
                self._cells,
                states[:num_in_bounds],
                data[len(results) :].take(starts[:num_in_bounds]),
            )
            active_indices = np.flatnonzero(states != DEAD)
            starts = starts.take(active_indices)
            states = states.take(active_indices)
            pattern_ids = self._names.take(states)
            match_indices = np.flatnonzero(pattern_ids != NO_MATCH)
            results.append(
                (starts.take(match_indices), pattern_ids.take(match_indices))
            )
        return results
