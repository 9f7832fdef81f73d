"""An array-backed generalised suffix automaton over word ids (Blumer et al., 1985)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from reelrank.llm.texts import concat_ranges, true_runs

ROOT = 0
UNKNOWN = -1

_MIN_LANE_LENGTH = 256


@dataclass(frozen=True)
class SuffixAutomaton:
    """An automaton that accepts every substring of a set of token sequences.

    Attributes:
        edges: sorted transition keys (``state << 32 | token``), ending in a max-int64 sentinel.
        targets: the target state of each edge.
        links: each state's suffix link; the root links to itself.
        lengths: the length of each state's longest string.
    """

    edges: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray

    @classmethod
    def build(cls, tokens: np.ndarray, offsets: np.ndarray) -> SuffixAutomaton:
        """Build the automaton from the sequences ``tokens[offsets[i]:offsets[i + 1]]``."""
        builder = _Builder()
        for start, end in pairwise(offsets):
            state = ROOT
            for token in tokens[start:end].tolist():
                state = builder.extend(state, token)
        edges = [
            state << 32 | token
            for state, outgoing in enumerate(builder.moves)
            for token in outgoing
        ]
        targets = [target for outgoing in builder.moves for target in outgoing.values()]
        edges = np.array([*edges, np.iinfo(np.int64).max])
        order = np.argsort(edges)
        return cls(
            edges[order],
            np.array([*targets, ROOT], np.int32)[order],
            np.array([ROOT, *builder.links[1:]], np.int32),
            np.array(builder.lengths, np.int32),
        )

    def match(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each token.

        Matching is vectorised across text segments (lanes). At each step, a lane either consumes
        its next token or follows a suffix link to a shorter match.
        """
        match_states, match_lengths = np.zeros((2, len(tokens)), np.int32)
        pos, emit_start, end = self._lanes(tokens, offsets)
        state, length = np.zeros((2, len(pos)), np.int64)
        while len(pos):
            edge_key = state << 32 | tokens[pos]
            edge_idx = np.searchsorted(self.edges, edge_key)
            has_edge = self.edges[edge_idx] == edge_key
            advance = has_edge | (state == ROOT)
            state = np.where(
                has_edge, self.targets[edge_idx], self.links[state]
            ).astype(np.int64)
            length = np.where(has_edge, length + 1, self.lengths[state])
            emit = np.flatnonzero(has_edge & (pos >= emit_start))
            match_states[pos[emit]], match_lengths[pos[emit]] = (
                state[emit],
                length[emit],
            )
            pos = pos + advance
            active = np.flatnonzero(pos < end)
            pos, emit_start, end, state, length = (
                a[active] for a in (pos, emit_start, end, state, length)
            )
        return match_states, match_lengths

    def nearest(self, marked: np.ndarray) -> np.ndarray:
        """Return each state's nearest marked suffix-link ancestor (itself included), or the root."""
        ancestors = np.where(marked, np.arange(len(marked), dtype=np.int32), self.links)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

    def _lanes(self, tokens: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the positions where each lane starts reading, starts emitting matches and ends.

        Matches never cross an unknown token or a text boundary. Long segments are split further:
        each subsequent lane first reads an overlap as long as the longest possible match.
        """
        starts, ends = true_runs(tokens != UNKNOWN, offsets)
        overlap = int(self.lengths.max())
        lane_length = max(_MIN_LANE_LENGTH, 4 * overlap)
        counts = -(-(ends - starts) // lane_length)
        starts = np.repeat(starts, counts)
        ends = np.repeat(ends, counts)
        emit_start = starts + lane_length * concat_ranges(0, counts)
        return (
            np.maximum(starts, emit_start - overlap),
            emit_start,
            np.minimum(ends, emit_start + lane_length),
        )


class _Builder:
    """Builds a suffix automaton online, one token at a time."""

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links: list[int | None] = [None]
        self.lengths = [0]

    def extend(self, last_state: int, token: int) -> int:
        """Get or create the state whose longest string is that of ``last_state`` plus ``token``."""
        if token in self.moves[last_state]:
            return self._exact_successor(last_state, token)
        new_state = self._add({}, ROOT, self.lengths[last_state] + 1)
        state = last_state
        while state is not None and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state is not None:
            self.links[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return a transition's target, cloning it first if it also represents longer strings."""
        target = self.moves[state][token]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.links[target], self.lengths[state] + 1
        )
        self.links[target] = clone
        while state is not None and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.moves) - 1
