"""Generalized suffix automaton (Blumer et al., 1985) over multiple token sequences."""

from array import array
from bisect import bisect_left
from collections.abc import Iterable
from itertools import accumulate
from math import inf

import numpy as np


class SuffixAutomaton:
    """Matches any substring of the input sequences, using fewer than two states per token.

    Each state represents the substrings that share a set of end positions. ``depths`` holds the
    length of each state's longest substring. ``links`` holds its suffix link: the state of the
    longest suffix with a larger set of end positions.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]):
        builder = _AutomatonBuilder()
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = builder.extend(state, token)
        self.links = builder.links
        self.depths = builder.depths
        self._first = array("i", accumulate(map(len, builder.edges), initial=0))
        self._tokens = array(
            "i", (token for edges in builder.edges for token in sorted(edges))
        )
        self._targets = array(
            "i", (edges[t] for edges in builder.edges for t in sorted(edges))
        )

    def stream(
        self, tokens: Iterable[int], limit: float = inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each token.

        Matches longer than ``limit`` are truncated to their last ``limit`` tokens.
        """
        edge_offsets = self._first
        labels = self._tokens
        links = self.links
        depths = self.depths
        states = array("i")
        lengths = array("i")
        state = 0
        length = 0
        for token in tokens:
            while True:
                end = edge_offsets[state + 1]
                edge = bisect_left(labels, token, edge_offsets[state], end)
                if edge < end and labels[edge] == token:
                    state, length = self._targets[edge], length + 1
                    break
                if state == 0:
                    break
                state = links[state]
                length = depths[state]
            if length > limit:
                length = limit
                if depths[links[state]] == limit:
                    state = links[state]
            states.append(state)
            lengths.append(length)
        return np.array(states, np.int32), np.array(lengths, np.int32)


class _AutomatonBuilder:
    def __init__(self):
        self.edges: list[dict[int, int]] = [{}]
        self.links = array("i", [-1])
        self.depths = array("i", [0])

    def extend(self, state: int, token: int) -> int:
        """Append a token to the sequence ending at ``state`` and return the resulting state."""
        if token in self.edges[state]:
            return self._solid_target(state, token)
        new_state = self._add({}, 0, self.depths[state] + 1)
        while state >= 0 and token not in self.edges[state]:
            self.edges[state][token] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._solid_target(state, token)
        return new_state

    def _solid_target(self, state: int, token: int) -> int:
        """Follow a transition, cloning the target if its depth exceeds the source depth plus 1."""
        target = self.edges[state][token]
        depth = self.depths[state] + 1
        if self.depths[target] == depth:
            return target
        clone = self._add(dict(self.edges[target]), self.links[target], depth)
        self.links[target] = clone
        while state >= 0 and self.edges[state].get(token) == target:
            self.edges[state][token] = clone
            state = self.links[state]
        return clone

    def _add(self, edges: dict[int, int], link: int, depth: int) -> int:
        self.edges.append(edges)
        self.links.append(link)
        self.depths.append(depth)
        return len(self.edges) - 1
