"""Build a suffix automaton over passages and compute the matching statistics of a text against it.

See Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text" (1985).
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np

from peerprice.llm.arrays import RaggedArray, offsets_from_lengths

# Sentinel outside the symbol range that prevents matches from crossing passage boundaries.
_SEPARATOR = 1 << 64


class SuffixAutomaton(NamedTuple):
    """A suffix automaton stored as flat arrays, using about 40 bytes per symbol. State 0 is the initial state.

    A state's outgoing edges occupy `firsts[state]:firsts[state + 1]`, sorted by `symbols`.
    `lengths` holds the length of each state's longest string, and `repeats` holds the length of that
    string's longest suffix that occurs more than once.
    """

    firsts: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray
    repeats: np.ndarray

    def matching_statistics(
        self, text: Iterable[int], twice: bool = False
    ) -> np.ndarray:
        """Return the length of the longest match ending at each position in `text`.

        If `twice` is set, a match must occur at least twice in the indexed passages. This excludes
        self-matches when `text` is one of those passages.
        """
        edge_offsets, symbols, targets, links, lengths, _ = map(memoryview, self)
        state = length = 0
        states, match_lengths = [], []
        for symbol in text:
            while True:
                end = edge_offsets[state + 1]
                edge = bisect_left(symbols, symbol, edge_offsets[state], end)
                if edge < end and symbols[edge] == symbol:
                    state, length = targets[edge], length + 1
                    break
                if not state:
                    break
                state = links[state]
                length = lengths[state]
            states.append(state)
            match_lengths.append(length)
        match_lengths = np.array(match_lengths, np.int64)
        return (
            np.minimum(match_lengths, self.repeats[states]) if twice else match_lengths
        )


def build_automaton(passages: Iterable[Sequence[int]]) -> SuffixAutomaton:
    """Build an automaton that recognises every substring of the passages. Symbols are signed 64-bit integers."""
    edges: list[dict[int, int]] = [{}]
    links, lengths, last = [-1], [0], 0
    for symbol in chain.from_iterable((*passage, _SEPARATOR) for passage in passages):
        state, last = last, len(edges)
        edges.append({})
        lengths.append(lengths[state] + 1)
        links.append(0)
        while state >= 0 and (target := edges[state].setdefault(symbol, last)) == last:
            state = links[state]
        if state < 0:
            continue
        if lengths[target] == lengths[state] + 1:
            links[last] = target
            continue
        clone = len(edges)
        edges.append(edges[target].copy())
        lengths.append(lengths[state] + 1)
        links.append(links[target])
        links[target] = links[last] = clone
        while state >= 0 and edges[state][symbol] == target:
            edges[state][symbol] = clone
            state = links[state]
    return _flatten_automaton(
        edges, np.maximum(np.array(links, np.int32), 0), np.array(lengths, np.int32)
    )


def _flatten_automaton(
    edges: list[dict[int, int]], links: np.ndarray, lengths: np.ndarray
) -> SuffixAutomaton:
    for state_edges in edges:
        state_edges.pop(_SEPARATOR, None)
    edge_offsets = offsets_from_lengths(np.fromiter(map(len, edges), np.int64))
    symbols = np.fromiter(chain.from_iterable(edges), np.int64)
    targets = np.fromiter(chain.from_iterable(map(dict.values, edges)), np.int32)
    order = np.lexsort([symbols, RaggedArray(symbols, edge_offsets).owners()])
    # A state's strings occur more than once if and only if another state has a suffix link to it.
    repeat_lengths = lengths[links]
    repeat_lengths[links] = lengths[links]
    return SuffixAutomaton(
        edge_offsets.astype(np.int32),
        symbols[order],
        targets[order],
        links,
        lengths,
        repeat_lengths,
    )
