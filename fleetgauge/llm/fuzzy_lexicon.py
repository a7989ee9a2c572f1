"""Fuzzy matching of words against a lexicon within a maximum edit distance.

Implements a Levenshtein automaton intersected with the lexicon's trie. The state after a word
prefix is the set of reachable trie nodes, each with its minimum edit count. States and
transitions are built lazily and cached in a transition table, so after warm-up each character
costs one lookup, vectorized over all words in a batch. See Schulz and Mihov, "Fast String
Correction with Levenshtein Automata" (2002).
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from fleetgauge.llm.words import to_code_points

MAX_STATES = 100_000
NO_TERM = -1

_DEAD, _START, _UNBUILT = 0, 1, -1


class FuzzyLexicon:
    """A lexicon with a maximum edit distance (insertions, deletions, substitutions) per term."""

    def __init__(self, terms: Sequence[str], max_distances: Sequence[int]) -> None:
        code_points = sorted({ord(char) for term in terms for char in term})
        self._alphabet = pd.Index(code_points, dtype=np.int32)
        self._radii = list(max_distances)
        self._children: list[dict[int, int]] = [{}]
        # The largest edit distance allowed by any term in each node's subtree.
        self._allowance = [max(max_distances, default=0)]
        self._term_at: dict[int, int] = {}
        for term_id, (term, max_distance) in enumerate(zip(terms, max_distances)):
            node = 0
            for char in term:
                children = self._children[node]
                node = children.setdefault(
                    self._alphabet.get_loc(ord(char)), len(self._children)
                )
                if node == len(self._children):
                    self._children.append({})
                    self._allowance.append(max_distance)
                self._allowance[node] = max(self._allowance[node], max_distance)
            self._term_at.setdefault(node, term_id)
        self._forget_states()

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's closest term (or ``NO_TERM``) and its edit distance.

        Ties go to the term listed first.
        """
        states = self._final_states(words)
        best_matches = np.array(
            [matches[0] if matches else (0, NO_TERM) for matches in self._accepted]
        )
        return best_matches[states, 1], best_matches[states, 0]

    def match_all(self, words: pa.Array) -> list[list[tuple[int, int]]]:
        """Return all matches for each word as (edit distance, term index) pairs."""
        return [self._accepted[state] for state in self._final_states(words)]

    def _final_states(self, words: pa.Array) -> np.ndarray:
        if len(self._states) > MAX_STATES:
            self._forget_states()
        code_points, offsets = to_code_points(words)
        width = self._table.shape[1]
        # Characters outside the alphabet all map to the last column.
        char_ids = self._alphabet.get_indexer(code_points) % width
        states = np.full(len(words), _START)
        positions = offsets[:-1].copy()
        active = np.flatnonzero(positions < offsets[1:])
        while len(active):
            cells = states[active] * width + char_ids[positions[active]]
            for cell in np.unique(cells[self._table.take(cells) == _UNBUILT]).tolist():
                state, char_id = divmod(cell, width)
                next_state = self._number(self._advance(self._states[state], char_id))
                self._table[state, char_id] = next_state
            states[active] = self._table.take(cells)
            positions[active] += 1
            active = active[
                (states[active] != _DEAD) & (positions[active] < offsets[active + 1])
            ]
        return states

    def _forget_states(self) -> None:
        self._states: list[bytes] = []
        self._numbers: dict[bytes, int] = {}
        self._accepted: list[list[tuple[int, int]]] = []
        self._table = np.full((64, len(self._alphabet) + 1), _UNBUILT, np.int32)
        start_state: dict[int, int] = {}
        self._reach(start_state, 0, 0)
        self._number({})
        self._number(start_state)

    def _advance(self, state: bytes, char_id: int) -> dict[int, int]:
        """Return the nodes reachable by matching, inserting or substituting the next character."""
        reachable: dict[int, int] = {}
        for node, edits in np.frombuffer(state, np.int32).reshape(-1, 2).tolist():
            children = self._children[node]
            if char_id in children:
                self._reach(reachable, children[char_id], edits)
            if edits < self._allowance[node]:
                for target in (node, *children.values()):
                    self._reach(reachable, target, edits + 1)
        return reachable

    def _reach(self, reachable: dict[int, int], node: int, edits: int) -> None:
        """Record ``node`` and the descendants reachable by deleting characters from a term."""
        if edits <= self._allowance[node] and edits < reachable.get(node, edits + 1):
            reachable[node] = edits
            if edits < self._allowance[node]:
                for child in self._children[node].values():
                    self._reach(reachable, child, edits + 1)

    def _number(self, reachable: dict[int, int]) -> int:
        state = np.array(sorted(reachable.items()), np.int32).tobytes()
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            candidates = (
                (edits, self._term_at[n])
                for n, edits in reachable.items()
                if n in self._term_at
            )
            self._accepted.append(
                sorted(pair for pair in candidates if pair[0] <= self._radii[pair[1]])
            )
            if len(self._states) > len(self._table):
                self._table = np.vstack(
                    [self._table, np.full_like(self._table, _UNBUILT)]
                )
        return self._numbers[state]
