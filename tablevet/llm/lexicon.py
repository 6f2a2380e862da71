"""Fuzzy-matches words to lexicon terms by traversing a trie with Levenshtein automata."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablevet.llm.arrays import (
    numbers,
    lengths_to_offsets,
    is_run_start,
    lengths_to_run_ids,
    concat_ranges,
)

# Automaton states are stored as a bitmask in one integer, which limits the term length.
MAX_TERM_LENGTH = 60
# Minimum term lengths that allow one edit and two edits, respectively.
_EDIT_LENGTH_THRESHOLDS = (5, 9)
_WORD_BATCH_SIZE = 2048


def max_edit_distance(length):
    """Return the maximum Levenshtein distance allowed for a term of ``length`` characters."""
    return np.searchsorted(_EDIT_LENGTH_THRESHOLDS, length, "right")


class Lexicon:
    """An array-backed trie of terms in which each node's children are stored contiguously."""

    def __init__(self, terms: Sequence[str]) -> None:
        if not all(0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(
                f"Terms must have between 1 and {MAX_TERM_LENGTH} characters."
            )
        prefix_set = {
            term[:length] for term in terms for length in range(len(term) + 1)
        } | {""}
        prefixes = sorted(prefix_set, key=lambda prefix: (len(prefix), prefix))
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
        self._alphabet = np.array(sorted(map(ord, {"\0", *"".join(terms)})))
        self._letter = np.searchsorted(
            self._alphabet, [ord(p[-1:] or "\0") for p in prefixes]
        )
        parents = np.array(
            [node_by_prefix[prefix[:-1]] for prefix in prefixes[1:]], np.int64
        )
        self._children = np.bincount(parents, minlength=len(prefixes))
        self._first_child = lengths_to_offsets(self._children)[:-1] + 1
        self._term = np.full(len(prefixes), -1)
        # Per subtree: the maximum allowed edit distance and a bitmask of matchable word lengths.
        self._edits = np.zeros(len(prefixes), np.int64)
        self._lengths = np.zeros(len(prefixes), np.int64)
        for term_id, term in reversed(list(enumerate(terms))):
            max_edits = int(max_edit_distance(len(term)))
            path = [node_by_prefix[term[:length]] for length in range(len(term) + 1)]
            self._term[path[-1]] = term_id
            self._edits[path] = np.maximum(self._edits[path], max_edits)
            self._lengths[path] |= (1 << 2 * max_edits + 1) - 1 << len(term) - max_edits

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's nearest term index (first on ties, -1 if none) and edit distance."""
        best_terms = np.full(len(words), -1)
        distances = np.zeros(len(words), np.int64)
        lengths = np.minimum(numbers(pc.utf8_length(words)), 63)
        candidates = np.flatnonzero(self._lengths[0] >> lengths & 1)
        for start in range(0, len(candidates), _WORD_BATCH_SIZE):
            rows = candidates[start : start + _WORD_BATCH_SIZE]
            matches = self._walk(words.take(rows), lengths[rows].astype(np.int64))
            word_ids, edits, term_ids = matches[:, np.lexsort(matches[::-1])]
            best = is_run_start(word_ids)
            best_terms[rows[word_ids[best]]], distances[rows[word_ids[best]]] = (
                term_ids[best],
                edits[best],
            )
        return best_terms, distances

    def _walk(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Intersect each word's automaton with the trie and return word ids, distances and term ids.

        Bit i of state e is set if the current path is within e edits of the word's first i letters
        (Wu and Manber). A branch is pruned once it has no active state within its terms' edit limit.
        """
        code_points = np.frombuffer("".join(numbers(words)).encode("utf-32-le"), "<u4")
        char_ids = np.searchsorted(self._alphabet, code_points).clip(
            max=len(self._alphabet) - 1
        )
        position_bits = (2 << concat_ranges(0 * lengths, lengths)) * (
            self._alphabet[char_ids] == code_points
        )
        char_masks = np.zeros((len(words), len(self._alphabet)), np.int64)
        np.add.at(char_masks, (lengths_to_run_ids(lengths), char_ids), position_bits)

        word_ids = np.arange(len(words))
        nodes, depth, results = np.zeros_like(word_ids), 0, [np.empty((3, 0), np.int64)]
        states = np.array(
            [
                (2 << edits) - 1 + nodes
                for edits in range(len(_EDIT_LENGTH_THRESHOLDS) + 1)
            ]
        )
        while len(word_ids):
            parents = lengths_to_run_ids(self._children[nodes])
            nodes, depth = (
                concat_ranges(self._first_child[nodes], self._children[nodes]),
                depth + 1,
            )
            eligible = np.flatnonzero(
                self._lengths[nodes] >> lengths[word_ids[parents]] & 1
            )
            nodes, word_ids, prev_states = (
                nodes[eligible],
                word_ids[parents[eligible]],
                states[:, parents[eligible]],
            )

            states = prev_states << 1 & char_masks[word_ids, self._letter[nodes]]
            for edits in range(1, len(states)):
                states[edits] |= (
                    prev_states[edits - 1]
                    | (prev_states[edits - 1] | states[edits - 1]) << 1
                )
            active = np.flatnonzero(states[self._edits[nodes], np.arange(len(nodes))])
            nodes, word_ids, states = nodes[active], word_ids[active], states[:, active]

            terminals = np.flatnonzero(self._term[nodes] >= 0)
            edits = len(states) - (
                states[:, terminals] >> lengths[word_ids[terminals]] & 1
            ).sum(axis=0)
            matches = np.array(
                [word_ids[terminals], edits, self._term[nodes[terminals]]]
            )
            results.append(matches[:, edits <= max_edit_distance(depth)])
        return np.hstack(results)
