"""Subword segmentation lattices and the forward-backward algorithm over them."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import pandas as pd

from vaultloom.llm.batches import expand_group_indices, find_run_starts

# This byte never occurs in valid UTF-8, so no piece can span it.
_WORD_END = b"\xff"


class Trie:
    """A prefix tree over vocabulary pieces with vectorised lookups. Node 0 is the root."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        piece_ids = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if _WORD_END not in piece
        }
        prefixes = sorted(
            {piece[:end] for piece in piece_ids for end in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self.steps = pd.Index(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self.piece = np.array(
            [piece_ids.get(prefix, -1) for prefix in prefixes], np.int32
        )

    def children(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the child node for each (node, byte) pair, or 0 if there is none."""
        return self.steps.get_indexer(nodes << 8 | next_bytes) + 1


class Lattice:
    """A segmentation lattice over words, with a node per byte boundary and an edge per piece match.

    Edges are grouped into steps by their end offset within the word and by their length. No two
    edges in a step share a node, so one array operation advances all words in all languages.
    """

    def __init__(self, words: Sequence[bytes], trie: Trie) -> None:
        text = np.frombuffer(_WORD_END.join([*words, b""]), np.uint8)
        self.word, offsets = expand_group_indices(
            np.array([len(word) + 1 for word in words], np.int64)
        )
        self.firsts = np.flatnonzero(offsets == 0)
        self.lasts = np.flatnonzero(text == _WORD_END[0])
        steps = {}
        starts = np.arange(len(text))
        nodes = np.zeros(len(text), np.int64)
        for length in count(1):
            nodes = trie.children(nodes, text[starts + length - 1])
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            if not len(starts):
                break
            pieces = trie.piece[nodes]
            edges = np.flatnonzero(pieces >= 0)
            edges = edges[
                np.argsort(offsets[starts[edges]].astype(np.int16), kind="stable")
            ]
            for step in np.split(edges, find_run_starts(offsets[starts[edges]]))[1:]:
                end = offsets[starts[step[0]]] + length
                steps[end, length] = starts[step], starts[step] + length, pieces[step]
        self.steps = [steps[key] for key in sorted(steps)]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's marginal log likelihood under each column of `log_probabilities`."""
        return self._forward(log_probabilities)[self.lasts]

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece over all segmentations of the weighted words."""
        forward = self._forward(log_probabilities)
        backward = np.full_like(forward, -np.inf)
        backward[self.lasts] = np.log(weights) - forward[self.lasts]
        counts = np.zeros(len(log_probabilities))
        for sources, targets, pieces in reversed(self.steps):
            suffix_scores = backward[targets] + log_probabilities[pieces]
            backward[sources] = np.logaddexp(backward[sources], suffix_scores)
            np.add.at(
                counts, pieces, np.exp(forward[sources] + suffix_scores, dtype=float)
            )
        return counts

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        shape = len(self.word), *log_probabilities.shape[1:]
        forward = np.full(shape, -np.inf, log_probabilities.dtype)
        forward[self.firsts] = 0
        for sources, targets, pieces in self.steps:
            prefix_scores = forward.take(sources, axis=0) + log_probabilities.take(
                pieces, axis=0
            )
            forward[targets] = np.logaddexp(
                forward.take(targets, axis=0), prefix_scores
            )
        return forward
