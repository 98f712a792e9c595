"""A weighted automaton with failure arcs for the subset of an n-gram model reachable from a batch of texts.

A state is a word history, an arc consumes the next word, and a failure arc drops the oldest word and applies
the backoff weight (Allauzen, Mohri and Roark 2003). Smoothing is interpolated absolute discounting (Ney, Essen
and Kneser 1994), backing off to a uniform distribution over the vocabulary plus one unknown word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stopline.llm.batches import slice_by_bytes
from stopline.llm.words import (
    GOLDEN_RATIO_64,
    find_sorted,
    mix64,
    run_starts,
    tokenize_whitespace,
)

ROOT = 0
END = 0
_TOKENS_PER_LANE = 128


class NgramTrie(NamedTuple):
    """A trie of the distinct n-grams in a batch of texts. Nodes are numbered by length; node 0 is the empty n-gram.

    ``tokens`` holds the word IDs of all texts, with ``END`` before the first text and after each one. A node extends
    its parent by one word, and its failure link points to the same n-gram without its first word. Nodes of length
    ``n`` start at ``levels[n]``. Keys are stable across batches.
    """

    tokens: np.ndarray
    word_keys: np.ndarray
    levels: list[int]
    parents: np.ndarray
    words: np.ndarray
    failures: np.ndarray
    keys: np.ndarray
    counts: np.ndarray


def ngram_keys(history_keys: np.ndarray, word_keys: np.ndarray) -> np.ndarray:
    return mix64(history_keys * GOLDEN_RATIO_64 + word_keys)


def build_ngram_trie(texts: pa.Array, order: int) -> NgramTrie:
    """Build a trie of n-grams up to ``order``. Each text's end token is also the next text's initial history."""
    token_keys = pa.chunked_array(
        [
            np.array([END], np.uint64),
            *(_token_keys(texts[rows]) for rows in slice_by_bytes(texts)),
        ]
    )
    token_keys = token_keys.dictionary_encode().combine_chunks()
    tokens = token_keys.indices.to_numpy()
    word_keys = token_keys.dictionary.to_numpy()
    num_words = len(word_keys)
    levels = [0, 1, 1 + num_words]
    token_nodes = tokens + 1
    (parents, failures), words = np.zeros((2, 1 + num_words), np.int32), np.arange(
        -1, num_words, dtype=np.int32
    )
    keys = np.append(
        np.uint64(ROOT), ngram_keys(np.zeros(num_words, np.uint64), word_keys)
    )
    counts, codes = np.append(0, np.bincount(tokens[1:], minlength=num_words)).astype(
        np.int32
    ), np.arange(num_words)
    for length in range(2, order + 1):
        can_extend = (token_nodes[:-1] != ROOT) & ((tokens[:-1] != END) | (length == 2))
        transitions = (
            token_nodes[:-1][can_extend] * np.int64(num_words) + tokens[1:][can_extend]
        )
        prev_codes, (codes, level_counts) = codes, _unique_with_counts(transitions)
        if length < order:
            token_nodes = np.zeros_like(tokens)
            token_nodes[1:][can_extend] = levels[-1] + np.searchsorted(
                codes, transitions
            )
        parent, word = (part.astype(np.int32) for part in np.divmod(codes, num_words))
        failure = levels[-2] + np.searchsorted(
            prev_codes, failures[parent] * np.int64(num_words) + word
        ).astype(np.int32)
        new_level = (
            parent,
            word,
            failure,
            ngram_keys(keys[parent], word_keys[word]),
            level_counts,
        )
        parents, words, failures, keys, counts = map(
            np.append, (parents, words, failures, keys, counts), new_level
        )
        levels.append(len(keys))
    return NgramTrie(tokens, word_keys, levels, parents, words, failures, keys, counts)


class BackoffAutomaton:
    """A model's states and arcs, restricted to the n-grams in ``grams``, with log10 weights.

    ``counts`` holds the model's count for each node (0 if absent), and ``spent`` the sum of the discounted counts
    of all its outgoing arcs in the model. A state's remaining probability mass goes to its failure arc.
    """

    def __init__(
        self,
        grams: NgramTrie,
        counts: np.ndarray,
        spent: np.ndarray,
        discount: float,
        vocab_size: int,
    ):
        self._order = len(grams.levels) - 2
        self._size = len(grams.word_keys)
        self._failures = grams.failures
        num_states = grams.levels[-2]
        totals = np.maximum(counts[:num_states], 1)
        backoffs = 1 - spent[:num_states] / totals
        probs = np.full(len(counts), 1 / (vocab_size + 1))
        for nodes in map(slice, grams.levels[1:], grams.levels[2:]):
            parents = grams.parents[nodes]
            discounted_counts = np.maximum(counts[nodes] - discount, 0)
            probs[nodes] = (
                discounted_counts / totals[parents]
                + backoffs[parents] * probs[grams.failures[nodes]]
            )

        # The root has an arc for every word; out-of-vocabulary words loop back to the root.
        arcs = np.flatnonzero((counts > 0) | (grams.parents == ROOT))[1:]
        self._labels = grams.parents[arcs] * np.int64(self._size) + grams.words[arcs]
        self._targets = np.where(
            (arcs < num_states) & (counts[arcs] > 0), arcs, grams.failures[arcs]
        )
        self._weights = np.log10(probs[arcs])
        self._failure_weights = np.log10(backoffs)

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word per state, following failure arcs until an arc matches. Return new states and weights."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            arcs = find_sorted(
                self._labels, states[pending] * self._size + words[pending]
            )
            matched = pending[arcs >= 0]
            matched_arcs = arcs[arcs >= 0]
            pending = pending[arcs < 0]
            weights[matched] += self._weights[matched_arcs]
            weights[pending] += self._failure_weights[states[pending]]
            states[matched], states[pending] = (
                self._targets[matched_arcs],
                self._failures[states[pending]],
            )
        return states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token after the first, in input order.

        A state depends only on the last ``order - 1`` tokens, so the input is split into lanes that are processed
        in lockstep. Each lane is initialised by consuming that many tokens from the end of the previous lane.
        """
        lane_starts = np.arange(1, len(tokens), _TOKENS_PER_LANE)
        states = np.full(len(lane_starts), ROOT)
        weights = np.zeros((_TOKENS_PER_LANE, len(lane_starts)))
        for offset in range(1 - self._order, _TOKENS_PER_LANE):
            states, weights[max(offset, 0)] = self.step(
                states, tokens.take(lane_starts + offset, mode="clip")
            )
        return weights.T.ravel()[: len(tokens) - 1]


def _token_keys(texts: pa.Array) -> np.ndarray:
    words = tokenize_whitespace(pc.ascii_lower(texts))
    return np.insert(words.keys(), words.bounds[1:], END)


def _unique_with_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sorted_values = np.sort(values)
    starts = run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values)).astype(
        np.int32
    )
