"""Locality-sensitive hashing and exact computation of edit distance between word sequences.

The CGK embedding of Chakraborty, Goldenberg and Koucký (2016) is a random walk over a sequence. Each step emits
the word at the pointer, then advances the pointer by a random bit derived from the step and that word.
Walks over two similar sequences resynchronize after an edit, so a small edit distance becomes a small
Hamming distance. A hash key samples a few positions of the walk, and each repetition uses an independent walk.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from tickyard.llm.batches import random_odd_uint64

N_SAMPLED_STEPS = 4

_TRIALS = 400
_REPETITIONS_PER_TRY = 16


@dataclass(frozen=True)
class Walks:
    """Random walks over windows of ``window`` words: one column per repetition, one row per step.

    ``weights`` is zero at the steps that a repetition does not sample.
    """

    window: int
    coins: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(cls, window: int, repetitions: range) -> "Walks":
        """Generate walks of ``2 * window`` steps, the expected number needed to traverse the window."""
        multipliers, weights, sort_keys = np.stack(
            [random_odd_uint64(n << 20 | window, 3, 2 * window) for n in repetitions],
            axis=2,
        )
        is_sampled = np.argsort(np.argsort(sort_keys, axis=0), axis=0) < N_SAMPLED_STEPS
        return cls(window, multipliers, weights * is_sampled)

    def keys(
        self, word_hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Compute an LSH key per repetition (rows) and window start (columns), padding from each window's stop."""
        positions = starts[:, None] + np.arange(len(self.coins))
        in_bounds = positions < np.minimum(starts + self.window, stops)[:, None]
        padded = np.where(
            in_bounds, word_hashes.take(positions, mode="clip"), np.uint64(1)
        ).ravel()
        pointers = np.tile(
            np.arange(len(starts)) * len(self.coins), (self.coins.shape[1], 1)
        )
        keys = np.zeros(pointers.shape, np.uint64)
        for multipliers, weights in zip(self.coins, self.weights):
            values = padded.take(pointers)
            sampled_walks = np.flatnonzero(weights)
            keys[sampled_walks] += values[sampled_walks] * weights[sampled_walks, None]
            values *= multipliers[:, None]
            values >>= np.uint64(63)
            pointers += values.view(np.int64)
        return keys


@cache
def walks_for_recall(window: int, length: int, edits: int, recall: float) -> Walks:
    """Generate enough walks to reach ``recall`` on sequences of ``length`` words with ``edits`` random edits.

    The embedding's worst-case bound is far too conservative, so the number of walks is estimated by simulation
    on synthetic sequences. Trials check only the window at the copy's true start; a search checks every window.
    """
    rng = np.random.default_rng(window)
    originals = random_odd_uint64(window, _TRIALS, length)
    copies = random_odd_uint64(window + 1, _TRIALS, length + edits)
    for original, copy in zip(originals.tolist(), copies):
        for new_word, edit_type in zip(
            copy[length:].tolist(), rng.integers(3, size=edits)
        ):
            position = rng.integers(len(original))
            original[position : position + (edit_type != 0)] = (
                [new_word] if edit_type != 1 else []
            )
        copy[: len(original)] = original

    def compute_keys(walks: Walks, sequences: np.ndarray) -> np.ndarray:
        starts = np.arange(len(sequences)) * sequences.shape[1]
        return walks.keys(sequences.ravel(), starts, starts + window)

    n_walks = 0
    while len(originals) > (1 - recall) * _TRIALS or not n_walks:
        walks = Walks.draw(window, range(n_walks, n_walks + _REPETITIONS_PER_TRY))
        missed = (compute_keys(walks, originals) != compute_keys(walks, copies)).all(
            axis=0
        )
        originals = originals[missed]
        copies = copies[missed]
        n_walks = n_walks + _REPETITIONS_PER_TRY
    return Walks.draw(window, range(n_walks))


def substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text`` (Myers' bit vectors, 1999)."""
    match_masks: dict[int, int] = {}
    for index, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << index
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for word in text:
        match_or_neg = match_masks.get(word, 0) | v_neg
        diag_zero = ((match_or_neg & v_pos) + v_pos) ^ v_pos | match_or_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
    return min_distance
