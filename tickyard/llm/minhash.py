"""Shingling, MinHash LSH bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch is a bitmap in which every MinHash sample flips one bit. Samples shared by two sets cancel in
the XOR of their sketches, so its population count reflects only the samples that differ. The estimate is
therefore most precise at high similarity, using about two bits per sample.

Hashing all shingles of a set in the same way gives a larger parity bitmap, which provides a guaranteed bound:
the Hamming distance between two bitmaps is at most the size of the symmetric difference of their sets.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    greatest,
    least,
    lit,
    log,
    size,
    when,
    zip_with,
)

from tickyard.llm.batches import (
    Words,
    mix64,
    ngram_hashes,
    random_odd_uint64,
    find_runs,
)
from tickyard.llm.expressions import let

_SHINGLES_PER_STEP = 1024
_PARITY_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class MinHash:
    """MinHash similarity parameters and the sketch sizes derived from them.

    A pair at exactly ``min_percent`` Jaccard similarity shares no band with probability ``miss_rate``, and the
    odd-sketch filter has a similar false negative rate. Both rates drop sharply as similarity increases.
    """

    shingle_words: int = 5
    min_percent: int = 75
    band_rows: int = 5
    miss_rate: float = 1e-6

    @property
    def n_bands(self) -> int:
        band_miss_rate = 1 - (self.min_percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate) / math.log(band_miss_rate))
            if band_miss_rate
            else 1
        )

    @property
    def n_samples(self) -> int:
        return self.n_bands * self.band_rows

    @property
    def sketch_bits(self) -> int:
        """Sketch size: four bits per differing sample of a pair at the threshold, rounded up to 64-bit words."""
        return 64 * (self.n_samples * (100 - self.min_percent) // 800 + 1)

    @property
    def min_estimate(self) -> float:
        """The estimated similarity below which a pair can be pruned, allowing for sampling and collision noise."""
        similarity = self.min_percent / 100
        load = 8 * self.n_samples * (1 - similarity) / self.sketch_bits
        sampling_variance = similarity * (1 - similarity) / self.n_samples
        collision_variance = (
            self.sketch_bits * (math.expm1(load) - load) / (4 * self.n_samples) ** 2
        )
        return similarity + NormalDist().inv_cdf(self.miss_rate / 100) * math.sqrt(
            sampling_variance + collision_variance
        )

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity from two odd sketches. Return null if at least half of their bits differ."""
        hamming_distance = sum(
            bit_count(left[i].bitwiseXOR(right[i]))
            for i in range(self.sketch_bits // 64)
        )
        return 1 + self.sketch_bits / (4 * self.n_samples) * log(
            1 - hamming_distance * (2 / self.sketch_bits)
        )

    def could_link(self, left: Column, right: Column, n_shingles: Column) -> Column:
        """Return false if two :func:`parity_bitmap` values rule out a match. ``n_shingles`` sums both set sizes."""

        def xor(left_words: Column, right_words: Column) -> Column:
            return zip_with(
                left_words, right_words, lambda x, y: coalesce(x.bitwiseXOR(y), x, y)
            )

        def xor_halves(words: Column) -> Column:
            return xor(
                F.slice(words, 1, min_size), F.slice(words, min_size + 1, min_size)
            )

        min_size = least(size(left), size(right))
        max_size = greatest(size(left), size(right))
        diff_bitmap = when(max_size == min_size, xor(left, right)).when(
            max_size == 2 * min_size, let(xor(left, right), xor_halves)
        )
        hamming_distance = coalesce(
            aggregate(diff_bitmap, lit(0), lambda acc, word: acc + bit_count(word)),
            lit(0),
        )
        return (100 + self.min_percent) * hamming_distance.cast("long") <= (
            100 - self.min_percent
        ) * n_shingles

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return sorted, distinct 64-bit shingle hashes per text. Text shorter than a shingle counts as one."""
        words = Words.split([text.lower() for text in texts])
        hashes = words.hashes()
        shingles = ngram_hashes(hashes, self.shingle_words)
        sets = []
        for start, stop in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
            if stop - start < self.shingle_words:
                sets.append(ngram_hashes(hashes[start:stop], max(stop - start, 1)))
            else:
                sorted_shingles = np.sort(
                    shingles[start : stop - self.shingle_words + 1]
                )
                sets.append(sorted_shingles[find_runs(sorted_shingles)[0]])
        return sets

    def samples(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature from its minimum under each of ``n_samples`` permutations."""
        multipliers = random_odd_uint64(1, self.n_samples, 1).astype(np.uint32)
        min_hashes = np.full((len(sets), self.n_samples), 2**32 - 1, np.uint32)
        for row, shingles in zip(min_hashes, sets):
            for offset in range(0, len(shingles), _SHINGLES_PER_STEP):
                permuted = multipliers * shingles[
                    offset : offset + _SHINGLES_PER_STEP
                ].astype(np.uint32)
                np.minimum(row, permuted.min(axis=1), out=row)
        return mix64(min_hashes + random_odd_uint64(2, self.n_samples))

    def bands(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's LSH bucket for every band."""
        return (
            signatures.reshape(len(signatures), self.n_bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's odd sketch, packed into 64-bit words."""
        bit_indices = (signatures % np.uint64(self.sketch_bits)).view(np.int64)
        parity = np.zeros((len(signatures), self.sketch_bits), bool)
        rows = np.arange(len(signatures))
        for column in bit_indices.T:
            parity[rows, column] ^= True
        return np.packbits(parity, axis=1).view(np.int64)


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Return a full set's parity bitmap as 64-bit words. The length is a power of two to allow XOR folding."""
    n_bits = max(64, 1 << (_PARITY_BITS_PER_SHINGLE * len(shingles)).bit_length())
    return np.packbits(
        np.bincount(shingles.view(np.int64) & n_bits - 1, minlength=n_bits) & 1
    ).view(np.int64)
