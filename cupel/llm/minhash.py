"""Shingling, MinHash signatures and sequential Bayesian pruning of candidate pairs.

The pruning test is from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012). Signatures store one byte per minimum hash, so at Jaccard similarity
``s`` two bytes match with probability ``s + (1 - s) / 256``.
"""

import math
from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# Use the longest band that a pair at the threshold still matches with at least this probability.
_BAND_MATCH_PROBABILITY = 0.25
# Shorter bands would cause random collisions in a large corpus.
_BAND_BYTES = range(5, 13)
_BANDS_PER_BATCH = 4

# The 64-bit golden ratio constant, an odd multiplier with good bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MinHash:
    """MinHash signatures and similarity tests for a given Jaccard threshold.

    A pair exactly at the threshold is missed with probability at most ``miss_probability``, split
    evenly between LSH banding and pruning. The false negative rate drops sharply above that.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        shingle_words: int = 5,
        miss_probability: float = 1e-5,
        seed: int = 0,
    ) -> None:
        if not (0.5 <= threshold < 1 and 0 < miss_probability < 1):
            raise ValueError(
                "The threshold must be in [0.5, 1), the miss probability in (0, 1)."
            )
        self.threshold = threshold
        self.shingle_words = shingle_words
        match_prob = _byte_match_probability(threshold)
        valid_sizes = (
            size for size in _BAND_BYTES if match_prob**size >= _BAND_MATCH_PROBABILITY
        )
        self.band_bytes = max(valid_sizes, default=_BAND_BYTES.start)
        min_bands = math.log(miss_probability / 2) / math.log1p(
            -(match_prob**self.band_bytes)
        )
        num_batches = math.ceil(min_bands / _BANDS_PER_BATCH)
        self.bands = num_batches * _BANDS_PER_BATCH
        # The posterior underestimates the miss probability by at most the factor (1 - match_prob).
        cutoff = miss_probability / 2 / num_batches * (1 - match_prob)
        byte_counts = (
            i * _BANDS_PER_BATCH * self.band_bytes for i in range(1, num_batches + 1)
        )
        self.least_matches = [
            _min_required_matches(count, threshold, cutoff) for count in byte_counts
        ]
        random_ints = np.random.default_rng(seed).integers(
            2**32, size=self.bands * self.band_bytes
        )
        self._multipliers = random_ints.astype(np.uint32) | np.uint32(1)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes of a UTF-8 text.

        ASCII letters are lowercased and words are split on ASCII whitespace. A non-blank text with
        fewer than ``shingle_words`` words produces a single shingle.
        """
        words = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
        shingle_size = max(min(self.shingle_words, len(words)), 1)
        hashes = words[: len(words) - shingle_size + 1]
        for offset in range(1, shingle_size):
            hashes = (hashes ^ hashes >> np.uint64(29)) * _HASH_MULTIPLIER + words[
                offset:
            ][: len(hashes)]
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return a row of signature bytes per shingle set. Rows for empty sets are undefined."""
        hashes = np.concatenate([*shingle_sets, np.zeros(1, np.uint64)])
        values = (hashes >> np.uint64(32)).astype(np.uint32)
        offsets = np.cumsum([0, *map(len, shingle_sets)])
        permuted = np.empty_like(values)
        min_hashes = [
            np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), offsets)[
                :-1
            ]
            for multiplier in self._multipliers
        ]
        return (
            np.stack(min_hashes, axis=1) * _HASH_MULTIPLIER >> np.uint64(56)
        ).astype(np.uint8)

    def survivors(
        self,
        signatures: np.ndarray,
        bands: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare candidate pairs batch by batch, pruning those unlikely to reach the threshold.

        ``bands`` gives the band in which each row collided with the others. A pair that also
        matches on an earlier band is handled by that band, so no pair is returned twice.
        """
        batches = signatures.reshape(
            len(signatures), -1, _BANDS_PER_BATCH, self.band_bytes
        )
        matches = np.zeros(len(left), np.int32)
        for batch_index, min_matches in enumerate(self.least_matches):
            batch = np.ascontiguousarray(batches[:, batch_index])
            matches_per_band = np.einsum(
                "pbr->bp", (batch[left] == batch[right]).view(np.uint8)
            )
            is_candidate = np.ones(len(left), bool)
            collision_band = bands[left]
            for band, band_matches in enumerate(
                matches_per_band, batch_index * _BANDS_PER_BATCH
            ):
                matches += band_matches
                is_candidate &= (band_matches < self.band_bytes) | (
                    collision_band <= band
                )
            is_candidate &= matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        merged = np.sort(np.concatenate([left, right]), kind="stable")
        overlap = np.count_nonzero(merged[1:] == merged[:-1])
        return overlap > 0 and overlap / (len(merged) - overlap) >= self.threshold


def _byte_match_probability(similarity: float | np.ndarray) -> float | np.ndarray:
    return similarity + (1 - similarity) / 256


def _min_required_matches(num_bytes: int, threshold: float, cutoff: float) -> int:
    """Return the minimum match count with P(similarity >= threshold) >= cutoff (uniform prior)."""
    similarity = (np.arange(4000) + 0.5) / 4000
    match_prob = _byte_match_probability(similarity)
    for matches in range(num_bytes):
        log_likelihood = matches * np.log(match_prob) + (
            num_bytes - matches
        ) * np.log1p(-match_prob)
        posterior = np.exp(log_likelihood - log_likelihood.max())
        if posterior[similarity >= threshold].sum() >= cutoff * posterior.sum():
            return matches
    return num_bytes
