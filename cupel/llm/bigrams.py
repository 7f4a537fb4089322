"""Hashing, counting and scoring on packed arrays for the target and background bigram models."""

import numpy as np
import pandas as pd
import zstandard
from xxhash import xxh3_64_intdigest

# Hashes are limited to 63 bits so that both they and their deltas are non-negative.
MAX_KEY = 2**63 - 1

# Row index of each model in the count arrays.
TARGET, BACKGROUND = 0, 1


def token_hashes(text: bytes) -> np.ndarray:
    """Hash each word of a UTF-8 text, appending the empty string as an end-of-text token.

    Only A-Z are lowercased, and words are split on ASCII whitespace.
    """
    hashes = np.fromiter(
        map(xxh3_64_intdigest, [*text.lower().split(), b""]), np.uint64
    )
    return hashes.view(np.int64) & MAX_KEY


def build_vocabulary(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes, most frequent first for compression, and each token's index."""
    codes, unique_hashes = pd.factorize(hashes, sort=True)
    order = np.argsort(-np.bincount(codes), kind="stable")
    return unique_hashes[order], np.argsort(order)[codes]


def hash_bigrams(hashes: np.ndarray) -> np.ndarray:
    """Hash each token of complete texts with its predecessor. End tokens double as start tokens."""
    previous = pd.util.hash_array(np.roll(hashes, 1))
    return (previous + hashes.view(np.uint64)).view(np.int64) & MAX_KEY


def pack_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers to roughly the number of bytes their magnitudes require."""
    values = np.ravel(values)
    downcast = values.astype(
        np.min_scalar_type(values.max(initial=0)).newbyteorder("<")
    )
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    compressor = zstandard.ZstdCompressor(1).compressobj(downcast.nbytes)
    # Byte planes have different distributions, so give each its own block and entropy code.
    blocks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in byte_planes
    ]
    return b"".join([bytes([downcast.itemsize]), *blocks, compressor.flush()])


def unpack_ints(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack_ints``."""
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8)
    interleaved = byte_planes.reshape(packed[0], -1).T.tobytes()
    return np.frombuffer(interleaved, f"<u{packed[0]}").astype(np.int64)


def pack_deltas(keys: np.ndarray) -> bytes:
    """Delta-encode mostly ascending values with ``pack_ints``. Negative deltas wrap around."""
    return pack_ints(np.diff(keys, prepend=0) & MAX_KEY)


def unpack_sorted(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack_deltas``."""
    return np.cumsum(unpack_ints(packed)) & MAX_KEY


class CountTable:
    """Per-key counts for both models. Memory scales with distinct keys, not with updates."""

    def __init__(self) -> None:
        self._keys = np.zeros(0, np.int64)
        self._counts = np.zeros((2, 0), np.int64)
        self._pending: list[tuple[int, np.ndarray, np.ndarray]] = []
        self._pending_keys = 0

    def add(self, model: int, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add counts for one model. ``keys`` must not contain duplicates."""
        self._pending.append((model, keys, counts))
        self._pending_keys += len(keys)
        if self._pending_keys > max(len(self._keys), 2**18):
            self._merge()

    def counts_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the counts of ``keys``, one row per model. Every key must have been added."""
        self._merge()
        return self._counts[:, np.searchsorted(self._keys, keys)]

    def totals(self) -> np.ndarray:
        """Return the total count for each model."""
        self._merge()
        return self._counts.sum(axis=1)

    def size(self) -> int:
        """Return the number of distinct keys."""
        self._merge()
        return len(self._keys)

    def _merge(self) -> None:
        if not self._pending:
            return
        merged_keys = np.sort(
            np.concatenate([self._keys, *(keys for _, keys, _ in self._pending)])
        )
        merged_keys = merged_keys[np.diff(merged_keys, prepend=-1) > 0]
        totals = np.zeros((2, len(merged_keys)), np.int64)
        totals[:, np.searchsorted(merged_keys, self._keys)] = self._counts
        for model, keys, counts in self._pending:
            totals[model, np.searchsorted(merged_keys, keys)] += counts
        self._keys, self._counts, self._pending, self._pending_keys = (
            merged_keys,
            totals,
            [],
            0,
        )


def compute_token_losses(
    unigram_counts: np.ndarray,
    bigram_counts: np.ndarray,
    totals: np.ndarray,
    vocab_size: int,
    bigram_weight: float,
) -> np.ndarray:
    """Return the per-token loss in bits for complete background texts, one row per model.

    ``unigram_counts`` and ``bigram_counts`` hold each model's counts for every token's word and
    bigram. ``totals`` holds each model's total token count.

    Each model interpolates its bigram probability, weighted by ``bigram_weight``, with its add-one
    smoothed unigram probability, and backs off to the unigram after an unseen word. The background
    model uses leave-one-out counts that exclude the token being scored.
    """
    held_out = np.array([[0], [1]])
    unigram_probs = (unigram_counts - held_out + 1) / (
        totals[:, None] - held_out + vocab_size
    )
    context_counts = np.roll(unigram_counts, 1, axis=1) - held_out
    bigram_probs = np.where(
        context_counts > 0,
        (bigram_counts - held_out) / np.maximum(context_counts, 1),
        unigram_probs,
    )
    return -np.log2(bigram_weight * bigram_probs + (1 - bigram_weight) * unigram_probs)
