"""Word shingling and one-permutation MinHash. Runs on Spark executors."""

import numpy as np
import xxhash

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _combine_hashes(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one value into each hash state. The result is order-sensitive."""
    state = (state ^ values) * _ODD
    return state ^ (state >> np.uint64(32))


def shingle_set(text: bytes | None, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's word shingles.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    ``bytes`` methods are ASCII-only, so they lowercase only A-Z and split on ASCII whitespace.
    """
    words = (text or b"").lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    if not words:
        return word_hashes
    shingle_size = min(shingle_size, len(words))
    shingles = np.zeros(len(words) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        shingles = _combine_hashes(
            shingles, word_hashes[offset : offset + len(shingles)]
        )
    shingles.sort()
    return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]


class MinHashSketcher:
    """One-permutation hashing with optimal densification (Shrivastava, 2017) and LSH banding."""

    def __init__(self, bands: int, rows: int):
        self.bands, self.bins = bands, bands * rows
        # Each bin has its own random probe order for densification, fixed across all texts.
        self.lenders = (
            np.random.default_rng(0).random((self.bins, self.bins)).argsort(axis=1)
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum hash per bin of a non-empty set; empty bins copy a non-empty bin."""
        bin_ids = ((shingles >> np.uint64(32)) * np.uint64(self.bins)) >> np.uint64(32)
        bounds = np.searchsorted(bin_ids, np.arange(self.bins + 1, dtype=np.uint64))
        min_indices = bounds[:-1]
        is_occupied = bounds[1:] > bounds[:-1]
        empty_bins = np.flatnonzero(~is_occupied)
        probe_indices = is_occupied[self.lenders[empty_bins]].argmax(axis=1)
        min_indices[empty_bins] = min_indices[self.lenders[empty_bins, probe_indices]]
        return shingles[min_indices]

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band. Two sets share it if all the band's bins match."""
        bucket_keys = np.arange(self.bands, dtype=np.uint64)
        for row in self.signature(shingles).reshape(-1, self.bands):
            bucket_keys = _combine_hashes(bucket_keys, row)
        return bucket_keys
