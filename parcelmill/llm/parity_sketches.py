"""Compute a text's shingle set and its parity sketches.

A parity sketch XORs each shingle into one bucket. Shingles common to two sets cancel out, so the
number of buckets in which their sketches differ is at most the size of their symmetric difference.
"""

from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_WIDTH_BITS = np.uint64(32)
_MIN_BAND = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (`shingle_words`) and minimum Jaccard similarity (`percent`) for a match.

    Size band `b` holds the sets of up to `2 ** b` shingles that exceed the previous band's limit.
    """

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.shingle_words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the threshold must be 50 to 100 percent."
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit shingle hashes, ignoring ASCII case.

        A text with at least one word but fewer than `shingle_words` yields a single shingle.
        """
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        n_shingles = max(
            len(word_hashes) - self.shingle_words + 1, min(len(word_hashes), 1)
        )
        hashes = np.zeros(n_shingles, np.uint64)
        for offset in range(min(self.shingle_words, len(word_hashes))):
            hashes = mix_hash_bits(hashes + word_hashes[offset : offset + n_shingles])
        hashes.sort()
        return np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))

    def meetings(self, size: int) -> dict[int, int]:
        """Map each band a set is compared in to the maximum symmetric difference of a match.

        A pair is compared in the band of its smaller set.
        """
        own_band = get_size_band(size)
        min_band = get_size_band(-(-size * self.percent // 100))
        distance_percent = 100 - self.percent
        min_band_max_diff = (
            (size + (1 << min_band)) * distance_percent // (100 + self.percent)
        )
        return {
            min_band: min_band_max_diff,
            own_band: size * distance_percent // self.percent,
        }

    def blocks(self, shingles: np.ndarray, band: int, at_least: int) -> np.ndarray:
        """Return the set's sketch for `band`, hashing each 64-bit block with its index.

        The sketch has 1.5 times as many blocks as matching sets can differ in. Empty blocks are
        not very selective, so they are dropped as long as `at_least` blocks remain.
        """
        n_blocks = (3 << band) * (100 - self.percent) // (2 * self.percent) + 1
        sketch = np.zeros(n_blocks, np.uint64)
        np.bitwise_xor.at(
            sketch,
            (shingles >> _HALF_WIDTH_BITS) * np.uint64(n_blocks) >> _HALF_WIDTH_BITS,
            shingles,
        )
        indices = np.flatnonzero(sketch)
        if len(indices) < at_least:
            indices = np.concatenate((indices, np.flatnonzero(sketch == 0)))[:at_least]
        return mix_hash_bits(sketch[indices] + (indices * 64 + band).view(np.uint64))


def get_size_band(size: int) -> int:
    return max((size - 1).bit_length(), _MIN_BAND)


def bit_sketch(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap by flipping one bit per shingle.

    XORing its two halves gives the sketch for the previous band.
    """
    n_bits = 8 << get_size_band(len(shingles))
    flip_counts = np.bincount(shingles.view(np.int64) & (n_bits - 1), minlength=n_bits)
    return np.packbits((flip_counts & 1).astype(bool)).view(np.int64)


def mix_hash_bits(values: np.ndarray) -> np.ndarray:
    product = values * _ODD_MULTIPLIER
    return product ^ (product >> _HALF_WIDTH_BITS)
