"""Split a text into phrases using content-defined chunking.

Identical passages are split the same way regardless of their offset, so only the suffixes that
start at a phrase boundary need to be ranked. The anchors are closed syncmers (Edgar, 2021).
"""

from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_BYTES = 1 << 16


@dataclass(frozen=True)
class PhraseChunker:
    """Content-defined chunker for finding repeated windows of `min_length` bytes."""

    min_length: int

    def __post_init__(self):
        if self.min_length < 4:
            raise ValueError("A repeat must be at least four bytes long.")

    @property
    def spacing(self) -> int:
        """Maximum distance between anchors, which ensures every window contains a full phrase."""
        return min((self.min_length - self.gram) // 3, 64)

    @property
    def gram(self) -> int:
        return min(self.min_length // 4, 8)

    @property
    def context(self) -> int:
        """Number of bytes, starting at a position, that determine whether it is an anchor."""
        return self.spacing + self.gram

    def cut(self, text: bytes) -> dict[str, np.ndarray]:
        """Split a text of at least `min_length` bytes into phrases and return their metadata.

        A phrase extends from one anchor through the context of the next. The arrays are:

        - `name`: the hash of the phrase's bytes.
        - `core`: a power-of-two number of phrases contained in every window assigned to the
          phrase, or 0 if it has no windows.
        - `reach`: the number of phrases needed to span every window that could be assigned to the
          next phrase, capped at the end of the text.
        - `bounds`: windows are assigned to phrases by their first anchor. Those of phrase `i`
          start in the interval `(bounds[i], bounds[i + 1]]`.
        """
        anchors = self.anchors(text)
        starts = np.concatenate(([0], anchors))
        ends = np.concatenate((anchors + self.context, [len(text)]))
        hashes = (
            xxh3_64_intdigest(text[start:end])
            for start, end in zip(starts.data, ends.data)
        )

        indices = np.arange(len(starts))
        bounds = np.concatenate(
            ([-1, -1], np.minimum(anchors, len(text) - self.min_length))
        )
        n_contained = (
            ends[:-1].searchsorted(starts + self.min_length - self.spacing, "right")
            - indices
        )
        core = np.where(
            bounds[:-1] < bounds[1:], (1 << np.frexp(n_contained)[1]) >> 1, 0
        )
        reach = (
            ends[:-1].searchsorted(ends - self.context + self.min_length) - indices + 1
        )
        return {
            "name": np.fromiter(hashes, np.uint64, len(starts)).view(np.int64),
            "core": core.astype(np.int32),
            "reach": reach.astype(np.int32),
            "bounds": bounds.astype(np.int32),
        }

    def anchors(self, text: bytes) -> np.ndarray:
        """Return the positions whose context starts or ends with its minimum-hash n-gram."""
        chunk_size = _CHUNK_BYTES + self.context - 1
        starts = range(0, len(text) - self.context + 1, _CHUNK_BYTES)
        return np.concatenate(
            [pos + self._anchors_in(text[pos : pos + chunk_size]) for pos in starts]
        )

    def _anchors_in(self, chunk: bytes) -> np.ndarray:
        uint64_view = np.ndarray(
            len(chunk) - self.gram + 1, "<u8", chunk + bytes(7), strides=1
        )
        hashes = (uint64_view << np.uint64(64 - 8 * self.gram)) * _ODD_MULTIPLIER
        rolling_min, width = hashes, 1
        while width < self.spacing:
            step = min(width, self.spacing - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        min_at_start = hashes[: -self.spacing] <= rolling_min[1:]
        return np.flatnonzero(
            min_at_start | (hashes[self.spacing :] < rolling_min[:-1])
        )
