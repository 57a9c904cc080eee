"""Split texts into fragments so that identical windows fall in fragments with the same key.

A window's anchor is its minimizer: the substring, one third of the window's length, with the
smallest hash (leftmost on ties). It depends only on the window's bytes. A fragment spans a run of
consecutive windows with the same anchor, so every window belongs to exactly one fragment.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

# ``indent`` is the offset that aligns fragment anchors. Each row encodes ``copies`` consecutive
# identical fragments, as found in periodic text; the last starts ``stretch`` bytes after the first.
FRAGMENT_SCHEMA = "key bigint, digest binary, indent int, size int, start int, stretch int, copies bigint"

# Number of windows processed per chunk when selecting anchors.
WINDOWS_PER_CHUNK = 1 << 16

# Odd base of the polynomial hash used to rank substrings.
HASH_BASE = 0x9E3779B97F4A7C15

POSITION_MASK = np.uint64(0xFFFFFFFF)


class Fragmenter:
    """Splits texts into fragments using a sliding window of ``window`` bytes."""

    def __init__(self, window: int):
        self.window = window
        self.anchor = max(1, window // 3)
        max_chunk_bytes = WINDOWS_PER_CHUNK + window
        self._powers = np.cumprod(np.full(max_chunk_bytes, HASH_BASE, dtype=np.uint64))
        self._positions = np.arange(max_chunk_bytes, dtype=np.uint64)

    def fragments(self, text: bytes) -> Iterator[tuple]:
        """Yield ``FRAGMENT_SCHEMA`` rows in text order. Text shorter than a window yields none."""
        for content, group in groupby(
            self._cut(text), key=lambda fragment: fragment[0]
        ):
            _, start, anchor_offset = next(group)
            n_duplicates = sum(1 for _ in group)
            key = xxh3_64_intdigest(
                content[anchor_offset : anchor_offset + self.anchor]
            ) - (1 << 63)
            indent = self.window - self.anchor - anchor_offset
            last_copy_offset = n_duplicates * (len(content) - self.window + 1)
            yield key, xxh3_128_digest(content), indent, len(
                content
            ), start, last_copy_offset, 1 + n_duplicates

    def _cut(self, text: bytes) -> Iterator[tuple[bytes, int, int]]:
        """Yield each fragment's bytes, offset in the text and anchor offset within the fragment."""
        for offset in range(0, len(text) - self.window + 1, WINDOWS_PER_CHUNK):
            chunk = text[offset : offset + WINDOWS_PER_CHUNK + self.window - 1]
            anchors = self._anchors(np.frombuffer(chunk, np.uint8))
            starts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()]
            stops = [*starts[1:], len(anchors)]
            for start, stop, anchor in zip(starts, stops, anchors[starts].tolist()):
                yield chunk[
                    start : stop + self.window - 1
                ], offset + start, anchor - start

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return the start position of each window's anchor."""
        prefix_sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        n_hashes = len(data) - self.anchor + 1
        # Descending powers cancel the ascending ones, making each hash independent of its position.
        hashes = (prefix_sums[self.anchor :] - prefix_sums[:n_hashes]) * self._powers[
            ::-1
        ][:n_hashes]
        rolling_min = (hashes & ~POSITION_MASK) | self._positions[:n_hashes]
        n_covered = 1
        n_candidates = self.window - self.anchor + 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            n_covered += step
        return rolling_min & POSITION_MASK
