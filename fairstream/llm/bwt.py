"""Burrows-Wheeler transform (BWT), LCP array and suffix array for a collection of short strings.

The index is built column by column, from right to left. Each iteration inserts one more suffix of
every string at the position given by the last-to-first (LF) mapping, and updates the LCP values on
both sides of it (Cox, Garofalo, Rosone and Sciortino, "Lightweight LCP Construction for Very Large
Collections of Strings", 2016). The index is stored in bucket files that are only read and written
sequentially.

Each string may start at a different column offset, and a symbol is a byte paired with its column
modulo the number of buckets. Suffixes are bucketed by start column in the same way, so each
iteration rewrites only one bucket. A single bucket gives the standard BWT of the bytes. With more,
only suffixes in the same bucket are compared, which reduces the work proportionally.
"""

import uuid
from collections.abc import Iterator, Sequence
from typing import Self

import numpy as np
from pyarrow.fs import FileSystem

# One entry per suffix: the preceding byte plus one (0 at the start of a string), the longest common
# prefix (LCP) length with the previous suffix, and its id (column * string count + string index).
ENTRY = np.dtype([("symbol", "u2"), ("lcp", "u2"), ("suffix", "u4")])


class BucketStore:
    """Stores an index's bucket files in a temporary folder under ``parent_uri``, deleted on exit."""

    def __init__(self, parent_uri: str, n_buckets: int):
        self.count = n_buckets
        self._files, parent_path = FileSystem.from_uri(
            parent_uri.replace("s3a://", "s3://", 1)
        )
        self._folder = f"{parent_path}/piles-{uuid.uuid4().hex}"
        self._stored: set[int] = set()

    def __enter__(self) -> Self:
        self._files.create_dir(self._folder)
        return self

    def __exit__(self, *exc_info) -> None:
        self._files.delete_dir(self._folder)

    def put(self, bucket_id: int, entries: np.ndarray) -> None:
        """Write ``entries`` to a bucket file."""
        with self._files.open_output_stream(
            f"{self._folder}/{bucket_id}", None
        ) as stream:
            stream.write(entries.view(np.uint8))
        self._stored.add(bucket_id)

    def take(self, bucket_id: int) -> np.ndarray:
        """Read and delete a bucket file, or return an empty array if there is none."""
        if bucket_id not in self._stored:
            return np.empty(0, ENTRY)
        with self._files.open_input_file(f"{self._folder}/{bucket_id}") as stream:
            entries = np.frombuffer(stream.read_buffer(), ENTRY)
        self._files.delete_file(f"{self._folder}/{bucket_id}")
        self._stored.remove(bucket_id)
        return entries


def build_index(
    strings: Sequence[bytes], offsets: np.ndarray, store: BucketStore
) -> Iterator[np.ndarray]:
    """Index ``strings``, starting at the given column ``offsets``, and yield the final buckets."""
    n_strings = len(strings)
    ends = offsets + np.fromiter(map(len, strings), np.int64, n_strings)
    preceding = _preceding_symbols(strings, offsets, ends)
    empty_suffix_counts = [0] * store.count
    bucket = np.empty(0, ENTRY)
    active_rows = np.empty(0, np.int64)

    for column in range(ends.max(), offsets.min() - 1, -1):
        bucket_id = column % store.count
        ranks, prev_lcp, next_lcp = _extend_left(bucket, active_rows)
        # Insert the empty suffix of each string ending at this column. Empty suffixes sort first.
        new_string_ids = np.flatnonzero(ends == column)
        insert_at = empty_suffix_counts[bucket_id]
        empty_suffix_counts[bucket_id] += len(new_string_ids)
        extended_rows = empty_suffix_counts[bucket_id] + ranks
        rows = np.concatenate(
            [insert_at + np.arange(len(new_string_ids)), extended_rows]
        )
        suffix_ids = np.concatenate(
            [
                column * n_strings + new_string_ids,
                bucket["suffix"][active_rows] - n_strings,
            ]
        )

        bucket = _insert_blank_entries(store.take(bucket_id), rows)
        bucket["suffix"][rows] = suffix_ids
        bucket["symbol"][rows] = symbols = preceding[suffix_ids]
        has_next = extended_rows + 1 < len(bucket)
        bucket["lcp"][extended_rows[has_next] + 1] = next_lcp[has_next]
        bucket["lcp"][extended_rows] = prev_lcp
        store.put(bucket_id, bucket)
        active_rows = np.sort(rows[symbols > 0])[::-1]

    for bucket_id in range(store.count):
        yield store.take(bucket_id)


def _preceding_symbols(
    strings: Sequence[bytes], offsets: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the symbol preceding each suffix, indexed by suffix id."""
    grid = np.full((len(strings), ends.max() + 1), -1, dtype=np.int16)
    for row, string, offset in zip(grid, strings, offsets.tolist()):
        row[offset + 1 : offset + 1 + len(string)] = np.frombuffer(string, np.uint8)
    return (grid + 1).T.ravel()


def _extend_left(
    bucket: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend each suffix in ``rows`` by its preceding symbol. ``rows`` must be sorted descending.

    Returns the extended suffixes' ranks in the next bucket and their LCP lengths with the previous
    and next suffixes. Those neighbours come from the nearest rows with the same symbol.
    """
    if not len(rows):
        return rows, rows, rows
    symbols = np.ascontiguousarray(bucket["symbol"])
    lcp = np.append(bucket["lcp"], np.uint16(0))
    by_symbol = np.argsort(symbols, kind="stable")[
        len(bucket) - np.count_nonzero(symbols) :
    ]
    last_to_first = np.empty(len(bucket), dtype=np.int64)
    last_to_first[by_symbol] = np.arange(len(by_symbol))
    ranks = last_to_first[rows]

    def compute_extended_lcp(
        start_rows: np.ndarray, end_rows: np.ndarray
    ) -> np.ndarray:
        # Rows are descending, so the reduceat slices between query ranges are empty and add no work.
        min_lcp = np.minimum.reduceat(
            lcp, np.column_stack([start_rows, end_rows]).ravel() + 1
        )[::2]
        return (min_lcp + 1) * (
            (start_rows < end_rows) & (symbols[start_rows] == symbols[end_rows])
        )

    prev_rows = by_symbol[ranks - 1]
    next_rows = by_symbol.take(ranks + 1, mode="clip")
    return (
        ranks,
        compute_extended_lcp(prev_rows, rows),
        compute_extended_lcp(rows, next_rows),
    )


def _insert_blank_entries(entries: np.ndarray, blank_rows: np.ndarray) -> np.ndarray:
    """Copy ``entries`` in order, inserting zeroed entries at the output positions ``blank_rows``."""
    is_existing = np.ones(len(entries) + len(blank_rows), dtype=bool)
    is_existing[blank_rows] = False
    merged = np.zeros(len(is_existing), dtype=np.uint64)
    merged[is_existing] = entries.view(np.uint64)
    return merged.view(ENTRY)
