"""A compact hash set of the word n-grams in benchmark items, with exact match verification."""

from collections.abc import Sequence
from itertools import count, repeat
from typing import NamedTuple

import numpy as np

from fairstream.llm.words import tokenize_words

ItemId = int | str


class WindowSet(NamedTuple):
    """An index of distinct word windows, sorted by ``hashes``.

    ``vocabulary`` maps words to token ids starting at 1. Window i is
    ``words[starts[i]:][:lengths[i]]``, and ``owners[bounds[i]:bounds[i + 1]]`` are the indices into
    ``item_ids`` of the items that contain it. ``sizes`` lists the distinct window lengths.
    """

    vocabulary: dict[bytes, int]
    words: np.ndarray
    multiplier: np.uint64
    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    sizes: list[int]
    bounds: np.ndarray
    owners: np.ndarray
    item_ids: list[ItemId | None]

    def hits(self, words: Sequence[bytes]) -> tuple[np.ndarray, set[ItemId]]:
        """Return a mask of the words covered by an indexed window, and the matching item ids."""
        token_ids = np.fromiter(
            map(self.vocabulary.get, words, repeat(0)), np.uint64, len(words)
        )
        is_hit = np.zeros(len(words), dtype=bool)
        item_indices = set()
        hashes = np.zeros(len(words) + 1, dtype=np.uint64)
        for size in range(1, max(self.sizes, default=0) + 1):
            hashes = hashes[:-1] * self.multiplier + token_ids[size - 1 :]
            if size not in self.sizes:
                continue
            entries = np.searchsorted(self.hashes[:-1], hashes)
            positions = np.flatnonzero(self.hashes[entries] == hashes)
            if len(positions):
                positions = self._verified(token_ids, size, positions, entries)
                is_hit[positions[:, None] + np.arange(size)] = True
                for entry in set(entries[positions].tolist()):
                    item_indices.update(
                        self.owners[
                            self.bounds[entry] : self.bounds[entry + 1]
                        ].tolist()
                    )
        return is_hit, {self.item_ids[index] for index in item_indices} - {None}

    def _verified(
        self,
        token_ids: np.ndarray,
        size: int,
        positions: np.ndarray,
        entries: np.ndarray,
    ) -> np.ndarray:
        """Filter ``positions`` to exact token matches, discarding hash collisions."""
        positions = positions[self.lengths[entries[positions]] == size]
        for offset in range(size):
            expected = self.words[self.starts[entries[positions]] + offset]
            positions = positions[token_ids[positions + offset] == expected]
        return positions


def index_windows(
    items: Sequence[tuple[ItemId | None, bytes]], window_words: int
) -> WindowSet:
    """Index all windows of ``window_words`` words in the items. A shorter item is one window."""
    vocabulary, encoded_items = {}, []
    for _, text in items:
        item_token_ids = (
            vocabulary.setdefault(word, len(vocabulary) + 1)
            for word in tokenize_words(text)
        )
        encoded_items.append(np.fromiter(item_token_ids, np.uint32))
    token_ids = np.concatenate([np.empty(0, np.uint32), *encoded_items])
    token_counts = np.array(list(map(len, encoded_items)), dtype=np.int32)
    token_to_item = np.repeat(np.arange(len(items), dtype=np.int32), token_counts)
    item_window_sizes = token_counts.clip(max=window_words)
    last_start = np.cumsum(token_counts) - item_window_sizes
    starts = np.flatnonzero(
        np.arange(len(token_ids)) <= last_start[token_to_item]
    ).astype(np.int32)
    item_indices = token_to_item[starts]
    lengths = item_window_sizes[item_indices]

    multiplier, hashes, first_indices, inverse = _find_collision_free_hash(
        token_ids, starts, lengths
    )
    return WindowSet(
        vocabulary,
        token_ids,
        multiplier,
        hashes,
        starts[first_indices],
        lengths[first_indices],
        sizes=np.unique(lengths).tolist(),
        bounds=np.append(0, np.cumsum(np.bincount(inverse))),
        owners=item_indices[np.argsort(inverse)],
        item_ids=[item_id for item_id, _ in items],
    )


def _find_collision_free_hash(
    token_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple:
    """Return a collision-free multiplier, the distinct hashes, and their first/inverse indices."""

    def get_tokens_at(offset: int) -> np.ndarray:
        return token_ids.take(starts + offset, mode="clip") * (offset < lengths)

    offsets = range(lengths.max(initial=0))
    for attempt in count():
        multiplier = np.random.default_rng(attempt).integers(
            2**64, dtype=np.uint64
        ) | np.uint64(1)
        hashes = np.zeros(len(starts), dtype=np.uint64)
        for tokens in map(get_tokens_at, offsets):
            hashes = np.where(tokens > 0, hashes * multiplier + tokens, hashes)
        distinct, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        if all(
            np.array_equal(tokens, tokens[first_indices][inverse])
            for tokens in map(get_tokens_at, offsets)
        ):
            return multiplier, distinct, first_indices, inverse
