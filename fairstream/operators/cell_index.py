"""A compact index of sketch cells for broadcast lookups."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairstream.operators.joins import can_broadcast

# Bytes per cell while building the index; the finished index uses half as much.
CELL_BYTES = 32


class CellIndex(NamedTuple):
    """Counters for all feeds, sorted by key. A key is the feed's base offset plus a slot."""

    feeds: pa.Array
    slots_per_feed: int
    keys: np.ndarray
    running_totals: np.ndarray

    def origins(self, feed: pa.Array) -> np.ndarray:
        """Return each feed's base offset (the key of slot 0). Unknown feeds get an empty range."""
        feed_indices = pc.index_in(feed, self.feeds).fill_null(len(self.feeds))
        return feed_indices.to_numpy().astype(np.int64) * self.slots_per_feed

    def at(self, keys: np.ndarray) -> np.ndarray:
        """Return the counter for each key, or 0 if the key is missing."""
        idx = self.keys.searchsorted(keys)
        return (
            self.running_totals[idx + (self.keys[idx] == keys)]
            - self.running_totals[idx]
        )

    def below(self, keys: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of the counters at each key."""
        return self.running_totals[self.keys.searchsorted(keys)]


def feed_join_key() -> Column:
    """Build a null-safe join key from ``feed``. As in ``CellIndex``, null is a feed of its own."""
    return F.concat_ws("=", F.lit("feed"), "feed")


def can_broadcast_index(cells: DataFrame) -> bool:
    """Count the materialised cells and return whether they fit within the broadcast limit."""
    return can_broadcast(cells, CELL_BYTES)


def broadcast_index(
    cells: DataFrame, slot: Column, slots_per_feed: int
) -> Callable[[], CellIndex]:
    """Build and broadcast a cell index by ``slot``, which must be unique within each feed.

    ``cells`` must pass ``can_broadcast_index``. Returns a function that tasks call to get the index.
    """
    table = cells.select("feed", slot.alias("slot"), "counter").toArrow()
    feeds = pc.unique(table["feed"])
    feed_indices = pc.index_in(table["feed"], feeds).to_numpy().astype(np.int64)
    keys = feed_indices * slots_per_feed + table["slot"].to_numpy()
    order = keys.argsort()
    # Append a sentinel key with a zero count to keep every binary search result in bounds.
    keys = np.append(keys[order], np.iinfo(np.int64).max)
    prefix_sums = np.pad(table["counter"].to_numpy()[order], 1).cumsum()
    # Broadcast only plain data so executors can deserialise it without this package installed.
    fields = cells.sparkSession.sparkContext.broadcast(
        (feeds, slots_per_feed, keys, prefix_sums)
    )
    return lambda: CellIndex(*fields.value)
