"""Helpers for the Arrow batches that tasks receive."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Join consecutive batches into larger ones of about ``rows`` rows."""
    pending, size = [], 0
    for batch in batches:
        pending.append(batch)
        size += len(batch)
        if size >= rows:
            yield pa.concat_batches(pending)
            pending, size = [], 0
    if size:
        yield pa.concat_batches(pending)


def factorize_groups(
    batch: pa.RecordBatch, by: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Each row's group number, counted from 0, and the position of one row of each group."""
    numbers = np.zeros(len(batch), dtype=np.int64)
    for name in by:
        values = batch[name].dictionary_encode("encode")
        combined = numbers * len(values.dictionary) + values.indices.to_numpy()
        numbers = (
            pa.array(combined).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
    examples = np.empty(numbers.max() + 1, dtype=np.int64)
    examples[numbers] = np.arange(len(batch))
    return numbers, examples
