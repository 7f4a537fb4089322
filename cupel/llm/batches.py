"""Utilities for slicing and regrouping Arrow batches to keep a task's memory usage bounded."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_SLICE_BYTES = 2**20
# Fixed per-row overhead, so that empty texts also count toward the slice size.
_ROW_OVERHEAD_BYTES = 64


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Slice items by start offset into ``target_size`` buckets, never splitting a large item."""
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    return (
        slice(start, stop)
        for start, stop in pairwise(find_run_boundaries(starts // target_size))
    )


def slice_texts_by_size(
    texts: pa.Array, target_bytes: int = _MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Return slices of about ``target_bytes`` each, without splitting any text."""
    return slice_by_size(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, target_bytes
    )


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Convert an Arrow string array to a list of UTF-8 byte strings."""
    return texts.cast(pa.large_binary()).to_pylist()


def find_run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the end of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def find_group_boundaries(
    rows: pa.RecordBatch | pa.Table, keys: Sequence[str]
) -> np.ndarray:
    """Apply ``find_run_boundaries`` to the key columns, which must be numeric and non-null."""
    return find_run_boundaries(*(rows[key].to_numpy() for key in keys))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch sorted input so that no group is split. Each group must be of bounded size."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        if (
            last_group_start := table.num_rows
            and find_group_boundaries(table, keys)[-2]
        ):
            yield table.slice(0, last_group_start)
        buffered = table.slice(last_group_start).to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def iter_key_runs(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple]:
    """Yield (key values, rows) runs from sorted batches. A large group may span several runs."""
    for batch in batches:
        for start, stop in pairwise(find_group_boundaries(batch, keys)):
            yield tuple(batch[key][start].as_py() for key in keys), batch[start:stop]
