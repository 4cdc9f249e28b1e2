"""Executor-side helpers for splitting Arrow batches to a bounded size and converting them to and from NumPy."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallylake.llm.arrays import lengths_to_offsets, run_start_mask

Batches = Iterator[pa.RecordBatch]

MEGABYTE = 2**20


def byte_lengths(column: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for null."""
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)


def slice_by_bytes(column: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return consecutive row slices that each hold at most `max_bytes`, plus one value of any size."""
    chunk_ids = lengths_to_offsets(byte_lengths(column))[:-1] // max_bytes
    boundaries = [*np.flatnonzero(run_start_mask(chunk_ids)).tolist(), len(column)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = MEGABYTE
) -> Batches:
    """Split batches so that each holds at most `max_bytes` of `column`, plus one value of any size."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch[column], max_bytes)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Batches:
    """Regroup rows sorted by an integer key into batches of about `target_rows`, keeping each key in one batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        pending = pa.concat_batches([*buffered, batch])
        keys = pending[key].to_numpy()
        start = 0
        while start + target_rows < len(keys) and keys[start + target_rows] != keys[-1]:
            end = int(np.searchsorted(keys, keys[start + target_rows], side="right"))
            yield pending[start:end]
            start = end
        buffered = [pending[start:]]
    yield from (batch for batch in buffered if batch.num_rows)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary column. The column must have no nulls."""
    column = column.cast(pa.large_binary())
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per sequence."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_lists(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and offsets of a list column. Null lists are treated as empty."""
    return column.flatten(), lengths_to_offsets(
        pc.list_value_length(column).fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
