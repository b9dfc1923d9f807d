"""Helpers for processing Arrow string arrays as flat numpy buffers, in size-limited batches."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Python workers flush their buffered results once they reach this size.
FLUSH_BYTES = 16 << 20


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offsets of consecutive items with the given sizes, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    offsets[1:] = sizes
    return offsets.cumsum(out=offsets)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans between consecutive offsets; an empty segment sums to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def iter_batch_slices(
    values: pa.Array, max_size: int, overhead: int = 0
) -> Iterator[slice]:
    """Yield slices of a string or list array, each holding at most ``max_size`` bytes or list items.

    ``overhead`` is added to each value's size. A value that exceeds the limit gets its own slice.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = sizes_to_offsets(
        length_fn(values).cast(pa.int64()).fill_null(0).to_numpy() + overhead
    )
    start = 0
    while start < len(values):
        stop = max(
            start + 1, int(offsets.searchsorted(offsets[start] + max_size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and their offsets, from 0 to the total size. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying ``data``. This is the inverse of ``get_utf8_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
