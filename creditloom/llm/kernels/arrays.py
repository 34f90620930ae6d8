"""Helpers for ragged arrays (flat values plus offsets) and Arrow/NumPy conversion."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def group_rows_by_key(keys: np.ndarray) -> dict[int, np.ndarray]:
    """Map each key to its row indices, in their original order. Keys must be non-negative."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(changes(keys[order]))
    return dict(zip(keys[order[starts]].tolist(), np.split(order, starts[1:])))


def min_per_key(keys: pa.Array, values: np.ndarray) -> np.ndarray:
    """Return, for each row, the minimum integer value among rows with the same key."""
    encoded = keys.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_values = np.full(
        len(encoded.dictionary), np.iinfo(values.dtype).max, values.dtype
    )
    np.minimum.at(min_values, codes, values)
    return min_values[codes]


def lookup_positions(
    values: np.ndarray | pa.Array, value_set: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return (
        pc.index_in(pa.array(values), value_set=pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
    )


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and row lengths of a list column, treating nulls as empty."""
    lengths = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), lengths


def to_padded_matrix(column: pa.Array, width: int, dtype: type) -> np.ndarray:
    """Convert a list column to a matrix, right-padding shorter rows with zeros."""
    values, lengths = flatten_values(column)
    matrix = np.zeros((len(column), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def to_list_column(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; a larger row gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 19, max_rows: int = 1 << 13
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their ``text`` column to keep intermediate arrays small."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for rows in slice_by_size(np.maximum(sizes, max_bytes // max_rows), max_bytes):
            yield batch[rows]
