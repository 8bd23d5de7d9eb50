"""Conversions between Arrow list columns and NumPy arrays that avoid per-row Python objects."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Approximate number of values per chunk, sized so temporary arrays fit in the CPU cache.
CHUNK_VALUES = 16_384
# Approximate limit on values per chunk when computing offsets from all components at once.
OFFSET_VALUES = 8 * CHUNK_VALUES


def flat_values(column: pa.Array) -> np.ndarray:
    """Flatten a possibly nested list column into a 1-D array, preserving order."""
    while pa.types.is_list(column.type) or pa.types.is_large_list(column.type):
        column = column.flatten()
    return column.to_numpy(zero_copy_only=False)


def to_dense(column: pa.Array, *shape: int) -> np.ndarray:
    """Convert a list column whose rows all have ``shape`` to an ``(n_rows, *shape)`` array."""
    return flat_values(column).reshape(len(column), *shape)


def from_dense(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow column, treating the first axis as rows."""
    column = pa.array(values.reshape(-1))
    for axis in range(values.ndim - 1, 0, -1):
        column = to_list_array(
            column, np.full(np.prod(values.shape[:axis]), values.shape[axis])
        )
    return column


def lengths(column: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return column.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def to_list_array(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def chunks(
    n_rows: int, values_per_row: int, values_per_chunk: int = CHUNK_VALUES
) -> Iterator[slice]:
    """Yield consecutive row slices of about ``values_per_chunk`` values each."""
    step = max(1, values_per_chunk // values_per_row)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def group_row_indices(*columns: np.ndarray) -> Iterator[tuple[list, np.ndarray]]:
    """Group by equal-length key arrays and yield each distinct key with its row indices."""
    keys = np.stack(columns, axis=1)
    order = np.lexsort(columns)
    boundaries = np.flatnonzero((keys[order[1:]] != keys[order[:-1]]).any(axis=1)) + 1
    return (
        (keys[indices[0]].tolist(), indices)
        for indices in np.split(order, boundaries)
        if len(indices)
    )
