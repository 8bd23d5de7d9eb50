"""Flat NumPy views of ragged data, and 64-bit hashes over them, for use inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from mixwell.functions.arrow import chunks
from mixwell.functions.draws import splitmix64_mix

_HASH_BASE = 0x9E3779B97F4A7C15
_RANGES_PER_STEP = 65_536


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes begin, followed by their total."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """The group of every member of consecutive groups of these sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for every start and size, one after the other."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def slices_by_weight(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive row ranges of about ``budget`` total weight, each with at least one row."""
    bounds = sizes_to_bounds(weights)
    count = max(1, round(bounds[-1] / budget))
    starts = run_starts(bounds[:-1] * count // max(bounds[-1], 1)).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column without nulls, and the bounds of its rows in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_byte_buffer(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``raw_bytes``, as a binary column that shares the memory of ``data``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """A hash of ordered pairs."""
    return splitmix64_mix(
        first.astype(np.uint64) * _HASH_BASE + np.asarray(second).astype(np.uint64)
    )


def range_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """A Karp-Rabin hash of every ``values[start:end]``, for ascending starts.

    Each is a difference of two running sums, so its cost does not depend on its length.
    """
    hashes = np.empty(len(starts), np.uint64)
    for step in chunks(len(starts), 1, _RANGES_PER_STEP):
        origin = starts[step][0]
        low = starts[step] - origin
        high = ends[step] - origin
        span = int(high.max())
        powers = np.cumprod(np.full(span + 1, _HASH_BASE, np.uint64))
        sums = np.zeros(span + 1, np.uint64)
        np.cumsum(values[origin : origin + span] * powers[:span], out=sums[1:])
        aligned = (
            (sums[high] - sums[low])
            * powers[span - low]
            * pow(_HASH_BASE, -span, 2**64)
        )
        hashes[step] = splitmix64_mix(aligned + (high - low).astype(np.uint64))
    return hashes
