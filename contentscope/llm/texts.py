"""Arrow string columns as plain byte arrays, and rolling hashes over them."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that numpy works on at once; a longer text is taken alone.
SLICE_BYTES = 1 << 18

_FACTOR = 6364136223846793005
_INVERSE = pow(_FACTOR, -1, 1 << 64)
#: Powers of the factor and its inverse that are kept; those for longer sequences are worked out each time.
_KEPT_POWERS = 1 << 19


@lru_cache(maxsize=2)
def _kept_powers(factor: int) -> np.ndarray:
    return _powers(factor, _KEPT_POWERS)


def _powers(factor: int, size: int) -> np.ndarray:
    steps = np.full(size, factor, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps, out=steps)


def release_memory() -> None:
    """Gives freed memory back to the system.

    Spark keeps Python workers for later tasks. What they hold on to counts
    against the executor's limit even while they idle.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some systems have it
    if trim:
        trim(0)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts back to back, and the offsets at which each begins and ends; nulls are empty."""
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), offsets


def text_slices(column: pa.Array, at_most: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``text_bytes`` in runs of whole texts of about ``at_most`` bytes, with offsets from 0."""
    data, offsets = text_bytes(column)
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + at_most, "right")) - 1)
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class RollingHash:
    """Polynomial hashes modulo 2**64 of any stretches of a sequence, all from one running sum."""

    def __init__(self, values: np.ndarray) -> None:
        size = len(values) + 1
        up, self._down = (_kept_powers(factor) if size <= _KEPT_POWERS else _powers(factor, size) for factor in (_FACTOR, _INVERSE))
        self._sums = np.zeros(size, np.uint64)
        np.cumsum(values * up[:size - 1], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._down[start]
