"""Memory layout helpers that speed up NumPy operations without changing any values."""

import math

import numpy as np

CACHE_LINE_BYTES = 64


def allocate_aligned(
    shape: tuple[int, ...], dtype: type, fill: np.ndarray | float | None = None
) -> np.ndarray:
    """Allocate a cache-line-aligned array, so that vector loads and stores do not cross cache line boundaries."""
    buffer = np.empty(
        math.prod(shape) * np.dtype(dtype).itemsize + CACHE_LINE_BYTES, np.uint8
    )
    array = np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % CACHE_LINE_BYTES)
    if fill is not None:
        array[...] = fill
    return array


def as_row_view(array: np.ndarray) -> np.ndarray:
    """View the last axis as a single void item, which NumPy copies faster than a short row of numbers."""
    return array.view(f"V{array.shape[-1] * array.itemsize}")[..., 0]
