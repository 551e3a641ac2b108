"""Small helpers for Arrow-batched functions over text columns."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_ROWS = 64


def utf8(texts: pa.Array) -> Iterator[bytes | None]:
    """The texts of an Arrow column as UTF-8 bytes, copied out a few rows at a time."""
    for start in range(0, len(texts), _ROWS):
        yield from texts.slice(start, _ROWS).cast(pa.large_binary()).to_pylist()
    return_memory()


def return_memory() -> None:
    """Give freed memory back to the system: a worker's heap otherwise stays as large as its largest batch."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:  # only some C libraries have it
        trim(0)


def mix(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """Combine 64-bit hashes, order-sensitive, with a multiply-and-shift finaliser."""
    h = (a * np.uint64(0x9E3779B97F4A7C15)) ^ np.asarray(b, dtype=np.uint64)
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))
