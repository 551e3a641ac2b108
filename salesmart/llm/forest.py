"""Union of linked rows inside one task."""

from __future__ import annotations

import numpy as np


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the trees of ``a[i]`` and ``b[i]`` for every i; each row's root is its tree's smallest row.

    ``root`` maps every row to its root, as ``np.arange(n)`` does at the start.
    """
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            up = root[root]
            if (up == root).all():
                break
            root = up
