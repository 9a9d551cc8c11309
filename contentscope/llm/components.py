"""Components of small graphs, inside a task."""

from __future__ import annotations

import numpy as np


def local_roots(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """The smallest node that each of ``n`` nodes reaches by the links ``left[i]``-``right[i]``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        after = root.copy()
        np.minimum.at(after, left, low)
        np.minimum.at(after, right, low)
        after = after[after]
        if np.array_equal(after, root):
            return root
        root = after
