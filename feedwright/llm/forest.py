"""Reduce a task's edges to a spanning forest with union-find, so that a group of n duplicates yields n - 1 edges."""

import numpy as np


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges ``(left[i], right[i])`` in place into ``roots``, which maps each node to its component's minimum."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
