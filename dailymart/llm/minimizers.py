"""Sampling of sequences so that equal stretches keep equal samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def sliding(op: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """``op`` (minimum or maximum) over each ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values, span = op(values[:-span], values[span:]), 2 * span
    rest = width - span
    return op(values[: len(values) - rest], values[rest:]) if rest else values


def lowest_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places whose hash is the lowest of some ``width`` neighbours: about two in ``width``.

    Any ``width`` neighbours hold such a place, and equal neighbours the same one.
    """
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    edge = np.zeros(width - 1, hashes.dtype)
    lowest = sliding(np.minimum, hashes, width)
    return np.flatnonzero(sliding(np.maximum, np.r_[edge, lowest, edge], width) == hashes)
