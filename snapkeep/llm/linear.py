"""Small linear models fitted with NumPy on bounded samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def minimise(gradient: Callable[[np.ndarray], np.ndarray], size: int, smoothness: float, steps: int = 300) -> np.ndarray:
    """Accelerated descent from zero on a convex function whose gradient changes by at most ``smoothness``."""
    w = ahead = np.zeros(size)
    t = 1.0
    for _ in range(steps):
        new = ahead - gradient(ahead) / smoothness
        t, old = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead = new + (old - 1) / t * (new - w)
        w = new
    return w


def largest_eigenvalue(x: np.ndarray, turns: int = 20) -> float:
    """Of x'x, by power iteration; a little too large rather than too small."""
    v = np.ones(x.shape[1], x.dtype)
    for _ in range(turns):
        v = x.T @ (x @ (v / np.linalg.norm(v)))
    return 1.1 * float(np.linalg.norm(v)) + 1e-12
