"""The design matrix and optimiser shared by the sparse linear models."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 10_000
_HISTORY_SIZE = 10
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``count`` rows, stored in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)

    def transposed_times(self, vector: np.ndarray, num_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one value per row."""
        return np.bincount(self.columns, self.values * vector[self.rows], num_columns)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
) -> np.ndarray:
    """Run L-BFGS until convergence. ``objective`` returns its value and gradient at a point."""
    point = initial_point
    history = deque(maxlen=_HISTORY_SIZE)
    value, gradient = objective(point)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_curvature(gradient, history)
        while True:
            new_value, new_gradient = objective(point + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
            step /= 2
        point = point + step
        if value - new_value <= _TOLERANCE * max(abs(value), 1):
            return point
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        value, gradient = new_value, new_gradient
    raise RuntimeError(f"the fit did not converge in {_MAX_ITERATIONS} iterations")


def _apply_inverse_curvature(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
