"""L-BFGS optimizer for the linear models' smooth convex loss functions."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 8
_TOLERANCE = 1e-6


def minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_weights: int,
    max_iter: int,
) -> np.ndarray:
    """Return the weights found by L-BFGS with backtracking line search, starting from zero."""
    weights = np.zeros(n_weights)
    history = deque(maxlen=_HISTORY_SIZE)
    loss, gradient = loss_and_gradient(weights)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction *= step @ grad_delta / (grad_delta @ grad_delta)
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step

        while -gradient @ direction > _TOLERANCE * max(loss, 1):
            new_loss, new_gradient = loss_and_gradient(weights + direction)
            if new_loss <= loss + 1e-4 * gradient @ direction:
                break
            direction /= 2
        else:
            break
        history.append((direction, new_gradient - gradient))
        weights = weights + direction
        loss = new_loss
        gradient = new_gradient
    return weights
