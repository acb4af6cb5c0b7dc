"""Limited-memory BFGS (L-BFGS) optimizer used to fit the tagger and the language classifiers."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 8
_TOLERANCE = 1e-5


def minimize(
    objective: Objective, initial_point: np.ndarray, iterations: int
) -> np.ndarray:
    """Find the minimizer of a smooth convex ``objective``, which must return its value and gradient."""
    point, (value, gradient) = initial_point, objective(initial_point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(iterations):
        direction = _search_direction(gradient, history)
        for n_backtracks in range(30):
            step = direction / 2**n_backtracks
            new_value, new_gradient = objective(point + step)
            if new_value <= value + 1e-4 * np.vdot(gradient, step):
                break
        else:
            break
        if np.vdot(step, new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        improvement = value - new_value
        point = point + step
        value = new_value
        gradient = new_gradient
        if improvement <= _TOLERANCE * abs(value):
            break
    return point


def _search_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction by two-loop recursion over recent steps and gradient differences."""
    if not history:
        return -gradient / max(1.0, float(np.linalg.norm(gradient)))
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= np.vdot(step, grad_diff) / np.vdot(grad_diff, grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)
        ) * step
    return direction
