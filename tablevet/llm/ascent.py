"""Gradient ascent for small models fitted on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def maximise(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Run gradient ascent with Adam (Kingma and Ba) and linear learning rate decay to zero."""
    params = initial_params.astype(float)
    grad_avg = 0.0
    grad_sq_avg = 0.0
    for step in range(1, steps + 1):
        grad = grad_fn(params)
        grad_avg = 0.9 * grad_avg + 0.1 * grad
        grad_sq_avg = 0.99 * grad_sq_avg + 0.01 * grad**2
        update = (
            grad_avg
            / (1 - 0.9**step)
            / (np.sqrt(grad_sq_avg / (1 - 0.99**step)) + 1e-6)
        )
        params += rate * (1 - step / steps) * update
    return params
