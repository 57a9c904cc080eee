"""Adam optimiser for small models fitted on bounded samples."""

from collections.abc import Callable

import numpy as np

Parameters = dict[str, np.ndarray]


def minimize(
    gradient_fn: Callable[[Parameters], Parameters],
    initial_params: Parameters,
    steps: int,
    rate: float,
) -> Parameters:
    """Run ``steps`` Adam updates, decaying the learning rate linearly from ``rate`` towards 0."""
    params = {name: value.copy() for name, value in initial_params.items()}
    first_moment = {
        name: np.zeros_like(value) for name, value in initial_params.items()
    }
    second_moment = {
        name: np.zeros_like(value) for name, value in initial_params.items()
    }
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - step / (steps + 1)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, grad in gradient_fn(params).items():
            first_moment[name] += 0.1 * (grad - first_moment[name])
            second_moment[name] += 0.01 * (grad**2 - second_moment[name])
            params[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return params


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * x)
