"""Adam optimizer for training the small models."""

from collections.abc import Callable, Sequence

import numpy as np

_DECAY, _SQUARE_DECAY = 0.9, 0.99


def minimize(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update ``parameters`` in place with Adam (Kingma and Ba, 2015).

    The learning rate decays linearly from ``rate`` to 0.
    """
    first_moments = [np.zeros_like(param) for param in parameters]
    second_moments = [np.zeros_like(param) for param in parameters]
    for step in range(1, steps + 1):
        bias_correction = (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _DECAY**step)
        step_size = rate * (1 - (step - 1) / steps) * bias_correction
        for param, m, v, gradient in zip(
            parameters, first_moments, second_moments, gradient_fn()
        ):
            m += (1 - _DECAY) * (gradient - m)
            v += (1 - _SQUARE_DECAY) * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
