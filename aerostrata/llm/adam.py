"""Adam optimizer for training the small classifiers."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


class Adam:
    """Updates ``parameters`` in place (Kingma and Ba, 2015), decaying the learning rate to zero over ``steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ):
        self.parameters = parameters
        self.rate = learning_rate
        self.steps = steps
        self.taken = 0
        self.moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one Adam update to each parameter using its gradient."""
        step_size = self.rate * (1 - self.taken / self.steps)
        self.taken += 1
        step_size *= (1 - _SQUARE_DECAY**self.taken) ** 0.5 / (
            1 - _MEAN_DECAY**self.taken
        )
        for param, gradient, (first_moment, second_moment) in zip(
            self.parameters, gradients, self.moments, strict=True
        ):
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
