"""The Adam optimiser (Kingma and Ba, ICLR 2015)."""

import numpy as np


class Adam:
    """Applies Adam updates in place to a flat array of weights."""

    def __init__(self, weights, rate):
        self.weights = weights
        self.rate = rate
        self.steps = 0
        self.mean = np.zeros_like(weights)
        self.square = np.zeros_like(weights)

    def step(self, gradient):
        self.steps += 1
        buffer = gradient - self.mean
        self.mean += np.multiply(buffer, 0.1, out=buffer)
        np.subtract(np.square(gradient, out=buffer), self.square, out=buffer)
        self.square += np.multiply(buffer, 0.01, out=buffer)
        np.sqrt(
            np.multiply(self.square, 1 / (1 - 0.99**self.steps), out=buffer), out=buffer
        )
        np.divide(self.mean, np.add(buffer, 1e-6, out=buffer), out=buffer)
        self.weights -= np.multiply(
            buffer, self.rate / (1 - 0.9**self.steps), out=buffer
        )
