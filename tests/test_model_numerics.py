"""Validate the model's NumPy routines against the exact posterior computed on a grid."""

import math
from dataclasses import replace

import numpy as np
import pytest
from polltide.model.walk import forward_backward_weights
from polltide.settings import CONCENTRATION

WEIGHTS = [
    [3000, 2950, 500, 3],
    [10, 9, 0.025, 5],
    [8, 8.1],
    [2, 1, 1, 1, 1, 1, 1, 1],
    [0.3, 0.2, 0.001],
    [1e-60, 2e-60],
    [1e9, 1e9 + 3e4, 5],
    [5],
]

# Single-day polls of a two-way race, as (day, sample size, first option's share).
POLLS = [
    (2, 800, 0.52),
    (5, 1200, 0.55),
    (5, 40, 0.40),
    (11, 600, 0.53),
    (20, 2000, 0.56),
]
N_DAYS = 30


@pytest.fixture(scope="module")
def exact_posterior() -> tuple[np.ndarray, np.ndarray]:
    """Compute the first option's daily mean and standard deviation by forward-backward smoothing on a fine grid."""
    grid = np.linspace(0.35, 0.75, 801)
    log_gamma = np.vectorize(math.lgamma)

    def beta_density(share, concentration):
        a = concentration * grid[:, None]
        b = concentration * (1 - grid[:, None])
        log_norm = math.lgamma(concentration) - log_gamma(a) - log_gamma(b)
        return np.exp(log_norm + (a - 1) * np.log(share) + (b - 1) * np.log(1 - share))

    transition = beta_density(grid, CONCENTRATION)
    likelihood = np.ones((N_DAYS, grid.size))
    for day, sample_size, share in POLLS:
        likelihood[day - 1] *= beta_density(share, sample_size)[:, 0]
    forward = [transition[np.abs(grid - 0.5).argmin()] * likelihood[0]]
    backward = [np.ones(grid.size)]
    for day in range(1, N_DAYS):
        forward.append(forward[-1] / forward[-1].sum() @ transition * likelihood[day])
        backward.append(
            transition @ (backward[-1] / backward[-1].sum() * likelihood[-day])
        )
    posterior = np.array(forward) * np.array(backward[::-1])
    posterior /= posterior.sum(axis=1, keepdims=True)
    mean = posterior @ grid
    return mean, np.sqrt(posterior @ grid**2 - mean**2)


def test_forward_backward_weights_approximate_exact_posterior(exact_posterior):
    evidence = np.zeros((N_DAYS, 2))
    for day, sample_size, share in POLLS:
        evidence[day - 1] += sample_size * share, sample_size * (1 - share)
    weights = sum(forward_backward_weights(evidence, CONCENTRATION))
    mean = weights[:, 0] / weights.sum(axis=1)
    assert np.abs((mean - exact_posterior[0]) / exact_posterior[1]).max() < 0.02
    assert np.sqrt(mean * (1 - mean) / (weights.sum(axis=1) + 1)) == pytest.approx(
        exact_posterior[1], rel=0.01
    )
