"""Blocked Gibbs sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend on a dish's seating arrangement only through its table count. Given a new-table weight ``a``, the
probability that ``c`` customers occupy ``t`` tables is proportional to ``S(c, t) * a ** t``, where the generalised
Stirling number ``S`` sums the weights of all such arrangements (Teh, 2006). Sampling ``t`` directly mixes much faster
than resampling one customer at a time.
"""

from __future__ import annotations

import numpy as np

# Sampling is exact up to this customer count. Above it, the mean and variance come from a saddle-point approximation.
MAX_EXACT_CUSTOMERS = 512
_MAX_CELLS = 1 << 20


def log_stirling(discount: float, max_customers: int) -> np.ndarray:
    """Compute ``log S(c, t)`` as a ``[c, t]`` matrix, by recurrence on whether a customer opens or joins a table."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[0, 0] = 0.0
    for n in range(max_customers):
        occupied = slice(1, n + 1)
        log_join_weights = (
            np.log(n - discount * np.arange(1, n + 1)) + log_s[n, occupied]
        )
        log_s[n + 1, 1:] = log_s[n, :-1]
        log_s[n + 1, occupied] = np.logaddexp(log_s[n + 1, occupied], log_join_weights)
    return log_s


def sample_table_counts(
    customer_counts: np.ndarray, weights: np.ndarray, discount: float, seeds: np.ndarray
) -> np.ndarray:
    """Sample the table count of each dish. The result is deterministic given ``seeds``, 64 random bits per dish."""
    table_counts = np.minimum(customer_counts, 1)
    log_s = log_stirling(discount, MAX_EXACT_CUSTOMERS)
    for width in 1 << np.arange(1, MAX_EXACT_CUSTOMERS.bit_length()):
        bucket_indices = np.flatnonzero(
            (customer_counts > width // 2) & (customer_counts <= width)
        )
        for batch in np.array_split(
            bucket_indices, 1 + len(bucket_indices) * width // _MAX_CELLS
        ):
            logits = log_s[:, 1 : width + 1].T[:, customer_counts[batch]] + np.outer(
                range(width), np.log(weights[batch])
            )
            cumulative_mass = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
            table_counts[batch] += (
                cumulative_mass < seeds[batch] / 2.0**64 * cumulative_mass[-1]
            ).sum(axis=0)

    approx_indices = np.flatnonzero(customer_counts > MAX_EXACT_CUSTOMERS)
    for dish, n_trials, success_prob in zip(
        approx_indices,
        *_extra_table_binomial_params(
            customer_counts[approx_indices], weights[approx_indices], discount
        ),
    ):
        table_counts[dish] += np.random.default_rng(seeds[dish]).binomial(
            n_trials, success_prob
        )
    return np.minimum(table_counts, customer_counts)


def _extra_table_binomial_params(
    customer_counts: np.ndarray, weights: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parameters ``(n, p)`` of a binomial approximation to the number of tables beyond the first.

    Seating arrangements have the generating function ``exp(a / d * (1 - y ** d))`` in ``1 - y``. Its saddle point for
    ``c`` customers satisfies ``a * (1 - y) * y ** (d - 1) = c``, which is solved by bisection on ``log y``.
    """
    extra_customers = customer_counts - 1
    low = np.full(len(customer_counts), -500.0)
    high = np.zeros(len(customer_counts))
    for _ in range(70):
        log_y = (low + high) / 2
        exceeds_target = (
            -weights * np.expm1(log_y) * np.exp((discount - 1) * log_y)
            > extra_customers
        )
        low = np.where(exceeds_target, log_y, low)
        high = np.where(exceeds_target, high, log_y)
    mean = -weights / discount * np.expm1(discount * low)
    success_prob = np.clip(
        extra_customers * np.exp(low) / (1 + discount * np.expm1(low)) / mean, 1e-6, 1
    )
    n_trials = np.ceil(mean / success_prob)
    return n_trials.astype(np.int64), mean / n_trials
