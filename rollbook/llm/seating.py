"""Vectorised sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

With discount ``d``, the total weight of all seating arrangements of ``c`` customers at ``t`` tables
is the generalised Stirling number ``S_d(c, t)``. Conditional on the rest of the model, each
additional table contributes the same factor, so ``t`` has probability proportional to
``S_d(c, t) * table_weight**t``. Predictions depend on the arrangement only through ``t`` (Buntine
and Hutter, "A Bayesian view of the Poisson-Dirichlet process", 2010).
"""

from __future__ import annotations

import numpy as np

from rollbook.llm.arrays import find_run_offsets

# Tabulate Stirling numbers up to this customer count; use a saddle-point approximation above it.
TABULATED_CUSTOMERS = 256

_BISECTIONS = 48


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Build a lookup table of ``log S_d(c, t)`` for ``c`` up to ``max_customers``."""
    lookup = np.full((max_customers + 1, max_customers + 1), -np.inf)
    lookup[0, 0] = 0.0
    for c in range(max_customers):
        prev_row = lookup[c]
        existing_table_term = prev_row[1 : c + 1] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        lookup[c + 1, 1 : c + 1] = np.logaddexp(existing_table_term, prev_row[:c])
        lookup[c + 1, c + 1] = 0.0
    return lookup


def _sample_tabulated(
    log_stirling_row: np.ndarray, log_weight: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    logits = (
        log_stirling_row[:, None]
        + np.arange(len(log_stirling_row))[:, None] * log_weight
    )
    cumulative = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
    return 1 + (cumulative < rng.random(len(log_weight)) * cumulative[-1]).sum(axis=0)


def _sample_saddle_point(
    customers: np.ndarray,
    log_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts from a binomial around ``table_weight * (1 - (1 - z)**d) / d``.

    The saddle point ``z`` solves ``table_weight * z * (1 - z)**(d - 1) = customers``.
    """
    target = np.log(customers) - log_weight
    step = (np.abs(target) + 1) / (1 - discount)
    logit = np.zeros(len(customers))
    for _ in range(_BISECTIONS):
        step = step / 2
        logit -= step * np.sign(logit - discount * np.logaddexp(0, logit) - target)
    new_table_prob = (
        -np.expm1(-discount * np.logaddexp(0, logit)) / discount * np.exp(-target)
    )
    return 1 + rng.binomial(customers - 1, np.clip(new_table_prob, 0, 1))


def sample_table_counts(
    customers: np.ndarray,
    table_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the number of occupied tables for each dish, given its customer count."""
    tables = np.ones(len(customers), np.int64)
    to_sample = np.flatnonzero(customers > 1)
    buckets = np.minimum(customers[to_sample], TABULATED_CUSTOMERS + 1).astype(
        np.uint16
    )
    order = np.argsort(buckets, kind="stable")
    bounds = find_run_offsets(buckets[order])
    stirling = log_stirling(
        min(int(buckets.max(initial=1)), TABULATED_CUSTOMERS), discount
    )
    for start, end in zip(bounds, bounds[1:]):
        indices = to_sample[order[start:end]]
        count = int(buckets[order[start]])
        log_weight = np.log(np.maximum(table_weight[indices], np.finfo(float).tiny))
        if count <= TABULATED_CUSTOMERS:
            tables[indices] = _sample_tabulated(
                stirling[count, 1 : count + 1], log_weight, rng
            )
        else:
            tables[indices] = _sample_saddle_point(
                customers[indices], log_weight, discount, rng
            )
    return tables
