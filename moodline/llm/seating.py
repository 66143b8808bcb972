"""Random draws for Gibbs sampling of the Pitman-Yor Chinese restaurant process.

Each draw is a stateless, deterministic function of a 64-bit key. Any task can reproduce it, and
results are unaffected by retries or repartitioning.
"""

from __future__ import annotations

from functools import partial

import numpy as np

# Table counts are sampled from exact Stirling numbers for dishes with up to this many customers.
# Just above it, the approximate mean is off by a few percent; the error shrinks as counts grow.
MAX_EXACT_CUSTOMERS = 96

# Above this mean, a binomial table count is well approximated by a normal distribution.
_SMALL_TABLE_COUNT = 16
_DISHES_PER_BATCH = 2**15
_NEWTON_STEPS = 6


def mix_keys(keys: np.ndarray, salt: int | np.ndarray) -> np.ndarray:
    """Derive decorrelated keys from `keys` and `salt` using the SplitMix64 finaliser."""
    mixed = keys * np.uint64(0x9E3779B97F4A7C15)
    mixed += salt + 1
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed


def draw_gamma(shapes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sample unit-scale gamma variates using the method of Marsaglia and Tsang (2000)."""
    shifted_shapes = shapes + 1 - 1 / 3
    draws = np.empty(len(keys))
    pending, attempt = np.arange(len(keys)), 1
    while len(pending):
        shifted_shape = shifted_shapes[pending]
        attempt_keys = mix_keys(keys[pending], attempt)
        normal = _draw_normal(attempt_keys)
        cube = np.maximum(1 + normal / np.sqrt(9 * shifted_shape), 1e-30) ** 3
        bound = normal**2 / 2 + shifted_shape * (1 - cube + np.log(cube))
        accepted = np.log(_draw_uniform(attempt_keys, 2)) < bound
        draws[pending[accepted]] = (shifted_shape * cube)[accepted]
        pending, attempt = pending[~accepted], attempt + 1
    return draws * _draw_uniform(keys, 0) ** (1 / shapes)


def draw_tables(
    customers: np.ndarray, odds: np.ndarray, discount: float, keys: np.ndarray
) -> np.ndarray:
    """Resample the table count of each dish given its customer count.

    The probability of t tables for c customers is proportional to S(c, t) * odds**t, where S is the
    generalised Stirling number for the discount. The cost per dish is bounded regardless of c.
    """
    tables = np.minimum(customers, 1)
    odds = np.maximum(odds, 1e-100)
    approx_idx = np.flatnonzero(customers > MAX_EXACT_CUSTOMERS)
    exact_idx = np.flatnonzero((customers > 1) & (customers <= MAX_EXACT_CUSTOMERS))
    exact_idx = exact_idx[
        np.argsort(customers[exact_idx].astype(np.uint8), kind="stable")
    ]
    draw_exact = partial(_draw_exactly, _log_stirling_numbers(discount))
    for indices, draw in (
        (exact_idx, draw_exact),
        (approx_idx, partial(_draw_by_moments, discount)),
    ):
        for start in range(0, len(indices), _DISHES_PER_BATCH):
            batch = indices[start : start + _DISHES_PER_BATCH]
            tables[batch] += draw(customers[batch], odds[batch], keys[batch])
    return tables


def _draw_exactly(
    stirling: np.ndarray, customers: np.ndarray, odds: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sample the number of tables beyond the first. `customers` must be sorted ascending."""
    dish_counts, ratios = np.bincount(customers), []
    for t in range(1, customers[-1]):
        stirling_rows = stirling[t + 1 : len(dish_counts)]
        ratio = np.repeat(
            np.exp(stirling_rows[:, t + 1] - stirling_rows[:, t]), dish_counts[t + 1 :]
        )
        ratios.append(ratio * odds[-len(ratio) :])
    return _draw_from_ratios(ratios, keys)


def _log_stirling_numbers(discount: float) -> np.ndarray:
    """Tabulate log S(c, t), where S(c + 1, t) = S(c, t - 1) + (c - discount * t) * S(c, t)."""
    log_stirling = np.full((MAX_EXACT_CUSTOMERS + 1, MAX_EXACT_CUSTOMERS + 1), -np.inf)
    np.fill_diagonal(log_stirling, 0.0)
    for c in range(1, MAX_EXACT_CUSTOMERS):
        t = np.arange(1, c + 1)
        existing_table_term = np.log(c - discount * t) + log_stirling[c, t]
        log_stirling[c + 1, t] = np.logaddexp(
            log_stirling[c, t - 1], existing_table_term
        )
    return log_stirling


def _draw_by_moments(
    discount: float, customers: np.ndarray, odds: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sample tables beyond the first from a moment-matched binomial, for large customer counts."""
    mean, variance = _saddle_point_moments(customers, odds, discount)
    dispersion = np.clip(variance / mean, 1e-9, 1)
    extra_tables = np.rint(
        mean + np.sqrt(mean * dispersion) * _draw_normal(keys)
    ).astype(np.int64)
    small_idx = np.flatnonzero(mean < _SMALL_TABLE_COUNT)
    first_ratio = mean[small_idx] / dispersion[small_idx]
    decrement = 1 / dispersion[small_idx] - 1
    ratios = [
        np.maximum(first_ratio - n * decrement, 0) / (n + 1)
        for n in range(3 * _SMALL_TABLE_COUNT)
    ]
    extra_tables[small_idx] = _draw_from_ratios(ratios, keys[small_idx])
    return np.clip(extra_tables, 0, customers - 1)


def _saddle_point_moments(
    customers: np.ndarray, odds: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the mean and variance of the number of tables beyond the first.

    Table sizes are exponentially tilted by z**size so that their expected total is the customer
    count. Newton's method solves for logit(z), starting from the estimate where either the first
    table or the extra tables alone account for all customers.
    """
    log_extra_customers = np.log(customers - 1)
    log_ratio = log_extra_customers - np.log(odds)
    logit = np.maximum(log_ratio, log_ratio / (1 - discount))
    logit = np.minimum(logit, log_extra_customers - np.log(1 - discount))
    for _ in range(_NEWTON_STEPS):
        z_odds = np.exp(logit)
        log_one_minus_z = -np.log1p(z_odds)
        z = z_odds / (1 + z_odds)
        expected_first = (1 - discount) * z_odds
        expected_extra = odds * z * np.exp((discount - 1) * log_one_minus_z)
        total = expected_extra + expected_first
        derivative = expected_extra * (1 - discount * z) + expected_first
        logit -= (np.log(total) - log_extra_customers) * total / derivative
    mean = odds / discount * -np.expm1(discount * log_one_minus_z)
    return mean, mean - expected_extra**2 / (1 + z_odds) / derivative


def _draw_from_ratios(ratios: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Sample a count for each key, where `ratios[n]` is P(n + 1) / P(n).

    A ratio array shorter than `keys` applies to the trailing keys; the rest have P(n + 1) = 0.
    """
    tail_weights = np.ones(len(keys))
    continue_probs = []
    for ratio in reversed(ratios):
        active_weights = tail_weights[len(keys) - len(ratio) :]
        continue_odds = np.minimum(ratio * active_weights, 1e200)
        np.add(continue_odds, 1, out=active_weights)
        continue_probs.append(
            np.divide(continue_odds, active_weights, out=continue_odds)
        )
    counts = np.zeros(len(keys), np.uint8)
    scaled_survival = 1 / _draw_uniform(keys, 3)
    for prob in reversed(continue_probs):
        active = slice(len(keys) - len(prob), None)
        scaled_survival[active] *= prob
        counts[active] += scaled_survival[active] > 1
    return counts


def _draw_normal(keys: np.ndarray) -> np.ndarray:
    return np.sqrt(-2 * np.log(_draw_uniform(keys, 0))) * np.cos(
        2 * np.pi * _draw_uniform(keys, 1)
    )


def _draw_uniform(keys: np.ndarray, salt: int) -> np.ndarray:
    return ((mix_keys(keys, salt) >> 12) + 0.5) / 2**52
