"""The hierarchical Pitman-Yor bigram model (Teh, 2006) and its Gibbs sampler.

In Chinese restaurant process terms, each context word is a restaurant whose customers are the words
that follow it. Each table sends one customer to a parent restaurant shared by all contexts, and the
parent's tables draw from a uniform distribution over the vocabulary plus one unknown word.

Seating customers one by one is sequential, so this sampler first draws two auxiliary variables: a
gamma variate for each restaurant and the parent's distribution over dishes. Conditioned on these,
the seatings of all dishes are independent, so one sweep resamples them all in parallel. Predictions
depend only on customer and table counts, so only those counts are stored for a seating.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from moodline.llm.seating import draw_gamma, draw_tables, mix_keys

_CONTEXT_GAMMA, _PARENT_GAMMA, _PARENT_SHARES, _CONTEXT_SEATS, _PARENT_SEATS = range(5)


class ParentRestaurant(NamedTuple):
    """The parent restaurant's totals after a sweep, and its vocabulary size (`dishes`)."""

    sweep: int
    customers: int
    tables: int
    dishes: int


class Seating(NamedTuple):
    """Sampler state for a subset of words after a sweep: context table counts and parent counts."""

    parent: ParentRestaurant
    seeds: np.ndarray
    context_tables: np.ndarray
    parent_customers: np.ndarray
    parent_tables: np.ndarray


class Dishes(NamedTuple):
    """Bigrams, as indices into the words of a `Seating`, and their training counts."""

    contexts: np.ndarray
    words: np.ndarray
    customers: np.ndarray


@dataclass(frozen=True)
class PitmanYor:
    """Hyperparameters for both levels of the model, and the burn-in and sampling sweep counts."""

    discount: float = 0.8
    strength: float = 1.0
    parent_discount: float = 0.8
    parent_strength: float = 1.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("discounts must lie between 0 and 1")
        if (
            min(self.strength, self.parent_strength, self.samples) <= 0
            or self.burn_in < 0
        ):
            raise ValueError(
                "strengths and samples must be positive, and burn_in not negative"
            )

    def seat_contexts(self, dishes: Dishes, previous: Seating) -> np.ndarray:
        """Sample each dish's table count in its context for the sweep after `previous`."""
        sweep = previous.parent.sweep + 1
        tables = np.minimum(dishes.customers, 1)
        repeated = np.flatnonzero(dishes.customers > 1)
        contexts, context_indices = _unique_with_inverse(dishes.contexts[repeated])
        words, word_indices = _unique_with_inverse(dishes.words[repeated])
        context_seeds = previous.seeds[contexts]
        word_seeds = previous.seeds[words]

        shapes = self.strength / self.discount + previous.context_tables[contexts]
        context_gammas = draw_gamma(
            shapes, self._keys(context_seeds, sweep, _CONTEXT_GAMMA)
        )
        shapes = (
            previous.parent_customers[words]
            - self.parent_discount * previous.parent_tables[words]
        )
        word_weights = draw_gamma(shapes, self._keys(word_seeds, sweep, _PARENT_SHARES))
        # Approximate the total and the new-table mass of the parent's Dirichlet draw by their means.
        parent_probs = self._parent_probability(word_weights, previous.parent)

        odds = (
            self.discount * context_gammas[context_indices] * parent_probs[word_indices]
        )
        bigram_seeds = mix_keys(
            context_seeds[context_indices], word_seeds[word_indices]
        )
        keys = self._keys(bigram_seeds, sweep, _CONTEXT_SEATS)
        tables[repeated] = draw_tables(
            dishes.customers[repeated], odds, self.discount, keys
        )
        return tables

    def seat_parent(
        self, seeds: np.ndarray, customers: np.ndarray, previous: ParentRestaurant
    ) -> np.ndarray:
        """Sample each word's table count in the parent restaurant for the sweep after `previous`."""
        sweep = previous.sweep + 1
        discount = self.parent_discount
        shape = np.array([self.parent_strength / discount + previous.tables])
        (parent_gamma,) = draw_gamma(
            shape, self._keys(np.zeros(1, np.uint64), sweep, _PARENT_GAMMA)
        )
        odds = np.full(len(seeds), discount * parent_gamma / previous.dishes)
        return draw_tables(
            customers, odds, discount, self._keys(seeds, sweep, _PARENT_SEATS)
        )

    def predict(
        self,
        dishes: Dishes,
        context_customers: np.ndarray,
        previous: Seating,
        current: Seating,
    ) -> np.ndarray:
        """Return the probability of each word given its context under the `current` seating."""
        word_weights = (
            current.parent_customers - self.parent_discount * current.parent_tables
        )
        backoff_mass = self._parent_probability(word_weights, current.parent)[
            dishes.words
        ]
        backoff_mass *= (self.strength + self.discount * current.context_tables)[
            dishes.contexts
        ]
        discounted_counts = dishes.customers - self.discount * self.seat_contexts(
            dishes, previous
        )
        return (discounted_counts + backoff_mass) / (self.strength + context_customers)[
            dishes.contexts
        ]

    def _parent_probability(
        self, word_weights: np.ndarray, parent: ParentRestaurant
    ) -> np.ndarray:
        base_mass = (
            self.parent_strength + self.parent_discount * parent.tables
        ) / parent.dishes
        return (word_weights + base_mass) / (self.parent_strength + parent.customers)

    def _keys(self, seeds: np.ndarray, sweep: int, stream_id: int) -> np.ndarray:
        return mix_keys(mix_keys(seeds, self.seed), 8 * sweep + stream_id)


def _unique_with_inverse(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute `np.unique(..., return_inverse=True)` for small integers without sorting."""
    is_present = np.bincount(indices) > 0
    return np.flatnonzero(is_present), (np.cumsum(is_present) - 1)[indices]
