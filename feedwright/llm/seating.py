"""Gibbs sampling steps for the table counts of a Pitman-Yor Chinese restaurant process.

In a restaurant with discount d and strength s, seating each dish's c customers at t tables (T in total) has weight

    (s)(s + d) ... (s + (T - 1) d)  *  product over dishes of  S(c, t) parent(dish)**t

where S are generalised Stirling numbers (Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney", 2006). The
first factor couples the dishes. It is a gamma integral, so given an auxiliary *rate* per restaurant, sampled as
d * Gamma(s / d + T), the dishes are conditionally independent and each task can resample its own partition of them.
"""

from dataclasses import dataclass

import numpy as np

MAX_EXACT_CUSTOMERS = 512
CELLS_PER_BATCH = 1 << 20
BISECTION_ITERATIONS = 60


@dataclass(frozen=True)
class PitmanYorLevel:
    """Hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must be between 0 and 1, and the strength positive."
            )

    def predictive(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        total_customers: np.ndarray | int,
        total_tables: np.ndarray | int,
        parent_prob: np.ndarray | float,
    ) -> np.ndarray:
        """Return the predictive probability of a dish, summed over its existing tables and a new table."""
        new_table_weight = self.strength + self.discount * total_tables
        return (customers - self.discount * tables + new_table_weight * parent_prob) / (
            self.strength + total_customers
        )

    def draw_rates(
        self, total_tables: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each restaurant's auxiliary rate given its total table count."""
        return self.discount * rng.gamma(self.strength / self.discount + total_tables)

    def draw_tables(
        self, customers: np.ndarray, odds: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample a table count t for each dish, with probability proportional to ``S(customers, t) * odds**t``.

        ``odds`` is the restaurant's rate times the dish's parent probability. Sampling is exact up to
        ``MAX_EXACT_CUSTOMERS``. Larger counts use the mean and variance of a saddle-point approximation.
        """
        odds = np.maximum(odds, np.finfo(float).tiny)
        tables = np.minimum(customers, 1)
        is_large = customers > MAX_EXACT_CUSTOMERS
        tables[is_large] = self._draw_for_crowds(
            customers[is_large], odds[is_large], rng
        )
        log_stirling = self._log_stirling(int(customers[~is_large].max(initial=1)))
        width = 2
        while width // 2 < len(log_stirling) - 1:
            bucket_indices = np.flatnonzero(
                (customers > width // 2) & (customers <= width)
            )
            for batch in np.array_split(
                bucket_indices, len(bucket_indices) * width // CELLS_PER_BATCH + 1
            ):
                log_weights = log_stirling[customers[batch], 1 : width + 1]
                log_weights += np.log(odds[batch, None]) * np.arange(
                    log_weights.shape[1]
                )
                cum_weights = np.exp(
                    log_weights - log_weights.max(axis=1, keepdims=True)
                ).cumsum(axis=1)
                tables[batch] += (
                    cum_weights < rng.random((len(batch), 1)) * cum_weights[:, -1:]
                ).sum(axis=1)
            width *= 2
        return tables

    def _log_stirling(self, max_customers: int) -> np.ndarray:
        log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
        log_stirling[1, 1] = 0
        for n in range(1, max_customers):
            prev_row = log_stirling[n, 1 : n + 1]
            log_stirling[n + 1, 1 : n + 1] = prev_row + np.log(
                n - self.discount * np.arange(1, n + 1)
            )
            log_stirling[n + 1, 2 : n + 2] = np.logaddexp(
                log_stirling[n + 1, 2 : n + 2], prev_row
            )
        return log_stirling

    def _draw_for_crowds(
        self, customers: np.ndarray, odds: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample approximate table counts for dishes with large customer counts.

        Table sizes are exponentially tilted by ``(1 - tilt)**size`` so that their expected sum equals ``customers``.
        """
        low = np.full(len(odds), np.log(np.finfo(float).tiny))
        high = np.zeros(len(odds))
        for _ in range(BISECTION_ITERATIONS):
            mid = (low + high) / 2
            exceeds_target = (
                -odds * np.expm1(mid) * np.exp((self.discount - 1) * mid) > customers
            )
            low = np.where(exceeds_target, mid, low)
            high = np.where(exceeds_target, high, mid)
        tilt = np.exp(low)
        mean = -odds * np.expm1(self.discount * low) / self.discount
        variance_reduction = customers * tilt / (1 - self.discount * (1 - tilt))
        trials = (
            np.round(mean / (variance_reduction / mean).clip(1e-6, 1))
            .clip(1)
            .astype(np.int64)
        )
        return np.minimum(
            1 + rng.binomial(trials, np.minimum(mean / trials, 1)), customers
        )
