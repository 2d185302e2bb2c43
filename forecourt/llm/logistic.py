"""Logistic regression on a bounded number of labelled rows."""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Logistic:
    """A logistic regression model with one weight per feature, followed by the intercept."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        ridge: float,
        prior: "Logistic | None" = None,
    ) -> "Logistic":
        """Minimise the log loss with the damped Newton method.

        ``ridge`` is the L2 penalty that shrinks the weights towards ``prior``, or 0 if it is None.
        """
        design_matrix = np.hstack(
            [features, np.ones((len(features), 1))], dtype=np.float64
        )
        prior_weights = (
            np.zeros(design_matrix.shape[1]) if prior is None else prior.weights
        )

        def loss(weights: np.ndarray) -> float:
            logits = design_matrix @ weights
            log_loss = np.logaddexp(0, logits).sum() - labels @ logits
            return log_loss + ridge / 2 * np.square(weights - prior_weights).sum()

        weights = prior_weights
        for _ in range(_MAX_ITERATIONS):
            probabilities = sigmoid(design_matrix @ weights)
            gradient = (probabilities - labels) @ design_matrix + ridge * (
                weights - prior_weights
            )
            scaled = (
                design_matrix * np.sqrt(probabilities * (1 - probabilities))[:, None]
            )
            step = np.linalg.solve(
                scaled.T @ scaled + ridge * np.eye(len(weights)), gradient
            )
            if gradient @ step < _CONVERGENCE_TOLERANCE:
                break
            current_loss = loss(weights)
            while loss(weights - step) > current_loss:
                step /= 2
            weights = weights - step
        return cls(weights)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights[:-1] + self.weights[-1]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
