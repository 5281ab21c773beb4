"""Small-scale dense reference implementation of the feature encoding and training objective, independent of the library."""

from __future__ import annotations

from collections import Counter

import numpy as np
import regex

from hourbook.learning.encoding import CATEGORICAL_FEATURES


class DenseProblem:
    """Training examples as a dense matrix with one column per feature. The first column is the bias term."""

    def __init__(self, examples: list[dict]):
        feature_counts = [
            Counter(
                ("term", token)
                for token in regex.findall(
                    r"[\p{L}\p{N}_]{2,}", example["event_text"].lower()
                )
            )
            + Counter((name, str(example[name])) for name in CATEGORICAL_FEATURES)
            for example in examples
        ]
        self.columns = {
            key: i
            for i, key in enumerate(
                [("bias", ""), *sorted(set().union(*feature_counts))]
            )
        }
        self.matrix = np.zeros((len(examples), len(self.columns)))
        self.matrix[:, 0] = 1
        for row, row_counts in zip(self.matrix, feature_counts):
            row[[self.columns[key] for key in row_counts]] = list(row_counts.values())

        is_term = np.array([feature == "term" for feature, _ in self.columns])
        self.idf = np.where(
            is_term,
            np.log((1 + len(examples)) / (1 + (self.matrix > 0).sum(axis=0))) + 1,
            1,
        )
        tfidf = self.matrix[:, is_term] * self.idf[is_term]
        self.matrix[:, is_term] = tfidf / np.maximum(
            np.linalg.norm(tfidf, axis=1, keepdims=True), 1e-12
        )
        self.labels = sorted({example["label"] for example in examples})
        self.targets = np.where(
            np.array([[example["label"]] for example in examples]) == self.labels, 1, -1
        )

    def weight_matrix(self, weight_rows: list[dict]) -> np.ndarray:
        """Pivot rows of `label`, `feature`, `token` and `weight` into a matrix with one column per label."""
        weights = np.zeros((len(self.columns), len(self.labels)))
        for row in weight_rows:
            weights[
                self.columns[row["feature"], row["token"]],
                self.labels.index(row["label"]),
            ] = row["weight"]
        return weights

    def cost(self, weights: np.ndarray, reg_param: float) -> float:
        """Return the mean hinge loss plus the L2 penalty (excluding intercepts), summed over labels."""
        hinge_loss = np.maximum(0, 1 - self.targets * (self.matrix @ weights))
        return hinge_loss.mean(axis=0).sum() + reg_param / 2 * (weights[1:] ** 2).sum()

    def least_cost(self, reg_param: float) -> float:
        """Approximate the minimum cost using subgradient descent."""
        weights = np.zeros((len(self.columns), len(self.labels)))
        best_cost = np.inf
        for step in range(1, 20_000):
            violates_margin = self.targets * (self.matrix @ weights) < 1
            gradient = (
                -self.matrix.T @ (self.targets * violates_margin) / len(self.matrix)
            )
            gradient[1:] += reg_param * weights[1:]
            weights -= 10 * gradient / np.sqrt(step + 100)
            best_cost = min(best_cost, self.cost(weights, reg_param))
        return best_cost
