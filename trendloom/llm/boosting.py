"""Small gradient-boosted trees (Friedman, 2001), scored with built-in Spark expressions."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from trendloom.functions.numbers import nested_literal

SPLITS_PER_FEATURE = 24
LEAF_L2_PENALTY = 1.0

TREES_SCHEMA = (
    "ARRAY<STRUCT<features ARRAY<INT>, cuts ARRAY<DOUBLE>, leaves ARRAY<DOUBLE>>>"
)


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees stored in heap order.

    Node n branches to 2n + 2 if the feature exceeds its split threshold, and to 2n + 1 otherwise.
    """

    trees: list[dict[str, list]]
    depth: int

    def margin(self, features: Column) -> Column:
        """Return the predicted log-odds for a feature array column."""

        def score_tree(tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (features[tree["features"][node]] > tree["cuts"][node]).cast(
                        "int"
                    )
                )

            leaf = F.aggregate(F.array_repeat(F.lit(0), self.depth), F.lit(0), descend)
            return tree["leaves"][leaf - (2**self.depth - 1)]

        trees = nested_literal(self.trees, TREES_SCHEMA)
        return F.aggregate(trees, F.lit(0.0), lambda acc, tree: acc + score_tree(tree))

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row of a feature matrix."""
        total = np.zeros(len(features))
        rows = np.arange(len(features))
        for tree in self.trees:
            node = np.zeros_like(rows)
            for _ in range(self.depth):
                is_right = features[rows, np.take(tree["features"], node)] > np.take(
                    tree["cuts"], node
                )
                node = 2 * node + 1 + is_right
            total += np.take(tree["leaves"], node - (2**self.depth - 1))
        return total


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    depth: int = 4,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit gradient-boosted trees with logistic loss, using one Newton step per leaf."""
    quantiles = np.linspace(0, 1, SPLITS_PER_FEATURE, endpoint=False)
    candidate_splits = [
        (i, float(threshold))
        for i, column in enumerate(features.T)
        for threshold in np.unique(
            np.quantile(np.unique(column), quantiles, method="lower")
        )
    ]
    is_right = np.column_stack(
        [features[:, i] > threshold for i, threshold in candidate_splits]
    ).astype(np.float32)
    rows = np.arange(len(labels))
    margins = np.zeros(len(labels))
    trees = []

    for _ in range(n_trees):
        probs = probability(margins)
        grad_hess = np.array([labels - probs, probs * (1 - probs)], np.float32)
        node, splits = np.zeros_like(rows), []
        for level in range(depth):
            node_stats = grad_hess[:, None, :] * (node == np.arange(2**level)[:, None])
            right_stats = node_stats @ is_right
            left_stats = node_stats.sum(axis=2, keepdims=True) - right_stats
            gains = sum(
                neg_grad**2 / (hess + LEAF_L2_PENALTY)
                for neg_grad, hess in (right_stats, left_stats)
            )
            best_splits = gains.argmax(axis=1)
            splits += [candidate_splits[split_idx] for split_idx in best_splits]
            node = 2 * node + (is_right[rows, best_splits[node]] > 0)
        neg_grad, hess = (np.bincount(node, stat, 2**depth) for stat in grad_hess)
        leaf_values = learning_rate * neg_grad / (hess + LEAF_L2_PENALTY)
        margins += leaf_values[node]
        split_features, thresholds = map(list, zip(*splits))
        trees.append(
            {
                "features": split_features,
                "cuts": thresholds,
                "leaves": leaf_values.tolist(),
            }
        )
    return BoostedTrees(trees, depth)


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling (Platt, 1999) on held-out margins and return the slope and intercept."""
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(25):
        probs = probability(inputs @ coefs)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-3 * np.eye(2)
        coefs += np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return float(coefs[0]), float(coefs[1])


def probability(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with the sigmoid function."""
    return (1 + np.tanh(margins / 2)) / 2
