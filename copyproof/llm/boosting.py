"""Gradient-boosted trees, trained on a small dataset and scored in Spark as plain SQL."""

from dataclasses import dataclass

import numpy as np

_L2_REGULARIZATION = 1.0
_MIN_GAIN = 0.05


@dataclass(frozen=True)
class Split:
    """A tree node that routes feature values <= ``border`` to ``low``. A float child is a leaf."""

    feature: int
    border: float
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble whose log-odds are ``slope`` times the summed tree outputs plus ``intercept``."""

    trees: tuple[Split | float, ...]
    slope: float = 1.0
    intercept: float = 0.0

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self._margins(features) + self.intercept)

    def probability_sql(self, features: str) -> str:
        """Build a SQL expression that computes the predicted probability from a feature array."""
        margin = " + ".join(_tree_to_sql(tree, features) for tree in self.trees)
        return f"1 / (1 + exp(-({self.slope!r}D * ({margin}) + {self.intercept!r}D)))"

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return a copy calibrated on held-out rows by Platt scaling, using Newton's method."""
        positives = labels.sum()
        negatives = (~labels).sum()
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        inputs = np.column_stack([self._margins(features), np.ones(len(labels))])
        coefficients, step = np.zeros(2), np.ones(2)
        while np.abs(step).max() > 1e-6:
            probs = _sigmoid(inputs @ coefficients)
            hessian = (
                inputs.T * probs * (1 - probs)
            ) @ inputs + _L2_REGULARIZATION * np.eye(2)
            step = np.linalg.solve(hessian, inputs.T @ (targets - probs))
            coefficients += step
        return BoostedTrees(self.trees, *coefficients.tolist())

    def _margins(self, features: np.ndarray) -> np.ndarray:
        return sum(_predict(tree, features) for tree in self.trees)


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit trees by second-order gradient boosting of the logistic loss."""
    values, bins = zip(
        *(np.unique(column, return_inverse=True) for column in features.T)
    )

    def build_tree(
        rows: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, max_depth: int
    ) -> Split | float:
        residual_sum = residuals.sum()
        hessian_sum = hessians.sum()
        best_gain = residual_sum**2 / (hessian_sum + _L2_REGULARIZATION) + _MIN_GAIN
        best_split = None
        for feature in range(len(bins) if max_depth else 0):
            low_residual = np.bincount(bins[feature][rows], residuals).cumsum()
            low_hessian = np.bincount(bins[feature][rows], hessians).cumsum()
            gains = low_residual**2 / (low_hessian + _L2_REGULARIZATION)
            gains += (residual_sum - low_residual) ** 2 / (
                hessian_sum - low_hessian + _L2_REGULARIZATION
            )
            if gains.max() > best_gain:
                best_gain = gains.max()
                best_split = (feature, float(values[feature][gains.argmax()]))
        if best_split is None:
            return round(
                float(
                    learning_rate * residual_sum / (hessian_sum + _L2_REGULARIZATION)
                ),
                6,
            )
        is_low = features[rows, best_split[0]] <= best_split[1]
        children = (
            build_tree(rows[mask], residuals[mask], hessians[mask], max_depth - 1)
            for mask in (is_low, ~is_low)
        )
        return Split(*best_split, *children)

    trees, margins = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probs = _sigmoid(margins)
        trees.append(
            build_tree(
                np.arange(len(labels)), labels - probs, probs * (1 - probs), depth
            )
        )
        margins += _predict(trees[-1], features)
    return BoostedTrees(tuple(trees))


def _predict(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    is_low = features[:, tree.feature] <= tree.border
    return np.where(is_low, _predict(tree.low, features), _predict(tree.high, features))


def _tree_to_sql(tree: Split | float, features: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    low = _tree_to_sql(tree.low, features)
    high = _tree_to_sql(tree.high, features)
    return f"if({features}[{tree.feature}] <= {tree.border!r}D, {low}, {high})"


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
