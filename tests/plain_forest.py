"""Single-machine random forest reference implementations for validating the Spark code."""

import numpy as np


def vote_share(trees, features: dict[str, float]) -> float:
    """Return the mean leaf prediction across all trees for one feature vector."""
    votes = 0
    for tree in trees:
        node = tree[0]
        while node.feature is not None:
            goes_left = features[node.feature] <= node.threshold
            node = tree[node.left_node if goes_left else node.right_node]
        votes += node.vote if node.probability is None else node.probability
    return votes / len(trees)


def compute_gini_importances(
    x: np.ndarray, y: np.ndarray, features_per_split: int, n_trees: int = 200
):
    """Compute Gini importances from fully grown trees on bootstrap samples, trying every threshold."""
    rng = np.random.default_rng(7)
    tree_importances = []
    for _ in range(n_trees):
        impurity_decrease = np.zeros(x.shape[1])
        stack = [rng.integers(len(y), size=len(y))]
        while stack:
            rows = stack.pop()
            non_constant_features = np.flatnonzero(np.ptp(x[rows], axis=0))
            if not np.ptp(y[rows]) or not len(non_constant_features):
                continue
            candidate_features = rng.permutation(non_constant_features)[
                :features_per_split
            ]
            gain, threshold, feature = max(
                (*_find_best_split(x[rows, f], y[rows]), f) for f in candidate_features
            )
            impurity_decrease[feature] += gain
            stack += [
                rows[x[rows, feature] <= threshold],
                rows[x[rows, feature] > threshold],
            ]
        if impurity_decrease.any():
            tree_importances.append(impurity_decrease / impurity_decrease.sum())
    return np.mean(tree_importances, axis=0)


def _find_best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    order = np.argsort(values)
    values = values[order]
    cum_positives = labels[order].cumsum()
    sizes = np.arange(1, len(order) + 1)
    split_indices = np.flatnonzero(values[1:] > values[:-1])

    def weighted_gini(n_positives, size):
        return 2 * n_positives * (size - n_positives) / size

    gains = (
        weighted_gini(cum_positives[-1], sizes[-1])
        - weighted_gini(cum_positives[split_indices], sizes[split_indices])
        - weighted_gini(
            cum_positives[-1] - cum_positives[split_indices],
            sizes[-1] - sizes[split_indices],
        )
    )
    return gains.max(), values[split_indices[gains.argmax()]]
