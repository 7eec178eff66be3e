"""NumPy reference implementations of the library's metrics and model fitting, written for clarity on small data."""

import numpy as np


def to_matrix(column):
    return np.array(column.to_pylist(), dtype=float)


def compute_margins(weights, features):
    return weights[0] + (features * weights[1:]).sum(axis=1)


def probabilities(weights, features):
    return np.exp(-np.logaddexp(0, -compute_margins(weights, features)))


def log_loss(weights, features, labels):
    return np.logaddexp(0, (1 - 2 * labels) * compute_margins(weights, features)).mean()


def fit_optimal_weights(features, labels):
    """Fit logistic regression by iteratively reweighted least squares with step halving, run well past convergence."""
    design = np.column_stack([np.ones(len(labels)), features])
    weights = np.zeros(design.shape[1])
    for _ in range(60):
        p = probabilities(weights, features)
        step = np.linalg.pinv(
            design.T @ (design * (p * (1 - p))[:, None]), hermitian=True
        ) @ (design.T @ (labels - p))
        candidates = [weights, *(weights + step / 2**halvings for halvings in range(6))]
        weights = min(
            candidates, key=lambda candidate: log_loss(candidate, features, labels)
        )
    return weights


def min_log_loss(features, labels):
    return log_loss(fit_optimal_weights(features, labels), features, labels)


def roc_auc(scores, labels):
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def pr_auc(scores, labels):
    labels_by_threshold = [
        labels[scores >= threshold] for threshold in np.unique(scores)[::-1]
    ]
    recall = [0, *(selected.sum() / labels.sum() for selected in labels_by_threshold)]
    precision = [
        labels_by_threshold[0].mean(),
        *(selected.mean() for selected in labels_by_threshold),
    ]
    return np.trapezoid(precision, recall)


def floored_psi(expected_counts, actual_counts):
    expected, actual = (
        np.maximum(np.array(counts) / sum(counts), 1e-6)
        for counts in (expected_counts, actual_counts)
    )
    return ((expected - actual) * np.log(expected / actual)).sum()
