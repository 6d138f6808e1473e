"""Newton solvers for small linear classifiers. Labels are 0 or 1, and the last coefficient is the intercept."""

import numpy as np

_NEWTON_STEPS = 50
# Features may be float32; this limits how many rows are upcast to float64 at a time.
_ROWS_PER_BATCH = 2048


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(values / 2)) / 2


def fit_svm(features: np.ndarray, labels: np.ndarray, cost: float) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss using the finite Newton method (Keerthi and DeCoste, 2005)."""
    signed_features = np.column_stack([features, np.ones(len(labels), features.dtype)])
    signed_features *= 2 * labels[:, None] - 1

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        return (signed_features @ weights.astype(signed_features.dtype)).astype(float)

    def objective(weights: np.ndarray) -> float:
        return weights @ weights / 2 + cost * np.sum(
            np.maximum(1 - compute_margins(weights), 0) ** 2
        )

    weights = np.zeros(signed_features.shape[1])
    for _ in range(_NEWTON_STEPS):
        hessian = np.eye(len(weights)) / (2 * cost)
        rhs = np.zeros(len(weights))
        for rows in np.array_split(
            np.flatnonzero(compute_margins(weights) < 1),
            1 + len(signed_features) // _ROWS_PER_BATCH,
        ):
            support_vectors = signed_features[rows].astype(float)
            hessian += support_vectors.T @ support_vectors
            rhs += support_vectors.sum(axis=0)
        step = np.linalg.solve(hessian, rhs) - weights
        if np.abs(step).max() < 1e-5:
            break
        weights = min(
            (weights + step / 2**halvings for halvings in range(8)), key=objective
        )
    return weights


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.05
) -> np.ndarray:
    """Fit a logistic regression. An added negative example at the origin keeps that point below 0.5 without data."""
    design_matrix = np.column_stack(
        [np.vstack([features, np.zeros(features.shape[1])]), np.ones(len(labels) + 1)]
    )
    labels = np.append(labels, 0)
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design_matrix @ weights)
        hessian = design_matrix.T * probs * (
            1 - probs
        ) @ design_matrix + l2_penalty * np.eye(len(weights))
        weights += np.linalg.solve(
            hessian, design_matrix.T @ (labels - probs) - l2_penalty * weights
        )
    return weights
