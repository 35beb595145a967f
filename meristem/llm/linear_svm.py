"""A linear support vector machine, fitted by dual coordinate descent (Hsieh et al., 2008)."""

from collections.abc import Sequence

import numpy as np

# Fitting stops when no example violates the optimality conditions by more than this.
_TOLERANCE = 0.02


def fit_svm(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: Sequence[int],
    dimensions: int,
    cost: float,
) -> np.ndarray:
    """Return the weights that minimize ``|w|^2 / 2 + cost * sum(max(0, 1 - label * w.x)^2)``.

    Rows are sparse ``(indices, values)`` pairs and labels are 1 or -1. The problem is strictly
    convex, so the descent converges.
    """
    weights = np.zeros(dimensions)
    multipliers = [0.0] * len(rows)
    ridge = 1 / (2 * cost)
    hessian_diag = [float(values @ values) + ridge for _, values in rows]
    rng = np.random.default_rng(0)
    max_violation = np.inf
    while max_violation > _TOLERANCE:
        max_violation = 0.0
        for i in rng.permutation(len(rows)).tolist():
            (indices, values), label = rows[i], labels[i]
            gradient = (
                label * float(weights[indices] @ values) - 1 + ridge * multipliers[i]
            )
            step = max(-gradient / hessian_diag[i], -multipliers[i])
            if step:
                multipliers[i] += step
                weights[indices] += step * label * values
                max_violation = max(max_violation, abs(gradient))
    return weights
