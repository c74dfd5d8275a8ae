"""One-vs-one linear support vector machines, fitted on a feature matrix of bounded size."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, compress

import numpy as np

from beatmart.session import ship_module_by_value

ship_module_by_value(__name__)

# Convergence tolerance, relative to the initial gradient norm.
_TOLERANCE = 1e-3
_MAX_STEPS = 200


def _newton_step(
    support_vectors: np.ndarray, gradient: np.ndarray, cost: float
) -> np.ndarray:
    """Approximately solve the Newton system using the conjugate gradient method."""
    step = np.zeros_like(gradient)
    residual = -gradient
    direction, error = residual, residual @ residual
    tolerance = error / 100
    for _ in range(len(gradient)):
        hessian_product = direction + 2 * cost * (
            (support_vectors @ direction) @ support_vectors
        )
        step_size = error / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        error, prev_error = residual @ residual, error
        if error <= tolerance:
            break
        direction = residual + error / prev_error * direction
    return step


def _move_rows_to_front(matrix: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Swap the selected rows to the front in place and return a view, avoiding a large copy."""
    count = mask.sum()
    for pair in zip(
        np.flatnonzero(~mask[:count]), count + np.flatnonzero(mask[count:])
    ):
        matrix[pair, :] = matrix[pair[::-1], :]
    return matrix[:count]


def fit_svm(
    features: Sequence[np.ndarray], is_positive: np.ndarray, cost: float
) -> np.ndarray:
    """Minimise the regularised squared hinge loss and return the weights, intercept last."""
    dtype = np.promote_types(features[0].dtype, np.float32)
    signed_x = np.ones((len(features), len(features[0]) + 1), dtype)
    np.stack(features, out=signed_x[:, :-1])
    np.negative(signed_x, out=signed_x, where=~is_positive[:, None])

    def loss(weights: np.ndarray) -> float:
        slack = np.maximum(1 - signed_x @ weights, 0)
        return weights @ weights / 2 + cost * (slack @ slack)

    weights = np.zeros(signed_x.shape[1], signed_x.dtype)
    tolerance = (
        _TOLERANCE
        * 2
        * cost
        * max(np.linalg.norm(signed_x.sum(axis=0)) / len(signed_x), 1)
    )
    for _ in range(_MAX_STEPS):
        slack = 1 - signed_x @ weights
        is_support = slack > 0
        gradient = weights - 2 * cost * ((slack * is_support) @ signed_x)
        if np.linalg.norm(gradient) <= tolerance:
            return weights
        step = _newton_step(_move_rows_to_front(signed_x, is_support), gradient, cost)
        prev_loss = loss(weights)
        while (new_loss := loss(weights + step)) > prev_loss:
            step /= 2
        if new_loss == prev_loss:
            return weights
        weights = weights + step
    raise ArithmeticError(
        f"The support vector machine did not converge in {_MAX_STEPS} steps"
    )


@dataclass(frozen=True)
class OneVersusOne:
    """One binary SVM per pair of ``classes``; a positive margin votes for the first of the pair."""

    classes: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, cost: float
    ) -> "OneVersusOne":
        """Fit each binary SVM on the samples of its two classes."""
        classes = np.unique(labels)
        pair_weights = []
        for pos_class, neg_class in combinations(classes, 2):
            mask = (labels == pos_class) | (labels == neg_class)
            pair_weights.append(
                fit_svm(list(compress(features, mask)), labels[mask] == pos_class, cost)
            )
        return cls(
            classes,
            np.array(pair_weights, np.float64).reshape(-1, features.shape[1] + 1).T,
        )

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes and its lowest pairwise probability.

        Under the squared hinge loss, ``(1 + margin) / 2`` estimates that probability. Ties are
        broken by higher probability, then by class order.
        """
        margins = features @ self.weights[:-1] + self.weights[-1]
        votes = np.zeros((len(features), len(self.classes)))
        min_margins = np.ones_like(votes)
        for margin, pair in zip(margins.T, combinations(range(len(self.classes)), 2)):
            for class_index, class_margin in zip(pair, (margin, -margin)):
                votes[:, class_index] += class_margin > 0
                min_margins[:, class_index] = np.minimum(
                    min_margins[:, class_index], class_margin
                )
        probabilities = np.maximum((1 + min_margins) / 2, 0)
        best = np.argmax(2 * votes + probabilities, axis=1)
        return self.classes[best], probabilities[np.arange(len(best)), best]
