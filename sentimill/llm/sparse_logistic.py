"""Regularised logistic regression on sparse features, for a sample that fits in memory.

The more specific a feature is to positive rows, the less it is penalised (after Wang and Manning,
2012), and its weight is constrained to be non-negative. Rare but predictive terms therefore get
weight, while terms that merely co-occur with them in a few texts get none.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_L1_PENALTY = 5e-3
_L2_PENALTY = 1e-4
_STEPS = 300
_ACTIVE_SET_UPDATE_INTERVAL = 15

# A feature is used only if it is over this many times as frequent in positive rows as in negatives.
_MIN_LIFT = 3
# Smoothing pseudocounts, so that a few occurrences do not inflate a feature's lift.
_PRIOR_POSITIVE, _PRIOR_NEGATIVE = 1, 3
_MIN_CURVATURE = 2e-3


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix of non-negative values in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def beside(self, dense: np.ndarray) -> SparseRows:
        """Return a copy with the columns of ``dense`` appended."""
        rows, columns = np.indices(dense.shape).reshape(2, -1)
        return SparseRows(
            np.append(self.rows, rows),
            np.append(self.columns, self.shape[1] + columns),
            np.append(self.values, dense),
            (self.shape[0], self.shape[1] + dense.shape[1]),
        )

    def only(self, column_mask: np.ndarray) -> SparseRows:
        """Return a copy with all columns outside ``column_mask`` set to zero."""
        indices = np.flatnonzero(column_mask[self.columns])
        return SparseRows(
            self.rows[indices], self.columns[indices], self.values[indices], self.shape
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each column."""
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )


@dataclass(frozen=True)
class SparseLogistic:
    """A logistic model with non-negative sparse weights and unconstrained dense weights."""

    sparse_weights: np.ndarray
    dense_weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        sparse: SparseRows,
        dense: np.ndarray,
        labels: np.ndarray,
        train_mask: np.ndarray,
    ) -> SparseLogistic:
        """Fit on the rows in ``train_mask``. If none is positive, the model always predicts 0."""
        if not (labels & train_mask).any():
            return cls(np.zeros(sparse.shape[1]), np.zeros(dense.shape[1]), -np.inf)
        design = sparse.beside(np.column_stack([dense, np.ones(len(dense))]))
        is_sparse = np.arange(design.shape[1]) < sparse.shape[1]
        scale = np.ones(design.shape[1])
        scale[is_sparse] = _scaled_log_lift(
            sparse, labels & train_mask, ~labels & train_mask
        )
        scaled = replace(design, values=design.values * scale[design.columns]).only(
            scale > 0
        )
        weights = scale * _minimise(scaled, is_sparse, labels, train_mask)
        return cls(weights[is_sparse], weights[~is_sparse][:-1], weights[-1])

    def predict(self, sparse: SparseRows, dense: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        logits = sparse.times(self.sparse_weights) + dense @ self.dense_weights
        return _sigmoid(logits + self.intercept)


def eligible_feature_mask(
    sparse: SparseRows, labels: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Flag the features a fit on ``train_mask`` can use. Dropping the rest gives the same fit."""
    exceeds_min_lift = (
        _scaled_log_lift(sparse, labels & train_mask, ~labels & train_mask) > 0
    )
    return exceeds_min_lift & (labels & train_mask).any()


def _minimise(
    design: SparseRows,
    is_sparse: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
) -> np.ndarray:
    """Minimise the loss with accelerated projected gradient descent.

    Each weight's step is divided by a bound on its curvature. Most weights stay at zero, so steps
    update only an active set, which is recomputed periodically to let excluded weights re-enter.
    """

    def gradient(matrix: SparseRows, residuals: np.ndarray) -> np.ndarray:
        return matrix.column_sums(residuals) + _L1_PENALTY * is_sparse

    weights = lookahead = np.zeros(design.shape[1])
    active = design
    for step in range(_STEPS):
        residuals = train_mask * (_sigmoid(active.times(lookahead)) - labels)
        if step % _ACTIVE_SET_UPDATE_INTERVAL == 0:
            active = design.only(
                ~is_sparse | (lookahead != 0) | (gradient(design, residuals) < 0)
            )
            row_sums = train_mask * active.times(np.ones(design.shape[1]))
        curvature = active.column_sums(
            row_sums * np.maximum(np.abs(residuals), _MIN_CURVATURE)
        )
        updated = lookahead - (
            gradient(active, residuals) + _L2_PENALTY * lookahead
        ) / (curvature + _L2_PENALTY)
        updated[is_sparse & (updated < 0)] = 0
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return weights


def _scaled_log_lift(
    sparse: SparseRows, positive: np.ndarray, negative: np.ndarray
) -> np.ndarray:
    """Return each feature's log lift relative to ``_MIN_LIFT``, clipped and scaled to [0, 1]."""

    def smoothed_rate(row_mask: np.ndarray, prior: int) -> np.ndarray:
        counts = np.bincount(
            sparse.columns[row_mask[sparse.rows]], minlength=sparse.shape[1]
        )
        return (counts + prior) / max(row_mask.sum(), 1)

    lift = smoothed_rate(positive, _PRIOR_POSITIVE) / smoothed_rate(
        negative, _PRIOR_NEGATIVE
    )
    log_lift = np.maximum(np.log(lift / _MIN_LIFT), 0)
    return log_lift / log_lift.max(initial=1)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
