"""Fit an L1-regularized (lasso) cumulative logit model to a sample with sparse binary features."""

import logging
from typing import NamedTuple

import numpy as np

log = logging.getLogger(__name__)

MAX_STEPS = 2000
TOLERANCE = 1e-4
INITIAL_ACTIVE_FEATURES = 256


class SparseExamples(NamedTuple):
    """Training examples in COO format: example `rows[i]` has feature `columns[i]`.

    `width` is the number of features. `levels` holds zero-based ordinal labels, and every level
    must occur. `importance` holds the sample weights.
    """

    rows: np.ndarray
    columns: np.ndarray
    width: int
    levels: np.ndarray
    importance: np.ndarray

    def restricted_to(self, feature_mask: np.ndarray) -> "SparseExamples":
        """Return the same examples with only the selected features, reindexed from zero."""
        entry_mask = feature_mask[self.columns]
        new_indices = np.cumsum(feature_mask) - 1
        columns = new_indices[self.columns[entry_mask]]
        return self._replace(
            rows=self.rows[entry_mask], columns=columns, width=feature_mask.sum()
        )

    def uses(self) -> np.ndarray:
        """Return the total sample weight of the examples that have each feature."""
        return np.bincount(self.columns, self.importance[self.rows], self.width)


def compute_exceedance_probabilities(
    scores: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return P(level >= k) in column k, from 1 at the first level to 0 past the last."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    return np.exp(-np.logaddexp(0, bounds - scores[:, None]))


def _compute_loss_and_gradient(
    examples: SparseExamples, params: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood and its gradient at `params` (weights, then thresholds)."""
    rows, columns, num_features, levels, sample_weights = examples
    scores = np.bincount(rows, params[columns], len(levels))
    bounds = np.concatenate([[-np.inf], params[num_features:], [np.inf]])
    gaps = np.diff(bounds)
    if (gaps <= 0).any():
        return np.inf, np.zeros_like(params)

    # P(level) = sigmoid(lower_margin) * sigmoid(upper_margin) * (1 - exp(-gap)) avoids cancellation.
    lower_margin = scores - bounds[levels]
    upper_margin = bounds[levels + 1] - scores
    lower_loss = np.logaddexp(0, -lower_margin)
    upper_loss = np.logaddexp(0, -upper_margin)
    gap_factors = -np.expm1(-gaps)
    loss = sample_weights @ (lower_loss + upper_loss - np.log(gap_factors)[levels])

    gap_term = (np.exp(-gaps) / gap_factors)[levels]
    lower_term, upper_term = (
        sample_weights * (gap_term - np.expm1(-part))
        for part in (lower_loss, upper_loss)
    )
    bounds_gradient = np.bincount(levels, lower_term, len(bounds)) - np.bincount(
        levels + 1, upper_term, len(bounds)
    )
    return loss, np.concatenate(
        [
            np.bincount(columns, (upper_term - lower_term)[rows], num_features),
            bounds_gradient[1:-1],
        ]
    )


def _run_fista(
    examples: SparseExamples, params: np.ndarray, penalty: float, max_steps: int
) -> tuple[np.ndarray, bool]:
    """Run accelerated proximal gradient descent, returning the parameters and a convergence flag.

    Implements FISTA with backtracking (Beck and Teboulle, 2009). Step sizes are scaled by inverse
    feature frequency, and momentum restarts whenever it overshoots.
    """
    num_features = examples.width
    threshold_curvature = np.full(len(params) - num_features, examples.importance.sum())
    curvature = np.concatenate([examples.uses() + 1, threshold_curvature])
    penalties = np.where(np.arange(len(params)) < num_features, penalty, 0.0)

    lookahead = params
    step_size = 1.0
    momentum_steps = 0
    for _ in range(max_steps):
        loss, gradient = _compute_loss_and_gradient(examples, lookahead)
        step_size *= 1.25
        while True:
            pre_prox = lookahead - step_size * gradient / curvature
            new_params = np.sign(pre_prox) * np.maximum(
                np.abs(pre_prox) - step_size * penalties / curvature, 0
            )
            step = new_params - lookahead
            loss_bound = loss + gradient @ step + curvature @ step**2 / (2 * step_size)
            if _compute_loss_and_gradient(examples, new_params)[0] <= loss_bound + 1e-9:
                break
            step_size /= 2
        momentum_steps = (
            0 if (curvature * step) @ (new_params - params) < 0 else momentum_steps + 1
        )
        lookahead = new_params + momentum_steps / (momentum_steps + 3) * (
            new_params - params
        )
        params = new_params
        if (np.diff(lookahead[num_features:]) <= 0).any():
            lookahead, momentum_steps = params, 0
        if np.abs(step).max() < TOLERANCE:
            return params, True
    return params, False


def fit_ordinal(
    examples: SparseExamples, penalty: float, max_steps: int = MAX_STEPS
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return the feature weights and ascending thresholds.

    Most weights stay zero, so the solver works on a growing active set of features. It stops when
    no inactive feature's absolute gradient exceeds the penalty (the KKT condition), which makes the
    solution optimal over all features. Logs a warning if the fit does not converge.
    """
    num_features = examples.width
    sample_weights = examples.importance
    level_cdf = (
        np.cumsum(np.bincount(examples.levels, sample_weights))[:-1]
        / sample_weights.sum()
    )
    params = np.concatenate(
        [np.zeros(num_features), np.log(level_cdf / (1 - level_cdf))]
    )
    is_active = np.arange(len(params)) >= num_features
    feature_scales = np.sqrt(examples.uses() + 1)
    converged = True
    while True:
        violations = (
            np.abs(_compute_loss_and_gradient(examples, params)[1][:num_features])
            - penalty
        ) / feature_scales
        candidates = np.flatnonzero((violations > 0) & ~is_active[:num_features])
        if not len(candidates):
            break
        is_active[
            candidates[
                np.argsort(-violations[candidates])[
                    : max(is_active.sum(), INITIAL_ACTIVE_FEATURES)
                ]
            ]
        ] = True
        active_examples = examples.restricted_to(is_active[:num_features])
        params[is_active], converged = _run_fista(
            active_examples, params[is_active], penalty, max_steps
        )
    if not converged:
        log.warning("the ordinal regression has not converged in %d steps", max_steps)
    return params[:num_features], params[num_features:]
