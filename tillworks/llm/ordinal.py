"""Cumulative-link ordinal regression with a logit link (McCullagh, 1980) on sparse count features.

All classes share one weight per feature and differ only in their ordered thresholds:
``P(label > k) = sigmoid(weights . features - thresholds[k])``.
"""

import numpy as np

_STEPS, _FIRST_STEP_SIZE = 1000, 0.5
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.99


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((scores - thresholds) / 2)


def fit_ordinal(
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    num_features: int,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    l1_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ``num_features`` weights and the class thresholds by L1-regularised maximum likelihood.

    Features are in COO format: sample ``row_indices[i]`` has feature ``feature_indices[i]``. ``sample_weights`` holds
    each sample's frequency. ``labels`` start at 0, and every class must be present. Feature weights are constrained to
    be non-negative, so adding benign text can't lower a score.
    The optimiser is projected Adam. Thresholds are parameterised as a first threshold and log gaps to keep them ordered.
    """
    cumulative_counts = np.cumsum(np.bincount(labels, sample_weights))
    initial_thresholds = np.log(
        cumulative_counts[:-1] / (cumulative_counts[-1] - cumulative_counts[:-1])
    )
    params = np.concatenate(
        (
            np.zeros(num_features),
            initial_thresholds[:1],
            np.log(np.diff(initial_thresholds)),
        )
    )
    weights = params[:num_features]
    first_threshold = params[num_features : num_features + 1]
    log_gaps = params[num_features + 1 :]
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(_STEPS):
        gaps = np.exp(log_gaps)
        thresholds = np.concatenate(
            ([-np.inf], np.cumsum([*first_threshold, *gaps]), [np.inf])
        )
        scores = np.bincount(row_indices, weights[feature_indices], len(labels))
        p_above_lower = exceedance_probabilities(scores, thresholds[labels])
        p_above_upper = exceedance_probabilities(scores, thresholds[labels + 1])
        gap_term = 1 / np.expm1(np.diff(thresholds))[labels]
        threshold_grad = np.bincount(
            labels, sample_weights * (1 - p_above_lower + gap_term), len(thresholds)
        )
        threshold_grad -= np.bincount(
            labels + 1, sample_weights * (p_above_upper + gap_term), len(thresholds)
        )
        weight_grad = (
            np.bincount(
                feature_indices,
                (sample_weights * (p_above_lower + p_above_upper - 1))[row_indices],
                num_features,
            )
            + l1_penalty
        )
        gradient = np.concatenate(
            (weight_grad, np.cumsum(threshold_grad[-2:0:-1])[::-1] * [1, *gaps])
        )

        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
        params -= (
            _FIRST_STEP_SIZE
            * (1 - step / _STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        np.maximum(weights, 0, out=weights)
    return weights, np.cumsum([*first_threshold, *np.exp(log_gaps)])
