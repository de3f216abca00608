"""Logistic regression solver for the toxicity classifier, on a bounded sample of binary features.

Weights are constrained to be non-negative. A custom solver is needed because Spark ML has no loss
for counterfactual logit pairing.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 60
TOLERANCE = 1e-3
# Clip the Newton step, which overshoots where the logistic curve is flat.
MAX_STEP = 2.0


@dataclass(frozen=True)
class PairedLogisticObjective:
    """Summed logistic loss, with positive examples weighted by ``positive_weight``.

    Three penalties are added: ``sparsity`` times the sum of the weights (L1), ``shrinkage`` times
    half the sum of their squares (L2), and ``pairing`` times half the squared logit difference
    between each row and each of its counterfactuals.
    """

    positive_weight: float = 3.0
    sparsity: float = 0.3
    shrinkage: float = 1.0
    pairing: float = 3.0


def fit_paired_logistic(
    variants: Sequence[bytes],
    variant_counts: np.ndarray,
    labels: np.ndarray,
    width: int,
    objective: PairedLogisticObjective,
) -> tuple[float, np.ndarray]:
    """Fit the intercept and weights by cyclic coordinate descent, in feature order.

    ``variants`` holds each row followed by its counterfactuals, each packed as ``width`` bits with
    the least significant bit first.
    """
    shape = (len(variants), math.ceil(width / 8))
    packed = np.frombuffer(b"".join(variants), np.uint8).reshape(shape)
    original_idx = np.cumsum(variant_counts) - variant_counts
    source_idx = np.repeat(original_idx, variant_counts)
    is_counterfactual = source_idx != np.arange(len(source_idx))
    originals, paired_originals, counterfactuals = (
        np.asfortranarray(packed[selector])
        for selector in (original_idx, source_idx[is_counterfactual], is_counterfactual)
    )

    sample_weights = 1 + (objective.positive_weight - 1) * labels
    intercept = math.log(
        (sample_weights @ labels + 0.5) / (sample_weights @ (1 - labels) + 0.5)
    )
    weights = np.zeros(width)
    logits = np.full(len(labels), intercept)
    logit_diffs = np.zeros(len(counterfactuals))
    for iteration in range(MAX_ITERATIONS):
        is_full_pass = iteration % 10 == 0
        largest_step = 0.0
        for feature in range(width) if is_full_pass else np.flatnonzero(weights):
            row_idx = np.flatnonzero(_get_feature_mask(originals, feature))
            feature_diff = _get_feature_mask(paired_originals, feature).astype(
                float
            ) - _get_feature_mask(counterfactuals, feature)
            gradient, hessian = _loss_derivatives(
                logits[row_idx], labels[row_idx], sample_weights[row_idx]
            )
            gradient += objective.sparsity + objective.shrinkage * weights[feature]
            gradient += objective.pairing * (logit_diffs @ feature_diff)
            hessian += objective.shrinkage + objective.pairing * (
                feature_diff @ feature_diff
            )
            step = max(_newton_step(gradient, hessian), -weights[feature])
            weights[feature] += step
            logits[row_idx] += step
            logit_diffs += step * feature_diff
            largest_step = max(largest_step, abs(step))
        step = _newton_step(*_loss_derivatives(logits, labels, sample_weights))
        intercept += step
        logits += step
        if is_full_pass and max(largest_step, abs(step)) < TOLERANCE:
            break
    return intercept, weights


def _get_feature_mask(packed: np.ndarray, feature: int) -> np.ndarray:
    return packed[:, feature >> 3] & np.uint8(1 << (feature & 7)) != 0


def _loss_derivatives(
    logits: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, float]:
    probs = np.exp(-np.logaddexp(0, -logits))
    return sample_weights @ (probs - labels), sample_weights @ (probs * (1 - probs))


def _newton_step(gradient: float, hessian: float) -> float:
    return float(min(MAX_STEP, max(-MAX_STEP, -gradient / (hessian + 1e-9))))
