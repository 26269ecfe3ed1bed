"""A linear classifier trained on positive and unlabelled examples (Kiryo et al., 2017).

Unlabelled examples are a mixture of both classes, with the class prior as the fraction of positives.
The negative-class risk is therefore the risk of classifying all unlabelled examples as negative,
minus the prior times the same risk on the positives. True risk is non-negative, so a negative
estimate means the model is overfitting the positives, and that step uses gradient ascent to raise it.
"""

from typing import NamedTuple

import numpy as np

STEPS = 400
LEARNING_RATE = 0.1
SPARSITY = 0.05

# The standard decay rates of the Adam optimizer (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


class SparseExamples(NamedTuple):
    """A COO matrix in which example ``rows[i]`` has ``values[i]`` for feature ``columns[i]``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def margins(
        self, weights: np.ndarray, bias: float, example_count: int
    ) -> np.ndarray:
        """Return the log-odds of each example."""
        return bias + np.bincount(
            self.rows, self.values * weights[self.columns], example_count
        )

    def totals(self, example_weights: np.ndarray, feature_count: int) -> np.ndarray:
        """Return the weighted sum of each feature over all examples."""
        return np.bincount(
            self.columns, self.values * example_weights[self.rows], feature_count
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_non_negative_risk(
    examples: SparseExamples,
    is_positive: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
    feature_count: int,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize the non-negative logistic risk.

    An example may be both positive and unlabelled. Weights are constrained to be non-negative, with
    an L1 penalty of ``SPARSITY`` times the loss weight of one positive example, so that spurious
    features of a few positives get zero weight.
    """
    positive_weights = prior * is_positive / is_positive.sum()
    unlabelled_weights = is_unlabelled / is_unlabelled.sum()
    negative_weights = unlabelled_weights - positive_weights
    l1_penalty = SPARSITY * positive_weights.max()

    parameters = np.append(np.zeros(feature_count), np.log(prior / (1 - prior)))
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        logits = examples.margins(parameters[:-1], parameters[-1], len(is_positive))
        probs = sigmoid(logits)
        if np.sum(negative_weights * np.logaddexp(0, logits)) >= 0:
            logit_grads = positive_weights * (probs - 1) + negative_weights * probs
        else:
            logit_grads = -negative_weights * probs
        gradient = np.append(
            examples.totals(logit_grads, feature_count) + l1_penalty, logit_grads.sum()
        )

        first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
        gradient_rms = np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + 1e-12
        learning_rate = LEARNING_RATE * min(1, 4 * (1 - step / STEPS))
        parameters -= (
            learning_rate * first_moment / (1 - _MEAN_DECAY**step) / gradient_rms
        )
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters[:-1], float(parameters[-1])
