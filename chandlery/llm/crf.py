"""A linear-chain conditional random field that tags tokens as inside or outside a span.

A tag sequence's score is the sum of the emission scores of its inside tokens, plus a transition
score for each adjacent pair of inside tokens. Any two-tag transition matrix can be expressed this
way. Sequences are concatenated with no transition score across their boundaries, so a whole batch
is processed in one pass.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Scores are clipped to this bound so that products of their odds cannot overflow.
_MAX_SCORE = 30.0


class Posterior(NamedTuple):
    """Marginal probabilities that each token is ``inside``, and that it and the prior one are."""

    inside: np.ndarray
    both_inside: np.ndarray


def forward_backward(
    scores: np.ndarray, has_previous: np.ndarray, transition: float
) -> Posterior:
    """Compute exact marginals. ``has_previous`` is false for the first token of each sequence."""
    odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    pair_odds = np.where(
        has_previous, np.exp(np.clip(transition, -_MAX_SCORE, _MAX_SCORE)), 1.0
    )
    ones = np.ones(len(odds))
    # Given its neighbour's odds x, a token's odds are: odds * (pair_odds * x + 1) / (x + 1).
    forward = _solve_recurrence(odds * pair_odds, odds, ones)
    backward = _solve_recurrence(
        (odds * np.roll(pair_odds, -1))[::-1], odds[::-1], ones
    )[::-1]
    marginal_odds = forward * backward / odds
    prev_forward = np.roll(forward, 1)
    joint = prev_forward * pair_odds * backward
    return Posterior(
        marginal_odds / (1 + marginal_odds),
        has_previous * joint / (1 + prev_forward + backward + joint),
    )


def fit_crf(
    features: np.ndarray,
    token_types: np.ndarray,
    labels: np.ndarray,
    has_previous: np.ndarray,
    l2_penalty: float,
    passes: int,
) -> tuple[np.ndarray, float, float]:
    """Fit the feature weights, bias and transition score by L2-regularized maximum likelihood.

    Token ``t`` is inside a span if ``labels[t]`` is true. Its feature ids are
    ``features[token_types[t]]``, where 0 is padding. The bias is not regularized.
    """
    n_features = features.max() + 1
    n_inside_pairs = np.sum(has_previous & labels & np.roll(labels, 1))

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights, (bias, transition) = params[:n_features], params[n_features:]
        posterior = forward_backward(
            bias + weights[features].sum(axis=1)[token_types], has_previous, transition
        )
        residuals = np.bincount(token_types, labels - posterior.inside, len(features))
        weight_grad = np.bincount(features.ravel(), residuals.repeat(features.shape[1]))
        weight_grad[0] = 0
        transition_grad = (
            n_inside_pairs - posterior.both_inside.sum() - l2_penalty * transition
        )
        return np.append(
            weight_grad - l2_penalty * weights, [residuals.sum(), transition_grad]
        )

    prior_log_odds = np.log((labels.sum() + 0.5) / ((~labels).sum() + 0.5))
    fitted = maximize_rprop(
        compute_gradient, np.append(np.zeros(n_features), [prior_log_odds, 0]), passes
    )
    return fitted[:n_features], float(fitted[n_features]), float(fitted[n_features + 1])


def maximize_rprop(
    gradient_fn: Callable, params: np.ndarray, passes: int
) -> np.ndarray:
    """Maximize with Rprop: each parameter's step size grows until its gradient changes sign."""
    steps = np.full(len(params), 0.5)
    prev_direction = np.zeros(len(params))
    for _ in range(passes):
        direction = np.sign(gradient_fn(params))
        agreement = direction * prev_direction
        steps = np.minimum(
            steps * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1.0), 1.0
        )
        prev_direction = np.where(agreement < 0, 0, direction)
        params = params + steps * prev_direction
    return params


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] * x[t-1] + b[t]) / (c[t] * x[t-1] + 1)`` with initial value 0.

    Two steps compose into one of the same form, so recursive halving replaces a sequential scan.
    """
    if len(a) < 2:
        return b
    even, odd = slice(0, -1, 2), slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    values = b.copy()
    values[odd] = _solve_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    previous = values[1:-1:2]
    values[2::2] = (a[2::2] * previous + b[2::2]) / (c[2::2] * previous + 1)
    return values
