"""Weak supervision: jointly estimate labeler reliability and train a span classifier without ground-truth labels.

Follows Raykar et al., "Learning From Crowds" (2010). Whether a candidate is PII is a latent variable. A logistic model
of its features gives the prior, and labeler votes are conditionally independent given the true class. Expectation-
maximisation (EM) alternates between computing soft labels and refitting both components to those labels.

Candidates with identical evidence are interchangeable, so one aggregation over the corpus yields sufficient statistics
for EM. The result has at most one row per combination of votes and features, regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwatch.llm.pii.candidates import ABSTAIN, AGAINST, FOR, FEATURES, candidates
from bandwatch.llm.pii.kinds import KINDS, LABELERS, PiiKind

# Prior probabilities of AGAINST, ABSTAIN and FOR votes, for non-PII (row 0) and PII (row 1) spans.
_PRIOR_VOTE_RATES = np.array([[0.30, 0.65, 0.05], [0.02, 0.48, 0.50]])
_PRIOR_LOG_ODDS = -1.0
# Strength of the vote rate prior, as a pseudo-count of candidates.
_PRIOR_WEIGHT = 10.0
# A labeler that can abstain only votes AGAINST on concrete evidence, so its false negative rate is capped. Without
# the cap, a common false positive, such as a hospital named after a person, can be learned as a variant of real PII.
_MAX_FALSE_NEGATIVE_RATE = 0.05
_RIDGE_PENALTY = 1.0

_NUM_FEATURE_VALUES = 1 + max(len(patterns) for _, patterns in FEATURES.values())
_MAX_ITERATIONS = 1000
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class KindModel:
    """Fitted parameters for one PII kind.

    ``vote_rates[labeler, true_class, vote]`` is the probability of that vote given a non-PII (0) or PII (1) span.
    The final classifier's log-odds for a span are ``bias`` plus the sum of ``weights[index, value]`` over its
    evidence vector.
    """

    vote_rates: np.ndarray
    share: float
    bias: float
    weights: np.ndarray

    def reliabilities(self) -> dict[str, float]:
        """Return the estimated accuracy, excluding abstentions, of each labeler that votes on this kind."""
        non_pii = (1 - self.share) * self.vote_rates[:, 0]
        pii = self.share * self.vote_rates[:, 1]
        correct = pii[:, FOR] + non_pii[:, AGAINST]
        errors = pii[:, AGAINST] + non_pii[:, FOR]
        return {
            name: float(p_correct / (p_correct + p_error))
            for name, p_correct, p_error in zip(LABELERS, correct, errors)
            if p_correct + p_error
        }


def fit_span_model(docs: DataFrame, *, text_col: str = "text") -> dict[str, KindModel]:
    """Fit one model per PII kind on all candidates in ``docs``. A kind with no candidates falls back to its priors."""
    evidence_counts = (
        docs.select(F.inline(candidates(F.col(text_col))))
        .groupBy("kind", "evidence")
        .count()
        .collect()
    )
    models = {}
    for kind_index, kind in enumerate(KINDS):
        kind_rows = sorted(
            [*row.evidence, row["count"]]
            for row in evidence_counts
            if row.kind == kind_index
        )
        table = np.array(kind_rows, np.int64).reshape(
            -1, len(LABELERS) + len(FEATURES) + 1
        )
        models[kind.name] = fit_kind_model(
            kind, table[:, : len(LABELERS)], table[:, len(LABELERS) : -1], table[:, -1]
        )
    return models


def fit_kind_model(
    kind: PiiKind, votes: np.ndarray, feature_values: np.ndarray, counts: np.ndarray
) -> KindModel:
    """Run EM on rows of ``votes`` and ``feature_values``, weighted by the candidate ``counts``.

    Labels are initialised by majority vote. Candidates with no positive vote stay fixed as non-PII, which prevents
    label switching between the two classes.
    """
    allowed_votes = np.array(
        [
            [bool(labeler.objects), True, bool(labeler.supports)]
            for labeler in kind.labelers
        ]
    )
    prior_rates = _normalise(_PRIOR_VOTE_RATES * allowed_votes[:, None, :])
    one_hot_votes = np.eye(3)[votes]
    features = np.column_stack(
        [
            np.ones(len(counts)),
            np.eye(_NUM_FEATURE_VALUES)[feature_values].reshape(
                -1, len(FEATURES) * _NUM_FEATURE_VALUES
            ),
        ]
    )
    has_positive_vote = (votes == FOR).any(axis=1)
    max_rates = np.ones_like(prior_rates)
    max_rates[(votes == ABSTAIN).any(axis=0), 1, AGAINST] = _MAX_FALSE_NEGATIVE_RATE

    prior_mean = np.zeros(features.shape[1])
    prior_mean[0] = _PRIOR_LOG_ODDS
    coefficients = prior_mean
    labels = ((votes == FOR).sum(axis=1) > (votes == AGAINST).sum(axis=1)).astype(float)
    for _ in range(_MAX_ITERATIONS):
        class_counts = counts[:, None] * np.column_stack([1 - labels, labels])
        rates = _normalise(
            np.einsum("clv,ct->ltv", one_hot_votes, class_counts)
            + _PRIOR_WEIGHT * prior_rates
        )
        rates = _normalise(np.minimum(rates, max_rates))
        coefficients = _logistic_newton_step(
            features, labels, counts, coefficients, prior_mean
        )
        log_odds = features @ coefficients + np.einsum(
            "clv,lv->c", one_hot_votes, _log_likelihood_ratios(rates)
        )
        previous_labels = labels
        labels = has_positive_vote * _sigmoid(log_odds)
        if np.allclose(labels, previous_labels, rtol=0, atol=_TOLERANCE):
            break

    vote_weights = np.pad(
        _log_likelihood_ratios(rates), ((0, 0), (0, _NUM_FEATURE_VALUES - 3))
    )
    weights = np.vstack(
        [vote_weights, coefficients[1:].reshape(-1, _NUM_FEATURE_VALUES)]
    )
    prevalence = (counts @ labels + _sigmoid(_PRIOR_LOG_ODDS)) / (counts.sum() + 1)
    return KindModel(rates, float(prevalence), float(coefficients[0]), weights)


def _logistic_newton_step(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    coefficients: np.ndarray,
    prior_mean: np.ndarray,
) -> np.ndarray:
    """Take one Newton step of ridge logistic regression on soft labels, with a backtracking line search."""

    def loss(params: np.ndarray) -> float:
        log_odds = features @ params
        return (
            counts @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + _RIDGE_PENALTY / 2 * np.square(params - prior_mean).sum()
        )

    predicted = _sigmoid(features @ coefficients)
    gradient = features.T @ (counts * (predicted - labels)) + _RIDGE_PENALTY * (
        coefficients - prior_mean
    )
    hessian = (
        features.T * (counts * predicted * (1 - predicted))
    ) @ features + _RIDGE_PENALTY * np.eye(len(prior_mean))
    step = np.linalg.solve(hessian, gradient)
    current_loss = loss(coefficients)
    while loss(coefficients - step) > current_loss:
        step /= 2
    return coefficients - step


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)


def _log_likelihood_ratios(rates: np.ndarray) -> np.ndarray:
    """Return the log-odds contribution of each (labeler, vote) pair, or 0 for a vote the labeler never casts."""
    return np.log(
        np.divide(
            rates[:, 1],
            rates[:, 0],
            out=np.ones_like(rates[:, 0]),
            where=rates[:, 0] > 0,
        )
    )


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
