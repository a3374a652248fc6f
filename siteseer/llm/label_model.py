"""Estimate the reliability of labelling functions from their agreement alone, using expectation-maximisation.

Implements the Dawid and Skene (1979) model for binary labels with abstentions: given the true label, each labelling
function votes according to its own confusion matrix. Fitting only requires the count of each vote combination.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

AGAINST, ABSTAIN, FOR = -1, 0, 1

# Weight of the prior, in items per class. Stabilises the estimates for a rare class.
_PRIOR_PSEUDOCOUNT = 10.0
_TOLERANCE = 1e-7

# Identifying error rates requires three labelling functions. If fewer than _MIN_AGREEMENTS items have at least three
# positive votes, items with unopposed positive votes get a probability of at least _PRIOR_CONFIDENCE.
_MIN_AGREEMENTS = 10
_PRIOR_CONFIDENCE = 0.9


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class LabelModel:
    """A label model with positive class prior ``share`` and vote ``rates`` indexed as ``[label, function, vote + 1]``.

    ``unopposed`` is the minimum probability of an item with at least one positive vote and no negative votes.
    """

    share: float
    rates: np.ndarray
    unopposed: float

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        max_fn_rates: np.ndarray,
        max_iter: int = 500,
    ) -> LabelModel:
        """Fit the model to ``votes``, indexed as ``[combination, function]``, where each row occurs ``counts`` times.

        Each labelling function's false negative rate is capped at ``max_fn_rates`` and its false positive rate at 0.5.
        Without these bounds, EM would split even an all-negative dataset into two clusters and label one positive.
        If three functions rarely agree, EM could also mistake a single vote for noise, so in that case unopposed
        positive votes are trusted and the fitted model only resolves conflicts.
        """
        bounds = np.stack([np.full(len(max_fn_rates), 0.5), max_fn_rates])
        error_rates = max_fn_rates / 4
        abstain_rates = np.full(len(max_fn_rates), 0.5)
        pos_prior_rates = np.stack(
            [error_rates, abstain_rates, 1 - abstain_rates - error_rates], axis=1
        )
        prior_rates = np.stack([pos_prior_rates[:, ::-1], pos_prior_rates])
        agreements = counts[(votes == FOR).sum(axis=1) >= 3].sum()
        min_unopposed_prob = _PRIOR_CONFIDENCE if agreements < _MIN_AGREEMENTS else 0.0
        model = cls(0.5, prior_rates, min_unopposed_prob)
        one_hot_votes = np.eye(3)[votes + 1]
        for _ in range(max_iter):
            pos_counts = counts * model.posterior(votes)
            vote_counts = (
                np.einsum(
                    "tc,cvk->tvk",
                    np.stack([counts - pos_counts, pos_counts]),
                    one_hot_votes,
                )
                + _PRIOR_PSEUDOCOUNT * prior_rates
            )
            rates = np.stack(
                [
                    _estimate_bounded_rates(vote_counts[0], FOR, bounds[0]),
                    _estimate_bounded_rates(vote_counts[1], AGAINST, bounds[1]),
                ]
            )
            previous = model
            model = cls(
                (pos_counts.sum() + 1) / (counts.sum() + 2), rates, min_unopposed_prob
            )
            if (
                np.abs(model.rates - previous.rates).max()
                + abs(model.share - previous.share)
                < _TOLERANCE
            ):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each item is positive. Items without a positive vote get 0."""
        log_likelihood_ratio = np.log(self.rates[1] / self.rates[0])[
            np.arange(votes.shape[1]), votes + 1
        ].sum(axis=1)
        probs = sigmoid(log_likelihood_ratio + np.log(self.share / (1 - self.share)))
        return (votes == FOR).any(axis=1) * np.maximum(
            probs, self.unopposed * (votes != AGAINST).all(axis=1)
        )

    def accuracies(self) -> np.ndarray:
        """Return the estimated accuracy of each labelling function, excluding abstentions."""
        neg_joint = (1 - self.share) * self.rates[0]
        pos_joint = self.share * self.rates[1]
        correct = pos_joint[:, FOR + 1] + neg_joint[:, AGAINST + 1]
        incorrect = pos_joint[:, AGAINST + 1] + neg_joint[:, FOR + 1]
        return correct / (correct + incorrect)


def _estimate_bounded_rates(
    vote_counts: np.ndarray, vote: int, bounds: np.ndarray
) -> np.ndarray:
    """Return the maximum likelihood rates per labelling function, with the rate of ``vote`` capped at ``bounds``."""
    capped_rate = np.minimum(vote_counts[:, vote + 1] / vote_counts.sum(axis=1), bounds)
    rates = (
        vote_counts
        * ((1 - capped_rate) / (vote_counts.sum(axis=1) - vote_counts[:, vote + 1]))[
            :, None
        ]
    )
    rates[:, vote + 1] = capped_rate
    return rates
