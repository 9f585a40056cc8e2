"""A generative model of noisy labelling functions and a latent binary label (Ratner et al., 2016).

Given the label, the labelling functions (LFs) form a dependency forest in which each has at most
one parent, so correlated LFs are not counted as independent evidence. The forest spans the
strongest correlations not explained by the label (after Chow and Liu, 1968), and is fitted jointly
with the firing probabilities by expectation maximisation. Fitting needs only a count for each vote
pattern.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

# Indexed by label. An LF that has never fired is assumed to have 95% precision.
_PSEUDO_COUNTS = np.array([0.005, 0.095])
_DOUBT = 0.05
_LABEL_WEIGHT = 20.0
# Weaker correlations cannot be distinguished from the effect of the label itself.
_MIN_CORRELATION = 0.3


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters. ``joint[y, i, j, a, b]`` is P(LF i votes a, LF j votes b | label y)."""

    priors: np.ndarray
    joint: np.ndarray
    parents: np.ndarray

    @property
    def firing_rates(self) -> np.ndarray:
        """Firing rate of each LF: row 0 holds the false positive rates, row 1 the recalls."""
        return np.einsum("yiib->yi", self.joint[:, :, :, 1])

    @property
    def accuracies(self) -> np.ndarray:
        """Precision of each LF: the probability of label 1 given that it fires."""
        fire_probs = self.priors[:, None] * self.firing_rates
        return fire_probs[1] / fire_probs.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise correlations between LFs after conditioning on the label."""
        rates = self.firing_rates
        class_covariances = (
            self.joint[..., 1, 1] - rates[:, :, None] * rates[:, None, :]
        )
        covariance = np.tensordot(self.priors, class_covariances, 1)
        std = np.sqrt(self.priors @ (rates * (1 - rates)))
        return covariance / np.outer(std, std)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of binary ``votes``."""
        log_joint = np.tile(np.log(self.priors)[:, None], len(votes))
        for lf, parent in enumerate(self.parents):
            pair_probs = self.joint[:, lf, parent]
            if parent == lf:
                log_joint += np.log(pair_probs.sum(axis=2))[:, votes[:, lf]]
            else:
                conditional_probs = pair_probs / pair_probs.sum(axis=1, keepdims=True)
                log_joint += np.log(conditional_probs)[
                    :, votes[:, lf], votes[:, parent]
                ]
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    first_guess: np.ndarray,
    iterations: int = 100,
) -> LabelModel:
    """Fit a model to patterns of binary ``votes``, their ``counts`` and ``labels`` (NaN if unknown).

    Known labels stay fixed and are upweighted so that their total weight is at least that of the
    unlabelled rows (Nigam et al., 2000). This keeps the latent label from drifting to some other
    signal that the LFs agree on. Unknown labels are initialised from the probabilities in
    ``first_guess``, clipped because a probability of exactly 0 or 1 would never be updated.
    """
    is_labelled = ~np.isnan(labels)
    label_weight = max(
        _LABEL_WEIGHT, counts[~is_labelled].sum() / max(counts[is_labelled].sum(), 1)
    )
    weights = counts * np.where(is_labelled, label_weight, 1.0)
    pos_probs = np.clip(first_guess, _DOUBT, 1 - _DOUBT)
    for _ in range(iterations):
        pos_probs = np.where(is_labelled, labels, pos_probs)
        model = _estimate_parameters(
            votes, np.stack([1 - pos_probs, pos_probs]) * weights
        )
        pos_probs = model.posterior(votes)
    return model


def _estimate_parameters(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Run the M-step, weighting row ``n`` of ``votes`` by ``weights[y, n]`` for label y."""
    num_lfs = votes.shape[1]
    one_hot = (
        np.stack([1 - votes, votes], axis=2)
        .reshape(len(votes), 2 * num_lfs)
        .astype(float)
    )
    pair_counts = np.stack(
        [one_hot.T @ (one_hot * weight[:, None]) for weight in weights]
    )
    pair_counts = pair_counts.reshape(2, num_lfs, 2, num_lfs, 2).transpose(
        0, 1, 3, 2, 4
    )

    # Smooth towards independence so that unseen vote combinations retain each LF's own evidence.
    totals = weights.sum(axis=1) + 1
    priors = totals / totals.sum()
    marginals = np.einsum("yiiaa->yia", pair_counts) + _PSEUDO_COUNTS[:, None, None]
    marginals /= marginals.sum(axis=2, keepdims=True)
    independent_joint = np.einsum("yia,yjb->yijab", marginals, marginals)
    joint = (pair_counts + independent_joint) / totals[:, None, None, None, None]
    base_model = LabelModel(priors, joint, parents=np.arange(num_lfs))
    return replace(
        base_model, parents=_maximum_spanning_forest(base_model.correlations)
    )


def _maximum_spanning_forest(correlations: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest, using Prim's algorithm.

    Edges below ``_MIN_CORRELATION`` are dropped. A root is its own parent.
    """
    parents = np.arange(len(correlations))
    visited = parents == 0
    while not visited.all():
        cut_weights = np.where(visited[:, None] & ~visited, correlations, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        visited[child] = True
        if cut_weights[parent, child] >= _MIN_CORRELATION:
            parents[child] = parent
    return parents
