"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of *terms*: lookup tables over the bins of one or two features. Cyclic boosting adds one
shallow tree to each table in turn, so no trees are stored and scoring takes only a few array lookups.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple, Self

import numpy as np

N_BINS = 256
N_PAIR_BINS = 32


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for cyclic gradient boosting.

    Attributes:
        n_cycles: Number of boosting rounds for each main effect.
        n_pairs: Number of pairwise interactions, selected by their gain on the main-effect residuals.
        n_pair_cycles: Number of boosting rounds for each interaction.
        learning_rate: Shrinkage factor applied to each tree.
        damping: L2 regularisation added to each leaf's Hessian, which shrinks leaves with few rows towards zero.
    """

    n_cycles: int = 60
    n_pairs: int = 8
    n_pair_cycles: int = 20
    learning_rate: float = 0.03
    damping: float = 3.0


class Term(NamedTuple):
    """Lookup table of log-odds contributions, indexed by the bins of one or two features."""

    features: tuple[int, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...]) -> Self:
        """Create a term with a zero-initialised table."""
        return cls(
            features,
            np.zeros([N_BINS] if len(features) == 1 else [N_PAIR_BINS] * len(features)),
        )

    def cells(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table, given the bins of all features."""
        return np.ravel_multi_index(
            bins[list(self.features)] * len(self.table) // N_BINS, self.table.shape
        )


@dataclass
class AdditiveModel:
    """Binary classifier defined by per-feature bin ``edges`` and the ``terms`` that sum to the log-odds."""

    edges: list[np.ndarray]
    terms: list[Term]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> Self:
        """Fit the model on ``features`` of shape (n_features, n_samples) and 0/1 ``labels``.

        Class weights are balanced, so a threshold has the same meaning regardless of class imbalance. With an empty
        training set, every predicted probability is 0.5.
        """
        model = cls([_bin_edges(values) for values in features], [])
        if not len(labels):
            return model
        bins = model._bins(features)
        feature_indices = range(len(features))
        model._boost(
            [Term.blank((i,)) for i in feature_indices],
            bins,
            labels,
            config.n_cycles,
            config,
        )

        log_odds = model._log_odds(bins)
        interactions = [Term.blank(pair) for pair in combinations(feature_indices, 2)]
        interactions.sort(
            key=lambda term: -_fit_tree(
                term, term.cells(bins), log_odds, labels, config
            )[1]
        )
        model._boost(
            interactions[: config.n_pairs], bins, labels, config.n_pair_cycles, config
        )
        return model

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each sample."""
        return _sigmoid(self._log_odds(self._bins(features)))

    def _bins(self, features: np.ndarray) -> np.ndarray:
        """Bin each value, rescaling low-cardinality features to the full range so coarser pair bins separate them."""
        raw_bins = [
            (np.searchsorted(edges, values), len(edges) + 1)
            for edges, values in zip(self.edges, features)
        ]
        return np.array(
            [bin_indices * N_BINS // n_bins for bin_indices, n_bins in raw_bins]
        )

    def _log_odds(self, bins: np.ndarray) -> np.ndarray:
        return sum(
            (term.table.take(term.cells(bins)) for term in self.terms),
            np.zeros(bins.shape[1]),
        )

    def _boost(
        self,
        terms: Sequence[Term],
        bins: np.ndarray,
        labels: np.ndarray,
        n_cycles: int,
        config: BoostingConfig,
    ):
        log_odds = self._log_odds(bins)
        cells_by_term = [term.cells(bins) for term in terms]
        for _ in range(n_cycles):
            for term, cells in zip(terms, cells_by_term):
                step = (
                    config.learning_rate
                    * _fit_tree(term, cells, log_odds, labels, config)[0]
                )
                term.table[...] += step
                log_odds += step.take(cells)
        self.terms += terms


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute bin edges as the midpoints between the distinct quantiles of ``values``."""
    quantiles = (
        np.unique(np.quantile(values, np.linspace(0, 1, N_BINS), method="nearest"))
        if len(values)
        else values
    )
    return (quantiles[:-1] + quantiles[1:]) / 2


def _fit_tree(
    term: Term,
    cells: np.ndarray,
    log_odds: np.ndarray,
    labels: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, float]:
    """Compute one Newton step on the logistic loss and return the update table and its gain.

    The tree splits once on each feature of ``term``. All split combinations are evaluated jointly using cumulative
    sums, so an interaction is detected even when neither split has any gain on its own.
    """
    probs = _sigmoid(log_odds)
    shape = term.table.shape
    weights = (
        (len(labels) + 2)
        / 2
        / (1 + np.where(labels, labels.sum(), len(labels) - labels.sum()))
    )
    gradients = weights * (labels - probs)
    hessians = weights * probs * (1 - probs)
    leaf_stats = np.array(
        [
            [
                np.bincount(cells, stat, term.table.size).reshape(shape)
                for stat in (gradients, hessians)
            ]
        ]
    )
    for axis in range(2, leaf_stats.ndim):
        left_sums = leaf_stats.cumsum(axis)
        leaf_stats = np.concatenate([left_sums, left_sums.take([-1], axis) - left_sums])
    leaf_values = leaf_stats[:, 0] / (leaf_stats[:, 1] + config.damping)
    gains = (leaf_values * leaf_stats[:, 0]).sum(axis=0)
    best_splits = np.unravel_index(gains.argmax(), shape)
    leaf_indices = sum(
        (bin_indices > split) << axis
        for axis, (bin_indices, split) in enumerate(zip(np.indices(shape), best_splits))
    )
    return leaf_values[:, *best_splits][leaf_indices], gains[best_splits]
