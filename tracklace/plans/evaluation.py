"""Evaluate the recommender on trial playlists and compare search strategies."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklace.concurrency import run_concurrently
from tracklace.functions.tracks import artist_uris, feature_terms, track_uris
from tracklace.operators.distributions import histogram
from tracklace.operators.features import FeatureSpace
from tracklace.operators.holdout import (
    TRIAL,
    Experiment,
    compare_strategies,
    score_trials,
    with_neighbour_counts,
)
from tracklace.operators.neighbourhoods import to_neighbour_lists
from tracklace.plans.search import get_search_method
from tracklace.scratch import materialise
from tracklace.settings import DEFAULTS, Settings
from tracklace.sources.store import Workspace

RANK_BINS = 11


def evaluate(
    corpus: DataFrame,
    trials: DataFrame,
    workspace: Workspace,
    settings: Settings = DEFAULTS,
    seed_strategy: str = "first",
    exact: bool = True,
) -> DataFrame:
    """Write and return the ``scores`` of each trial playlist, using exact or MinHash neighbour search.

    Also writes the ``neighbour_lists`` of the trials and the ``rank_histogram`` of held-out tracks.
    """
    experiment = Experiment(
        corpus, trials, settings.seeds, {seed_strategy: seed_strategy}
    )
    neighbours = experiment.neighbours_of_seeds(
        settings.neighbours, search=get_search_method(exact, settings)
    )
    ranks = materialise(experiment.ranks(neighbours))
    workspace.save_all(
        scores=with_neighbour_counts(
            score_trials(ranks, settings.list_length), neighbours
        ),
        neighbour_lists=to_neighbour_lists(trials, neighbours),
        rank_histogram=histogram(ranks, F.col("rec_rank"), RANK_BINS),
    )
    return workspace.read("scores")


def score_seed_strategies(
    corpus: DataFrame,
    trials: DataFrame,
    strategies: Sequence[str],
    workspace: Workspace,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write and return the ``scores`` of each trial and seed selection strategy, including the ``seed_uris``.

    The ``seed_choices`` report lists the mean neighbourhood size and mean recall of each strategy.
    """
    experiment = Experiment(
        corpus, trials, settings.seeds, {strategy: strategy for strategy in strategies}
    )
    neighbours = experiment.neighbours_of_seeds(settings.neighbours)
    scores = with_neighbour_counts(
        score_trials(experiment.ranks(neighbours), settings.list_length), neighbours
    )
    seed_uris = F.sort_array(F.collect_list("term")).alias("seed_uris")
    scores = workspace.save(
        "scores",
        scores.join(
            experiment.split.filter("is_seed").groupBy(*TRIAL).agg(seed_uris), TRIAL
        ),
    )
    summary = compare_strategies(scores, strategies, settings.neighbours)
    metrics = summary.select(
        "strategy", F.struct("mean_neighbours", "mean_recall")
    ).collect()
    workspace.report(
        "seed_choices", {strategy: row.asDict() for strategy, row in sorted(metrics)}
    )
    return scores


def compare_seed_strategies(
    corpus: DataFrame,
    trials: DataFrame,
    strategies: Sequence[str],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare seed selection strategies using a single shared index, search and vote aggregation."""
    experiment = Experiment(
        corpus, trials, settings.seeds, {strategy: strategy for strategy in strategies}
    )
    return _score_and_compare(
        experiment,
        experiment.neighbours_of_seeds(settings.neighbours),
        strategies,
        settings,
    )


def compare_feature_sets(
    corpus: DataFrame,
    trials: DataFrame,
    stop_words: Collection[str],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare the search feature sets ``tracks``, ``artists`` and ``combined`` (both, plus the playlist name)."""
    feature_sets = {
        "tracks": track_uris(),
        "artists": artist_uris(),
        "combined": feature_terms(stop_words),
    }
    experiment, vocabulary = run_concurrently(
        corpus.sparkSession,
        lambda: Experiment(
            corpus, trials, settings.seeds, dict.fromkeys(feature_sets, "first")
        ),
        lambda: FeatureSpace.fit(corpus, stop_words, settings).vocabulary,
    )
    neighbours = experiment.neighbours_by_features(
        vocabulary, feature_sets, settings.neighbours
    )
    return _score_and_compare(experiment, neighbours, list(feature_sets), settings)


def compare_neighbour_counts(
    corpus: DataFrame,
    trials: DataFrame,
    k_values: Sequence[int],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score voting by the ``k`` nearest neighbours for each ``k`` in ``k_values``, reusing a single search."""
    strategies = [str(k) for k in k_values]
    experiment = Experiment(
        corpus, trials, settings.seeds, dict.fromkeys(strategies, "first")
    )
    neighbours = experiment.neighbours_of_seeds(max(k_values), only=strategies[0])
    k = F.col("strategy").cast("long")
    top_k = neighbours.withColumn("strategy", F.explode(F.lit(strategies))).filter(
        F.col("neighbour_rank") <= k
    )
    return (
        _score_and_compare(experiment, top_k, strategies, settings)
        .select(k.alias("k"), "*")
        .drop("strategy", "n_full")
    )


def _score_and_compare(
    experiment: Experiment,
    neighbours: DataFrame,
    strategies: Sequence[str],
    settings: Settings,
) -> DataFrame:
    scores = with_neighbour_counts(
        score_trials(experiment.ranks(neighbours), settings.list_length), neighbours
    )
    return compare_strategies(scores, strategies, settings.neighbours)
