"""The first batch job: find and save each challenge playlist's nearest neighbours in the corpus."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklace.functions.lists import array_or_empty
from tracklace.operators.features import FeatureSpace
from tracklace.operators.neighbourhoods import to_neighbour_lists, deduplicate_lists
from tracklace.operators.similarity.exact import nearest_neighbours
from tracklace.operators.similarity.minhash import approximate_neighbours
from tracklace.plans.encoding import fit_features
from tracklace.scratch import materialise
from tracklace.settings import DEFAULTS, Settings
from tracklace.sources.store import Workspace
from tracklace.sources.submission import write_lists_csv


def get_search_method(exact: bool, settings: Settings) -> Callable[..., DataFrame]:
    """Return the exact or MinHash search function, which takes queries, corpus, ``k`` and optionally ``keys``."""
    if exact:
        return nearest_neighbours
    return partial(
        approximate_neighbours,
        n_bands=settings.min_hashes,
        band_width=settings.band_width,
    )


def search_neighbours(
    corpus: DataFrame,
    challenge: DataFrame,
    stop_words: Collection[str],
    workspace: Workspace,
    settings: Settings = DEFAULTS,
    *,
    exact: bool,
) -> DataFrame:
    """Write and return the ``neighbours`` table, with one row per playlist-neighbour pair.

    Also writes the results to ``neighbour_lists`` as one ordered list per challenge playlist, empty if no neighbours
    were found. Completed stages are skipped.
    """

    def find_neighbours() -> DataFrame:
        space = fit_features(corpus, stop_words, workspace, settings)
        return get_search_method(exact, settings)(
            space.sets(challenge), space.sets(corpus), settings.neighbours
        )

    neighbours = workspace.stage("neighbours", find_neighbours)
    workspace.stage(
        "neighbour_lists", lambda: to_neighbour_lists(challenge, neighbours)
    )
    return neighbours


def export_neighbour_lists(workspace: Workspace) -> str:
    """Export the saved ``neighbour_lists`` as CSV and return the output directory."""
    lists = workspace.read("neighbour_lists")
    return workspace.export(
        "neighbour_lists_csv",
        lambda output_dir: write_lists_csv(lists, "recpl", output_dir),
    )


def resume_search(
    corpus: DataFrame,
    challenge: DataFrame,
    saved_lists: DataFrame,
    stop_words: Collection[str],
    workspace: Workspace,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run an exact search for challenge playlists that have no neighbour list yet, and return the completed table.

    ``completed_lists`` is initialised from ``saved_lists`` and has one row (``pid``, ``origin``, ``recpl``) per pid.
    New lists are appended in a single commit, so an interruption cannot leave a partial write. If no lists are
    missing, nothing is appended.
    """
    table = workspace.table("completed_lists")
    if not table.version:
        deduplicated = deduplicate_lists(saved_lists).withColumn(
            "recpl", array_or_empty(F.array_compact("recpl"))
        )
        table.replace(deduplicated.withColumn("origin", F.lit("saved")))

    pending = materialise(
        challenge.select("pid", "name", "tracks").join(table.read(), "pid", "left_anti")
    )
    if not pending.isEmpty():
        space = FeatureSpace.fit(corpus, stop_words, settings)
        neighbours = nearest_neighbours(
            space.sets(pending), space.sets(corpus), settings.neighbours
        )
        table.append(
            to_neighbour_lists(pending, neighbours).withColumn(
                "origin", F.lit("searched")
            )
        )
    return table.read()
