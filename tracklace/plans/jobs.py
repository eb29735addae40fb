"""Recommender entry points. Jobs take paths rather than DataFrames and resume from previously completed stages.

``corpus`` and ``challenge`` may each point to a stored table, plain Parquet or raw JSON files. A stage is only
skipped if it was completed with the same input files and settings.
"""

from pyspark.sql import DataFrame, SparkSession

from tracklace.plans.recommend import (
    recommend_from_saved_lists,
    list_hot_tracks,
    run_recommender,
)
from tracklace.plans.search import export_neighbour_lists, search_neighbours
from tracklace.settings import DEFAULTS, Settings
from tracklace.sources.files import fingerprint
from tracklace.sources.inputs import open_challenge, open_corpus, open_table
from tracklace.sources.schemas import NEIGHBOUR_LIST
from tracklace.sources.store import Workspace
from tracklace.sources.tables import read_stop_words


def search_job(
    spark: SparkSession,
    corpus: str,
    challenge: str,
    output: str,
    *,
    stop_words: str | None = None,
    exact: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find the neighbours of every challenge playlist, save the lists as a table and as CSV, and return the pairs."""
    words = read_stop_words(spark, stop_words)
    workspace = Workspace(
        spark,
        output,
        fingerprint(spark, [corpus, challenge], sorted(words), exact, settings),
    )
    inputs = open_corpus(corpus, workspace), open_challenge(challenge, workspace)
    neighbours = search_neighbours(*inputs, words, workspace, settings, exact=exact)
    export_neighbour_lists(workspace)
    return neighbours


def hot_tracks_job(
    spark: SparkSession,
    corpus: str,
    neighbour_lists: str,
    output: str,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank the tracks of saved neighbourhoods; see ``list_hot_tracks``."""
    workspace = Workspace(
        spark, output, fingerprint(spark, [corpus, neighbour_lists], settings)
    )
    saved_lists = open_table(spark, neighbour_lists, NEIGHBOUR_LIST)
    return list_hot_tracks(
        open_corpus(corpus, workspace), saved_lists, workspace, settings
    )


def submission_job(
    spark: SparkSession,
    corpus: str,
    challenge: str,
    neighbour_lists: str,
    output: str,
    team_info: str,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build a submission from saved neighbour lists and report the stages at which playlists were dropped."""
    workspace = Workspace(
        spark,
        output,
        fingerprint(spark, [corpus, challenge, neighbour_lists], settings),
    )
    saved_lists = open_table(spark, neighbour_lists, NEIGHBOUR_LIST)
    inputs = open_corpus(corpus, workspace), open_challenge(challenge, workspace)
    return recommend_from_saved_lists(
        *inputs, saved_lists, workspace, team_info, settings
    )


def recommender_job(
    spark: SparkSession,
    corpus: str,
    challenge: str,
    output: str,
    team_info: str,
    *,
    stop_words: str | None = None,
    exact: bool = True,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the end-to-end pipeline from a corpus and a challenge set to a submission; see ``run_recommender``."""
    words = read_stop_words(spark, stop_words)
    workspace = Workspace(
        spark,
        output,
        fingerprint(spark, [corpus, challenge], sorted(words), exact, settings),
    )
    inputs = open_corpus(corpus, workspace), open_challenge(challenge, workspace)
    return run_recommender(*inputs, words, workspace, team_info, settings, exact=exact)
