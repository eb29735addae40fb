"""Queries on the saved neighbour lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklace.operators.continuation import dropout_reasons, funnel, seed_ranks
from tracklace.operators.distributions import histogram
from tracklace.operators.neighbourhoods import (
    describe_neighbours,
    summarise_list_lengths,
    explode_neighbours,
    themes,
)
from tracklace.operators.voting import (
    rank_artists,
    rank_tracks,
    fit_track_vocabulary,
    count_raw_votes,
)
from tracklace.settings import DEFAULTS
from tracklace.sources.tables import Tables


def neighbour_list_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the lengths of the saved neighbour lists and count neighbours missing from the corpus."""
    tables = Tables(spark, data_dir)
    return summarise_list_lengths(tables.neighbour_lists, tables.corpus)


def neighbour_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and metadata of every saved neighbour, for manual inspection."""
    tables = Tables(spark, data_dir)
    return describe_neighbours(tables.neighbour_lists, tables.corpus)


def neighbourhood_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each challenge playlist's most common neighbour name and how many neighbours share its own name."""
    tables = Tables(spark, data_dir)
    return themes(tables.challenge, tables.neighbour_lists, tables.corpus)


def neighbourhood_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the artists in each saved neighbourhood by local and then global popularity."""
    tables = Tables(spark, data_dir)
    return rank_artists(explode_neighbours(tables.neighbour_lists), tables.corpus)


def vote_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of votes per candidate track and neighbourhood, showing how much support candidates have."""
    tables = Tables(spark, data_dir)
    return histogram(
        count_raw_votes(explode_neighbours(tables.neighbour_lists), tables.corpus),
        F.col("votes"),
        bins=21,
    )


def seed_track_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank of each challenge playlist's seed tracks in its neighbourhood, before seeds are filtered out."""
    tables = Tables(spark, data_dir)
    vocabulary = fit_track_vocabulary(tables.corpus, DEFAULTS)
    ranked_tracks = rank_tracks(
        explode_neighbours(tables.neighbour_lists), tables.corpus, vocabulary
    )
    return seed_ranks(tables.challenge, ranked_tracks)


def missing_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return challenge playlists that get no recommendations from their neighbours, with the dropout reason."""
    return _get_dropout_reasons(Tables(spark, data_dir)).dropna()


def continuation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the challenge playlists remaining after each stage, from saved neighbour list to new tracks."""
    return funnel(_get_dropout_reasons(Tables(spark, data_dir)))


def _get_dropout_reasons(tables: Tables) -> DataFrame:
    vocabulary = fit_track_vocabulary(tables.corpus, DEFAULTS)
    return dropout_reasons(
        tables.challenge, tables.neighbour_lists, tables.corpus, vocabulary
    )
