"""Track and artist popularity rankings and frequency distributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklace.functions.tracks import track_uris
from tracklace.operators.distributions import fit_power_law
from tracklace.operators.entries import flatten
from tracklace.operators.popularity import (
    ITEM_KINDS,
    artist_chart,
    rank_by_popularity,
    explode_items_by_kind,
    get_top_tracks_with_names,
    summarise_rank_bands,
    count_singletons,
    count_name_variants,
)
from tracklace.operators.reshaping import fill_missing_labels
from tracklace.sources.tables import Tables

CHART_LENGTH = 10_000
BAND_STARTS = (1, 101, 1_001, 10_001, 11_001, 20_001, 500_001)


def playlist_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the corpus to one row per playlist entry, keeping track positions."""
    return flatten(Tables(spark, data_dir).corpus)


def track_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every track URI with each distinct variant of its track and artist name."""
    return count_name_variants(Tables(spark, data_dir).corpus).drop("n_spelled")


def track_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tracks by frequency, with cumulative shares for a rank-frequency plot."""
    return rank_by_popularity(Tables(spark, data_dir).corpus, track_uris(), "track_uri")


def artist_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all artists by frequency, each with its most common name."""
    return artist_chart(Tables(spark, data_dir).corpus)


def top_tracks_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10,000 most frequent tracks with their track and artist names."""
    return get_top_tracks_with_names(Tables(spark, data_dir).corpus, CHART_LENGTH)


def track_rank_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise track popularity by rank band, from the head to the long tail."""
    return summarise_rank_bands(Tables(spark, data_dir).corpus, BAND_STARTS)


def singleton_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracks, artists and albums that occur only once and so have no predictive value."""
    return count_singletons(Tables(spark, data_dir).corpus)


def power_law_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to the frequencies of tracks, artists, albums and track bigrams."""
    items = explode_items_by_kind(Tables(spark, data_dir).corpus)
    counts = items.groupBy("kind", "uri", "next_uri").agg(
        F.count("*").alias("n_occurrences")
    )
    return fill_missing_labels(
        fit_power_law(counts, "kind"), "kind", ITEM_KINDS, ["n_items"]
    )
