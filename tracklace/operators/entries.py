"""Flatten nested playlists into rows, and count their terms, URIs and track bigrams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklace.operators.partitioning import repartition_if_small
from tracklace.operators.reshaping import explode_with_position
from tracklace.sources.schemas import ENTRY


def flatten(playlists: DataFrame, *fields: str) -> DataFrame:
    """Return one row per entry, including nulls: ``pid``, zero-based ``pos`` and the given fields (default: all)."""
    fields = fields or tuple(ENTRY.names)
    # Zip individual fields instead of exploding whole entries, so the scan can prune the other nested fields.
    entries = F.arrays_zip(*[F.col(f"tracks.{field}").alias(field) for field in fields])
    return explode_with_position(playlists, entries, "entry", "pid").select(
        "pid", F.col("pos").cast("long"), "entry.*"
    )


def select_term_lists(playlists: DataFrame, terms: Column) -> DataFrame:
    """Select ``pid`` and the ``terms`` array, repartitioning small inputs for per-element processing."""
    return repartition_if_small(playlists.select("pid", terms.alias("terms")))


def explode_track_ngrams(playlists: DataFrame, *output_columns: str) -> DataFrame:
    """Return one row per n-gram of consecutive tracks, with ``pid`` and one URI in each of the n ``output_columns``.

    N-grams containing a null entry or URI are dropped.
    """
    exploded = explode_with_position(
        playlists.select("pid", F.col("tracks.track_uri").alias("uris")),
        "uris",
        "uri",
        "pid",
        "uris",
    )
    ngram_uris = [
        F.get("uris", F.col("pos") + offset).alias(name)
        for offset, name in enumerate(output_columns)
    ]
    return exploded.select("pid", *ngram_uris).dropna(subset=list(output_columns))


def bigram_counts(playlists: DataFrame) -> DataFrame:
    """Return ``first_uri``, ``second_uri`` and ``n_occurrences`` for every pair of consecutive tracks."""
    pair = ("first_uri", "second_uri")
    return (
        explode_track_ngrams(playlists, *pair)
        .groupBy(*pair)
        .agg(F.count("*").alias("n_occurrences"))
    )


def term_counts(playlists: DataFrame, terms: Column, *group_columns: str) -> DataFrame:
    """Compute the term frequency ``tf`` and document frequency ``df`` of each non-null ``term`` in ``terms``.

    Sorting each array makes duplicates adjacent. ``df`` is then a plain sum, partially aggregated before the single
    shuffle, whereas a distinct count would shuffle every (playlist, term) pair.
    """
    sorted_terms = playlists.select(*group_columns, F.sort_array(terms).alias("terms"))
    is_first = ~F.col("term").eqNullSafe(F.get("terms", F.col("pos") - 1))
    return (
        explode_with_position(sorted_terms, "terms", "term", *group_columns, "terms")
        .groupBy(*group_columns, "term")
        .agg(F.count("*").alias("tf"), F.count_if(is_first).alias("df"))
    )


def uri_counts(playlists: DataFrame, field: str) -> DataFrame:
    """Count the entries for each non-null value of ``field``, returning that column and ``n_entries``."""
    return (
        explode_with_position(playlists, f"tracks.{field}", field)
        .groupBy(field)
        .agg(F.count("*").alias("n_entries"))
    )
