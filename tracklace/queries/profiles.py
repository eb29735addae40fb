"""Summary statistics and distributions for the corpus and the challenge set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklace.functions.tracks import entry_count, track_uris
from tracklace.operators.audit import challenge_breakdown
from tracklace.operators.distributions import (
    approximate_quantiles,
    histograms,
    summarise,
)
from tracklace.operators.entries import uri_counts
from tracklace.operators.popularity import estimate_distinct_items
from tracklace.operators.reshaping import unpivot, fill_missing_labels
from tracklace.operators.sampling import sample_playlists
from tracklace.operators.vocabulary import Vocabulary
from tracklace.plans.profiling import profile_corpus
from tracklace.settings import DEFAULTS
from tracklace.sources.store import Workspace
from tracklace.sources.tables import Tables

# The number of bins for each source and declared field.
FIELD_BINS = {
    "corpus.num_tracks": 27,
    "corpus.num_followers": 27,
    "corpus.num_edits": 11,
    "challenge.num_samples": 27,
    "challenge.num_tracks": 27,
}
PERCENTILES = (25, 50, 75, 90, 99)


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corpus totals and distinct counts, validated against the ranked count tables."""
    return profile_corpus(
        Tables(spark, data_dir).corpus, Workspace.temporary(spark, "profile")
    )


def challenge_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the challenge set by seed count and by whether the name is null, empty or present."""
    return challenge_breakdown(Tables(spark, data_dir).challenge)


def field_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return equal-width histograms of the declared track, follower, edit and seed counts."""
    tables = Tables(spark, data_dir)

    def unpivot_fields(source: str, playlists: DataFrame) -> DataFrame:
        fields = {
            series: F.col(series) for series in FIELD_BINS if series.startswith(source)
        }
        return unpivot(playlists.alias(source), "series", fields).withColumn(
            "denominator", F.lit(1)
        )

    bins = histograms(
        unpivot_fields("corpus", tables.corpus).union(
            unpivot_fields("challenge", tables.challenge)
        ),
        FIELD_BINS,
    )
    source = F.substring_index("series", ".", 1)
    field = F.substring_index("series", ".", -1)
    return bins.select(
        source.alias("source"), field.alias("field"), "bin_no", "left_edge", "frequency"
    )


def vector_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise playlist lengths before and after vectorising, to show the effect of the vocabulary size limit."""
    corpus = Tables(spark, data_dir).corpus
    vocabulary = Vocabulary.fit(corpus, track_uris(), max_size=DEFAULTS.vector_size)
    entry_counts = corpus.select("pid", entry_count().alias("entries"))
    lengths = entry_counts.join(
        vocabulary.term_sets(corpus, track_uris()), "pid", "left"
    ).fillna(0)
    measures = {"entries": F.col("entries"), "nonzeros": F.col("size").cast("long")}
    summary = summarise(unpivot(lengths, "measure", measures), "measure")
    return fill_missing_labels(
        summary, "measure", list(measures), ["n_playlists", "n_zero"]
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tracks, artists, albums and track bigrams, for sizing vocabularies."""
    return estimate_distinct_items(Tables(spark, data_dir).corpus)


def approx_popularity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of playlist length, followers and track frequency, since histograms hide their long tails."""
    corpus = Tables(spark, data_dir).corpus
    playlist_measures = unpivot(
        corpus,
        "measure",
        {"length": entry_count(), "followers": F.col("num_followers")},
    )
    track_measures = uri_counts(corpus, "track_uri").select(
        F.lit("track_entries"), "n_entries"
    )
    return approximate_quantiles(
        playlist_measures.union(track_measures), "measure", PERCENTILES
    )


def playlist_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a reproducible 1% sample of non-empty playlists in full and return each one's ID, name and length."""
    sample = sample_playlists(Tables(spark, data_dir).corpus, fraction=0.01, seed=1)
    saved_sample = Workspace.temporary(spark, "sample").save("playlists", sample)
    return saved_sample.select("pid", "name", entry_count().alias("n_entries"))
