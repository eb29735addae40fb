"""Queries on track sequences: n-grams, transitions and next-track prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklace.operators.distributions import head_share, spectrum_with_gaps
from tracklace.operators.entries import bigram_counts
from tracklace.operators.sequences import (
    bigram_chart,
    compute_pagerank,
    compute_top_successor_shares,
    compute_ngram_totals,
    evaluate_successor_accuracy,
)
from tracklace.sources.tables import Tables


def bigram_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank all bigrams (pairs of consecutive tracks)."""
    return bigram_chart(Tables(spark, data_dir).corpus)


def ngram_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, distinct and singleton counts for track n-grams of length 1 to 3."""
    return compute_ngram_totals(Tables(spark, data_dir).corpus, longest=3)


def bigram_frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bigrams at each frequency, with the gap from the previous observed frequency."""
    frequencies = spectrum_with_gaps(bigram_counts(Tables(spark, data_dir).corpus))
    return frequencies.select(
        "n_occurrences", F.col("n_items").alias("n_bigrams"), "gap"
    )


def bigram_head_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of all track transitions covered by the 10,000 most frequent bigrams."""
    return head_share(bigram_counts(Tables(spark, data_dir).corpus), size=10_000)


def next_track_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most likely next tracks for each track."""
    return compute_top_successor_shares(Tables(spark, data_dir).corpus, length=10)


def next_track_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the corpus's successor counts predict the next track in the trial playlists."""
    tables = Tables(spark, data_dir)
    return evaluate_successor_accuracy(tables.corpus, tables.trials)


def track_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score tracks by PageRank over the track transition graph, as an alternative to raw popularity."""
    return compute_pagerank(Tables(spark, data_dir).corpus)
