"""Reports on vocabularies and on playlists encoded as vocabulary ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklace.functions.tracks import artist_uris, track_bigrams, track_uris
from tracklace.operators.features import (
    FeatureSpace,
    term_frequencies,
    explode_vectors,
    format_vectors,
)
from tracklace.operators.vocabulary import Vocabulary
from tracklace.operators.voting import fit_track_vocabulary
from tracklace.plans import encoding
from tracklace.settings import DEFAULTS
from tracklace.sources.store import Workspace
from tracklace.sources.tables import Tables


def feature_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined vocabulary of tracks, artists and name tokens used by the neighbour search."""
    tables = Tables(spark, data_dir)
    return FeatureSpace.fit(tables.corpus, tables.stop_words).vocabulary.table


def track_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate track vocabulary. A track's rank is both its id and the recommendation tie-breaker."""
    vocabulary = fit_track_vocabulary(Tables(spark, data_dir).corpus, DEFAULTS)
    saved_vocab = encoding.save_vocabulary(
        vocabulary, Workspace.temporary(spark, "vocabulary"), "track_vocabulary"
    )
    return saved_vocab.table.withColumnRenamed("term", "track_uri")


def corpus_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corpus playlist's sparse count vector over tracks, artists and name tokens, in long format."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.temporary(spark, "features")
    return explode_vectors(
        encoding.vectorise_corpus(tables.corpus, tables.stop_words, workspace)
    )


def challenge_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each challenge playlist's vector in long format, encoded with the saved corpus vocabulary."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.temporary(spark, "features")
    space = encoding.fit_features(tables.corpus, tables.stop_words, workspace)
    term_counts = explode_vectors(
        encoding.vectorise_challenge(tables.challenge, tables.stop_words, workspace)
    )
    return space.vocabulary.decode(term_counts).select(
        "pid", "tid", "term", "tf", "n_terms"
    )


def challenge_vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report corpus vocabulary coverage for each challenge playlist and whether it is sufficient for a search."""
    tables = Tables(spark, data_dir)
    return FeatureSpace.fit(tables.corpus, tables.stop_words).coverage(tables.challenge)


def track_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each playlist's tracks as a count vector over a fixed-size vocabulary, for use as ML features."""
    corpus = Tables(spark, data_dir).corpus
    workspace = Workspace.temporary(spark, "track-vectors")
    _, vectors = encoding.vectorise_terms(
        corpus, track_uris(), workspace, min_df=1, max_size=DEFAULTS.vector_size
    )
    return format_vectors(vectors)


def bigram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track bigrams found in at least two playlists, with their indices in the bigram vectors."""
    table = _fit_bigram_vocabulary(Tables(spark, data_dir).corpus).table
    return table.select(
        (F.col("tid") - 1).alias("bigram_index"),
        F.col("term").alias("bigram"),
        "tf",
        "df",
    )


def bigram_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each playlist's count vector over the track bigrams found in at least two playlists, in long format."""
    corpus = Tables(spark, data_dir).corpus
    vocabulary = _fit_bigram_vocabulary(corpus)
    encoding.save_vocabulary(
        vocabulary, Workspace.temporary(spark, "bigram-vectors"), "bigram_vocabulary"
    )
    term_counts = term_frequencies(corpus, track_bigrams(), vocabulary)
    return term_counts.select(
        "pid",
        (F.col("tid") - 1).alias("bigram_index"),
        F.col("term").alias("bigram"),
        "tf",
    )


def artist_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the playlist-by-artist utility matrix, using occurrence counts as implicit ratings."""
    corpus = Tables(spark, data_dir).corpus
    term_counts = term_frequencies(
        corpus,
        artist_uris(),
        Vocabulary.fit(corpus, artist_uris(), min_df=DEFAULTS.min_df),
    )
    return term_counts.select(
        "pid",
        F.col("term").alias("artist_uri"),
        (F.col("tid") - 1).alias("artist_index"),
        F.col("tf").alias("rating"),
    )


def entry_id_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all complete entries with dense integer ids for their track, album and artist."""
    return encoding.encode_entry_ids(
        Tables(spark, data_dir).corpus, Workspace.temporary(spark, "dictionaries")
    )


def seed_index_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the challenge seeds with a corpus track vocabulary, then decode them with its saved copy."""
    tables = Tables(spark, data_dir)
    vocabulary = Vocabulary.fit(tables.corpus, track_uris())
    encoded_seeds = vocabulary.occurrences(tables.challenge, track_uris()).select(
        "pid", "pos", "tid"
    )
    saved_vocab = encoding.save_vocabulary(
        vocabulary, Workspace.temporary(spark, "track-index"), "track_index"
    )
    return saved_vocab.decode(encoded_seeds, "decoded_uri").select(
        "pid",
        F.col("pos").cast("long"),
        (F.col("tid") - 1).alias("track_index"),
        "decoded_uri",
    )


def _fit_bigram_vocabulary(corpus: DataFrame) -> Vocabulary:
    return Vocabulary.fit(
        corpus, track_bigrams(), min_df=DEFAULTS.min_df, max_size=DEFAULTS.vector_size
    )
