"""Encode playlists with vocabulary ids: as sets for similarity search, and as count vectors for model training."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklace.functions.lists import distinct_values, list_length, array_or_empty
from tracklace.functions.names import name_tokens
from tracklace.functions.tallies import run_end_offsets, run_lengths
from tracklace.functions.tracks import artist_uris, feature_terms, track_uris
from tracklace.functions.vectors import sparse_vector
from tracklace.operators.reshaping import explode_with_position
from tracklace.operators.vocabulary import Vocabulary
from tracklace.settings import DEFAULTS, Settings


@dataclass(frozen=True)
class FeatureSpace:
    """The joint vocabulary of tracks, artists and name tokens used to compare playlists.

    It is fitted on the corpus alone. Other playlists are only encoded with it, so they cannot affect each other.
    """

    vocabulary: Vocabulary
    stop_words: Collection[str]
    min_terms: int

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        stop_words: Collection[str],
        settings: Settings = DEFAULTS,
    ) -> Self:
        """Fit the vocabulary on the corpus."""
        terms = feature_terms(stop_words)
        vocabulary = Vocabulary.fit(
            corpus, terms, min_df=settings.min_df, max_size=settings.vocabulary_size
        )
        return cls(vocabulary, stop_words, settings.min_terms)

    def sets(self, playlists: DataFrame) -> DataFrame:
        """Return term sets for the playlists with enough in-vocabulary terms to be searchable."""
        return self.vocabulary.term_sets(
            playlists, feature_terms(self.stop_words), min_terms=self.min_terms
        )

    def vectors(self, playlists: DataFrame) -> DataFrame:
        """Return count vectors for the playlists with enough in-vocabulary terms to be searchable."""
        return build_count_vectors(
            playlists, feature_terms(self.stop_words), self.vocabulary, self.min_terms
        )

    def coverage(self, playlists: DataFrame) -> DataFrame:
        """Report each playlist's distinct term count, in-vocabulary counts by kind, and whether it is searchable."""
        kinds = {
            "tracks": track_uris(),
            "artists": artist_uris(),
            "tokens": name_tokens(self.stop_words),
        }
        term_lists = playlists.select(
            "pid", *[terms.alias(kind) for kind, terms in kinds.items()]
        )
        term_lists = term_lists.withColumn("terms", distinct_values(F.concat(*kinds)))
        kind_flags = {kind: F.array_contains(kind, F.col("term")) for kind in kinds}
        known_terms = self.vocabulary.encode(
            explode_with_position(
                term_lists, "terms", "term", "pid", *kinds
            ).withColumns(kind_flags)
        )
        kind_counts = [F.count_if(kind).alias(f"n_known_{kind}") for kind in kinds]
        counts = known_terms.groupBy("pid").agg(
            F.count("*").alias("n_known"), *kind_counts
        )
        report = (
            term_lists.select("pid", list_length("terms").alias("n_terms"))
            .join(counts, "pid", "left")
            .fillna(0)
        )
        return report.withColumn("searchable", F.col("n_known") >= self.min_terms)


def encode_term_sets(
    queries: DataFrame, corpus: DataFrame, terms: Column
) -> tuple[DataFrame, DataFrame]:
    """Encode the queries and the corpus as term sets, counting every element of ``terms`` towards set size.

    Only terms that occur in a query can match, so only those need ids. This avoids fitting on the far larger corpus.
    """
    vocabulary = Vocabulary.fit(queries, terms)
    return vocabulary.term_sets(queries, terms), vocabulary.term_sets(
        corpus, terms, count_unknown=True
    )


def build_count_vectors(
    playlists: DataFrame, terms: Column, vocabulary: Vocabulary, min_terms: int = 0
) -> DataFrame:
    """Return ``pid`` and ``features``, a ``sparse_vector`` with each in-vocabulary term's count at index ``tid - 1``.

    Playlists with fewer than ``min_terms`` distinct in-vocabulary terms are dropped.
    """
    id_lists = vocabulary.id_lists(playlists, terms)
    if min_terms > 1:
        id_lists = id_lists.filter(F.size(F.array_distinct("tids")) >= min_terms)
    elif min_terms == 0:
        id_lists = playlists.select("pid").join(id_lists.hint("merge"), "pid", "left")
    indices = F.transform("ends", lambda end: F.get("tids", end - 1) - 1)
    features = sparse_vector(
        vocabulary.size, array_or_empty(indices), array_or_empty(run_lengths("ends"))
    )
    return id_lists.withColumn("ends", run_end_offsets("tids")).select(
        "pid", features.alias("features")
    )


def explode_vectors(vectors: DataFrame) -> DataFrame:
    """Explode count vectors into one row per non-zero value: ``pid``, ``tid``, ``tf`` and the vector's ``n_terms``."""
    fields = vectors.select("pid", "features.*")
    return explode_with_position(fields, "indices", "index", "pid", "values").select(
        "pid",
        (F.col("index").cast("long") + 1).alias("tid"),
        F.get("values", "pos").cast("long").alias("tf"),
        list_length("values").alias("n_terms"),
    )


def format_vectors(vectors: DataFrame) -> DataFrame:
    """Format count vectors for display: ``vector_size``, ``n_nonzero`` and ``cells`` such as ``0:1,17:2``."""
    fields = vectors.select("pid", "features.*")
    cells = F.zip_with(
        "indices",
        "values",
        lambda index, value: F.concat_ws(":", index, value.cast("long")),
    )
    return fields.select(
        "pid",
        F.col("size").cast("long").alias("vector_size"),
        list_length("indices").alias("n_nonzero"),
        F.array_join(cells, ",").alias("cells"),
    )


def term_frequencies(
    playlists: DataFrame, terms: Column, vocabulary: Vocabulary
) -> DataFrame:
    """Return the playlist-by-term matrix as rows of ``pid``, ``term``, ``tid`` and the count ``tf``."""
    term_lists = playlists.select("pid", terms.alias("terms")).repartition("pid")
    known_terms = vocabulary.occurrences(term_lists, F.col("terms"))
    return known_terms.groupBy("pid", "term", "tid").agg(F.count("*").alias("tf"))
