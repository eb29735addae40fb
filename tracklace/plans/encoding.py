"""Jobs that encode playlists numerically and save the artifacts needed to encode new playlists consistently."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklace.concurrency import map_concurrently
from tracklace.functions.tracks import track_uris
from tracklace.operators.entries import flatten
from tracklace.operators.features import FeatureSpace, build_count_vectors
from tracklace.operators.popularity import count_terms_by_kind
from tracklace.operators.similarity.minhash import hashed_sets, signatures
from tracklace.operators.translation import map_list_elements
from tracklace.operators.vocabulary import Vocabulary
from tracklace.scratch import materialise
from tracklace.settings import DEFAULTS, Settings
from tracklace.sources.store import Workspace

ID_COLUMNS = {"track": "tid", "album": "alid", "artist": "arid"}


def save_vocabulary(
    vocabulary: Vocabulary, workspace: Workspace, table_name: str
) -> Vocabulary:
    """Save a vocabulary to ``table_name`` and return a vocabulary backed by the saved table."""
    return Vocabulary(workspace.save(table_name, vocabulary.table), vocabulary.size)


def load_vocabulary(workspace: Workspace, table_name: str) -> Vocabulary:
    """Load a vocabulary written by ``save_vocabulary``."""
    return Vocabulary.from_table(workspace.read(table_name))


def fit_features(
    corpus: DataFrame,
    stop_words: Collection[str],
    workspace: Workspace,
    settings: Settings = DEFAULTS,
) -> FeatureSpace:
    """Fit the feature space on the corpus and save it as the table ``feature_vocabulary``."""
    table = workspace.stage(
        "feature_vocabulary",
        lambda: FeatureSpace.fit(corpus, stop_words, settings).vocabulary.table,
    )
    return FeatureSpace(Vocabulary.from_table(table), stop_words, settings.min_terms)


def vectorise_corpus(
    corpus: DataFrame,
    stop_words: Collection[str],
    workspace: Workspace,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and write ``feature_vocabulary``, then write and return ``corpus_vectors``."""
    return workspace.save(
        "corpus_vectors",
        fit_features(corpus, stop_words, workspace, settings).vectors(corpus),
    )


def vectorise_challenge(
    challenge: DataFrame,
    stop_words: Collection[str],
    workspace: Workspace,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Encode the challenge set with the saved ``feature_vocabulary``; write and return ``challenge_vectors``.

    Playlists with too few known terms are written to ``dropped_playlists``.
    """
    feature_space = FeatureSpace(
        load_vocabulary(workspace, "feature_vocabulary"), stop_words, settings.min_terms
    )
    vectors = workspace.save("challenge_vectors", feature_space.vectors(challenge))
    workspace.save(
        "dropped_playlists",
        challenge.select("pid", "name").join(vectors, "pid", "left_anti"),
    )
    return vectors


def vectorise_terms(
    corpus: DataFrame,
    terms: Column,
    workspace: Workspace,
    *,
    min_df: int,
    max_size: int,
) -> tuple[Vocabulary, DataFrame]:
    """Fit a vocabulary on any array column; write and return the ``vocabulary`` and the count ``vectors``."""
    fitted = Vocabulary.fit(corpus, terms, min_df=min_df, max_size=max_size)
    vocabulary = save_vocabulary(fitted, workspace, "vocabulary")
    return vocabulary, workspace.save(
        "vectors", build_count_vectors(corpus, terms, vocabulary)
    )


def encode_entry_ids(corpus: DataFrame, workspace: Workspace) -> DataFrame:
    """Write 0-based id dictionaries for tracks, albums and artists; return the entries that have all three ids."""
    counts = materialise(count_terms_by_kind(corpus))

    def build_dictionary(kind: str) -> Vocabulary:
        dictionary = Vocabulary.from_counts(counts.filter(F.col("kind") == kind))
        id_lookup = dictionary.table.select(
            F.col("term").alias(f"{kind}_uri"), (F.col("tid") - 1).alias("id")
        )
        workspace.save(f"{kind}_dictionary", id_lookup)
        return dictionary

    uri_fields = [f"{kind}_uri" for kind in ID_COLUMNS]
    dictionaries = dict(
        zip(uri_fields, map_concurrently(workspace.spark, build_dictionary, ID_COLUMNS))
    )
    term_cols = [F.col(f"{field}.term").alias(field) for field in uri_fields]
    id_cols = [
        (F.col(f"{field}.tid") - 1).alias(name)
        for field, name in zip(uri_fields, ID_COLUMNS.values())
    ]
    return _join_dictionaries(corpus, dictionaries).select(
        "pid", "pos", *term_cols, *id_cols
    )


def build_signature_index(
    corpus: DataFrame, workspace: Workspace, n_hashes: int, seed: int = 0
) -> DataFrame:
    """Save the MinHash parameters, then write and return the ``signatures`` of the corpus's track sets."""
    workspace.report(
        "signature_recipe", {"hash": "xxhash64", "n_hashes": n_hashes, "seed": seed}
    )
    return workspace.save("signatures", compute_playlist_signatures(corpus, workspace))


def compute_playlist_signatures(
    playlists: DataFrame, workspace: Workspace
) -> DataFrame:
    """Compute MinHash signatures with the saved parameters, so they are comparable with the workspace's index."""
    hash_params = workspace.read_report("signature_recipe")
    return signatures(
        hashed_sets(playlists, track_uris()),
        hash_params["n_hashes"],
        hash_params["seed"],
    )


def _join_dictionaries(
    corpus: DataFrame, dictionaries: Mapping[str, Vocabulary]
) -> DataFrame:
    """Encode each given field as a struct of ``term`` and ``tid``, dropping entries with any unmatched field."""
    if all(dictionary.fits_broadcast for dictionary in dictionaries.values()):
        entries = flatten(corpus, *dictionaries)
        for field, dictionary in dictionaries.items():
            term_with_id = F.struct(F.col(field).alias("term"), "tid")
            entries = (
                dictionary.encode(entries, field)
                .withColumn(field, term_with_id)
                .drop("tid")
            )
        return entries
    term_lists = corpus.select(
        "pid", *[F.col(f"tracks.{field}").alias(field) for field in dictionaries]
    )
    encoded = map_list_elements(
        term_lists,
        {
            field: dictionary.entries_by("term")
            for field, dictionary in dictionaries.items()
        },
    )
    entries = flatten(
        encoded.select("pid", F.arrays_zip(*dictionaries).alias("tracks")),
        *dictionaries,
    )
    return entries.dropna(subset=list(dictionaries))
