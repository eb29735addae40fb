"""Tests for vocabularies, feature vectors and the jobs that save them."""

import pytest
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.linalg import SparseVector

from tests.builders import create_df, playlist
from tests.comparisons import plan_of, rows, get_shuffle_columns
from tracklace.functions.tracks import track_uris
from tracklace.functions.vectors import as_ml_vector
from tracklace.operators import joins
from tracklace.operators.features import build_count_vectors
from tracklace.operators.vocabulary import Vocabulary
from tracklace.plans import encoding
from tracklace.queries import encodings
from tracklace.sources.store import Workspace


def collect_ml_vectors(vectors):
    return dict(vectors.select("pid", as_ml_vector(vectors.features)).collect())


@pytest.fixture(scope="module")
def corpus(spark):
    track_lists = ["x x x x a b c", "b a c", "a b -", "", None]
    return create_df(
        spark, [playlist(pid, uris) for pid, uris in enumerate(track_lists)]
    )


def test_vocabulary_is_ordered_by_term_frequency_then_term(corpus):
    table = Vocabulary.fit(corpus, track_uris()).table
    assert rows(table, "tid", "term", "tf", "df") == [
        (1, "x", 4, 1),
        (2, "a", 3, 3),
        (3, "b", 3, 3),
        (4, "c", 2, 2),
    ]


def test_min_df_is_applied_before_max_size(corpus):
    vocabulary = Vocabulary.fit(corpus, track_uris(), min_df=2, max_size=2)
    assert (rows(vocabulary.table, "tid", "term"), vocabulary.size) == (
        [(1, "a"), (2, "b")],
        2,
    )


def test_count_vectors_match_spark_ml(spark):
    track_lists = ["a a a b c y", "a b b c", "z z z z z", ""]
    playlists = create_df(
        spark, [playlist(pid, uris) for pid, uris in enumerate(track_lists)]
    )
    uris_df = playlists.withColumn("uris", track_uris())
    model = CountVectorizer(inputCol="uris", outputCol="features", minDF=2).fit(uris_df)
    actual = build_count_vectors(
        playlists, track_uris(), Vocabulary.fit(playlists, track_uris(), min_df=2)
    )
    assert collect_ml_vectors(actual) == dict(
        model.transform(uris_df).select("pid", "features").collect()
    )


@pytest.mark.parametrize("broadcast_rows", [2, 100])
def test_lookups_match_with_partial_and_full_broadcast(
    spark, corpus, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    vocabulary = Vocabulary.fit(corpus, track_uris())
    new_playlists = create_df(spark, [playlist(7, "c new x - c"), playlist(8, "new")])

    encoded = vocabulary.occurrences(new_playlists, track_uris())
    assert rows(vocabulary.decode(encoded, "back"), "pos", "tid", "back") == [
        (0, 4, "c"),
        (2, 1, "x"),
        (4, 4, "c"),
    ]
    assert rows(vocabulary.id_lists(new_playlists, track_uris())) == [(7, [1, 4, 4])]
    assert rows(vocabulary.term_sets(new_playlists, track_uris())) == [(7, [1, 4], 2)]
    assert rows(
        vocabulary.term_sets(new_playlists, track_uris(), count_unknown=True)
    ) == [(7, [1, 4], 3)]
    assert rows(vocabulary.term_sets(new_playlists, track_uris(), min_terms=3)) == []


def test_decode_adds_terms_after_shuffle(spark, corpus, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 2)
    ids = spark.createDataFrame(
        [(7, 1), (8, 4), (9, None), (10, 99)], "pid long, tid long"
    )
    decoded = Vocabulary.fit(corpus, track_uris()).decode(ids)
    assert rows(decoded) == [(1, 7, "x"), (4, 8, "c")]
    assert not [
        columns
        for columns in get_shuffle_columns(decoded)
        if {"pid", "term"} <= columns
    ]


def test_sets_are_encoded_without_shuffling_each_term(spark, corpus, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 2)
    term_sets = Vocabulary.fit(corpus, track_uris()).term_sets(corpus, track_uris())
    assert not [
        columns
        for columns in get_shuffle_columns(term_sets)
        if {"pid", "tid"} <= columns
    ]


def test_challenge_is_encoded_with_saved_vocabulary(spark, corpus, workspace):
    encoding.vectorise_corpus(corpus, set(), workspace)
    assert rows(
        encoding.load_vocabulary(workspace, "feature_vocabulary").table, "tid", "term"
    ) == list(enumerate(["a", "b", "by-a", "by-b", "by-c", "c"], start=1))
    assert rows(workspace.read("corpus_vectors"), "pid") == [(0,), (1,), (2,)]

    challenge = create_df(
        spark, [playlist(1, "c c new"), playlist(2, "new", name="a"), playlist(3, None)]
    )
    vectors = encoding.vectorise_challenge(challenge, set(), workspace)
    assert collect_ml_vectors(vectors) == {1: SparseVector(6, {4: 2, 5: 2})}
    assert rows(workspace.read("dropped_playlists"), "pid") == [(2,), (3,)]
    assert workspace.table("feature_vocabulary").version == 1


def test_saved_dictionaries_decode_entry_ids(corpus, workspace):
    entries = encoding.encode_entry_ids(corpus, workspace).collect()
    assert len(entries) == 12
    for entity, column in encoding.ID_COLUMNS.items():
        uri_by_id = dict(
            rows(workspace.read(f"{entity}_dictionary"), "id", f"{entity}_uri")
        )
        assert list(uri_by_id) == [0, 1, 2, 3]
        assert all(
            uri_by_id[entry[column]] == entry[f"{entity}_uri"] for entry in entries
        )


def test_new_playlist_signatures_are_consistent_with_index(spark, corpus, workspace):
    index = dict(
        rows(
            encoding.build_signature_index(corpus, workspace, n_hashes=7, seed=3),
            "pid",
            "signature",
        )
    )
    signatures = encoding.compute_playlist_signatures(
        create_df(spark, [playlist(9, "c - a b a")]), workspace
    )
    assert list(index) == [0, 1, 2]
    assert rows(signatures) == [(9, 3, index[1])]
    assert len(index[1]) == 7


def test_large_dictionaries_encode_entries_in_single_scan(
    spark, odd_dir, monkeypatch, stages
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 8)
    assert plan_of(encodings.entry_id_triples(spark, odd_dir)).count("FileScan") == 1
    assert not [stage for stage in stages if "pid" in stage.columns]


def test_vectors_are_stored_without_json_parsing(spark, odd_dir, stages):
    encodings.corpus_feature_vectors(spark, odd_dir)
    assert (
        "features" in stages[-1].columns and "json" not in plan_of(stages[-1]).lower()
    )


def test_bigram_vectors_save_their_vocabulary(spark, odd_dir, workspace, monkeypatch):
    monkeypatch.setattr(Workspace, "temporary", lambda *_: workspace)
    encodings.bigram_vectors(spark, odd_dir)
    saved_rows = rows(
        workspace.read("bigram_vocabulary").selectExpr("tid - 1", "term", "tf", "df")
    )
    assert saved_rows and saved_rows == rows(
        encodings.bigram_vocabulary(spark, odd_dir)
    )
