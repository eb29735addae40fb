"""Test the column expression helpers."""

import pytest
from pyspark.ml.feature import NGram, StopWordsRemover, Tokenizer
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from tests.builders import create_df, playlist
from tracklace.functions import hashing, names, tallies, tracks
from tracklace.functions.lists import join_with_commas, distinct_values, list_length
from tracklace.functions.vectors import as_ml_vector, sparse_vector
from tracklace.sources.tables import read_stop_words

CLEAN_NAMES = {
    "t h r o w b a c k s": "throwbacks",
    "sing a song": "sing a song",
    "a b c d": "abcd",
    "r & b": "r & b",
    "My R n B mix": "MyRnB mix",
    "t h e end": "theend",
    "A B": "A B",
    "of A B": "ofAB",
    " x y z w v u t": "xyzwvut",
    "x y z\n": "x y z\n",
    "é t é": "é t é",
    "\tpadded ": "\tpadded",
    "": "",
    None: "",
}


def evaluate_on_names(spark, expression, texts):
    playlists_df = create_df(
        spark, [playlist(pid, None, name) for pid, name in enumerate(texts)]
    )
    return [row[0] for row in playlists_df.orderBy("pid").select(expression).collect()]


def evaluate_on_tracks(spark, expression, uris):
    return create_df(spark, [playlist(1, uris)]).select(expression).first()[0]


def test_spaced_out_letters_are_joined(spark):
    assert evaluate_on_names(spark, names.clean_name(), CLEAN_NAMES) == list(
        CLEAN_NAMES.values()
    )


def test_name_key_normalises_only_case_and_ascii_whitespace(spark):
    keys = evaluate_on_names(
        spark, names.name_key(), ["  Long\t DRIVE\n", "a b", "ÉTÉ", None]
    )
    assert keys == ["long drive", "a b", "été", ""]


def test_only_whole_stop_words_are_dropped(spark):
    tokens = names.name_tokens({"the", "a.c", "two words", ""})
    assert evaluate_on_names(
        spark, tokens, ["The the theme bathe the!", "abc a.c", "two words"]
    ) == [
        ["theme", "bathe", "the!"],
        ["abc"],
        ["two", "words"],
    ]
    assert evaluate_on_names(spark, names.name_tokens(set()), ["the  end"]) == [
        ["the", "end"]
    ]


def test_tokens_match_spark_ml(spark):
    texts = ["All of the Lights", "don't stop me now", "g y m mix", "it's  SUMMER"]
    playlists_df = create_df(
        spark, [playlist(pid, None, name) for pid, name in enumerate(texts)]
    )
    tokenised_df = Tokenizer(inputCol="clean", outputCol="words").transform(
        playlists_df.withColumn("clean", names.clean_name())
    )
    filtered_df = StopWordsRemover(inputCol="words", outputCol="kept").transform(
        tokenised_df
    )
    for actual, expected in filtered_df.select(
        names.name_tokens(read_stop_words(spark)), F.array_remove("kept", "")
    ).collect():
        assert actual == expected


@pytest.mark.parametrize(
    ("uris", "bigrams"),
    [
        ("b a a c", ["b a", "a a", "a c"]),
        ("a - b c", ["b c"]),
        ("a", []),
        ("", []),
        (None, []),
    ],
)
def test_bigrams_do_not_span_nulls(spark, uris, bigrams):
    assert (
        evaluate_on_tracks(spark, F.array_compact(tracks.track_bigrams()), uris)
        == bigrams
    )


def test_bigrams_match_spark_ml(spark):
    playlists_df = create_df(spark, [playlist(1, "a b c a b")]).withColumn(
        "uris", tracks.track_uris()
    )
    bigrams_df = NGram(inputCol="uris", outputCol="pairs").transform(playlists_df)
    actual, expected = bigrams_df.select(
        F.array_compact(tracks.track_bigrams()), "pairs"
    ).first()
    assert actual == expected


def test_list_helpers_handle_nulls(spark):
    uris = F.col("tracks.track_uri")
    helpers = F.struct(
        list_length(uris),
        distinct_values(tracks.track_uris()),
        join_with_commas(uris),
        tracks.has_track(),
    )
    assert tuple(evaluate_on_tracks(spark, helpers, "b - a b")) == (
        4,
        ["b", "a"],
        "b,a,b",
        True,
    )
    assert tuple(evaluate_on_tracks(spark, helpers, "-")) == (1, [], "", False)
    assert tuple(evaluate_on_tracks(spark, helpers, None)) == (0, [], "", False)


def test_packed_id_counts_are_sorted_by_descending_count_then_id(spark):
    base = 2**31 - 1
    ids_df = spark.range(1).select(
        F.lit([1, 4, 4, 4, 7, 7, 9, 9, base - 1]).cast("array<long>").alias("ids")
    )
    packed_df = ids_df.withColumn("ends", tallies.run_end_offsets("ids")).select(
        F.explode(tallies.pack_id_counts("ids", "ends", base))
    )
    unpacked_df = packed_df.select(
        tallies.unpack_id(F.col("col"), base), tallies.unpack_count(F.col("col"), base)
    )
    assert [tuple(row) for row in unpacked_df.collect()] == [
        (4, 3),
        (7, 2),
        (9, 2),
        (1, 1),
        (base - 1, 1),
    ]


def test_min_hashes_estimate_jaccard_similarity(spark):
    def make_signature(first, last, length=2000):
        return hashing.min_hashes(F.sequence(F.lit(first), F.lit(last)), length)

    signatures = [
        make_signature(1, 60),
        make_signature(31, 90),
        make_signature(1, 90),
        make_signature(1, 60, 5),
    ]
    a, b, union_signature, short_signature = spark.range(1).select(signatures).first()
    assert sum(x == y for x, y in zip(a, b)) / len(a) == pytest.approx(1 / 3, abs=0.04)
    assert union_signature == list(map(min, a, b))
    assert short_signature == a[:5]


def test_band_collision_rate_matches_similarity_raised_to_band_size(spark):
    keys = [
        hashing.minhash_band_keys(F.sequence(F.lit(first), F.lit(first + 59)), 2000, 2)
        for first in (1, 21)
    ]
    a, b = spark.range(1).select(keys).first()
    assert sum(x == y for x, y in zip(a, b)) / len(a) == pytest.approx(0.5**2, abs=0.04)


def test_sparse_vector_converts_to_spark_ml_vector(spark):
    vector = sparse_vector(9, F.lit([0, 7]), F.lit([2, 1]))
    assert spark.range(1).select(as_ml_vector(vector)).first()[0] == SparseVector(
        9, {0: 2, 7: 1}
    )
