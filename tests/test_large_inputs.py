"""Tests that large-input code paths return the same results while keeping shuffles and tasks small."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import create_df, playlist, create_term_sets_df
from tests.comparisons import (
    brute_force_overlaps,
    assert_same_table,
    brute_force_top_k,
    plan_of,
    rows,
    get_shuffle_columns,
)
from tests.test_recommender import CORPUS, SETTINGS, read_exported_text
from tests.test_similarity import CORPUS as SETS
from tests.test_similarity import RESULT_COLUMNS, QUERIES
from tracklace.functions.tracks import track_uris
from tracklace.operators import joins
from tracklace.operators.features import FeatureSpace
from tracklace.operators.fingerprints import find_ids
from tracklace.operators.similarity import exact, shards
from tracklace.operators.vocabulary import Vocabulary
from tracklace.operators.voting import rank_all_tracks
from tracklace.plans import recommend
from tracklace.queries.catalogue import REPORTS
from tracklace.sources import schemas
from tracklace.sources.tables import Tables


@pytest.fixture
def vocabulary(spark, monkeypatch) -> Vocabulary:
    """Return a vocabulary of tracks a, b, c, d, e, y and z that is too large to broadcast by term."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 4)
    return Vocabulary.fit(create_df(spark, CORPUS), track_uris(), min_df=2)


@pytest.fixture
def plans_when_large(spark, odd_dir, monkeypatch, stages):
    """Return a function that runs a report with too many features to broadcast by term.

    The function asserts that the result is unchanged and returns all of the report's query plans.
    """

    def run_report(name):
        expected = REPORTS[name](spark, odd_dir).toArrow()
        tables = Tables(spark, odd_dir)
        n_features = FeatureSpace.fit(tables.corpus, tables.stop_words).vocabulary.size
        monkeypatch.setattr(joins, "BROADCAST_ROWS", n_features - 1)
        result_df = REPORTS[name](spark, odd_dir)
        assert_same_table(result_df.toArrow(), expected)
        return "".join(map(plan_of, [*stages, result_df]))

    return run_report


def test_id_lookup_does_not_shuffle_terms(spark, vocabulary):
    playlist_with_nulls = {
        "pid": 4,
        "tracks": [None, {"track_uri": None}, {"track_uri": "e"}],
    }
    playlists = [
        playlist(1, "z A a unheard z"),
        playlist(2, None),
        playlist(3, "once"),
        playlist_with_nulls,
    ]
    id_lists_df = vocabulary.id_lists(create_df(spark, playlists), track_uris())
    assert not [
        columns
        for columns in get_shuffle_columns(id_lists_df)
        if columns & {"term", "terms", "key"}
    ]
    assert rows(id_lists_df) == [(1, [1, 7, 7]), (4, [5])]


def test_fingerprint_lookup_requires_both_hashes_to_match():
    lookup_arrays = (
        np.array([-5, 3, 3, 8]),
        np.array([10, 20, 30, 40]),
        np.array([1, 2, 3, 4]),
    )
    keys, checksums = np.array(
        [[3, 30], [9, 40], [3, 20], [3, 40], [-5, 10], [8, 41], [-6, 10]]
    ).T
    assert find_ids(keys, checksums, *lookup_arrays).to_pylist() == [
        3,
        None,
        2,
        None,
        1,
        None,
        None,
    ]


def test_shard_routes_are_ranked_without_shuffle(spark, stages):
    neighbours_df = exact.NeighbourIndex.build(
        create_term_sets_df(spark, SETS), 10, 300
    ).search(create_term_sets_df(spark, QUERIES))
    assert not [
        columns
        for columns in get_shuffle_columns(*stages, neighbours_df)
        if "least_distance" in columns
    ]
    assert rows(neighbours_df, *RESULT_COLUMNS) == brute_force_top_k(
        brute_force_overlaps(QUERIES, SETS), 10
    )


def test_hot_tracks_are_decoded_after_last_shuffle_and_exported_compressed(
    spark, vocabulary, workspace, stages
):
    lists_df = create_df(
        spark, [{"pid": 11, "recpl": [1, 4]}, {"pid": 12}], schemas.NEIGHBOUR_LIST
    )
    hot_tracks_df = recommend.list_hot_tracks(
        create_df(spark, CORPUS), lists_df, workspace, SETTINGS
    )
    assert rows(hot_tracks_df) == [
        (11, list("acbe"), [2, 2, 1, 1], [1, 3, 2, 5]),
        (12, [], [], []),
    ]
    decoded_df = next(stage for stage in stages if "tids" in stage.columns)
    assert not [
        columns
        for columns in get_shuffle_columns(decoded_df)
        if columns & {"term", "key", "value", "tracks"}
    ]
    for name, suffix in {
        "hot_tracks": ".zstd.parquet",
        "hot_tracks_csv": ".csv.gz",
    }.items():
        assert {
            part.name.endswith(suffix)
            for part in Path(workspace.exported(name)).glob("part-*")
        } == {True}


def test_recommendations_are_validated_and_exported_in_order_without_shuffle(
    spark, workspace, stages
):
    workspace.fingerprint = "same inputs"
    challenge_df = create_df(
        spark, [playlist(pid * 37 % 101, "d") for pid in range(101)]
    )
    recommend.run_recommender(
        create_df(spark, CORPUS),
        challenge_df,
        set(),
        workspace,
        "main,us",
        SETTINGS,
        exact=False,
    )
    expected_lines = "".join(f"{pid}, a, b, c\n" for pid in range(101))
    assert (
        read_exported_text(workspace, "submission")
        == f"team_info,main,us\n\n\n{expected_lines}"
    )
    assert "Sort" not in plan_of(stages[-1])
    assert not [
        columns
        for columns in get_shuffle_columns(*stages)
        if {"tracks", "votes"} <= columns
    ]

    recommend.run_recommender(
        create_df(spark, CORPUS),
        challenge_df,
        set(),
        workspace,
        "main,we",
        SETTINGS,
        exact=False,
    )
    assert (
        read_exported_text(workspace, "submission")
        == f"team_info,main,we\n\n\n{expected_lines}"
    )
    assert workspace.table("recommendations").version == 1


def test_shards_are_assigned_by_set_size_without_sorting_full_sets(spark, stages):
    _, members_df, directory_df, _ = exact.build_shard_tables(
        create_term_sets_df(spark, SETS), len(SETS), 300
    )
    sorted_pids = sorted(SETS, key=lambda pid: (len(SETS[pid]), pid))
    shard_by_pid = dict(
        zip(
            sorted_pids, (np.cumsum([len(SETS[pid]) for pid in sorted_pids]) - 1) // 300
        )
    )
    assert rows(members_df, "pid", "shard") == sorted(shard_by_pid.items())
    assert rows(directory_df, "shard", "term") == sorted(
        {(shard_by_pid[pid], term) for pid in SETS for term in SETS[pid]}
    )
    assert len([stage for stage in stages if "terms" in stage.columns]) == 1


def test_funnel_rechecks_only_playlists_without_voted_tracks(
    spark, workspace, monkeypatch
):
    checked_pids = []
    original_dropout_reasons = recommend.dropout_reasons

    def spy_dropout_reasons(playlists, lists, *args):
        checked_pids.extend(rows(lists, "pid"))
        return original_dropout_reasons(playlists, lists, *args)

    monkeypatch.setattr(recommend, "dropout_reasons", spy_dropout_reasons)
    challenge_df = create_df(
        spark, [playlist(11, "d"), playlist(12, "y z"), playlist(13, None)]
    )
    lists_df = create_df(
        spark,
        [{"pid": 11, "recpl": [1]}, {"pid": 12, "recpl": [5]}],
        schemas.NEIGHBOUR_LIST,
    )
    recommend.recommend_from_saved_lists(
        create_df(spark, CORPUS), challenge_df, lists_df, workspace, "main,us", SETTINGS
    )
    assert checked_pids == [(12,)]
    assert list(workspace.read_report("funnel").values()) == [3, 2, 2, 2, 1, 3]


def test_tracks_beyond_vocabulary_limit_rank_as_rare_and_shuffle_as_numeric_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 5)
    neighbours_df = spark.createDataFrame(
        [(11, 4), (11, 5), (11, 7)], "pid long, recpid long"
    )
    ranked_df = rank_all_tracks(
        neighbours_df, create_df(spark, CORPUS), replace(SETTINGS, vocabulary_size=6)
    )
    assert "MapInArrow" not in plan_of(ranked_df)
    assert rows(ranked_df, "track_rank", "track_uri", "tid") == [
        (1, "a", 1),
        (2, "e", 5),
        (3, "y", 6),
        (4, "once", None),
        (5, "single", None),
        (6, "z", None),
    ]


def test_shard_with_many_small_sets_is_split_across_tasks(spark, monkeypatch):
    corpus = {pid: {pid, pid + 1} for pid in range(1_500)}
    queries = {1: {7, 8, 900}, 2: {1_500}}
    member_counts = []
    original_visit_shards = shards.visit_shards

    def spy_visit_shards(*args):
        tiles = original_visit_shards(*args)
        member_counts.extend(
            n for *_, n in rows(tiles.agg(F.count_if(~F.col("is_query"))))
        )
        return tiles

    monkeypatch.setattr(shards, "TASK_TERMS", 4_000)
    monkeypatch.setattr(shards, "visit_shards", spy_visit_shards)
    neighbours_df = exact.nearest_neighbours(
        create_term_sets_df(spark, queries), create_term_sets_df(spark, corpus), 4
    )
    assert rows(neighbours_df, *RESULT_COLUMNS) == brute_force_top_k(
        brute_force_overlaps(queries, corpus), 4
    )
    assert sum(member_counts) == len(corpus)
    assert max(member_counts) < 300
