"""Tests for overlap counting within a single task, using generated inputs with many ties."""

from unittest.mock import patch

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparisons import brute_force_overlaps, brute_force_top_k
from tracklace.operators.features import FeatureSpace
from tracklace.operators.similarity import overlaps
from tracklace.operators.similarity.overlaps import InvertedIndex, find_nearest_in_tile
from tracklace.sources.tables import Tables

# Terms 0 and 1 are in about half of all sets, and the others are rare.
term_sets = st.builds(
    set.union, st.sets(st.integers(0, 1)), st.sets(st.integers(2, 150), max_size=4)
).filter(bool)
dense_sets = st.sets(st.integers(0, 15), min_size=1)


def search(
    queries: dict[int, set], members: dict[int, set], k: int, max_distance: float = 1.0
) -> list[tuple]:
    tile = [
        {
            "is_query": is_query,
            "pid": pid,
            "terms": sorted(terms),
            "size": len(terms),
            "bar": max_distance,
        }
        for is_query, sets in ((True, queries), (False, members))
        for pid, terms in sets.items()
    ]
    neighbours = find_nearest_in_tile(
        pa.Table.from_pylist(tile), ["pid"], k
    ).to_pylist()
    return [
        (
            row["pid"],
            row["recpid"],
            row["n_shared"],
            row["both_sizes"] - row["n_shared"],
        )
        for row in neighbours
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(
    queries=st.lists(term_sets, min_size=1, max_size=8),
    members=st.lists(term_sets, min_size=30, max_size=60),
    k=st.integers(1, 5),
    bar=st.sampled_from([0.5, 0.75, 1.0]),
    n_common=st.sampled_from([0, 2, 20, overlaps.N_COMMON]),
    at_once=st.sampled_from([1, 30, 10**6]),
)
def test_tile_search_matches_brute_force(queries, members, k, bar, n_common, at_once):
    queries, members = dict(enumerate(queries)), {
        -i: terms for i, terms in enumerate(members)
    }
    top_k = sorted(
        brute_force_top_k(brute_force_overlaps(queries, members), k),
        key=lambda pair: (pair[0], pair[2]),
    )
    with patch.multiple(overlaps, N_COMMON=n_common, PAIRS_AT_ONCE=at_once):
        actual = search(queries, members, k, bar)
    assert actual == [
        (pid, recpid, n_shared, n_union)
        for pid, recpid, _, n_shared, n_union in top_k
        if 1 - n_shared / n_union <= bar
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    query=dense_sets,
    members=st.lists(dense_sets, min_size=5, max_size=25),
    k=st.integers(1, 4),
    n_common=st.sampled_from([0, 3, 8, overlaps.N_COMMON]),
)
def test_distance_bound_from_another_task_keeps_ties(query, members, k, n_common):
    max_distance = 1 - len(query & members[0]) / len(query | members[0])
    top_k = brute_force_top_k(
        brute_force_overlaps({0: query}, dict(enumerate(members))), k
    )
    with patch.object(overlaps, "N_COMMON", n_common):
        actual = search({0: query}, dict(enumerate(members)), k, max_distance)
    assert sorted(actual) == sorted(
        (0, recpid, n_shared, n_union)
        for _, recpid, _, n_shared, n_union in top_k
        if 1 - n_shared / n_union <= max_distance
    )


def test_tight_distance_bound_prunes_sets_sharing_only_frequent_terms():
    sets = [
        {"pid": pid, "terms": [1, 2, 10 + pid, 500 + pid], "size": 4, "bar": 0.4}
        for pid in range(200)
    ]
    index = InvertedIndex(pa.Table.from_pylist(sets))
    assert index.ids[
        index.nearest(pa.Table.from_pylist(sets[-1:]), 100).other
    ].tolist() == [199]
    assert index.n_examined == 1


def test_overlap_counts_above_one_byte_do_not_overflow():
    members = {pid: set(range(pid, 700)) for pid in range(4)}
    assert search({9: set(range(700))}, members, 2) == [
        (9, 0, 700, 700),
        (9, 1, 699, 700),
    ]


def test_tile_without_queries_or_members_returns_no_rows():
    assert search({1: {1}}, {}, 3) == search({}, {1: {1}}, 3) == []


def test_search_prunes_most_pairs_in_sample_corpus(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    feature_space = FeatureSpace.fit(tables.corpus, tables.stop_words)
    queries = (
        feature_space.sets(tables.challenge).withColumn("bar", F.lit(1.0)).toArrow()
    )
    corpus = feature_space.sets(tables.corpus).toArrow()

    def get_examined_fraction(k):
        index = InvertedIndex(corpus)
        index.nearest(queries, k)
        return index.n_examined / (len(queries) * len(corpus))

    assert get_examined_fraction(10) < min(0.2, get_examined_fraction(len(corpus)) / 2)
