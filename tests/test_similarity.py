"""Tests comparing similarity searches and joins with brute-force results.

Shards and tiles are kept small to exercise every distributed code path.
"""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df, playlist, random_sets, create_term_sets_df
from tests.comparisons import brute_force_overlaps, brute_force_top_k, rows
from tracklace.functions.tracks import track_uris
from tracklace.operators import joins
from tracklace.operators.clusters import (
    cluster_playlists,
    connected_components,
    find_spanning_edges,
)
from tracklace.operators.itemsets import frequent_itemsets
from tracklace.operators.similarity import exact, shards
from tracklace.operators.similarity.spelling import find_words_one_edit_apart
from tracklace.operators.similarity.threshold import LshBands, ThresholdJoin

RESULT_COLUMNS = ("pid", "recpid", "neighbour_rank", "n_shared", "n_united")
DISTANCE_THRESHOLD = Fraction(3, 5)

# One third of the corpus consists of duplicates of a single set.
CORPUS = random_sets(1, 400) | {pid: {1, 2, 5, 40} for pid in range(1000, 1200)}
QUERIES = random_sets(2, 60) | {
    100: {1},
    101: {1, 2, 5, 40},
    102: {9999},
    103: set(range(1, 400)),
    104: {149},
}


def brute_force_similar_pairs(queries, corpus, max_distance):
    return [
        pair
        for pair in brute_force_overlaps(queries, corpus)
        if Fraction(pair[2], pair[3]) > 1 - max_distance
    ]


def create_playlists_df(spark, sets):
    return create_df(
        spark,
        [
            playlist(pid, " ".join(f"t{term}" for term in terms))
            for pid, terms in sets.items()
        ],
    )


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


@pytest.mark.parametrize(
    ("k", "shard_terms"), [(10, 10**6), (10, 1200), (1, 100), (25, 100)]
)
def test_exact_search_matches_brute_force(spark, k, shard_terms):
    index = exact.NeighbourIndex.build(
        create_term_sets_df(spark, CORPUS), k, shard_terms
    )
    neighbours_df = index.search(create_term_sets_df(spark, QUERIES))
    assert rows(neighbours_df, *RESULT_COLUMNS) == brute_force_top_k(
        brute_force_overlaps(QUERIES, CORPUS), k
    )


def test_exact_search_with_shards_split_into_tiles(spark, monkeypatch):
    monkeypatch.setattr(shards, "TASK_TERMS", 1000)
    monkeypatch.setattr(shards, "TASK_QUERIES", 25)
    neighbours_df = exact.nearest_neighbours(
        create_term_sets_df(spark, QUERIES), create_term_sets_df(spark, CORPUS), 10
    )
    assert rows(neighbours_df, *RESULT_COLUMNS) == brute_force_top_k(
        brute_force_overlaps(QUERIES, CORPUS), 10
    )


def test_tiles_of_skewed_shard_are_assigned_to_different_tasks(spark):
    sets_df = spark.range(900).select(
        F.col("id").alias("pid"),
        F.greatest(F.col("id") % 45 - 15, F.lit(0)).alias("shard"),
    )
    tiles = rows(
        shards.visit_shards(
            sets_df, sets_df, F.lit(1 / 50), n_shards=30, n_visits=900
        ).count()
    )
    tasks = [task for task, shard, *_ in tiles if shard == 0]
    assert len(set(tasks)) == len(tasks) > 10


def test_term_shared_by_all_sets_does_not_route_queries_to_all_shards(
    spark, monkeypatch
):
    corpus = {
        pid: {1, *range(10 * (pid // 2 + 1), 10 * (pid // 2 + 1) + 5)}
        for pid in range(600)
    }
    queries = {pid: corpus[pid] for pid in range(0, 600, 20)}
    visit_counts = []

    def spy_search_shards(queries, members, keys, k, n_shards, n_visits):
        visit_counts.append(n_visits)
        return shards.search_shards(queries, members, keys, k, n_shards, n_visits)

    monkeypatch.setattr(exact, "search_shards", spy_search_shards)
    index = exact.NeighbourIndex.build(
        create_term_sets_df(spark, corpus), 2, shard_terms=90
    )
    neighbours_df = index.search(create_term_sets_df(spark, queries))
    assert rows(neighbours_df, *RESULT_COLUMNS) == brute_force_top_k(
        brute_force_overlaps(queries, corpus), 2
    )
    assert sum(visit_counts) < len(queries) * index.n_shards / 4


@pytest.mark.parametrize(
    "max_distance", [Fraction(1, 5), DISTANCE_THRESHOLD, Fraction(1)]
)
def test_threshold_join_matches_brute_force(spark, monkeypatch, max_distance):
    monkeypatch.setattr(joins, "TILE_ROWS", 80)
    join = ThresholdJoin(max_distance)
    self_join_df = join.within(create_term_sets_df(spark, CORPUS)).drop("distance")
    assert rows(self_join_df) == [
        pair
        for pair in brute_force_similar_pairs(CORPUS, CORPUS, max_distance)
        if pair[0] < pair[1]
    ]
    query_join_df = join.between(
        create_term_sets_df(spark, QUERIES), create_term_sets_df(spark, CORPUS)
    ).drop("distance")
    assert rows(query_join_df) == brute_force_similar_pairs(
        QUERIES, CORPUS, max_distance
    )


def test_threshold_join_excludes_boundary_and_supports_symmetric_output(spark):
    sets = {1: {1, 2, 3}, 2: {1, 2, 4, 5}, 3: {1, 2, 3, 6}, 4: {1, 2, 3}}
    pairs = rows(
        ThresholdJoin(DISTANCE_THRESHOLD)
        .within(create_term_sets_df(spark, sets), symmetric=True)
        .drop("distance")
    )
    assert pairs == brute_force_similar_pairs(sets, sets, DISTANCE_THRESHOLD)
    assert (1, 2, 2, 5) not in pairs


def test_lsh_join_has_high_recall_and_no_false_positives(spark):
    true_pairs = {
        pair
        for pair in brute_force_similar_pairs(CORPUS, CORPUS, DISTANCE_THRESHOLD)
        if pair[0] < pair[1]
    }
    lsh_pairs = rows(
        ThresholdJoin(DISTANCE_THRESHOLD, LshBands())
        .within(create_term_sets_df(spark, CORPUS))
        .drop("distance")
    )
    false_negatives = true_pairs.difference(lsh_pairs)
    assert len(lsh_pairs) + len(false_negatives) == len(true_pairs)
    assert all(n_shared < n_union for *_, n_shared, n_union in false_negatives)
    assert len(false_negatives) < 0.15 * sum(
        n_shared < n_union for *_, n_shared, n_union in true_pairs
    )


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain = random.Random(1).sample(range(-500, 500), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(2**50, leaf) for leaf in range(1000, 1200)],
        (600, 601),
        (601, 600),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    grouped_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert rows(grouped_df, "nodes") == [
        (sorted(chain),),
        ([600, 601],),
        ([*range(1000, 1200), 2**50],),
    ]


def test_near_duplicates_are_clustered_without_generating_all_pairs(spark):
    rng = random.Random(5)
    sets = random_sets(6, 150) | {
        pid: set(rng.sample(range(20, 45), 20)) for pid in range(1000, 1200)
    }
    sets |= {2000 + step: set(range(26 + 6 * step, 50 + 6 * step)) for step in range(5)}
    true_pairs = brute_force_similar_pairs(sets, sets, DISTANCE_THRESHOLD)
    components = brute_force_components(sets, true_pairs)

    clusters_df = cluster_playlists(
        create_term_sets_df(spark, sets),
        create_term_sets_df(spark, sets),
        DISTANCE_THRESHOLD,
        crowded_key=30,
    )
    assert rows(clusters_df) == [
        (pid, min(component), len(component))
        for pid, component in sorted(components.items())
    ]
    join = ThresholdJoin(DISTANCE_THRESHOLD)
    edges_df = find_spanning_edges(
        join,
        join.group_copies(create_term_sets_df(spark, sets)).originals,
        crowded_key=30,
    )
    assert edges_df.count() < len(true_pairs) / 8


def test_frequent_itemsets_match_brute_force(spark):
    baskets = random_sets(8, 200, n_terms=25, longest=15)
    support_counts = Counter(
        itemset
        for terms in baskets.values()
        for size in range(1, 5)
        for itemset in combinations(sorted(f"t{term}" for term in terms), size)
    )
    itemsets_df = frequent_itemsets(
        create_playlists_df(spark, baskets),
        track_uris(),
        Fraction(3, 100),
        2,
        max_size=4,
    )
    assert rows(itemsets_df) == sorted(
        (list(itemset), n, n / 200) for itemset, n in support_counts.items() if n >= 6
    )


def test_single_edit_is_insertion_deletion_or_substitution(spark):
    names = ["tune tunes", "Tune dune", "tnue", "tuune", "tun", "tun\U0001f3a7"]
    pairs_df = find_words_one_edit_apart(
        create_df(spark, [playlist(pid, None, name) for pid, name in enumerate(names)])
    )
    assert rows(pairs_df) == [
        ("dune", "tune", 1, 2),
        ("tune", "tunes", 2, 1),
        ("tune", "tun\U0001f3a7", 2, 1),
        ("tune", "tuune", 2, 1),
    ]
