"""Cluster playlists by the connected components of their similarity graph."""

from fractions import Fraction
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklace.functions.hashing import seeded_hash
from tracklace.operators.joins import lookup_join, with_join_hint
from tracklace.operators.similarity.threshold import ThresholdJoin
from tracklace.scratch import materialise, materialise_and_count

# A key shared by this many distinct sets may indicate a cluster of near-duplicates.
HOT_KEY_THRESHOLD = 500


def cluster_playlists(
    playlists: DataFrame,
    sets: DataFrame,
    max_distance: Fraction,
    crowded_key: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Assign every playlist a ``cluster_id``, the lowest pid in its connected component, and a ``cluster_size``."""
    join = ThresholdJoin(max_distance)
    duplicate_groups = join.group_copies(sets)
    components = connected_components(
        find_spanning_edges(join, duplicate_groups.originals, crowded_key)
    ).toDF("original", "component")
    member_components = lookup_join(
        duplicate_groups.members, components, "original", spread_by="pid", how="left"
    )
    component = F.coalesce("component", "original", "pid").alias("component")
    labelled, n_playlists = materialise_and_count(
        playlists.join(member_components, "pid", "left").select("pid", component)
    )
    clusters = labelled.groupBy("component").agg(
        F.min("pid").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return lookup_join(
        labelled, clusters, "component", spread_by="pid", n_rows=n_playlists
    ).drop("component")


def find_spanning_edges(
    join: ThresholdJoin, distinct_sets: DataFrame, crowded_key: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return edges ``a``-``b`` that span the similarity graph's components, without enumerating all similar pairs.

    In a large cluster of near-duplicates, almost every pair matches. The sets sharing a hot key are therefore first
    compared with one of them, the pivot. Pairs within the pivot's component are then skipped for that key. All other
    pairs are still compared, so no edge between different components is lost.
    """
    keys = join.keyed(distinct_sets)
    pivot = F.min_by("pid", seeded_hash(0, "key", "pid"))
    key_stats = keys.groupBy("key").agg(F.count("*").alias("n"), pivot.alias("pivot"))
    pivots, n_pivots = materialise_and_count(
        key_stats.filter(F.col("n") >= crowded_key).drop("n")
    )
    if not n_pivots:
        return _as_edges(join.close_originals(distinct_sets, keys, keys))

    pivot_pairs = (
        keys.join(with_join_hint(pivots, n_pivots), "key")
        .selectExpr("pivot AS pid_a", "pid AS pid_b")
        .distinct()
    )
    pivot_edges = materialise(
        _as_edges(join.measure(pivot_pairs, distinct_sets, distinct_sets))
    )
    components, n_nodes = materialise_and_count(connected_components(pivot_edges))
    pivot_components = pivots.join(
        components.toDF("pivot", "pivot_family"), "pivot"
    ).drop("pivot")
    labelled = keys.join(
        with_join_hint(components.toDF("pid", "family"), n_nodes), "pid", "left"
    ).join(with_join_hint(pivot_components, n_pivots), "key", "left")
    # Split each join key in two. Sets outside the pivot's component probe the even key, which indexes all sets.
    # Sets inside it probe the odd key, which indexes only those outside.
    in_pivot_component = F.col("family") == F.col("pivot_family")
    even_key = 2 * F.col("key")
    odd_key = 2 * F.col("key") + 1
    probe_keys = labelled.withColumn(
        "key", F.when(in_pivot_component, odd_key).otherwise(even_key)
    )
    index_keys = labelled.withColumn(
        "key",
        F.explode(
            F.when(in_pivot_component, F.array(even_key)).otherwise(
                F.array(even_key, odd_key)
            )
        ),
    )
    return pivot_edges.union(
        _as_edges(join.close_originals(distinct_sets, probe_keys, index_keys))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` of the edges ``a``-``b`` with its ``component``, a representative node id.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration maps every node to the minimum of
    itself and its neighbours in a new random order, then contracts the graph. The graph shrinks by a constant factor
    in expectation, so even long chains need few iterations, and each is cheaper than the last.
    """
    contractions = []
    for iteration in count():
        endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
        edges, n_edges = materialise_and_count(
            edges.filter("a <> b").select(endpoints).distinct()
        )
        if not n_edges:
            break
        min_endpoint = F.when(
            seeded_hash(iteration, "a") < seeded_hash(iteration, "b"), F.col("a")
        ).otherwise(F.col("b"))
        candidates = edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
        )
        mapping = candidates.groupBy("node").agg(
            F.min_by("offer", seeded_hash(iteration, "offer")).alias("target")
        )
        contractions.append((mapping, 2 * n_edges))
        for endpoint, other in (("a", "b"), ("b", "a")):
            remapped = lookup_join(
                edges,
                mapping.toDF(endpoint, "target"),
                endpoint,
                spread_by=other,
                n_rows=2 * n_edges,
            )
            edges = remapped.drop(endpoint).withColumnRenamed("target", endpoint)

    components = edges.toDF("node", "component")
    for mapping, max_nodes in reversed(contractions):
        labelled = lookup_join(
            mapping,
            components.toDF("target", "component"),
            "target",
            "node",
            "left",
            max_nodes,
        )
        components = labelled.select(
            "node", F.coalesce("component", "target").alias("component")
        )
    return components


def _as_edges(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("pid_a AS a", "pid_b AS b")
