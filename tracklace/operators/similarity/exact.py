"""Exact nearest neighbours by Jaccard distance."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklace.functions.ratios import integer_divide
from tracklace.operators.joins import lookup_join, with_join_hint
from tracklace.operators.partitioning import (
    partition_groups_round_robin,
    get_shuffle_partitions,
)
from tracklace.operators.ranking import rank_rows, top_per_group
from tracklace.operators.reshaping import explode_with_position
from tracklace.operators.similarity.shards import (
    keep_nearest,
    search_shards,
    drop_excess_duplicates,
)
from tracklace.scratch import materialise, materialise_and_count

SHARD_TERMS = 2_000_000
FIRST_SHARDS = 4
NO_BAR = 1.0

# Takes rows with some keys, and returns at least the rows that a table has for those.
Lookup = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class NeighbourIndex:
    """A corpus of term sets, prepared once for any number of searches for the ``k`` nearest.

    The corpus is sorted by set size and cut into shards. A term that a third of all playlists hold is thereby spread
    over all shards, and no task sees more than its own.

    A search joins the terms of the queries to a directory of the shards that hold them. How many of a query's terms
    a shard holds, and how large its sets are, bound how near any of them can be. The shards with the best bounds are
    searched first, and their ``k``-th best match becomes a bar; of the other shards, only those whose bound reaches
    the bar are searched. Within a shard, the bar cuts the lists of common terms short; see ``overlaps.Postings``.
    A query takes to a shard only the terms held there. Nothing is missed.

    A corpus of at most ``FIRST_SHARDS`` shards needs neither order nor directory, as the first pass covers it.

    Attributes:
        members: Gives the sets of some ``shard`` values.
        directory: Gives the shards of some ``term`` values.
        size_ranges: The ``first`` set and the ``largest`` size of each shard.
    """

    k: int
    n_shards: int
    members: Lookup
    directory: Lookup | None = None
    size_ranges: DataFrame | None = None

    @classmethod
    def build(cls, corpus: DataFrame, k: int, shard_terms: int = SHARD_TERMS) -> Self:
        """An index that lasts as long as the session."""
        n_shards, members, *routing = build_shard_tables(corpus, k, shard_terms)
        if not routing:
            return cls(k, n_shards, lambda _: members)
        directory, size_ranges = routing

        def members_of(visits: DataFrame) -> DataFrame:
            return members.join(
                with_join_hint(visits.select("shard").distinct(), n_shards),
                "shard",
                "left_semi",
            )

        return cls(k, n_shards, members_of, lambda _: directory, size_ranges)

    def search(self, queries: DataFrame, keys: Sequence[str] = ("pid",)) -> DataFrame:
        """The ``k`` nearest corpus sets of each query set that share a term with it; ties go to the lower pid.

        ``keys`` are the columns that identify a query, ``pid`` among them. Returns those, ``recpid``,
        ``neighbour_rank`` from 1, ``n_shared``, ``n_united`` and ``distance``.
        """
        keys = list(keys)
        queries, n_queries = materialise_and_count(queries)
        if self.n_shards <= FIRST_SHARDS:
            visits = queries.withColumn(
                "shard", F.explode(F.lit(list(range(self.n_shards))))
            )
            return self._visit(
                visits.withColumn("bar", F.lit(NO_BAR)), keys, n_queries * self.n_shards
            )

        held = materialise(self._held_terms(queries, keys))
        width = max(FIRST_SHARDS, math.isqrt(self.n_shards))
        promising = top_per_group(
            self._routes(held, keys),
            keys,
            ["least_distance", "shard"],
            width,
            "promise",
        )
        first, n_first = materialise_and_count(
            promising.select(*keys, "shard", "terms", "size")
        )
        nearest = materialise(
            self._visit(first.withColumn("bar", F.lit(NO_BAR)), keys, n_first)
        )

        tried = first.groupBy(*keys).agg(F.collect_list("shard").alias("tried"))
        routes = self._routes(held, keys).join(tried.hint("shuffle_hash"), keys)
        untried = routes.filter(~F.array_contains("tried", F.col("shard")))
        second, n_second = materialise_and_count(
            self._within_reach(untried, nearest, keys)
        )
        found = search_shards(
            second, self.members(second), keys, self.k, self.n_shards, n_second
        )
        return keep_nearest(
            found.unionByName(nearest.select(found.columns)), keys, self.k
        )

    def _held_terms(self, queries: DataFrame, keys: list[str]) -> DataFrame:
        """One row for each ``term`` of each query that some shards hold, with the list of those ``shards``."""
        terms = explode_with_position(
            queries.dropna(subset=keys), "terms", "term", *keys, "size"
        ).drop("pos")
        holders = (
            self.directory(terms)
            .groupBy("term")
            .agg(F.sort_array(F.collect_list("shard")).alias("shards"))
        )
        return lookup_join(terms, holders.hint("merge"), "term", spread_by="pid")

    def _routes(self, held: DataFrame, keys: list[str]) -> DataFrame:
        """Each query and each ``shard``, with the ``terms`` held there and the ``least_distance`` of any set there.

        Where only the shard's smallest sets could be that near, ``least_pid`` is the lowest pid among them. Routes
        are formed in the task that has their query, so that they can be ranked and sifted without a shuffle.
        """
        by_query = held.repartition(get_shuffle_partitions(held), *keys)
        routes = (
            explode_with_position(by_query, "shards", "shard", *keys, "size", "term")
            .groupBy(*keys, "size", "shard")
            .agg(F.sort_array(F.collect_list("term")).alias("terms"))
            .withColumn("n_held", F.size("terms").cast("long"))
        )
        most_shared = F.least("n_held", "largest")
        smallest = F.col("first.size")
        least_distance = 1 - most_shared / (
            F.col("size") + F.greatest(smallest, most_shared) - most_shared
        )
        least_pid = F.when(most_shared <= smallest, F.col("first.pid"))
        return routes.join(
            with_join_hint(self.size_ranges, self.n_shards), "shard"
        ).select(
            *keys,
            "shard",
            "terms",
            "size",
            least_distance.alias("least_distance"),
            least_pid.alias("least_pid"),
        )

    def _within_reach(
        self, routes: DataFrame, nearest: DataFrame, keys: list[str]
    ) -> DataFrame:
        """The routes to shards that might hold a set which would displace the query's ``k``-th, with that ``bar``."""
        last = nearest.filter(F.col("neighbour_rank") == self.k).select(
            *keys, "recpid", F.col("distance").alias("bar")
        )
        least_distance = F.col("least_distance")
        may_win_a_tie = F.col("least_pid").isNull() | (
            F.col("least_pid") < F.col("recpid")
        )
        return (
            routes.join(last.hint("shuffle_hash"), keys, "left")
            .fillna(NO_BAR, subset=["bar"])
            .filter(
                (least_distance < F.col("bar"))
                | ((least_distance == F.col("bar")) & may_win_a_tie)
            )
            .select(*keys, "shard", "terms", "size", "bar")
        )

    def _visit(self, visits: DataFrame, keys: list[str], n_visits: int) -> DataFrame:
        found = search_shards(
            visits, self.members(visits), keys, self.k, self.n_shards, n_visits
        )
        return keep_nearest(found, keys, self.k)


def build_shard_tables(corpus: DataFrame, k: int, shard_terms: int) -> tuple:
    """The number of shards of about ``shard_terms`` terms, and those tables that a ``NeighbourIndex`` of them needs."""
    sets, n_terms = materialise_and_count(
        drop_excess_duplicates(corpus, k), F.size("terms")
    )
    n_shards = max(1, math.ceil(n_terms / shard_terms))
    if n_shards <= FIRST_SHARDS:
        return n_shards, sets.withColumn(
            "shard", F.pmod(F.xxhash64("pid"), F.lit(n_shards))
        )

    # Only the sizes are sorted. A set then finds its shard among the few that hold sets of its size.
    sizes = sets.select("size", "pid", F.size("terms").alias("n_terms"))
    in_order = rank_rows(sizes, ["size", "pid"], "place", weight="n_terms").rows
    place = F.struct("size", "pid")
    shard = integer_divide(F.col("running_weight") - 1, shard_terms).alias("shard")
    starts = in_order.groupBy("size", shard).agg(F.min(place).alias("first"))
    by_size = starts.groupBy("size").agg(
        F.collect_list(F.struct("shard", "first")).alias("starts")
    )
    own_shard = F.array_max(F.filter("starts", lambda start: start["first"] <= place))[
        "shard"
    ].alias("shard")
    members = sets.join(with_join_hint(*materialise_and_count(by_size)), "size").select(
        own_shard, "pid", "terms", "size"
    )
    by_shard = partition_groups_round_robin(members, F.col("shard"), n_shards)
    directory = (
        explode_with_position(by_shard, "terms", "term", "task", "shard")
        .drop("pos")
        .distinct()
        .drop("task")
    )
    extremes = [F.min(place).alias("first"), F.max("size").alias("largest")]
    return (
        n_shards,
        members,
        materialise(directory),
        materialise(members.groupBy("shard").agg(*extremes)),
    )


def nearest_neighbours(
    queries: DataFrame, corpus: DataFrame, k: int, keys: Sequence[str] = ("pid",)
) -> DataFrame:
    """Index ``corpus`` and search it once; see ``NeighbourIndex.search``."""
    return NeighbourIndex.build(corpus, k).search(queries, keys)
