"""Search corpus shards in parallel and merge the results.

Exact and approximate search differ only in how they assign playlists to shards.
"""

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tracklace.functions.ratios import jaccard_distance
from tracklace.operators.joins import JoinSide, split_into_tiles
from tracklace.operators.partitioning import (
    get_core_count,
    partition_groups_round_robin,
)
from tracklace.operators.ranking import top_per_group
from tracklace.operators.reshaping import union_with_tag
from tracklace.operators.similarity.overlaps import make_tile_search

# Per-task memory limits, in corpus playlist terms and in queries.
TASK_TERMS = 3_000_000
TASK_QUERIES = 10_000
MIN_TASK_QUERIES = 20

# Every set counts as at least this many terms, to cover the fixed memory overhead of its row and bitmasks.
LEAST_SET_TERMS = 16

# Queries are processed in batches, so one copy of the members serves this many times ``TASK_QUERIES``.
SEARCH_TURNS = 20


def drop_excess_duplicates(corpus: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` lowest pids per group of identical sets. Lower pids win ties, so the rest never make the top k."""
    return top_per_group(
        corpus, [F.xxhash64("terms"), "terms", "size"], ["pid"], k, "copy_no"
    ).drop("copy_no")


def visit_shards(
    queries: DataFrame,
    members: DataFrame,
    member_load: Column,
    n_shards: int,
    n_visits: int,
    n_turns: int = 1,
) -> GroupedData:
    """Co-locate query rows with the members of their ``shard``, in groups that fit in one task.

    A shard with too many members or queries is split into tiles. ``member_load`` is the fraction of a task's capacity
    that one member uses, and ``n_visits`` is the approximate number of query rows. ``is_query`` marks the query rows.
    Members sort first in each group, so a task can buffer them and process its queries in ``n_turns`` batches.
    """
    queries_per_core = math.ceil(1.05 * n_visits / get_core_count(queries))
    queries_per_task = min(
        n_turns * TASK_QUERIES, max(MIN_TASK_QUERIES, queries_per_core)
    )
    sides = JoinSide(queries, F.lit(1 / queries_per_task)), JoinSide(
        members, member_load
    )
    queries, members, n_tiles = split_into_tiles(*sides, "shard")
    tagged = union_with_tag("is_query", {True: queries, False: members})
    # A shard's tiles are numbered ``n_shards`` apart, so a coprime task count spreads them across different tasks.
    n_tasks = next(n for n in count(n_shards + n_tiles) if math.gcd(n, n_shards) == 1)
    partitioned = partition_groups_round_robin(
        tagged, F.col("tile") * n_shards + F.col("shard"), n_tasks
    )
    return partitioned.sortWithinPartitions(
        "task", "shard", "tile", "is_query"
    ).groupBy("task", "shard", "tile")


def search_shards(
    queries: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    k: int,
    n_shards: int,
    n_visits: int,
) -> DataFrame:
    """Find, for each query row, the ``k`` nearest members of its ``shard`` within distance ``bar``.

    If rows have a ``bucket``, it must match as well. Returns the query's ``keys``, ``recpid``, ``n_shared``
    and ``n_united``.
    """
    keys = list(keys)
    routing_cols = [name for name in ("shard", "bucket") if name in queries.columns]
    result_fields = [
        StructField(name, LongType()) for name in ("recpid", "n_shared", "both_sizes")
    ]
    tiles = visit_shards(
        queries.select(*routing_cols, *keys, "terms", "size", "bar"),
        members.select(*routing_cols, "pid", "terms", "size"),
        F.greatest(F.size("terms"), F.lit(LEAST_SET_TERMS)) / TASK_TERMS,
        n_shards,
        n_visits,
        SEARCH_TURNS,
    )
    schema = StructType(queries.select(keys).schema.fields + result_fields)
    matches = tiles.applyInArrow(make_tile_search(keys, k), schema)
    return matches.withColumn("n_united", F.col("both_sizes") - F.col("n_shared")).drop(
        "both_sizes"
    )


def keep_nearest(pairs: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Add ``distance`` and keep each query's ``k`` nearest pairs, ranked in ``neighbour_rank``."""
    scored = pairs.select(
        *keys, "recpid", "n_shared", "n_united", jaccard_distance().alias("distance")
    )
    return top_per_group(
        scored, keys, ["distance", "recpid"], k, "neighbour_rank"
    ).select(*keys, "recpid", "neighbour_rank", "n_shared", "n_united", "distance")
