"""Tests for global ranking and skew handling in joins."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df, playlist
from tests.comparisons import rows
from tracklace.operators import joins
from tracklace.operators.neighbourhoods import describe_neighbours
from tracklace.operators.ranking import rank_rows, top_per_group
from tracklace.scratch import materialise_and_count


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_ranks_and_running_sums_continue_across_range_partitions(
    spark, many_partitions
):
    rng = random.Random(1)
    counts = [(f"item{i}", rng.choice([1, 1, 1, 2, 50])) for i in range(2000)]
    ranking = rank_rows(
        spark.createDataFrame(counts, "item string, n long"),
        [F.desc("n"), "item"],
        "rank",
        weight="n",
    )

    items, weights = zip(*sorted(counts, key=lambda pair: (-pair[1], pair[0])))
    assert rows(ranking.rows, "rank", "item", "running_weight") == list(
        zip(range(1, 2001), items, accumulate(weights))
    )
    assert (ranking.size, ranking.total_weight) == (2000, sum(weights))


def test_global_ranking_is_distributed_across_partitions(spark, many_partitions):
    ranked_df = rank_rows(
        spark.range(4000).withColumn("n", F.lit(1)), [F.desc("n"), "id"], "rank"
    ).rows
    assert (
        max(n for _, n in rows(ranked_df.groupBy(F.spark_partition_id()).count()))
        < 2000
    )


def test_ranking_and_counting_handle_empty_input(spark):
    assert rank_rows(spark.range(0), ["id"], "rank", weight="id").rows.collect() == []
    assert materialise_and_count(spark.range(5).filter("id > 9").distinct())[1] == 0
    assert materialise_and_count(spark.range(0), F.col("id"))[1] == 0


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).withColumn("odd", F.col("id") % 2),
        ["odd"],
        [F.desc("id")],
        2,
        "place",
    )
    assert rows(top_df, "odd", "place", "id") == [
        (0, 1, 98),
        (0, 2, 96),
        (1, 1, 99),
        (1, 2, 97),
    ]
    assert "2, Partial" in top_df._jdf.queryExecution().executedPlan().toString()


def test_tiled_join_splits_hot_key_without_losing_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 20)
    left = [(pid, 0 if pid < 100 else pid % 7) for pid in range(150)] + [
        (pid, 50) for pid in range(200, 240)
    ]
    right = [(pid, 0 if pid < 70 else pid % 9) for pid in range(120)]
    joined_df = joins.tiled_join(
        *[spark.createDataFrame(side, "pid long, key long") for side in (left, right)],
        "key",
    )

    assert rows(joined_df, "a.pid", "b.pid") == sorted(
        (a, b) for a, key_a in left for b, key_b in right if key_a == key_b
    )
    assert (
        max(n for *_, n in rows(joined_df.groupBy("key", "tile").count())) < 3 * 20 * 20
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_to_aggregate_spreads_hot_key_across_partitions(
    spark, monkeypatch, many_partitions, how
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 50)
    skewed_df = spark.range(3000).withColumn(
        "key", F.greatest(F.col("id") - 2700, F.lit(0))
    )
    lookup_df = skewed_df.filter("key < 200").groupBy("key").count()
    joined_df = joins.lookup_join(
        skewed_df,
        lookup_df,
        "key",
        spread_by="id",
        how=how,
        n_rows=joins.BROADCAST_ROWS + 1,
    )

    assert rows(joined_df) == rows(skewed_df.join(lookup_df, "key", how))
    assert (
        max(
            n
            for _, n in rows(
                joined_df.groupBy(F.spark_partition_id()).agg(
                    F.count(joined_df.columns[-1])
                )
            )
        )
        < 1500
    )


def test_describe_neighbours_spreads_hot_key_across_partitions(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 50)
    lists_df = spark.range(3000).select(
        F.col("id").alias("pid"), F.array(F.lit(7).cast("long")).alias("recpl")
    )
    enriched_df = describe_neighbours(
        lists_df, create_df(spark, [playlist(7, "a", "hit")]).hint("merge")
    )
    partition_sizes = [
        n
        for _, n in rows(
            enriched_df.groupBy(F.spark_partition_id()).agg(F.count("name"))
        )
    ]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 1500


def test_only_small_tables_are_broadcast(spark):
    def get_join_plan(n_rows):
        return (
            spark.range(9)
            .join(joins.with_join_hint(spark.range(9), n_rows), "id")
            ._jdf.queryExecution()
            .executedPlan()
        )

    assert "Broadcast" in get_join_plan(joins.BROADCAST_ROWS).toString()
    assert "Broadcast" not in get_join_plan(joins.BROADCAST_ROWS + 1).toString()
