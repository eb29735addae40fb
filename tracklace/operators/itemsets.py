"""Frequent itemset mining over playlists."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklace.operators.joins import with_join_hint
from tracklace.operators.partitioning import repartition_across_cores
from tracklace.operators.reshaping import explode_with_position
from tracklace.operators.vocabulary import Vocabulary
from tracklace.scratch import materialise, materialise_and_count


def frequent_itemsets(
    playlists: DataFrame,
    items: Column,
    min_support: Fraction,
    min_playlists: int,
    max_size: int,
) -> DataFrame:
    """Find itemsets of up to ``max_size`` items that meet both the ``min_playlists`` and ``min_support`` thresholds.

    Itemsets grow level by level, as in Apriori (Agrawal and Srikant, 1994). Infrequent items are pruned first,
    identical baskets are deduplicated and weighted, and a frequent itemset is only extended by items that are frequent
    together with its last item. Returns the sorted ``items``, ``n_playlists`` and ``support``.
    """
    n_playlists = playlists.count()
    min_count = max(min_playlists, math.ceil(min_support * n_playlists))
    vocabulary = Vocabulary.fit(playlists, items, min_df=min_count)
    sets = vocabulary.term_sets(playlists, items)
    baskets = materialise(
        repartition_across_cores(
            sets.groupBy("terms").agg(F.count("*").alias("weight")), "terms"
        )
    )

    # Itemsets are built from least to most frequent item, so ``rest`` holds the preceding items in the basket.
    def extend_prefix(
        df: DataFrame, candidates: Column, prefix_columns: list[str], item_column: str
    ) -> DataFrame:
        exploded = explode_with_position(
            df.withColumn("options", candidates),
            "options",
            item_column,
            *prefix_columns,
            "weight",
            "options",
        )
        return exploded.select(
            *prefix_columns,
            item_column,
            "weight",
            F.slice("options", 1, F.col("pos")).alias("rest"),
        )

    levels = [
        vocabulary.table.select(
            F.array("tid").alias("tids"), F.col("df").alias("n_playlists")
        )
    ]
    prefix_columns = ["item_1"]
    prefixes = extend_prefix(baskets, F.col("terms"), [], "item_1")
    for size in range(2, max_size + 1):
        item_column = f"item_{size}"
        counts = (
            explode_with_position(
                prefixes, "rest", item_column, *prefix_columns, "weight"
            )
            .groupBy(*prefix_columns, item_column)
            .agg(F.sum("weight").alias("n"))
        )
        frequent, n_frequent = materialise_and_count(
            counts.filter(F.col("n") >= min_count)
        )
        levels.append(frequent.select(F.array(*prefix_columns, item_column), "n"))
        if size < max_size:
            extensions = with_join_hint(
                frequent.groupBy(*prefix_columns).agg(
                    F.collect_list(item_column).alias("allowed")
                ),
                n_frequent,
            )
            prefixes = extend_prefix(
                prefixes.join(extensions, prefix_columns),
                F.array_intersect("rest", "allowed"),
                prefix_columns,
                item_column,
            )
            prefix_columns = [*prefix_columns, item_column]

    itemsets = reduce(DataFrame.union, levels)
    decoded = vocabulary.decode(
        explode_with_position(itemsets, "tids", "tid", "tids", "n_playlists")
    )
    return (
        decoded.groupBy("tids", "n_playlists")
        .agg(F.sort_array(F.collect_list("term")).alias("items"))
        .select(
            "items",
            "n_playlists",
            F.try_divide("n_playlists", F.lit(n_playlists)).alias("support"),
        )
    )
