"""Operators for saved neighbour lists: rows of ``pid`` and ``recpl``, the pids of related corpus playlists.

Lists may come from an external search, so rows may be duplicated, and ids may be null, duplicated or unknown.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklace.functions.lists import distinct_values, list_length
from tracklace.functions.names import name_key
from tracklace.functions.ratios import total
from tracklace.operators.joins import fits_broadcast, lookup_join
from tracklace.operators.partitioning import is_small
from tracklace.operators.reshaping import (
    collect_ranked_lists,
    union_with_tag,
    explode_with_position,
)
from tracklace.scratch import materialise, materialise_and_count


def deduplicate_lists(neighbour_lists: DataFrame) -> DataFrame:
    """Return the distinct ``pid`` and ``recpl`` rows."""
    return neighbour_lists.select("pid", "recpl").distinct()


def explode_neighbours(neighbour_lists: DataFrame) -> DataFrame:
    """Explode each list into one row of ``pid`` and ``recpid`` per distinct neighbour id."""
    return explode_with_position(
        deduplicate_lists(neighbour_lists), distinct_values("recpl"), "recpid", "pid"
    ).select("pid", "recpid")


def prefilter_corpus(corpus: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Filter a large corpus to the playlists referenced by ``neighbours``, if their ids can be broadcast.

    A few thousand lists reference only a tiny part of a large corpus, so this avoids encoding the rest.
    """
    if is_small(corpus):
        return corpus
    neighbour_ids, n_ids = materialise_and_count(
        neighbours.select(F.col("recpid").alias("pid")).distinct()
    )
    return (
        corpus.join(F.broadcast(neighbour_ids), "pid", "left_semi")
        if fits_broadcast(n_ids)
        else corpus
    )


def join_neighbour_contents(neighbours: DataFrame, contents: DataFrame) -> DataFrame:
    """Join neighbours to ``contents`` on ``recpid = pid``. Handles skew, as one playlist may be in every list."""
    return lookup_join(
        neighbours,
        contents.withColumnRenamed("pid", "recpid"),
        "recpid",
        spread_by="pid",
    )


def to_neighbour_lists(playlists: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Collect search results into one list per playlist, nearest neighbour first."""
    return collect_ranked_lists(playlists, neighbours, "neighbour_rank", recpl="recpid")


def summarise_list_lengths(neighbour_lists: DataFrame, corpus: DataFrame) -> DataFrame:
    """Count lists (``n_lists``) and their ids missing from the corpus (``n_unresolved``) per ``list_length``."""
    with_lengths = deduplicate_lists(neighbour_lists).withColumn(
        "list_length", list_length("recpl")
    )
    resolved = join_neighbour_contents(
        explode_with_position(with_lengths, "recpl", "recpid", "pid", "list_length"),
        corpus.select("pid"),
    )
    tagged = union_with_tag("is_list", {True: with_lengths, False: resolved})
    n_lists = F.count_if("is_list")
    return tagged.groupBy("list_length").agg(
        n_lists.alias("n_lists"),
        (n_lists * F.col("list_length") - F.count_if(~F.col("is_list"))).alias(
            "n_unresolved"
        ),
    )


def describe_neighbours(neighbour_lists: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return each neighbour's playlist metadata and its 1-based position in the list, ``slot``."""
    neighbours = explode_with_position(
        deduplicate_lists(neighbour_lists), "recpl", "recpid", "pid"
    )
    metadata_cols = ["name", "modified_at", "num_edits", "num_followers", "num_tracks"]
    return join_neighbour_contents(
        neighbours, corpus.select("pid", *metadata_cols)
    ).select(
        "pid", (F.col("pos") + 1).cast("long").alias("slot"), "recpid", *metadata_cols
    )


def with_names(
    neighbours: DataFrame, playlists: DataFrame, corpus: DataFrame
) -> DataFrame:
    """Add the ``name`` of each query playlist and the ``neighbour_name`` of each match."""
    named_neighbours = join_neighbour_contents(
        materialise(neighbours),
        corpus.select("pid", F.col("name").alias("neighbour_name")),
    )
    return named_neighbours.join(playlists.select("pid", "name"), "pid")


def themes(
    playlists: DataFrame, neighbour_lists: DataFrame, corpus: DataFrame
) -> DataFrame:
    """Find the most common name key among each playlist's neighbours, and count those that share its own key."""
    neighbour_keys = join_neighbour_contents(
        explode_neighbours(neighbour_lists), corpus.select("pid", _key().alias("key"))
    )
    counts = neighbour_keys.groupBy("pid", "key").agg(F.count("*").alias("n"))
    most_common = F.min(
        F.when(
            F.col("key").isNotNull(), F.struct((-F.col("n")).alias("minus_n"), "key")
        )
    )
    return (
        playlists.select("pid", _key().alias("own_key"))
        .join(counts, "pid", "left")
        .groupBy("pid")
        .agg(
            total("n").alias("n_neighbours"),
            most_common["key"].alias("theme"),
            F.coalesce(-most_common["minus_n"], F.lit(0)).alias("n_theme"),
            total(F.when(F.col("key") == F.col("own_key"), F.col("n"))).alias(
                "n_own_name"
            ),
        )
    )


def _key() -> Column:
    return F.nullif(name_key(), F.lit(""))
