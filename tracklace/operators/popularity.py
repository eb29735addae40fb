"""Popularity rankings and frequency counts for tracks, artists and names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklace.functions.names import name_key
from tracklace.functions.tracks import album_uris, artist_uris, track_uris
from tracklace.operators.entries import flatten, term_counts, uri_counts
from tracklace.operators.joins import lookup_join, with_join_hint
from tracklace.operators.ranking import rank_rows, top_per_group
from tracklace.operators.reshaping import (
    unpivot,
    explode_with_position,
    fill_missing_labels,
)
from tracklace.scratch import materialise

URI_KINDS = {"track": track_uris, "artist": artist_uris, "album": album_uris}
ITEM_KINDS = (*URI_KINDS, "bigram")

# A HyperLogLog sketch with 2**14 registers has a standard error of under 1%.
SKETCH_BITS = 14


def rank_by_popularity(
    playlists: DataFrame, uris: Column, output_col: str
) -> DataFrame:
    """Rank the elements of the ``uris`` array by number of occurrences.

    Returns each element in ``output_col`` with ``n_entries``, ``n_playlists``, ``pop_rank`` and ``cum_share``, the
    cumulative share of all entries up to that rank.
    """
    ranking = rank_rows(
        term_counts(playlists, uris), [F.desc("tf"), "term"], "pop_rank", weight="tf"
    )
    return ranking.rows.select(
        F.col("term").alias(output_col),
        F.col("tf").alias("n_entries"),
        F.col("df").alias("n_playlists"),
        "pop_rank",
        F.try_divide("running_weight", F.lit(ranking.total_weight)).alias("cum_share"),
    )


def get_mode_per_key(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: Column | int = 1
) -> DataFrame:
    """Return the mode of ``value_col`` per key as ``usual_value``, breaking ties by the smallest value.

    ``n_values`` counts distinct values and ``n_other`` counts rows that differ from the mode. Each row counts
    ``weight`` times. Rows with a null key or value are skipped.
    """
    counts = (
        df.dropna(subset=[*keys, value_col])
        .groupBy(*keys, value_col)
        .agg(F.sum(F.lit(weight)).alias("n"))
    )
    return counts.groupBy(*keys).agg(
        F.count("*").alias("n_values"),
        F.min(F.struct(-F.col("n"), value_col))[value_col].alias("usual_value"),
        (F.sum("n") - F.max("n")).alias("n_other"),
    )


def artist_chart(playlists: DataFrame) -> DataFrame:
    """Rank artists by popularity, labelling each with its most frequent ``artist_name``."""
    artist_names = get_mode_per_key(
        flatten(playlists, "artist_uri", "artist_name"), ["artist_uri"], "artist_name"
    )
    return (
        rank_by_popularity(playlists, artist_uris(), "artist_uri")
        .join(artist_names, "artist_uri", "left")
        .select(
            "artist_uri",
            F.col("usual_value").alias("artist_name"),
            "n_entries",
            "n_playlists",
            "pop_rank",
        )
    )


def count_name_variants(playlists: DataFrame) -> DataFrame:
    """Count entries (``n_spelled``) per distinct ``track_uri``, ``track_name`` and ``artist_name``."""
    fields = ["track_uri", "track_name", "artist_name"]
    return (
        flatten(playlists, *fields)
        .dropna(subset="track_uri")
        .groupBy(*fields)
        .agg(F.count("*").alias("n_spelled"))
    )


def get_top_tracks_with_names(playlists: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most frequent tracks, with one row per variant of their track and artist names."""
    name_variants = materialise(count_name_variants(playlists))
    order_by = [F.desc("n_entries"), "track_uri"]
    top_tracks = (
        name_variants.groupBy("track_uri")
        .agg(F.sum("n_spelled").alias("n_entries"))
        .orderBy(*order_by)
        .limit(limit)
    )
    return name_variants.join(
        with_join_hint(rank_rows(top_tracks, order_by, "pop_rank").rows, limit),
        "track_uri",
    ).select("pop_rank", "track_uri", "n_entries", "track_name", "artist_name")


def summarise_rank_bands(playlists: DataFrame, start_ranks: Sequence[int]) -> DataFrame:
    """Split the track ranking into bands beginning at ``start_ranks`` and summarise each band."""
    ranked = rank_rows(
        uri_counts(playlists, "track_uri"), [F.desc("n_entries"), "track_uri"], "rank"
    ).rows
    band = F.coalesce(
        *[
            F.when(F.col("rank") >= start, start)
            for start in sorted(start_ranks, reverse=True)
        ]
    )
    summaries = (
        ranked.filter(band.isNotNull())
        .groupBy(band.alias("band"))
        .agg(
            F.min("rank").alias("first_rank"),
            F.max("rank").alias("last_rank"),
            F.min_by("track_uri", "rank").alias("first_uri"),
            F.max_by("track_uri", "rank").alias("last_uri"),
            F.max("n_entries").alias("max_entries"),
            F.min("n_entries").alias("min_entries"),
            F.sum("n_entries").alias("n_entries"),
        )
    )
    return summaries.drop("band")


def count_terms_by_kind(playlists: DataFrame) -> DataFrame:
    """Compute ``term_counts`` for tracks, artists and albums in one pass, grouped by ``kind``."""
    uris_by_kind = unpivot(
        playlists,
        "kind",
        {kind: get_uris() for kind, get_uris in URI_KINDS.items()},
        "uris",
    )
    return term_counts(uris_by_kind, F.col("uris"), "kind")


def explode_items_by_kind(playlists: DataFrame) -> DataFrame:
    """Return one row per item occurrence for all ``ITEM_KINDS``: ``kind``, ``uri`` and, for bigrams, ``next_uri``."""
    uris_by_kind = unpivot(
        playlists,
        "kind",
        {kind: URI_KINDS.get(kind, track_uris)() for kind in ITEM_KINDS},
        "uris",
    )
    is_bigram = F.col("kind") == "bigram"
    next_uri = F.when(is_bigram, F.get("uris", F.col("pos") + 1))
    items = explode_with_position(uris_by_kind, "uris", "uri", "kind", "uris").filter(
        ~is_bigram | next_uri.isNotNull()
    )
    return items.select("kind", "uri", next_uri.alias("next_uri"))


def estimate_distinct_items(playlists: DataFrame) -> DataFrame:
    """Return ``n_occurrences`` and a distinct count ``estimate`` per kind. Only HyperLogLog sketches are shuffled."""
    sketch = F.hll_sketch_agg(F.xxhash64("uri", "next_uri"), SKETCH_BITS)
    counts = (
        explode_items_by_kind(playlists)
        .groupBy("kind")
        .agg(
            F.count("*").alias("n_occurrences"),
            F.hll_sketch_estimate(sketch).alias("estimate"),
        )
    )
    return fill_missing_labels(
        counts, "kind", ITEM_KINDS, ["n_occurrences", "estimate"]
    )


def count_singletons(playlists: DataFrame) -> DataFrame:
    """Count the tracks, artists and albums that occur exactly once, and those that occur in only one playlist."""
    counts = (
        count_terms_by_kind(playlists)
        .groupBy("kind")
        .agg(
            F.count("*").alias("n_items"),
            F.count_if(F.col("tf") == 1).alias("n_once"),
            F.count_if(F.col("df") == 1).alias("n_one_playlist"),
        )
    )
    filled_counts = fill_missing_labels(
        counts, "kind", list(URI_KINDS), ["n_items", "n_once", "n_one_playlist"]
    )
    return filled_counts.withColumn("once_share", F.try_divide("n_once", "n_items"))


def count_playlists_by_name(playlists: DataFrame) -> DataFrame:
    """Count playlists (``n_playlists``) per ``name_key``."""
    return playlists.groupBy(name_key().alias("name_key")).agg(
        F.count("*").alias("n_playlists")
    )


def get_top_tracks_by_name(
    playlists: DataFrame, limit: int, min_playlists: int = 2
) -> DataFrame:
    """Return the ``limit`` most frequent tracks per non-empty name key with at least ``min_playlists`` playlists.

    Ties are broken in favour of the track with more entries across all playlists.
    """
    shared_names = count_playlists_by_name(playlists).filter(
        (F.col("name_key") != "") & (F.col("n_playlists") >= min_playlists)
    )
    entries = explode_with_position(
        playlists.select(name_key().alias("name_key"), "tracks"),
        track_uris(),
        "track_uri",
        "name_key",
    )
    counts = materialise(
        entries.groupBy("name_key", "track_uri").agg(F.count("*").alias("n_entries"))
    )
    track_totals = counts.groupBy("track_uri").agg(
        F.sum("n_entries").alias("n_overall")
    )
    candidates = lookup_join(counts, track_totals, "track_uri", spread_by="name_key")
    order_by = [F.desc("n_entries"), F.desc("n_overall"), "track_uri"]
    top_tracks = top_per_group(candidates, ["name_key"], order_by, limit, "track_rank")
    return top_tracks.join(shared_names.hint("merge"), "name_key").select(
        "name_key", "track_rank", "track_uri", "n_entries"
    )


def find_frequent_names(playlists: DataFrame, percent: int) -> DataFrame:
    """Return the exact names used by more than ``percent`` per cent of playlists, treating null as an empty name."""
    counts = playlists.groupBy(F.coalesce("name", F.lit("")).alias("name")).agg(
        F.count("*").alias("n_playlists")
    )
    return counts.filter(
        F.col("n_playlists") * 100 > percent * playlists.agg(F.count("*")).scalar()
    )
