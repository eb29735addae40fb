"""Data quality checks for a corpus, a challenge set and final recommendations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklace.functions.lists import distinct_values, list_length, array_or_empty
from tracklace.functions.tracks import entry_count, track_uris
from tracklace.operators.entries import flatten
from tracklace.operators.joins import lookup_join
from tracklace.operators.popularity import get_mode_per_key
from tracklace.operators.reshaping import union_with_tag, explode_with_position
from tracklace.sources.schemas import ENTRY
from tracklace.sources.submission import parse_line_items

URI_LENGTH = 36

# In each pair, the first field should uniquely determine the second.
FUNCTIONAL_DEPENDENCIES = {
    "track_name": ("track_uri", "track_name"),
    "track_artist": ("track_uri", "artist_uri"),
    "track_album": ("track_uri", "album_uri"),
    "artist_name": ("artist_uri", "artist_name"),
}


def find_playlist_problems(playlists: DataFrame) -> DataFrame:
    """Return one row of ``pid``, ``problem`` and ``amount`` for each check that a playlist fails."""
    n_entries = entry_count()
    uris = F.arrays_zip(
        *[
            F.col(f"tracks.{kind}_uri").alias(kind)
            for kind in ("track", "artist", "album")
        ]
    )
    checks = {
        "no_name": F.coalesce("name", F.lit("")) == "",
        "no_tracks": n_entries == 0,
        "no_count": F.col("num_tracks").isNull(),
        "wrong_count": F.col("num_tracks") - n_entries,
        "missing_uri": list_length(
            F.filter(
                uris, lambda e: e.track.isNull() | e.artist.isNull() | e.album.isNull()
            )
        ),
        "repeated_track": F.size(F.array_compact(track_uris()))
        - F.size(distinct_values(track_uris())),
    }
    check_results = F.create_map(
        *[
            part
            for name, amount in checks.items()
            for part in (F.lit(name), amount.cast("long"))
        ]
    )
    return playlists.select(
        "pid", F.explode(check_results).alias("problem", "amount")
    ).filter(F.col("amount") != 0)


def find_conflicting_uris(playlists: DataFrame) -> DataFrame:
    """Return the URIs that violate one of the ``FUNCTIONAL_DEPENDENCIES``, with their most frequent value."""
    mappings = [
        F.struct(
            F.lit(relation).alias("relation"),
            F.col(uri).alias("uri"),
            F.col(value).alias("value"),
        )
        for relation, (uri, value) in FUNCTIONAL_DEPENDENCIES.items()
    ]
    mapping_counts = (
        flatten(playlists)
        .groupBy(*ENTRY.names)
        .count()
        .select(F.inline(F.array(*mappings)), "count")
    )
    return get_mode_per_key(
        mapping_counts, ["relation", "uri"], "value", F.col("count")
    ).filter(F.col("n_values") > 1)


def find_duplicate_tracks(playlists: DataFrame) -> DataFrame:
    """Return the tracks duplicated within a playlist, with their first and last positions."""
    entries = explode_with_position(playlists, track_uris(), "track_uri", "pid")
    counts = entries.groupBy("pid", "track_uri").agg(
        F.count("*").alias("n_entries"),
        F.min("pos").cast("long").alias("first_pos"),
        F.max("pos").cast("long").alias("last_pos"),
    )
    return counts.filter(F.col("n_entries") > 1)


def challenge_breakdown(challenge: DataFrame) -> DataFrame:
    """Count challenge playlists by their number of seeds and by whether they have a name."""
    name_state = (
        F.when(F.col("name").isNull(), "null")
        .when(F.col("name") == "", "empty")
        .otherwise("given")
    )
    return challenge.groupBy(
        entry_count().alias("n_seeds"), name_state.alias("name_state")
    ).agg(
        F.count("*").alias("n_playlists"),
        F.count_if(~F.col("num_samples").eqNullSafe(entry_count())).alias(
            "n_miscounted"
        ),
        F.min("num_holdouts").alias("min_holdouts"),
        F.avg("num_holdouts").alias("mean_holdouts"),
        F.max("num_holdouts").alias("max_holdouts"),
    )


def count_list_violations(items: str, seeds: str) -> dict[str, Column]:
    """Count the invalid items in a recommendation list: blanks, duplicates and the playlist's own seeds."""
    non_blank = F.array_remove(items, "")
    return {
        "n_blank": list_length(items) - list_length(non_blank),
        "n_repeated": list_length(non_blank) - list_length(F.array_distinct(non_blank)),
        "n_seeds": list_length(F.array_intersect(non_blank, array_or_empty(seeds))),
    }


def audit_lines(
    lines: DataFrame, challenge: DataFrame, expected_length: int
) -> DataFrame:
    """Count the violations in each line from ``sources.submission.parse_lines``, and flag whether it ``passed``."""
    # Wrapping pid in a struct makes null an ordinary join key, so skew handling also covers null pids.
    join_key = F.struct("pid").alias("key")
    seeds = (
        challenge.dropna(subset="pid")
        .select(join_key, track_uris().alias("seeds"))
        .hint("merge")
    )
    with_seeds = lookup_join(
        lines.select("*", join_key), seeds, "key", spread_by="line_no", how="left"
    )
    with_seeds = with_seeds.withColumn("items", parse_line_items())
    violations = count_list_violations("items", "seeds")
    n_malformed = list_length(
        F.filter("items", lambda item: ~F.length(item).isin(0, URI_LENGTH))
    )
    report = with_seeds.select(
        "file_name",
        "line_no",
        "pid",
        F.col("seeds").isNotNull().alias("known_pid"),
        "quoted",
        list_length("items").alias("n_items"),
        violations["n_blank"].alias("n_blank"),
        n_malformed.alias("n_malformed"),
        violations["n_repeated"].alias("n_repeated"),
        violations["n_seeds"].alias("n_seeds"),
    )
    has_no_violations = F.greatest("n_malformed", *violations) == 0
    is_complete = F.col("known_pid") & (F.col("n_items") == expected_length)
    return report.withColumn(
        "passed", is_complete & has_no_violations & ~F.col("quoted")
    )


def find_coverage_problems(lines: DataFrame, challenge: DataFrame) -> DataFrame:
    """Return the pids ``missing`` from a submission, ``repeated`` in it, or ``unknown`` to the challenge set."""
    tagged_pids = union_with_tag(
        "is_line", {True: lines.dropna(subset="pid"), False: challenge.select("pid")}
    )
    counts = tagged_pids.groupBy("pid").agg(
        F.count_if("is_line").alias("n_lines"), F.bool_and("is_line").alias("unknown")
    )
    problem = (
        F.when(F.col("unknown"), "unknown")
        .when(F.col("n_lines") == 0, "missing")
        .when(F.col("n_lines") > 1, "repeated")
    )
    return counts.select("pid", problem.alias("problem"), "n_lines").dropna()
