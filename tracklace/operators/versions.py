"""Resolve playlist versions. The latest version has the highest ``modified_at``, then the highest ``update_id``.

Nulls sort lowest in both columns. A stored playlist that never came through the feed has a null ``update_id``, so
any update with the same ``modified_at`` supersedes it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklace.functions.tracks import track_uris
from tracklace.operators.entries import term_counts
from tracklace.operators.ranking import top_per_group
from tracklace.operators.reshaping import union_with_tag

VERSION_COLUMNS = ["modified_at", "update_id"]


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest update for each playlist, regardless of out-of-order or duplicate delivery."""
    return top_per_group(
        updates,
        ["pid"],
        [F.desc_nulls_last(name) for name in VERSION_COLUMNS],
        1,
        "age",
    ).drop("age")


def select_updates_to_apply(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest update for each playlist that is new or whose stored version is older."""
    current = stored.select("pid", F.struct(*VERSION_COLUMNS).alias("stored_version"))
    is_newer = F.col("stored_version").isNull() | (
        F.struct(*VERSION_COLUMNS) > F.col("stored_version")
    )
    return (
        get_latest_versions(updates)
        .join(current, "pid", "left")
        .filter(is_newer)
        .drop("stored_version")
    )


def with_merge_outcomes(merged: DataFrame, stored: DataFrame) -> DataFrame:
    """Add each merged row's ``outcome`` relative to ``stored``: ``kept``, ``updated`` or ``inserted``."""
    outcome = (
        F.when(F.col("update_id").isNull(), "kept")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    joined = merged.join(
        stored.select("pid", F.lit(True).alias("was_stored")), "pid", "left"
    )
    return joined.select(*merged.columns, outcome.alias("outcome"))


def select_version_and_tracks(versions: DataFrame) -> DataFrame:
    """Project playlists or updates to the columns needed to resolve versions and count tracks."""
    tracks = F.arrays_zip(F.col("tracks.track_uri").alias("track_uri")).alias("tracks")
    return versions.select(
        "pid", *[name for name in VERSION_COLUMNS if name in versions.columns], tracks
    )


def compute_track_count_deltas(removed: DataFrame, added: DataFrame) -> DataFrame:
    """Return ``tf`` and ``df`` deltas for each ``term`` whose counts change when ``added`` replaces ``removed``."""
    uris = track_uris().alias("uris")
    signed = union_with_tag("sign", {-1: removed.select(uris), 1: added.select(uris)})
    return (
        term_counts(signed, F.col("uris"), "sign")
        .groupBy("term")
        .agg(*[F.sum(F.col("sign") * F.col(name)).alias(name) for name in ("tf", "df")])
        .filter((F.col("tf") != 0) | (F.col("df") != 0))
    )
