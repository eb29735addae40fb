"""Follow a feed of playlist updates that may come late, out of order, and more than once.

What a job has to remember is kept in keyed tables, not in the stream's state, and a batch reads only the buckets of
its own keys. No update is ever dropped for coming late.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tracklace.functions.lists import distinct_values
from tracklace.functions.tracks import artist_uris
from tracklace.operators.ranking import top_per_group
from tracklace.operators.reshaping import explode_with_position
from tracklace.operators.versions import (
    get_latest_versions,
    select_version_and_tracks,
    select_updates_to_apply,
)
from tracklace.plans.maintenance import adjust_track_counts
from tracklace.scratch import materialise
from tracklace.sources.store import Table, Workspace
from tracklace.streaming.batches import for_each_batch, is_batch_pending

SECONDS_PER_DAY = 86_400
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def keep_current_versions(updates: DataFrame, workspace: Workspace) -> DataStreamWriter:
    """Keep ``current_playlists``: the newest update of each pid, with ``n_versions``, its number of distinct updates.

    The ids in ``seen_updates`` are committed last, so that a batch which is handed over again still finds its ids new.
    """
    current = workspace.table("current_playlists", key="pid")
    seen = workspace.table("seen_updates", key="update_id")

    def handle(batch: DataFrame, batch_no: int) -> None:
        if not is_batch_pending(seen, batch_no):
            return
        fresh = _deduplicate_updates(batch, seen)
        if is_batch_pending(current, batch_no):
            versions = fresh
            counted = fresh.select("pid", F.lit(1).alias("n_versions"))
            if current.version:
                stored = current.look_up(fresh)
                versions = versions.unionByName(stored.drop("n_versions"))
                counted = counted.union(stored.select("pid", "n_versions"))
            counts = counted.groupBy("pid").agg(F.sum("n_versions").alias("n_versions"))
            current.upsert(
                materialise(get_latest_versions(versions).join(counts, "pid")), batch_no
            )
        seen.append(fresh.select("update_id"), batch_no)

    return for_each_batch(updates, workspace, "current_versions", handle)


def keep_track_counts(updates: DataFrame, workspace: Workspace) -> DataStreamWriter:
    """Keep ``live_track_counts`` over the newest version of each playlist; read them with ``live_track_counts``.

    A batch takes back the counts of the versions that it replaces, which are kept in ``counted_playlists``. The
    counts are committed first, because their change can only be worked out from the playlists as they were.
    """
    playlists = workspace.table("counted_playlists", key="pid")
    counts = workspace.table("live_track_counts", key="term")

    def handle(batch: DataFrame, batch_no: int) -> None:
        if not is_batch_pending(playlists, batch_no):
            return
        stored = (
            materialise(playlists.look_up(batch))
            if playlists.version
            else batch.limit(0)
        )
        winners = materialise(select_updates_to_apply(batch, stored))
        if is_batch_pending(counts, batch_no):
            adjust_track_counts(
                counts, stored.join(winners, "pid", "left_semi"), winners, batch_no
            )
        playlists.upsert(winners, batch_no)

    return for_each_batch(
        select_version_and_tracks(updates), workspace, "track_counts", handle
    )


def live_track_counts(workspace: Workspace) -> DataFrame:
    """``track_uri``, ``n_entries`` and ``n_playlists`` of every track that is in a current version."""
    counts = workspace.read("live_track_counts").filter(F.col("tf") > 0)
    return counts.withColumnsRenamed(
        {"term": "track_uri", "tf": "n_entries", "df": "n_playlists"}
    )


def count_daily_artists(
    updates: DataFrame, workspace: Workspace, max_delay: timedelta = timedelta(hours=48)
) -> DataStreamWriter:
    """Count the updates of each day that hold each artist; read the result with ``daily_artist_chart``.

    Each batch appends its own counts to ``daily_artist_counts``. Updates without ``modified_at``, or that arrive more
    than ``max_delay`` after it, go to ``set_aside_updates``. That test uses the row alone, never a watermark, so
    every distinct update is counted or set aside in whatever order the files land. The ids in ``charted_updates``
    are committed last.
    """
    seconds = (F.col("arrived_at") - F.expr(EPOCH)).cast("decimal(20,6)")
    is_late = seconds - int(max_delay.total_seconds()) > F.col("modified_at")
    reason = F.when(F.col("modified_at").isNull(), "undated").when(is_late, "late")
    day = F.date_from_unix_date(
        F.floor(F.col("modified_at") / SECONDS_PER_DAY).cast("int")
    ).alias("edit_date")
    counts = workspace.table("daily_artist_counts")
    set_aside = workspace.table("set_aside_updates")
    seen = workspace.table("charted_updates", key="update_id")

    def handle(batch: DataFrame, batch_no: int) -> None:
        if not is_batch_pending(seen, batch_no):
            return
        fresh = _deduplicate_updates(batch, seen).withColumn("reason", reason)
        if is_batch_pending(counts, batch_no):
            artists = explode_with_position(
                fresh.filter("reason IS NULL"),
                distinct_values(artist_uris()),
                "artist_uri",
                day,
            )
            counts.append(
                artists.groupBy("edit_date", "artist_uri").agg(
                    F.count("*").alias("n_updates")
                ),
                batch_no,
            )
        if is_batch_pending(set_aside, batch_no):
            set_aside.append(fresh.filter("reason IS NOT NULL"), batch_no)
        seen.append(fresh.select("update_id"), batch_no)

    return for_each_batch(updates, workspace, "daily_artists", handle)


def get_daily_top_artists(workspace: Workspace, length: int) -> DataFrame:
    """The ``length`` artists in most updates of each ``edit_date``, with ``artist_rank`` and ``n_updates``."""
    by_batch = workspace.read("daily_artist_counts")
    counts = by_batch.groupBy("edit_date", "artist_uri").agg(
        F.sum("n_updates").alias("n_updates")
    )
    chart = top_per_group(
        counts,
        ["edit_date"],
        [F.desc("n_updates"), "artist_uri"],
        length,
        "artist_rank",
    )
    return chart.select("edit_date", "artist_rank", "artist_uri", "n_updates")


def _deduplicate_updates(batch: DataFrame, seen: Table) -> DataFrame:
    """One row for each update of a batch whose id is not in ``seen``."""
    fresh = batch.dropDuplicates(["update_id"])
    return materialise(
        fresh.join(seen.look_up(batch), "update_id", "left_anti")
        if seen.version
        else fresh
    )
