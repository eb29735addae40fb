"""Incrementally update a stored corpus and its track vocabulary with new and edited playlists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklace.functions.tracks import track_uris
from tracklace.operators.entries import term_counts
from tracklace.operators.versions import (
    compute_track_count_deltas,
    select_updates_to_apply,
)
from tracklace.operators.vocabulary import Vocabulary
from tracklace.plans.encoding import save_vocabulary
from tracklace.scratch import materialise
from tracklace.settings import DEFAULTS, Settings
from tracklace.sources.store import Table, Workspace


def store_corpus(playlists: DataFrame, workspace: Workspace) -> None:
    """Initialise the ``corpus`` table. ``update_id`` identifies each row's source update and is initially null."""
    initial_corpus = playlists.withColumn("update_id", F.lit(None).cast("long"))
    workspace.table("corpus", key="pid").replace(initial_corpus)


def merge_updates(updates: DataFrame, workspace: Workspace) -> DataFrame:
    """Upsert updates into ``corpus``, keeping the latest version of each playlist, and return the table.

    Only new or newer rows are written, in a single commit. Replaying previously merged updates is a no-op.
    """
    corpus = workspace.table("corpus", key="pid")
    existing = corpus.look_up(updates)
    newer_updates = materialise(
        select_updates_to_apply(updates, existing).select(existing.columns)
    )
    if not newer_updates.isEmpty():
        corpus.upsert(newer_updates)
    return corpus.read()


def refresh_vocabulary(
    workspace: Workspace, settings: Settings = DEFAULTS
) -> Vocabulary:
    """Update ``track_counts`` to the latest version of ``corpus``; write and return ``track_vocabulary``.

    The counts are tagged with the corpus version they reflect. Only the first run scans the whole corpus; later runs
    subtract the counts of playlists replaced since that version and add the counts of the new ones.
    """
    corpus = workspace.table("corpus", key="pid")
    counts = workspace.table("track_counts", key="term")
    version = corpus.version
    last_processed_version = counts.tag
    if last_processed_version is None:
        counts.replace(
            materialise(term_counts(corpus.read(version), track_uris())), tag=version
        )
    elif last_processed_version != version:
        adjust_track_counts(
            counts, *corpus.changes(last_processed_version, version), tag=version
        )
    vocabulary = Vocabulary.from_counts(
        counts.read(), min_df=settings.min_df, max_size=settings.vocabulary_size
    )
    return save_vocabulary(vocabulary, workspace, "track_vocabulary")


def adjust_track_counts(
    counts: Table, removed: DataFrame, added: DataFrame, tag: int
) -> None:
    """Apply the deltas from the ``removed`` and ``added`` playlists to a table of track counts.

    Only the counts that change are read and written. A track that is no longer in any playlist keeps counts of 0.
    """
    updates = materialise(compute_track_count_deltas(removed, added))
    if counts.version:
        combined = updates.unionByName(counts.look_up(updates))
        updates = materialise(
            combined.groupBy("term").agg(
                F.sum("tf").alias("tf"), F.sum("df").alias("df")
            )
        )
    counts.upsert(updates, tag)
