"""Queries on changes to the corpus and its vocabulary after merging the update feed."""

from pyspark.sql import DataFrame, SparkSession

from tracklace.functions.tracks import joined_track_uris
from tracklace.operators.versions import select_version_and_tracks, with_merge_outcomes
from tracklace.operators.vocabulary import diff_vocabularies
from tracklace.plans.maintenance import merge_updates, refresh_vocabulary, store_corpus
from tracklace.sources.store import Workspace
from tracklace.sources.tables import Tables


def corpus_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each playlist after the upsert, and whether it was inserted, updated or kept."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.temporary(spark, "corpus")
    store_corpus(tables.corpus, workspace)
    return with_merge_outcomes(
        merge_updates(tables.updates, workspace), tables.corpus
    ).select(
        "pid",
        "outcome",
        "update_id",
        "name",
        "modified_at",
        "num_edits",
        "num_followers",
        "num_tracks",
        joined_track_uris().alias("track_uris"),
    )


def vocabulary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks whose ID or count changes when the saved vocabulary is refreshed after the merge."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.temporary(spark, "corpus")
    store_corpus(select_version_and_tracks(tables.corpus), workspace)
    old_vocabulary = refresh_vocabulary(workspace)
    merge_updates(select_version_and_tracks(tables.updates), workspace)
    return diff_vocabularies(
        old_vocabulary, refresh_vocabulary(workspace)
    ).withColumnRenamed("term", "track_uri")
