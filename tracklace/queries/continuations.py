"""Track recommendation reports for the challenge playlists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklace.functions.lists import list_length
from tracklace.operators.continuation import filler_tracks, shuffle_filler
from tracklace.operators.neighbourhoods import explode_neighbours
from tracklace.operators.reshaping import explode_with_position
from tracklace.operators.voting import rank_all_tracks, fit_track_vocabulary
from tracklace.plans.jobs import hot_tracks_job, recommender_job, submission_job
from tracklace.scratch import new_scratch_path
from tracklace.settings import DEFAULTS
from tracklace.sources.submission import format_submission_line
from tracklace.sources.tables import Tables

DEFAULT_TEAM = "main,unnamed"


def hot_track_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tracks in each saved neighbourhood by neighbour votes, then by global popularity."""
    tables = Tables(spark, data_dir)
    input_paths = tables.path("playlists"), tables.path("neighbour_lists")
    hot_tracks = hot_tracks_job(
        spark, *input_paths, new_scratch_path(spark, "hot-tracks")
    )
    return explode_with_position(
        hot_tracks, "tracks", "track_uri", "pid", "votes", "tids"
    ).select(
        "pid",
        "track_uri",
        F.get("votes", "pos").alias("votes"),
        F.get("tids", "pos").alias("tid"),
        (F.col("pos") + 1).cast("long").alias("track_rank"),
    )


def hot_tracks_with_rare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all voted tracks in each saved neighbourhood, including rare, out-of-vocabulary tracks."""
    tables = Tables(spark, data_dir)
    ranked = rank_all_tracks(
        explode_neighbours(tables.neighbour_lists), tables.corpus, DEFAULTS
    )
    return ranked.select("pid", "track_uri", "votes", "tid", "track_rank")


def continuation_submission(
    spark: SparkSession, data_dir: str, team_info: str = DEFAULT_TEAM
) -> DataFrame:
    """Build the submission line for each challenge playlist from the saved neighbour lists."""
    input_paths = map(
        Tables(spark, data_dir).path,
        ("playlists", "challenge_playlists", "neighbour_lists"),
    )
    recommendations = submission_job(
        spark, *input_paths, new_scratch_path(spark, "submission"), team_info
    )
    return recommendations.select(
        "pid",
        list_length("tracks").alias("n_tracks"),
        format_submission_line().alias("line"),
    )


def continue_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 500 ranked tracks per challenge playlist using exact nearest neighbours."""
    return _run_recommender(Tables(spark, data_dir), exact=True)


def continue_playlists_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 500 ranked tracks per challenge playlist using MinHash search, which suits very large corpora."""
    return _run_recommender(Tables(spark, data_dir), exact=False)


def backfill_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 600 most popular tracks that are not seeds of any challenge playlist."""
    tables = Tables(spark, data_dir)
    vocabulary = fit_track_vocabulary(tables.corpus, DEFAULTS)
    return filler_tracks(vocabulary, DEFAULTS.filler_length, excluded=tables.challenge)


def shuffled_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backfill tracks in a reproducible random order per challenge playlist, for diversity."""
    return shuffle_filler(
        Tables(spark, data_dir).challenge, backfill_tracks(spark, data_dir), seed=1
    )


def _run_recommender(tables: Tables, exact: bool) -> DataFrame:
    recommendations = recommender_job(
        tables.spark,
        tables.path("playlists"),
        tables.path("challenge_playlists"),
        new_scratch_path(tables.spark, "recommender"),
        DEFAULT_TEAM,
        stop_words=tables.path("stop_words"),
        exact=exact,
    )
    votes = F.get("votes", "pos")
    return explode_with_position(
        recommendations, "tracks", "track_uri", "pid", "votes"
    ).select(
        "pid",
        (F.col("pos") + 1).cast("long").alias("rec_rank"),
        "track_uri",
        F.when(votes > 0, "neighbours").otherwise("backfill").alias("source"),
        votes.alias("votes"),
    )
