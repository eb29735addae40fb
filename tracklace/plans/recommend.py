"""The second batch job: rank tracks from the saved neighbour lists and write the submission."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklace.concurrency import run_concurrently
from tracklace.functions.lists import long_array, string_array
from tracklace.functions.tracks import track_uris
from tracklace.operators.audit import count_list_violations
from tracklace.operators.continuation import (
    dropout_reasons,
    filler_tracks,
    funnel,
    recommend,
)
from tracklace.operators.neighbourhoods import explode_neighbours
from tracklace.operators.vocabulary import Vocabulary
from tracklace.operators.voting import rank_tracks, fit_track_vocabulary
from tracklace.plans.search import search_neighbours
from tracklace.scratch import materialise
from tracklace.settings import DEFAULTS, Settings
from tracklace.sources.store import Workspace
from tracklace.sources.submission import write_lists_csv, write_submission


class InvalidRecommendations(ValueError):
    """Raised when recommendation lists violate a submission rule, before they are written."""


class CandidateTracks(NamedTuple):
    """The vocabulary of candidate tracks and an ordered id-to-URI mapping of the backfill tracks."""

    vocabulary: Vocabulary
    filler: dict[int, str]


def select_candidate_tracks(
    corpus: DataFrame,
    challenge: DataFrame,
    workspace: Workspace,
    settings: Settings = DEFAULTS,
) -> CandidateTracks:
    """Write ``track_vocabulary`` unless that stage is already complete, and select the backfill tracks from it."""
    table = workspace.stage(
        "track_vocabulary", lambda: fit_track_vocabulary(corpus, settings).table
    )
    vocabulary = Vocabulary.from_table(table)
    backfill_rows = sorted(
        filler_tracks(vocabulary, settings.filler_length, excluded=challenge).collect()
    )
    return CandidateTracks(
        vocabulary, {track.tid: track.track_uri for track in backfill_rows}
    )


def list_hot_tracks(
    corpus: DataFrame,
    lists: DataFrame,
    workspace: Workspace,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank all tracks in each neighbourhood, without seed removal, backfill or truncation.

    Writes and returns ``hot_tracks``, with the parallel arrays ``tracks``, ``votes`` and ``tids`` for each pid.
    Also exports the tracks as gzipped CSV.
    """

    def build_hot_tracks() -> DataFrame:
        ranked_tracks = rank_tracks(
            explode_neighbours(lists), corpus, fit_track_vocabulary(corpus, settings)
        )
        return ranked_tracks.named_lists(lists.select("pid").distinct())

    hot_tracks = workspace.stage("hot_tracks", build_hot_tracks)
    workspace.export(
        "hot_tracks_csv",
        lambda output_dir: write_lists_csv(hot_tracks, "tracks", output_dir, "gzip"),
    )
    return hot_tracks


def write_continuations(
    corpus: DataFrame,
    challenge: DataFrame,
    lists: DataFrame,
    tracks: CandidateTracks,
    workspace: Workspace,
    team_info: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build and validate recommendations for every challenge playlist, and write the ``submission``.

    Writes and returns ``recommendations``, with the parallel arrays ``tracks`` and ``votes`` for each pid. Backfill
    tracks have 0 votes. If that stage is already complete, only the submission is rewritten.
    """
    final_lists = None

    def build_recommendations() -> DataFrame:
        nonlocal final_lists
        ranked_tracks = rank_tracks(
            explode_neighbours(lists), corpus, tracks.vocabulary
        )
        top_tracks = recommend(
            challenge, ranked_tracks, long_array(tracks.filler), settings.list_length
        )
        final_lists = materialise(
            top_tracks.named_lists(
                _select_seeds(challenge), "seeds", in_order=True
            ).drop("tids")
        )
        validate_lists(
            final_lists, challenge, list(tracks.filler.values()), settings.list_length
        )
        return final_lists.drop("seeds")

    def export_submission(output_dir: str) -> None:
        was_computed = final_lists is not None
        write_submission(
            final_lists if was_computed else recommendations,
            team_info,
            output_dir,
            is_sorted=was_computed,
        )

    recommendations = workspace.stage("recommendations", build_recommendations)
    workspace.export("submission", export_submission)
    return recommendations


def recommend_from_saved_lists(
    corpus: DataFrame,
    challenge: DataFrame,
    lists: DataFrame,
    workspace: Workspace,
    team_info: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run ``write_continuations`` and report ``funnel``, the number of challenge playlists left after each stage."""
    candidates = select_candidate_tracks(corpus, challenge, workspace, settings)
    recommendations = write_continuations(
        corpus, challenge, lists, candidates, workspace, team_info, settings
    )
    # A playlist with a voted track passed every stage, so only re-read neighbours for playlists without one.
    passed_pids = recommendations.filter(F.get("votes", 0) > 0).select("pid")
    dropouts, dropout_lists = (
        df.join(passed_pids, "pid", "left_anti") for df in (challenge, lists)
    )
    reasons = dropout_reasons(
        dropouts, materialise(dropout_lists), corpus, candidates.vocabulary
    )
    passed_challenge_pids = challenge.select("pid").join(
        passed_pids, "pid", "left_semi"
    )
    stage_counts = sorted(
        funnel(
            reasons.unionByName(passed_challenge_pids, allowMissingColumns=True)
        ).collect()
    )
    n_served = recommendations.filter(F.size("votes") > 0).count()
    workspace.report(
        "funnel",
        {**{row.stage: row.n_playlists for row in stage_counts}, "served": n_served},
    )
    return recommendations


def run_recommender(
    corpus: DataFrame,
    challenge: DataFrame,
    stop_words: Collection[str],
    workspace: Workspace,
    team_info: str,
    settings: Settings = DEFAULTS,
    *,
    exact: bool,
) -> DataFrame:
    """Run the neighbour search, then build recommendations from the ``neighbour_lists`` it saved."""
    _, candidates = run_concurrently(
        workspace.spark,
        lambda: search_neighbours(
            corpus, challenge, stop_words, workspace, settings, exact=exact
        ),
        lambda: select_candidate_tracks(corpus, challenge, workspace, settings),
    )
    neighbour_lists = workspace.read("neighbour_lists")
    return write_continuations(
        corpus, challenge, neighbour_lists, candidates, workspace, team_info, settings
    )


def validate_lists(
    lists: DataFrame, challenge: DataFrame, filler: Sequence[str], length: int
) -> None:
    """Check that every challenge playlist has a valid ``tracks`` list and that no other pids are present.

    A list may be shorter than ``length`` only if the backfill tracks in ``filler`` are exhausted. If ``lists`` has
    no ``seeds`` column, it is joined to the challenge seeds first.

    Raises:
        InvalidRecommendations: If validation fails. The message gives the playlist count per violated rule.
    """
    with_seeds = (
        lists
        if "seeds" in lists.columns
        else lists.join(_select_seeds(challenge), "pid", "left")
    )
    has_unused_backfill = (
        F.size(F.array_except(string_array(filler), F.concat("tracks", "seeds"))) > 0
    )
    violations = count_list_violations("tracks", "seeds")
    list_rules = {
        "of wrong length": (F.size("tracks") > length)
        | ((F.size("tracks") < length) & has_unused_backfill),
        "with a blank track": violations["n_blank"] > 0,
        "with a repeated track": violations["n_repeated"] > 0,
        "with one of their seeds": violations["n_seeds"] > 0,
    }
    flagged_lists = with_seeds.withColumns(
        {**list_rules, "listed": F.col("tracks").isNotNull()}
    )
    expected_pids = challenge.select("pid", F.lit(True).alias("asked"))
    validation_results = flagged_lists.select("pid", "listed", *list_rules).join(
        expected_pids, "pid", "full"
    )
    rules = {
        "without a list": ~F.col("listed").eqNullSafe(True),
        "not in the challenge set": F.col("asked").isNull(),
        **{rule: F.col(rule) for rule in list_rules},
    }
    counts = validation_results.agg(
        *[F.count_if(is_violated) for is_violated in rules.values()]
    ).first()
    errors = [
        f"{count} playlists {rule}" for rule, count in zip(rules, counts) if count
    ]
    if errors:
        raise InvalidRecommendations("; ".join(errors))


def _select_seeds(challenge: DataFrame) -> DataFrame:
    return challenge.select("pid", track_uris().alias("seeds"))
