"""Serve track recommendations for a stream of playlist requests."""

from collections.abc import Collection
from dataclasses import asdict
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tracklace.concurrency import run_concurrently
from tracklace.functions.lists import long_array
from tracklace.functions.tracks import track_uris
from tracklace.operators.continuation import filler_tracks, recommend
from tracklace.operators.features import FeatureSpace
from tracklace.operators.similarity.exact import SHARD_TERMS
from tracklace.operators.voting import rank_tracks_by_votes, fit_track_vocabulary
from tracklace.plans.encoding import fit_features, load_vocabulary, save_vocabulary
from tracklace.plans.indexes import load_exact_index, save_exact_index
from tracklace.scratch import materialise
from tracklace.settings import DEFAULTS, Settings
from tracklace.sources.store import Workspace
from tracklace.streaming.batches import for_each_batch, is_batch_pending


class Recommender:
    """A recommender backed by workspace artifacts: vocabularies, search index, track lists and filler tracks.

    A request reads only the index shards it searches and its neighbours' track lists. It never scans the corpus.
    """

    def __init__(self, workspace: Workspace):
        metadata = workspace.read_report("recommender")
        self._settings = Settings(**metadata["settings"])
        self._filler = metadata["filler"]
        feature_vocab = load_vocabulary(workspace, "feature_vocabulary")
        self._space = FeatureSpace(
            feature_vocab, frozenset(metadata["stop_words"]), self._settings.min_terms
        )
        self._index = load_exact_index(workspace)
        self._tracks = load_vocabulary(workspace, "track_vocabulary")
        self._track_lists = workspace.table("track_lists", key="pid")

    @classmethod
    def prepare(
        cls,
        corpus: DataFrame,
        stop_words: Collection[str],
        workspace: Workspace,
        settings: Settings = DEFAULTS,
        shard_terms: int = SHARD_TERMS,
    ) -> Self:
        """Build, save and load the recommender, reusing existing artifacts if the workspace fingerprint matches."""

        def index_corpus() -> None:
            feature_sets = fit_features(corpus, stop_words, workspace, settings).sets(
                corpus
            )
            save_exact_index(feature_sets, settings.neighbours, workspace, shard_terms)

        def build_track_artifacts() -> list[int]:
            track_vocab = save_vocabulary(
                fit_track_vocabulary(corpus, settings), workspace, "track_vocabulary"
            )
            workspace.table("track_lists", key="pid").replace(
                materialise(track_vocab.id_lists(corpus, track_uris()))
            )
            return sorted(
                row.tid
                for row in filler_tracks(track_vocab, settings.filler_length).collect()
            )

        is_saved = workspace.fingerprint and workspace.table("recommender").version
        if (
            not is_saved
            or workspace.read_report("recommender")["fingerprint"]
            != workspace.fingerprint
        ):
            _, filler_ids = run_concurrently(
                workspace.spark, index_corpus, build_track_artifacts
            )
            config = {"settings": asdict(settings), "stop_words": sorted(stop_words)}
            workspace.report(
                "recommender",
                {"fingerprint": workspace.fingerprint, **config, "filler": filler_ids},
            )
        return cls(workspace)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return recommendations (``pid``, ``rec_rank``, ``track_uri``, ``votes``) for playlists with unique pids.

        Unlike the batch job, this does not exclude other requests' tracks from the filler, so results are independent.
        """
        neighbours = materialise(self._index.search(self._space.sets(requests)))
        ranked = rank_tracks_by_votes(
            neighbours,
            self._track_lists.look_up(neighbours.selectExpr("recpid AS pid")),
            self._tracks,
        )
        recommendations = recommend(
            requests, ranked, long_array(self._filler), self._settings.list_length
        ).named_rows()
        return recommendations.selectExpr(
            "pid", "track_rank AS rec_rank", "track_uri", "votes"
        )


def serve_recommendations(
    requests: DataFrame, recommender: Recommender, workspace: Workspace
) -> DataStreamWriter:
    """Return a stream writer that appends each request's recommendations to the ``answers`` table exactly once."""
    answers_table = workspace.table("answers")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(answers_table, batch_id):
            answers_table.append(recommender.answer(batch_df), batch_id)

    return for_each_batch(
        requests.select("pid", "name", "tracks"), workspace, "requests", process_batch
    )
