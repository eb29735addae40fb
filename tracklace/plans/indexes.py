"""Persistent search indexes that are built once and can be queried in later sessions without the corpus."""

from collections.abc import Collection
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklace.operators.features import FeatureSpace
from tracklace.operators.neighbourhoods import to_neighbour_lists
from tracklace.operators.reshaping import explode_with_position
from tracklace.operators.similarity.exact import (
    FIRST_SHARDS,
    SHARD_TERMS,
    NeighbourIndex,
    build_shard_tables,
)
from tracklace.operators.similarity.minhash import search_buckets, with_buckets
from tracklace.operators.versions import VERSION_COLUMNS, select_updates_to_apply
from tracklace.plans.encoding import fit_features, load_vocabulary
from tracklace.scratch import materialise
from tracklace.settings import DEFAULTS, Settings
from tracklace.sources.store import Table, Workspace


@dataclass(frozen=True)
class BucketIndex:
    """A persistent MinHash LSH index that supports upserting playlists.

    Its workspace contains the immutable ``feature_vocabulary`` and ``index_settings``, plus two keyed tables.
    ``index_sets`` has the current version of each pid with its term set and buckets (null if it has too few terms).
    ``index_buckets`` maps each bucket to its current and former pids. A search reads only the query buckets and the
    sets they reference, then joins on each set's current buckets, so stale entries never produce a match.
    """

    workspace: Workspace
    space: FeatureSpace
    settings: Settings

    @classmethod
    def build(
        cls,
        corpus: DataFrame,
        stop_words: Collection[str],
        workspace: Workspace,
        settings: Settings = DEFAULTS,
    ) -> Self:
        """Index a corpus in a workspace with no existing index. The index cannot be loaded until it is complete."""
        if workspace.table("index_settings").version:
            raise FileExistsError(f"{workspace.root} already holds an index")
        index = cls(
            workspace, fit_features(corpus, stop_words, workspace, settings), settings
        )
        term_sets = index._encode(
            corpus.withColumn("update_id", F.lit(None).cast("long"))
        )
        index._buckets.replace(_explode_buckets(term_sets))
        index._sets.replace(term_sets)
        workspace.report(
            "index_settings",
            {"settings": asdict(settings), "stop_words": sorted(stop_words)},
        )
        return index

    @classmethod
    def load(cls, workspace: Workspace) -> Self:
        """Load an index saved by ``build``."""
        metadata = workspace.read_report("index_settings")
        settings = Settings(**metadata["settings"])
        vocabulary = load_vocabulary(workspace, "feature_vocabulary")
        return cls(
            workspace,
            FeatureSpace(
                vocabulary, frozenset(metadata["stop_words"]), settings.min_terms
            ),
            settings,
        )

    def merge(self, updates: DataFrame) -> None:
        """Encode and upsert only the updates that are newer than the indexed versions."""
        newer_updates = materialise(
            select_updates_to_apply(updates, self._sets.look_up(updates))
        )
        if not newer_updates.isEmpty():
            term_sets = self._encode(newer_updates)
            # A failure between the two commits only leaves harmless orphaned bucket entries.
            self._buckets.append(_explode_buckets(term_sets))
            self._sets.upsert(term_sets)

    def search(self, playlists: DataFrame, output: Workspace) -> DataFrame:
        """Write and return the ``neighbours`` of the given playlists. Also writes their ``neighbour_lists``."""
        queries = materialise(self._bucketed_sets(playlists))
        candidates = self._sets.look_up(
            self._buckets.look_up(_explode_buckets(queries))
        )
        matches = search_buckets(
            queries,
            candidates.drop(*VERSION_COLUMNS).dropna(),
            self.settings.neighbours,
        )
        neighbours = output.save("neighbours", matches)
        output.save("neighbour_lists", to_neighbour_lists(playlists, neighbours))
        return neighbours

    @property
    def _sets(self) -> Table:
        return self.workspace.table("index_sets", key="pid")

    @property
    def _buckets(self) -> Table:
        return self.workspace.table("index_buckets", key="bucket", unique=False)

    def _bucketed_sets(self, playlists: DataFrame) -> DataFrame:
        return with_buckets(
            self.space.sets(playlists),
            self.settings.min_hashes,
            self.settings.band_width,
        )

    def _encode(self, playlists: DataFrame) -> DataFrame:
        term_sets = self._bucketed_sets(playlists).hint("merge")
        return materialise(
            playlists.select("pid", *VERSION_COLUMNS).join(term_sets, "pid", "left")
        )


def save_exact_index(
    term_sets: DataFrame, k: int, workspace: Workspace, shard_terms: int = SHARD_TERMS
) -> None:
    """Save term sets as ``NeighbourIndex`` tables, with the sets keyed by shard and the directory keyed by term."""
    n_shards, *shard_dfs = build_shard_tables(term_sets, k, shard_terms)
    for table, df in zip(_get_exact_index_tables(workspace), shard_dfs):
        table.replace(df)
    workspace.report("shard_layout", {"k": k, "n_shards": n_shards})


def load_exact_index(workspace: Workspace) -> NeighbourIndex:
    """Load an index saved by ``save_exact_index``. A search reads only its query terms and the shards it probes."""
    layout = workspace.read_report("shard_layout")
    members, directory, size_ranges = _get_exact_index_tables(workspace)
    routing = (
        (directory.look_up, size_ranges.read())
        if layout["n_shards"] > FIRST_SHARDS
        else ()
    )
    return NeighbourIndex(layout["k"], layout["n_shards"], members.look_up, *routing)


def _get_exact_index_tables(workspace: Workspace) -> list[Table]:
    return [
        workspace.table("shard_members", key="shard", unique=False),
        workspace.table("shard_directory", key="term", unique=False),
        workspace.table("shard_sizes"),
    ]


def _explode_buckets(term_sets: DataFrame) -> DataFrame:
    return explode_with_position(term_sets, "buckets", "bucket", "pid").select(
        "bucket", "pid"
    )
