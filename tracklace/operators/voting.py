"""Rank tracks and artists by neighbour votes. Each entry in a neighbouring playlist counts as one vote."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklace.functions.lists import array_or_empty
from tracklace.functions.tallies import (
    run_end_offsets,
    run_lengths,
    pack_id_counts,
    unpack_count,
    unpack_id,
)
from tracklace.functions.tracks import artist_uris, track_uris
from tracklace.operators import joins
from tracklace.operators.entries import term_counts
from tracklace.operators.neighbourhoods import prefilter_corpus, join_neighbour_contents
from tracklace.operators.partitioning import get_shuffle_partitions
from tracklace.operators.ranking import rank_rows
from tracklace.operators.reshaping import explode_with_position
from tracklace.operators.translation import map_list_elements
from tracklace.operators.vocabulary import Vocabulary
from tracklace.scratch import materialise
from tracklace.settings import Settings


def fit_track_vocabulary(corpus: DataFrame, settings: Settings) -> Vocabulary:
    """Fit the vocabulary of recommendable tracks. Its order is the tie-breaker for equal vote counts."""
    return Vocabulary.fit(
        corpus, track_uris(), min_df=settings.min_df, max_size=settings.vocabulary_size
    )


@dataclass(frozen=True)
class RankedTracks:
    """One ranking of tracks for each playlist.

    ``lists`` has the ``keys`` columns and ``ranking``, an array of packed track ids and vote counts in rank order
    (see ``functions.tallies``). Each ranking is stored in a single row, since its length is bounded by the combined
    length of the playlist's neighbours regardless of corpus size.
    """

    lists: DataFrame
    vocabulary: Vocabulary
    keys: Sequence[str] = ("pid",)

    def tid(self, packed: Column) -> Column:
        """Unpack the track id from an element of ``ranking``."""
        return unpack_id(packed, self.vocabulary.size + 1)

    def votes(self, packed: Column) -> Column:
        """Unpack the vote count from an element of ``ranking``."""
        return unpack_count(packed, self.vocabulary.size + 1)

    def rows(self) -> DataFrame:
        """Return one row per ranked track with the keys, 1-based ``track_rank``, ``tid`` and ``votes``."""
        return explode_with_position(self.lists, "ranking", "tally", *self.keys).select(
            *self.keys,
            (F.col("pos") + 1).cast("long").alias("track_rank"),
            self.tid(F.col("tally")).alias("tid"),
            self.votes(F.col("tally")).alias("votes"),
        )

    def named_rows(self) -> DataFrame:
        """Return ``rows`` with the ``track_uri`` of each track.

        For a large vocabulary, the most frequent tracks are broadcast and only the remaining rows are shuffled, still
        encoded as ids. In that case ``lists`` is scanned twice.
        """
        if self.vocabulary.fits_broadcast:
            return self.vocabulary.decode(self.rows(), "track_uri")
        ranked = self.rows()
        uri_lookup = self.vocabulary.table.select(
            "tid", F.col("term").alias("track_uri")
        )
        is_head = F.col("tid") <= joins.BROADCAST_ROWS
        head = ranked.filter(is_head).join(
            F.broadcast(uri_lookup.filter(is_head)), "tid"
        )
        return head.union(
            ranked.filter(~is_head).join(
                uri_lookup.filter(~is_head).hint("merge"), "tid"
            )
        )

    def named_lists(
        self, playlists: DataFrame, *keep_cols: str, in_order: bool = False
    ) -> DataFrame:
        """Return each playlist's ``pid``, ``keep_cols`` and the parallel arrays ``tracks``, ``votes`` and ``tids``.

        The arrays are empty for a pid without a ranking. URIs are joined last because they are much larger than ids.
        With ``in_order``, the rows are sorted by pid.
        """
        rankings = self.lists.groupBy("pid").agg(
            F.flatten(F.collect_list("ranking")).alias("ranking")
        )
        joined = playlists.select("pid", *keep_cols).join(
            rankings.hint("merge"), "pid", "left"
        )
        joined = joined.withColumn("ranking", array_or_empty("ranking"))
        if self.vocabulary.fits_by_number and in_order:
            range_partitioned = materialise(joined).repartitionByRange(
                get_shuffle_partitions(joined), "pid"
            )
            decoded = self._named_in_place(range_partitioned, "pid", *keep_cols)
        elif self.vocabulary.fits_by_number:
            decoded = self._named_in_place(joined, "pid", *keep_cols)
        else:
            decoded = self._named(joined, "pid", *keep_cols)
        if in_order:
            decoded = decoded.orderBy("pid")
        return decoded.select(
            "pid",
            *keep_cols,
            decoded.tracks.term.alias("tracks"),
            "votes",
            decoded.tracks.tid.alias("tids"),
        )

    def look_up(self, queries: DataFrame) -> DataFrame:
        """Add ``track_rank`` and ``votes`` to rows of keys and ``tid``; both are null for a track without votes."""
        value_cols = [name for name in queries.columns if name not in self.keys]
        grouped_queries = queries.groupBy(*self.keys).agg(
            F.collect_list(F.struct(*value_cols)).alias("wanted")
        )
        rankings = self.lists.withColumn(
            "tids", F.transform("ranking", lambda packed: self.tid(packed))
        )
        joined = grouped_queries.join(
            rankings.hint("merge"), list(self.keys), "left"
        ).select(*self.keys, "ranking", "tids", F.inline("wanted"))
        ranked = joined.withColumn(
            "track_rank", F.nullif(F.array_position("tids", F.col("tid")), F.lit(0))
        )
        packed = F.element_at("ranking", F.col("track_rank").cast("int"))
        return ranked.select(
            *queries.columns, "track_rank", self.votes(packed).alias("votes")
        )

    def _named(self, rankings: DataFrame, *keep_cols: str) -> DataFrame:
        """Select ``keep_cols`` and decode ``ranking`` to parallel arrays ``votes`` and ``tracks`` (term, tid)."""
        tids = F.transform("ranking", lambda packed: self.tid(packed)).alias("tracks")
        votes = F.transform("ranking", lambda packed: self.votes(packed)).alias("votes")
        return map_list_elements(
            rankings.select(*keep_cols, tids, votes),
            {"tracks": self.vocabulary.entries_by("tid")},
        )

    def _named_in_place(self, rankings: DataFrame, *keep_cols: str) -> DataFrame:
        """Decode like ``_named`` using a broadcast join. Avoids a shuffle if the input is partitioned by ``pid``."""
        numbered = rankings.withColumn("list_no", F.monotonically_increasing_id())
        exploded = numbered.select(
            *keep_cols, "list_no", F.posexplode_outer("ranking").alias("pos", "tally")
        )
        uri_lookup = F.broadcast(self.vocabulary.table.select("tid", "term"))
        decoded = exploded.withColumn("tid", self.tid(F.col("tally"))).join(
            uri_lookup, "tid", "left"
        )
        track = F.when(
            F.col("pos") >= 0,
            F.struct("pos", "term", "tid", self.votes(F.col("tally")).alias("votes")),
        )
        playlist = F.when(F.coalesce("pos", F.lit(0)) == 0, F.struct(*keep_cols))
        # Rows are buffered in a sort. The inline generator stops Spark from carrying ``keep_cols`` in every row.
        entries = decoded.select(
            "pid",
            "list_no",
            F.inline(F.array(F.struct(playlist.alias("owner"), track.alias("track")))),
        )
        grouped = entries.groupBy("pid", "list_no").agg(
            F.first("owner", ignorenulls=True).alias("owner"),
            F.sort_array(F.collect_list("track")).alias("tracks"),
        )
        playlist_cols = [
            F.col("owner")[name].alias(name) for name in keep_cols if name != "pid"
        ]
        return grouped.select(
            "pid", *playlist_cols, "tracks", F.col("tracks.votes").alias("votes")
        )


def rank_tracks_by_votes(
    neighbours: DataFrame,
    track_lists: DataFrame,
    vocabulary: Vocabulary,
    keys: Sequence[str] = ("pid",),
) -> RankedTracks:
    """Rank the tracks of each playlist's neighbours by votes, then by vocabulary order.

    ``neighbours`` has the ``keys`` and distinct ``recpid`` values, and is scanned twice. ``track_lists`` is the result
    of ``Vocabulary.id_lists`` on the corpus. Ids are shuffled as whole arrays, with one row per neighbour rather than
    one per vote.
    """
    ranking = pack_id_counts("tids", "ends", vocabulary.size + 1).alias("ranking")
    return RankedTracks(
        _collect_votes(neighbours, track_lists, keys).select(*keys, ranking),
        vocabulary,
        keys,
    )


def count_raw_votes(neighbours: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return only the ``votes`` count for each track in each neighbourhood, with no frequency threshold."""
    track_lists = Vocabulary.fit(corpus, track_uris()).id_lists(
        prefilter_corpus(corpus, neighbours), track_uris()
    )
    return explode_with_position(
        _collect_votes(neighbours, track_lists, ["pid"]), run_lengths("ends"), "votes"
    ).select("votes")


def rank_tracks(
    neighbours: DataFrame, corpus: DataFrame, vocabulary: Vocabulary
) -> RankedTracks:
    """Encode the neighbours' tracks from the corpus and rank them with ``rank_tracks_by_votes``."""
    return rank_tracks_by_votes(
        neighbours,
        vocabulary.id_lists(prefilter_corpus(corpus, neighbours), track_uris()),
        vocabulary,
    )


def rank_all_tracks(
    neighbours: DataFrame, corpus: DataFrame, settings: Settings
) -> DataFrame:
    """Return the ``named_rows`` of ``rank_tracks``, including out-of-vocabulary tracks that received votes.

    These have a null ``tid``. On tied votes they rank after in-vocabulary tracks, ordered by URI.
    """
    counts = materialise(term_counts(corpus, track_uris()))
    is_frequent = F.col("df") >= settings.min_df
    frequent_vocab = Vocabulary.from_counts(counts.filter(is_frequent))
    n_known = min(frequent_vocab.size, settings.vocabulary_size)
    is_known = F.col("tid") <= n_known
    oov_terms = (
        counts.filter(~is_frequent)
        .select("term")
        .union(frequent_vocab.table.filter(~is_known).select("term"))
    )
    oov_ranking = rank_rows(oov_terms, ["term"], "tid")
    oov_ids = oov_ranking.rows.withColumn("tid", F.col("tid") + n_known)
    full_vocab = Vocabulary(
        frequent_vocab.table.filter(is_known).select(oov_ids.columns).union(oov_ids),
        n_known + oov_ranking.size,
    )
    ranked = rank_tracks(neighbours, corpus, full_vocab).named_rows()
    return ranked.withColumn("tid", F.when(is_known, F.col("tid")))


def rank_artists(neighbours: DataFrame, corpus: DataFrame) -> DataFrame:
    """Rank the artists of each playlist's neighbours by ``votes``, then by their frequency in the whole corpus."""
    artist_vocab = Vocabulary.fit(corpus, artist_uris())
    artist_lists = artist_vocab.id_lists(
        prefilter_corpus(corpus, neighbours), artist_uris()
    ).withColumn("ends", run_end_offsets("tids"))
    artist_counts = artist_lists.select(
        "pid",
        F.array_distinct("tids").alias("tids"),
        run_lengths("ends").alias("counts"),
    )
    neighbour_artists = join_neighbour_contents(neighbours, artist_counts).repartition(
        "pid"
    )
    votes = (
        explode_with_position(neighbour_artists, "tids", "tid", "pid", "counts")
        .groupBy("pid", "tid")
        .agg(
            F.sum(F.get("counts", "pos")).alias("votes"),
            F.count("*").alias("n_neighbours"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("pid").orderBy(F.desc("votes"), "tid")
    )
    ranked = artist_vocab.decode(
        votes.withColumn("artist_rank", rank.cast("long")), "artist_uri"
    )
    return ranked.select("pid", "artist_uri", "votes", "n_neighbours", "artist_rank")


def _collect_votes(
    neighbours: DataFrame, track_lists: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Collect each neighbourhood's votes into the sorted array ``tids``, with its run end offsets in ``ends``."""
    # Decoding ids to URIs grows the data tenfold, so partitions must not be coalesced based on their shuffle size.
    neighbour_tracks = join_neighbour_contents(neighbours, track_lists).repartition(
        get_shuffle_partitions(neighbours), *keys
    )
    votes = neighbour_tracks.groupBy(*keys).agg(
        F.sort_array(F.flatten(F.collect_list("tids"))).alias("tids")
    )
    return votes.withColumn("ends", run_end_offsets("tids"))
