"""Vocabularies that map terms to dense integer ids, ordered by frequency."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tracklace.functions.lists import distinct_values, non_null_ids
from tracklace.operators import joins
from tracklace.operators.entries import term_counts, select_term_lists
from tracklace.operators.fingerprints import build_id_lookup
from tracklace.operators.ranking import rank_rows
from tracklace.operators.reshaping import explode_with_position
from tracklace.operators.translation import map_list_elements


@dataclass(frozen=True)
class Vocabulary:
    """A distributed table of ``term``, term frequency ``tf``, document (playlist) frequency ``df`` and id ``tid``.

    Ids run from 1 to ``size``, ordered by ``tf`` descending and then by term, so more frequent terms have lower ids.
    """

    table: DataFrame
    size: int

    @classmethod
    def fit(
        cls,
        playlists: DataFrame,
        terms: Column,
        *,
        min_df: int = 1,
        min_tf: int = 1,
        max_size: int | None = None
    ) -> Self:
        """Fit a vocabulary on the array column ``terms`` of the playlists."""
        return cls.from_counts(
            term_counts(playlists, terms),
            min_df=min_df,
            min_tf=min_tf,
            max_size=max_size,
        )

    @classmethod
    def from_counts(
        cls,
        counts: DataFrame,
        *,
        min_df: int = 1,
        min_tf: int = 1,
        max_size: int | None = None
    ) -> Self:
        """Assign ids to the terms that meet ``min_df`` and ``min_tf``, then keep the top ``max_size``."""
        frequent_terms = counts.filter(
            (F.col("df") >= min_df) & (F.col("tf") >= min_tf)
        ).select("term", "tf", "df")
        ranking = rank_rows(frequent_terms, [F.desc("tf"), "term"], "tid")
        size = ranking.size if max_size is None else min(ranking.size, max_size)
        return cls(ranking.rows.filter(F.col("tid") <= size), size)

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Create a vocabulary from a previously saved table."""
        return cls(table, table.count())

    @property
    def fits_broadcast(self) -> bool:
        """Whether the vocabulary is small enough to broadcast as a hash table keyed by term."""
        return joins.fits_broadcast(self.size)

    @property
    def fits_by_number(self) -> bool:
        """Whether the vocabulary is small enough to broadcast with numeric keys (ids or fingerprints).

        A table keyed by term stores each term twice, so numeric keys need at most half the memory. Larger
        vocabularies fall back to looking up whole arrays with ``map_list_elements``.
        """
        return joins.fits_broadcast(math.ceil(self.size / 2))

    def entries_by(self, key: str) -> DataFrame:
        """Return a lookup table for ``map_list_elements`` that maps ``term`` or ``tid`` to a struct of both."""
        return self.table.select(
            key, F.struct("term", "tid").cast("struct<term: string, tid: bigint>")
        )

    def encode(
        self, df: DataFrame, term_col: str = "term", keep_unknown: bool = False
    ) -> DataFrame:
        """Add the ``tid`` for ``term_col``. Rows with unknown terms are dropped, or get null if ``keep_unknown``."""
        return self._join(
            df, term_col, on=term_col, how="left" if keep_unknown else "inner"
        )

    def decode(self, df: DataFrame, term_col: str = "term") -> DataFrame:
        """Look up the term for each row's ``tid`` and add it as ``term_col``."""
        return self._join(df, term_col, on="tid")

    def occurrences(
        self, playlists: DataFrame, terms: Column, *keep_cols: Column
    ) -> DataFrame:
        """Explode the known ``terms`` into rows of ``pid``, ``keep_cols``, ``pos``, ``term`` and ``tid``."""
        return self._join(
            explode_with_position(playlists, terms, "term", "pid", *keep_cols),
            "term",
            on="term",
        )

    def id_lists(self, playlists: DataFrame, terms: Column) -> DataFrame:
        """Return ``pid`` and sorted ``tids``, including duplicates. Playlists with no known terms are dropped."""
        return self._known_ids(self._term_lists(playlists, terms)).drop("n_terms")

    def term_sets(
        self,
        playlists: DataFrame,
        terms: Column,
        *,
        min_terms: int = 1,
        count_unknown: bool = False
    ) -> DataFrame:
        """Return the sets used for similarity: ``pid``, sorted distinct ids as ``terms``, and ``size``.

        Playlists with fewer than ``min_terms`` known terms are dropped. With ``count_unknown``, out-of-vocabulary
        terms count towards ``size``: they never match, but they lower the set's similarity to other sets.
        """
        sets = self._term_lists(playlists, terms).withColumn(
            "terms", distinct_values("terms")
        )
        encoded = (
            self._known_ids(sets)
            .withColumnRenamed("tids", "terms")
            .filter(F.size("terms") >= min_terms)
        )
        return encoded.select(
            "pid",
            "terms",
            (F.col("n_terms") if count_unknown else F.size("terms")).alias("size"),
        )

    def _term_lists(self, playlists: DataFrame, terms: Column) -> DataFrame:
        """Select ``pid`` and ``terms``. Repartitioning first only helps if the arrays will be exploded."""
        return (
            select_term_lists(playlists, terms)
            if self.fits_broadcast
            else playlists.select("pid", terms.alias("terms"))
        )

    @cached_property
    def _ids_of(self) -> Callable[[str], Column]:
        return build_id_lookup(self.table)

    def _translated(self, term_lists: DataFrame) -> DataFrame:
        """Replace each element of ``terms`` with its id, or null if it is unknown."""
        if self.fits_by_number:
            return term_lists.withColumn("terms", self._ids_of("terms"))
        return map_list_elements(
            term_lists, {"terms": self.table.select("term", "tid")}
        )

    def _known_ids(self, term_lists: DataFrame) -> DataFrame:
        """Return the sorted ``tids`` and original array length ``n_terms`` of each ``pid`` that has known terms."""
        n_terms = F.size("terms").alias("n_terms")
        if self.fits_broadcast:
            encoded = self.occurrences(term_lists, F.col("terms"), n_terms)
            tids = F.collect_list("tid")
        else:
            encoded = (
                self._translated(term_lists)
                .filter(F.array_max("terms").isNotNull())
                .select("pid", "terms", n_terms)
            )
            tids = F.flatten(F.collect_list(non_null_ids("terms")))
        return encoded.groupBy("pid").agg(
            F.sort_array(tids).alias("tids"), F.max("n_terms").alias("n_terms")
        )

    def _join(
        self, df: DataFrame, term_col: str, on: str, how: str = "inner"
    ) -> DataFrame:
        """Join to the vocabulary, broadcasting its fixed-size head (all the hot keys) and shuffling only its tail.

        ``df`` is scanned once. Rows that match the head go through the tail join with a salted key to avoid skew. When
        joining on ``tid``, the id alone identifies head rows, so their terms are added after the shuffle.
        """
        lookup = self.table.select(F.col("term").alias(term_col), "tid")
        if self.fits_broadcast:
            return df.join(F.broadcast(lookup), on, how)
        output_col = "tid" if on == term_col else term_col
        is_head = F.col("tid") <= joins.BROADCAST_ROWS // 2
        tail = lookup.filter(~is_head).select(
            F.col(on).alias("_key"), F.col(output_col).alias("_found")
        )
        atomic_cols = [
            field.name for field in df.schema if isinstance(field.dataType, AtomicType)
        ]
        salted_key = F.xxhash64(*atomic_cols).cast(lookup.schema[on].dataType)

        def join_head(left: DataFrame) -> DataFrame:
            return left.join(F.broadcast(lookup.filter(is_head)), on, "left")

        def join_tail(left: DataFrame, needs_lookup: Column) -> DataFrame:
            keyed = left.withColumn(
                "_key", F.when(needs_lookup, F.col(on)).otherwise(salted_key)
            )
            return keyed.join(tail.hint("merge"), "_key", "left")

        if on == "tid":
            joined = join_head(join_tail(df, ~is_head))
        else:
            joined = join_tail(
                join_head(df), F.col(output_col).isNull() & F.col(on).isNotNull()
            )
        joined = joined.withColumn(output_col, F.coalesce(output_col, "_found"))
        return (joined if how == "left" else joined.dropna(subset=output_col)).drop(
            "_key", "_found"
        )


def diff_vocabularies(old: Vocabulary, new: Vocabulary) -> DataFrame:
    """Return each ``term`` that was ``added``, ``dropped`` or ``changed``, with its old and new id and count."""
    old_terms = old.table.select(
        "term", F.col("tid").alias("old_tid"), F.col("tf").alias("old_tf")
    )
    new_terms = new.table.select(
        "term", F.col("tid").alias("new_tid"), F.col("tf").alias("new_tf")
    )
    change_type = (
        F.when(F.col("old_tid").isNull(), "added")
        .when(F.col("new_tid").isNull(), "dropped")
        .when(
            (F.col("old_tid") != F.col("new_tid"))
            | (F.col("old_tf") != F.col("new_tf")),
            "changed",
        )
    )
    joined = old_terms.join(new_terms, "term", "full")
    changed = joined.filter(change_type.isNotNull())
    return changed.select(
        "term", change_type.alias("outcome"), "old_tid", "new_tid", "old_tf", "new_tf"
    )
