"""Skew-resistant joins for keys that account for a large share of the rows."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from copy import copy
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklace.operators.partitioning import (
    MAX_TASKS,
    estimate_size_bytes,
    get_shuffle_partitions,
)
from tracklace.scratch import cached, materialise_and_count

# Assumes a few short columns, for which this many rows take about 150 MB as a hash table.
BROADCAST_ROWS = 1_000_000

HOT_KEY_ROWS = 1_000_000
LEAST_ROW_BYTES = 8

TILE_ROWS = 2_000
TILES_PER_TASK = 4


class JoinSide(NamedTuple):
    """One side of a many-to-many join.

    Attributes:
        rows: The input DataFrame, which is scanned twice.
        load: The fraction of one task's capacity that each row uses.
        id: A column that distinguishes rows with the same join key.
    """

    rows: DataFrame
    load: Column
    id: str = "pid"


def fits_broadcast(n_rows: int) -> bool:
    """Return whether a narrow table with ``n_rows`` rows is small enough to broadcast."""
    return n_rows <= BROADCAST_ROWS


def with_join_hint(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a join hint to a narrow table of at most ``n_rows`` rows: broadcast if it fits, otherwise sort-merge."""
    return F.broadcast(df) if fits_broadcast(n_rows) else df.hint("merge")


class SaltedRows:
    """The many side of many-to-one joins on ``key``, with hot keys salted by a hash of the ``spread_by`` column.

    Adaptive query execution (AQE) splits a hot key only if both sides come directly from a shuffle, so it misses
    the common case of joining to an aggregate on the same key.

    Detecting hot keys costs an extra scan of ``df``, skipped if its estimated size or ``max_rows`` rules them out.
    """

    def __init__(
        self, df: DataFrame, key: str, spread_by: str, max_rows: int | None = None
    ):
        self._rows = df
        self._key = key
        self._join_keys = [key]
        self._hot_keys = None
        if (
            estimate_size_bytes(df) // LEAST_ROW_BYTES if max_rows is None else max_rows
        ) <= HOT_KEY_ROWS:
            return
        salt_counts = df.groupBy(key).agg(
            F.ceil(F.count("*") / HOT_KEY_ROWS).alias("_shares")
        )
        hot_keys, n_hot_keys = materialise_and_count(
            salt_counts.filter(F.col("_shares") > 1)
        )
        if n_hot_keys:
            self._hot_keys = with_join_hint(hot_keys, n_hot_keys)
            self._join_keys = [key, "_salt"]
            self._rows = self._salted(
                df, lambda n_salts: F.pmod(F.hash(spread_by), n_salts)
            )

    def join(
        self, lookup_df: DataFrame, how: str = "inner", n_rows: int | None = None
    ) -> DataFrame:
        """Join to a lookup table with one row per key. If it is narrow, ``n_rows`` may enable a shuffle hash join."""
        if self._hot_keys is not None:
            lookup_df = self._salted(
                lookup_df, lambda n_salts: F.explode(F.sequence(F.lit(0), n_salts - 1))
            )
        if n_rows is not None:
            lookup_df = lookup_df.hint(
                "shuffle_hash"
                if fits_broadcast(n_rows // get_shuffle_partitions(lookup_df))
                else "merge"
            )
        return self._rows.join(lookup_df, self._join_keys, how).drop("_salt")

    @contextmanager
    def kept_in_place(self) -> Iterator[Self]:
        """Yield a copy partitioned by the join keys and cached, so each ``join`` shuffles only its lookup table."""
        partitioned = copy(self)
        with cached(
            self._rows.repartition(get_shuffle_partitions(self._rows), *self._join_keys)
        ) as partitioned._rows:
            # Spark uses a cache's partitioning only after the cache is materialised.
            partitioned._rows.count()
            yield partitioned

    def _salted(self, df: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        with_salt_counts = df.join(self._hot_keys, self._key, "left")
        return with_salt_counts.select(
            *df.columns, salt_fn(F.coalesce("_shares", F.lit(1))).alias("_salt")
        )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    n_rows: int | None = None,
) -> DataFrame:
    """Join many-to-one, broadcasting a narrow ``lookup_df`` if ``n_rows`` is small enough and salting otherwise."""
    if n_rows is not None and fits_broadcast(n_rows):
        return df.join(F.broadcast(lookup_df), key, how)
    return SaltedRows(df, key, spread_by).join(lookup_df, how, n_rows)


def split_into_tiles(
    left: JoinSide, right: JoinSide, key: str
) -> tuple[DataFrame, DataFrame, int]:
    """Salt both sides of a many-to-many join on ``key`` with a ``tile`` column.

    A key that exceeds one task's capacity on either side is split into a grid. Left records are hashed to grid rows
    and right records to grid columns, and each is replicated along the other axis. Every left-right pair with the
    same key then shares exactly one tile. Returns the salted sides and the approximate tile count over all grids.
    """
    zero_load = F.lit(0.0)
    loads = left.rows.select(
        key, left.load.alias("left"), zero_load.alias("right")
    ).union(right.rows.select(key, zero_load, right.load))
    grids = loads.groupBy(key).agg(
        F.ceil(F.sum("left")).alias("_lines"), F.ceil(F.sum("right")).alias("_columns")
    )
    grids, n_tiles = materialise_and_count(
        grids.filter(F.greatest("_lines", "_columns") > 1),
        F.greatest(F.col("_lines") * F.col("_columns"), F.lit(1)),
    )
    if not n_tiles:
        return (
            left.rows.withColumn("tile", F.lit(0)),
            right.rows.withColumn("tile", F.lit(0)),
            0,
        )

    grids = with_join_hint(grids, n_tiles if fits_broadcast(n_tiles) else grids.count())
    grid_height = F.coalesce("_lines", F.lit(1))
    grid_width = F.coalesce("_columns", F.lit(1))
    grid_row = F.pmod(F.hash(left.id), grid_height)
    grid_col = F.pmod(F.hash(right.id), grid_width)

    def replicate_to_tiles(side: JoinSide, tile_ids: Column) -> DataFrame:
        joined = side.rows.join(grids, key, "left").filter(grid_height * grid_width > 0)
        return joined.select(*side.rows.columns, F.explode(tile_ids).alias("tile"))

    return (
        replicate_to_tiles(
            left, F.sequence(grid_row * grid_width, (grid_row + 1) * grid_width - 1)
        ),
        replicate_to_tiles(
            right, F.sequence(grid_col, grid_height * grid_width - 1, grid_width)
        ),
        n_tiles,
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str = "pid",
    right_id: str = "pid",
) -> DataFrame:
    """Run a many-to-many inner join, splitting each key into tiles of about ``TILE_ROWS`` rows per side.

    The sides are aliased ``a`` and ``b``. AQE cannot handle this skew: it splits partitions by size in bytes, and
    a key can be small in bytes yet still produce a huge number of matches.
    """
    load = F.lit(1 / TILE_ROWS)
    left, right, n_tiles = split_into_tiles(
        JoinSide(left, load, left_id), JoinSide(right, load, right_id), key
    )
    if n_tiles:
        n_partitions = max(
            get_shuffle_partitions(left), min(n_tiles // TILES_PER_TASK, MAX_TASKS)
        )
        left = left.repartition(n_partitions, key, "tile")
        right = right.repartition(n_partitions, key, "tile")
    return left.alias("a").hint("merge").join(right.alias("b"), [key, "tile"])
