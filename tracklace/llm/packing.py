"""Bin-pack document pieces into as few training sequences as possible, without splitting them further.

Pieces are sorted by length and assigned round-robin to *shards* of bounded size, so each shard has a similar length
distribution and packs about as tightly as the full dataset would. Each shard is packed by an island-model genetic
algorithm, with islands running in separate tasks. Between epochs, a shuffle migrates each island's best packing to the
next island. The search uses only piece lengths.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tracklace.llm.island import Island
from tracklace.operators.partitioning import get_shuffle_partitions
from tracklace.operators.ranking import rank_rows
from tracklace.scratch import materialise

ISLAND_STATE_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "island": pa.int32(),
        "lengths": pa.list_(pa.int32()),
        "packings": pa.list_(pa.list_(pa.int32())),
        "cost": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Search budget for the genetic algorithm. The result is never worse than best-fit decreasing on each shard.

    Attributes:
        shard_size: Maximum number of pieces per shard.
        n_islands: Number of populations per shard.
        population: Number of packings each island retains.
        n_epochs: Number of evolution rounds. Each island's best packing migrates between rounds.
        n_children: Number of offspring per island per epoch.
        seed: Random seed, which makes reruns and task retries deterministic.
    """

    shard_size: int = 4_096
    n_islands: int = 3
    population: int = 6
    n_epochs: int = 3
    n_children: int = 40
    seed: int = 0


def pack(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``. Pieces in a sequence are contiguous from offset 0.

    Existing columns with those names are replaced and all others pass through. Duplicate rows are packed separately.
    Ties in length are broken by ``doc_id`` and ``piece``. Empty input returns no rows.

    Args:
        pieces: Rows as returned by ``tokens.tokenise``. A ``length`` outside 1 to ``capacity`` raises an error.
        capacity: Maximum number of tokens per sequence.
    """
    length_error = F.raise_error(f"a piece's length must be from 1 to {capacity}")
    length = (
        F.when(F.col("length").between(1, capacity), F.col("length"))
        .otherwise(length_error)
        .cast("int")
    )
    columns = [
        F.monotonically_increasing_id().alias("row_no"),
        length.alias("length"),
        F.struct("*").alias("row"),
    ]
    indexed_pieces = materialise(pieces.drop("sequence_id", "offset").select(columns))

    lengths = indexed_pieces.select("length", "row.doc_id", "row.piece", "row_no")
    ranking = rank_rows(lengths, lengths.columns, "rank")
    short_pieces = ranking.rows.where(F.col("length") < capacity)
    n_shards = max(1, -(-short_pieces.count() // config.shard_size))
    offsets = _compute_bin_offsets(
        _find_best_packings(
            _shard_round_robin(short_pieces, n_shards), n_shards, capacity, config
        ),
        n_shards,
    )

    # Full-length pieces are not in any shard; each forms its own sequence.
    assignments = ranking.rows.join(offsets, "rank", "left").select(
        "row_no",
        F.coalesce("first_rank", "rank").alias("sequence_id"),
        F.coalesce("offset", F.lit(0)).alias("offset"),
    )
    return indexed_pieces.join(assignments, "row_no").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Group packed pieces by ``sequence_id`` into ordered ``doc_ids`` and ``offsets`` and concatenated ``ids``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )


def _shard_round_robin(ranked: DataFrame, n_shards: int) -> DataFrame:
    """Assign pieces to shards round-robin. A piece's rank is recoverable from its index in the sorted ``lengths``."""
    shards = ranked.groupBy(((F.col("rank") - 1) % n_shards).alias("shard"))
    return shards.agg(F.sort_array(F.collect_list("length")).alias("lengths"))


def _find_best_packings(
    shards: DataFrame, n_shards: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return the best packing across islands for each ``shard``, as ``items`` with a ``length`` and ``bin``."""

    def route_packings(destination: Column, packings: Column) -> Column:
        return F.struct(
            destination.alias("island"),
            F.col("island").alias("origin"),
            packings.alias("packings"),
        )

    local_population = route_packings(F.col("island"), F.col("packings"))
    elite = route_packings(
        (F.col("island") + 1) % config.n_islands, F.slice("packings", 1, 1)
    )
    n_partitions = min(get_shuffle_partitions(shards), n_shards * config.n_islands)

    islands = shards.withColumn(
        "island", F.explode(F.lit(list(range(config.n_islands))))
    )
    islands = islands.withColumn("packings", F.array().cast("array<array<int>>"))
    for epoch in range(config.n_epochs):
        candidates = islands.select(
            "shard", "lengths", F.inline(F.array(local_population, elite))
        )
        islands = _evolve_islands(
            candidates.repartition(n_partitions, "shard", "island"),
            epoch,
            capacity,
            config,
        )

    items = F.arrays_zip(
        F.col("lengths").alias("length"), F.col("packings")[0].alias("bin")
    )
    return islands.groupBy("shard").agg(
        F.min_by(items, F.struct("cost", "island")).alias("items")
    )


def _evolve_islands(
    candidates: DataFrame, epoch: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Run one epoch on every island, starting from its own population and any incoming migrants."""

    def evolve_island(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        island_id = group["island"][0].as_py()
        island = Island(
            group["lengths"][0].values.to_numpy(),
            capacity,
            [config.seed, shard, island_id, epoch],
        )
        incoming = [
            packing.values.to_numpy()
            for population in group.sort_by("origin")["packings"]
            for packing in population
        ]
        parents = incoming or island.founders(config.population)
        packings = island.evolve(parents, config.population, config.n_children)
        state = [shard, island_id, island.lengths, packings, island.cost(packings[0])]
        return pa.table([[value] for value in state], ISLAND_STATE_SCHEMA.names).cast(
            ISLAND_STATE_SCHEMA
        )

    return candidates.groupBy("shard", "island").applyInArrow(
        evolve_island, from_arrow_schema(ISLAND_STATE_SCHEMA)
    )


def _compute_bin_offsets(packings: DataFrame, n_shards: int) -> DataFrame:
    """Return each piece's ``rank``, the ``first_rank`` in its bin and its starting ``offset`` within the bin."""
    items = packings.select("shard", F.posexplode("items").alias("place", "item"))
    rank = F.col("place").cast("long") * n_shards + F.col("shard") + 1
    bin_window = Window.partitionBy("shard", "bin").orderBy("rank")
    return items.select("shard", "item.*", rank.alias("rank")).select(
        "rank",
        F.min("rank").over(bin_window).alias("first_rank"),
        (F.sum("length").over(bin_window) - F.col("length")).alias("offset"),
    )
