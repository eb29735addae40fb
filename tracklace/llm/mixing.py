"""Mix the sources of a corpus according to target weights, sampling in blocks of words.

Each source's documents are concatenated and split into fixed-length *blocks*. The mixture consists of *shards* of
*slots*, each holding one block. Every shard samples its slot count per source from a multinomial distribution.
Successive draws from a source follow a pseudorandom permutation of its blocks, with a new permutation per *epoch*,
so blocks are sampled without replacement within an epoch. Slots are then joined to blocks on the block index.

Only sizes and indices are shuffled until the texts are requested, and no step gathers a whole source in one partition.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklace.arrays import positions_within_groups
from tracklace.functions.hashing import seeded_hash
from tracklace.llm.arrays import mix64
from tracklace.llm.selection import row_key
from tracklace.llm.texts import WHITESPACE_PATTERN, WORD_PATTERN, text_or_empty
from tracklace.operators.joins import BROADCAST_ROWS, lookup_join
from tracklace.operators.partitioning import MAX_TASKS
from tracklace.operators.ranking import rank_rows
from tracklace.scratch import materialise

SHARDS_PER_SERIES = 64
FEISTEL_ROUNDS = 6

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]


@dataclass(frozen=True)
class Recipe:
    """Configuration for sampling a mixture.

    Attributes:
        weights: A mapping from source to weight, where unlisted sources are excluded. Alternatively, a function that
            takes all sources, sorted by code point with null last, and returns their weights.
        volume: Mixture size as a multiple of the corpus size.
        max_epochs: Maximum number of passes over a source.
        block_words: Number of words per block.
        shard_blocks: Approximate number of slots per shard.
        seed: Random seed, which makes reruns and task retries deterministic.
    """

    weights: Weights
    volume: float = 1.0
    max_epochs: int = 2
    block_words: int = 2_048
    shard_blocks: int = 1_024
    seed: int = 0


@dataclass(frozen=True)
class Mixture:
    """A sampled mixture, represented as word spans in the input documents.

    Attributes:
        documents: One row per input row: a unique ``doc_no``, ``doc_id``, ``row_key``, ``source``, ``size`` in
            words, ``source_size`` and the source's ``target``.
        spans: One row per document span in a slot: ``shard``, ``slot``, the ``offset`` within the slot, ``epoch``,
            the document's columns from ``doc_no`` to ``size``, and the span's ``start`` and ``length`` in words.
    """

    documents: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words sampled from each, including repeats."""
        word_counts = self.spans.groupBy("doc_no").agg(F.sum("length").alias("taken"))
        return self.documents.join(word_counts, "doc_no", "left").fillna(0, "taken")

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return the mixture as rows of the original ``docs``, one per sampled document and epoch.

        For a partially sampled document, ``text`` holds only the sampled words and ``n_chars``, if present, is updated
        to match. Other columns are unchanged, so documents sampled more than once have duplicate ids.
        """
        parts = F.when(
            F.sum("length") < F.max("size"),
            F.sort_array(F.collect_list(F.struct("start", "length"))),
        )
        with_words = self._with_words(docs, parts)
        is_partial = F.col("parts").isNotNull()
        partial_doc = F.col("document").withField("text", F.col("excerpt"))
        if "n_chars" in docs.columns:
            partial_doc = partial_doc.withField(
                "n_chars", F.length("excerpt").cast(docs.schema["n_chars"].dataType)
            )
        excerpts = with_words.withColumn(
            "excerpt", F.concat_ws("", F.transform("parts", _slice_text))
        )
        return excerpts.select(
            F.inline(
                F.array(F.when(is_partial, partial_doc).otherwise(F.col("document")))
            )
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return the block sampled for each ``shard`` and ``slot``, with its ``source``, ``epoch`` and ``n_words``.

        ``texts`` holds the excerpt from each of the ``doc_ids`` in order, preserving the whitespace after each word.
        """
        with_words = self._with_words(
            docs, F.collect_list(F.struct("shard", "slot", "offset", "start", "length"))
        )
        parts_with_text = F.transform(
            "parts", lambda part: part.withField("text", _slice_text(part))
        )
        spans = with_words.select(
            "origin.source", "epoch", "document.doc_id", F.inline(parts_with_text)
        )
        sorted_spans = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "text"))
        )
        return spans.groupBy("shard", "slot", "source", "epoch").agg(
            F.sum("length").alias("n_words"),
            sorted_spans["doc_id"].alias("doc_ids"),
            sorted_spans["text"].alias("texts"),
        )

    def _with_words(self, docs: DataFrame, parts: Column) -> DataFrame:
        """Aggregate spans into ``parts`` per ``document`` and ``epoch``, adding ``words`` if ``parts`` is not null."""
        grouped_spans = self.spans.groupBy(
            "doc_no", "epoch", F.struct("row_key", "source").alias("origin")
        )
        join_key = F.struct(
            row_key(), F.col("source").cast("string").alias("source")
        ).alias("origin")
        unique_docs = (
            docs.select(join_key, F.struct("*").alias("document"))
            .dropDuplicates(["origin"])
            .hint("merge")
        )
        sampled = lookup_join(
            materialise(grouped_spans.agg(parts.alias("parts"))),
            unique_docs,
            "origin",
            spread_by="doc_no",
        )
        words = F.when(
            F.col("parts").isNotNull(),
            F.regexp_extract_all(
                "document.text", F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
            ),
        )
        # The explode stops the optimiser from inlining ``words``, which would rerun the regex for every part.
        return sampled.withColumn("words", F.explode(F.array(words)))


def mix_sources(docs: DataFrame, config: Recipe) -> Mixture:
    """Sample a mixture in which each source meets its target word count, rounded to the nearest word.

    Null is treated as a regular source. Null and empty texts have size 0 and are never sampled. Every row is a
    separate document, even with a null or duplicate id. Empty input returns no rows. The result depends on the rows
    and the seed, not on row order or partitioning. Weights are driver-side configuration, so an error is raised if
    there are too many sources to broadcast.

    Args:
        docs: DataFrame with ``doc_id``, ``text`` and ``source``.
    """
    spark = docs.sparkSession
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = materialise(
        docs.select(
            "doc_id",
            row_key(),
            F.col("source").cast("string"),
            word_count.alias("size"),
        )
    )
    sources = _plan_sources(doc_sizes, config)

    sort_keys = [
        F.asc_nulls_last("source"),
        seeded_hash(config.seed, "row_key"),
        "row_key",
    ]
    ranked_docs = rank_rows(doc_sizes, sort_keys, "doc_no", weight="size").rows
    source_plan = F.broadcast(spark.createDataFrame(sources))
    doc_positions = materialise(
        ranked_docs.join(source_plan, F.col("source").eqNullSafe(F.col("source_name")))
    )

    slots = _sample_slots(
        spark, sources["source_size"].to_numpy(), sources["target"].to_numpy(), config
    )
    # Force a sort-merge join: Spark would estimate the size of the slots from their input range and broadcast them.
    joined = slots.hint("merge").join(
        _split_into_blocks(doc_positions, config.block_words), ["source_no", "block"]
    )
    length = F.least("length", F.col("room") - F.col("offset")).alias("length")
    doc_cols = ["doc_no", "doc_id", "row_key", "source", "size"]
    spans = joined.select(
        "shard", "slot", "offset", "epoch", *doc_cols, "start", length
    ).filter(F.col("length") > 0)
    return Mixture(doc_positions.select(*doc_cols, "source_size", "target"), spans)


def allocate_by_weight(
    total: float, weights: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess until no limit is exceeded."""
    shares = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        shares[is_active] = (
            (total - shares[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        exceeds_limit = shares > limits
        if not exceeds_limit.any():
            break
        shares[exceeds_limit], is_active = (
            limits[exceeds_limit],
            is_active & ~exceeds_limit,
        )
    return shares


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)``. Out-of-range indices are unchanged.

    Uses a Feistel network over the next even power of two, reapplied until the result is in range (cycle walking),
    so the permutation is never stored.
    """
    values = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_widths = np.ceil(np.log2(np.maximum(sizes, 2)) / 2).astype(np.uint64)
    active_idx = np.flatnonzero(values < sizes)
    while len(active_idx):
        half_width = half_widths[active_idx]
        key = keys[active_idx]
        mask = (np.uint64(1) << half_width) - np.uint64(1)
        left = values[active_idx] >> half_width
        right = values[active_idx] & mask
        for _ in range(FEISTEL_ROUNDS):
            key = mix64(~key)
            left, right = right, left ^ (mix64(right ^ key) & mask)
        values[active_idx] = left << half_width | right
        active_idx = active_idx[values[active_idx] >= sizes[active_idx]]
    return values.astype(np.int64)


def _slice_text(part: Column) -> Column:
    return F.concat_ws("", F.slice("words", part["start"] + 1, part["length"]))


def _plan_sources(doc_sizes: DataFrame, config: Recipe) -> pa.Table:
    """Compute each source's index, name, size, target and starting word offset in the concatenated corpus."""
    totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("size"))
        .limit(BROADCAST_ROWS + 1)
        .toArrow()
    )
    if len(totals) > BROADCAST_ROWS:
        raise ValueError(f"a mix can have {BROADCAST_ROWS} sources at most")
    totals = totals.sort_by("source")
    names = totals["source"].to_pylist()
    sizes = totals["size"].to_numpy()
    weights = (
        config.weights(names)
        if callable(config.weights)
        else [config.weights.get(name, 0) for name in names]
    )
    return pa.table(
        {
            "source_no": np.arange(len(names)),
            "source_name": pa.array(names, pa.string()),
            "source_size": sizes,
            "source_start": np.cumsum(sizes) - sizes,
            "target": allocate_by_weight(
                config.volume * sizes.sum(),
                np.array(weights, float),
                config.max_epochs * sizes,
            ),
        }
    )


def _split_into_blocks(doc_positions: DataFrame, block_words: int) -> DataFrame:
    """Return one row per ``block`` a document overlaps, with the span's ``offset``, ``start`` and ``length``."""
    doc_end = F.col("running_weight") - F.col("source_start")
    doc_start = doc_end - F.col("size")
    blocks = F.sequence(
        F.floor(doc_start / block_words), F.floor((doc_end - 1) / block_words)
    )
    block_start = F.col("block") * block_words
    start = F.greatest(doc_start, block_start)
    end = F.least(doc_end, block_start + block_words)
    spans = doc_positions.filter(F.col("size") > 0).withColumn(
        "block", F.explode(blocks)
    )
    return spans.withColumns(
        {
            "offset": start - block_start,
            "start": start - doc_start,
            "length": end - start,
        }
    )


def _sample_slots(
    spark: SparkSession, sizes: np.ndarray, targets: np.ndarray, config: Recipe
) -> DataFrame:
    """Assign each ``shard`` and ``slot`` a ``source_no``, ``epoch``, ``block`` and word capacity (``room``).

    Each source's draws are split evenly across *series* of consecutive shards, so the series can be sampled in
    parallel. A source's partial block comes last in each epoch. Its final slot is truncated to meet its target.
    """
    block_words = config.block_words
    seed = config.seed
    target_words = np.rint(targets).astype(np.int64)
    n_blocks = -(-sizes // block_words)
    full_epochs, remainder = np.divmod(target_words, np.maximum(sizes, 1))
    n_draws = full_epochs * n_blocks - (-remainder // block_words)
    n_shards = max(1, -(-int(n_draws.sum()) // config.shard_blocks))
    n_series = -(-n_shards // SHARDS_PER_SERIES)

    def count_draws_before(shard: int) -> np.ndarray:
        return (n_draws * shard + np.arange(len(sizes)) % n_shards) // n_shards

    def build_shard(
        shard: int,
        draw_offsets: np.ndarray,
        counts: np.ndarray,
        rng: np.random.Generator,
    ) -> pa.RecordBatch:
        source = np.repeat(np.arange(len(counts)), counts)
        epoch, draw_idx = np.divmod(
            draw_offsets[source] + positions_within_groups(counts), n_blocks[source]
        )
        keys = mix64(
            mix64(source.astype(np.uint64)) + epoch.astype(np.uint64)
        ) + np.uint64(seed)
        return pa.record_batch(
            {
                "shard": np.full(len(source), shard),
                "slot": rng.permutation(len(source)),
                "source_no": source,
                "epoch": epoch,
                "block": permute(draw_idx, sizes[source] // block_words, keys),
                "room": np.minimum(
                    target_words[source]
                    - epoch * sizes[source]
                    - draw_idx * block_words,
                    block_words,
                ),
            }
        )

    def sample_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start in (shard for batch in batches for shard in batch["id"].to_pylist()):
            stop = min(start + SHARDS_PER_SERIES, n_shards)
            rng = np.random.default_rng([seed, start])
            draw_offsets = count_draws_before(start)
            for shard in range(start, stop):
                quotas = count_draws_before(stop) - draw_offsets
                counts = _multinomial_counts(
                    quotas.sum() // (stop - shard), quotas, rng
                )
                yield build_shard(shard, draw_offsets, counts, rng)
                draw_offsets = draw_offsets + counts

    series = spark.range(0, n_shards, SHARDS_PER_SERIES, min(n_series, MAX_TASKS))
    return series.mapInArrow(
        sample_series,
        "shard long, slot long, source_no long, epoch long, block long, room long",
    )


def _multinomial_counts(
    n_slots: int, quotas: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample slot counts per source in proportion to ``quotas``, resampling any draws that exceed a quota."""
    counts = np.zeros_like(quotas)
    while n_unassigned := n_slots - counts.sum():
        remaining = quotas - counts
        counts += np.minimum(
            rng.multinomial(n_unassigned, remaining / remaining.sum()), remaining
        )
    return counts
