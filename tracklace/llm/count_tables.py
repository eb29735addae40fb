"""Aggregate partial counts into hash-partitioned count tables and join the totals back to their senders.

Each *sender* contributes counts for a set of distinct 64-bit hashes and may request their totals across all senders.
One Spark row per hash would be many times larger than the hash itself, so hashes with the same sender and partition
are shuffled as one *part*: a single row of packed columns.

With millions of partitions, each part would hold a single hash and packing would save nothing. In that case the
shuffle runs in *tiers* of increasingly fine partitions. Between tiers, the parts of many senders are pre-aggregated
into a *bundle*, which acts as one sender in the next tier and later propagates the totals back. This keeps parts
densely packed, and a hash shared by all senders reaches its partition only once per bundle.
"""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklace.arrays import run_lengths
from tracklace.llm import varints
from tracklace.scratch import materialise

# Maximum number of parts per sender.
MAX_FAN_OUT = 8_192

HALF_HASH = 32

PARTS = "sender long, asks boolean, partition long, lows array<int>, steps binary, counts binary"
ANSWERS = "sender long, partition long, totals binary"


def plan_tiers(n_partitions: int) -> list[int]:
    """Return the partition count of each tier, using the fewest tiers that reach at least ``n_partitions``."""
    n_tiers = next(n for n in count(1) if MAX_FAN_OUT**n >= n_partitions)
    fan_out = next(n for n in count(1) if n**n_tiers >= n_partitions)
    return [fan_out**tier for tier in range(1, n_tiers + 1)]


def partition_hash_counts(
    sender: int, asks: bool, hashes: np.ndarray, counts: np.ndarray, n_partitions: int
) -> pa.RecordBatch:
    """Partition a sender's counts into ``PARTS`` rows. ``hashes`` must be distinct, unsigned and sorted ascending.

    The low 32 bits of each hash are stored in ``lows``, and the high 32 bits are delta-encoded in ``steps``.
    """
    high_bits = (hashes >> np.uint64(HALF_HASH)).astype(np.int64)
    partitions = high_bits * n_partitions >> HALF_HASH
    offsets = np.append(0, np.cumsum(run_lengths(partitions)))
    starts = offsets[:-1]
    deltas = np.diff(high_bits, prepend=0)
    deltas[starts] = high_bits[starts]
    return pa.record_batch(
        {
            "sender": np.full(len(starts), sender),
            "asks": np.full(len(starts), asks),
            "partition": partitions[starts],
            "lows": pa.ListArray.from_arrays(offsets, hashes.astype(np.int32)),
            "steps": varints.encode(deltas, offsets),
            "counts": varints.encode(counts, offsets),
        }
    )


def join_totals(parts: DataFrame, tiers: Sequence[int]) -> DataFrame:
    """Return one ``ANSWERS`` row per part with ``asks`` set. ``parts`` must be partitioned for the first tier."""
    n_partitions, *remaining_tiers = tiers
    if not remaining_tiers:
        return _materialise_responses(
            parts.groupBy("partition").applyInArrow(_sum_and_join, ANSWERS)
        )

    def aggregate_bundle(rows: pa.Table) -> pa.Table:
        hashes, hash_indices = np.unique(_decode_hashes(rows), return_inverse=True)
        sender = rows["bundle"][0].as_py()
        asks = pc.any(rows["asks"]).as_py()
        return pa.table(
            partition_hash_counts(
                sender,
                asks,
                hashes,
                _sum_counts(rows, hash_indices),
                remaining_tiers[0],
            )
        )

    n_bundles = remaining_tiers[-1] // n_partitions
    bundle_id = F.col("partition") * n_bundles + F.pmod(
        F.xxhash64("sender"), F.lit(n_bundles)
    )
    bundled_parts = materialise(parts.withColumn("bundle", bundle_id))
    responses = join_totals(
        bundled_parts.groupBy("bundle").applyInArrow(aggregate_bundle, PARTS),
        remaining_tiers,
    )
    requests = bundled_parts.drop("counts").groupBy("bundle")
    return _materialise_responses(
        requests.cogroup(responses.groupBy("sender")).applyInArrow(
            _propagate_totals, ANSWERS
        )
    )


def decode_totals(answers: pa.Table) -> np.ndarray:
    """Decode the totals from all responses to one sender, in the order of that sender's hashes."""
    return varints.decode(answers.sort_by("partition")["totals"].combine_chunks())


def _sum_and_join(rows: pa.Table) -> pa.Table:
    """Sum the counts by hash within one partition and join the totals back to its parts."""
    hash_indices = pa.array(_decode_hashes(rows)).dictionary_encode().indices.to_numpy()
    return _build_responses(rows, _sum_counts(rows, hash_indices)[hash_indices])


def _propagate_totals(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """Join a bundle's totals back to its parts. ``answers`` is empty if no part requested totals."""
    hashes, hash_indices = np.unique(_decode_hashes(rows), return_inverse=True)
    totals = decode_totals(answers) if len(answers) else np.zeros(len(hashes), np.int64)
    return _build_responses(rows, totals[hash_indices])


def _decode_hashes(rows: pa.Table) -> np.ndarray:
    offsets = _compute_offsets(rows)
    prefix_sums = np.append(
        0, np.cumsum(varints.decode(rows["steps"].combine_chunks()))
    )
    high_bits = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    return (
        high_bits << HALF_HASH
        | pc.list_flatten(rows["lows"]).to_numpy().view(np.uint32)
    ).view(np.uint64)


def _compute_offsets(rows: pa.Table) -> np.ndarray:
    return np.append(0, np.cumsum(pc.list_value_length(rows["lows"]).to_numpy()))


def _sum_counts(rows: pa.Table, hash_indices: np.ndarray) -> np.ndarray:
    return np.bincount(
        hash_indices, varints.decode(rows["counts"].combine_chunks())
    ).astype(np.int64)


def _build_responses(rows: pa.Table, totals: np.ndarray) -> pa.Table:
    encoded_totals = varints.encode(totals, _compute_offsets(rows))
    return (
        rows.select(["sender", "partition"])
        .append_column("totals", encoded_totals)
        .filter(rows["asks"])
    )


def _materialise_responses(answers: DataFrame) -> DataFrame:
    """Materialise the responses to shared storage and clean up the much larger upstream shuffle files."""
    materialised = materialise(answers)
    answers.rdd.cleanShuffleDependencies(blocking=True)
    return materialised
