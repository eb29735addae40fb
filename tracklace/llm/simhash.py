"""SimHash near-duplicate detection: link documents whose 64-bit fingerprints are within a small Hamming distance.

Fingerprints are deduplicated, then bucketed so that every close pair shares a bucket (Manku, Jain and Das Sarma,
2007). Each bucket is compared using bit planes. Tasks return the edges of a spanning forest rather than all pairs.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tracklace.arrays import positions_within_groups, slice_by_size
from tracklace.llm.arrays import get_bytes_and_offsets
from tracklace.llm.bit_planes import BITS, cluster_by_hamming_distance
from tracklace.llm.selection import filter_documents, row_key
from tracklace.llm.texts import map_texts, split_words
from tracklace.operators.clusters import connected_components
from tracklace.operators.joins import (
    JoinSide,
    lookup_join,
    with_join_hint,
    split_into_tiles,
)
from tracklace.operators.partitioning import get_shuffle_partitions
from tracklace.scratch import materialise, materialise_and_count

HASH_SEED = 42

# Target bucket size for unrelated fingerprints. Buckets larger than the tile size are split into tiles.
BUCKET_SIZE = 512
TILE_SIZE = 4_096
FINGERPRINTS_PER_BATCH = 2**16


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Texts with no words, including nulls, get fingerprint 0 and are linked as usual. Duplicate input rows produce
    identical output rows. A component's id is null only if all its document ids are. Empty input returns no rows.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        shingle_words: Number of words per shingle; see ``fingerprint_texts``.
        radius: Maximum Hamming distance between linked fingerprints.
        tile_size: Approximate number of fingerprints per bucket compared at a time. Does not affect results.

    Returns:
        One row per input row, with ``doc_id``, ``fingerprint`` (a signed long), ``component_id`` (the smallest id in
        the component), ``kept`` (whether the document is the component's representative) and ``row_key``.
    """
    fingerprinted = materialise(fingerprint_texts(docs, shingle_words))
    sort_key = F.struct(F.col("doc_id").isNull(), "row_key")
    distinct, n_distinct = materialise_and_count(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = cluster_fingerprints(
        distinct.select("fingerprint"), n_distinct, radius, tile_size
    )
    component = F.coalesce("component", "fingerprint")
    labelled = materialise(
        distinct.join(components, "fingerprint", "left").withColumn(
            "component", component
        )
    )
    representatives = labelled.groupBy("component").agg(
        F.min("first")["row_key"].alias("leader")
    )
    assignments = lookup_join(
        labelled, materialise(representatives), "component", spread_by="fingerprint"
    )
    return lookup_join(
        fingerprinted,
        assignments.select("fingerprint", "leader"),
        "fingerprint",
        spread_by="row_key",
    ).select(
        "doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("row_key") == F.col("leader")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep one row of ``docs``, with all columns, per component found by ``find_near_duplicates``."""
    return filter_documents(
        docs, find_near_duplicates(docs, shingle_words, radius), once=True
    )


def fingerprint_texts(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return the ``doc_id``, ``row_key`` and SimHash ``fingerprint`` of each row.

    A bit is set if it is set in over half of the text's XXH64 shingle hashes, including duplicates. A shingle is
    ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces; a shorter text is a single shingle.
    """

    def compute_fingerprints(texts: pa.Array) -> dict[str, np.ndarray]:
        hashes, n_shingles = _shingle_hashes(texts, shingle_words)
        non_empty = np.flatnonzero(n_shingles)
        starts = (np.cumsum(n_shingles) - n_shingles)[non_empty]
        half = n_shingles[non_empty] // 2
        fingerprints = np.zeros(len(texts), dtype=np.int64)
        for bit in range(BITS):
            fingerprints[non_empty] |= (
                np.add.reduceat(hashes >> bit & 1, starts) > half
            ).astype(np.int64) << bit
        return {"fingerprint": fingerprints}

    return map_texts(
        docs, ["doc_id", row_key()], compute_fingerprints, "fingerprint long"
    )


def cluster_fingerprints(
    fingerprints: DataFrame, n_fingerprints: int, radius: int, tile_size: int
) -> DataFrame:
    """Assign a connected ``component`` to each distinct ``fingerprint`` that has a neighbour within ``radius``.

    An oversized bucket indicates a near-duplicate cluster. Comparing within slices first connects most of the cluster
    in linear time. Only fingerprints outside the bucket's largest component are then compared with the whole bucket.
    """
    masks = F.lit(bucket_masks(n_fingerprints, radius))
    buckets = F.transform(
        masks, lambda mask: F.xxhash64(mask, mask.bitwiseAND(F.col("fingerprint")))
    )
    entries = fingerprints.select("fingerprint", F.explode(buckets).alias("bucket"))
    slice_counts = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_size).alias("n_slices")
    )
    oversized_buckets, n_oversized = materialise_and_count(
        slice_counts.filter(F.col("n_slices") > 1)
    )

    entries = entries.join(
        with_join_hint(oversized_buckets, n_oversized), "bucket", "left"
    )
    slice_id = F.pmod(F.hash("bucket", "fingerprint"), F.coalesce("n_slices", F.lit(1)))
    edges = _find_spanning_edges(
        entries.withColumns({"tile": slice_id, "asks": F.lit(True)}), radius
    )
    if n_oversized:
        components = materialise(connected_components(edges))
        tiles = _build_outlier_tiles(
            entries.filter(F.col("n_slices").isNotNull()),
            n_oversized,
            components,
            tile_size,
        )
        edges = _find_spanning_edges(tiles, radius).union(components)
    return connected_components(edges).toDF("fingerprint", "component")


def bucket_masks(n_fingerprints: int, radius: int) -> np.ndarray:
    """Return bit masks such that any two fingerprints within ``radius`` are equal under at least one mask.

    Bits are assigned round-robin to blocks, so ``radius`` differing bits affect at most ``radius`` blocks. More blocks
    give more and wider masks, and so smaller buckets. Uses the fewest blocks that keep buckets near ``BUCKET_SIZE``.
    """
    if not 0 <= radius < BITS // 4:
        raise ValueError(f"radius must be from 0 to {BITS // 4 - 1}, not {radius}")
    n_blocks = radius + 1
    while n_fingerprints > BUCKET_SIZE * 2 ** (BITS * (n_blocks - radius) / n_blocks):
        n_blocks += 1
    blocks = [
        sum(2**bit for bit in range(first_bit, BITS, n_blocks))
        for first_bit in range(n_blocks)
    ]
    return np.array(
        [sum(subset) for subset in combinations(blocks, n_blocks - radius)],
        dtype=np.uint64,
    ).view(np.int64)


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of signed shingle hashes for all ``texts``, and the shingle count per text."""
    words, n_words = split_words(pc.ascii_lower(texts))
    word_bytes, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    first_words = np.repeat(
        np.cumsum(n_words) - n_words, n_shingles
    ) + positions_within_groups(n_shingles)
    starts = offsets[first_words]
    ends = offsets[first_words + np.repeat(widths, n_shingles)] - 1
    data = word_bytes.tobytes()
    hashes = (
        xxh64_intdigest(data[start:end], HASH_SEED)
        for start, end in zip(starts.data, ends.data)
    )
    return np.fromiter(hashes, np.uint64, len(starts)).view(np.int64), n_shingles


def _build_outlier_tiles(
    entries: DataFrame, n_buckets: int, components: DataFrame, tile_size: int
) -> DataFrame:
    """Build tiles in which entries outside their bucket's largest component probe (``asks``) the whole bucket."""
    labelled = entries.join(
        components.toDF("fingerprint", "family"), "fingerprint", "left"
    )
    members = materialise(
        labelled.select(
            "bucket", "fingerprint", F.coalesce("family", "fingerprint").alias("family")
        )
    )
    component_sizes = members.groupBy("bucket", "family").count()
    largest = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "family"))["family"].alias("family")
    )
    outliers = members.join(
        with_join_hint(largest, n_buckets), ["bucket", "family"], "left_anti"
    )
    sides = [
        JoinSide(df.drop("family"), F.lit(1 / tile_size), "fingerprint")
        for df in (outliers, members)
    ]
    probes, candidates, _ = split_into_tiles(*sides, "bucket")
    return probes.withColumn("asks", F.lit(True)).unionByName(
        candidates.withColumn("asks", F.lit(False))
    )


def _find_spanning_edges(entries: DataFrame, radius: int) -> DataFrame:
    """Return edges ``(a, b)`` connecting each probe (``asks``) to all its neighbours in its ``bucket`` and ``tile``."""

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_sizes = pc.list_value_length(batch["members"]).to_numpy()
            for chunk in slice_by_size(all_sizes, FINGERPRINTS_PER_BATCH):
                members = batch["members"][chunk].flatten().to_numpy()
                sizes = all_sizes[chunk]
                is_probe = positions_within_groups(sizes) < np.repeat(
                    batch["n_asking"][chunk].to_numpy(), sizes
                )
                roots = members[
                    cluster_by_hamming_distance(
                        members.view(np.uint64),
                        np.repeat(np.cumsum(sizes), sizes) * is_probe,
                        radius,
                    )
                ]
                yield pa.record_batch(
                    {"a": members[members != roots], "b": roots[members != roots]}
                )

    probes, candidates = (
        F.collect_list(F.when(F.col("asks") == is_probe, F.col("fingerprint")))
        for is_probe in (True, False)
    )
    partitioned = entries.repartition(get_shuffle_partitions(entries), "bucket", "tile")
    # Sort so that task retries return identical edges. Mixing parts of two spanning forests could break connectivity.
    tiles = partitioned.groupBy("bucket", "tile").agg(
        F.concat(F.sort_array(probes), F.sort_array(candidates)).alias("members"),
        F.count_if("asks").alias("n_asking"),
    )
    return (
        tiles.filter(F.size("members") > 1)
        .select("members", "n_asking")
        .mapInArrow(find_tile_edges, "a long, b long")
    )
