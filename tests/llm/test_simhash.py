"""Test SimHash fingerprints, bit-sliced comparisons and near-duplicate clusters against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.comparisons import rows
from tests.llm.answers import read_column_by_id
from tests.llm.corpora import document, documents, prose, words
from tracklace.llm import queries, simhash
from tracklace.llm.bit_planes import cluster_by_hamming_distance


def fingerprint(text: str | None) -> int:
    tokens = [word.encode().lower() for word in words(text)]
    shingle_starts = range(max(len(tokens) - 3, min(len(tokens), 1)))
    hashes = np.array(
        [
            xxh64_intdigest(b" ".join(tokens[start : start + 4]), 42)
            for start in shingle_starts
        ],
        np.uint64,
    )
    return sum(
        2**bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(2**bit)) > len(hashes)
    )


def brute_force_components(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    components = {key: {key} for key in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (
            components[a] is not components[b]
            and (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {key: min(component) for key, component in components.items()}


def flipped(value: int, n_bits: int, rng: random.Random) -> int:
    return value ^ sum(2**bit for bit in rng.sample(range(64), n_bits))


def make_clustered_fingerprints(seed: int, size: int, radius: int) -> list[int]:
    """Return distinct fingerprints: a dense cluster with outliers, a chain with steps near the radius, and noise."""
    rng = random.Random(seed)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(size):
        chain.append(flipped(chain[-1], radius + (rng.random() < 0.1), rng))
    cluster = [
        flipped(centre, rng.randint(0, radius + 2), rng) for _ in range(3 * size)
    ]
    return list(
        {*cluster, *chain, *[rng.getrandbits(64) for _ in range(size)], 0, 2**64 - 1}
    )


def test_report_matches_brute_force(spark, corpus_dir):
    fingerprints = {
        doc_id: fingerprint(text)
        for doc_id, text in read_column_by_id(corpus_dir).items()
    }
    components = brute_force_components(fingerprints, 4)
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in sorted(fingerprints.items())
    ]
    assert rows(queries.near_copies(spark, corpus_dir)) == expected


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_bit_plane_clustering_matches_brute_force(radius):
    values = make_clustered_fingerprints(radius, 60, radius)
    roots = cluster_by_hamming_distance(
        np.array(values, np.uint64), np.full(len(values), len(values)), radius
    )
    assert dict(enumerate(roots.tolist())) == brute_force_components(
        dict(enumerate(values)), radius
    )


def test_comparisons_respect_stop_indices():
    stop_indices = np.repeat([3, 70, 0, 130], [3, 67, 10, 50])
    assert (
        cluster_by_hamming_distance(np.zeros(130, np.uint64), stop_indices, 4).tolist()
        == [0] * 3 + [3] * 67 + [*range(70, 80)] + [80] * 50
    )


@pytest.mark.parametrize("n_fingerprints", [10, 10**8, 10**11])
def test_pairs_within_radius_share_a_bucket(n_fingerprints):
    masks = simhash.bucket_masks(n_fingerprints, 4).view(np.uint64).tolist()
    rng = random.Random(1)
    assert all(
        any(not mask & diff_bits for mask in masks)
        for diff_bits in [flipped(0, 4, rng) for _ in range(3000)]
    )
    assert (
        n_fingerprints / 2 ** min(mask.bit_count() for mask in masks)
        <= 4 * simhash.BUCKET_SIZE
    )


@pytest.mark.parametrize(("assumed_size", "tile_size"), [(1, 25), (10**8, 10**6)])
def test_clusters_are_independent_of_tile_size_and_bucket_masks(
    spark, assumed_size, tile_size
):
    values = make_clustered_fingerprints(5, 100, 4)
    signed_to_unsigned = dict(
        zip(np.array(values, np.uint64).view(np.int64).tolist(), values)
    )
    df = spark.createDataFrame(
        [(value,) for value in signed_to_unsigned], "fingerprint long"
    )
    labels = dict(rows(simhash.cluster_fingerprints(df, assumed_size, 4, tile_size)))
    min_by_label = {
        label: value for value, label in sorted(labels.items(), reverse=True)
    }
    assert {
        value: min_by_label.get(labels.get(value), value)
        for value in signed_to_unsigned
    } == brute_force_components(signed_to_unsigned, 4)


def test_deduplication_keeps_one_document_per_cluster(spark):
    text = prose(1, 3000)
    records = [
        (5, text),
        (2, text.upper() + " more"),
        (2, text.upper() + " more"),
        (None, text),
        (None, prose(2, 50)),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        documents(spark, [document(*row) for row in records])
    )
    assert rows(deduplicated_df, "doc_id", "text") == [records[4], records[1]]


def test_spanning_edges_are_sparse_and_independent_of_row_order(spark):
    values = (
        np.array(make_clustered_fingerprints(7, 100, 4), np.uint64)
        .view(np.int64)
        .tolist()
    )

    def find_edges(fingerprints):
        entries = [
            {"fingerprint": value, "bucket": 0, "tile": 0, "asks": True}
            for value in fingerprints
        ]
        return rows(simhash._find_spanning_edges(spark.createDataFrame(entries), 4))

    assert find_edges(values) == find_edges(values[::-1]) and len(
        find_edges(values)
    ) < len(values)
