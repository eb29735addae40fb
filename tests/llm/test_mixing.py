"""Test source mixing: target allocation, permutations and the mixed output."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparisons import rows
from tests.llm.answers import read_column_by_id
from tests.llm.corpora import document, documents, words
from tracklace.llm import queries
from tracklace.llm.mixing import Recipe, mix_sources, permute, allocate_by_weight

SOURCES = ["a", "a", "b", None, "c"]

# Each word encodes its document id and position.
CORPUS = [
    document(
        n,
        "\n" + " ".join(f"{n}:{position}" for position in range(n % 23 * 3)),
        source=SOURCES[n % 5],
    )
    for n in range(150)
]
MIX_CONFIG = Recipe(
    {"a": 1, "b": 5, None: 1}, volume=1.0, block_words=7, shard_blocks=4
)


def test_report_meets_per_source_targets(spark, corpus_dir):
    sizes = {
        doc_id: len(words(text))
        for doc_id, text in read_column_by_id(corpus_dir).items()
    }
    sources = read_column_by_id(corpus_dir, "source")
    totals = Counter()
    sampled_counts = Counter()
    for doc_id, size in sizes.items():
        totals[sources[doc_id]] += size
    weights = {
        name: [3, 1, 2][n % 3]
        for n, name in enumerate(sorted(totals, key=lambda name: (name is None, name)))
    }
    low, high = 0, 2 * totals.total()
    for _ in range(80):
        scale = (low + high) / 2
        targets = {
            name: min(scale * weights[name], 2 * totals[name]) for name in totals
        }
        low, high = (
            (scale, high)
            if sum(targets.values()) < 1.5 * totals.total()
            else (low, scale)
        )

    actual = queries.source_mix(spark, corpus_dir).collect()
    assert sorted((row.doc_id, row["size"]) for row in actual) == sorted(sizes.items())
    for row in actual:
        assert (row.source_size, row.target) == (
            totals[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row["size"]
        sampled_counts[sources[row.doc_id]] += row.taken
    assert dict(sampled_counts) == pytest.approx(targets, abs=0.51)


def test_allocation_redistributes_excess_from_capped_sources():
    assert allocate_by_weight(
        60, np.array([3.0, 2, 1, 0]), np.array([10, 25, 99, 99])
    ).tolist() == [10, 25, 25, 0]
    assert allocate_by_weight(60, np.array([1.0, 1]), np.array([10, 0])).tolist() == [
        10,
        0,
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 5, 64, 65, 1000])
def test_each_key_produces_valid_permutation(size):
    indices = np.arange(size + 1)
    sizes = np.full(size + 1, size)
    perm_a, perm_b = (
        permute(indices, sizes, np.full(size + 1, key, np.uint64)) for key in (0, 1)
    )
    assert (
        sorted(perm_a) == sorted(perm_b) == list(range(size + 1)) and perm_a[-1] == size
    )
    assert size < 64 or np.mean(perm_a == perm_b) < 0.15


def test_slots_are_contiguous_and_sources_are_spread_across_shards(spark):
    spans = mix_sources(documents(spark, CORPUS), MIX_CONFIG).spans
    slot_lengths, shards = Counter(), {}
    for shard, slot, offset, length, source in rows(
        spans, "shard", "slot", "offset", "length", "source"
    ):
        assert offset == slot_lengths[shard, slot]
        slot_lengths[shard, slot] += length
        shards.setdefault(shard, {})[slot] = source
    assert (
        max(slot_lengths.values()) == 7
        and sum(length < 7 for length in slot_lengths.values()) <= 6
    )
    assert all(
        list(slots) == list(range(len(slots))) and 3 <= len(slots) <= 5
        for slots in shards.values()
    )
    source_b_fractions = [
        list(slots.values()).count("b") / len(slots) for slots in shards.values()
    ]
    assert len(shards) > 128 and len(set(source_b_fractions)) > 3
    assert np.mean(source_b_fractions[:80]) == pytest.approx(
        np.mean(source_b_fractions[80:]), abs=0.08
    )


def test_texts_contain_exactly_the_sampled_words(spark):
    docs = documents(spark, [*CORPUS, CORPUS[7]]).withColumn("parts", F.lit("extra"))
    mixture = mix_sources(docs, MIX_CONFIG)
    spans = rows(mixture.spans, "doc_id", "start", "length")
    expected = Counter(
        f"{doc_id}:{start + n}"
        for doc_id, start, length in spans
        for n in range(length)
    )
    mixed_df = mixture.texts(docs)
    actual = mixed_df.collect()
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(word for row in actual for word in words(row.text)) == expected
    assert all(row.n_chars == len(row.text) and row.source != "c" for row in actual)
    assert [row.text for row in actual if row.doc_id == 7] == [CORPUS[7]["text"]] * 4


def test_blocks_contain_span_words_in_order(spark):
    docs = documents(spark, [*CORPUS, CORPUS[7], document(None, None)]).withColumn(
        "slot", F.lit("extra")
    )
    mixture = mix_sources(docs, MIX_CONFIG)
    expected = {}
    for *block_key, _, doc_id, start, length in rows(
        mixture.spans, "shard", "slot", "offset", "doc_id", "start", "length"
    ):
        expected.setdefault(tuple(block_key), []).append(
            (doc_id, [f"{doc_id}:{start + n}" for n in range(length)])
        )
    for block in mixture.blocks(docs).collect():
        assert list(zip(block.doc_ids, map(words, block.texts))) == expected.pop(
            (block.shard, block.slot)
        )
        assert (
            block.n_words == len(words(" ".join(block.texts))) <= MIX_CONFIG.block_words
        )
        assert {SOURCES[doc_id % 5] for doc_id in block.doc_ids} == {block.source}
    assert not expected


def test_mix_depends_on_seed_but_not_on_partitioning(spark):
    def sample_spans(docs, seed):
        config = Recipe(MIX_CONFIG.weights, block_words=7, shard_blocks=4, seed=seed)
        return rows(
            mix_sources(docs, config).spans,
            "shard",
            "slot",
            "doc_id",
            "start",
            "length",
        )

    docs = documents(spark, CORPUS)
    assert (
        sample_spans(docs.repartition(5), 0)
        == sample_spans(docs, 0)
        != sample_spans(docs, 1)
    )
