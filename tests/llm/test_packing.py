"""Test token ids against the reference tokenizer, sequence round trips, and genetic search against best-fit packing."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.comparisons import rows
from tests.llm.answers import read_column_by_id
from tests.llm.corpora import documents, prose
from tracklace.llm import queries
from tracklace.llm.island import Island
from tracklace.llm.packing import EvolutionConfig, assemble_sequences, pack
from tracklace.llm.tokens import Encoder, tokenise


def tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_triplet_lengths(n_bins: int) -> np.ndarray:
    """Generate triplets of lengths that exactly fill bins of size 1,000, a hard case for best-fit decreasing."""
    rng = np.random.default_rng(1)
    first = rng.integers(380, 490, n_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return np.concatenate([first, second, 1000 - first - second])


def count_gapless_sequences(packed_df, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_report_packs_every_token_exactly_once(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    for doc_id, text in sorted(read_column_by_id(corpus_dir).items()):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, chunk in enumerate(np.split(ids, range(2048, len(ids), 2048))):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    2048 * chunk_index,
                    len(chunk),
                    zlib.crc32(chunk.tobytes()),
                )
            )
    packed_df = queries.packed_pieces(spark, corpus_dir).cache()
    assert (
        rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    )
    assert (
        count_gapless_sequences(packed_df, 2048)
        <= 1.005 * sum(row[3] for row in expected) / 2048 + 1
    )
    packed_df.unpersist()


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = Encoder(tokenizer.to_str())
    fragments = st.sampled_from(
        [*" \t\n\r\v\f\x1c\x85\u00a0\u0301Σσİa1.'", "'s", "<|endoftext|>"]
    ) | st.text(max_size=3)

    @settings(deadline=None, database=None, derandomize=True, max_examples=300)
    @given(
        st.lists(st.lists(fragments, max_size=12).map("".join), min_size=1, max_size=4)
    )
    def assert_ids_match(texts):
        ids, counts = encoder.encode(pa.array(texts))
        actual = [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_ids_match()


def test_sequences_decode_to_original_documents(spark):
    texts = {n: prose(n, 3 + n) for n in range(20)}
    path = tokenizer_path("byte_bpe_50k.json")
    sequences = assemble_sequences(
        pack(tokenise(documents(spark, texts), path, 128, end_id=50_256), 128)
    )
    decoded, tokenizer = {}, Tokenizer.from_file(path)
    for row in sequences.collect():
        for doc_id, ids in zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        ):
            assert ids[-1] == 50_256
            decoded[doc_id] = tokenizer.decode(ids[:-1].tolist())
    assert decoded == texts


def test_genetic_search_outperforms_best_fit_decreasing():
    island = Island(make_triplet_lengths(40), 1000, [1])
    initial_population = island.founders(6)
    best = island.evolve(initial_population, 6, 600)[0]
    assert np.bincount(best, island.lengths).max() <= 1000
    assert (
        40
        <= island.cost(best)[0]
        < min(island.cost(packing)[0] for packing in initial_population)
    )


def test_packing_improves_with_more_epochs_and_is_deterministic(spark):
    lengths = list(enumerate([*make_triplet_lengths(90).tolist(), 1000]))
    chunks = spark.createDataFrame(lengths, "doc_id long, length long")
    chunks = chunks.withColumns({"piece": F.lit(0), "offset": F.lit("clashing")})
    one_epoch, five_epochs = (
        EvolutionConfig(shard_size=100, n_epochs=n_epochs, n_children=15)
        for n_epochs in (1, 5)
    )
    n_before, n_after = (
        count_gapless_sequences(pack(chunks, 1000, config), 1000)
        for config in (one_epoch, five_epochs)
    )
    assert n_after < n_before
    assert rows(pack(chunks.repartition(5), 1000, five_epochs)) == rows(
        pack(chunks, 1000, five_epochs)
    )


def test_raises_when_chunk_exceeds_capacity(spark):
    with pytest.raises(PySparkException, match="from 1 to 8"):
        pack(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"), 8
        )
