"""Score documents with a corpus-wide n-gram language model using Stupid Backoff (Brants et al., 2007).

The model is fully distributed. It consists of one hash-partitioned count table per n-gram order, which is joined to
the n-grams of the documents:

1. Encode the documents as size-bounded *blocks* of word hashes.
2. Explode each block into its distinct n-grams and their counts, and shuffle them by hash. A block emits each n-gram
   only once, however frequent it is, which avoids partition skew.
3. Aggregate the counts in each partition and join the totals to the n-grams of every block.
4. Shuffle the totals back to their blocks, apply backoff to each word, and sum the scores per document.

No n-grams are pruned. Steps 2 and 3 are implemented in ``count_tables``, with the blocks as senders. They run for one
n-gram order at a time, so the executors' disks only hold the large shuffle files of a single order.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tracklace.arrays import positions_within_groups, run_lengths
from tracklace.llm.arrays import mix64
from tracklace.llm.count_tables import (
    PARTS,
    partition_hash_counts,
    join_totals,
    plan_tiers,
    decode_totals,
)
from tracklace.llm.texts import split_batches, split_words, prepare_task_input
from tracklace.operators.partitioning import get_shuffle_partitions
from tracklace.scratch import materialise_and_count

BLOCK_BYTES = 4 * 2**20
NGRAMS_PER_PARTITION = 1_000_000


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    discount: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score the lower-cased words of each document with a Stupid Backoff n-gram model.

    A word's score is the relative frequency of the longest observed n-gram ending in it, multiplied by ``discount``
    for each longer n-gram that was not observed. An unseen word backs off once more, to 1 / (total word count + 1).
    N-grams do not cross document boundaries and are identified by 64-bit hashes.

    A null text or one without words gets a ``log10_score`` of 0 and a null ``perplexity``. Each row is treated as a
    separate document, even if its id is null or duplicated. Empty input returns no rows.

    Args:
        docs: Documents with ``doc_id`` and ``text`` columns.
        corpus: The texts to count n-grams from. Defaults to leave-one-out scoring against the other ``docs``,
            because no word would ever back off if a document's own n-grams were counted.
        order: The maximum n-gram length.
        block_bytes: The amount of text per block, in bytes. Does not affect results.

    Returns:
        One row per input row, with ``doc_id``, ``n_words``, the summed ``log10_score``, the per-word ``perplexity``,
        the backoff step count ``n_backoffs``, and the unseen word count ``n_unseen``.
    """
    leave_one_out = corpus is None
    blocks = _build_blocks(docs, block_bytes).withColumns(
        {"counted": F.lit(leave_one_out), "scored": F.lit(True)}
    )
    if not leave_one_out:
        null_id = F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id")
        corpus_blocks = _build_blocks(corpus.select(null_id, "text"), block_bytes)
        blocks = blocks.union(
            corpus_blocks.withColumns({"counted": F.lit(True), "scored": F.lit(False)})
        )
    blocks, n_words = materialise_and_count(
        blocks.withColumn("block", F.monotonically_increasing_id()), F.col("size")
    )
    n_corpus_words = (
        n_words
        if leave_one_out
        else blocks.filter("counted").agg(F.sum("size")).first()[0] or 0
    )

    tiers = plan_tiers(
        max(get_shuffle_partitions(docs), n_words // NGRAMS_PER_PARTITION)
    )
    corpus_counts = reduce(
        DataFrame.union,
        [_join_corpus_counts(blocks, n, tiers) for n in range(1, order + 1)],
    )
    scores = _sum_scores(
        blocks.filter("scored"),
        corpus_counts,
        order,
        discount,
        n_corpus_words,
        leave_one_out,
    )
    perplexity = F.pow(
        F.lit(10.0), F.try_divide(-F.col("log10_score"), "n_words")
    ).alias("perplexity")
    return scores.select(
        "doc_id", "n_words", "log10_score", perplexity, "n_backoffs", "n_unseen"
    )


def _build_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block, with ``doc_ids``, their ``lengths``, and ``words`` as indices into ``hashes``."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, block_bytes):
            words, lengths = split_words(pc.utf8_lower(batch["text"]))
            encoded = words.dictionary_encode()
            vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
                zero_copy_only=False
            )
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "lengths": [_compress(lengths)],
                    "hashes": [
                        _compress(
                            np.fromiter(
                                map(xxh64_intdigest, vocabulary),
                                np.uint64,
                                len(vocabulary),
                            )
                        )
                    ],
                    "words": [_compress(encoded.indices.to_numpy())],
                    "size": [len(words)],
                }
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_ids array<{id_type}>, lengths binary, hashes binary, words binary, size long"
    return prepare_task_input(docs, "doc_id").mapInArrow(encode_blocks, schema)


def _join_corpus_counts(blocks: DataFrame, n: int, tiers: list[int]) -> DataFrame:
    """Count the distinct n-grams in each block and return their corpus totals for the blocks being scored."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in _rows(batch)):
            hashes, counts = np.unique(_hash_ngrams(block, n)[1], return_counts=True)
            yield partition_hash_counts(
                block["block"],
                block["scored"],
                hashes,
                counts * block["counted"],
                tiers[0],
            )

    responses = join_totals(
        blocks.drop("doc_ids").mapInArrow(count_ngrams, PARTS), tiers
    )
    return responses.withColumn("n", F.lit(n))


def _sum_scores(
    blocks: DataFrame,
    corpus_counts: DataFrame,
    order: int,
    discount: float,
    n_corpus_words: int,
    leave_one_out: bool,
) -> DataFrame:
    """Compute each word's backoff score from ``corpus_counts`` and sum the log scores per document."""

    def score_block(block_row: pa.Table, responses: pa.Table) -> pa.Table:
        block = next(_rows(block_row.drop_columns("doc_ids")))
        lengths = _decompress(block["lengths"])
        doc_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        context_counts = (n_corpus_words - leave_one_out * lengths)[doc_indices]
        frequencies = 1 / (context_counts + 1)
        matched_order = np.zeros(len(doc_indices), dtype=np.int8)
        for n in range(1, order + 1):
            end_mask, hashes = _hash_ngrams(block, n)
            if not len(hashes):
                break
            totals = decode_totals(responses.filter(pc.equal(responses["n"], n)))
            counts = np.zeros(len(doc_indices), dtype=np.int64)
            counts[end_mask] = _counts_by_word(
                hashes, totals, doc_indices[end_mask] if leave_one_out else None
            )
            seen = counts > 0
            frequencies[seen], matched_order[seen] = (
                counts[seen] / context_counts[seen],
                n,
            )
            context_counts = np.roll(counts, 1)

        n_backoffs = np.bincount(
            doc_indices,
            np.minimum(positions_within_groups(lengths) + 1, order) - matched_order,
            len(lengths),
        )
        log10_frequencies = np.bincount(
            doc_indices, np.log10(frequencies), len(lengths)
        )
        return pa.table(
            {
                "doc_id": block_row["doc_ids"][0].values,
                "n_words": lengths,
                "log10_score": log10_frequencies + n_backoffs * np.log10(discount),
                "n_backoffs": n_backoffs.astype(np.int64),
                "n_unseen": np.bincount(
                    doc_indices[matched_order == 0], minlength=len(lengths)
                ),
            }
        )

    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"doc_id {id_type}, n_words long, log10_score double, n_backoffs long, n_unseen long"
    return (
        blocks.groupBy("block")
        .cogroup(corpus_counts.groupBy("sender"))
        .applyInArrow(score_block, schema)
    )


def _hash_ngrams(block: dict, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the words in a block that end an n-gram, and the hashes of those n-grams."""
    word_hashes = _decompress(block["hashes"]).view(np.uint64)[
        _decompress(block["words"])
    ]
    hashes = word_hashes
    for _ in range(n - 1):
        hashes = mix64(np.roll(hashes, 1)) + word_hashes
    end_mask = positions_within_groups(_decompress(block["lengths"])) >= n - 1
    return end_mask, hashes[end_mask]


def _counts_by_word(
    hashes: np.ndarray, totals: np.ndarray, doc_indices: np.ndarray | None
) -> np.ndarray:
    """Map ``totals``, given in sorted distinct hash order, to every occurrence in ``hashes``.

    If ``doc_indices`` is given, subtract the occurrences within the same document (leave-one-out).
    """
    sort_indices = np.argsort(hashes, kind="stable")
    hashes = hashes[sort_indices]
    sorted_counts = np.repeat(totals, run_lengths(hashes))
    if doc_indices is not None:
        in_doc_counts = run_lengths(hashes, doc_indices[sort_indices])
        sorted_counts -= np.repeat(in_doc_counts, in_doc_counts)
    counts = np.empty_like(sorted_counts)
    counts[sort_indices] = sorted_counts
    return counts


def _rows(table: pa.Table | pa.RecordBatch) -> Iterator[dict]:
    return (table.slice(index, 1).to_pylist()[0] for index in range(len(table)))


def _compress(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers, so that the zero high bytes of small values take almost no space."""
    return zstandard.compress(
        values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress(compressed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<i8")
        .ravel()
    )
