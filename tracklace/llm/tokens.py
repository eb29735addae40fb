"""Tokenise documents and split them into chunks that fit a training sequence."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tracklace.arrays import positions_within_groups
from tracklace.llm.arrays import get_bytes_and_offsets
from tracklace.llm.texts import (
    WHITESPACE_CHARS,
    split_batches,
    split_words,
    prepare_task_input,
)

TOKEN_DTYPE = np.dtype("<u4")

TOKENIZER_BATCH_BYTES = 2 * 2**20
MAX_CACHE_BYTES = 24 * 2**20
WORDS_PER_BATCH = 500

# Combines every whitespace character with several kinds of words, to detect whitespace-sensitive tokenizers.
PROBE_TEXT = "".join(
    f"{space}It's{space}12{space * 2}é.{space}(a)" for space in WHITESPACE_CHARS
)

# Sentinel that rarely occurs in text. It terminates each word when many are encoded in one call.
WORD_DELIMITER = "\x01"


class Encoder:
    """Encodes texts to token ids, without special tokens.

    If the tokenizer treats whitespace only as a word separator, each distinct word is encoded once and cached. This
    produces the same ids many times faster. Otherwise, each text is encoded whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_by_word = np.array_equal(
            self._ids(PROBE_TEXT), np.concatenate([*map(self._ids, PROBE_TEXT.split())])
        )
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the token count of each text."""
        if self._word_by_word:
            words, n_words = split_words(texts)
            dict_array = words.dictionary_encode()
            ids, offsets = get_bytes_and_offsets(
                self._recall(dict_array.dictionary.cast(pa.large_string())).take(
                    dict_array.indices
                )
            )
            offsets = offsets[np.cumsum([0, *n_words])]
        else:
            ids, offsets = get_bytes_and_offsets(self._encode_singly(texts.to_pylist()))
        return ids.view(TOKEN_DTYPE), np.diff(offsets) // TOKEN_DTYPE.itemsize

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct ``words``. Cache misses are encoded, and cached if they fit the limit."""
        input_indices = pc.index_in(self._known_words, words)
        hits = input_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        batches = np.array_split(
            new_words.to_numpy(zero_copy_only=False), len(misses) // WORDS_PER_BATCH + 1
        )
        new_ids = pa.concat_arrays(
            [self._encode_together(batch.tolist()) for batch in batches]
        )
        ids = pa.concat_arrays(
            [self._known_ids.filter(input_indices.is_valid()), new_ids]
        )
        if (
            sum(
                array.nbytes
                for array in (self._known_words, self._known_ids, new_words, new_ids)
            )
            <= MAX_CACHE_BYTES
        ):
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return ids.take(np.argsort(np.concatenate([hits, misses])))

    def _encode_together(self, words: list[str]) -> pa.Array:
        ids = self._ids(f" {WORD_DELIMITER} ".join([*words, ""]))
        delimiter_ids = self._ids(WORD_DELIMITER)
        ends = np.flatnonzero(np.isin(ids, delimiter_ids))
        if len(ends) != len(words):
            return self._encode_singly(words)
        offsets = np.append(0, ends - np.arange(len(ends))) * TOKEN_DTYPE.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.delete(ids, ends))]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)

    def _encode_singly(self, texts: list[str]) -> pa.Array:
        return pa.array(
            [self._ids(text).tobytes() for text in texts], pa.large_binary()
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_DTYPE,
        )


def tokenise(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Encode each text, append ``end_id``, and split the result into chunks of at most ``max_length`` tokens.

    A null or empty text yields only the end token. Every row is treated as a separate document, even if its id is
    null or duplicated. Empty input returns no rows.

    Args:
        docs: ``doc_id`` and ``text``.
        tokenizer_path: Path to a ``tokenizers`` JSON file. It is read on the driver and broadcast.

    Returns:
        One row per chunk: ``doc_id``, the zero-based chunk index ``piece``, the ``start`` and ``length`` of its tokens
        in the document, and their ``ids`` as little-endian unsigned 32-bit integers.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A Python worker keeps its copy of a broadcast between tasks, so the encoder's word cache is reused too.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        for batch in split_batches(batches, TOKENIZER_BATCH_BYTES):
            ids, n_ids = broadcast.value["encoder"].encode(batch["text"])
            pa.default_memory_pool().release_unused()
            ids, n_ids = np.insert(ids, np.cumsum(n_ids), end_id), n_ids + 1
            n_chunks = -(-n_ids // max_length)
            row_indices = np.repeat(np.arange(len(batch)), n_chunks)
            chunk_indices = positions_within_groups(n_chunks)
            lengths = np.minimum(
                n_ids[row_indices] - chunk_indices * max_length, max_length
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * max_length,
                    "length": lengths,
                    "ids": [
                        chunk.tobytes()
                        for chunk in np.split(ids, np.cumsum(lengths)[:-1])
                    ],
                }
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    output_schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return prepare_task_input(docs, "doc_id").mapInArrow(
        tokenise_batches, output_schema
    )
