"""Language-agnostic document features for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tracklace.arrays import positions_within_groups
from tracklace.llm.arrays import get_bytes_and_offsets, mix64
from tracklace.llm.texts import split_words

# Each class yields one feature: the fraction of a text's bytes that belong to it.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "blank": string.whitespace.encode(),
    "pause": b".,;:",
    "outcry": b"!?",
    "symbol": b"#*$%&|<>{}[]=+^~@\\/_",
    "non_ascii": bytes(range(128, 256)),
}

SHORT_WORD_BYTES = 3
PHRASE_WORDS = 3


def text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute byte, word and line features for each text. All features are 0 for an empty text."""
    return {**_byte_features(texts), **_word_features(texts), **_line_features(texts)}


def _byte_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = get_bytes_and_offsets(texts)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    sizes = np.maximum(np.diff(offsets), 1)
    return {
        f"{kind}_share": byte_counts[:, list(members)].sum(axis=1) / sizes
        for kind, members in BYTE_CLASSES.items()
    }


def _word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words, n_words = split_words(texts)
    text_ids = np.repeat(np.arange(len(texts)), n_words)
    positions = positions_within_groups(n_words)
    lengths = pc.binary_length(words).to_numpy().astype(float)
    codes = words.dictionary_encode().indices.to_numpy()

    def mean(values: np.ndarray | None, group_ids: np.ndarray = text_ids) -> np.ndarray:
        return np.bincount(group_ids, values, len(texts)) / np.maximum(n_words, 1)

    ngram_hashes = np.zeros(len(codes), dtype=np.uint64)
    for _ in range(PHRASE_WORDS):
        ngram_hashes = mix64(np.roll(ngram_hashes, 1) + ~codes.astype(np.uint64))
    is_full_ngram = positions >= PHRASE_WORDS - 1
    word_text_ids, word_counts = _count_codes_per_text(text_ids, codes)
    ngram_text_ids, ngram_counts = _count_codes_per_text(
        text_ids[is_full_ngram],
        _dictionary_encode(pa.array(ngram_hashes[is_full_ngram])),
    )
    max_word_counts = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(max_word_counts, word_text_ids, word_counts)
    return {
        "n_words": n_words,
        "mean_word_length": mean(lengths),
        "word_length_variance": mean(lengths**2) - mean(lengths) ** 2,
        "short_word_share": mean(lengths <= SHORT_WORD_BYTES),
        "distinct_word_share": mean(None, word_text_ids),
        "commonest_word_share": max_word_counts / np.maximum(n_words, 1),
        "echoed_word_share": mean((codes == np.roll(codes, 1)) & (positions > 0)),
        "repeated_phrase_share": mean(ngram_counts - 1, ngram_text_ids),
    }


def _line_features(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    is_non_empty = pc.binary_length(lines).to_numpy() > 0
    lines = lines.filter(is_non_empty)
    text_ids = pc.list_parent_indices(line_lists).to_numpy()[is_non_empty]
    n_lines = np.maximum(np.bincount(text_ids, minlength=len(texts)), 1)
    line_text_ids, line_counts = _count_codes_per_text(
        text_ids, _dictionary_encode(lines)
    )
    ends_with_period = pc.ends_with(lines, ".").to_numpy(zero_copy_only=False)
    return {
        "mean_line_length": np.bincount(
            text_ids, pc.binary_length(lines).to_numpy(), len(texts)
        )
        / n_lines,
        "finished_line_share": np.bincount(text_ids, ends_with_period, len(texts))
        / n_lines,
        "repeated_line_share": np.bincount(line_text_ids, line_counts - 1, len(texts))
        / n_lines,
    }


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()


def _count_codes_per_text(
    text_ids: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, code) pair."""
    pairs, counts = np.unique(text_ids << 32 | codes, return_counts=True)
    return pairs >> 32, counts
