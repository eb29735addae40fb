"""Test language identification: code lengths against a byte-level reference coder, and held-out accuracy."""

from collections import Counter, defaultdict
from math import log2

import numpy as np
import pyarrow as pa
import pytest

from tests.comparisons import rows
from tests.llm.answers import read_column_by_id
from tests.llm.corpora import document, documents, prose
from tracklace.llm import language_id, queries
from tracklace.llm.language_id import LanguageIdentifier, text_code_lengths

TRAINING_DOCS = [document(n, prose(n, 80), "aa") for n in range(9)]
TRAINING_DOCS += [
    document(n, prose(n, 80, "zü rich gä ße ob"), "bb") for n in range(9, 15)
]
TRAINING_DOCS += [document(15, "unlabelled", None), document(16, None, "cc")]


def contexts_and_bytes(text: str, order: int):
    data = b"\n" * order + text.lower().encode().translate(None, b"0123456789")
    return [
        ([data[end - n : end] for n in range(order, -1, -1)], data[end])
        for end in range(order, len(data))
    ]


def reference_code_length(text: str, examples: list[str], order: int) -> float:
    tree = defaultdict(Counter)
    for contexts, byte in (
        pair for example in examples for pair in contexts_and_bytes(example, order)
    ):
        for context in contexts:
            tree[context][byte] += 1
    bits = 0
    for contexts, byte in contexts_and_bytes(text, order):
        excluded = set()
        for byte_counts in filter(None, map(tree.get, contexts)):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits -= log2((byte_counts[byte] or len(byte_counts)) / total)
            if byte_counts[byte]:
                break
            excluded |= set(byte_counts)
        else:
            bits += log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference_coder(spark, monkeypatch, order):
    trees = LanguageIdentifier.fit(documents(spark, TRAINING_DOCS), order).trees
    monkeypatch.setattr(language_id, "WINDOWS_AT_ONCE", 50)
    texts = [prose(99, 60), "", "ZÜrich 12? Ka\0lo \U0001f3a7", "x"]
    assert list(trees) == ["aa", "bb"]
    for language, actual in zip(
        trees, text_code_lengths(pa.array(texts), list(trees.values()))
    ):
        examples = [row["text"] for row in TRAINING_DOCS if row["lang"] == language]
        assert actual.tolist() == pytest.approx(
            [reference_code_length(text, examples, order) for text in texts]
        )


def test_pruned_model_is_bounded_and_probabilities_sum_to_one(spark):
    unpruned, pruned = (
        LanguageIdentifier.fit(documents(spark, TRAINING_DOCS), 4, size).trees["aa"]
        for size in (10**6, 3000)
    )
    assert len(pruned.grams) < min(len(unpruned.grams), 1500)
    for context in (b"kalo", b" sha", b"????"):
        windows = int.from_bytes(context) * 256 + np.arange(256)
        assert np.exp2(-pruned.code_lengths(windows)).sum() == pytest.approx(1)


def test_keeps_rare_ngrams_when_model_is_within_size_limit(spark):
    examples = [document(1, "kalo " * 5000, "aa"), document(2, "quiz", "aa")]
    tree = LanguageIdentifier.fit(documents(spark, examples), 4, 3000).trees["aa"]
    expected = reference_code_length("quiz", [row["text"] for row in examples], 4)
    assert text_code_lengths(pa.array(["quiz"]), [tree]).item() == pytest.approx(
        expected
    )


def test_pruned_code_lengths_are_stable_when_training_data_is_duplicated(
    spark, workspace
):
    def fit_model(n_copies: int) -> LanguageIdentifier:
        return LanguageIdentifier.fit(
            documents(spark, TRAINING_DOCS[:9] * n_copies + TRAINING_DOCS[9:]), 4, 1000
        )

    model_10x = fit_model(10)
    model_1000x = fit_model(1000)
    model_1000x.save(workspace)
    trees = [
        model.trees["aa"]
        for model in (model_10x, model_1000x, LanguageIdentifier.load(workspace))
    ]
    bits_10x, bits_1000x, bits_reloaded = text_code_lengths(
        pa.array([row["text"] for row in TRAINING_DOCS[:9]]), trees
    )
    assert bits_1000x == pytest.approx(bits_10x, rel=0.02)
    assert bits_reloaded.tolist() == bits_1000x.tolist() and len(trees[1].grams) <= 500


def test_accuracy_on_held_out_documents(spark, sample_dir):
    languages = read_column_by_id(sample_dir, "lang")
    held_out = rows(
        queries.document_languages(spark, sample_dir).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert len(held_out) == pytest.approx(len(languages) / 5, rel=0.2)
    assert (
        np.mean([languages[doc_id] == predicted for doc_id, predicted in held_out])
        > 0.97
    )


def test_only_texts_without_letters_are_undetermined(spark, odd_corpus_dir):
    texts = read_column_by_id(odd_corpus_dir)
    for row in queries.document_languages(spark, odd_corpus_dir).collect():
        if any(map(str.isalpha, texts[row.doc_id] or "")):
            assert row.lang_pred in ("de", "en") and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.bits_per_byte) == ("und", 0, None)


def test_breaks_language_ties_alphabetically(spark):
    docs = documents(spark, [document(1, "same", "b"), document(2, "same", "a")])
    assert (
        rows(LanguageIdentifier.fit(docs).identify(docs), "lang_pred", "score")
        == [("a", 0.5)] * 2
    )
