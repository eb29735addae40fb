"""Test Stupid Backoff scores against a brute-force reference implementation."""

from collections import Counter
from math import log10

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparisons import rows
from tests.llm.answers import read_column_by_id
from tests.llm.corpora import documents, prose, words
from tracklace.llm import backoff, count_tables, queries, varints

RESULT_COLUMNS = ("doc_id", "n_words", "log10_score", "n_backoffs", "n_unseen")


def lowered(text: str | None) -> tuple[str, ...]:
    return tuple(words("".join(character.lower()[0] for character in text or "")))


def ngram_counts(texts, order: int) -> Counter:
    """Count n-grams up to length ``order``. The empty n-gram holds the total word count."""
    return Counter(
        tokens[end - n : end]
        for tokens in map(lowered, texts)
        for end in range(1, len(tokens) + 1)
        for n in range(min(order, end) + 1)
    )


def brute_force(texts: dict, order: int, corpus: dict | None = None) -> list[tuple]:
    counts = ngram_counts((texts if corpus is None else corpus).values(), order)
    results = []
    for doc_id, text in sorted(texts.items()):
        tokens = lowered(text)
        excluded_counts = ngram_counts([text] if corpus is None else [], order)
        log_score = n_backoffs = n_unseen = 0
        for end in range(1, len(tokens) + 1):
            ngram = tokens[max(0, end - order) : end]
            while ngram and counts[ngram] == excluded_counts[ngram]:
                ngram, n_backoffs = ngram[1:], n_backoffs + 1
            n_context = counts[ngram[:-1]] - excluded_counts[ngram[:-1]]
            log_score += log10(
                (counts[ngram] - excluded_counts[ngram]) / n_context
                if ngram
                else 1 / (n_context + 1)
            )
            n_unseen += not ngram
        results.append(
            (
                doc_id,
                len(tokens),
                pytest.approx(log_score + n_backoffs * log10(0.4)),
                n_backoffs,
                n_unseen,
            )
        )
    return results


def test_report_matches_brute_force(spark, corpus_dir):
    assert rows(
        queries.backoff_scores(spark, corpus_dir), *RESULT_COLUMNS
    ) == brute_force(read_column_by_id(corpus_dir), 3)


def test_score_matches_hand_computed_value(spark):
    corpus = documents(spark, {1: "a b c", 2: "A b d c"})
    docs = documents(spark, {1: "a b c d x", 2: None})
    expected_score = 2 / 7 * 2 / 2 * 1 / 2 * (0.4**2 / 7) * (0.4**3 / 8)
    actual = rows(
        backoff.score_documents(docs, corpus), "doc_id", "log10_score", "perplexity"
    )
    assert actual == [
        (
            1,
            pytest.approx(log10(expected_score)),
            pytest.approx(expected_score ** (-1 / 5)),
        ),
        (2, 0, None),
    ]


@pytest.mark.parametrize("order", [1, 2, 5])
@pytest.mark.parametrize(
    "corpus", [None, {}, {n: prose(n, 90, "a b c") for n in range(25, 45)}]
)
def test_scores_do_not_depend_on_blocks_or_partitions(
    spark, monkeypatch, order, corpus
):
    monkeypatch.setattr(backoff, "NGRAMS_PER_PARTITION", 300)
    texts = {n: prose(n % 30, n % 30 * 3, "a b c") for n in range(40)}
    corpus_df = None if corpus is None else documents(spark, corpus)
    scores = backoff.score_documents(
        documents(spark, texts), corpus_df, order, block_bytes=400
    )
    assert rows(scores, *RESULT_COLUMNS) == brute_force(texts, order, corpus)


@pytest.mark.parametrize(
    ("fan_out", "corpus"),
    [(3, None), (6, {n: prose(n, 90, "a b c") for n in range(25, 45)})],
)
def test_scores_do_not_depend_on_tier_count(spark, monkeypatch, fan_out, corpus):
    monkeypatch.setattr(backoff, "NGRAMS_PER_PARTITION", 100)
    monkeypatch.setattr(count_tables, "MAX_FAN_OUT", fan_out)
    texts = {n: prose(n % 30, n % 30 * 3, "a b c") for n in range(3 if corpus else 40)}
    scores = backoff.score_documents(
        documents(spark, texts), corpus and documents(spark, corpus), 2, block_bytes=400
    )
    assert rows(scores, *RESULT_COLUMNS) == brute_force(texts, 2, corpus)


@pytest.mark.parametrize(
    ("n_partitions", "n_tiers"),
    [(1, 1), (8_192, 1), (8_193, 2), (20_000_000, 2), (10**9, 3)],
)
def test_fan_out_stays_bounded_as_partition_count_grows(n_partitions, n_tiers):
    tiers = count_tables.plan_tiers(n_partitions)
    assert len(tiers) == n_tiers and n_partitions <= tiers[-1] <= 1.05 * n_partitions
    for n_parents, n_children in zip([1, *tiers], tiers):
        assert (
            n_children % n_parents == 0
            and n_children // n_parents <= count_tables.MAX_FAN_OUT
        )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1))))
def test_varints_round_trip_per_row(input_rows):
    numbers = np.array(sum(input_rows, []), np.int64)
    encoded = varints.encode(numbers, np.cumsum([0, *map(len, input_rows)]))
    assert [
        varints.decode(encoded[i : i + 1]).tolist() for i in range(len(input_rows))
    ] == input_rows
    assert varints.decode(encoded).tolist() == numbers.tolist()
