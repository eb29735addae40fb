"""Test exact deduplication against reference SQL, including duplicate groups that span many range partitions."""

import pytest

from tests.comparisons import assert_same_table, rows
from tests.llm.answers import run_sql
from tests.llm.corpora import document, documents, prose, write_corpus
from tracklace.llm import exact_dedup, queries
from tracklace.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tracklace.llm.queries_sql import EXACT_COPIES_SQL
from tracklace.operators import joins

# One third of the documents are duplicates of a single text, and another third share a long prefix.
SKEWED_DOCS = [document(n, "the same" + " " * (n % 7) + "text") for n in range(200)]
SKEWED_DOCS += [
    document(200 + n, f"{'a long common opening ' * 3}{n // 2}") for n in range(200)
]
SKEWED_DOCS += [document(400 + n, prose(n, 8)) for n in range(200)]


def test_report_matches_reference_sql(spark, corpus_dir):
    assert_same_table(
        queries.exact_copies(spark, corpus_dir).toArrow(),
        run_sql(EXACT_COPIES_SQL, corpus_dir),
    )


@pytest.mark.parametrize("n_ranges", [1, 7, 60])
def test_merges_duplicate_groups_across_range_boundaries(spark, tmp_path, n_ranges):
    actual = find_exact_duplicates(documents(spark, SKEWED_DOCS), n_ranges).drop(
        "row_key"
    )
    assert_same_table(
        actual.toArrow(), run_sql(EXACT_COPIES_SQL, write_corpus(tmp_path, SKEWED_DOCS))
    )


def test_duplicates_and_common_prefixes_do_not_skew_ranges(spark):
    docs = documents(spark, SKEWED_DOCS)
    ranges_df = exact_dedup._assign_ranges(
        exact_dedup._normalise_and_hash(docs),
        exact_dedup._sample_range_boundaries(docs, 12),
    )
    assert max(rows(ranges_df.groupBy("range_no").count(), "count")) <= (
        len(SKEWED_DOCS) / 8,
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_deduplicates_identical_rows_and_ranks_null_ids_last(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    texts = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, "b"),
        (None, "c"),
        (None, "d"),
        (2, "ef"),
        (3, "e f"),
        (4, None),
    ]
    docs = documents(spark, [document(*row) for row in texts])
    expected = [(None, "c"), (None, "d"), (1, "a"), (1, "b"), (3, "e f"), (4, None)]
    assert rows(drop_exact_duplicates(docs), "doc_id", "text") == expected
    assert find_exact_duplicates(docs).filter("kept").count() == len(expected)
