"""Test that every report handles empty tables, null ids and duplicate rows."""

from collections import Counter

import pytest

from tests.llm.corpora import document, prose, write_corpus
from tracklace.llm import queries

CORPORA = {
    "empty": [],
    "only_nulls": [{"doc_id": None}, {"doc_id": 1}],
    "unkeyed": [
        document(doc_id, prose(seed, 30))
        for doc_id, seed in [(1, 1), (1, 1), (1, 2), (None, 3), (None, 4)]
    ],
}


@pytest.mark.parametrize("corpus", CORPORA)
@pytest.mark.parametrize("report", queries.REPORTS.values())
def test_report_returns_one_row_per_input_row(spark, tmp_path, report, corpus):
    actual = report(
        spark, write_corpus(tmp_path, CORPORA[corpus], clashing=True)
    ).collect()
    assert Counter(row[0] for row in actual) == Counter(
        row["doc_id"] for row in CORPORA[corpus]
    )
