"""Test the pipeline end to end, with input rows targeting each stage."""

import zlib
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

import corpus_pipeline
from tests.comparisons import rows
from tests.llm.corpora import document, documents, prose, words, write_corpus
from tracklace.llm import queries
from tracklace.llm.queries import (
    build_packing_plan,
    read_table,
    build_training_sequences,
)

CLEAN_DOCS = [
    document(n, prose(n, 40 + 9 * n), source=["a", "b", None][n % 3]) for n in range(30)
]
CLEAN_DOCS += [document(30, prose(30, 30_000), None), document(None, prose(31, 50))]
LOW_QUALITY_DOCS = [
    document(100, None),
    document(101, ""),
    document(102, "buy now " * 40),
]
LOW_QUALITY_DOCS += [document(103, " | ".join(words(prose(9, 60))))]
EXACT_DUPLICATES = [
    CLEAN_DOCS[1],
    document(200, CLEAN_DOCS[2]["text"].replace(" ", "\t")),
]
NEAR_DUPLICATES = [document(300, CLEAN_DOCS[30]["text"] + " one more")]


def test_each_stage_drops_only_expected_rows(spark, tmp_path, workspace):
    data_dir = write_corpus(
        tmp_path / "tables",
        CLEAN_DOCS + LOW_QUALITY_DOCS + EXACT_DUPLICATES + NEAR_DUPLICATES,
        clashing=True,
    )
    packed_df = corpus_pipeline.run(spark, data_dir, workspace.root)
    *filtered_dfs, mixed_df = [
        workspace.read(name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]

    for df, expected in zip(
        filtered_dfs,
        [
            CLEAN_DOCS + EXACT_DUPLICATES + NEAR_DUPLICATES,
            CLEAN_DOCS + NEAR_DUPLICATES,
            CLEAN_DOCS,
        ],
    ):
        assert Counter(rows(df, "doc_id", "text")) == Counter(
            (row["doc_id"], row["text"]) for row in expected
        )
    assert all(
        df.dtypes == read_table(spark, data_dir).dtypes
        for df in [*filtered_dfs, mixed_df]
    )
    n_mixed_words, n_clean_words = (
        sum(len(words(row["text"])) for row in docs)
        for docs in (mixed_df.collect(), CLEAN_DOCS)
    )
    assert n_mixed_words == pytest.approx(1.5 * n_clean_words, abs=2)
    assert rows(packed_df.filter("piece = 0"), "doc_id") == rows(mixed_df, "doc_id")

    sequences = dict(
        rows(
            corpus_pipeline.write_sequences(spark, data_dir, workspace.root),
            "sequence_id",
            "ids",
        )
    )
    assert [workspace.table(name).version for name, _ in corpus_pipeline.STAGES] == [
        1
    ] * 5
    chunks = rows(packed_df, "sequence_id", "offset", "length", "ids_crc32")
    assert sum(map(len, sequences.values())) == 4 * sum(
        length for _, _, length, _ in chunks
    )
    for sequence_id, offset, length, checksum in chunks:
        assert (
            zlib.crc32(sequences[sequence_id][4 * offset : 4 * (offset + length)])
            == checksum
        )


def test_stage_is_recomputed_when_settings_or_tokenizer_change(
    spark, tmp_path, workspace, monkeypatch
):
    data_dir = write_corpus(tmp_path / "tables", CLEAN_DOCS[:2])
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, sf_dir: docs)]
    )

    def run_and_get_version():
        corpus_pipeline.run(spark, data_dir, workspace.root)
        return workspace.table("copy").version

    assert [run_and_get_version(), run_and_get_version()] == [1, 1]
    monkeypatch.setattr(queries, "SOURCE_WEIGHTS", (1, 1))
    assert run_and_get_version() == 2
    (tmp_path / queries.TOKENIZER_FILE).write_text("{}")
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    assert run_and_get_version() == 3


def test_raises_when_documents_do_not_match_packing_plan(spark):
    plan = build_packing_plan(documents(spark, {1: "the text that was planned"}))
    with pytest.raises(SparkRuntimeException, match="other documents"):
        build_training_sequences(
            documents(spark, {1: "the text that came later"}), plan
        ).collect()


def test_low_quality_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(tmp_path, LOW_QUALITY_DOCS[:3])
    ).isEmpty()
