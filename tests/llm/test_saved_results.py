"""Test that models and reports round-trip through a workspace unchanged."""

import pytest

from tests.builders import create_df
from tests.comparisons import rows
from tests.llm.corpora import LABEL_SCHEMA, document, documents, prose, write_corpus
from tracklace.llm import quality_classifier
from tracklace.llm.__main__ import main
from tracklace.llm.language_id import LanguageIdentifier
from tracklace.llm.quality_classifier import QualityClassifier

TRAINING_DOCS = [document(n, prose(n, 40), "aa") for n in range(12)]
TRAINING_DOCS += [
    document(n, prose(n, 40, "ZÜ RICH GÄ OB"), "bb") for n in range(12, 20)
]
UNSEEN_TEXTS = {1: prose(90, 30), 2: prose(91, 30, "ZÜ RICH GÄ OB"), 3: None}


@pytest.mark.parametrize("examples", [TRAINING_DOCS, []])
def test_language_model_round_trip_preserves_code_lengths(spark, workspace, examples):
    model = LanguageIdentifier.fit(documents(spark, examples), order=3)
    docs = documents(spark, UNSEEN_TEXTS)
    model.save(workspace)
    assert rows(LanguageIdentifier.load(workspace).identify(docs)) == rows(
        model.identify(docs)
    )


@pytest.mark.parametrize("examples", [TRAINING_DOCS, []])
def test_quality_model_round_trip_preserves_scores(
    spark, workspace, monkeypatch, examples
):
    labels_df = create_df(
        spark,
        [
            {"doc_id": row["doc_id"], "quality": int(row["lang"] == "aa")}
            for row in examples
        ],
        LABEL_SCHEMA,
    )
    model = QualityClassifier.fit(documents(spark, examples), labels_df)
    docs = documents(spark, UNSEEN_TEXTS)
    model.save(workspace)
    assert rows(QualityClassifier.load(workspace).score(docs)) == rows(
        model.score(docs)
    )

    monkeypatch.setattr(
        quality_classifier, "FEATURE_NAMES", quality_classifier.FEATURE_NAMES[::-1]
    )
    with pytest.raises(ValueError, match="other features"):
        QualityClassifier.load(workspace)


def test_cli_writes_report(workspace, tmp_path):
    # The credential is fake test data.
    data_dir = write_corpus(
        tmp_path / "tables",
        [document(1, "token = made-up-value"), document(2, "nothing here")],
    )
    main(["secret_findings", "--data", data_dir, "--output", workspace.root])
    assert rows(workspace.read("secret_findings"), "doc_id", "n_assign") == [
        (1, 1),
        (2, 0),
    ]
