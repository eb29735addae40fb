"""Test the additive model on known functions and the quality classifier on held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.builders import write_parquet
from tests.comparisons import rows
from tests.llm.answers import read_column_by_id
from tests.llm.corpora import LABEL_SCHEMA, document, documents, prose, write_corpus
from tracklace.llm import queries
from tracklace.llm.additive_model import AdditiveModel, BoostingConfig
from tracklace.llm.quality_classifier import QualityClassifier
from tracklace.llm.text_features import text_features

# Every fourth text is deliberately uppercased to make it low quality.
MIXED_QUALITY_TEXTS = {
    n: prose(n, 50) if n % 4 else prose(n, 50).upper() for n in range(200)
}


def test_predicts_held_out_labels(spark, sample_dir):
    labels = read_column_by_id(sample_dir, "quality", "labels")
    predictions = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in predictions
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def compute_scores(data_dir, flip_held_out: bool):
        write_corpus(
            data_dir, [document(*item) for item in MIXED_QUALITY_TEXTS.items()]
        )
        is_flipped = {
            n: flip_held_out and zlib.crc32(str(n).encode()) % 4 == 2
            for n in MIXED_QUALITY_TEXTS
        }
        labels = [
            {"doc_id": n, "quality": int(bool(n % 4) != is_flipped[n])}
            for n in MIXED_QUALITY_TEXTS
        ]
        write_parquet(data_dir / "labels.parquet", labels, LABEL_SCHEMA)
        return rows(queries.quality_scores(spark, str(data_dir)))

    assert compute_scores(tmp_path / "true", False) == compute_scores(
        tmp_path / "flipped", True
    )


def test_edge_case_texts_get_valid_probabilities(spark, odd_corpus_dir):
    predictions = queries.quality_scores(spark, odd_corpus_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in predictions
    )


def test_model_fit_on_capped_sample_is_accurate_and_interpretable(spark):
    docs = documents(spark, MIXED_QUALITY_TEXTS)
    classifier = QualityClassifier.fit(
        docs, docs.withColumn("quality", F.sign(F.col("doc_id") % 4)), max_rows=60
    )
    assert max(map(len, classifier.model.edges)) < 60
    assert all(
        (score > 0.5) == bool(doc_id % 4)
        for doc_id, score in rows(classifier.score(docs))
    )
    importances = classifier.influence()
    assert max(importances, key=importances.get) in [
        ("lower_case_share",),
        ("upper_case_share",),
    ]


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(1).random((4, 6000))
    labels = ((features[1] > 0.5) != (features[3] > 0.5)).astype(float)

    def fit_and_evaluate(n_pairs):
        model = AdditiveModel.fit(
            features[:, :4000], labels[:4000], BoostingConfig(n_pairs=n_pairs)
        )
        return model, np.mean(
            (model.probabilities(features[:, 4000:]) > 0.5) == labels[4000:]
        )

    model, accuracy = fit_and_evaluate(1)
    assert model.terms[-1].features == (1, 3)
    assert fit_and_evaluate(0)[1] < 0.6 and accuracy > 0.93


def test_text_features_are_independent_of_other_texts_in_batch():
    texts = ["a b c a b c.\nx x\nx x", "", "x x x", " \n", "c a"]
    batch_features = text_features(pa.array(texts))
    for i, text in enumerate(texts):
        assert {name: values[i] for name, values in batch_features.items()} == {
            name: values[0] for name, values in text_features(pa.array([text])).items()
        }
    expected = {
        "n_words": 10,
        "distinct_word_share": 0.5,
        "echoed_word_share": 0.3,
        "repeated_phrase_share": 0.1,
    }
    assert {name: batch_features[name][0] for name in expected} == expected
