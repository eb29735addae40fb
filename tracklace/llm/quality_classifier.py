"""An interpretable quality classifier trained on labelled documents, with one lookup table per feature."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklace.functions.hashing import seeded_uniform
from tracklace.llm.additive_model import AdditiveModel, BoostingConfig, Term
from tracklace.llm.text_features import text_features
from tracklace.llm.texts import map_texts
from tracklace.operators.joins import with_join_hint
from tracklace.sources.store import Workspace

FEATURE_NAMES = tuple(text_features(pa.array([""])))

SAVED_MODEL = "names array<string>, edges array<array<double>>, terms array<struct<of array<int>, cells array<double>>>"


@dataclass(frozen=True)
class QualityClassifier:
    """An additive model over ``text_features``. Scores depend only on the text."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 50_000,
        config: BoostingConfig = BoostingConfig(),
    ) -> Self:
        """Train on a sample of the labelled documents. Only its features, not its texts, are collected to the driver.

        Labels other than 0 and 1, and labels with no matching document, are skipped. Duplicate ids count once, with
        their lowest label. With no labelled documents, every score is 0.5.

        Args:
            docs: DataFrame with ``doc_id`` and ``text``.
            labels: DataFrame with ``doc_id`` and ``quality``.
            max_rows: Maximum sample size. Documents are sampled by a hash of their id, so reruns are deterministic.
        """
        valid_labels = (
            labels.filter(F.col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min("quality").alias("label"))
        )
        sample_key = seeded_uniform(0, "doc_id")
        # Pre-filter so that each partition does not send its own top ``max_rows`` rows to the final sort.
        sample = (
            valid_labels.filter(sample_key * valid_labels.count() < 2 * max_rows)
            .orderBy(sample_key, "doc_id")
            .limit(max_rows)
        )
        labelled = docs.select("doc_id", "text").join(
            with_join_hint(sample, max_rows), "doc_id"
        )

        def extract_features(texts: pa.Array) -> dict[str, list]:
            return {"features": list(_feature_matrix(texts).T)}

        doc_features = map_texts(
            labelled, ["doc_id", "label"], extract_features, "features array<double>"
        )
        rows = (
            doc_features.groupBy("doc_id", "label")
            .agg(F.min("features").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
        features = (
            pc.list_flatten(rows["features"])
            .to_numpy()
            .reshape(-1, len(FEATURE_NAMES))
            .T
        )
        return cls(
            AdditiveModel.fit(features, rows["label"].to_numpy().astype(float), config)
        )

    @classmethod
    def load(cls, workspace: Workspace) -> Self:
        """Read the model that ``save`` stored. One that was learned from other features is refused."""
        saved = workspace.read("quality_model").first()
        if tuple(saved.names) != FEATURE_NAMES:
            raise ValueError(
                f"the model in {workspace.root} was learned from other features; fit it again"
            )
        terms = [Term.blank(tuple(term.of)) for term in saved.terms]
        for term, saved_term in zip(terms, saved.terms):
            term.table.flat = saved_term.cells
        return cls(AdditiveModel([np.array(edges) for edges in saved.edges], terms))

    def save(self, workspace: Workspace) -> None:
        """Write the bin edges and lookup tables to ``quality_model``, so later corpora can be scored without labels."""
        terms = [
            (list(term.features), term.table.ravel().tolist())
            for term in self.model.terms
        ]
        row = (
            list(FEATURE_NAMES),
            [edges.tolist() for edges in self.model.edges],
            terms,
        )
        workspace.save(
            "quality_model", workspace.spark.createDataFrame([row], SAVED_MODEL)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the predicted probability that its ``text`` has label 1.

        Null texts are scored as empty strings. Null and duplicate ids pass through. Empty input returns no rows.
        """
        model = self.model

        def predict_batch(texts: pa.Array) -> dict[str, np.ndarray]:
            return {"score": model.probabilities(_feature_matrix(texts))}

        return map_texts(docs, ["doc_id"], predict_batch, "score double")

    def influence(self) -> dict[tuple[str, ...], float]:
        """Return the range of the log-odds contribution of each feature and each selected pairwise interaction."""
        return {
            tuple(FEATURE_NAMES[idx] for idx in term.features): float(
                np.ptp(term.table)
            )
            for term in self.model.terms
        }


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array(list(text_features(texts).values()), dtype=float)
