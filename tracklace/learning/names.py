"""Predict a playlist's name from its tracks and artists using naive Bayes."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklace.functions.lists import distinct_values
from tracklace.functions.names import name_key
from tracklace.functions.ratios import total
from tracklace.functions.tracks import artist_uris, has_track, track_uris
from tracklace.operators.joins import lookup_join
from tracklace.operators.popularity import count_playlists_by_name
from tracklace.operators.ranking import top_per_group
from tracklace.operators.reshaping import explode_with_position
from tracklace.scratch import materialise
from tracklace.sources.store import Workspace


@dataclass(frozen=True)
class NameClassifier:
    """Naive Bayes classifier whose labels are the most frequent normalised playlist names in a corpus.

    The weights are stored in a DataFrame, so the model scales with the catalogue and need not fit on one machine.

    Attributes:
        labels: Playlist count for each normalised name, most frequent first.
        weights: One row per ``term``, with a ``weights`` array holding one weight per label, in label order.
    """

    labels: dict[str, int]
    weights: DataFrame

    @classmethod
    def fit(cls, corpus: DataFrame, n_labels: int) -> Self:
        """Train on all playlists that have one of the ``n_labels`` most frequent non-empty normalised names.

        Each term's per-label likelihood is smoothed by averaging it with its overall likelihood, so a single rare
        track cannot rule out a label.
        """
        name_counts = count_playlists_by_name(corpus).filter(F.col("name_key") != "")
        labels = dict(
            name_counts.orderBy(F.desc("n_playlists"), "name_key").take(n_labels)
        )
        labelled = corpus.select(name_key().alias("label"), _terms().alias("terms"))
        train_set = labelled.filter(F.col("label").isin(list(labels)))
        counts_by_label = F.array(
            *[F.count_if(F.col("label") == label) for label in labels]
        ).cast("array<bigint>")
        term_counts = materialise(
            explode_with_position(train_set, "terms", "term", "label")
            .groupBy("term")
            .agg(F.count("*").alias("n"), counts_by_label.alias("counts"))
        )
        n_total, *n_by_label = term_counts.agg(
            total("n"), *[total(F.col("counts")[i]) for i in range(len(labels))]
        ).first()
        scales = F.lit([n_total / max(1, n) for n in n_by_label]).cast("array<double>")
        weights = F.zip_with(
            "counts", scales, lambda count, scale: F.log1p(scale * count / F.col("n"))
        )
        return cls(labels, term_counts.select("term", weights.alias("weights")))

    def save(self, workspace: Workspace) -> None:
        """Save the model to the workspace."""
        workspace.save("name_weights", self.weights)
        workspace.report("name_labels", self.labels)

    @classmethod
    def load(cls, workspace: Workspace) -> Self:
        """Load a model written by ``save``."""
        return cls(workspace.read_report("name_labels"), workspace.read("name_weights"))

    def suggest(self, playlists: DataFrame, top_k: int) -> DataFrame:
        """Return the ``top_k`` labels for each playlist with a track: ``pid``, ``label_rank``, ``label``, ``score``.

        Terms within a playlist are highly correlated, so their summed weights are divided by the square root of
        the term count before the log prior is added.
        """
        non_empty = playlists.filter(has_track())
        weight_sums = F.array(
            *[F.sum(F.col("weights")[i]) for i in range(len(self.labels))]
        ).cast("array<double>")
        playlist_weights = (
            lookup_join(
                explode_with_position(non_empty, _terms(), "term", "pid"),
                self.weights,
                "term",
                spread_by="pid",
            )
            .groupBy("pid")
            .agg(weight_sums.alias("sums"), F.count("*").alias("n_terms"))
        )
        log_priors = F.lit(
            [math.log(n / sum(self.labels.values())) for n in self.labels.values()]
        ).cast("array<double>")
        labels = F.lit(list(self.labels)).cast("array<string>")
        candidates = explode_with_position(
            non_empty.select("pid").join(playlist_weights, "pid", "left"),
            labels,
            "label",
            "pid",
            "sums",
            "n_terms",
        )
        score = F.get(log_priors, "pos") + F.coalesce(
            F.get("sums", "pos") / F.sqrt("n_terms"), F.lit(0.0)
        )
        scored = candidates.withColumn("score", score)
        top_labels = top_per_group(
            scored, ["pid"], [F.desc("score"), "pos"], top_k, "label_rank"
        )
        return top_labels.select("pid", "label_rank", "label", "score")

    def accuracy(
        self, playlists: DataFrame, predictions: DataFrame, top_k: int
    ) -> dict[str, float | int | None]:
        """Compute top-k accuracy for the model and a baseline that always predicts the ``top_k`` most frequent labels."""
        test_set = playlists.select("pid", name_key().alias("label")).filter(
            F.col("label").isin(list(self.labels))
        )
        metrics = test_set.join(predictions, ["pid", "label"], "left").agg(
            F.count("*").alias("n_tests"),
            F.avg(F.col("score").isNotNull().cast("int")).alias("accuracy"),
            F.avg(F.col("label").isin(list(self.labels)[:top_k]).cast("int")).alias(
                "baseline_accuracy"
            ),
        )
        return metrics.first().asDict()


def _terms() -> Column:
    return distinct_values(F.concat(track_uris(), artist_uris()))
