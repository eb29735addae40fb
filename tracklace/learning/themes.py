"""Cluster playlists into broad themes by running k-means on their artists."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklace.functions.lists import distinct_values
from tracklace.functions.names import name_key
from tracklace.functions.tracks import artist_uris
from tracklace.functions.vectors import as_ml_vector, sparse_vector
from tracklace.operators.entries import flatten
from tracklace.operators.popularity import get_mode_per_key
from tracklace.operators.ranking import top_per_group
from tracklace.operators.reshaping import explode_with_position
from tracklace.operators.vocabulary import Vocabulary
from tracklace.scratch import materialise

NO_THEME = 0

# Centroids are dense vectors, so cap the feature dimension regardless of the number of artists.
VECTOR_SIZE = 65_536


def artist_vectors(playlists: DataFrame, artist_vocab: Vocabulary) -> DataFrame:
    """Return ``pid`` and multi-hot artist ``features`` for each playlist with an in-vocabulary artist.

    No vocabulary artist is dropped. IDs are ordered by popularity and mapped to indices modulo ``VECTOR_SIZE``,
    so popular artists never collide with each other.
    """
    indices = F.array_distinct(
        F.transform("terms", lambda tid: (tid - 1) % VECTOR_SIZE)
    )
    indexed = artist_vocab.term_sets(playlists, artist_uris()).withColumn(
        "indices", F.sort_array(indices)
    )
    vector = sparse_vector(
        min(artist_vocab.size, VECTOR_SIZE),
        F.col("indices"),
        F.array_repeat(F.lit(1), F.size("indices")),
    )
    return indexed.select("pid", as_ml_vector(vector).alias("features"))


def fit_themes(
    vectors: DataFrame, n_themes: int, max_iter: int = 15, seed: int = 1
) -> KMeansModel:
    """Fit k-means on ``artist_vectors`` using cosine distance, so long and short playlists can share a theme."""
    return KMeans(
        k=n_themes, maxIter=max_iter, seed=seed, distanceMeasure="cosine"
    ).fit(vectors)


def assign_themes(
    playlists: DataFrame, vectors: DataFrame, model: KMeansModel | None
) -> DataFrame:
    """Assign each ``pid`` a 1-based ``theme``, or ``NO_THEME`` if it has no in-vocabulary artist."""
    if model is None:
        return playlists.select("pid", F.lit(NO_THEME).cast("long").alias("theme"))
    predictions = model.transform(vectors).select(
        "pid", (F.col("prediction") + 1).cast("long").alias("theme")
    )
    return playlists.select("pid").join(predictions, "pid", "left").fillna(NO_THEME)


def describe_themes(
    playlists: DataFrame, assignments: DataFrame, top_k: int
) -> DataFrame:
    """Return each ``theme`` with its ``theme_size`` and ``top_k`` representative names and artists, in rank order."""
    with_themes = playlists.join(assignments, "pid")
    theme_stats = materialise(
        assignments.groupBy("theme").agg(F.count("*").alias("theme_size"))
    )
    top_names = _top_representative_items(
        with_themes.select("theme", name_key().alias("item")).filter(
            F.col("item") != ""
        ),
        theme_stats,
        top_k,
    )
    top_artists = _top_representative_items(
        explode_with_position(
            with_themes, distinct_values(artist_uris()), "item", "theme"
        ),
        theme_stats,
        top_k,
    )
    artist_names = get_mode_per_key(
        flatten(playlists, "artist_uri", "artist_name"), ["artist_uri"], "artist_name"
    )
    top_artists = top_artists.join(
        artist_names, F.col("item") == F.col("artist_uri"), "left"
    )
    top_artists = top_artists.withColumn("item", F.coalesce("usual_value", "item"))
    items_by_rank = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "item")))["item"], ", "
    )
    for items, col_name in (
        (top_names, "typical_names"),
        (top_artists, "typical_artists"),
    ):
        theme_stats = theme_stats.join(
            items.groupBy("theme").agg(items_by_rank.alias(col_name)), "theme", "left"
        )
    return theme_stats.fillna("")


def _top_representative_items(
    items: DataFrame, theme_sizes: DataFrame, top_k: int
) -> DataFrame:
    """Return the ``top_k`` items per theme by ``count * log(lift)``, favouring frequent, overrepresented items."""
    counts = materialise(items.groupBy("theme", "item").agg(F.count("*").alias("n")))
    overall_counts = counts.groupBy("item").agg(F.sum("n").alias("n_overall"))
    lift = (F.col("n") / F.col("theme_size")) / (
        F.col("n_overall") / theme_sizes.agg(F.sum("theme_size")).scalar()
    )
    item_stats = counts.join(overall_counts, "item").join(
        F.broadcast(theme_sizes), "theme"
    )
    scored = item_stats.withColumn("score", F.col("n") * F.log(lift))
    return top_per_group(
        scored, ["theme"], [F.desc("score"), F.desc("n"), "item"], top_k, "place"
    )
