"""Profile a corpus and run data quality checks on it."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklace.concurrency import run_concurrently
from tracklace.functions.ratios import total
from tracklace.functions.tracks import entry_count
from tracklace.operators.audit import find_playlist_problems
from tracklace.operators.popularity import URI_KINDS, count_terms_by_kind
from tracklace.operators.ranking import rank_rows
from tracklace.operators.sequences import bigram_chart
from tracklace.scratch import materialise
from tracklace.sources.store import Workspace

RANKED_KINDS = ("track", "artist")
CONTROL_TOTAL_COLUMNS = [f"{kind}_entries" for kind in RANKED_KINDS]


def profile_corpus(corpus: DataFrame, workspace: Workspace) -> DataFrame:
    """Write ``track_chart``, ``artist_chart`` and ``bigram_chart``, and return the single-row ``totals`` table.

    Raises:
        ValueError: If the row or entry count of the track or artist table does not match the corpus control totals.
    """
    counts = materialise(count_terms_by_kind(corpus))
    totals, *_ = run_concurrently(
        workspace.spark,
        lambda: materialise(_compute_totals(corpus, counts)),
        lambda: workspace.save("bigram_chart", bigram_chart(corpus)),
        *[
            partial(_write_popularity_ranking, counts, kind, workspace)
            for kind in RANKED_KINDS
        ],
    )
    expected = totals.first()
    for kind in RANKED_KINDS:
        n_rows, n_entries = (
            workspace.read(f"{kind}_chart")
            .agg(F.count("*"), total("n_entries"))
            .first()
        )
        if (n_rows, n_entries) != (expected[f"n_{kind}s"], expected[f"{kind}_entries"]):
            raise ValueError(
                f"{kind}_chart has {n_rows} rows and {n_entries} entries, but the totals are {expected}"
            )
    return workspace.save("totals", totals.drop(*CONTROL_TOTAL_COLUMNS))


def compute_corpus_totals(corpus: DataFrame) -> DataFrame:
    """Compute the same totals as ``profile_corpus`` without writing the popularity rankings."""
    return _compute_totals(corpus, materialise(count_terms_by_kind(corpus))).drop(
        *CONTROL_TOTAL_COLUMNS
    )


def check_corpus(corpus: DataFrame, workspace: Workspace) -> DataFrame:
    """Write and return the ``problems`` table, and report the playlist count per problem."""
    problems = workspace.save("problems", find_playlist_problems(corpus))
    workspace.report(
        "playlists_per_problem",
        dict(sorted(problems.groupBy("problem").count().collect())),
    )
    return problems


def _compute_totals(corpus: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute the corpus totals and, for each ranked kind, the number of entries with a non-null URI."""
    totals_by_name = corpus.groupBy("name").agg(
        F.count("*").alias("n_playlists"),
        F.count_if(entry_count() == 0).alias("n_empty"),
        F.sum(entry_count()).alias("n_entries"),
        F.max(entry_count()).alias("max_length"),
        *[
            F.sum(F.size(F.array_compact(URI_KINDS[kind]()))).alias(kind)
            for kind in RANKED_KINDS
        ],
    )
    return totals_by_name.agg(
        *[
            total(col_name).alias(col_name)
            for col_name in ("n_playlists", "n_empty", "n_entries")
        ],
        F.try_divide(F.sum("n_entries"), F.sum("n_playlists")).alias("mean_length"),
        F.max("max_length").alias("max_length"),
        *[
            counts.agg(F.count_if(F.col("kind") == kind)).scalar().alias(f"n_{kind}s")
            for kind in URI_KINDS
        ],
        F.count("name").alias("n_names"),
        *[total(kind).alias(f"{kind}_entries") for kind in RANKED_KINDS],
    )


def _write_popularity_ranking(
    counts: DataFrame, kind: str, workspace: Workspace
) -> None:
    uri_counts = counts.filter(F.col("kind") == kind).select(
        F.col("term").alias(f"{kind}_uri"),
        F.col("tf").alias("n_entries"),
        F.col("df").alias("n_playlists"),
    )
    workspace.save(
        f"{kind}_chart",
        rank_rows(uri_counts, [F.desc("n_entries"), f"{kind}_uri"], "pop_rank").rows,
    )
