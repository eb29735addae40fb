"""Track sequence analysis: n-grams, next-track prediction and PageRank."""

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklace.functions.ratios import total
from tracklace.functions.tracks import track_uris
from tracklace.operators.entries import bigram_counts, explode_track_ngrams
from tracklace.operators.joins import SaltedRows, lookup_join
from tracklace.operators.ranking import rank_rows, top_per_group
from tracklace.operators.reshaping import union_with_tag
from tracklace.operators.translation import map_list_elements
from tracklace.operators.vocabulary import Vocabulary
from tracklace.scratch import cached, materialise

BIGRAM_COLUMNS = ["first_uri", "second_uri"]
CHECKPOINT_INTERVAL = 4


def bigram_chart(playlists: DataFrame) -> DataFrame:
    """Rank all pairs of consecutive tracks by frequency, returning their ``n_occurrences`` and ``pop_rank``."""
    return rank_rows(
        bigram_counts(playlists), [F.desc("n_occurrences"), *BIGRAM_COLUMNS], "pop_rank"
    ).rows


def compute_ngram_totals(playlists: DataFrame, longest: int) -> DataFrame:
    """Count total, distinct and singleton track n-grams for each n from 1 to ``longest``."""

    def summarise_ngrams(n: int) -> DataFrame:
        uri_cols = [f"uri_{i}" for i in range(n)]
        counts = explode_track_ngrams(playlists, *uri_cols).groupBy(*uri_cols).count()
        return counts.agg(
            F.lit(n).cast("long").alias("n"),
            total("count").alias("n_occurrences"),
            F.count("*").alias("n_distinct"),
            F.count_if(F.col("count") == 1).alias("n_once"),
            F.coalesce(F.max("count"), F.lit(0)).alias("max_occurrences"),
        )

    return reduce(DataFrame.union, map(summarise_ngrams, range(1, longest + 1)))


def compute_top_successor_shares(playlists: DataFrame, length: int) -> DataFrame:
    """Return the ``length`` most frequent successors of each track, with their transition probabilities."""
    counts = materialise(bigram_counts(playlists))
    outgoing_totals = counts.groupBy("first_uri").agg(
        F.sum("n_occurrences").alias("n_outgoing")
    )
    top_successors = _get_top_successors(counts, length).join(
        outgoing_totals.hint("merge"), "first_uri"
    )
    return top_successors.select(
        F.col("first_uri").alias("track_uri"),
        "next_rank",
        F.col("second_uri").alias("next_uri"),
        "n_occurrences",
        (F.col("n_occurrences") / F.col("n_outgoing")).alias("probability"),
    )


def evaluate_successor_accuracy(
    corpus: DataFrame, test_playlists: DataFrame
) -> DataFrame:
    """Evaluate next-track predictions from the corpus's bigram counts on every transition in the test playlists."""
    transitions = union_with_tag(
        "is_test",
        {
            False: explode_track_ngrams(corpus, *BIGRAM_COLUMNS),
            True: explode_track_ngrams(test_playlists, *BIGRAM_COLUMNS),
        },
    )
    counts = materialise(
        transitions.groupBy(*BIGRAM_COLUMNS).agg(
            F.count_if(~F.col("is_test")).alias("n_occurrences"),
            F.count_if("is_test").alias("n_tests"),
        )
    )
    is_seen = F.col("n_occurrences") > 0
    coverage = counts.groupBy("first_uri").agg(
        F.sum("n_tests").alias("n_tests"),
        F.when(F.bool_or(is_seen), F.sum("n_tests")).alias("n_answered"),
        F.sum(F.when(is_seen, F.col("n_tests"))).alias("n_seen"),
    )
    test_tracks = counts.filter(F.col("n_tests") > 0).select("first_uri").distinct()
    candidates = lookup_join(
        counts.filter(is_seen),
        test_tracks,
        "first_uri",
        spread_by="second_uri",
        how="left_semi",
    )
    hits = _get_top_successors(candidates, 10).select(
        F.col("n_tests").alias("n_top10"),
        F.when(F.col("next_rank") == 1, F.col("n_tests")).alias("n_top1"),
    )
    outcomes = coverage.drop("first_uri").unionByName(hits, allowMissingColumns=True)
    metrics = outcomes.agg(*[total(name).alias(name) for name in outcomes.columns])
    return metrics.withColumn("accuracy", F.try_divide("n_top1", "n_tests"))


def compute_pagerank(
    playlists: DataFrame, n_steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``track_uri``, with edges weighted by transition count.

    At each step, every track receives the same teleport term (the random jump plus the mass of dangling nodes) and
    the damped inflow along its edges. Scores are linear in the teleport terms, so it is enough to propagate one unit
    of flow from every track and weight the steps afterwards. This avoids a global aggregation at each step.
    Edges and flows stay partitioned by track, so each step shuffles only its inflows.
    """
    track_vocab = Vocabulary.fit(playlists, track_uris())
    step_flows = _propagate_unit_flow(playlists, track_vocab, n_steps, damping)
    mass_by_step = dict(step_flows.groupBy("step").agg(F.sum("flow")).collect())
    # teleport_terms[j] is the term from j steps ago. Each new term is chosen so that the scores sum to 1.
    teleport_terms: list[float] = []
    for _ in range(n_steps + 1):
        propagated_mass = sum(
            term * mass_by_step.get(lag, 0.0)
            for lag, term in enumerate(teleport_terms, start=1)
        )
        teleport_terms.insert(0, (1 - propagated_mass) / max(1, track_vocab.size))
    scores = step_flows.groupBy("tid").agg(
        F.sum(F.col("flow") * F.lit(teleport_terms)[F.col("step")]).alias("score")
    )
    return track_vocab.decode(scores, "track_uri").select("track_uri", "score")


def _propagate_unit_flow(
    playlists: DataFrame, track_vocab: Vocabulary, n_steps: int, damping: float
) -> DataFrame:
    """Return the damped ``flow`` at each ``tid`` after each ``step``, starting from one unit per track."""
    salted_edges = SaltedRows(
        materialise(_compute_transition_probabilities(playlists, track_vocab)),
        "tid",
        spread_by="target",
    )
    flow = track_vocab.table.select("tid", F.lit(1.0).alias("flow"))
    checkpoints, pending_flows = [], {0: flow}
    with salted_edges.kept_in_place() as edges:
        for start_step in range(1, n_steps + 1, CHECKPOINT_INTERVAL):
            with ExitStack() as cache_stack:
                for step in range(
                    start_step, min(start_step + CHECKPOINT_INTERVAL, n_steps + 1)
                ):
                    by_target = edges.join(flow, n_rows=track_vocab.size).groupBy(
                        F.col("target").alias("tid")
                    )
                    inflow = by_target.agg(
                        F.sum(F.col("flow") * F.col("share") * damping).alias("flow")
                    )
                    flow = pending_flows[step] = cache_stack.enter_context(
                        cached(inflow)
                    )
                    flow.count()
                checkpoints.append(materialise(union_with_tag("step", pending_flows)))
            flow, pending_flows = (
                checkpoints[-1].filter(F.col("step") == step).drop("step"),
                {},
            )
    return reduce(DataFrame.union, checkpoints)


def _compute_transition_probabilities(
    playlists: DataFrame, track_vocab: Vocabulary
) -> DataFrame:
    """Return edges from ``tid`` to ``target`` with their ``share`` of the source's outgoing weight."""
    uris = playlists.select("pid", track_uris().alias("track_uri"))
    track_ids = map_list_elements(
        uris, {"track_uri": track_vocab.table.select("term", "tid")}
    )
    counts = bigram_counts(
        track_ids.select("pid", F.arrays_zip("track_uri").alias("tracks"))
    )
    edges = materialise(counts.toDF("tid", "target", "n_occurrences"))
    outgoing_totals = edges.groupBy("tid").agg(
        F.sum("n_occurrences").alias("n_outgoing")
    )
    edges_with_totals = lookup_join(
        edges, outgoing_totals, "tid", spread_by="target", n_rows=track_vocab.size
    )
    return edges_with_totals.select(
        "tid", "target", (F.col("n_occurrences") / F.col("n_outgoing")).alias("share")
    )


def _get_top_successors(counts: DataFrame, length: int) -> DataFrame:
    return top_per_group(
        counts,
        ["first_uri"],
        [F.desc("n_occurrences"), "second_uri"],
        length,
        "next_rank",
    )
